"""Fault injection helpers that simulate a job crash at a chosen step."""

from __future__ import annotations

from itertools import count
from unittest import mock


class Stop(Exception):
    pass


def inject_failure(
    target_class: type, method_name: str, call: int = 1, after: bool = False
):
    """Return a context manager that patches a method to raise `Stop` on invocation number `call`.

    The exception is raised before the method runs, or after it returns if `after` is true.
    """
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target_class, method_name, failing_wrapper)
