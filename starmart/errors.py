"""Base exception for errors caused by invalid data or requests, as opposed to bugs in the code."""


class StarmartError(Exception):
    """An error with a user-facing message that describes the problem."""
