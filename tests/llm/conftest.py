import random

import pytest

from starmart.llm.queries import PIECE_MODEL
from starmart.llm.segments import read_model
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Return edge-case texts, typical texts, one duplicate and one text that exceeds a task's chunk size."""
    rng = random.Random(0)
    typical_texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(20)]
    return [
        *EDGE_CASE_TEXTS,
        *typical_texts,
        typical_texts[0],
        generate_text(rng, 340_000),
    ]


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return read_model(PIECE_MODEL)
