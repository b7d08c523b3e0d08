"""Test tiled overlap counting against pairwise set intersection."""

import random
from itertools import combinations

from starmart.llm import overlaps
from starmart.session import create_local_dataframe
from tests.comparing import rows


def test_overlaps_are_exact_and_each_set_is_shuffled_once_per_tile(spark, monkeypatch):
    rng = random.Random(3)
    sets_received = spark.sparkContext.accumulator(0)
    original_count = overlaps._counted

    def count_with_tracking(pairs, sets):
        assert len(sets) < 150
        sets_received.add(len(sets))
        return original_count(pairs, sets)

    monkeypatch.setattr(overlaps, "_counted", count_with_tracking)
    monkeypatch.setattr(overlaps, "BLOCK_SHINGLES", 10_000)
    shingles = [
        set(rng.sample(range(2**62, 2**62 + 500), rng.randint(1, 450)))
        for _ in range(200)
    ]
    pair_records = [
        (a, len(shingles[a]), b, len(shingles[b]))
        for a, b in combinations(range(200), 2)
    ]
    pairs_df = create_local_dataframe(
        spark,
        pair_records,
        "node bigint, size bigint, other_node bigint, other_size bigint",
    )
    sets_df = create_local_dataframe(
        spark, enumerate(map(list, shingles)), "node bigint, shared array<bigint>"
    )
    expected = [
        (*pair, len(shingles[pair[0]] & shingles[pair[2]])) for pair in pair_records
    ]
    assert rows(overlaps.with_overlaps(pairs_df, sets_df)) == expected
    assert 200 <= sets_received.value <= len(pair_records) / 10
