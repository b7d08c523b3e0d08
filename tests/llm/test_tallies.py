"""Test that key counts round-trip losslessly through packed blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.tallies import KeyCounts, decode_blocks, iter_decoded_blocks


@pytest.mark.parametrize("count", [0, 1, 5000])
@pytest.mark.parametrize("keys_per_shard", [1, 1000, 1 << 62])
def test_merged_blocks_match_counts_for_any_shard_size(count, keys_per_shard):
    rng = np.random.default_rng(count)
    key_batches = rng.integers(0, 1 << 62, (2, count)) >> rng.integers(
        0, 70, (2, count)
    ).clip(max=62)
    blocks = pa.concat_batches(
        [KeyCounts.of(keys).blocks(keys_per_shard) for keys in key_batches]
    )
    expected = sorted(Counter(key_batches.ravel().tolist()).items())
    for total in (
        KeyCounts.total(iter_decoded_blocks(blocks)),
        KeyCounts.of_counted(*decode_blocks(blocks)[:2]),
    ):
        assert list(zip(total.keys.tolist(), total.counts.tolist())) == expected
