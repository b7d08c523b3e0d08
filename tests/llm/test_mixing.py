"""Test source mixing against a reference that sorts each source's documents by their sampling hash."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from starmart.llm.mixing import named_weights, plan_mix, round_robin_weights
from starmart.llm.queries import standard_mix
from starmart.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # The budget is 1500. B hits its cap immediately, and é only after receiving part of B's excess.
    sizes = {"B": 50, "a": 550, "é": 200, None: 200}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    records = [(doc_id, source, "a " * 10) for doc_id, source in enumerate(sources)]
    docs = create_local_dataframe(spark, records, SOURCE_DOCUMENT_SCHEMA)
    source_totals_df = (
        standard_mix(docs)
        .annotate(docs)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert rows(source_totals_df) == [
        ("B", 50, 100, 100),
        ("a", 550, 600, 600),
        ("é", 200, 400, 400),
        (None, 200, 400, 400),
    ]


def test_nested_thresholds_match_sorted_reference_with_skewed_sources(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(8)
    records = [
        (n, rng.choice(["hot"] * 8 + ["cold", None, "unwanted"]), rng.randint(1, 99))
        for n in range(30_000)
    ]
    docs = create_local_dataframe(
        spark, records, "doc_id bigint, source string, tokens int"
    )
    mix = plan_mix(
        docs,
        named_weights({"hot": 5, "cold": 2, None: 1}),
        [0.1, 0.9],
        2.5,
        col("tokens"),
        seed=3,
    )
    hashed_df = docs.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(3), "doc_id"), 4)
    )

    copies_by_budget = []
    for budget_index, budget in enumerate([0.1, 0.9]):
        rows_by_source = defaultdict(list)
        for row in sorted(
            mix.annotate(hashed_df, budget_index).collect(), key=lambda row: row.draw
        ):
            rows_by_source[row.source].append(row)
        targets = [source_rows[0].target for source_rows in rows_by_source.values()]
        assert sum(targets) == pytest.approx(
            budget * sum(tokens for _, _, tokens in records)
        )
        for source_rows in rows_by_source.values():
            running_totals = list(
                accumulate((row.size for row in source_rows * 3), initial=0)
            )
            n_selected = min(
                range(len(running_totals)),
                key=lambda i: (abs(running_totals[i] - source_rows[0].target), -i),
            )
            expected = Counter(row.doc_id for row in (source_rows * 3)[:n_selected])
            assert Counter({row.doc_id: row.copies for row in source_rows}) == expected
        copies_by_budget.append(
            Counter(
                {
                    row.doc_id: row.copies
                    for source_rows in rows_by_source.values()
                    for row in source_rows
                }
            )
        )
    assert (
        copies_by_budget[0]
        < copies_by_budget[1]
        == Counter(row.doc_id for row in mix.apply(docs.repartition(7), 1).collect())
    )


def test_handles_nulls_duplicate_rows_long_texts_and_conflicting_columns(spark):
    records = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 500_000),
        (3, "blank", None),
        (4, "blank", " \n"),
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, records, SOURCE_DOCUMENT_SCHEMA),
        "size",
        "target",
        "copies",
        "_cut",
        "_source",
        "key",
    )
    mix = plan_mix(docs, round_robin_weights([1]), [5.0], max_passes=2)
    metrics_df = mix.annotate(docs).select(
        "doc_id", "size", "source_size", "copies", "taken"
    )
    duplicate_rows = [(1, 2, 500_004, 2, 4)] * 2
    assert rows(metrics_df) == [
        *duplicate_rows,
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
        (None, 500_000, 500_004, 2, 1_000_000),
    ]
    assert rows(mix.apply(docs)) == rows(docs.union(docs).where("source = 'a'"))


def test_selects_document_unless_it_increases_deviation_from_target(spark):
    docs = create_local_dataframe(spark, [(1, "a", "w x y z")], SOURCE_DOCUMENT_SCHEMA)
    mix = plan_mix(docs, round_robin_weights([1]), [0.49, 0.5])
    assert [mix.apply(docs, budget_index).count() for budget_index in (0, 1)] == [0, 1]


def test_handles_empty_input(spark):
    docs = create_local_dataframe(spark, [], SOURCE_DOCUMENT_SCHEMA)
    mix = standard_mix(docs)
    assert mix.annotate(docs).isEmpty() and mix.apply(docs).columns == docs.columns
