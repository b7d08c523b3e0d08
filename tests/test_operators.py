"""Tests that compare the generic operators with brute-force reference results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from starmart.operators import conform, integrity
from starmart.operators.conform import Field, MissingColumnError
from starmart.operators.differences import compare_copies, find_surplus_keys
from starmart.operators.graph import connected_components, compute_hierarchy_totals
from starmart.operators.hot_keys import (
    two_sided_salted_join,
    repeat_rows,
    measure_salt_factors,
)
from starmart.operators.keysets import KeySet, build_key_set, prefilter_for_join
from starmart.operators.numbering import (
    assign_surrogate_keys,
    sort_evenly,
    with_running_total,
)
from starmart.operators.pairs import find_frequent_pairs
from starmart.operators.ranking import top_n
from starmart.operators.sampling import repeatable_sample
from starmart.operators.similarity import find_pairs_within_one_edit
from starmart.session import create_local_dataframe
from starmart.sources.layouts import ID, TEXT
from tests.comparing import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_resolve_columns_uses_first_existing_column_even_if_null(spark):
    df = create_local_dataframe(
        spark, [(None, "second", 7)], "`First Choice` string, Second string, Key int"
    )
    fields = [
        Field("chosen", TEXT, ("Absent", "First Choice", "Second")),
        Field("defaulted", TEXT, ("second",), "none"),
        Field("id", ID, ("Key",)),
    ]
    assert rows(conform.resolve_columns(df, fields)) == [(None, "none", 7)]


def test_missing_required_column_raises(spark):
    with pytest.raises(MissingColumnError, match="Price"):
        conform.resolve_columns(spark.range(1), [Field("price", TEXT, ("Price",))])
    with pytest.raises(MissingColumnError, match="Price"):
        conform.select_renamed(spark.range(1), {"Price": "price"})


def test_join_lines_to_headers_suffixes_conflicting_columns(spark):
    lines_df = create_local_dataframe(
        spark,
        [(1, "line"), (2, "lost"), (None, "loose")],
        "order_id int, status string",
    )
    headers_df = create_local_dataframe(
        spark, [(1, "head"), (1, "head"), (None, "blank")], "id int, status string"
    )
    joined_df = conform.join_lines_to_headers(lines_df, headers_df, "order_id", "id")
    assert joined_df.columns == ["order_id", "status_detail", "status_order"]
    assert rows(joined_df) == [(1, "line", "head")] * 2


@pytest.mark.parametrize("distinct_rows", [1, 7, 1000])
def test_two_sided_salted_join_matches_unsalted_join(spark, monkeypatch, distinct_rows):
    monkeypatch.setattr("starmart.operators.hot_keys.COPIES_AT_A_TIME", 4)
    lines_df = spark.range(900).selectExpr(
        "elt(id % 3 + 1, -7, id, NULL)::bigint AS key", f"id % {distinct_rows} line"
    )
    headers_df = spark.range(400).selectExpr(
        "elt(id % 3 + 1, -7, id, 1)::bigint AS key", f"id % {distinct_rows} head"
    )
    salt_factors = tuple(
        measure_salt_factors(df, ["key"], min_crowd=20) for df in (lines_df, headers_df)
    )
    assert all(factor is not None for factor in salt_factors)
    assert rows(
        conform.join_lines_to_headers(lines_df, headers_df, "key", hot=salt_factors)
    ) == rows(lines_df.join(headers_df, "key"))
    left_joined_df = two_sided_salted_join(
        lines_df, headers_df, "key", (salt_factors[0], None), "left"
    )
    assert rows(left_joined_df) == rows(lines_df.join(headers_df, "key", "left"))


def test_hot_key_count_is_not_capped(spark, configure):
    configure({"spark.sql.shuffle.partitions": "100"})
    lines_df = spark.range(120_000).selectExpr("id % 120 AS key")
    assert (
        lines_df.select(F.min(measure_salt_factors(lines_df, ["key"]))).first()[0] > 1
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.hot_keys.COPIES_AT_A_TIME", 10)
    counts = {"none": 0, "one": 1, "run": 10, "flood": 995}
    repeated_df = repeat_rows(
        create_local_dataframe(spark, counts.items(), "name string, copies bigint"),
        "copies",
    )
    actual = repeated_df.select("name", spark_partition_id()).collect()
    assert Counter(name for name, _ in actual) == Counter(counts)
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 333


def test_find_surplus_keys_selects_highest_keys_among_duplicates(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.differences.BLOCK_BITS", 3)
    stored_df = spark.range(200).selectExpr("id AS key", "nullif(id % 5, 4) AS value")
    desired_counts = {0: 40, 1: 39, 2: 45, None: 13, 9: 2}
    desired_df = create_local_dataframe(
        spark, zip(Counter(desired_counts).elements()), "value bigint"
    )
    diff_df = compare_copies(stored_df, desired_df, "key")
    assert rows(
        diff_df.select("value", "missing", "surplus").where("missing + surplus > 0")
    ) == [
        (1, 0, 1),
        (2, 5, 0),
        (3, 0, 40),
        (9, 2, 0),
        (None, 0, 27),
    ]
    assert rows(find_surplus_keys(stored_df, diff_df, "key")) == sorted(
        zip([196, *range(3, 200, 5), *range(69, 200, 5)])
    )


@pytest.mark.parametrize("max_codes", [0, 100])
def test_label_lookup_does_not_fan_out_when_joined_or_inlined(spark, max_codes):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 3), ("d", None)], "name string, code bigint"
    )
    labels_df = create_local_dataframe(
        spark,
        [(1, "Tea"), (1, "Ale"), (2, None), (None, "None")],
        "code bigint, label string",
    )
    assert rows(conform.inline_label(df, labels_df, max_codes)) == [
        ("a", "Ale"),
        ("b", None),
        ("c", None),
        ("d", None),
    ]
    assert (
        conform.inline_label(df, labels_df.limit(0), max_codes)
        .where("label IS NULL")
        .count()
        == 4
    )


def test_orphans_are_non_null_foreign_keys_missing_from_dimension(spark):
    fact_df = create_local_dataframe(spark, [(1,), (9,), (9,), (None,)], "fk bigint")
    dim_keys = KeySet(create_local_dataframe(spark, [(1,), (1,), (None,)], "pk bigint"))
    orphans_df = integrity.find_orphans(fact_df, "fk", dim_keys)
    assert rows(orphans_df) == [(9,), (9,)]
    assert rows(integrity.drop_orphans(fact_df, "fk", dim_keys)) == [(1,), (None,)]
    assert rows(integrity.drop_orphans(fact_df, "fk", dim_keys, keep_null=False)) == [
        (1,)
    ]
    assert rows(
        integrity.build_placeholder_members(
            orphans_df, "fk", "pk", lambda key: {"twice": key * 2}
        )
    ) == [(9, 18)]


@pytest.mark.parametrize(("limit", "max_plain"), [("10m", 1000), ("10m", 0), ("-1", 0)])
def test_key_sets_are_exact_for_negative_sparse_and_boundary_keys(
    spark, configure, monkeypatch, limit, max_plain
):
    monkeypatch.setattr("starmart.operators.keysets.MAX_PLAIN_KEYS", max_plain)
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    candidates = [
        *range(-130, 130),
        -(2**63),
        -(2**63) + 1,
        2**63 - 2,
        2**63 - 1,
        2**40,
        2**40 + 64,
    ]
    members = {
        *random.Random(5).sample(range(-130, 130), 130),
        -(2**63),
        2**63 - 1,
        2**40,
    }
    df = create_local_dataframe(
        spark, [(key,) for key in [*candidates, None]], "key bigint"
    )
    keys_df = create_local_dataframe(
        spark, [(key,) for key in [*members, *members, None]], "id bigint"
    )
    key_set = build_key_set(keys_df)

    expected = {key: key in members for key in candidates} | {None: None}
    assert dict(rows(key_set.flag(df, "key", "found"))) == expected
    assert rows(key_set.keep(df, "key")) == sorted(zip(members))
    assert rows(prefilter_for_join(df, "key", keys_df)) == sorted(
        zip(members if key_set.is_broadcast else candidates)
    )
    assert {
        key for (key,) in rows(key_set.drop(df, "key"))
    } == expected.keys() - members
    assert prefilter_for_join(df, "key", keys_df.where("false")).isEmpty()


def test_top_n_breaks_ties_by_next_sort_key(spark):
    df = create_local_dataframe(
        spark, [("c", 2), ("b", 1), ("a", 1)], "name string, score int"
    )
    assert rows(top_n(df, 2, [desc("score"), "name"])) == [("a", 1, 2), ("c", 2, 1)]


def test_surrogate_keys_are_contiguous_across_skewed_and_empty_partitions(spark):
    skewed_df = spark.range(0, 1000, numPartitions=10).where(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 599 AND id > 99"
    )
    keys = [
        row.key for row in assign_surrogate_keys(skewed_df, "key", after=40).collect()
    ]
    assert sorted(keys) == list(range(41, 41 + skewed_df.count()))


def test_surrogate_keys_follow_sort_order(spark):
    shuffled_df = spark.range(500).repartition(7)
    keyed_rows = assign_surrogate_keys(shuffled_df, "key", [desc("id")]).collect()
    assert {row.key: row.id for row in keyed_rows} == {
        500 - value: value for value in range(500)
    }


def test_sort_evenly_distributes_duplicates_across_partitions(spark):
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 4000) AS value"
    )
    sorted_rows = (
        sort_evenly(skewed_df, ["value"])
        .select("value", spark_partition_id())
        .collect()
    )
    assert [value for value, _ in sorted_rows] == sorted(
        value for value, _ in sorted_rows
    )
    assert max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 2000


def test_running_totals(spark):
    rng = random.Random(2)
    values = [Decimal(rng.randint(-50, 900)) / 8 for _ in range(300)]
    df = create_local_dataframe(
        spark, enumerate(values), "id int, value decimal(28,4)"
    ).repartition(5)
    expected = [
        (n, values[n], n + 1, running_total, sum(values))
        for n, running_total in enumerate(accumulate(values))
    ]
    assert sorted(rows(with_running_total(df, "value", ["id"]))) == expected


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, links_per_task
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5, 5), (7, 6)]
    )
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(160)
    ]
    expected: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in expected if component.intersection(edge)
        ]
        expected = [
            component for component in expected if component not in overlapping
        ] + [set(edge).union(*overlapping)]

    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint").repartition(5),
        links_per_task,
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 if n else None for n in range(70)},
        {n: (n + 1) % 37 for n in range(37)}
        | {n: n - 1 for n in range(37, 60)}
        | {99: 99, 98: 99, 97: None},
        {n: (n + 3) % 16 for n in range(16)},
        {n: random.Random(n).choice([None, *range(120)]) for n in range(120)},
    ],
    ids=["chain", "loops with tails", "loop of a power of two", "random"],
)
def test_hierarchy_totals(spark, parents):
    paths = {}
    for node in parents:
        paths[node] = [node]
        while parents[paths[node][-1]] not in (None, *paths[node]):
            paths[node].append(parents[paths[node][-1]])
    teams = {
        ancestor: [node for node in parents if ancestor in paths[node]]
        for ancestor in parents
    }
    depths = {
        node: len(path) - 1 if parents[path[-1]] is None else None
        for node, path in paths.items()
    }

    nodes_df = create_local_dataframe(
        spark,
        [(n, parent, n) for n, parent in parents.items()],
        "node bigint, parent bigint, value bigint",
    )
    actual = {
        row.node: (row.depth, row.team_size, row.team_total)
        for row in compute_hierarchy_totals(nodes_df).collect()
    }
    assert actual == {
        node: (depths[node], len(teams[node]), sum(teams[node])) for node in parents
    }


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 512), (3, 4), (1, 4), (2, 25)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 12, 12, 9, *[rng.randint(1, 5) for _ in range(80)]]
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_frequent_pairs(
        create_local_dataframe(spark, basket_items, "basket int, item bigint"),
        min_baskets,
        block_size,
    )
    assert sorted(rows(pairs_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(300_000).selectExpr("0 AS basket", "id AS item")
    small_baskets_df = create_local_dataframe(
        spark, [(1, 5), (1, 6), (1, 7), (2, 5), (2, 6)], "basket int, item bigint"
    )
    assert rows(find_frequent_pairs(large_basket_df.union(small_baskets_df), 3)) == [
        (5, 6, 3)
    ]


@pytest.mark.parametrize("max_cuts", [128, 3, 1])
def test_finds_all_pairs_within_edit_distance_one(spark, max_cuts):
    alphabet = "ab\U0001f600"
    texts = [
        "".join(word)
        for length in (1, 2, 3, 4)
        for word in product(alphabet, repeat=length)
    ]
    texts += ["abababa", "ababab", "abbbaba", "bababa", "ababaab"]

    def generate_neighbours(text: str) -> set[str]:
        edits = product(range(len(text) + 1), ["", *alphabet], (0, 1))
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    left_df = create_local_dataframe(
        spark, [("here", text) for text in texts * 2], "block string, text string"
    )
    right_df = left_df.union(
        create_local_dataframe(spark, [("elsewhere", "ab")], left_df.schema)
    )
    expected = [
        ("here", left, right, int(left != right))
        for left in texts
        for right in generate_neighbours(left) & set(texts)
    ]
    assert sorted(
        rows(find_pairs_within_one_edit(left_df, right_df, max_cuts))
    ) == sorted(expected)


def test_finds_edit_at_end_of_long_string(spark):
    prefix = "ab" * 20_000
    left_df = create_local_dataframe(
        spark, [("x", prefix + "c")], "block string, text string"
    )
    right_df = create_local_dataframe(
        spark,
        [("x", prefix), ("x", prefix + "d"), ("x", prefix + "dd")],
        left_df.schema,
    )
    assert rows(
        find_pairs_within_one_edit(left_df, right_df).selectExpr("right(right_text, 2)")
    ) == [("ab",), ("bd",)]


def test_repeatable_sample_ignores_partitioning_and_samples_duplicates_independently(
    spark,
):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample = rows(repeatable_sample(df, 0.1, seed=7))
    assert sample == rows(
        repeatable_sample(df.repartition(5), 0.1, seed=7, copies_per_task=999)
    )
    assert sample != rows(repeatable_sample(df, 0.1, seed=8))
    assert len(sample) == pytest.approx(3000, abs=250)
    assert sample.count((None,)) == pytest.approx(1000, abs=150)
