"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from starmart.llm.candidates import choose_heavy_size_boundary
from starmart.llm.jaccard import JaccardJoin
from starmart.llm.queries import near_duplicate_components, read_table
from starmart.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.test_recovery import simulate_executor_loss


def shingles(words: list[str], length: int) -> set[tuple]:
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    } - {()}


class BruteForceJaccard:
    def __init__(self, corpus: list, threshold: float = 0.75, length: int = 5) -> None:
        sets = [shingles(split_lowercase_words(text), length) for text in corpus]
        pairs = (
            (left, right)
            for left, right in combinations(range(len(sets)), 2)
            if sets[left] & sets[right]
        )
        scores = {
            (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in pairs
        }
        self.links = {
            pair: float(score)
            for pair, score in scores.items()
            if score >= Fraction(str(threshold))
        }
        labels = list(range(len(sets)))
        for pair in self.links:
            min_label, max_label = sorted(labels[node] for node in pair)
            labels = [min_label if label == max_label else label for label in labels]
        self.components = list(zip(map(len, sets), labels))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus(seed: int) -> list:
    """Build a corpus of templated texts and chained edits. The edits put many pairs near any similarity threshold."""
    rng = random.Random(seed)
    corpus = list(EDGE_CASE_TEXTS)
    for length in (1, 3, 5, 6, 8, 12, 20, 40, 40, 80, 150, 700):
        variants = [generate_text(rng, length)]
        for _ in range(18):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 30)
                )
            )
        corpus += [*variants, variants[0].upper()]
    template = generate_text(rng, 60)
    corpus += [
        f"{template} {generate_text(rng, rng.randint(3, 22))}" for _ in range(30)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("threshold", "length", "boundary"),
    [(0.75, 5, 38), (0.4, 2, 7), (0.9, 3, 200), (0.75, 5, 0)],
)
def test_links_and_components_match_brute_force(spark, threshold, length, boundary):
    corpus = make_near_duplicate_corpus(boundary)
    reference = BruteForceJaccard(corpus, threshold, length)
    join = JaccardJoin(documents(spark, corpus), threshold, length, boundary)
    assert (
        collect_by_doc_id(join.components(), "n_shingles", "component_id")
        == reference.components
    )

    canonical_ids = [corpus.index(text) for text in corpus]
    canonical_links = {
        (*sorted((canonical_ids[left], canonical_ids[right])), score)
        for (left, right), score in reference.links.items()
    }
    assert rows(join.links()) == sorted(
        link for link in canonical_links if link[0] != link[1]
    )
    expected_counts = [
        sum(doc_id in pair for pair in reference.links) for doc_id in range(len(corpus))
    ]
    assert collect_by_doc_id(join.link_counts(), "n_links") == expected_counts


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    corpus = [" ".join(words), " ".join(words[:79]), " ".join(words[-78:])]
    actual = collect_by_doc_id(
        JaccardJoin(documents(spark, corpus)).components(), "n_shingles", "component_id"
    )
    assert actual == [(100, 0), (75, 0), (74, 2)]


def test_large_clusters_need_about_one_comparison_per_text(
    spark, configure, many_partitions, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starmart.llm.shingles.MIN_GROUP_BYTES", 1000)
    rng = random.Random(9)
    comparison_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join: JaccardJoin, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    near_duplicates = [base_text] * 1000 + [
        apply_random_edits(rng, base_text, 2) for _ in range(1000)
    ]
    texts_with_passage = [
        f"{passage} own{i} {generate_text(rng, 20)}" for i in range(1000)
    ]
    join = JaccardJoin(documents(spark, near_duplicates + texts_with_passage))
    components_df = join.components()
    simulate_executor_loss(spark)
    assert collect_by_doc_id(components_df, "component_id") == [0] * 2000 + list(
        range(2000, 3000)
    )
    assert sum(comparison_counts) <= 1100


def test_small_sets_of_frequent_shingles_use_subset_enumeration(spark):
    rng = random.Random(10)
    tags = [
        " ".join(rng.sample([f"tag{i}" for i in range(60)], 8)) for _ in range(2000)
    ]
    article = generate_text(rng, 300)
    assert (
        JaccardJoin(
            documents(spark, [*tags, article, f"{article} more"]), words=1
        ).boundary
        == 9
    )


def test_large_near_duplicate_cluster_does_not_trigger_subset_enumeration(spark):
    frequencies_df = spark.range(300_000).selectExpr(
        "if(id < 30000, 30000D, 2D) AS each"
    )
    sets_df = frequencies_df.selectExpr(
        "400L AS size",
        "sequence(1, 400) AS shared",
        "101 * each AS prefix_frequency",
        "101 * each * each AS prefix_squares",
    )
    assert choose_heavy_size_boundary(sets_df, Fraction(3, 4)) == 0


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(
    spark, texts
):
    long_text, short_text = texts[-1], "one two three"
    records = [
        (5, long_text),
        (2, f"{long_text} end"),
        (7, short_text),
        (7, short_text),
        (None, "ONE two  three"),
        (None, "alone"),
    ]
    docs = create_local_dataframe(
        spark, [*records, (8, ""), (9, ""), (10, None)], "doc_id bigint, text string"
    )
    join = JaccardJoin(
        with_conflicting_columns(
            docs, "digest", "_digest", "_copy", "size", "component_id"
        )
    )
    expected = [
        (2, 2),
        (5, 2),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 9),
        (10, 10),
        (None, 7),
        (None, None),
    ]
    assert rows(join.components().select("doc_id", "component_id")) == expected
    deduplicated_df = join.one_per_component()
    assert deduplicated_df.columns == join.docs.columns
    assert rows(deduplicated_df.select("doc_id", "_digest")) == [
        (doc_id, "theirs") for doc_id in (2, 7, 8, 9, 10, None)
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().isEmpty()
        and join.one_per_component().isEmpty()
        and join.link_counts().isEmpty()
    )


def test_sample_components_match_brute_force(spark, sample):
    reference = BruteForceJaccard(collect_by_doc_id(read_table(spark, sample), "text"))
    assert (
        collect_by_doc_id(
            near_duplicate_components(spark, sample), "n_shingles", "component_id"
        )
        == reference.components
    )
