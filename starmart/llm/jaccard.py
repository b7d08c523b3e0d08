"""Exact Jaccard similarity join on word shingles, with near-duplicate clustering by connected components.

Exact duplicates are collapsed before the join. Candidate pairs come from the posting lists built in `candidates`
and are verified against their full shingle sets. A cluster of n near duplicates has O(n^2) links, but only O(n)
are needed to connect it. For clustering, each set is therefore first compared with the leader of one of its
posting lists, and the lists are then scanned only for pairs that are not yet connected. A candidate pair is
skipped only if a path of verified links already connects its two sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from itertools import count
from math import ceil, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.candidates import (
    ENTRY_COST,
    choose_heavy_size_boundary,
    build_inverted_index,
    is_candidate_pair,
)
from starmart.llm.columns import WORD_PATTERN, sanitize_text
from starmart.llm.overlaps import with_overlaps
from starmart.llm.shingles import find_shared_shingles
from starmart.operators.graph import connected_components
from starmart.operators.hot_keys import salted_join, make_unique_column_name
from starmart.scratch import stage
from starmart.session import MAX_PARTITIONS

_ENTRY_COLUMNS = ("node", "component", "size", "reach", "probes")
_PAIR_COLUMNS = (
    "node",
    "component",
    "size",
    "other_node",
    "other_component",
    "other_size",
)
# A few entries can produce a very large number of pairs, so scans are partitioned by pair count instead of bytes.
SCANNED_PER_TASK = 1 << 23


class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct n-grams of `words` words, with A to Z lowercased, as 63-bit hashes. A text
    with fewer words forms a single shingle. Text that is null or has no words yields an empty set and never
    matches; long text is never truncated. The threshold is inclusive. Rows are identified by their text, so
    `doc_id` may be null or duplicated. Other columns are ignored regardless of name, and empty input gives empty
    output. `boundary` overrides the size at which sets are treated as heavy; it affects performance only.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        words: int = 5,
        boundary: int | None = None,
    ) -> None:
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingles need a word"
            )
        self.docs = docs
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(
            "doc_id", _digest().alias("digest"), sanitize_text().alias("text")
        )
        self._members = stage(
            texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
        )
        text_bytes = self._members.agg(F.sum("bytes")).first()[0] or 0
        shingle_sets = find_shared_shingles(
            texts.where(_has_words()), text_bytes, words, self.threshold
        )
        self._texts = stage(
            shingle_sets.withColumn("node", monotonically_increasing_id())
        )
        self._sets = self._texts.where("shared IS NOT NULL")
        self.boundary = (
            choose_heavy_size_boundary(self._sets, self.threshold)
            if boundary is None
            else boundary
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component."""
        labelled = salted_join(
            self._members, self._classes, ["digest"], "doc_id", "left"
        )
        return labelled.selectExpr(
            "doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def one_per_component(self) -> DataFrame:
        """Remove near duplicates from the input, keeping one row with the minimum id per component."""
        digest_col = make_unique_column_name("_digest", self.docs)
        rank_col = make_unique_column_name("_copy", self.docs)
        min_id_texts = self._classes.where("first_id <=> component_id")
        canonical = min_id_texts.groupBy("component").agg(
            F.min("digest").alias(digest_col)
        )
        row_number = F.row_number().over(
            Window.partitionBy(digest_col).orderBy(col("doc_id").asc_nulls_last())
        )
        ranked = (
            self.docs.where(_has_words())
            .withColumn(digest_col, _digest())
            .withColumn(rank_col, row_number)
        )
        deduped = (
            ranked.where(col(rank_col) == 1)
            .join(canonical, digest_col, "left_semi")
            .drop(digest_col, rank_col)
        )
        return deduped.union(self.docs.where(~_has_words()))

    def links(self) -> DataFrame:
        """Return `doc_id`, `other_id` and `jaccard` for every link between distinct texts.

        Each text is identified by its minimum id. Unlike `components`, this is quadratic in the size of a
        near-duplicate cluster.
        """
        ids = self._first_ids().select("node", "first_id")
        edges = salted_join(self._all_links, ids, ["node"], "other_node")
        edges = salted_join(
            edges, ids.toDF("other_node", "second_id"), ["other_node"], "node"
        )
        id_cols = "first_id", "second_id"
        return edges.select(
            least(*id_cols).alias("doc_id"),
            greatest(*id_cols).alias("other_id"),
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows linked to it. As expensive as `links`."""
        copy_counts = stage(self._first_ids().select("digest", "node", "copies"))
        symmetric_edges = self._all_links.selectExpr(
            "stack(2, node, other_node, other_node, node) AS (target, node)"
        )
        neighbours = salted_join(
            symmetric_edges, copy_counts, ["node"], "target"
        ).groupBy(col("target").alias("node"))
        totals = copy_counts.join(
            neighbours.agg(F.sum("copies").alias("near")), "node", "left"
        )
        with_counts = salted_join(self._members, totals, ["digest"], "doc_id", "left")
        return with_counts.selectExpr(
            "doc_id", "coalesce(copies - 1, 0) + coalesce(near, 0) AS n_links"
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        entries = stage(self._entries())
        pairs = salted_join(
            entries, _with_other_prefix(entries), ["key"], "node"
        ).where(is_candidate_pair())
        return self._verified(
            pairs.where("node < other_node").select(*_PAIR_COLUMNS).distinct()
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per distinct text, with its `first_id`, `component` and `component_id`."""
        labelled = self._first_ids().join(self._labels(), "node", "left")
        distinct_texts = stage(
            labelled.selectExpr(
                "digest", "size", "first_id", "coalesce(component, node) AS component"
            )
        )
        component_ids = distinct_texts.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        return salted_join(distinct_texts, component_ids, ["component"], "digest")

    def _first_ids(self) -> DataFrame:
        min_ids = self._members.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        return self._texts.select("digest", "node", "size").join(min_ids, "digest")

    def _entries(self) -> DataFrame:
        return build_inverted_index(
            self._sets, self.threshold, self.boundary
        ).withColumn("component", col("node"))

    def _labels(self) -> DataFrame:
        """Compute the `component` label of every `node` that could have a link.

        `cost` is the number of pairs a full scan would compare. Leader matching repeats as long as it halves
        that cost and is cheaper than scanning. A final scan then resolves the remaining pairs.
        """
        labels = self._sets.selectExpr("node", "node AS component")
        entries = self._entries()
        previous_cost = inf
        for attempt in count():
            entries = _unresolved_posting_lists(entries, attempt)
            unmerged = entries.where("component <> other_component")
            num_entries, cost = entries.selectExpr(
                "count(*)", "sum(if(component <> other_component, members, 0))"
            ).first()
            if not cost:
                return labels
            if attempt and (
                cost <= ENTRY_COST * num_entries or 2 * cost > previous_cost
            ):
                return self._merged(
                    labels, _scan_candidate_pairs(entries, unmerged, cost)
                )
            labels = self._merged(labels, _most_frequent_leaders(unmerged))
            previous_cost = cost
            entries = (
                entries.select("key", *_ENTRY_COLUMNS)
                .drop("component")
                .join(labels, "node")
            )

    def _merged(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = self._verified(candidates).select("component", "other_component")
        if edges.isEmpty():
            return labels
        component_mapping = connected_components(edges).toDF("component", "merged")
        joined = salted_join(labels, component_mapping, ["component"], "node", "left")
        return stage(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the (`node`, `other_node`) pairs that meet the threshold, with their `jaccard` similarity."""
        pairs = stage(candidates)
        overlaps = with_overlaps(pairs, self._sets)
        intersection = col("common")
        union = col("size") + col("other_size") - col("common")
        matches = overlaps.where(
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return stage(
            matches.select(*pairs.columns, (intersection / union).alias("jaccard"))
        )


def _has_words() -> Column:
    return sanitize_text().rlike(WORD_PATTERN)


def _digest() -> Column:
    return when(_has_words(), unhex(sha2(sanitize_text(), 256)))


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.select(
        "key", *(col(name).alias(f"other_{name}") for name in _ENTRY_COLUMNS)
    )


def _unresolved_posting_lists(entries: DataFrame, attempt: int) -> DataFrame:
    """Return entries of posting lists that could still merge components, with each list's leader in `other_*`.

    On the first attempt, the leader is the set that has consumed the least of its prefix, as it is the most likely
    to match the others. Later attempts pick a pseudorandom member, which is probably in the list's largest component.
    """
    random_score = xxhash64("node", lit(attempt)) / float(1 << 63)
    leader_score = (
        random_score if attempt else col("reach") / col("size") + random_score * 1e-9
    )
    list_stats = entries.groupBy("key").agg(
        *(max_by(name, leader_score).alias(f"other_{name}") for name in _ENTRY_COLUMNS),
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        expr(
            "min(component) < max(component) AND max(reach - size) >= 0 AND bool_or(probes) AS unsettled"
        ),
    )
    unresolved = salted_join(entries, list_stats.where("unsettled"), ["key"], "node")
    size_filtered = unresolved.where("size <= most_reach AND least_size <= reach")
    return stage(size_filtered.drop("least_size", "most_reach", "unsettled"))


def _most_frequent_leaders(unmerged: DataFrame) -> DataFrame:
    """Pick one candidate per set: the leader from another component that leads the most of its posting lists."""
    pair_counts = unmerged.where(is_candidate_pair()).groupBy(*_PAIR_COLUMNS).count()
    top_leader = F.max(
        struct("count", "other_node", "other_component", "other_size")
    ).alias("favourite")
    top_pairs = pair_counts.groupBy("node", "component", "size").agg(top_leader)
    return top_pairs.select("*", "favourite.*").select(*_PAIR_COLUMNS)


def _scan_candidate_pairs(
    entries: DataFrame, unmerged: DataFrame, cost: int
) -> DataFrame:
    """Return all cross-component candidate pairs. At least one side of each is outside the leader's component."""
    members = entries.select(
        "key", *_ENTRY_COLUMNS, expr("component = other_component AS is_inside")
    )
    partitioned = members.repartition(
        min(ceil(cost / SCANNED_PER_TASK), MAX_PARTITIONS), "node"
    )
    pairs = salted_join(
        partitioned, _with_other_prefix(unmerged), ["key"], "node", counted=members
    ).where(is_candidate_pair())
    one_way_pairs = pairs.where(
        "component <> other_component AND (is_inside OR node < other_node)"
    )
    return one_way_pairs.select(*_PAIR_COLUMNS).distinct()
