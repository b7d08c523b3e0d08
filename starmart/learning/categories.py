"""Predict a product's category from the words in its name using naive Bayes.

The model is a table of word counts per category and is applied with a join, so neither the vocabulary nor
the set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log, log1p, struct

from starmart.operators.skew import prepare_for_skew_join
from starmart.scratch import checkpoint

# P(word | category) = (word count + SMOOTHING) / (category example count + PRIOR_EXAMPLES).
SMOOTHING = 0.5
PRIOR_EXAMPLES = 10

_NORMALIZED_NAME_SQL = "lower(coalesce(product_name, '')) AS name"
_DISTINCT_WORDS_SQL = (
    r"array_distinct(regexp_extract_all(name, '[\\p{L}\\p{M}\\p{N}]+', 0))"
)


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the `product_name` and `category` of `training` and add `predicted_category` to `products`.

    A category is a candidate if it shares a word with the name. Names with no known words fall back to the
    most frequent category, or null if the training set is empty.
    """
    examples = training.selectExpr("category", _NORMALIZED_NAME_SQL)
    category_counts = checkpoint(
        examples.groupBy("category").agg(count("*").alias("examples"))
    )
    most_frequent = category_counts.orderBy(desc("examples"), "category").first()
    word_counts = (
        examples.selectExpr("category", f"explode({_DISTINCT_WORDS_SQL}) AS word")
        .groupBy("word", "category")
        .count()
    )
    model = checkpoint(word_counts.join(category_counts, "category"))

    normalized = products.selectExpr("*", _NORMALIZED_NAME_SQL)
    words = (
        normalized.select("name")
        .distinct()
        .selectExpr("name", f"explode({_DISTINCT_WORDS_SQL}) AS word")
    )
    known_word_counts = (
        words.join(model, "word", "left_semi")
        .groupBy("name")
        .agg(count("*").alias("known_words"))
    )
    # Sum as decimals so that floating-point summation order cannot affect ties.
    evidence = (
        words.join(model, "word")
        .groupBy("name", "category", "examples")
        .agg(
            F.sum(log1p(col("count") / SMOOTHING).cast("decimal(18,12)")).alias(
                "evidence"
            )
        )
    )
    example_count = col("examples")
    score = (
        log(example_count)
        + col("evidence")
        - col("known_words") * log(example_count + PRIOR_EXAMPLES)
    )
    predictions = (
        evidence.join(known_word_counts, "name")
        .groupBy("name")
        .agg(F.max(struct(score, "category"))["category"].alias("best"))
    )
    fallback = lit(most_frequent.category if most_frequent else None).cast("string")
    predicted = coalesce("best", fallback).alias("predicted_category")
    return normalized.join(
        prepare_for_skew_join(predictions, "name"), "name", "left"
    ).select(*products.columns, predicted)
