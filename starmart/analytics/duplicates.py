"""Customer entity resolution. The load does not merge records of the same company; these jobs identify them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit

from starmart.functions.text import normalize_company_name, normalize_phone
from starmart.operators.graph import connected_components
from starmart.operators.similarity import find_pairs_within_one_edit
from starmart.operators.skew import prepare_for_skew_join
from starmart.scratch import stage


def match_customers_across_sources(
    customers_a: DataFrame, customers_b: DataFrame
) -> DataFrame:
    """Return pairs of A and B customers in the same city whose normalized names are within edit distance 1.

    Each distinct name is matched once, however many customers share it. Only matches are joined back to customers.
    """

    def select_match_keys(customers: DataFrame) -> DataFrame:
        normalized_name = normalize_company_name("company").alias("text")
        return customers.select(
            "customer_id", col("city").alias("block"), normalized_name
        ).dropna()

    left = select_match_keys(customers_a)
    right = select_match_keys(customers_b)
    return (
        find_pairs_within_one_edit(left, right)
        .join(left.toDF("customer_id_a", "block", "left_text"), ["block", "left_text"])
        .join(
            right.toDF("customer_id_b", "block", "right_text"), ["block", "right_text"]
        )
        .select("customer_id_a", "customer_id_b", "distance")
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return every customer with the `group_id` (smallest ID) and `group_size` of its duplicate group.

    Customers are linked, directly or transitively, by name and city or by phone. Those sharing a match key
    are linked to the smallest ID among them rather than pairwise, so the edge count stays linear.
    """
    name = normalize_company_name("company")
    city = col("city")
    name_and_city = concat(length(city).cast("string"), lit(":"), city, name)
    normalized = stage(
        customers.select(
            "customer_id",
            name_and_city.alias("place"),
            normalize_phone("phone").alias("phone"),
        )
    )
    match_keys = normalized.selectExpr(
        "customer_id", "explode(array(place, phone)) AS trait"
    ).where("trait IS NOT NULL")
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("smallest"), count("*").alias("members")
    )
    edges = match_keys.join(
        prepare_for_skew_join(key_stats.where("members > 1"), "trait"), "trait"
    ).select("customer_id", "smallest")

    components = stage(connected_components(edges).toDF("customer_id", "component"))
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    memberships = components.join(
        prepare_for_skew_join(groups, "component"), "component"
    )
    return normalized.join(memberships, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
