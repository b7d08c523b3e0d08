"""Product analytics: best sellers, stock balances and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmart.functions.aggregates import safe_ratio, total
from starmart.operators.conform import union_all
from starmart.operators.pairs import find_frequent_pairs
from starmart.operators.ranking import top_n_per_group
from starmart.operators.skew import prepare_for_skew_join
from starmart.plans.feed_view import FeedView
from starmart.plans.measures import QUANTITY, REVENUE
from starmart.plans.views import FactView, Star, TableView
from starmart.schema import FACT_PURCHASES, FACT_SALES
from starmart.scratch import checkpoint, stage


def top_products_per_category(sales: FactView, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue per year and non-null category, with their share of its revenue."""
    group_cols = ["year", "category"]
    totals = sales.totals(
        [*group_cols, "product_key", "product_name"], {"revenue": REVENUE}
    )
    products = checkpoint(totals.where("category IS NOT NULL"))
    categories = products.groupBy(*group_cols).agg(
        F.sum("revenue").alias("category_revenue")
    )
    ranked = top_n_per_group(
        products, n, group_cols, [desc("revenue"), "product_key"]
    ).join(categories, group_cols)
    share = safe_ratio(col("revenue"), col("category_revenue"), 100).alias("share_pct")
    return ranked.select(
        *group_cols,
        "rank",
        col("product_key").alias("product_id"),
        "product_name",
        "revenue",
        share,
    )


def stock_balance_by_month(star: Star) -> DataFrame:
    """Compute units purchased and sold, running balance and `needs_reorder` per product and month with movements."""
    movements = union_all(
        star.view(fact).contributions(
            ["product_key", "month_start"], {direction: QUANTITY}
        )
        for fact, direction in ((FACT_PURCHASES, "purchased"), (FACT_SALES, "sold"))
    )
    monthly = movements.groupBy("product_key", "month_start").agg(
        total("purchased", "bigint").alias("purchased"),
        total("sold", "bigint").alias("sold"),
    )
    product_window = Window.partitionBy("product_key").orderBy("month_start")
    balances = monthly.withColumn(
        "balance", F.sum(col("purchased") - col("sold")).over(product_window)
    )
    return (
        TableView(star, balances, "month_start")
        .with_attributes("reorder_level")
        .selectExpr(
            "product_key AS product_id",
            "month_start",
            "purchased",
            "sold",
            "balance",
            "coalesce(balance <= reorder_level, false) AS needs_reorder",
        )
    )


def products_bought_together(sales: FeedView, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with per-product order counts and lift."""
    order_items = sales.select("source_system", "order_id", "product_key").distinct()
    basket_id_expr = "shiftleft(order_id, 1) + int(source_system = 'B') AS basket"
    basket_items = stage(order_items.selectExpr(basket_id_expr, "product_key AS item"))
    order_count = basket_items.select("basket").distinct().count()
    item_counts = prepare_for_skew_join(
        basket_items.groupBy("item").count(), "item"
    ).select("item", "count")
    return (
        find_frequent_pairs(basket_items, min_orders)
        .toDF("product_a", "product_b", "pair_orders")
        .join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            f"double(pair_orders) * {order_count} / (double(orders_a) * orders_b) AS lift",
        )
    )
