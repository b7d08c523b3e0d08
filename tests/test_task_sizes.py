"""Tests that tasks which sort or group order lines grow in number, not in size, as the input grows."""

from starmart.plans.measures import QUANTITY
from starmart.plans.star import build_landing_sales_view
from tests.landings import line, order
from tests.test_scaling import count_rows_per_partition


def test_line_to_header_join_has_bounded_partition_size(spark, shop, monkeypatch):
    monkeypatch.setattr("starmart.session.ROWS_PER_TASK", 200, raising=False)
    ids = range(1, 300 * spark.sparkContext.defaultParallelism)
    sales_view = build_landing_sales_view(
        spark,
        shop(a_orders=list(map(order, ids)), a_order_details=list(map(line, ids, ids))),
    )
    partition_sizes = count_rows_per_partition(
        sales_view.contributions(["product_key", "month_start"], {"sold": QUANTITY})
    )
    assert sum(partition_sizes) == len(ids) + 1 and max(partition_sizes) <= 200
