"""Join streams of purchase lines and their headers, which may arrive in either order.

A header may be arbitrarily late, so Spark's stream-stream join would keep every line in state indefinitely and
send all lines of a large order to one task. Instead, headers and pending lines are stored range-partitioned by order
id. A micro-batch reads only the partitions of its own orders, and a pending line is retried only when its header arrives.
"""

from __future__ import annotations

from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.operators.conform import drop_incomplete
from starmart.operators.hot_keys import (
    MIN_COUNTED_HOT_ROWS,
    two_sided_salted_join,
    measure_salt_factors,
)
from starmart.operators.keysets import build_key_set
from starmart.plans.feeds import PURCHASES, read_order_details, read_order_headers
from starmart.schema import FACT_PURCHASES
from starmart.scratch import cached
from starmart.sources.exports import Sources
from starmart.sources.ranges import RangePartitionedTable
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import Inbox, start_export_stream

MATCHED_LINES = "matched_purchase_lines"
PENDING_LINES = "waiting_purchase_lines"
SEEN_HEADERS = "purchase_headers"


def match_purchase_lines(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Start appending each conformed purchase line to the stored table as soon as its header is available."""
    empty_sources = Sources(store.spark, lambda export: None)
    return start_export_stream(
        inbox,
        [PURCHASES.headers, PURCHASES.details],
        empty_sources,
        store,
        MATCHED_LINES,
        _match_lines_to_headers,
    )


def _match_lines_to_headers(transaction: Transaction, arrived: Sources) -> None:
    new_headers_df = drop_incomplete(
        read_order_headers(arrived, PURCHASES), ["order_id"]
    )
    new_lines_df = drop_incomplete(read_order_details(arrived, PURCHASES), ["order_id"])
    headers_table = RangePartitionedTable.like(
        new_headers_df, transaction, SEEN_HEADERS, "order_id"
    )
    pending_table = RangePartitionedTable.like(
        new_lines_df, transaction, PENDING_LINES, "order_id"
    )
    new_order_ids, candidate_lines_df, _ = run_concurrently(
        arrived.spark,
        lambda: build_key_set(new_headers_df.select("order_id")),
        lambda: pending_table.near(new_headers_df),
        lambda: headers_table.change(new_headers_df, new_headers_df.unionByName),
    )

    retry_df = new_order_ids.keep(candidate_lines_df, "order_id")
    lines_df = new_lines_df.unionByName(retry_df)
    headers_df = headers_table.near(lines_df).withColumn("has_header", lit(True))
    salt_factors = measure_salt_factors(lines_df, ["order_id"], MIN_COUNTED_HOT_ROWS)
    with cached(
        two_sided_salted_join(
            lines_df, headers_df, "order_id", (salt_factors, None), "left"
        )
    ) as joined_df:
        columns = (
            "line_id",
            "order_id AS purchase_order_id",
            *FACT_PURCHASES.value_names,
        )
        transaction.append(
            MATCHED_LINES, joined_df.where("has_header").selectExpr(*columns)
        )
        unmatched_df = joined_df.where("has_header IS NULL").select(*lines_df.columns)
        pending_table.change(
            unmatched_df.unionByName(retry_df),
            lambda df: new_order_ids.drop(df, "order_id").unionByName(unmatched_df),
        )
