"""Update the product master from a stream of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.deliveries.products import (
    PRODUCT_MASTER,
    merge_into_master,
    conform_product_records,
    initialize_product_master,
)
from starmart.sources.exports import Sources
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import Inbox, start_batch_stream


def keep_product_master_current(
    inbox: Inbox, store: TableStore, sources: Sources
) -> StreamingQuery:
    """Start upserting incoming product files into the master, which is initialized from the catalogues in `sources`.

    Unreadable files are skipped, and a late-arriving file never overwrites newer values.
    """
    with store.transaction() as transaction:
        initialize_product_master(transaction, sources)

    def upsert_products(transaction: Transaction, batch_df: DataFrame) -> None:
        merge_into_master(transaction, conform_product_records(batch_df, sources))

    return start_batch_stream(
        inbox.stream("export_files"),
        store,
        PRODUCT_MASTER,
        upsert_products,
        inbox.every,
    )
