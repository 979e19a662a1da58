"""Streaming ingestion from the topics into the order table."""

from pyspark.sql import DataFrame

from airtally.records import offsets, order_table
from airtally.records.order_table import ORDERS
from airtally.sources.tables import POSITION
from airtally.storage.scratch import materialize
from airtally.storage.store import Change
from airtally.streaming.job import ProvinceStreamJob


class OrderFeed(ProvinceStreamJob):
    """Appends every order to the order table exactly once, so reports do not have to re-parse the messages.

    Another job may already have populated the table. Orders below the table's end offsets at stream startup are
    deduplicated against their day partitions; all other orders need no lookup.
    """

    name = "order-table"
    appends_to = (ORDERS,)
    _held_at_start: DataFrame

    def _prepare(self) -> None:
        self.store.settle(ORDERS)
        self._held_at_start = materialize(
            offsets.compute_end_offsets(order_table.read_topic_orders(self.store))
        )

    def _process(self, batch_df: DataFrame, change: Change) -> None:
        possible_duplicates_df = self._orders(
            offsets.filter_consumed(batch_df, self._held_at_start)
        )
        existing_df = self.store.read(
            ORDERS, ORDERS.partitions_in(possible_duplicates_df)
        )
        self.store.append(
            ORDERS,
            self._orders(batch_df).join(existing_df, list(POSITION), "left_anti"),
            change,
        )
        order_table.extend_coverage(self.store, batch_df, change)
