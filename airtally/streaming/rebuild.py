"""Backfill totals from the archive, then cut over to the live topics without gaps or double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from airtally.records import offsets
from airtally.reports.indicators import MEASURE_COLUMNS, with_measures, sum_measures
from airtally.sources.tables import PARTITION
from airtally.storage.store import Change, Store
from airtally.storage.table import Table
from airtally.streaming.job import ProvinceStreamJob, Subscription, cached

REBUILT_TOTALS = Table(
    "rebuilt_totals",
    f"day string, province string, {MEASURE_COLUMNS}, from_archive bigint, from_stream bigint",
    key=("day", "province"),
    partition_by="day",
)
ARCHIVED_OFFSETS = Table(
    "archived_offsets",
    "topic string, partition_no int, until_offset bigint",
    key=PARTITION,
)
HANDOVERS = Table(
    "handovers",
    "topic string, partition_no int, until_offset bigint, first_live_offset bigint, missing_offsets bigint",
    key=PARTITION,
)


class ArchiveThenLive(ProvinceStreamJob):
    """Aggregates the five measures by day and province, first from the `archived` messages, then from the live stream.

    The archive is replayed once, up to its end offsets at the first startup. Each partition then resumes from its
    archived end offset, so a message present in both sources is counted once and attributed to the archive.
    """

    name = "archive-then-live"

    def __init__(
        self,
        subscription: Subscription,
        store: Store,
        province_names: DataFrame,
        archived: DataFrame,
    ):
        super().__init__(subscription, store, province_names)
        self._archived = archived

    def totals(self) -> DataFrame:
        """Return the stored totals, with order counts by source in `from_archive` and `from_stream`."""
        return self.store.read(REBUILT_TOTALS)

    def gaps(self) -> DataFrame:
        """Return partitions with missing, possibly expired, offsets between the archive and the first live message."""
        return self.store.read(HANDOVERS).filter(col("missing_offsets") > 0)

    def _prepare(self) -> None:
        # Pin the end offsets first, so the replay cannot run past them if the archive grows during a failed startup.
        self.store.seed(ARCHIVED_OFFSETS, offsets.compute_end_offsets(self._archived))
        replayed = offsets.filter_consumed(
            self._archived, self.store.read(ARCHIVED_OFFSETS)
        )
        self._add(replayed, "from_archive", Change("archive"))

    def _rows(self) -> DataFrame:
        return self.subscription.messages(skip_to=self.store.read(ARCHIVED_OFFSETS))

    def _process(self, batch: DataFrame, change: Change) -> None:
        archived_offsets = self.store.read(ARCHIVED_OFFSETS)
        min_offset = F.min("first_live_offset").alias("first_live_offset")

        def merge_handovers(stored: DataFrame, new: DataFrame) -> DataFrame:
            bounds = (
                stored.unionByName(new)
                .groupBy(*PARTITION)
                .agg(min_offset)
                .join(archived_offsets, list(PARTITION))
            )
            return bounds.withColumn(
                "missing_offsets",
                greatest(bounds.first_live_offset - bounds.until_offset, lit(0)),
            )

        self._add(offsets.unread(batch, archived_offsets), "from_stream", change)
        self.store.merge(
            HANDOVERS,
            batch.withColumnRenamed("msg_offset", "first_live_offset"),
            merge_handovers,
            change,
        )

    def _add(self, messages: DataFrame, source_column: str, change: Change) -> None:
        counters = {
            "from_archive": lit(0),
            "from_stream": lit(0),
            source_column: col("total"),
        }
        with cached(
            sum_measures(
                with_measures(self._orders(messages)), "day", "province"
            ).withColumns(counters)
        ) as totals:
            self.store.increment(REBUILT_TOTALS, totals, change)
