"""Split each streaming fetch into batches with a per-partition message limit.

Spark's sources limit a fetch by whole files, or by a total that hot partitions consume most of. The limit is therefore
enforced here, after fetching, in the same way for every source.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, row_number, shiftright

from airtally.operators.ordered import OrderedGroups
from airtally.session import default_settings
from airtally.sources.tables import PARTITION
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import materialize_with_cleanup, materialize

# Messages are numbered within blocks of 2^15 offsets to spread a hot partition across many tasks.
_BLOCK_BITS = 15
# A batch is a few contiguous row ranges in the queue. Small Parquet pages let a scan skip the rows between them.
_QUEUE_SETTINGS = {"parquet.page.row.count.limit": "500"}


def get_max_partition_size(messages: DataFrame, count_column: str | None = None) -> int:
    """Return the message count of the largest partition, summing `count_column` if given or else counting rows."""
    size = F.sum(count_column) if count_column else count("*")
    return (
        messages.groupBy(*PARTITION)
        .agg(size.alias("size"))
        .agg(F.max("size"))
        .first()[0]
        or 0
    )


@dataclass(frozen=True, order=True)
class BatchSplit:
    """Describes how one fetch is split, including its first batch number. An `allowance` of 0 disables splitting.

    `blocks` holds the message counts used to plan the split. A split restored from its marker must recompute them.
    """

    fetch_no: int
    allowance: int
    first_batch: int
    batches: int
    blocks: DataFrame | None = field(default=None, compare=False)

    def apply(self, fetch: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Yield each batch's number and messages, taking up to `allowance` messages per partition in offset order."""
        if self.batches == 1:
            yield self.first_batch, fetch
            return

        def with_batch_index() -> DataFrame:
            block_counts = (
                _count_messages_per_block(fetch) if self.blocks is None else self.blocks
            )
            batch_index = call_function("div", col("place") - 1, lit(self.allowance))
            return _with_row_numbers(fetch, block_counts).select(
                *fetch.columns, batch_index.alias("turn")
            )

        with default_settings(fetch.sparkSession, _QUEUE_SETTINGS):
            queue = materialize_with_cleanup(fetch.sparkSession, with_batch_index)
        for batch_index in range(self.batches):
            yield self.first_batch + batch_index, queue.filter(
                col("turn") == batch_index
            ).select(*fetch.columns)


class Throttle:
    """Plans each fetch's split and checkpoints it in `folder`, so a replay reuses it even if `allowance` changes."""

    def __init__(self, folder: HadoopPath, allowance: int | None):
        self._folder = folder
        self._allowance = allowance or 0
        self._own_note: HadoopPath | None = None
        self._last = max(
            (BatchSplit(*map(int, name.split("-"))) for name in folder.child_names()),
            default=None,
        )

    def cut(self, fetch: DataFrame, fetch_no: int) -> BatchSplit:
        """Return the split for this fetch. Batch numbers continue from the previous fetch."""
        if self._last and self._last.fetch_no == fetch_no:
            return self._last
        block_counts, num_batches = None, 1
        if self._allowance:
            block_counts = materialize(_count_messages_per_block(fetch))
            num_batches = max(
                -(-get_max_partition_size(block_counts, "messages") // self._allowance),
                1,
            )
        first_batch = (
            self._last.first_batch + self._last.batches if self._last else fetch_no
        )
        self._last = BatchSplit(fetch_no, self._allowance, first_batch, num_batches)
        # The split is encoded in the marker directory's name, so it cannot be partially written.
        marker = (
            self._folder / f"{fetch_no}-{self._allowance}-{first_batch}-{num_batches}"
        )
        marker.make_folder()
        if self._own_note:
            self._own_note.delete()
        self._own_note = marker
        return replace(self._last, blocks=block_counts)


def _with_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))


def _count_messages_per_block(messages: DataFrame) -> DataFrame:
    """Count `messages` per partition and offset `block`."""
    return (
        _with_block(messages)
        .groupBy(*PARTITION, "block")
        .agg(count("*").alias("messages"))
    )


def _with_row_numbers(messages: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Add `place`, the 1-based row number per partition: the row number in the block plus earlier blocks' counts."""
    block_keys = [*PARTITION, "block"]
    totals = OrderedGroups.by_position(
        block_counts, PARTITION, "block"
    ).with_running_total("through", col("messages"))
    return (
        _with_block(messages)
        .withColumn(
            "in_block",
            row_number().over(Window.partitionBy(*block_keys).orderBy("msg_offset")),
        )
        .join(totals, block_keys)
        .withColumn("place", col("through") - col("messages") + col("in_block"))
    )
