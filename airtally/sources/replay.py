"""Replay stored messages into a topic folder in batches, to test stream stops and restarts on real traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size

from airtally.operators.lookup import lookup
from airtally.sources.brokers import FolderBroker
from airtally.sources.tables import PARTITION
from airtally.storage.paths import HadoopPath
from airtally.storage.scratch import materialize, create_scratch_folder


class Replay:
    """Delivers messages unchanged to a `broker` in scratch space, in consecutive offset ranges per partition.

    Batches are roughly equal in size regardless of offset gaps, and are never empty.
    """

    def __init__(self, messages: DataFrame, instalments: int):
        spark = messages.sparkSession
        folder = HadoopPath.of(spark, create_scratch_folder(spark, "replay"))
        pending = folder / "waiting"
        self._topics = folder / "topics"
        self._topics.make_folder()
        self.broker = FolderBroker(spark, str(self._topics))

        quantiles = [i / instalments for i in range(1, instalments)]
        bounds_df = materialize(
            messages.groupBy(*PARTITION).agg(
                percentile_approx("msg_offset", quantiles).alias("ends")
            )
        )
        batch_index = size(F.filter("ends", lambda end: end < col("msg_offset"))).alias(
            "instalment"
        )
        joined_df = lookup(messages, bounds_df, PARTITION, spread_by="msg_offset")
        joined_df.select(*messages.columns, batch_index).write.partitionBy(
            "instalment"
        ).parquet(str(pending))
        self._waiting = [
            pending / name
            for name in pending.child_names()
            if name.startswith("instalment=")
        ]

    @property
    def remaining(self) -> int:
        """The number of batches not yet delivered."""
        return len(self._waiting)

    def deliver_next(self) -> None:
        """Move the next batch into the topic folder."""
        batch_folder = self._waiting.pop(0)
        for name in batch_folder.child_names():
            (batch_folder / name).move_to(
                self._topics / f"{batch_folder.name.partition('=')[2]}-{name}"
            )
