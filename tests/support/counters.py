"""Input and shuffle row counts for the Spark stages run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def counting(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield a `StageMetrics` that is populated on exit with totals for all stages that ran during the block."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
