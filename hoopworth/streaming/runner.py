"""Run streaming queries that write to warehouse tables.

No stream uses a watermark, because late rows must always be counted. Checkpoints
are stored in ``<warehouse>/_checkpoints/<stream>``, so a job rerun on the same warehouse
resumes with the unprocessed files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopworth.scratch import materialize_and_count, scratch_scope
from hoopworth.sources.inputs import read_input, stream_input
from hoopworth.sources.pages import repartition_pages
from hoopworth.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum number of files per micro-batch, and the trigger interval.

    By default the stream stops after processing the files available at startup. With an ``interval``
    such as ``"1 minute"`` it keeps polling for new files.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def stream_pages(
    spark: SparkSession,
    data_dir: str,
    trigger_config: TriggerConfig,
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Return a stream of fetched pages, optionally filtered by kind and repartitioned as needed for parsing."""
    pages_df = stream_input(
        spark, data_dir, "stat_pages", trigger_config.files_per_batch
    )
    if kinds is not None:
        pages_df = pages_df.filter(col("kind").isin(*kinds))
    return repartition_pages(pages_df, like=read_input(spark, data_dir, "stat_pages"))


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and the ``run_id`` to use for its writes.

    After a failure Spark replays the last batch with the same ID, so each table commits it exactly once.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Reading the batch back in the caller's session evaluates it only once and re-enables
            # adaptive query execution, which stateful streams disable.
            materialized_df, n_rows = materialize_and_count(
                batch_df, reader=warehouse.spark
            )
            if n_rows:
                process_batch(materialized_df, f"{name}-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
