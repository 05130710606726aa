"""Sources and start-up helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanmill.operators.frames import union_all
from loanmill.session import WIDE_ROW_SETTINGS, default_settings, is_local
from loanmill.sources.schemas import LOANS_RAW, to_ddl

# Use RocksDB because state holds a row per loan, far more than fits on the heap. Changelog
# checkpointing keeps checkpoint cost proportional to the batch size.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    ``checkpoint`` is a durable shared folder, unique to the query, used to resume after a restart.
    With a trigger ``interval`` such as '30 seconds' the query runs until stopped; otherwise it
    processes the available data and terminates. ``clock`` supplies each batch's run timestamp.
    """

    checkpoint: str
    interval: str | None = None
    clock: Callable[[], datetime] = utc_now


def read_bronze_stream(
    spark: SparkSession, *paths: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Bronze rows from the Parquet files under the given folders or glob patterns."""
    reader = spark.readStream.schema(to_ddl(LOANS_RAW))
    reader = reader.options(recursiveFileLookup="true", maxFileAge="36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return union_all(reader.parquet(str(path)) for path in paths)


def start(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of ``df`` and its batch ID.

    Settings explicitly configured on the session take precedence over the defaults.
    """
    spark = df.sparkSession
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(options.checkpoint))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
    }
    with default_settings(
        spark, _STATE_STORE_CONFIG | shuffle_config | WIDE_ROW_SETTINGS
    ):
        return writer.start()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return one partition per core, or at least Spark's default 200 on a cluster, which may grow."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, 200)
