"""Helpers for running vectorised Arrow and NumPy code in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, spark_partition_id

import loanmill
from loanmill.llm.arrays import to_list_array, from_list_array
from loanmill.llm.rows import text_bytes
from loanmill.llm.texts import TextBatch
from loanmill.session import create_scratch_folder, apply_default_settings
from loanmill.sources.filesystem import FileSystem

# Spark sizes Arrow batches for narrow rows; this limit bounds worker memory on long texts.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_NUM_STRIPES = 256

_prepared_sessions = WeakSet()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship the library to the executors once per SparkContext."""
    apply_default_settings(spark, BATCH_SETTINGS)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_sessions:
            path = f"{create_scratch_folder(spark, 'code')}/loanmill-workers.zip"
            FileSystem(spark, path).write_bytes(path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _prepared_sessions.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(loanmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF that is evaluated only once per row."""
    prepare_session(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        # A task may run several workers at once, so return unused memory to the OS.
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic, or the optimiser duplicates the call in every filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def apply_text_udf(
    spark: SparkSession, func: Callable[[TextBatch], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column in slices. It must return one value per text."""

    def process_slices(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in TextBatch.of(column).slices()]
        )

    return make_arrow_udf(spark, process_slices, return_type)(text_bytes())


def aggregate_corpus_counts(
    documents: DataFrame,
    update_counters: Callable[[np.ndarray, TextBatch], None],
    num_counters: int,
) -> np.ndarray:
    """Return an array of ``num_counters`` counts summed over all documents.

    ``update_counters(counters, texts)`` adds the counts for one slice in place. Each task keeps its
    own counters, which are summed per stripe in groups of 1,000 tasks and then globally. This keeps
    task input from growing with the corpus, and only the totals are collected to the driver.
    """
    prepare_session(documents.sparkSession)
    stripe_width = -(-num_counters // _NUM_STRIPES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in batches:
            for texts in TextBatch.of(batch["text"]).slices():
                update_counters(counters, texts)
        nonzero_indices = np.flatnonzero(counters)
        stripes, lengths = np.unique(
            nonzero_indices // stripe_width, return_counts=True
        )
        offsets = to_list_array(
            lengths, (nonzero_indices % stripe_width).astype(np.int32)
        )
        counts = to_list_array(lengths, counters[nonzero_indices])
        yield pa.record_batch({"stripe": stripes, "places": offsets, "counts": counts})

    def merge_stripe_counts(key: tuple, table: pa.Table) -> pa.Table:
        counters = np.zeros(stripe_width, np.int64)
        np.add.at(
            counters,
            from_list_array(table["places"])[1],
            from_list_array(table["counts"])[1],
        )
        nonzero_indices = np.flatnonzero(counters)
        return pa.table(
            {
                "counter": key[0].as_py() * stripe_width + nonzero_indices,
                "count": counters[nonzero_indices],
            }
        )

    sums = (
        documents.select(text_bytes().alias("text"))
        .mapInArrow(
            count_partition, "stripe long, places array<int>, counts array<long>"
        )
        .withColumn("tasks", floor(spark_partition_id() / 1000))
        .groupBy("stripe", "tasks")
        .applyInArrow(merge_stripe_counts, "counter long, count long")
        .groupBy("counter")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    totals = np.zeros(num_counters, np.int64)
    totals[sums["counter"].to_numpy()] = sums["count"].to_numpy()
    return totals
