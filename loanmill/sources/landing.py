"""Read the landing folder's file listing and file lines as DataFrames."""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from loanmill.functions.csv_lines import is_csv_name
from loanmill.functions.expressions import literal, is_in
from loanmill.session import create_scratch_folder
from loanmill.sources.filesystem import FileSystem, to_arrow_uri

_CSV_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[cC][sS][vV]",
    # On a local disk, Hadoop's checksum file lookup fails if the file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Paths that Spark's readers may treat as hidden and skip.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_/"


class LandingFolder:
    """A landing zone that receives complete files.

    A file's name is its path relative to ``base_path`` (by default the folder's parent), e.g.
    ``landing/loans_01.csv``. All files are included, regardless of name. Spark's readers skip
    paths with a segment that starts with ``_`` or ``.``, so executors copy these hidden files to
    the shared folder, where they are read and reported under their original names.

    With ``exact_width``, lines with too few or too many fields are rejected instead of loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base_path: str | None = None,
        exact_width: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.exact_width = exact_width
        self._files = FileSystem(spark, self.path)
        folder = self._files.absolute_path(self.path)
        if base_path is None:
            base_folder = posixpath.dirname(folder)
        else:
            base_folder = self._files.absolute_path(str(base_path))
        self._folder = f"{folder.rstrip('/')}/"
        self._name_prefix = self._folder[len(base_folder.rstrip("/")) + 1 :]

    def listing(self, poll_time: datetime) -> DataFrame:
        """List all files, regardless of type or size, with ``poll_time`` as their arrival time."""
        return self._all_files().selectExpr(
            "file_name",
            f"{literal(poll_time)} AS arrived_at",
            "CAST(NULL AS TIMESTAMP_NTZ) AS removed_at",
        )

    def csv_files(self) -> DataFrame:
        """List each CSV's ``file_name``, ``size_bytes`` and ``is_hidden`` without opening it."""
        return self._all_files().filter(is_csv_name("file_name"))

    def lines(self, files: Sequence[Row]) -> DataFrame:
        """Read the lines of a non-empty subset of ``csv_files``. No other file is opened."""
        lines = self._visible_lines(
            self.spark.read.options(**_CSV_READ_OPTIONS).text(self.path)
        )
        lines = lines.filter(is_in("file_name", (file.file_name for file in files)))
        hidden_names = [file.file_name for file in files if file.is_hidden]
        return lines.union(self._copied_lines(hidden_names)) if hidden_names else lines

    def line_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream the lines of non-hidden CSV files as they arrive."""
        reader = self.spark.readStream.options(
            **_CSV_READ_OPTIONS, maxFilesPerTrigger=max_files_per_batch
        )
        # Copies often keep their old modification time; by default Spark would skip week-old files.
        return self._visible_lines(
            reader.option("maxFileAge", "36500d").text(self.path)
        )

    def _all_files(self) -> DataFrame:
        rel_path = f"substr(path, {len(self._folder) + 1})"
        return self._files.all_files(self.path).selectExpr(
            self._file_name(rel_path),
            "size_bytes",
            f"{_is_hidden(rel_path)} AS is_hidden",
        )

    def _visible_lines(self, text_df: DataFrame) -> DataFrame:
        rel_path = _relative_path(self._folder)
        return self._lines(text_df.filter(f"NOT {_is_hidden(rel_path)}"), rel_path)

    def _copied_lines(self, file_names: Sequence[str]) -> DataFrame:
        """Read hidden files from staged copies, with 'x' prefixed to every path segment."""
        staging_dir = create_scratch_folder(self.spark, "hidden-files")
        source_uri = to_arrow_uri(self.spark, self.path)
        target_uri = to_arrow_uri(self.spark, staging_dir)

        def copy_file(rel_path: str) -> None:
            source_fs, source_root = fs.FileSystem.from_uri(source_uri)
            target_fs, target_root = fs.FileSystem.from_uri(target_uri)
            temp_path = f"{target_root}/_{uuid.uuid4().hex}"
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{rel_path}"
                ) as input_stream,
                target_fs.open_output_stream(temp_path) as output_stream,
            ):
                shutil.copyfileobj(input_stream, output_stream, 1 << 20)
            final_path = f"{target_root}/x{rel_path.replace('/', '/x')}"
            target_fs.create_dir(posixpath.dirname(final_path))
            target_fs.move(temp_path, final_path)

        rel_paths = [name.removeprefix(self._name_prefix) for name in file_names]
        self.spark.sparkContext.parallelize(rel_paths, len(file_names)).foreach(
            copy_file
        )
        staged_path = _relative_path(
            f"{FileSystem(self.spark, staging_dir).absolute_path(staging_dir)}/x"
        )
        text_df = self.spark.read.options(**_CSV_READ_OPTIONS).text(staging_dir)
        return self._lines(text_df, f"replace({staged_path}, '/x', '/')")

    def _lines(self, text_df: DataFrame, rel_path: str) -> DataFrame:
        return text_df.selectExpr(
            self._file_name(rel_path),
            "_metadata.file_size AS size_bytes",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )

    def _file_name(self, rel_path: str) -> str:
        return f"concat({literal(self._name_prefix)}, {rel_path}) AS file_name"


def _is_hidden(rel_path: str) -> str:
    return f"(concat('/', {rel_path}) RLIKE r'{_HIDDEN_PATH_PATTERN}')"


def _relative_path(prefix: str) -> str:
    """Build SQL that strips ``prefix`` from the absolute path of each row's source file."""
    encoded_path = "regexp_replace(_metadata.file_path, r'^[^/]*+(//[^/]*+)?', '')"
    return f"substr(url_decode(replace({encoded_path}, '+', '%2B')), {len(prefix) + 1})"


def with_positions(lines: DataFrame) -> DataFrame:
    """Add each line's zero-based ``position`` within its input split, and an ``is_header`` flag.

    Apply this directly after reading. Large files are read in splits by many tasks, and Spark's
    text source does not number lines. A window function would shuffle all the text, so an iterator
    UDF counts lines in read order instead. Only a 64-bit split hash per line is sent to Python.
    """

    @arrow_udf("long")
    def count_within_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_split, line_count = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            positions = []
            for run in np.split(
                split_ids, np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
            ):
                start = line_count if run[0] == current_split else 0
                current_split = run[0]
                line_count = start + len(run)
                positions.append(np.arange(start, line_count))
            yield pa.array(np.concatenate(positions))

    # Mark as non-deterministic so predicate pushdown cannot drop lines before they are counted.
    position = count_within_split.asNondeterministic()(
        xxhash64("file_name", "split_start")
    )
    numbered_lines = lines.withColumn("position", position)
    return numbered_lines.selectExpr(
        "*", "split_start = 0 AND position = 0 AS is_header"
    )
