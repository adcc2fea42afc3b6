"""Read and write the landing folder, which holds the sites' raw ``SITE/TABLE.csv`` files."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from millgauge.operators.joins import lookup
from millgauge.operators.rows import union_by_name
from millgauge.session import clone_session
from millgauge.settings import WHOLE_FILE_BYTES
from millgauge.sources.csv_records import (
    split_files_into_records,
    assemble_records_from_lines,
)
from millgauge.sources.folders import (
    escape_glob,
    exists,
    to_uri,
    list_input_files,
    make_folder,
)

_PART, _GZIP = "part-", ".gz"

# File systems limit names to 255 bytes. Longer names are split into subfolders with this separator.
_MAX_NAME_BYTES, _FOLD = 200, "%/%"


def _encode_path_name(name: str) -> str:
    encoded = quote(name, safe="")
    if encoded.startswith((".", "_")):
        encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
    chunk_ends = reversed(range(len(encoded), 0, -_MAX_NAME_BYTES))
    return _FOLD.join(
        encoded[max(end - _MAX_NAME_BYTES, 0) : end] for end in chunk_ends
    )


def land_files(files_df: DataFrame, landing: str) -> None:
    """Write each row of an ``export_files`` table, unchanged, to ``landing/folder/file_name``.

    Names are percent-encoded and split into chunks to prevent path traversal, hidden files and
    overlong names. A file with a duplicate name goes to the subfolder ``@file_id``.
    Executors write the files. Each file becomes visible only when complete, and task retries are
    idempotent.
    """
    spark = files_df.sparkSession
    make_folder(spark, landing)
    # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
    landing_uri = re.sub(r"\As3[an]:", "s3:", to_uri(spark, landing))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for file in batch.to_pylist():
                duplicate_dir = f"@{file['file_id']}" if file["is_namesake"] else ""
                parts = (
                    root,
                    _encode_path_name(file["folder"]),
                    duplicate_dir,
                    _encode_path_name(file["file_name"]) or "%",
                )
                path = "/".join(filter(None, parts))
                folder = path.rpartition("/")[0]
                temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as sink:
                    sink.write(file["content"] or b"")
                file_system.move(temp_path, path)
            yield batch.select(["file_id"])

    path_cols = ["folder", "file_name"]
    path_stats_df = files_df.groupBy(*path_cols).agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("n")
    )
    flagged_df = lookup(files_df, path_stats_df.filter("n > 1"), path_cols).selectExpr(
        "file_id",
        *path_cols,
        "binary(content) AS content",
        "file_id > first_id AS is_namesake",
    )
    flagged_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to list many small files with one task per core.

    By default, Spark starts a task per path and fetches its block locations. The result of such a
    task is many times larger than the file name and size that it contains.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.sources.ignoreDataLocality": True,
    }
    return clone_session(spark, settings)


class Delivery:
    """Reader for all CSV files under a landing folder (recursively), or only the given ``paths``.

    A small file is split into records by the task that reads it. A file larger than
    ``spark.millgauge.wholeFileBytes`` is read in parallel blocks and staged in scratch space.
    With ``part_folders``, ``TABLE.csv`` may also be a folder of ``part-*.csv`` files, as written by
    Spark. These may be gzipped (``part-*.csv.gz``), in which case the threshold applies to their
    uncompressed size. A large gzipped file is read line by line, but by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        paths: Sequence[str] = (),
        part_folders: bool = False,
    ):
        if not exists(spark, landing):
            raise FileNotFoundError(f"There is no landing folder {landing}.")
        self._spark = create_listing_session(spark)
        self.landing = landing
        self._part_folders = part_folders
        self._depth = (
            len(PurePosixPath(urlsplit(to_uri(spark, landing)).path).parts) - 1
        )
        self._patterns = [escape_glob(path) for path in paths or [landing]]
        self._limit = WHOLE_FILE_BYTES.get(spark)
        self._files = self._reader().format("binaryFile").load(self._patterns)

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file with its ``table_name``. Unlike a scan, this includes empty files."""
        files_df = list_input_files(self._files)
        return files_df.select(self._table_name(F.col("path")).alias("table_name"))

    def require_files(self, *tables: str) -> None:
        """Raise ``FileNotFoundError`` if there are no CSV files, or none for any of ``tables``."""
        files_df = (
            self.listing.filter(F.col("table_name").isin(*tables))
            if tables
            else self.listing
        )
        if files_df.isEmpty():
            expected = "CSV file of a source table" if tables else "CSV file"
            raise FileNotFoundError(f"There is no {expected} under {self.landing}.")

    def _table_name(self, path: Column) -> Column:
        if self._part_folders:
            path = F.regexp_replace(path, rf"(?<=\.csv)/{_PART}[^/]*\z", "")
        name = _percent_decode(F.substring_index(_rejoin_split_names(path), "/", -1))
        return F.regexp_replace(name, r"\.csv\z", "")

    def records(self, *tables: str) -> DataFrame:
        """Return the records of ``tables`` (default: all) with their ``path`` and ``table_name``.

        A downstream filter on ``table_name`` prunes the files of other tables from the scan.
        """
        path = F.col("_metadata.file_path")
        file_cols = (path.alias("path"), self._table_name(path).alias("table_name"))
        is_selected = self._table_name(path).isin(*tables) if tables else F.lit(True)
        is_large = F.col("_metadata.file_size") > self._limit
        is_gzipped = path.endswith(_GZIP)
        plain_files_df = self._files.filter(is_selected & ~is_large & ~is_gzipped)
        small_files_df = plain_files_df.select(
            *file_cols, F.col("content").cast("string")
        )
        if self._part_folders:
            is_large |= path.isin(
                self._large_when_unzipped(is_selected & ~is_large & is_gzipped)
            )
            whole_text_df = self._reader().text(self._patterns, wholetext=True)
            decompressed_df = whole_text_df.filter(is_selected & ~is_large & is_gzipped)
            small_files_df = small_files_df.union(
                decompressed_df.select(*file_cols, "value")
            )
        record_dfs = [split_files_into_records(small_files_df)]
        if not self._files.filter(is_selected & is_large).select("path").isEmpty():
            large_files_df = (
                self._reader()
                .text(self._patterns, lineSep="\n")
                .filter(is_selected & is_large)
            )
            lines_df = large_files_df.select(
                *file_cols,
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("line_no"),
                F.col("value").alias("line"),
            )
            record_dfs.append(assemble_records_from_lines(lines_df))
        return union_by_name(record_dfs)

    def site_folder(self) -> Column:
        """Return the parent folder of ``path``, relative to the landing folder."""
        landing_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{self._depth}}}"
        folder_pattern = landing_pattern + r"(.*?)(?:/@-?\d+)?/[^/]+\z"
        encoded_folder = F.substr(F.regexp_extract("path", folder_pattern, 1), F.lit(2))
        return _percent_decode(_rejoin_split_names(encoded_folder))

    def _large_when_unzipped(self, condition: Column) -> list[str]:
        """Return paths of gzip files whose uncompressed size (last 4 bytes) exceeds the limit."""
        size_hex = F.hex(
            F.concat(*(F.substring("content", -offset, 1) for offset in range(1, 5)))
        )
        files_df = self._files.filter(
            condition & (F.conv(size_hex, 16, 10).cast("bigint") > self._limit)
        )
        return [
            row.file_path for row in files_df.select("_metadata.file_path").collect()
        ]

    def _reader(self) -> DataFrameReader:
        glob_filter = (
            f"{{*.csv,{_PART}*.csv{_GZIP}}}" if self._part_folders else "*.csv"
        )
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_filter
        )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _rejoin_split_names(uri: Column) -> Column:
    """Decode a URI reported by Spark and rejoin the long names that :func:`land_files` split."""
    return F.replace(_percent_decode(uri), F.lit(_FOLD))
