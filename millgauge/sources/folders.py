"""Hadoop FileSystem utilities and scratch folder management on shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from millgauge.session import is_local

SCRATCH_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

P = ParamSpec("P")

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. The target must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the same path as :func:`to_absolute_path`, but as a percent-encoded URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, without passing the list through Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


@lru_cache(maxsize=256)
def _read_parquet_schema(
    spark: SparkSession, location: str, modified: int, length: int
) -> StructType:
    return spark.read.parquet(location).schema


def read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, caching its schema per version because inference runs a Spark job.

    If the storage reports no modification time for a folder, the schema is inferred on every read.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    if not (modified := status.getModificationTime()):
        return spark.read.parquet(location)
    schema = _read_parquet_schema(spark, location, modified, status.getLen())
    return spark.read.schema(schema).parquet(location)


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that adds a success marker, regardless of session config."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return df.write.mode("overwrite").options(**options)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SCRATCH_SETTING} to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the cluster's checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise with the session.
    """
    location = f"{_get_scratch_root(spark)}/millgauge-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the context."""
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scratch_folders:
            file_system, path = _resolve_hadoop_path(spark, location)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def _write_and_read_back(df: DataFrame, location: str) -> DataFrame:
    df.write.mode("append").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, computes a shared result once,
    and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession))


def materialized(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a transform to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = args[0].sparkSession
        location = create_scratch_folder(spark)
        with scratch_scope(spark):
            return _write_and_read_back(build(*args, **kwargs), location)

    return wrapper
