"""Compute document lengths in flat token files that have separator tokens but no index.

Each file is split into blocks that are scanned for the separator independently. A prefix scan over
one summary row per block then gives each block the number of preceding documents and the start
offset of its first document. Documents can therefore span any number of blocks, and a single large
file is read in parallel by all executors.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgauge.llm.batches import make_table_builder
from millgauge.sources.folders import materialize

_BLOCKS_PER_TASK = 8
_BLOCKS_PER_GROUP = 1024


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of matching files without opening them."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    return (
        reader.option("recursiveFileLookup", True)
        .load(directory)
        .select("path", "length")
    )


def _scan(
    files: DataFrame, separator: int, dtype: np.dtype, tokens_per_block: int
) -> DataFrame:
    """Find each block's document ``ends``: separator offsets, plus EOF if it has no separator."""
    schema = "path string, file_tokens bigint, block bigint, ends array<bigint>"
    build_table = make_table_builder(schema)

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_tokens, block in zip(*batch.to_pydict().values()):
                offset = block * tokens_per_block
                n_tokens = min(tokens_per_block, file_tokens - offset)
                file_system, file_path = FileSystem.from_uri(
                    quote(path.replace("s3a:", "s3:"), "/:@")
                )
                with file_system.open_input_file(file_path) as file:
                    data = file.read_at(
                        n_tokens * dtype.itemsize, offset * dtype.itemsize
                    )
                is_end = np.frombuffer(data, dtype, n_tokens) == separator
                is_end = np.append(
                    is_end, offset + n_tokens == file_tokens and not is_end[-1]
                )
                table = build_table(
                    [[path], [file_tokens], [block], [offset + np.flatnonzero(is_end)]]
                )
                yield from table.to_batches()

    n_blocks = F.expr(f"(file_tokens - 1) DIV {tokens_per_block:d} + 1")
    file_sizes = (
        files.filter(F.col("path").isNotNull() & (F.col("length") >= dtype.itemsize))
        .groupBy("path")
        .agg(F.expr(f"max(length) DIV {dtype.itemsize}").alias("file_tokens"))
    )
    n_partitions = max(
        (file_sizes.agg(F.sum(n_blocks)).first()[0] or 0) // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = file_sizes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return blocks.repartition(n_partitions, "path", "block").mapInArrow(
        find_document_ends, schema
    )


def _running_aggregates(
    partition_cols: list[str], order_col: str
) -> tuple[Column, Column]:
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_documents = F.sum("n_ends").over(preceding)
    next_start = F.max("last_end").over(preceding) + 1
    return F.coalesce(n_documents, F.lit(0)), F.coalesce(next_start, F.lit(0))


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the index (``n_before``) and offset (``open_start``) of each block's first document.

    Both are relative to the file. The prefix scan has two levels, within and across groups of
    blocks, so no single task has to process a row for every block of a file.
    """
    block_summaries = blocks.select(
        "path",
        "block",
        F.expr(f"block DIV {_BLOCKS_PER_GROUP}").alias("stretch"),
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    n_before_group, group_start = _running_aggregates(["path"], "stretch")
    n_within_group, start_within_group = _running_aggregates(
        ["path", "stretch"], "block"
    )
    group_offsets = (
        block_summaries.groupBy("path", "stretch")
        .agg(F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end"))
        .select(
            "path",
            "stretch",
            n_before_group.alias("n_far"),
            group_start.alias("start_far"),
        )
    )
    return block_summaries.join(group_offsets, ["path", "stretch"]).select(
        "path",
        "block",
        (F.col("n_far") + n_within_group).alias("n_before"),
        F.greatest("start_far", start_within_group).alias("open_start"),
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    tokens_per_block: int = 4 << 20,
) -> DataFrame:
    """Return one row per document in ``files``, the output of :func:`list_token_files`.

    The columns are ``path``, ``doc_index`` (zero-based per file), ``first_token``, ``n_tokens``
    (excluding the separator) and ``is_terminated`` (false for tokens after a file's last
    separator). Consecutive separators produce an empty document. Empty files, null paths or lengths
    and trailing partial tokens are skipped, and duplicate paths are read once. Executors open the
    files through PyArrow.
    """
    scanned = _scan(files, separator, np.dtype(dtype), tokens_per_block)
    blocks = materialize(scanned.filter(F.size("ends") > 0))

    def build_document(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1) + 1, "open_start")
        return F.struct(
            (F.col("n_before") + index).alias("doc_index"),
            start.alias("first_token"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("is_terminated"),
        )

    blocks_with_offsets = blocks.join(_compute_block_offsets(blocks), ["path", "block"])
    return blocks_with_offsets.select(
        "path", F.inline(F.transform("ends", build_document))
    )
