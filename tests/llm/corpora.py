"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ra ti vo pé ñu the an".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two  WORDS",
    "a\x00b \x00 c\u00a0d\u2028e",
    "İstanbul ǅ ß ẞ 漢字かな 🙂🙂 é e\u0301",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "echo " * 400,
    "x" * 70_000,
    "\n" * 5_000,
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate capitalized sentences of synthetic words, with random line breaks between them."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by inserting symbols into prose and sometimes uppercasing it."""
    text = prose(rng, n_words)
    return rng.choice([text.replace(" ", "### "), text.upper().replace(" ", "!! ")])


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, enumerate(texts))


def make_labelled_corpus(
    spark: SparkSession, seed: int, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n`` documents and their quality labels. Every fourth document is low quality."""
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(n)]
    texts = [(prose if label else junk)(rng, rng.randint(60, 200)) for label in labels]
    return documents(spark, texts), table(
        spark, enumerate(labels), "doc_id bigint, quality int"
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' own columns."""
    names = (
        "version",
        "row",
        "box",
        "start",
        "group",
        "token",
        "id",
        "draw",
        "a.b",
        *extra_names,
    )
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus to ``folder`` and return its path. Omitted tables are written empty."""
    schemas = {
        "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
        "labels": "doc_id bigint, quality int",
        "benchmark": "item_id bigint, text string",
        "pages": "page_id bigint, url string, html string",
    }
    for name, ddl in schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), ddl), folder / f"{name}.parquet"
        )
    return str(folder)
