"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8, which Spark accepts but Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a higher-order function uses it."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as top-level columns.

    Wrapping the expression in a generator prevents Spark from inlining it into downstream filters.
    """
    field_names = df.select(struct).schema[0].dataType.names
    struct_df = df.withColumn(field_names[0], F.explode(F.array(struct)))
    return struct_df.withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def pack_extra_columns(df: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``; nest other columns in a struct so they are not overwritten."""
    packed = F.struct("*").withField("text", F.lit(""))
    return df.select("doc_id", "text", packed.alias("box"))


def unpack_extra_columns(df: DataFrame) -> DataFrame:
    """Undo :func:`pack_extra_columns`, restoring column order and keeping the current ``text``."""
    packed = F.col("box").withField("text", F.col("text"))
    return df.select(packed.alias("box")).select("box.*")
