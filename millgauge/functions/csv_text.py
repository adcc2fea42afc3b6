"""Parsing for the source CSV dialect. Each function takes and returns Spark SQL expressions.

Files are comma-delimited UTF-8 with an optional byte-order mark and LF or CRLF line endings. Empty
lines are skipped. A double-quoted field may contain commas, line breaks and escaped (doubled)
quotes. An opening quote is valid only at the start of a field; anywhere else it makes that record
malformed without affecting others. A CR at the end of a file counts as a line ending. Whitespace is
not trimmed, and an empty field is null.

Spark's CSV reader is unsuitable for these files: it maps fields by position although column order
varies by site, accepts ``+5`` as a number, and cannot number the records within a file.
"""

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows at any field length.
_QUOTED_PART = r'"(?:[^"\r\n]++|""|(?!\r?\n?\z)[\r\n])*+"?+'
_RAW_FIELD = rf"(?:{_QUOTED_PART})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf'[^"\r\n]++(?=\r?\n)|(?!\r?(?:\n|\z)){_RAW_FIELD}(?:,{_RAW_FIELD})*+'
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_VALID_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_FIELD_TEXT = r'\G("?)((?<=")(?:[^"]++|"")*+|[^",]*+)\1,'

_VALUE_PATTERNS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def strip_bom(text: str) -> str:
    """Remove the leading byte-order mark, if present."""
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def split_records(content: str) -> str:
    """Split file content into non-empty records, including the header, without line endings."""
    return f"regexp_extract_all({strip_bom(content)}, r'{_RECORD}', 0)"


def has_unclosed_quote(line: str) -> str:
    """Check whether ``line``, read as the start of a record, ends inside a quoted field."""
    return f"""contains({line}, '"') AND {line} RLIKE r'{_ENDS_IN_QUOTES}'"""


def split_fields(record: str) -> str:
    """Split a record into still-escaped fields; return an empty array if quoting is malformed."""
    quoted_fields = f"regexp_extract_all({record} || ',', r'{_FIELD_TEXT}', 2)"
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
                    WHEN {record} RLIKE r'{_VALID_RECORD}' THEN {quoted_fields}
                    ELSE array() END"""


def unescape_field(field: str) -> str:
    """Unescape the doubled quotes in a field returned by :func:`split_fields`."""
    return f"""replace({field}, '""', '"')"""


def parse_header(record: str) -> str:
    """Parse a header record into column names."""
    return f"transform({split_fields(record)}, name -> {unescape_field('name')})"


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``, returning null if it is empty or invalid."""
    if data_type == "string":
        return f"if({field} != '', {unescape_field(field)}, NULL)"
    return f"if({field} RLIKE r'{_VALUE_PATTERNS[data_type]}', try_cast({field} AS {data_type}), NULL)"
