"""Detect license statements using prioritized regex signatures and a keyword prefilter."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import Columns, with_computed_columns
from millgauge.llm.columns import text_or_empty
from millgauge.llm.hashing import PUNCTUATION_TABLE
from millgauge.llm.license_signatures import TABLES_BY_PRIORITY

BASE_PRIORITY = 0

_DETECTION_SCHEMA = (
    "label: string, priority: int, start: bigint, end: bigint, is_suppressed: boolean"
)


class Signature(NamedTuple):
    """A regex ``pattern`` that is evaluated only on texts containing its ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int


class Detection(NamedTuple):
    """A signature match from word index ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    priority: int
    start: int
    end: int
    is_suppressed: bool = False


def parse_signatures(tables: Sequence[str] = TABLES_BY_PRIORITY) -> list[Signature]:
    """Parse tables in the :mod:`millgauge.llm.license_signatures` format, base phrases first."""
    signatures = []
    for priority, table in enumerate(tables):
        for label, keyword, pattern in (
            line.split(None, 2) for line in table.strip().splitlines()
        ):
            if priority != BASE_PRIORITY:
                pattern = re.sub(r"\blicense", "licen[cs]e", pattern)
                pattern = pattern.replace("~", "(?:version |ver |v ?)?")
            signatures.append(Signature(label, keyword, pattern, priority))
    return signatures


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Mark redundant detections as suppressed and return all detections in text order.

    A detection is suppressed if an accepted one contains it, or overlaps it with higher priority.
    Detections are processed by descending priority, then descending length, then label.
    """
    resolved = []
    accepted_by_position = defaultdict(list)
    for current in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.label, d.start)
    ):
        positions = range(current.start, current.end)
        is_suppressed = any(
            other.priority > current.priority
            or (other.start <= current.start and current.end <= other.end)
            for position in positions
            for other in accepted_by_position[position]
        )
        resolved.append(current._replace(is_suppressed=is_suppressed))
        if not is_suppressed:
            for position in positions:
                accepted_by_position[position].append(current)
    return sorted(resolved, key=lambda detection: detection.start)


class LicenseScanner:
    """Matches text against compiled signatures indexed by keyword."""

    def __init__(self, signatures: Iterable[Signature]):
        self._gated: dict[bytes, list[tuple[Signature, re.Pattern]]] = {}
        for signature in signatures:
            pattern = re.compile(f" (?:{signature.pattern})(?= )".encode())
            self._gated.setdefault(signature.keyword.encode(), []).append(
                (signature, pattern)
            )

    def scan(self, text: bytes) -> list[Detection]:
        """Return all detections in a UTF-8 text, including suppressed ones."""
        words = text.translate(PUNCTUATION_TABLE).split()
        keywords = self._gated.keys() & words
        if not keywords:
            return []
        normalized = b" ".join([b"", *words, b""])
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        return resolve_overlaps(
            Detection(
                rule.label,
                rule.priority,
                *(bisect_left(space_offsets, offset) for offset in match.span()),
            )
            for keyword in keywords
            for rule, pattern in self._gated[keyword]
            for match in pattern.finditer(normalized)
        )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan each row's full ``text`` and add ``detections``, ``labels`` and ``score`` columns.

    Words are split on non-alphanumeric ASCII characters and indexed from 0. ``labels`` covers base
    phrase matches and all unsuppressed detections. ``score`` increases with the highest priority
    among them, from 0 (no detections) to 1. Null and empty texts have no detections. Rows are
    scanned independently, without a shuffle.
    """
    signatures = parse_signatures() if signatures is None else signatures
    scanner = LicenseScanner(signatures)
    n_priorities = 1 + max((signature.priority for signature in signatures), default=0)

    def scan_batch(texts: pa.Array) -> Columns:
        return [[scanner.scan(text) for text in texts.to_pylist()]]

    text_bytes = text_or_empty().cast("binary")
    scanned = with_computed_columns(
        documents,
        text_bytes,
        scan_batch,
        f"detections array<struct<{_DETECTION_SCHEMA}>>",
    )
    valid = F.filter(
        "detections", lambda d: ~d["is_suppressed"] | (d["priority"] == BASE_PRIORITY)
    )
    normalized_priority = (F.array_max(valid["priority"]) + 1) / n_priorities
    score = F.coalesce((1 + normalized_priority) / 2, F.lit(0.0))
    return scanned.withColumns({"labels": distinct_labels(valid), "score": score})
