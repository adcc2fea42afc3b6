"""Format conversations as training texts with a loss mask, using columnar byte buffers."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import Columns, map_groups, build_span_lists
from millgauge.llm.columns import sanitize_utf8
from millgauge.llm.ragged import Ragged, lengths_to_offsets, spread
from millgauge.operators.ordering import Ordering
from millgauge.sources.folders import materialize

_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3
_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    If a text contains a marker, ``escape`` is inserted after the marker's first character:
    ``</turn>`` becomes ``<\/turn>``. The ``escape`` character itself is doubled. As a result, no
    marker appears inside a text, even to a tokenizer that is unaware of escaping. Markers must be
    ASCII, be at least two characters long, and have no proper prefix that is also a suffix.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    escape: str = "\\"

    def __post_init__(self) -> None:
        if len(self.escape.encode()) != 1:
            raise ValueError("The escape must be one ASCII character.")
        for marker in (self.turn_start, self.role_end, self.turn_end):
            overlaps_itself = any(
                marker.startswith(marker[k:]) for k in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or not marker.isascii()
                or self.escape in marker
                or overlaps_itself
            ):
                raise ValueError(f"{marker!r} cannot be escaped reversibly.")

    def unescape(self, text: str) -> str:
        """Remove the escaping from a formatted role or text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.role_end, 1))) for turn in turns
        ]


def _escape_markers(texts: Ragged, markers: Iterable[str], escape: str) -> Ragged:
    data = texts.values
    needs_escape = data == ord(escape)
    for marker in markers:
        # Escape a marker even when its trailing whitespace is missing.
        pattern = (marker[:2] + marker[2:].rstrip()).encode()
        matches = np.flatnonzero(data == pattern[0])
        matches = matches[matches + len(pattern) <= texts.ends[texts.rows_at(matches)]]
        for i, byte in enumerate(pattern):
            matches = matches[data[matches + i] == byte]
        needs_escape[matches + 1] = True
    positions = np.flatnonzero(needs_escape)
    offsets = texts.offsets + np.searchsorted(positions, texts.offsets)
    return Ragged(np.insert(data, positions, ord(escape)), offsets)


def _repeat_text(text: str, n_rows: int) -> Ragged:
    data = np.frombuffer(text.encode(), np.uint8)
    return Ragged(np.tile(data, n_rows), np.arange(n_rows + 1) * len(data))


def _build_turn_segments(turns: pa.RecordBatch, template: ChatTemplate) -> Ragged:
    """Scatter the five segments of each turn into a single, exactly sized buffer."""
    markers = (template.turn_start, template.turn_end)
    sources = [
        _repeat_text(template.turn_start, len(turns)),
        _escape_markers(
            Ragged.of_bytes(turns["role"]),
            (*markers, template.role_end),
            template.escape,
        ),
        _repeat_text(template.role_end, len(turns)),
        _escape_markers(Ragged.of_bytes(turns["text"]), markers, template.escape),
        _repeat_text(template.turn_end, len(turns)),
    ]
    offsets = lengths_to_offsets(
        np.column_stack([source.lengths for source in sources]).ravel()
    )
    buffer = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for i, source in enumerate(sources):
        buffer[spread(offsets[i:-1:_SEGMENTS_PER_TURN], source.lengths)] = source.values
    return Ragged(buffer, offsets)


def _with_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only oversized conversations are ranked, using a distributed rank."""
    turn_counts_df = df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(turn_counts_df.filter(F.col("count") > turns_per_part))
    unsplit_df = df.withColumn("part", F.lit(0).cast("bigint"))
    if long_ids_df.isEmpty():
        return unsplit_df
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    order_by = [*_TURN_ORDER, "copy"]
    long_df = df.join(long_ids_df, join_cond, "left_semi").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    long_df = materialize(long_df)
    ranked_df = Ordering.of(long_df, ["conv_id"], order_by).with_rank(long_df, "place")
    split_df = ranked_df.select(
        *df.columns, F.expr(f"(place - 1) DIV {turns_per_part:d} AS part")
    )
    return unsplit_df.join(long_ids_df, join_cond, "left_anti").union(split_df)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and ``end``
    offsets, in code points, of messages from ``loss_roles``. Each conversation produces one row,
    part 0, unless it has more than ``turns_per_part`` turns. Longer conversations are split into
    parts that are formatted in separate tasks and whose texts can be concatenated.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turns sort first, ties are broken by role and text, and duplicate rows are preserved.
    """
    loss_role_list = list(loss_roles)

    def format_batch(batch: pa.RecordBatch, chat_offsets: np.ndarray) -> Columns:
        segments = _build_turn_segments(batch, template)
        chat_segment_offsets = chat_offsets * _SEGMENTS_PER_TURN
        char_offsets = lengths_to_offsets(segments.sums(segments.values & 0xC0 != 0x80))
        chat_starts = np.repeat(
            char_offsets[chat_segment_offsets[:-1]], np.diff(chat_offsets)
        )
        loss_turns = np.flatnonzero(
            pc.is_in(batch["role"], pa.array(loss_role_list, batch["role"].type))
        )
        text_idx = loss_turns * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        starts = char_offsets[text_idx] - chat_starts[loss_turns]
        ends = char_offsets[text_idx + 1] - chat_starts[loss_turns]
        return [
            batch["conv_id"].take(chat_offsets[:-1]),
            batch["part"].take(chat_offsets[:-1]),
            segments.joined(chat_segment_offsets).to_binary(),
            build_span_lists(starts, ends, np.searchsorted(loss_turns, chat_offsets)),
        ]

    sanitized_df = turns_df.select(
        "conv_id", "turn", sanitize_utf8("role"), sanitize_utf8("text")
    )
    parts_df = _with_parts(sanitized_df, turns_per_part)
    schema = (
        f"conv_id {parts_df.dtypes[0][1]}, part bigint, text string, "
        "loss_spans array<struct<start: bigint, end: bigint>>"
    )
    return map_groups(parts_df, ["conv_id", "part"], _TURN_ORDER, format_batch, schema)
