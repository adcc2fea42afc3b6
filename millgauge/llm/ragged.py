"""Ragged arrays: variable-length rows in one flat NumPy array, for batch processing of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each span to its indices ``start, start + 1, ...`` and concatenate them."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs over which all the equal-length ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted ``keys``, returning a match mask and indices (valid where matched)."""
    if not len(keys):
        return np.zeros(len(targets), bool), np.zeros(len(targets), np.int64)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return keys[indices] == targets, indices


class Ragged(NamedTuple):
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build byte rows from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Convert byte rows to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the flat ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract each ``[start, end)`` span of the flat values as a row."""
        return Ragged(
            self.values[spread(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        return self.spans(self.starts[indices], self.ends[indices])

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum integer ``terms`` by row. There must be one term per value."""
        return np.diff(np.cumulative_sum(terms, include_initial=True)[self.offsets])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal True runs in ``mask``, split at row boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1
