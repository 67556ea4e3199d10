"""Shared NumPy and Arrow helpers that the operators use inside tasks.

Variable-length rows are stored in one flat array. Their `offsets` array has one more entry than
there are rows, so that row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b"\t\n\v\f\r "

# The multipliers of the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * _FIRST_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _SECOND_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding past the end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = mix64(hashes)
        combined[:-step] += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode rows as an Arrow binary array. Without offsets, each entry along the first axis is a row."""
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values[:1].nbytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs for each of `n_rows` rows. `row_indices` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def block_slices(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int
) -> Iterator[slice]:
    """Split a column into slices of whole texts, each at most `block_bytes` plus one text in size."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(np.cumsum(row_sizes) // block_bytes).tolist()
        )
    )


class TokenizedTexts(NamedTuple):
    """Texts split into words: each word's `vocabulary` index and start byte, and each text's word offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    first_bytes: np.ndarray
    bounds: np.ndarray

    def hashes(self, lanes: int = 1) -> np.ndarray:
        """Return one or two columns of 64-bit hashes, with one row per word."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return (
            np.frombuffer(digests, np.uint64)
            .reshape(-1, 2)[:, :lanes]
            .take(self.ids, axis=0)
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts on ASCII separators. If `lower` is set, first lowercase A-Z only."""
    data, offsets = from_binary(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(raw)]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    words = to_binary(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    word_starts = np.flatnonzero(is_start)
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_starts,
        np.searchsorted(word_starts, offsets),
    )


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    row_bits = row_indices.astype(np.int64) << 32
    starts = np.sort(row_bits + starts)
    ends = np.sort(row_bits + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each row's bytes with the given spans of `data` removed. Spans must be sorted ascending."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return to_binary(
        remaining_bytes,
        offsets - sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
