"""Encode texts as token ids on executors, using the `tokenizers` library."""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linegauge.llm.arrays import (
    block_slices,
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)
from linegauge.llm.corpus import broadcast_value

BLOCK_BYTES = 2**20

_WORDS_PER_TEXT = 32
_BYTES_PER_CALL = 2**14
_LETTERS = r"^ ?[^\PL\x{10000}-\x{10FFFF}]+$"

# Byte lookup tables: leading bytes of characters that cannot be whitespace or the start of a special
# token, and punctuation that ends a word.
_VISIBLE = bytes(
    0x21 <= byte < 0xF5 and byte not in b"<\x7f\xc2\xe1\xe2\xe3" for byte in range(256)
)
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))

# The byte-level BPE alphabet: printable Latin-1 maps to itself, other bytes to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate rows to `width`. The last element stores the row's length, capped at `width`."""
    sizes = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, values.dtype).take(sizes, axis=0)
    rows[:, -1] = sizes
    return rows


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. A new word evicts the entry in its hash slot."""

    _WORD_BYTES, _IDS = 24, 10

    def __init__(self, slots: int):
        self._words = np.zeros((slots, self._WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, self._IDS), np.uint32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct, non-empty words, calling `encode` for cache misses."""
        padded_words = _pad_rows(*from_binary(words), self._WORD_BYTES)
        keys = padded_words.view(np.uint64)
        slots = (
            (mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) >> 32)
            % len(self._words)
        ).astype(np.int64)
        is_miss = (
            np.bitwise_or.reduce((self._words.take(slots, axis=0) ^ keys).T.copy()) != 0
        )
        misses = np.flatnonzero(is_miss)
        new_ids = encode(words.filter(is_miss))
        entries = self._ids.take(slots, axis=0)
        sizes = entries[:, -1] * ~is_miss
        cached_ids = to_binary(
            entries.take(concat_ranges(np.arange(len(words)) * self._IDS, sizes)),
            sizes_to_offsets(sizes),
        )

        padded_ids = _pad_rows(*from_binary(new_ids, np.uint32), self._IDS)
        cacheable = np.flatnonzero(
            (padded_words[misses, -1] < self._WORD_BYTES)
            & (padded_ids[:, -1] < self._IDS)
        )
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._words[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            padded_ids[cacheable[first]],
        )
        indices = np.where(
            is_miss, len(words) + np.cumsum(is_miss) - 1, np.arange(len(words))
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.string()).fill_null("")
    encoded = [pa.array([], pa.binary())]
    for rows in block_slices(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        encoded.append(
            to_binary(ids, sizes_to_offsets([len(encoding) for encoding in encodings]))
        )
    return pa.concat_arrays(encoded)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not (pre_tokenizer.get("add_prefix_space") or config["normalizer"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [token for token in model["vocab"] if _BYTE_CHARACTERS[0] in token]
        == [_BYTE_CHARACTERS[0]]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(re.fullmatch(r"<[\w|/]+>", token["content"]) for token in added_tokens)
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, but faster.

    A plain byte-level tokenizer never merges across the whitespace before a word or the
    punctuation after one. Texts are split at those boundaries, and only uncached words are passed
    to the tokenizer. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 2**20):
        self._definition = tokenizer_json
        self._remembered_words = remembered_words
        self._cuts_at_words = _is_plain_byte_level(json.loads(tokenizer_json))

    @cached_property
    def _whole(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges_only(self) -> Tokenizer:
        return Tokenizer(self._whole.model)

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self._remembered_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat 32-bit token ids, with `end_id` after each text, and per-text offsets. Nulls are treated as empty."""
        if self._cuts_at_words:
            ids, offsets = self._by_words(*from_binary(texts))
        else:
            ids, offsets = from_binary(_encode_each(self._whole, texts), np.uint32)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lookahead = np.append(data, np.uint8(0))
        lookahead[offsets] = 0
        next_bytes = lookahead[1:-1].tobytes()
        starts_word, ends_word = (
            np.frombuffer(next_bytes.translate(table), bool)
            for table in (_VISIBLE, _IS_PUNCTUATION)
        )
        starts_line = (data[:-1] == ord("\n")) & starts_word
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word | starts_line
        is_boundary[1:-1] |= (
            (data[:-1] | 0x20) - ord("a") < 26
        ) & ends_word | starts_line
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        word_ids = self._memory.ids_of(words.dictionary, self._new_words)
        ids, word_offsets = from_binary(word_ids.take(words.indices), np.uint32)
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Alphabetic words need no pre-tokenization and are encoded in NUL-separated batches."""
        is_alpha = np.asarray(
            pc.match_substring_regex(words.view(pa.string()), _LETTERS)
        )
        data, offsets = from_binary(words.filter(is_alpha))
        byte_level_text, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], 0), "strict", _BYTE_CHARACTERS
        )
        boundaries = [
            *(offsets + np.arange(len(offsets)))[::_WORDS_PER_TEXT].tolist(),
            len(byte_level_text),
        ]
        texts = pa.array(
            [byte_level_text[start:end] for start, end in pairwise(boundaries)]
        )
        ids, _ = from_binary(_encode_each(self._merges_only, texts), np.uint32)
        is_separator = ids == self._whole.token_to_id(_BYTE_CHARACTERS[0])
        alpha_ids = to_binary(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(offsets) - 1)),
        )
        all_ids = pa.concat_arrays(
            [alpha_ids, _encode_each(self._whole, words.filter(~is_alpha))]
        )
        return all_ids.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast an `Encoder` that each worker reuses across tasks. Its size scales with the vocabulary."""
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    return broadcast_value(spark, Encoder(tokenizer_json))
