"""Brute-force reference implementations of the queries. Input texts are keyed by `doc_id`."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from linegauge.llm.tokens import default_tokenizer_file

Texts = dict[int, str | None]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_repeated_passages(texts: Texts, window_size: int = 35) -> list[tuple]:
    words_by_doc = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        ngram
        for words in words_by_doc.values()
        for ngram in windows(words, window_size)
    )
    rows = []
    for doc_id, words in sorted(words_by_doc.items()):
        starts = [
            start
            for start, ngram in enumerate(windows(words, window_size))
            if ngram_counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                sha256(" ".join(w for i, w in enumerate(words) if i not in removed)),
            )
        )
    return rows


def find_duplicate_substrings(texts: Texts, min_bytes: int = 50) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        substrings, duplicate_mask = windows(data, min_bytes), bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        seen.update(substrings)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                len(re.findall(b"\1+", duplicate_mask)),
                sha256(deduplicated),
            )
        )
    return rows


def find_benchmark_overlap(
    texts: Texts, items: list[tuple], window_size: int = 10
) -> list[tuple]:
    def extract_words(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in windows(
            words := extract_words(text), min(window_size, len(words)) or 1
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    rows = []
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in sorted(texts.items()):
        words = extract_words(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                bool(hit_positions),
            )
        )
    return rows


def find_near_duplicates(
    texts: Texts, shingle_words: int = 2, threshold_pct: int = 80
) -> list[tuple]:
    words_by_doc = {
        doc_id: tuple(split_words(ascii_lower(text))) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(map(hash, windows(words, min(shingle_words, len(words)) or 1)))
        for doc_id, words in words_by_doc.items()
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(
        sorted(
            (doc_id for doc_id in shingles if shingles[doc_id]),
            key=lambda d: len(shingles[d]),
        ),
        2,
    ):
        if (
            100 * len(shingles[a]) >= threshold_pct * len(shingles[b])
            and group_ids[a] != group_ids[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                min_id, max_id = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]
