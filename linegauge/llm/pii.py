"""Detect and redact PII using strict regexes and a semi-Markov conditional random field (semi-CRF).

The regexes detect emails, IPv4 addresses, card numbers and international phone numbers. The model
adds names, street addresses, secrets, bank accounts, national ids, and other formats of the first
four types. Each predicted entity lies within one line, has a bounded token count and overlaps a
cue (a `_CUE` match), so only tokens near cues can be labelled and need decoding.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, make_valid_utf8, xxhash64

from linegauge.llm.corpus import broadcast_value, repartition_if_small
from linegauge.llm.pii_examples import LabelledText, generate_synthetic_examples
from linegauge.llm.semi_crf import Lattice, SemiCrf, fit_semi_crf

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "account", "national_id", "secret", "name", "address")
MAX_ENTITY_TOKENS = 15

# Each pattern runs in linear time: an email's local part is consumed even if no domain follows.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CUE = re.compile(
    "|".join(
        [
            r"@|[\[(]at[\])]",
            r"[0-9](?:[ ()./-]{0,2}[0-9]){6,}",
            r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
            r"[0-9][A-Za-z][A-Za-z0-9]{2}|\bAKIA[A-Z0-9]{16}",
            r"\b(?:Mrs?|Ms|Dr|Prof)\.? [A-Z]|\b[Nn]ame(?: is|:) [A-Z]",
            r" (?:Avenue|Boulevard|Drive|Lane|Road|Street)\b",
        ]
    )
)
_TOKEN = re.compile(r"[^\W_]+|\S")
_CONTEXT_TOKENS = 3
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


class _Token(NamedTuple):
    """Token features. `shape` and the coarser `sort` start with a space if whitespace precedes the token."""

    start: int
    end: int
    word: str
    shape: str
    sort: str
    is_cue: bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_valid(kind: str, found: str) -> bool:
    if kind == "email":
        return "@" in found
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))
    digits = _extract_digits(found)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _find_pattern_spans(line: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in line:
            valid_matches = (
                match for match in pattern.finditer(line) if _is_valid(kind, match[0])
            )
            yield from (Span(kind, *match.span(), True) for match in valid_matches)


def _build_token(found: re.Match, is_cue: bool) -> _Token:
    word = found[0]
    prefix = (
        " " if not found.start() or found.string[found.start() - 1].isspace() else ""
    )
    if word.isdigit():
        shape = f"9x{min(len(word), 20)}"
        coarse_shape = "9"
    elif word.isalpha():
        shape = "a" if word.islower() else "A" if word.isupper() else "Aa"
        coarse_shape = "a"
    elif word.isalnum():
        shape = f"a9x{min(len(word) // 4, 16)}"
        coarse_shape = "9" if len(word) <= 4 else "m"
    else:
        shape = coarse_shape = word if word in "\"'()+,-./:=@[]_" else "*"
    return _Token(
        *found.span(), word.lower(), prefix + shape, prefix + coarse_shape, is_cue
    )


def _find_candidate_regions(line: str) -> Iterator[list[_Token]]:
    """Yield runs of tokens close enough to a cue to be part of an entity or its context."""
    cue_mask = bytearray(len(line))
    for cue in _CUE.finditer(line):
        cue_mask[cue.start() : cue.end()] = b"\1" * len(cue[0])
    tokens = list(_TOKEN.finditer(line)) if 1 in cue_mask else []
    is_cue = [cue_mask.find(1, *token.span()) >= 0 for token in tokens]
    cue_indices = [index for index, flag in enumerate(is_cue) if flag]
    radius = MAX_ENTITY_TOKENS + _CONTEXT_TOKENS
    gaps = [
        (last, first)
        for last, first in pairwise(cue_indices)
        if first - last > 2 * radius
    ]
    boundaries = [*cue_indices[:1], *chain.from_iterable(gaps), *cue_indices[-1:]]
    for first, last in zip(boundaries[::2], boundaries[1::2]):
        region = slice(max(first - radius, 0), last + radius)
        yield list(map(_build_token, tokens[region], is_cue[region]))


def _build_lattice(line: str, tokens: list[_Token]) -> Lattice:
    """Yield the candidate segments ending at each token, with their span and context features."""
    padding = [_Token(0, 0, "", " ", " ", False)] * _CONTEXT_TOKENS
    padded_tokens = tokens + padding
    cue_prefix_sums = list(accumulate((token.is_cue for token in tokens), initial=0))
    shapes = [token.shape for token in tokens]
    coarse_shapes = [token.sort for token in tokens]

    def extract_features(start: int, end: int) -> list[str]:
        first = tokens[start]
        last = tokens[end - 1]
        prev_token = padded_tokens[start - 1]
        next_token = padded_tokens[end]
        digits = _extract_digits(line[first.start : last.end])
        shape = "".join(shapes[start:end]).lstrip()
        coarse_shape = "".join(coarse_shapes[start:end]).lstrip()
        preceding_words = (
            padded_tokens[start - distance].word
            for distance in range(1, _CONTEXT_TOKENS + 1)
        )
        keyword = next((word for word in preceding_words if word.isalpha()), "")
        return [
            "bias",
            f"shape {shape}",
            f"sort {coarse_shape}",
            f"parts {''.join(sorted(set(coarse_shape)))}",
            f"digits {min(len(digits), 24)} {'a' in coarse_shape or 'm' in coarse_shape}",
            f"luhn {12 <= len(digits) <= 19 and _passes_luhn(digits)}",
            f"begins {first.word[:4] if first.word[0].isalpha() else first.shape.lstrip()}",
            f"ends {last.word if last.word.isalpha() else last.shape}",
            f"opens {''.join(coarse_shapes[start : min(start + 2, end)]).lstrip()}",
            f"closes {''.join(shapes[max(end - 2, start) : end]).lstrip()}",
            f"keyword {keyword}",
            f"keyword {keyword}{prev_token.sort}{first.sort}",
            f"left {prev_token.sort.lstrip()}{first.sort}",
            f"right {last.sort.lstrip()}{next_token.shape}",
            f"beyond {next_token.sort}{padded_tokens[end + 1].sort[0] == ' '}",
        ]

    for end in range(1, len(tokens) + 1):
        starts = (
            range(max(end - MAX_ENTITY_TOKENS, 0), end)
            if tokens[end - 1].word.isalnum()
            else ()
        )
        yield [
            (end - start, extract_features(start, end))
            for start in starts
            if cue_prefix_sums[end] > cue_prefix_sums[start]
            and (tokens[start].word.isalnum() or tokens[start].word in "+(")
        ]


def _iter_lines(text: str) -> Iterator[tuple[int, str]]:
    return ((line.start(), line[0]) for line in re.finditer(".+", text))


def _may_contain_pii(texts: pa.Array) -> list[bool]:
    return (
        pc.match_substring_regex(texts, f"[0-9]|{_CUE.pattern}")
        .fill_null(False)
        .to_pylist()
    )


def find_pii_spans(text: str, model: SemiCrf) -> list[Span]:
    """Return all regex spans, plus any predicted spans that they do not fully cover."""
    lines, spans = list(_iter_lines(text)), []
    for (offset, line), is_candidate in zip(
        lines, _may_contain_pii(pa.array([line for _, line in lines], pa.string()))
    ):
        if not is_candidate:
            continue
        line_spans, pattern_mask = list(_find_pattern_spans(line)), bytearray(len(line))
        for span in line_spans:
            pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        for tokens in _find_candidate_regions(line):
            for start_index, end_index, label in model.decode(
                _build_lattice(line, tokens)
            ):
                start = tokens[start_index].start
                end = tokens[end_index - 1].end
                if 0 in pattern_mask[start:end]:
                    line_spans.append(Span(KINDS[label - 1], start, end, False))
        spans += [
            span._replace(start=offset + span.start, end=offset + span.end)
            for span in line_spans
        ]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _fit(examples: Iterable[LabelledText]) -> SemiCrf:
    def iter_labelled_lattices():
        for text, spans in examples:
            for offset, line in _iter_lines(text):
                for tokens in _find_candidate_regions(line):
                    token_starts = [
                        (offset + token.start, index)
                        for index, token in enumerate(tokens)
                    ]
                    span_tokens = [
                        (
                            kind,
                            [
                                index
                                for position, index in token_starts
                                if start <= position < end
                            ],
                        )
                        for kind, start, end in spans
                    ]
                    yield _build_lattice(line, tokens), [
                        (indices[0], indices[-1] + 1, KINDS.index(kind) + 1)
                        for kind, indices in span_tokens
                        if indices
                    ]

    return fit_semi_crf(iter_labelled_lattices(), len(KINDS) + 1)


@cache
def _fit_synthetic(count: int) -> SemiCrf:
    return _fit(generate_synthetic_examples(count))


def fit_pii_model(
    labelled: DataFrame | None = None, sample_size: int = 1800
) -> SemiCrf:
    """Train on `sample_size` synthetic sentences plus up to as many `labelled` rows, sampled by hash.

    `labelled` has a sentence in `text` and its `spans`, each with `kind`, `start` and `end`. Rows
    with a null in either column are skipped.
    """
    if labelled is None:
        return _fit_synthetic(sample_size)
    rows = (
        labelled.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text"))
        .head(sample_size)
    )
    labelled_examples = [
        (text, [(span.kind, span.start, span.end) for span in spans])
        for text, spans in rows
    ]
    return _fit([*generate_synthetic_examples(sample_size), *labelled_examples])


def _scan_texts(texts: pa.Array, model: SemiCrf) -> Iterator[tuple[str, list[Span]]]:
    """Yield `(text, spans)` for each text, or `("", [])` if the prefilter rules out PII."""
    for text, is_candidate in zip(texts, _may_contain_pii(texts)):
        yield (
            (text := text.as_py(), find_pii_spans(text, model))
            if is_candidate
            else ("", [])
        )


def find_pii(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Add or replace the `spans` column, an array of `kind`, `start`, `end` and `by_pattern` structs.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `KINDS`
    order. Each regex finds its leftmost non-overlapping matches and drops those that fail
    validation; spans of different kinds may overlap. Null or empty texts have no spans, and texts
    are never truncated. All rows are preserved, including duplicates, and empty input returns an
    empty DataFrame.
    """
    broadcast_model = broadcast_value(documents.sparkSession, model)

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_texts(texts, broadcast_model.value)],
            _SPANS_TYPE,
        )

    return repartition_if_small(documents).withColumn(
        "spans", detect_spans(make_valid_utf8("text"))
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_personal_data(
    documents: DataFrame, model: SemiCrf, length_column: str | None = None
) -> DataFrame:
    """Replace each span detected by `find_pii` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. All rows are preserved, and
    rows without spans are unchanged, including those with null text. If `length_column` exists,
    it is updated with the new length of each redacted text.
    """
    broadcast_model = broadcast_value(documents.sparkSession, model)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact_spans(text, spans) if spans else None
            for text, spans in _scan_texts(texts, broadcast_model.value)
        )
        return pa.array(redacted, pa.string())

    redacted = redact_texts(make_valid_utf8("text"))
    columns = {"text": coalesce(redacted, "text")}
    if length_column in documents.columns:
        columns[length_column] = coalesce(length(redacted), length_column)
    return repartition_if_small(documents).withColumns(columns)
