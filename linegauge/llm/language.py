"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines over hashed n-grams of the full text. Families are
classified one-vs-rest. Languages within a family are classified one-vs-one, so each classifier can
concentrate its weights on the few features that distinguish its two languages.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
)

from linegauge.llm.arrays import block_slices, from_binary
from linegauge.llm.corpus import broadcast_value, map_blocks, repartition_if_small

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Finnic": "et fi".split(),
    "Germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "Indo-Aryan": "as bn gu hi mr ne pa ur".split(),
    "Malayic": "id ms".split(),
    "Romance": "ca es fr gl it oc pt ro".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_MAX_LANGUAGES = 200
_BLOCK_BYTES = 2**18
_EPOCHS = 8
_PENALTY = 1.0
_EXCERPT_CHARS = 40
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_Example = tuple[np.ndarray, np.ndarray]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Map n-grams packed into 32 bits to feature indices using Fibonacci hashing."""
    return (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its 2- to 4-byte n-grams."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "  ", " "
    )
    data, offsets = from_binary(padded)
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY) + b"   ", np.uint8)
    row_starts = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, np.diff(offsets))
    padding_idx = offsets[1:, None] - np.arange(1, _MAX_NGRAM_LENGTH)
    flat_idx = np.empty((_MAX_NGRAM_LENGTH - 1, len(data)), np.int64)
    ngrams = letters[: len(data)].astype(np.uint32)
    for lookahead in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | letters[lookahead : lookahead + len(data)]
        # Mask n-grams that start in the padding, since they would cross into the next text.
        ngrams[padding_idx] = 0
        np.add(row_starts, _hash_ngrams(ngrams), out=flat_idx[lookahead - 1])
    counts = (
        np.bincount(flat_idx.ravel(), minlength=len(texts) * _NUM_FEATURES)
        .astype(np.float32)
        .reshape(len(texts), -1)
    )
    counts[:, _hash_ngrams(np.array([0, 0x2020, 0x202020, 0x20202020], np.uint32))] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_svm(positive: list[_Example], negative: list[_Example]) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008)."""
    examples = [*positive, *((indices, -values) for indices, values in negative)]
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * values
    return weights


class _OneVersusRest(NamedTuple):
    """One-vs-rest classifier with one row of weights per class."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, list[_Example]]) -> "_OneVersusRest":
        classes = sorted(examples)
        negatives = (
            [
                example
                for other in classes
                if other != label
                for example in examples[other]
            ]
            for label in classes
        )
        return cls(
            classes,
            np.array(
                [
                    _fit_svm(examples[label], negative)
                    for label, negative in zip(classes, negatives)
                ]
            ),
        )

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the top-scoring class and its margin, which is half the gap to the next score.

        With only one class, the margin is that class's score.
        """
        scores = np.einsum("tf,cf->tc", features, self.weights)
        top_two = np.sort(scores, axis=1)[:, -2:]
        return scores.argmax(axis=1), (
            (top_two[:, 1] - top_two[:, 0]) / 2
            if len(self.classes) > 1
            else top_two[:, 0]
        )


class _OneVersusOne(NamedTuple):
    """One-vs-one classifier with one row of weights per class pair, in `combinations` order."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, list[_Example]]) -> "_OneVersusOne":
        classes = sorted(examples)
        weights = [
            _fit_svm(examples[first], examples[second])
            for first, second in combinations(classes, 2)
        ]
        return cls(classes, np.array(weights, np.float32).reshape(-1, _NUM_FEATURES))

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its minimum pairwise margin, which breaks ties."""
        first, second = np.triu_indices(len(self.classes), 1)
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        margins[:, first, second] = np.einsum("tf,pf->tp", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        predictions = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 2).argmax(
            axis=1
        )
        return predictions, min_margins[np.arange(len(features)), predictions]


class LanguageModel(NamedTuple):
    """A family classifier plus one language classifier per family."""

    families: _OneVersusRest
    languages: list[_OneVersusOne]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for block in block_slices(texts, _BLOCK_BYTES) if self.languages else ():
            features = extract_ngram_features(texts[block])
            family_predictions, family_margins = self.families.vote(features)
            for family_idx, classifier in enumerate(self.languages):
                row_idx = np.flatnonzero(
                    (family_predictions == family_idx) & has_letter[block]
                )
                lang_predictions, lang_margins = classifier.vote(features[row_idx])
                predictions[block][row_idx] = np.array(classifier.classes, object)[
                    lang_predictions
                ]
                margins[block][row_idx] = np.minimum(
                    family_margins[row_idx], lang_margins
                )
        scores = np.tanh(2 * np.maximum(margins, 0))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def _extract_sparse_features(block: pa.RecordBatch) -> pa.RecordBatch:
    dense = extract_ngram_features(block["text"])
    indices = [np.flatnonzero(row).astype(np.int16).tobytes() for row in dense]
    feature_batch = block.drop_columns("text").append_column(
        "features", pa.array(indices)
    )
    return feature_batch.append_column(
        "values", pa.array([row[row > 0].tobytes() for row in dense])
    )


def _sample_training_examples(
    labelled_df: DataFrame, sample_size: int
) -> dict[str, list[_Example]]:
    """Draw a stratified sample by text hash, limiting each language to an equal share of `sample_size`."""
    valid_df = labelled_df.selectExpr(
        "CAST(lang AS STRING) AS lang", "text", "xxhash64(text) AS draw"
    )
    valid_df = valid_df.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .head(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > min(_MAX_LANGUAGES, sample_size):
        raise ValueError(
            f"A model takes at most {_MAX_LANGUAGES} languages, and a text for each in its sample"
        )
    if not lang_counts:
        return {}
    quota = sample_size // len(lang_counts)
    fractions = create_map(
        *(
            lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, (quota + 30) / count)
        )
    )
    sample_df = valid_df.filter(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
    ).dropDuplicates(["lang", "draw"])
    sample_df = sample_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS rank"
    )
    sample_df = sample_df.filter(col("rank") <= quota)
    # Augment the sample with an excerpt of each text so that the margins also hold for short texts.
    excerpt_sql = f"substring(text, length(text) DIV 2, {_EXCERPT_CHARS})"
    texts_df = sample_df.withColumn("text", make_valid_utf8("text")).selectExpr(
        "lang", "rank", f"posexplode(array(text, {excerpt_sql})) AS (part, text)"
    )
    schema = "lang string, rank int, part int, features binary, values binary"
    examples: dict[str, list[_Example]] = {}
    for lang, _, _, indices, values in sorted(
        map_blocks(texts_df, _extract_sparse_features, schema, _BLOCK_BYTES).collect()
    ):
        examples.setdefault(lang, []).append(
            (np.frombuffer(indices, np.int16), np.frombuffer(values, np.float32))
        )
    return examples


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, sampling at most `sample_size` full texts split evenly across languages.

    Rows with a null or `und` language and texts with no letters are ignored. Duplicate rows are
    counted once, and the model is independent of row order and partitioning. With no valid
    training data, the model has no languages and always predicts `und`.
    """
    family_by_lang = {
        lang: family for family, languages in families.items() for lang in languages
    }
    examples_by_family: dict[str, dict[str, list[_Example]]] = {}
    for lang, examples in _sample_training_examples(labelled_df, sample_size).items():
        examples_by_family.setdefault(family_by_lang.get(lang, lang), {})[
            lang
        ] = examples
    family_model = _OneVersusRest.fit(
        {
            family: sum(by_lang.values(), [])
            for family, by_lang in examples_by_family.items()
        }
    )
    return LanguageModel(
        family_model,
        [
            _OneVersusOne.fit(examples_by_family[family])
            for family in family_model.classes
        ],
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    """Build the prediction column. The model is safe to broadcast because the language limit bounds its size."""
    model_bc = broadcast_value(documents.sparkSession, model)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model_bc.value.predict(texts)

    return predict_language(make_valid_utf8("text"))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns, using only the full `text` as input.

    The score ranges from 0 to 1 and increases with the smallest margin across both stages. Exact
    ties resolve to the label that sorts first and score 0. Texts that are null, empty or have no
    letters get `und` with score 0. All rows are preserved, including duplicates, and empty input
    yields an empty result.
    """
    prediction = _predict_language(documents, model)
    return repartition_if_small(documents).withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.05,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows that score at least `min_score` for one of `languages` (default: any language).

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(documents, model)
    is_allowed = (
        prediction["lang"] != UNDETERMINED
        if languages is None
        else prediction["lang"].isin(list(languages))
    )
    return repartition_if_small(documents).filter(
        is_allowed & (prediction["score"] >= min_score)
    )
