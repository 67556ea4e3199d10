import math
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit, lower, split, transform, xxhash64

from linegauge import runtime
from linegauge.llm.fingerprints import (
    NUM_SIGNATURES,
    build_lexicon,
    fingerprint_documents,
    signature_similarity,
)
from linegauge.llm.queries import read_documents
from tests.llm.corpora import read_document_column, make_documents_df
from tests.support import collect_sorted_rows
from tests.test_plans import get_query_plan


def classes(keys: dict) -> set[frozenset]:
    doc_ids_by_key = {}
    for doc_id, key in keys.items():
        doc_ids_by_key.setdefault(key, set()).add(doc_id)
    return set(map(frozenset, doc_ids_by_key.values()))


def test_primary_signatures_match_iff_terms_in_idf_range_match(spark, any_corpus):
    texts = read_document_column(any_corpus)
    documents = read_documents(spark, any_corpus)
    terms_by_doc = {
        d: set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for d, text in texts.items()
    }
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    lexicon_terms = {
        t
        for t, n in doc_freqs.items()
        if n > 1 and math.log(5) <= math.log(len(texts) / n) <= math.log(5000)
    }
    lexicon = build_lexicon(documents)
    actual = dict(collect_sorted_rows(fingerprint_documents(documents, lexicon)))
    assert lexicon.rows == len(lexicon_terms) and all(
        len(signatures) == NUM_SIGNATURES for signatures in actual.values()
    )
    expected = {
        doc_id: frozenset(terms & lexicon_terms) or texts[doc_id] or ""
        for doc_id, terms in terms_by_doc.items()
    }
    assert classes(
        {doc_id: signatures[0] for doc_id, signatures in actual.items()}
    ) == classes(expected)


def test_similarity_ignores_order_and_noise_and_decreases_with_edits(spark):
    vocabulary = [f"term{i}" for i in range(3000)]
    corpus = {
        n: " ".join(["the", *vocabulary[n % 10 * 300 :][:300]]) for n in range(20)
    }
    terms = vocabulary[:300]
    other_terms = vocabulary[300:]
    variants = [
        terms,
        ["THE", "unseen", *terms[::-1], *terms],
        terms[1:],
        terms[:280] + other_terms[:20],
        other_terms[:300],
    ]
    documents = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(variants)}
    )
    fingerprints = fingerprint_documents(
        documents, build_lexicon(make_documents_df(spark, corpus))
    )
    original = lit(fingerprints.where("doc_id = 0").first().signatures)
    _, equivalent, small_edit, large_edit, unrelated = dict(
        collect_sorted_rows(
            fingerprints.select("doc_id", signature_similarity("signatures", original))
        )
    ).values()
    assert 1 == equivalent > small_edit > large_edit > unrelated == 0


def test_similarity_is_positive_for_half_overlapping_texts_of_any_length(spark):
    vocabulary = [f"term{i}" for i in range(40_000)]
    lengths = [20, 200, 2_000, 20_000]
    lexicon = build_lexicon(
        make_documents_df(spark, dict.fromkeys([0, 1], " ".join(vocabulary))), min_idf=0
    )

    def fingerprint_variant(shift: float, column: str):
        texts = {
            length: " ".join(vocabulary[int(shift * length) :][:length])
            for length in lengths
        }
        return fingerprint_documents(make_documents_df(spark, texts), lexicon).toDF(
            "doc_id", column
        )

    variants = fingerprint_variant(0, "own").join(
        fingerprint_variant(0.05, "light"), "doc_id"
    )
    variants = variants.join(fingerprint_variant(0.5, "half"), "doc_id").join(
        fingerprint_variant(1, "other"), "doc_id"
    )
    similarities = collect_sorted_rows(
        variants.select(
            *(
                signature_similarity("own", column).alias(column)
                for column in ("light", "half", "other")
            )
        )
    )
    assert len(similarities) == len(lengths)
    assert all(
        1 > small_edit > 0.5 > half_overlap > unrelated == 0
        for small_edit, half_overlap, unrelated in similarities
    )


@pytest.mark.parametrize("min_terms", [1, 2, 5])
def test_subset_signatures_match_iff_term_subsets_match(
    spark, sample_folder, min_terms
):
    def build_subsets(terms: set[int]) -> list[frozenset]:
        subsets = [
            {term for term in terms if term >> 8 * sample_index & 255 < 171}
            for sample_index in range(4)
        ]
        for partition in range(-32, 32):
            ranks, limit = {
                term % 2**58 for term in terms if term >> 58 == partition
            }, 2**57
            while (
                len(lower_half := {rank for rank in ranks if rank < limit}) >= min_terms
            ):
                ranks, limit = lower_half, limit // 2
            subsets.append(ranks)
        return list(map(frozenset, subsets))

    documents = read_documents(spark, sample_folder)
    lexicon = build_lexicon(documents)
    lexicon_terms = {term for term, _ in collect_sorted_rows(lexicon.frame)}
    hashes = transform(
        split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda word: xxhash64(word)
    )
    expected = {
        d: build_subsets(lexicon_terms & set(doc_terms or []))
        for d, doc_terms in documents.select("doc_id", hashes).collect()
    }
    actual = dict(
        collect_sorted_rows(fingerprint_documents(documents, lexicon, min_terms))
    )
    for index in range(NUM_SIGNATURES - 1):
        subsets, signatures = {d: expected[d][index] for d in expected}, {
            d: actual[d][index + 1] for d in actual
        }
        assert classes(signatures) == classes(subsets)
        assert all(
            (signatures[doc_id] is None) == (not subset)
            for doc_id, subset in subsets.items()
        )


def test_results_are_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, odd_corpus, monkeypatch, setting
):
    documents = read_documents(spark, odd_corpus)
    lexicon = build_lexicon(documents)
    expected = collect_sorted_rows(fingerprint_documents(documents, lexicon))
    monkeypatch.setattr(runtime, "MOST_BROADCAST_KEYS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_result = fingerprint_documents(documents, lexicon)
    assert not re.search(
        "Broadcast|Python|Arrow|Pandas", get_query_plan(shuffle_result)
    )
    assert collect_sorted_rows(shuffle_result) == expected


@pytest.mark.parametrize("min_idf", [0, 9])
def test_handles_null_ids_duplicate_ids_and_conflicting_columns(
    spark, untidy_documents, tidy_texts, min_idf
):
    expected, actual = (
        collect_sorted_rows(
            fingerprint_documents(documents, build_lexicon(documents, min_idf))
        )
        for documents in (make_documents_df(spark, tidy_texts), untidy_documents)
    )
    assert expected == actual and len(expected) == len(tidy_texts)
