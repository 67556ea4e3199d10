import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import queries, suffix_dedup
from linegauge.llm.corpus import store
from linegauge.llm.suffix_dedup import (
    longest_previous_factors,
    previous_smaller,
    remove_duplicate_substrings,
)
from tests.llm import brute_force
from tests.llm.corpora import read_document_column, make_documents_df, random_text
from tests.support import collect_sorted_rows


def digests(result) -> list[tuple]:
    return [
        (
            doc_id,
            size,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for doc_id, size, spans, deduplicated in collect_sorted_rows(result)
    ]


def test_query_matches_brute_force(spark, any_corpus):
    assert collect_sorted_rows(
        queries.suffix_dedup_results(spark, any_corpus)
    ) == brute_force.find_duplicate_substrings(read_document_column(any_corpus))


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), st.integers(0, 4)),
        min_size=1,
    )
)
def test_longest_previous_factors_match_only_earlier_documents(suffixes):
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_id in suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        for suffix, doc_id in suffixes
    ]
    windows, doc_ids = zip(*suffixes)
    assert (
        longest_previous_factors(
            np.array(windows, np.uint8), np.array(doc_ids)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "min_bytes, shard_suffixes", [(16, 2**20), (17, 300), (33, 2**20)]
)
def test_two_letter_alphabet_matches_brute_force(spark, min_bytes, shard_suffixes):
    rng = random.Random(min_bytes)
    texts = {
        doc_id: "".join(rng.choices("aé", [5, 1], k=rng.randrange(150)))
        for doc_id in range(-60, 60)
    }
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts), min_bytes, shard_suffixes
    )
    assert digests(result) == brute_force.find_duplicate_substrings(texts, min_bytes)


def test_common_passage_split_across_shards_is_kept_only_in_first_document(spark):
    texts = {
        doc_id: f"{random_text(5, doc_id)} {random_text(10, -1)} {random_text(5, 1000 + doc_id)}"
        for doc_id in range(2, 400)
    }
    result = digests(
        remove_duplicate_substrings(make_documents_df(spark, texts), shard_suffixes=500)
    )
    assert result == brute_force.find_duplicate_substrings(texts)
    assert [row[0] for row in result if not row[2]] == [2]


def test_long_run_of_repeated_word_needs_no_extra_iteration(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        suffix_dedup,
        "store",
        lambda df, **kwargs: steps.append(store(df, **kwargs)) or steps[-1],
    )
    result = remove_duplicate_substrings(
        make_documents_df(spark, {1: "word " * 500_000, 2: "word " * 400_000 + "end"})
    )
    assert collect_sorted_rows(result.selectExpr("doc_id", "length(kept)")) == [
        (1, 2_500_000),
        (2, 3),
    ]
    num_shuffled, num_unresolved = (
        step.metrics["suffixes"] for step in steps if "suffixes" in step.metrics
    )
    assert num_shuffled < 20_000 and num_unresolved is None


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents, tidy_texts
):
    assert digests(
        remove_duplicate_substrings(untidy_documents)
    ) == brute_force.find_duplicate_substrings(tidy_texts)
