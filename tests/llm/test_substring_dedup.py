import random

import numpy as np
import pytest

from linegauge.llm import queries, repeats
from linegauge.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import read_document_column, make_documents_df, random_words
from tests.support import collect_sorted_rows


def digests(result) -> list[tuple]:
    def hash_normalized_text(text: str) -> str:
        return brute_force.sha256(" ".join(brute_force.split_words(text)))

    return [
        (d, n, sum(s["end"] - s["start"] for s in spans), hash_normalized_text(text))
        for d, n, spans, text in collect_sorted_rows(result)
    ]


def test_query_matches_brute_force(spark, any_corpus):
    assert collect_sorted_rows(
        queries.passage_dedup_results(spark, any_corpus)
    ) == brute_force.find_repeated_passages(read_document_column(any_corpus))


@pytest.mark.parametrize("period, size", [(1, 1), (7, 3), (13, 4), (21, 5), (31, 6)])
def test_difference_cover_is_minimal_and_covers_all_shifts(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((a + shift) % period in cover for a in cover) for shift in range(period)
    )


def test_detects_single_duplicate_window_at_every_offset_pair(spark):
    offset_pairs = [(a, b) for a in range(21) for b in range(21)]
    texts = {
        2 * pair_id
        + side: " ".join(
            [f"{pair_id}/{side}"] * offset + random_words(35, pair_id) + [f"end{side}"]
        )
        for pair_id, offsets in enumerate(offset_pairs)
        for side, offset in enumerate(offsets)
    }
    rows = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, texts)).select(
            "doc_id", "removed"
        )
    )
    assert [spans for _, spans in rows] == [
        [{"start": offset, "end": offset + 35}]
        for offsets in offset_pairs
        for offset in offsets
    ]


@pytest.mark.parametrize("window, period", [(12, 7), (13, 13), (1, 1)])
def test_two_word_vocabulary_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60))) for doc_id in range(80)
    }
    result = remove_repeated_passages(make_documents_df(spark, texts), window, period)
    assert digests(result) == brute_force.find_repeated_passages(texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeated_passages(
        make_documents_df(spark, {1: " x\n\na b c\ty  z", 2: "w a b c "}), 3, 3
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (1, " x\n\ny  z"),
        (2, "w "),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents, tidy_texts
):
    assert digests(
        remove_repeated_passages(untidy_documents)
    ) == brute_force.find_repeated_passages(tidy_texts)


def test_hot_key_is_distributed_across_all_buckets():
    hot_key_occurrences = repeats.Occurrences(
        np.full((8000, 1), 7, np.uint64), np.arange(8000), np.zeros(8000, int)
    )
    bucket_sizes = [
        len(ids) // 8
        for ids in repeats._partition_keys([hot_key_occurrences], 16)[
            "doc_ids"
        ].to_pylist()
    ]
    assert sum(bucket_sizes) == 8000 and max(bucket_sizes) < 700


def test_partially_matching_keys_are_not_duplicates():
    is_duplicate, is_redundant = repeats._find_duplicate_keys(
        np.array([[1, 1], [1, 2], [1, 1], [2, 2]], np.uint64)
    )
    assert (
        is_duplicate.tolist() == [True, False, True, False] and is_redundant.sum() == 1
    )
