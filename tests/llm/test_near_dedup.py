import random

import numpy as np
import pytest

from linegauge.llm import queries
from linegauge.llm.components import EDGE_SCHEMA, connected_components
from linegauge.llm.near_dedup import (
    drop_near_duplicates,
    estimate_jaccard_similarity,
    group_near_duplicates,
    compute_minhash_signatures,
    build_odd_sketches,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    read_document_column,
    make_documents_df,
    mutate_text,
    random_text,
)
from tests.support import collect_sorted_rows


def expected_groups(texts, *params) -> list[tuple]:
    return [row[:3] for row in brute_force.find_near_duplicates(texts, *params)]


def test_query_matches_brute_force(spark, any_corpus):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, any_corpus)
    ) == brute_force.find_near_duplicates(read_document_column(any_corpus))


@pytest.mark.parametrize(
    "shared, error", [(800, 0.03), (900, 0.025), (980, 0.012), (1000, 0)]
)
def test_odd_sketches_estimate_high_similarities(shared, error):
    unions = np.random.default_rng(shared).integers(0, 2**64, (300, 1000), np.uint64)
    num_exclusive = (1000 - shared) // 2
    sketches = [
        build_odd_sketches(compute_minhash_signatures(list(sets)))
        for sets in (unions[:, num_exclusive:], unions[:, : 1000 - num_exclusive])
    ]
    estimates = estimate_jaccard_similarity(*sketches)
    assert (
        estimates.mean() == pytest.approx(shared / 1000, abs=0.005)
        and estimates.std() <= error
    )


def test_groups_pairs_at_similarity_threshold_but_not_below(spark):
    texts = {
        4 * pair
        + 2 * below_threshold
        + side: " ".join(f"{pair}/{below_threshold}/{word}" for word in range(size))
        for pair in range(150)
        for below_threshold in (0, 1)
        for side, size in enumerate((100, 80 - below_threshold))
    }
    groups = collect_sorted_rows(
        group_near_duplicates(make_documents_df(spark, texts), shingle_words=1)
    )
    assert [group_id for _, _, group_id in groups] == [
        doc_id - (doc_id % 4 == 1) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("chunk_documents", [4, 1024])
def test_large_duplicate_group_matches_brute_force(spark, chunk_documents):
    article = random_text(150, 1)
    boilerplate = random_text(60, 2)
    rng = random.Random(4)
    texts = [mutate_text(article, rng.randrange(14), seed) for seed in range(120)]
    texts += [mutate_text(texts[seed], 6, -seed) for seed in range(40)]
    texts += [
        f"{boilerplate} {random_text(rng.randrange(3, 40), 1000 + seed)}"
        for seed in range(80)
    ]
    texts += [f"{texts[-seed]} more" for seed in range(1, 20)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    groups = group_near_duplicates(
        make_documents_df(spark, texts), 2, chunk_documents=chunk_documents
    )
    assert collect_sorted_rows(groups) == expected_groups(texts)


@pytest.mark.parametrize("shingle_words, percent", [(5, 80), (3, 50), (2, 100)])
def test_custom_shingle_size_and_threshold_match_brute_force(
    spark, odd_corpus, shingle_words, percent
):
    groups = group_near_duplicates(
        queries.read_documents(spark, odd_corpus), shingle_words, percent
    )
    assert collect_sorted_rows(groups) == expected_groups(
        read_document_column(odd_corpus), shingle_words, percent
    )


def test_components_too_large_for_one_task_are_contracted(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (-5, -4),
        (-5, -4),
        (-9, -9),
    ]
    expected = [(-9, -9), (-5, -5), (-4, -5), *((n, 0) for n in range(300))]
    expected += [(n, 1000) for n in (*range(1000, 1300), 1500)]
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, EDGE_SCHEMA), 60).frame
        )
        == expected
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents, tidy_texts
):
    deduplicated = drop_near_duplicates(untidy_documents)
    assert deduplicated.columns == untidy_documents.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (doc_id, tidy_texts[doc_id]) for doc_id in (1, 3, 4)
    ]
