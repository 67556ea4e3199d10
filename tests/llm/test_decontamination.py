import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import queries
from linegauge.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    read_document_column,
    make_documents_df,
    read_benchmark_items,
)
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_query_matches_brute_force(spark, any_corpus):
    expected = brute_force.find_benchmark_overlap(
        read_document_column(any_corpus), read_benchmark_items(any_corpus)
    )
    assert collect_sorted_rows(queries.benchmark_overlap(spark, any_corpus)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted_up_to_first_sentinel(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols)).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize("block_bytes", [200, 10**6], ids=["in blocks", "at once"])
def test_finds_maximal_exact_matches(spark, block_bytes):
    rng = random.Random(3)
    texts, items = (
        {n: "".join(rng.choices("ab", k=rng.randrange(30))) for n in range(size)}
        for size in (40, 8)
    )
    expected = []
    for doc_id, text in texts.items():
        spans = [(a, b) for b in range(len(text) + 1) for a in range(b)]
        for item_id, item in items.items():
            matches = [
                (a, b)
                for a, b in spans
                if b - a >= min(6, len(item)) and text[a:b] in item
            ]
            maximal_matches = [
                (a, b)
                for a, b in matches
                if sum(c <= a and b <= d for c, d in matches) == 1
            ]
            expected += [(doc_id, a, b, str(item_id)) for a, b in maximal_matches]
    documents = make_documents_df(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    benchmark = make_benchmark_df(
        spark, *((item_id, ",".join(item)) for item_id, item in items.items())
    )
    result = find_benchmark_matches(documents, benchmark, 6, block_bytes)
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "inline(matches)")
    ) == sorted(expected)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, {1: "a", 2: None}), make_benchmark_df(spark)
        ).count()
        == 2
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(
    spark, untidy_documents, tidy_texts
):
    decontaminated = drop_contaminated(
        untidy_documents, make_benchmark_df(spark, (1, tidy_texts[4]))
    )
    assert decontaminated.columns == untidy_documents.columns
    assert (
        collect_sorted_rows(decontaminated.select("doc_id", "text"))
        == list(tidy_texts.items())[:3]
    )
