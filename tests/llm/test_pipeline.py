"""Integration tests for the corpus pipeline. The injected documents and their PII are synthetic."""

import struct

import pytest

import corpus_pipeline
from linegauge.llm.queries import read_documents
from tests.llm.brute_force import tokenizer
from tests.llm.corpora import mutate_text, random_text, write_corpus
from tests.support import collect_sorted_rows


def decode_documents(pieces) -> dict[int, str]:
    tokens_by_doc = {}
    for doc_id, _, data in collect_sorted_rows(pieces.select("doc_id", "start", "ids")):
        tokens_by_doc.setdefault(doc_id, []).extend(
            struct.unpack(f"<{len(data) // 4}I", data)
        )
    return {
        doc_id: tokenizer().decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        100 + i: random_text(200, i, lang)
        for i, lang in enumerate(["en", "de", "fr", "es"] * 3)
    }
    clean_texts[112] = random_text(3000, 50)
    benchmark_text = random_text(25, 51)
    dirty_texts = {
        1001: None,
        1002: "123 456",
        1003: clean_texts[100],
        1004: mutate_text(clean_texts[101], 2, 1),
        1005: f"{random_text(50, 52)} {benchmark_text} {random_text(50, 53)}",
        1006: f"{random_text(30, 54)} ann@example.org {random_text(30, 55)}",
    }
    corpus_dir = write_corpus(
        tmp_path, clean_texts | dirty_texts, [(1, benchmark_text)]
    )
    expected = clean_texts | {
        1006: dirty_texts[1006].replace("ann@example.org", "<EMAIL>")
    }
    assert decode_documents(corpus_pipeline.run(spark, corpus_dir)) == expected


def test_pipeline_handles_edge_case_documents(spark, odd_corpus):
    decoded = decode_documents(corpus_pipeline.run(spark, odd_corpus))
    assert {-(2**63), *range(100, 120)} <= set(decoded) and not {
        -7,
        -1,
        4,
        14,
        2**63 - 1,
    } & set(decoded)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


# Five rows contain letters, and there are four distinct IDs. Documents 1 and 2 are contaminated near-duplicates.
@pytest.mark.parametrize(
    "name, rows",
    [
        ("language_id", 5),
        ("near_dedup", 3),
        ("decontamination", 2),
        ("pii", 8),
        ("packing", 8),
    ],
)
def test_stage_handles_null_ids_duplicate_ids_and_conflicting_columns(
    spark, odd_corpus, untidy_documents, name, rows
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, untidy_documents.filter("NOT text <=> 'aa'"), odd_corpus
    )
    assert result.toArrow().num_rows == rows
    assert name == "packing" or result.dtypes == untidy_documents.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_for_empty_input(spark, empty_corpus, name, stage):
    documents = read_documents(spark, empty_corpus)
    result = stage(spark, documents, empty_corpus)
    assert result.dtypes == documents.dtypes and result.isEmpty()
