"""Tests for tokenization, sequence packing and the token store."""

import json
import os
import struct
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from linegauge.llm import packing, queries
from linegauge.llm.packing import BestFitPacker, Piece, pack_documents, explode_pieces
from linegauge.llm.token_store import read_tokens, write_tokens
from linegauge.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.brute_force import crc32, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_document_column,
    make_documents_df,
    random_text,
)
from tests.support import collect_sorted_rows
from tests.test_plans import get_query_plan

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'a1é点  \x85\x1c\0",
    " ",
    "  ",
    "'s",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|",
    "\U0001f600",
]


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_file()).read_text())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, texts):
    assert encode_texts(encoder, texts) == [[*token_ids(text), 7] for text in texts]


def test_full_word_cache_preserves_token_ids():
    encoder = Encoder(Path(default_tokenizer_file()).read_text(), remembered_words=40)
    long_words = " ".join(
        "a" * size + suffix for size in range(19, 26) for suffix in ("b", "c", "\0")
    )
    for text in (
        random_text(100, 1),
        long_words,
        long_words,
        random_text(100, 2, "fr"),
        random_text(100, 1),
    ):
        assert encode_texts(encoder, [text]) == [[*token_ids(text), 7]]


@pytest.mark.parametrize(
    "name, change",
    [("word_bpe_49k.json", {}), ("byte_bpe_50k.json", {"add_prefix_space": True})],
)
def test_other_tokenizers_fall_back_to_full_text_encoding(name, change):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text())
    config["pre_tokenizer"].update(change)
    texts = ["Hello, World.\nAgain", "", "a  b"]
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(Encoder(json.dumps(config)), texts) == expected


def test_packs_each_token_exactly_once_with_low_padding(spark, any_corpus):
    pieces = collect_sorted_rows(queries.packed_pieces(spark, any_corpus))
    tokens_by_doc = {
        doc_id: [*token_ids(text), 1]
        for doc_id, text in read_document_column(any_corpus).items()
    }
    assert [piece[:5] for piece in pieces] == [
        (
            doc_id,
            start,
            len(tokens[start : start + 2048]),
            crc32(tokens[start : start + 2048]),
            len(tokens),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
        for start in range(0, len(tokens), 2048)
    ]
    sequences = [
        list(group)
        for _, group in groupby(sorted(pieces, key=lambda p: p[5:]), key=lambda p: p[5])
    ]
    for sequence in sequences:
        *offsets, total_length = accumulate((piece[2] for piece in sequence), initial=0)
        assert [piece[6] for piece in sequence] == offsets and total_length <= 2048
    assert len(sequences) <= 1.02 * sum(map(len, tokens_by_doc.values())) / 2048 + 2


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, most_open=2)
    closed_windows = packer.place(
        Piece(None, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 10)
    )
    assert [[piece.length for piece in window] for window in closed_windows] == [
        [7, 2],
        [6, 4],
        [10],
    ]
    assert [[piece.length for piece in window] for window in packer.leftovers()] == [
        [5]
    ]


def test_merges_partial_sequences_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "_PARTITIONS_PER_MERGE", 3)
    documents = spark.range(6, numPartitions=6).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    sequences = collect_sorted_rows(
        pack_documents(documents, capacity=6).select("sequence_id", "ids")
    )
    assert len(dict(sequences)) == 2
    assert [ids for _, ids in sequences] == [
        struct.pack("<6I", *[*token_ids("a"), 1] * 3)
    ] * 2


def test_packing_preserves_rows_with_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents,
):
    expected = [
        (d, len(token_ids(text)) + 1)
        for d, text in collect_sorted_rows(untidy_documents.select("doc_id", "text"))
    ]
    assert (
        collect_sorted_rows(
            explode_pieces(pack_documents(untidy_documents)).select("doc_id", "length")
        )
        == expected
    )


def test_token_store_round_trip(spark, any_corpus):
    tokens_by_doc = {
        doc_id: [*token_ids(text), 0]
        for doc_id, text in sorted(read_document_column(any_corpus).items())
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, any_corpus)) == expected


def test_pyarrow_reads_documents_in_order_across_orc_files(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), str(tmp_path), shard_bytes=2**16
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    rows = [
        row
        for file in files
        for row in orc.read_table(file, ["doc_id", "ids"]).to_pylist()
    ]
    assert len(files) > 2
    assert rows == [
        {"doc_id": doc_id, "ids": [*token_ids(text), 0]}
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(make_documents_df(spark, {}), str(tmp_path))


def test_orc_files_use_stripes_indexes_bloom_filters_and_predicate_pushdown(
    spark, tmp_path
):
    documents = spark.range(6000).selectExpr(
        "id * 2 AS doc_id", "md5(string(id)) AS text"
    )
    write_tokens(documents, str(tmp_path), stripe_bytes=2**16)
    [file] = (tmp_path / "tokens").glob("*.orc")
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(file)), apache.orc.OrcFile.readerOptions(hadoop_conf)
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert (
        footer.count("BLOOM_FILTER_UTF8") == 1
        and "ROW_INDEX" in footer
        and "DIRECT_V2" in footer
    )
    lookup = read_tokens(spark, str(tmp_path)).filter("doc_id = 4242")
    assert "EqualTo(doc_id,4242)" in get_query_plan(lookup) and lookup.count() == 1


def test_token_store_deduplicates_by_doc_id_and_handles_conflicting_columns(
    spark, tmp_path, untidy_documents, tidy_texts
):
    write_tokens(untidy_documents, str(tmp_path))
    stored_rows = collect_sorted_rows(
        read_tokens(spark, str(tmp_path)).select("doc_id", "ids")
    )
    assert stored_rows == [
        (doc_id, [*token_ids(text), 0]) for doc_id, text in tidy_texts.items()
    ]
