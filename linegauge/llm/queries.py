"""Ready-made runs of the text operators over a folder with `documents.parquet` and `benchmark.parquet`.

Each returns counts and checksums in place of texts and ids, which makes two runs cheap to compare.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    expr,
    regexp_replace,
    sha2,
    trim,
)

from linegauge.llm.decontamination import find_benchmark_matches
from linegauge.llm.language import fit_language_model, identify_languages
from linegauge.llm.near_dedup import group_near_duplicates
from linegauge.llm.packing import pack_documents, explode_pieces
from linegauge.llm.pii import PATTERN_KINDS, find_pii, fit_pii_model
from linegauge.llm.substring_dedup import remove_repeated_passages
from linegauge.llm.suffix_dedup import remove_duplicate_substrings
from linegauge.llm.token_store import read_tokens, write_tokens
from linegauge.runtime import create_scratch_folder
from linegauge.sources.inputs import table_location

_N_REMOVED_SQL = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, "documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, "benchmark"))


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the regex matches."""

    def serialize_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_pii(read_documents(spark, folder), fit_pii_model())
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_documents(spark, folder).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return explode_pieces(pack_documents(read_documents(spark, folder))).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def passage_dedup_results(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 35 words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        expr(_N_REMOVED_SQL),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store, read it back and return each document's offset and checksum."""

    @arrow_udf("long")
    def compute_crc32(token_lists: pa.Array) -> pa.Array:
        token_ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(token_lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    store_path = create_scratch_folder(spark, "tokens").path
    write_tokens(read_documents(spark, folder), store_path)
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", compute_crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark contamination and the items it matches."""
    matches = find_benchmark_matches(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    return matches.selectExpr(
        "*", "array_sort(array_distinct(array_compact(matches.item_id))) AS items"
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    groups = group_near_duplicates(read_documents(spark, folder), shingle_words=2)
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def suffix_dedup_results(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 50 bytes found in an earlier document."""
    return remove_duplicate_substrings(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_SQL,
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
