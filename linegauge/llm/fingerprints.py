"""I-Match fingerprints, implemented with built-in Spark functions only.

I-Match (Chowdhury et al., 2002) drops terms that are too common or too rare to characterize a
document, and hashes the sorted set of remaining terms. A single changed term still changes that
hash, so hashing is repeated on random subsets of the lexicon (Kolcz et al., 2004): a subset that
excludes the changed terms keeps its signature.

A few wide subsets tolerate one or two changed terms. To handle heavier edits, the lexicon is also
hash-partitioned, and each partition is halved recursively. The signature is computed from the
smallest nested subset that still contains enough of the document's terms. The impact of an edit
therefore depends on the fraction of terms changed, and long documents are as robust as short ones.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linegauge.llm.corpus import Corpus, store
from linegauge.runtime import Written, broadcast_if_few_rows

# Each wide subset samples two thirds of the terms by checking whether one low byte of the hash is below the limit.
_WIDE_SUBSETS = 4
_WIDE_LIMIT = 171
# The high bits of a term's hash are its lexicon partition ID. The remaining bits are its rank in that partition.
_RANK_BITS = 58
_NUM_PARTS = 2 ** (64 - _RANK_BITS)
NUM_SIGNATURES = 1 + _WIDE_SUBSETS + _NUM_PARTS


def _distinct_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def build_lexicon(
    documents: DataFrame, min_idf: float = math.log(5), max_idf: float = math.log(5000)
) -> Written:
    """Return the hash (`term`) and `idf` of each term whose IDF is between `min_idf` and `max_idf`.

    IDF is ln(document count / document frequency). Terms are lowercased runs of letters and digits,
    counted over all documents. Terms that occur in only one document are always excluded. Each term
    must occur in a minimum fraction of the documents, so the lexicon does not grow with the corpus.
    Input rows are handled as in `fingerprint_documents`.
    """
    corpus = Corpus.of(documents)
    terms_df = corpus.texts.select(
        explode_outer(_distinct_terms()).alias("word")
    ).filter("word IS NOT NULL")
    doc_freq_df = (
        terms_df.groupBy(xxhash64("word").alias("term")).count().filter("count > 1")
    )
    idf = log(lit(corpus.n_documents) / col("count"))
    return store(
        doc_freq_df.select("term", idf.alias("idf")).filter(
            col("idf").between(min_idf, max_idf)
        )
    )


def _wide_signatures_sql() -> str:
    """Build the SQL for the signatures of `terms` over the full lexicon and each wide subset."""
    hash_bytes = (
        f"shiftright(term, {8 * byte_idx}) & 255" for byte_idx in range(_WIDE_SUBSETS)
    )
    subsets = ", ".join(
        f"filter(terms, term -> {hash_byte} < {_WIDE_LIMIT})"
        for hash_byte in hash_bytes
    )
    subset_signatures = f"transform(array({subsets}), subset -> IF(size(subset) > 0, xxhash64(subset), NULL))"
    return f"concat(array(IF(size(terms) > 0, xxhash64(terms), whole)), {subset_signatures})"


def _with_parts(documents: DataFrame) -> DataFrame:
    """Add `parts`, a map from lexicon partition ID to terms. Partitions are contiguous in the sorted `terms`."""
    next_in_same_part = f"shiftright(term ^ get(terms, place + 1), {_RANK_BITS}) = 0"
    end_offsets = f"array_compact(transform(terms, (term, place) -> IF({next_in_same_part}, NULL, place + 1)))"
    start = "coalesce(get(ends, number - 1), 0)"
    entry = f"struct(shiftright(terms[beyond - 1], {_RANK_BITS}), slice(terms, {start} + 1, beyond - {start}))"
    parts = f"map_from_entries(transform(ends, (beyond, number) -> {entry}))"
    return documents.withColumn("ends", expr(end_offsets)).withColumn(
        "parts", expr(parts)
    )


def _narrow_signatures_sql(min_terms: int) -> str:
    """Build the SQL for one signature per lexicon partition.

    Each signature covers the terms whose rank has no more bits than that of the `min_terms`-th term.
    """
    cutoff = f"get(part, {min_terms - 1})"
    in_subset = f"coalesce(term <= {cutoff} OR term ^ {cutoff} < {cutoff} & {2**_RANK_BITS - 1}, true)"
    signature = f"IF(part IS NULL, NULL, xxhash64(filter(part, term -> {in_subset})))"
    part_ids = f"sequence({-_NUM_PARTS // 2}L, {_NUM_PARTS // 2 - 1}L)"
    return f"map_values(map_zip_with(map_from_arrays({part_ids}, {part_ids}), parts, (name, same, part) -> {signature}))"


def fingerprint_documents(
    documents: DataFrame, lexicon: Written, min_terms: int = 2
) -> DataFrame:
    """Return `doc_id` and `signatures`: one for the full lexicon, one per wide subset, then one per partition.

    Each lexicon partition is halved as long as at least `min_terms` of the document's terms remain.
    Higher values reduce false positives, and lower values tolerate heavier edits.

    A subset with none of the document's terms has a null signature. A document with no lexicon
    terms falls back to the hash of its text, so it matches only exact duplicates. Null text is
    treated as empty, and texts are never truncated. Rows with a null `doc_id` are dropped, and the
    rest are deduplicated by `doc_id`, keeping the text that sorts last. Other columns are ignored,
    and empty input yields an empty result.
    """
    if min_terms < 1:
        raise ValueError("A signature rests on at least one term")
    texts_df = Corpus.of(documents).texts.select(
        "doc_id", xxhash64("text").alias("whole"), "text"
    )
    words_df = texts_df.select(
        "doc_id", "whole", posexplode_outer(_distinct_terms()).alias("place", "word")
    )
    lexicon_df = broadcast_if_few_rows(lexicon.frame.select("term"), lexicon.rows)
    joined_df = words_df.join(lexicon_df, xxhash64("word") == col("term"), "left")
    # Always keep each document's first row so that documents with no lexicon terms are not dropped.
    joined_df = joined_df.filter("term IS NOT NULL OR coalesce(place, 0) = 0")
    terms_df = joined_df.groupBy("doc_id", "whole").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    signatures_sql = (
        f"concat({_wide_signatures_sql()}, {_narrow_signatures_sql(min_terms)})"
    )
    return _with_parts(terms_df).selectExpr("doc_id", f"{signatures_sql} AS signatures")


def signature_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_signatures(signatures: str | Column) -> Column:
    """Format signatures as colon-separated hex. Null signatures (empty subsets) become empty fields."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )
