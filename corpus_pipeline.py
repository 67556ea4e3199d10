"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, regardless of name, and every stage
returns an empty DataFrame for empty input. Text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from linegauge.llm.corpus import store
from linegauge.llm.decontamination import drop_contaminated
from linegauge.llm.language import fit_language_model, filter_by_language
from linegauge.llm.near_dedup import drop_near_duplicates
from linegauge.llm.packing import pack_documents, explode_pieces
from linegauge.llm.pii import fit_pii_model, redact_personal_data
from linegauge.llm.queries import read_benchmark, read_documents


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents in no known language.

    Text that is null, empty or has no letters is dropped. A null `lang` or `doc_id` is allowed.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with a null id are dropped, and for duplicate ids the row with the greatest text is kept.
    Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and duplicate ids are handled as in `deduplicate_documents`. Texts with no words are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` where the text changed. No rows are dropped."""
    return redact_personal_data(docs, fit_pii_model(), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of a 2,048-token sequence, with its token ids. Null text is packed as empty."""
    return explode_pieces(pack_documents(docs)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each stage's output is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.folder.remove()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
