"""Engine-level analysis of the facts: repeat passes, duplicates from reloads and recurring ids.

A test engine or a stuck scanner can heavily skew `engine_id`, so this module uses aggregations
that are partially computed before the shuffle and avoids windows partitioned by engine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from linegauge import runtime
from linegauge.functions.parsing import lower_ascii
from linegauge.operators.star import with_date
from linegauge.schemas import FACT_PRODUCTION

# Deduplication key: facts that match on all of these columns are duplicates.
FACT_CONTENT_COLUMNS = [
    column for column in FACT_PRODUCTION.columns if column != FACT_PRODUCTION.key
]


def deduplicate_passes(facts: DataFrame) -> DataFrame:
    """Return one row per distinct pass, with its row count and its minimum and maximum `production_id`."""
    return facts.groupBy(*FACT_CONTENT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("production_id").alias("first_id"),
        F.max("production_id").alias("last_id"),
    )


def find_duplicate_passes(facts: DataFrame) -> DataFrame:
    """Return passes that are stored more than once, each with the id of the row to keep."""
    return (
        deduplicate_passes(facts)
        .filter("copies > 1")
        .selectExpr(*FACT_CONTENT_COLUMNS, "first_id AS kept_production_id")
    )


def find_reloaded_facts(facts: DataFrame, duplicate_passes: DataFrame) -> DataFrame:
    """Return the facts that match `duplicate_passes`, excluding the first occurrence of each."""
    return facts.join(duplicate_passes, FACT_CONTENT_COLUMNS).filter(
        "production_id > kept_production_id"
    )


def engine_history(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each engine's fact count, distinct pass count, and first and last pass results."""
    engines = (
        with_date(deduplicate_passes(facts), dates)
        .groupBy("engine_id")
        .agg(
            F.sum("copies").alias("facts"),
            count("*").alias("passes"),
            F.min(struct("full_date", "first_id", "defect_flag")).alias("first"),
            F.max(struct("full_date", "last_id", "defect_flag", "machine_id")).alias(
                "last"
            ),
        )
    )
    return engines.selectExpr(
        "engine_id",
        "facts",
        "passes",
        "first.full_date AS first_date",
        "first.defect_flag AS first_defect",
        "last.full_date AS last_date",
        "last.defect_flag AS last_defect",
        "last.machine_id AS last_machine_id",
    )


def find_engine_overlap(cleaned: DataFrame, facts: DataFrame) -> DataFrame:
    """Return incoming engine ids that are already stored or duplicated in the batch (case-insensitive).

    If the batch is small enough, its id hashes are broadcast so that only matching facts are shuffled.
    """
    normalized_id = lower_ascii("engine_id").alias("engine_id")
    incoming = cleaned.groupBy(normalized_id).agg(
        count("*").alias("incoming_records"),
        F.min("source_row").alias("first_source_row"),
    )
    incoming, engine_count = runtime.checkpoint_and_count(incoming)
    if engine_count <= runtime.MOST_BROADCAST_KEYS:
        incoming_hashes = broadcast(
            incoming.select(xxhash64("engine_id").alias("wanted"))
        )
        facts = facts.join(
            incoming_hashes,
            xxhash64(lower_ascii("engine_id")) == col("wanted"),
            "left_semi",
        )
    stored = facts.groupBy(normalized_id).agg(
        count("*").alias("stored_facts"),
        F.max("production_id").alias("last_production_id"),
    )
    joined = incoming.join(stored, "engine_id", "left").fillna(0, "stored_facts")
    return joined.filter("incoming_records + stored_facts > 1")
