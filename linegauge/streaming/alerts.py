"""Alert on torque outliers using each assembly line's running statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD, exceeds_threshold
from linegauge.operators import running
from linegauge.operators.cleaning import filter_valid_torque
from linegauge.runtime import materialize
from linegauge.schemas import BIGINT, DOUBLE, INT, TableSpec, struct_of
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import start_job

TORQUE_ALERTS = TableSpec(
    "torque_alerts",
    struct_of(
        arrival_seq=BIGINT,
        assembly_line=INT,
        torque_value=DOUBLE,
        history_units=BIGINT,
        torque_zscore=DOUBLE,
    ),
)
LINE_HISTORY = TableSpec("line_torque_history", running.HISTORY_SCHEMA)


def start_torque_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    threshold: float = DEFAULT_Z_THRESHOLD,
    fewest_units: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Append z-score outliers to `torque_alerts` once their line has at least `fewest_units` prior readings.

    Batches must arrive in `arrival_seq` order; rows within a batch may be unordered. Each line's history
    is stored as a table row because per-key streaming state would process a whole line in one task.
    History is updated only after the alerts are written, so a replayed batch sees the same history.
    """
    valid_df = filter_valid_torque(feed).filter("assembly_line IS NOT NULL")
    is_alert = (col("history_units") >= fewest_units) & exceeds_threshold(
        col("torque_zscore"), threshold
    )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        history_table = warehouse.table(LINE_HISTORY)
        if history_table.has_seen(idempotency_key):
            return
        blocks = running.split_into_blocks(batch_df, history_table.read())
        with materialize(blocks.sums) as sums:
            blocks = blocks._replace(sums=sums.frame)
            warehouse.table(TORQUE_ALERTS).append(
                running.running_zscores(blocks).filter(is_alert), idempotency_key
            )
            history_table.replace(running.update_history(blocks), idempotency_key)

    return start_job(
        valid_df.select("arrival_seq", "assembly_line", "torque_value"),
        warehouse,
        "alerts",
        process_batch,
        every,
    )
