"""Compute running z-scores of torque readings against all earlier readings on the same line.

Each line's readings are split into blocks. Prefix sums are first computed over the small set of
per-block aggregates, so the row-level window only has to cover one block. This avoids skew: a
line with most of the readings is spread across tasks like any other data.

Values are shifted by the line's first reading, its `pivot`, before they are summed. This keeps
the variance numerically stable, and exactly zero while the torque is constant.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linegauge.functions.columns import alias_expressions
from linegauge.operators.ordering import BLOCK_COLUMN, with_blocks
from linegauge.schemas import BIGINT, DOUBLE, INT, struct_of

HISTORY_SCHEMA = struct_of(
    assembly_line=INT, pivot=DOUBLE, units=BIGINT, mean=DOUBLE, variance=DOUBLE
)

# Each reading's contribution to the running sums, and the statistics derived from those sums.
_MOMENT_TERMS = {
    "units": "1",
    "total": "torque_value - pivot",
    "squares": "pow(torque_value - pivot, 2)",
}
_MEAN = "pivot + try_divide(total, units)"
_VARIANCE = "greatest(0, try_divide(squares, units) - pow(try_divide(total, units), 2))"


class ReadingBlocks(NamedTuple):
    """Readings with their block id, plus the sums and exclusive prefix sums per line and block."""

    readings: DataFrame
    sums: DataFrame


def _preceding_sum_sql(term: str, window: str) -> str:
    return f"coalesce(sum({term}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"


def split_into_blocks(readings: DataFrame, history: DataFrame) -> ReadingBlocks:
    """Split readings into blocks and compute each block's sums and prefix sums.

    `history` follows `HISTORY_SCHEMA` and summarises all earlier readings.
    """
    blocked_df, num_blocks = with_blocks(readings, ["arrival_seq"], readings.count())
    is_constant = "min(torque_value) = max(torque_value)"
    moments = alias_expressions(
        pivot="min_by(torque_value, arrival_seq)",
        units="count(*)",
        mean=f"if({is_constant}, min(torque_value), avg(torque_value))",
        variance=f"if({is_constant}, 0, var_pop(torque_value))",
    )
    # Window partitions stay small: there is one row per block, and the block count is capped.
    line_window = f"PARTITION BY assembly_line ORDER BY {BLOCK_COLUMN}"
    block_sums = (
        blocked_df.groupBy("assembly_line", BLOCK_COLUMN)
        .agg(*moments)
        .unionByName(history.withColumn(BLOCK_COLUMN, lit(-1)))
        .withColumn("pivot", expr(f"first(pivot) OVER ({line_window})"))
        .select(
            "*",
            *alias_expressions(
                total="units * (mean - pivot)",
                squares="units * (variance + pow(mean - pivot, 2))",
            ),
        )
        .select(
            "*",
            *alias_expressions(
                **{
                    f"earlier_{name}": _preceding_sum_sql(name, line_window)
                    for name in _MOMENT_TERMS
                }
            ),
        )
    )
    return ReadingBlocks(
        blocked_df.repartitionById(num_blocks, BLOCK_COLUMN), block_sums
    )


def running_zscores(blocks: ReadingBlocks) -> DataFrame:
    """Return each reading with the count of earlier readings on its line and its z-score against them."""
    block_window = f"PARTITION BY assembly_line, {BLOCK_COLUMN} ORDER BY arrival_seq"
    running_sums = {
        name: expr(f"earlier_{name} + {_preceding_sum_sql(term, block_window)}")
        for name, term in _MOMENT_TERMS.items()
    }
    score_cols = alias_expressions(
        history_units="units",
        torque_zscore=f"try_divide(torque_value - ({_MEAN}), sqrt({_VARIANCE}))",
    )
    cumulative_df = blocks.readings.join(
        blocks.sums, ["assembly_line", BLOCK_COLUMN]
    ).withColumns(running_sums)
    return cumulative_df.select(
        "arrival_seq", "assembly_line", "torque_value", *score_cols
    )


def update_history(blocks: ReadingBlocks) -> DataFrame:
    """Return the updated per-line statistics to use as history for the next batch."""
    line_sums = blocks.sums.groupBy("assembly_line", "pivot").agg(
        *alias_expressions(**{name: f"sum({name})" for name in _MOMENT_TERMS})
    )
    return line_sums.select(
        "assembly_line",
        "pivot",
        "units",
        *alias_expressions(mean=_MEAN, variance=_VARIANCE),
    )
