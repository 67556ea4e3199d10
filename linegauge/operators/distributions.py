"""Distribution shift between an incoming batch and stored history, using the Kolmogorov-Smirnov distance.

Both sides are aggregated to counts per value before comparison. Cumulative sums are computed within
value-range blocks and offset by the preceding blocks' totals, so no task processes all values of a line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linegauge.functions.columns import alias_expressions
from linegauge.runtime import materialize
from linegauge.schemas import MEASURES

_SIDES = ("stored", "incoming")
_GROUP_KEYS_SQL = "assembly_line, measure"
_BLOCK_KEYS = ["assembly_line", "measure", "block"]


def compute_distribution_shift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each side's unit count and the Kolmogorov-Smirnov `distance` per `assembly_line` and measure.

    The distance is the maximum difference between the two empirical CDFs, and `at_value` is the
    smallest value at which it occurs. Differences are compared using exact arithmetic. Both
    columns are null if either side has no facts.
    """
    combined = stored.selectExpr("true AS is_stored", "assembly_line", *MEASURES).union(
        incoming.selectExpr("false", "smallint(assembly_line)", *MEASURES)
    )
    unpivoted = combined.unpivot(
        ["is_stored", "assembly_line"], list(MEASURES), "measure", "value"
    )
    by_value = unpivoted.groupBy(
        "assembly_line",
        "measure",
        *alias_expressions(block="floor(value / 100)"),
        "value",
    )
    counts = materialize(
        by_value.agg(
            *alias_expressions(
                stored="count_if(is_stored)", incoming="count_if(NOT is_stored)"
            )
        )
    ).frame

    def format_per_side(template: str) -> list[str]:
        return [template.format(side=side) for side in _SIDES]

    block_totals = counts.groupBy(*_BLOCK_KEYS).agg(
        *map(expr, format_per_side("sum({side}) AS {side}"))
    )
    block_offsets = block_totals.selectExpr(
        *_BLOCK_KEYS,
        *format_per_side(
            f"sum({{side}}) OVER (PARTITION BY {_GROUP_KEYS_SQL} ORDER BY block) - {{side}} AS {{side}}_before"
        ),
        *format_per_side(
            f"sum({{side}}) OVER (PARTITION BY {_GROUP_KEYS_SQL}) AS {{side}}_units"
        ),
    )
    cumulative_sql = f"{{side}}_before + sum({{side}}) OVER (PARTITION BY {_GROUP_KEYS_SQL}, block ORDER BY value)"
    cumulative_counts = counts.join(block_offsets, _BLOCK_KEYS).selectExpr(
        "*", *format_per_side(f"CAST({cumulative_sql} AS DECIMAL(18)) AS {{side}}_to")
    )
    scaled_diff_sql = "abs(incoming_to * stored_units - stored_to * incoming_units)"
    max_diffs = cumulative_counts.groupBy(
        "assembly_line", "measure", "stored_units", "incoming_units"
    ).agg(
        *alias_expressions(
            widest=f"min(struct(-{scaled_diff_sql} AS below_zero, value))"
        )
    )
    return max_diffs.selectExpr(
        "* EXCEPT (widest)",
        "try_divide(double(-widest.below_zero), double(stored_units) * incoming_units) AS distance",
        "if(least(stored_units, incoming_units) > 0, widest.value, NULL) AS at_value",
    )
