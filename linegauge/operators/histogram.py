"""Equal-width histograms of stored measures.

Bins include their lower edge, and the last bin also includes its upper edge. Binning uses integer
hundredths, so floating-point error never moves a value on an edge into the wrong bin.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import to_hundredths_sql
from linegauge.runtime import create_local_df
from linegauge.schemas import BIGINT, DOUBLE, INT, STRING, struct_of

DEFAULT_BINS = 20

# `cell` is a sequential bin ID that is unique across all measures.
_BIN_SCHEMA = struct_of(
    cell=BIGINT, measure=STRING, bin=INT, lower_edge=DOUBLE, upper_edge=DOUBLE
)

Ranges = Mapping[str, tuple[Decimal | None, Decimal | None]]


def measure_ranges(facts: DataFrame, measures: Sequence[str]) -> Ranges:
    """Return the (min, max) of each measure, or (None, None) if `facts` is empty."""
    row = facts.agg(
        *alias_expressions(
            **{name: f"array(min({name}), max({name}))" for name in measures}
        )
    ).first()
    return {name: tuple(row[name]) for name in measures}


def _start_and_width(min_value: Decimal, max_value: Decimal) -> tuple[int, int]:
    """Return the range's start and width in hundredths. A constant measure is padded by 0.5 on each side."""
    padding = 50 if min_value == max_value else 0
    return (
        int(min_value * 100) - padding,
        int((max_value - min_value) * 100) + 2 * padding,
    )


def compute_histograms(
    facts: DataFrame, ranges: Ranges, num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a histogram for each measure in a single scan.

    Returns (measure, bin, lower_edge, upper_edge, units, defects), including empty bins.
    """
    bin_rows, bin_id_exprs = [], []
    for measure, (min_value, max_value) in ranges.items():
        if min_value is not None:
            bin_offset, (start, width) = len(bin_rows), _start_and_width(
                min_value, max_value
            )
            bin_index_sql = (
                f"({to_hundredths_sql(measure)} - {start}) * {num_bins} div {width}"
            )
            bin_id_exprs.append(
                f"{bin_offset} + if({bin_index_sql} = {num_bins}, {num_bins - 1}, {bin_index_sql})"
            )
            edges = [
                (start * num_bins + edge * width) / (100 * num_bins)
                for edge in range(num_bins + 1)
            ]
            bin_rows += [
                (bin_offset + n, measure, n, edges[n], edges[n + 1])
                for n in range(num_bins)
            ]
    binned_df = facts.selectExpr(
        f"explode(CAST(array({', '.join(bin_id_exprs)}) AS ARRAY<BIGINT>)) AS cell",
        "defect_flag",
    )
    counts_df = binned_df.groupBy("cell").agg(
        *alias_expressions(units="count(*)", defects="count_if(defect_flag)")
    )
    # The counts have at most one row per bin, so they are safe to broadcast.
    histogram_df = create_local_df(facts.sparkSession, bin_rows, _BIN_SCHEMA).join(
        broadcast(counts_df), "cell", "left"
    )
    return histogram_df.fillna(0, ["units", "defects"]).drop("cell")
