"""Build the star schema from cleaned records and join facts to their dimensions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, row_number

from linegauge.functions.labels import (
    numbered_label,
    operator_experience,
    operator_shift,
)
from linegauge.functions.numbers import round_measure
from linegauge.functions.parsing import lower_ascii
from linegauge.functions.times import (
    calendar_parts,
    timestamp_to_date_id,
    date_key,
    utc_date,
)
from linegauge.runtime import broadcast_if_small
from linegauge.schemas import MEASURES

# Sentinel filter value that selects all lines.
ALL_LINES_ID = -1

_MAX_LISTED_MACHINES = 1000


class Star(NamedTuple):
    """Facts and their dimensions. The operator dimension is optional, as most analyses do not need it."""

    facts: DataFrame
    dates: DataFrame
    machines: DataFrame
    operators: DataFrame | None = None

    @property
    def dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.dates, self.machines, self.operators

    def on_line(self, line: int | None) -> "Star":
        """Filter machines and facts to one line. None or `ALL_LINES_ID` selects all lines.

        Machine ids are pushed down to the scan as a filter, or applied with a semi-join if there are too many.
        """
        if line in (None, ALL_LINES_ID):
            return self
        machines = self.machines.filter(col("assembly_line") == line)
        machine_ids = [
            machine_id
            for (machine_id,) in machines.select("machine_id").head(
                _MAX_LISTED_MACHINES + 1
            )
        ]
        if len(machine_ids) <= _MAX_LISTED_MACHINES:
            facts = self.facts.filter(col("machine_id").isin(machine_ids))
        else:
            facts = self.facts.join(
                broadcast_if_small(machines), "machine_id", "left_semi"
            )
        return self._replace(facts=facts, machines=machines)

    def joined(self) -> DataFrame:
        """Inner join facts to machines and dates, adding the line, description and full date."""
        return with_date(with_machine(self.facts, self.machines), self.dates)


def with_machine(df: DataFrame, machines: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(machines), "machine_id")


def with_date(df: DataFrame, dates: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(dates.select("date_id", "full_date")), "date_id")


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Return rows whose `full_date` is within the optional, inclusive bounds."""
    full_date = col("full_date")
    filtered_df = df if start is None else df.filter(full_date >= lit(start))
    return filtered_df if end is None else filtered_df.filter(full_date <= lit(end))


def build_date_dimension(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per UTC date present in the records. Gaps are not filled."""
    dates = cleaned_df.select(utc_date("timestamp").alias("full_date")).distinct()
    return dates.select(
        date_key("full_date"), "full_date", *calendar_parts("full_date")
    )


def build_operator_dimension(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per operator, with shift and experience level derived from the operator id."""
    operator_id = col("operator_id")
    attributes = {
        "shift": operator_shift(operator_id),
        "experience_level": operator_experience(operator_id),
    }
    return cleaned_df.select(operator_id).distinct().withColumns(attributes)


def build_new_machines(
    cleaned_df: DataFrame, existing_machines: DataFrame
) -> DataFrame:
    """Build a machine row for each line without one, with ids following the highest existing id.

    Surrogate keys are based on the stored dimension rather than the batch, so a batch that covers
    only some lines can never attribute its units to the wrong machines.
    """
    line = col("assembly_line").cast("smallint").alias("assembly_line")
    new_lines = (
        cleaned_df.select(line)
        .distinct()
        .join(existing_machines, "assembly_line", "left_anti")
    )
    max_machine_id = coalesce(
        existing_machines.agg(F.max("machine_id")).scalar(), lit(0)
    )
    # The unpartitioned window is safe because it only holds distinct smallint values.
    return new_lines.select(
        (max_machine_id + row_number().over(Window.orderBy("assembly_line"))).alias(
            "machine_id"
        ),
        "assembly_line",
        numbered_label("Assembly Line ", "assembly_line").alias("machine_description"),
    )


def build_line_machine_lookup(machines: DataFrame) -> DataFrame:
    """Map each `assembly_line` to its lowest `machine_id`, since records only identify the line."""
    return machines.groupBy("assembly_line").agg(
        F.min("machine_id").alias("machine_id")
    )


def rounded_measures() -> dict[str, Column]:
    return {measure: round_measure(measure) for measure in MEASURES}


def storage_format_columns() -> dict[str, Column]:
    """Return expressions that normalise the engine id and measures for storage in the warehouse."""
    return {"engine_id": lower_ascii("engine_id"), **rounded_measures()}


def build_fact_rows(cleaned_df: DataFrame, machines: DataFrame) -> DataFrame:
    """Replace each record's line and timestamp with machine and date keys. Unknown lines get a null `machine_id`."""
    # Safe to broadcast: the lookup has at most one row per smallint value.
    joined_df = cleaned_df.join(
        broadcast(build_line_machine_lookup(machines)), "assembly_line", "left"
    )
    return joined_df.select("*", timestamp_to_date_id()).drop(
        "assembly_line", "timestamp"
    )


def build_required_dimensions(
    cleaned_df: DataFrame, existing_machines: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the dates, new machines and operators that the records' facts will reference."""
    return (
        build_date_dimension(cleaned_df),
        build_new_machines(cleaned_df, existing_machines),
        build_operator_dimension(cleaned_df),
    )
