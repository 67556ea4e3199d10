"""SQL fragments and CTEs shared across queries."""

from linegauge.functions.parsing import MISSING_TOKENS
from linegauge.schemas import MEASURES

MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"
IS_UUID = (
    "regexp_full_match(engine_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')"
)
JOINED_FACTS = "(FROM fact_production JOIN dim_machine USING (machine_id) JOIN dim_date USING (date_id))"
DEFECT_RATE = "100 * avg(defect_flag::INT)"

_NUMBER_PATTERN = (
    r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"
)
_TIMESTAMP_PATTERN = (
    r"^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"
    r"(?:(\.\d{1,6})\d*)?(?:Z|([+-])(\d\d):([0-5]\d))?)? *$"
)


def _parse_number_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


def round_sql(measure: str) -> str:
    """Build SQL that rounds to two decimals via a string cast, avoiding floating-point error (1.005 gives 1.01)."""
    return f"TRY_CAST({measure}::VARCHAR AS DECIMAL(10,2))"


def overflow_check_sql(measure: str) -> str:
    return f"(NOT isnan({measure}) AND {round_sql(measure)} IS NULL)"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def peer_zscore_sql(window: str) -> str:
    """Build SQL for the z-score of `avg_torque` over `window`; null if all values in the window are equal."""
    return f"""CASE WHEN stddev_pop(avg_torque) OVER {window} > 1e-9
        THEN (avg_torque - avg(avg_torque) OVER {window}) / stddev_pop(avg_torque) OVER {window} END"""


STORED_READINGS = f"""
    {round_sql("torque_value")} AS torque_value,
    {round_sql("temperature_celsius")} AS temperature_celsius,
    {round_sql("cycle_time_seconds")} AS cycle_time_seconds,
    defect_flag,
    {round_sql("downtime_minutes")} AS downtime_minutes"""

DATE_ATTRIBUTES = """strftime(full_date, '%Y%m%d')::BIGINT AS date_id, full_date, day(full_date)::SMALLINT AS day,
    month(full_date)::SMALLINT AS month, year(full_date)::SMALLINT AS year, week(full_date)::SMALLINT AS week_number"""

INFERRED_OPERATOR_ATTRIBUTES = """operator_id,
    CASE WHEN operator_id % 3 = 0 THEN 'Night' WHEN operator_id % 2 = 0 THEN 'Evening' ELSE 'Day' END AS shift,
    CASE WHEN operator_id >= 140 THEN 'Senior' WHEN operator_id >= 120 THEN 'Mid' ELSE 'Junior' END
        AS experience_level"""

# Defines the `parsed`, `judged` and `cleaned` CTEs.
CLEANING_CTES = f"""
split_times AS (
    SELECT *, regexp_extract("timestamp", '{_TIMESTAMP_PATTERN}', ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS t
    FROM raw_production
), parsed AS (
    SELECT source_row, file_id,
        CASE WHEN engine_id NOT IN {MISSING_TOKENS_SQL} THEN engine_id END AS engine_id,
        TRY_CAST(trunc({_parse_number_sql("assembly_line")}) AS INT) AS assembly_line,
        TRY_CAST(trunc({_parse_number_sql("operator_id")}) AS INT)::BIGINT AS operator_id,
        {_parse_number_sql("torque_value")} AS torque_value,
        {_parse_number_sql("temperature_celsius")} AS temperature_celsius,
        {_parse_number_sql("cycle_time_seconds")} AS cycle_time_seconds,
        CASE lower(trim(defect_flag, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false
            ELSE {_parse_number_sql("defect_flag")} != 0 END AS defect_flag,
        {_parse_number_sql("downtime_minutes")} AS downtime_minutes,
        CASE WHEN t.day >= '0001' THEN TRY_CAST(trim(t.day || ' ' || t.clock || t.fraction) AS TIMESTAMP) END
            - to_minutes(coalesce(TRY_CAST(t.sign || t.hours AS INT) * 60 + TRY_CAST(t.sign || t.minutes AS INT), 0))
            AS "timestamp"
    FROM split_times
), judged AS (
    SELECT *, CASE
        WHEN torque_value IS NULL OR torque_value NOT BETWEEN 0 AND 1000 THEN 'torque'
        WHEN engine_id IS NULL OR assembly_line IS NULL OR operator_id IS NULL OR temperature_celsius IS NULL
            OR cycle_time_seconds IS NULL OR defect_flag IS NULL OR "timestamp" IS NULL THEN 'missing'
        ELSE 'kept' END AS fate
    FROM parsed
), cleaned AS (
    SELECT * EXCLUDE (fate) REPLACE (coalesce(downtime_minutes, 0) AS downtime_minutes) FROM judged WHERE fate = 'kept'
)"""

# Extends CLEANING_CTES with `refused` and `accepted`.
ACCEPTANCE_CTES = f"""{CLEANING_CTES}, refused AS (
    SELECT DISTINCT file_id FROM cleaned
    WHERE assembly_line NOT BETWEEN 1 AND 5 OR NOT {IS_UUID} OR {" OR ".join(map(overflow_check_sql, MEASURES))}
), accepted AS (
    SELECT source_row, lower(engine_id) AS engine_id, assembly_line::SMALLINT AS assembly_line, operator_id,
        "timestamp"::DATE AS full_date, strftime("timestamp", '%Y%m%d')::BIGINT AS date_id, {STORED_READINGS}
    FROM cleaned ANTI JOIN refused USING (file_id)
)"""

# Extends ACCEPTANCE_CTES with `appended` and the post-load state of `facts`, `dates`, `machines` and `operators`.
LOAD_CTES = f"""{ACCEPTANCE_CTES}, machines AS (
    SELECT machine_id, assembly_line FROM dim_machine
    UNION ALL
    SELECT (SELECT coalesce(max(machine_id), 0) FROM dim_machine) + row_number() OVER (ORDER BY assembly_line), *
    FROM (SELECT assembly_line FROM accepted EXCEPT SELECT assembly_line FROM dim_machine)
), appended AS (
    SELECT (SELECT coalesce(max(production_id), 0) FROM fact_production) + row_number() OVER (ORDER BY source_row)
            AS production_id,
        engine_id, machine_id, operator_id, date_id,
        torque_value, temperature_celsius, cycle_time_seconds, defect_flag, downtime_minutes
    FROM accepted
    JOIN (SELECT assembly_line, min(machine_id) AS machine_id FROM machines GROUP BY ALL) USING (assembly_line)
), facts AS (
    FROM fact_production UNION ALL FROM appended
), dates AS (
    SELECT date_id FROM dim_date UNION SELECT date_id FROM accepted
), operators AS (
    SELECT operator_id FROM dim_operator UNION SELECT operator_id FROM accepted
)"""

# Defines the `judged_feed` and `valid_feed` CTEs.
FEED_CLEANING_CTES = """
judged_feed AS (
    SELECT *, coalesce(isfinite(downtime_minutes), false) AS has_downtime, CASE
        WHEN torque_value IS NULL OR torque_value NOT BETWEEN 0 AND 1000 THEN 'torque'
        WHEN engine_id IS NOT NULL AND assembly_line IS NOT NULL AND operator_id IS NOT NULL
            AND isfinite(temperature_celsius) AND isfinite(cycle_time_seconds)
            AND defect_flag IS NOT NULL AND "timestamp" IS NOT NULL THEN 'kept'
        ELSE 'missing' END AS fate
    FROM unit_feed
), valid_feed AS (
    SELECT * REPLACE (if(has_downtime, downtime_minutes, 0) AS downtime_minutes) FROM judged_feed WHERE fate = 'kept'
)"""
