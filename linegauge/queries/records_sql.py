"""SQL equivalents of the queries in `records`."""

from linegauge.operators.cleaning import CRITICAL_FIELDS
from linegauge.queries.shared_sql import (
    CLEANING_CTES,
    DEFECT_RATE,
    FEED_CLEANING_CTES,
    IS_UUID,
    MISSING_TOKENS_SQL,
    count_if_sql,
    overflow_check_sql,
)
from linegauge.schemas import MEASURES, RAW_FIELDS

PARSED_RECORDS = f"WITH {CLEANING_CTES} SELECT * EXCLUDE (file_id) FROM parsed"

CLEANED_RECORDS = f"WITH {CLEANING_CTES} SELECT * EXCLUDE (file_id) FROM cleaned"

AUDIT_PER_FILE = f"""
WITH {CLEANING_CTES}
SELECT file_id, count(*) AS rows_read,
    count(*) FILTER (fate = 'torque') AS dropped_torque,
    count(*) FILTER (fate = 'missing') AS dropped_missing,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'kept' AND downtime_minutes IS NULL) AS downtime_filled,
    count(DISTINCT "timestamp"::DATE) FILTER (fate = 'kept') AS date_count,
    count(DISTINCT assembly_line) FILTER (fate = 'kept') AS line_count,
    count(DISTINCT operator_id) FILTER (fate = 'kept') AS operator_count
FROM judged GROUP BY file_id
"""

_REJECTION_RULES = [
    ("fate = 'torque'", "impossible_torque", "torque_value"),
    *((f'"{field}" IS NULL', "missing_field", field) for field in CRITICAL_FIELDS),
    ("assembly_line NOT BETWEEN 1 AND 5", "bad_line", "assembly_line"),
    (f"NOT {IS_UUID}", "bad_engine_id", "engine_id"),
    *((overflow_check_sql(measure), "overflow", measure) for measure in MEASURES),
]
_FIRST_REJECTION_CASES = " ".join(
    f"WHEN {condition} THEN ['{reason}', '{field}']"
    for condition, reason, field in _REJECTION_RULES
)
REJECTED_RECORDS = f"""
WITH {CLEANING_CTES}, faults AS (SELECT source_row, CASE {_FIRST_REJECTION_CASES} END AS fault FROM judged)
SELECT source_row, file_id, fault[1] AS reason, fault[2] AS column_name,
    CASE fault[2] {" ".join(f"WHEN '{field}' THEN raw_production.{field}" for field in RAW_FIELDS)} END AS raw_value
FROM faults JOIN raw_production USING (source_row) WHERE fault IS NOT NULL
"""

_MISSING_PCT_RANK = (
    "row_number() OVER (ORDER BY missing_pct DESC, column_name)::INT AS position"
)
_RAW_MISSING_FLAGS = " UNION ALL ".join(
    f"""SELECT '{field}' AS column_name, coalesce(r.{field} IN {MISSING_TOKENS_SQL}, true) AS missing, p.{field} IS NULL AS unusable
    FROM raw_production r JOIN parsed p USING (source_row)"""
    for field in RAW_FIELDS
)
RAW_MISSING_PERCENTAGES = f"""
WITH {CLEANING_CTES}
SELECT column_name, 100 * avg(missing::INT) AS missing_pct, 100 * avg(unusable::INT) AS unusable_pct, {_MISSING_PCT_RANK}
FROM ({_RAW_MISSING_FLAGS}) GROUP BY column_name
"""

_FEED_MISSING_FLAGS = " UNION ALL ".join(
    f"""SELECT '{field}' AS column_name,
        f.{field} IS NULL OR {f"isnan({field})" if field in MEASURES else "false"} AS missing FROM unit_feed f"""
    for field in RAW_FIELDS
)
FEED_MISSING_PERCENTAGES = f"""
SELECT column_name, 100 * avg(missing::INT) AS missing_pct, {_MISSING_PCT_RANK} FROM ({_FEED_MISSING_FLAGS}) GROUP BY column_name
"""

LINE_DEFECT_RATES = f"""
SELECT assembly_line, count(*) AS units, {count_if_sql("defect_flag")} AS defects,
    {count_if_sql("defect_flag IS NULL")} AS unknown_flags,
    100 * defects / units AS defect_rate_pct, {DEFECT_RATE} AS known_defect_rate_pct,
    row_number() OVER (ORDER BY defect_rate_pct DESC, assembly_line)::INT AS position
FROM unit_feed WHERE assembly_line IS NOT NULL GROUP BY assembly_line
"""

_ALIGNED_TIMESTAMP = """CASE
    WHEN hour("timestamp") < 6 THEN "timestamp"::DATE + INTERVAL 6 HOUR
    WHEN hour("timestamp") >= 22 THEN "timestamp"::DATE + INTERVAL 30 HOUR
    ELSE "timestamp" END AS aligned_at"""

ALIGNED_TIMES = f"""SELECT arrival_seq, {_ALIGNED_TIMESTAMP}, aligned_at != "timestamp" AS was_moved FROM unit_feed"""

COMPLETION_TIMES = f"""
WITH timed AS (
    SELECT arrival_seq, {_ALIGNED_TIMESTAMP},
        cycle_time_seconds + 60 * CASE WHEN NOT isnan(downtime_minutes) THEN downtime_minutes ELSE 0 END AS duration
    FROM unit_feed
)
SELECT arrival_seq,
    CASE WHEN duration BETWEEN 0 AND 1e9 THEN aligned_at + to_microseconds(round(duration * 1e6)::BIGINT) END
        AS completed_at,
    completed_at > aligned_at::DATE + INTERVAL 22 HOUR AS overruns
FROM timed
"""

KPIS_PER_SHIFT = f"""
WITH {FEED_CLEANING_CTES}
SELECT aligned_at::DATE AS shift_date, if(hour(aligned_at) < 14, 'Day', 'Evening') AS shift, assembly_line,
    count(*) AS units, {DEFECT_RATE} AS defect_rate_pct, avg(cycle_time_seconds) AS avg_cycle_time,
    sum(downtime_minutes) AS total_downtime
FROM (SELECT *, {_ALIGNED_TIMESTAMP} FROM valid_feed) GROUP BY ALL
"""
