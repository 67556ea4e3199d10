"""Batch SQL equivalents of the final results of `streams`, computed over all recorded data."""

from linegauge.queries.dimensions_sql import LATEST_CHANGES
from linegauge.queries.shared_sql import (
    ACCEPTANCE_CTES,
    DEFECT_RATE,
    FEED_CLEANING_CTES,
    peer_zscore_sql,
)

_VALID_TORQUE_FEED = "unit_feed WHERE torque_value BETWEEN 0 AND 1000"

# Omit production_id because it depends on file arrival order.
STREAMED_FACTS = (
    f"WITH {ACCEPTANCE_CTES} SELECT * EXCLUDE (source_row, full_date) FROM accepted"
)

CURRENT_OPERATORS = f"""
SELECT operator_id, coalesce(c.shift, d.shift) AS shift,
    coalesce(c.experience_level, d.experience_level) AS experience_level, change_seq AS last_change_seq
FROM dim_operator d FULL JOIN {LATEST_CHANGES} c USING (operator_id)
"""

AUDIT_PER_LINE = f"""
WITH {FEED_CLEANING_CTES}
SELECT coalesce('line_' || assembly_line, 'unknown') AS line_label, count(*) AS rows_read,
    count(*) FILTER (fate = 'torque') AS dropped_torque,
    count(*) FILTER (fate = 'missing') AS dropped_missing,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'kept' AND NOT has_downtime) AS downtime_filled
FROM judged_feed GROUP BY 1
"""

DISTINCT_RECORDS = "SELECT DISTINCT * EXCLUDE (arrival_seq) FROM unit_feed"

KPIS_PER_DAY_AND_LINE = f"""
WITH {FEED_CLEANING_CTES}
SELECT "timestamp"::DATE AS full_date, assembly_line, count(*) AS units, {DEFECT_RATE} AS defect_rate_pct,
    avg(torque_value) AS avg_torque, avg(cycle_time_seconds) AS avg_cycle_time, sum(downtime_minutes) AS total_downtime
FROM valid_feed GROUP BY ALL
"""

TORQUE_PER_WINDOW = f"""
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {_VALID_TORQUE_FEED} AND "timestamp" IS NOT NULL AND assembly_line IS NOT NULL
)
SELECT window_start, assembly_line, count(*) AS units, avg(torque_value) AS avg_torque,
    min(torque_value) AS min_torque, max(torque_value) AS max_torque
FROM windows GROUP BY ALL
"""

OPERATOR_DRIFT_PER_DAY = f"""
WITH means AS (
    SELECT "timestamp"::DATE AS full_date, operator_id, count(*) AS units, avg(torque_value) AS avg_torque
    FROM {_VALID_TORQUE_FEED} AND "timestamp" IS NOT NULL AND operator_id IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce({peer_zscore_sql("(PARTITION BY full_date)")}, 0) AS zscore, abs(zscore) > 3 AS is_drift FROM means
"""

RUNNING_OUTLIERS = f"""
SELECT arrival_seq, assembly_line, torque_value, count(*) OVER earlier AS history_units,
    (torque_value - avg(torque_value) OVER earlier) / stddev_pop(torque_value) OVER earlier AS torque_zscore
FROM {_VALID_TORQUE_FEED} AND assembly_line IS NOT NULL
WINDOW earlier AS (PARTITION BY assembly_line ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY history_units >= 30 AND abs(torque_zscore) > 3
    AND min(torque_value) OVER earlier < max(torque_value) OVER earlier
"""

INCIDENTS_PER_LINE = f"""
WITH outliers AS (
    SELECT arrival_seq, assembly_line, "timestamp", abs(torque_value - mean) / deviation AS zscore
    FROM (SELECT avg(torque_value) AS mean, stddev_pop(torque_value) AS deviation FROM fact_production), {_VALID_TORQUE_FEED}
        AND "timestamp" IS NOT NULL AND assembly_line IS NOT NULL AND deviation > 1e-9 AND zscore > 3
), pauses AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY assembly_line ORDER BY "timestamp") AS pause
    FROM outliers
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY assembly_line ORDER BY "timestamp") AS n
    FROM pauses
)
SELECT assembly_line, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS outliers,
    max(zscore) AS peak_zscore
FROM numbered GROUP BY assembly_line, n
"""
