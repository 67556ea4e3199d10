"""SQL equivalents of the queries in `torque`."""

from linegauge.queries.shared_sql import JOINED_FACTS, peer_zscore_sql


def _torque_zscore_sql(window: str) -> str:
    return f"(torque_value - avg(torque_value) OVER {window}) / nullif(stddev_pop(torque_value) OVER {window}, 0)"


def _ranked_drift_sql(relation: str, group_key: str) -> str:
    return f"""
    WITH means AS (SELECT {group_key}, count(*) AS units, avg(torque_value) AS avg_torque FROM {relation} GROUP BY {group_key})
    SELECT *, abs(zscore) > 3 AS is_drift, row_number() OVER (ORDER BY round(abs(zscore), 10) DESC, {group_key}) AS position
    FROM (SELECT *, coalesce({peer_zscore_sql("()")}, 0) AS zscore FROM means)
    """


PLANT_OUTLIERS = f"""
SELECT production_id, engine_id, assembly_line, full_date, torque_value, {_torque_zscore_sql("()")} AS torque_zscore
FROM {JOINED_FACTS} QUALIFY abs(torque_zscore) > 3
"""

MACHINE_OUTLIERS = f"""
SELECT production_id, machine_id, torque_value, {_torque_zscore_sql("(PARTITION BY machine_id)")} AS machine_zscore,
    abs({_torque_zscore_sql("()")}) > 3 AS is_plant_outlier
FROM fact_production QUALIFY abs(machine_zscore) > 3
"""

MACHINE_DRIFT = _ranked_drift_sql(
    "fact_production JOIN dim_machine USING (machine_id)", "machine_id"
)

OPERATOR_DRIFT = _ranked_drift_sql("fact_production", "operator_id")

DRIFT_PER_WEEK = f"""
WITH means AS (
    SELECT date_trunc('week', full_date)::DATE AS week_start, machine_id, count(*) AS units,
        avg(torque_value) AS avg_torque
    FROM fact_production JOIN dim_date USING (date_id) GROUP BY ALL
)
SELECT *, coalesce({peer_zscore_sql("(PARTITION BY week_start)")}, 0) AS zscore, abs(zscore) > 3 AS is_drift FROM means
"""

ROLLING_BASELINE_DRIFT = f"""
WITH means AS (SELECT assembly_line, full_date, avg(torque_value) AS avg_torque FROM {JOINED_FACTS} GROUP BY ALL)
SELECT *, (count(*) OVER earlier)::INT AS baseline_days,
    CASE WHEN baseline_days >= 7 THEN {peer_zscore_sql("earlier")} END AS zscore,
    coalesce(abs(zscore) > 3, false) AS is_drift
FROM means
WINDOW earlier AS (
    PARTITION BY assembly_line ORDER BY full_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

WEAR_PER_MACHINE = """
WITH points AS (
    SELECT *, full_date - max(full_date) OVER (PARTITION BY machine_id) AS days
    FROM fact_production JOIN dim_date USING (date_id)
)
SELECT machine_id, count(*) AS units, max(full_date) AS last_date,
    CASE WHEN min(days) < 0 THEN regr_slope(torque_value, days) END AS slope_per_day,
    CASE WHEN min(days) < 0 THEN regr_intercept(torque_value, days) END AS fitted_torque
FROM points GROUP BY machine_id
"""
