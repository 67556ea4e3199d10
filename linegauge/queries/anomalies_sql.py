"""SQL equivalents of the `anomalies` queries that do not depend on random sampling."""

from linegauge.schemas import MEASURES

_SCALED_EXPRESSIONS = [
    f"coalesce(({m} - avg({m}) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0)"
    for m in MEASURES
]

STANDARDIZED_MEASURES = f"""
FROM (SELECT production_id, {", ".join(_SCALED_EXPRESSIONS)} FROM fact_production)
    scaled(production_id, torque_z, temperature_z, cycle_time_z, downtime_z)
"""

CONTAMINATION_FLAGS = f"""
WITH scores AS (
    SELECT production_id, sqrt(torque_z ^ 2 + temperature_z ^ 2 + cycle_time_z ^ 2 + downtime_z ^ 2) AS score
    FROM ({STANDARDIZED_MEASURES})
)
SELECT *, score > cutoff AS is_flagged
FROM (SELECT *, (SELECT quantile_cont(score, 0.95) FROM scores) AS cutoff FROM scores)
"""
