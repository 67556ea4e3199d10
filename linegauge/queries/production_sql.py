"""SQL equivalents of the queries in `production`."""

from linegauge.queries.shared_sql import DEFECT_RATE, JOINED_FACTS
from linegauge.schemas import MEASURES, READINGS

_DOWNTIME = "sum(downtime_minutes)::DECIMAL(20,2)"


def _histogram_sql(relation: str, measure: str) -> str:
    """Build a subquery of 20 (bin, lower_edge, upper_edge, units, defects) rows, binning in integer hundredths."""
    return f"""(
        WITH readings AS (
            SELECT ({measure}::DECIMAL(18,2) * 100)::BIGINT AS steps, defect_flag FROM {relation}
        ), bins AS (
            SELECT unnest(range(20))::INT AS bin, least - 50 * (least = most)::INT AS low,
                most - least + 100 * (least = most)::INT AS width
            FROM (SELECT min(steps) AS least, max(steps) AS most FROM readings HAVING count(*) > 0)
        )
        SELECT bin, (low + bin * width / 20) / 100 AS lower_edge, (low + (bin + 1) * width / 20) / 100 AS upper_edge,
            count(steps) AS units, count(*) FILTER (defect_flag) AS defects
        FROM bins LEFT JOIN readings ON bin = least((steps - low) * 20 // width, 19) GROUP BY bin, low, width
    )"""


def _format_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that formats the exact ratio to `decimals` places using half-even rounding."""
    dividend = f"(({numerator}) * {100 * 10**decimals})::HUGEINT"
    divisor = f"(({denominator}) * 100)"
    quotient = f"abs({dividend}) // {divisor}"
    twice_remainder = f"2 * (abs({dividend}) % {divisor})"
    rounded_quotient = f"sign({dividend}) * ({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"
    return f"(({rounded_quotient})::DECIMAL(30,0) * {10**-decimals})::VARCHAR"


DASHBOARD_METRICS = f"""
WITH kept AS (
    FROM {JOINED_FACTS} WHERE full_date BETWEEN DATE '2026-03-01' AND DATE '2026-08-31' AND assembly_line = 2
), headline AS (
    SELECT count(*)::DOUBLE AS total_units, {DEFECT_RATE} AS defect_rate_pct, avg(cycle_time_seconds) AS avg_cycle_time,
        sum(downtime_minutes)::DOUBLE AS total_downtime
    FROM kept HAVING count(*) > 0
)
SELECT 'kpi' AS panel, * FROM (UNPIVOT headline ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL SELECT 'torque_trend', full_date::VARCHAR, avg(torque_value) FROM kept GROUP BY full_date
UNION ALL SELECT 'defects_by_line', assembly_line::VARCHAR, {DEFECT_RATE} FROM kept GROUP BY assembly_line
UNION ALL SELECT 'cycle_histogram', bin::VARCHAR, units FROM {_histogram_sql("kept", "cycle_time_seconds")}
UNION ALL (
    SELECT 'top_downtime', machine_id::VARCHAR, sum(downtime_minutes) AS lost FROM kept
    WHERE machine_description IS NOT NULL GROUP BY machine_id ORDER BY lost DESC, machine_id LIMIT 5
)
"""

HEADLINE_KPIS = f"""
SELECT count(*) AS total_units, {DEFECT_RATE} AS defect_rate_pct, avg(cycle_time_seconds) AS avg_cycle_time,
    {_DOWNTIME} AS total_downtime,
    format('{{:,}}', count(*)) AS units_text,
    {_format_ratio_sql("100 * count(*) FILTER (defect_flag)", "count(*)", 2)} || '%' AS defect_rate_text,
    {_format_ratio_sql("sum(cycle_time_seconds)", "count(*)", 1)} AS cycle_time_text,
    {_format_ratio_sql("sum(downtime_minutes)", "1", 1)} AS downtime_text
FROM {JOINED_FACTS} HAVING count(*) > 0
"""

TORQUE_PER_DAY = f"""
SELECT full_date, avg(torque_value) AS avg_torque, count(*) AS units,
    row_number() OVER (ORDER BY full_date)::INT AS position
FROM {JOINED_FACTS} GROUP BY full_date
"""

CYCLE_TIME_BINS = f"SELECT * EXCLUDE (defects) FROM {_histogram_sql(JOINED_FACTS, 'cycle_time_seconds')}"

KPIS_PER_MACHINE = f"""
SELECT machine_id, assembly_line, machine_description, count(*) AS units, {DEFECT_RATE} AS defect_rate_pct,
    avg(torque_value) AS avg_torque, avg(cycle_time_seconds) AS avg_cycle_time, {_DOWNTIME} AS total_downtime
FROM {JOINED_FACTS} GROUP BY ALL
"""

TOP_DOWNTIME_MACHINES = f"""
SELECT row_number() OVER (ORDER BY sum(f.downtime_minutes) DESC, machine_id)::INT AS position,
    machine_id, machine_description, {_DOWNTIME} AS downtime_minutes
FROM {JOINED_FACTS} f WHERE machine_description IS NOT NULL GROUP BY machine_id, machine_description QUALIFY position <= 5
"""

TOP_DOWNTIME_MACHINES_PER_MONTH = f"""
WITH sums AS (
    SELECT date_trunc('month', full_date)::DATE AS month_start, machine_id, {_DOWNTIME} AS downtime_minutes
    FROM {JOINED_FACTS} WHERE machine_description IS NOT NULL GROUP BY ALL
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY downtime_minutes DESC, machine_id)::INT AS position,
    machine_id, downtime_minutes,
    100 * downtime_minutes::DOUBLE / nullif(sum(downtime_minutes) OVER (PARTITION BY month_start), 0) AS share_pct
FROM sums QUALIFY position <= 5
"""

FILTER_OPTIONS = f"""
SELECT (row_number() OVER (ORDER BY assembly_line NULLS FIRST) - 1)::INT AS position, assembly_line,
    coalesce('Line ' || assembly_line, 'All lines') AS line_label,
    min(min(full_date)) OVER () AS min_date, max(max(full_date)) OVER () AS max_date
FROM {JOINED_FACTS} GROUP BY ROLLUP (assembly_line) HAVING count(*) > 0
"""

KPIS_PER_PERIOD_AND_LINE = f"""
WITH periods AS (
    SELECT *, unnest([full_date::VARCHAR, strftime(full_date, '%Y-%m'), 'all']) AS period FROM {JOINED_FACTS}
)
SELECT period, line_label,
    count(*) AS units, count(*) FILTER (defect_flag) AS defects, {DEFECT_RATE} AS defect_rate_pct,
    avg(torque_value) AS avg_torque, avg(cycle_time_seconds) AS avg_cycle_time, {_DOWNTIME} AS total_downtime
FROM (SELECT *, unnest(['Line ' || assembly_line, 'All lines']) AS line_label FROM periods) GROUP BY ALL
"""

KPIS_PER_OPERATOR_GROUP = f"""
SELECT shift, experience_level, count(DISTINCT operator_id) AS operators, count(*) AS units,
    {DEFECT_RATE} AS defect_rate_pct, avg(cycle_time_seconds) AS avg_cycle_time, {_DOWNTIME} AS total_downtime
FROM fact_production JOIN dim_operator USING (operator_id) GROUP BY ALL
"""

DEFECTS_PER_MEASURE_BIN = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, * EXCLUDE (upper_edge), 100 * defects / nullif(units, 0) AS defect_rate_pct
    FROM {_histogram_sql("fact_production", measure)}"""
    for measure in MEASURES
)

ENGINE_PASSES = f"""
SELECT engine_id, count(*) AS facts,
    count(DISTINCT (machine_id, operator_id, date_id, {", ".join(READINGS)})) AS passes,
    min(full_date) AS first_date, first(defect_flag ORDER BY full_date, production_id) AS first_defect,
    max(full_date) AS last_date, last(defect_flag ORDER BY full_date, production_id) AS last_defect,
    last(machine_id ORDER BY full_date, production_id) AS last_machine_id
FROM fact_production JOIN dim_date USING (date_id) GROUP BY engine_id
"""
