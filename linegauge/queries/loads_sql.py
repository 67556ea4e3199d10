"""SQL equivalents of the queries in `loads`."""

from linegauge.queries.shared_sql import (
    ACCEPTANCE_CTES,
    INFERRED_OPERATOR_ATTRIBUTES,
    DATE_ATTRIBUTES,
    DEFECT_RATE,
    IS_UUID,
    JOINED_FACTS,
    LOAD_CTES,
    STORED_READINGS,
    peer_zscore_sql,
)
from linegauge.schemas import MEASURES, PRODUCTION_ANOMALIES, READINGS, STAR_TABLES

_READING_COLUMNS_SQL = ", ".join(READINGS)

TABLES_AFTER_RESET = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{spec.name}' AS table_name,
                (SELECT string_agg(column_name, ',') FROM (DESCRIBE {spec.name})) AS column_names,
                count(*) AS rows_before, 0::BIGINT AS rows_after FROM {spec.name}"""
            for spec in STAR_TABLES
        ),
        f"SELECT 'production_anomalies', '{','.join(PRODUCTION_ANOMALIES.columns)}', NULL, 0",
    ]
)

APPENDED_FACTS = f"WITH {LOAD_CTES} SELECT * FROM appended"

FIRST_LOAD_FACTS = f"""
WITH {ACCEPTANCE_CTES}
SELECT row_number() OVER (ORDER BY source_row) AS production_id, engine_id,
    dense_rank() OVER (ORDER BY assembly_line) AS machine_id, assembly_line,
    'Assembly Line ' || assembly_line AS machine_description, {INFERRED_OPERATOR_ATTRIBUTES}, {DATE_ATTRIBUTES}, {_READING_COLUMNS_SQL}
FROM accepted
"""

DATES_AFTER_LOAD = f"""
WITH {LOAD_CTES}
SELECT date_id, count(*) AS facts, count(DISTINCT production_id) AS distinct_ids,
    max(production_id) AS max_production_id, sum(torque_value)::DECIMAL(20,2) AS torque_sum,
    sum(downtime_minutes)::DECIMAL(20,2) AS downtime_sum, (date_id IN (FROM dates))::BIGINT AS date_rows
FROM facts GROUP BY date_id
"""

SIZES_OVER_TWO_LOADS = f"""
WITH {LOAD_CTES}, after_one(table_name, key) AS (
    SELECT 'fact_production', production_id FROM facts
    UNION ALL SELECT 'dim_date', date_id FROM dates
    UNION ALL SELECT 'dim_machine', machine_id FROM machines
    UNION ALL SELECT 'dim_operator', operator_id FROM operators
), states(loads_done, table_name, key) AS (
    SELECT 0, 'fact_production', production_id FROM fact_production
    UNION ALL SELECT 0, 'dim_date', date_id FROM dim_date
    UNION ALL SELECT 0, 'dim_machine', machine_id FROM dim_machine
    UNION ALL SELECT 0, 'dim_operator', operator_id FROM dim_operator
    UNION ALL SELECT unnest([1, 2]), * FROM after_one
    UNION ALL SELECT 2, 'fact_production', production_id + count(*) OVER () FROM appended
    UNION ALL SELECT unnest([0, 1, 2]), *, NULL FROM unnest({[spec.name for spec in STAR_TABLES]})
)
SELECT loads_done, table_name, count(key) AS row_count, count(DISTINCT key) AS distinct_keys, max(key) AS max_key
FROM states GROUP BY ALL
"""

RUN_SUMMARY = f"""
WITH {LOAD_CTES}, with_machine AS (
    FROM facts JOIN machines USING (machine_id)
), joined AS (
    FROM with_machine JOIN dates USING (date_id)
), unit_scores AS (
    SELECT (torque_value - avg(torque_value) OVER ()) / nullif(stddev_pop(torque_value) OVER (), 0) AS zscore
    FROM joined
), machine_scores AS (
    SELECT {peer_zscore_sql("()")} AS zscore
    FROM (SELECT avg(torque_value) AS avg_torque FROM with_machine GROUP BY machine_id)
)
SELECT (SELECT count(*) FROM refused) AS files_refused,
    (SELECT count(*) FROM appended) AS facts_added,
    (SELECT count(*) FROM facts) AS fact_rows,
    (SELECT count(*) FROM dates) AS date_rows,
    (SELECT count(*) FROM machines) AS machine_rows,
    (SELECT count(*) FROM operators) AS operator_rows,
    (SELECT count(*) FROM unit_scores WHERE abs(zscore) > 3) AS zscore_anomalies,
    (SELECT 12 * sign(count(*)) + 2 * count(DISTINCT assembly_line) + 4 * count(DISTINCT machine_id) FROM with_machine)
        AS report_rows,
    (SELECT count(*) FROM machine_scores WHERE abs(zscore) > 3) AS drifting_machines,
    {DEFECT_RATE} AS defect_rate_pct,
    avg(cycle_time_seconds) AS avg_cycle_time,
    sum(downtime_minutes)::DECIMAL(20,2) AS total_downtime
FROM joined
"""

# Omit production_id because IDs may be assigned in any order within a staged batch.
VALID_STAGED_FACTS = f"""
WITH rounded AS (
    SELECT lower(engine_id) AS engine_id, machine_id, operator_id, date_id, {STORED_READINGS}
    FROM staged_facts WHERE {IS_UUID} AND torque_value BETWEEN 0 AND 1000 AND defect_flag IS NOT NULL
)
SELECT * FROM rounded
WHERE {" AND ".join(f"{measure} IS NOT NULL" for measure in MEASURES)}
    AND machine_id IN (
        SELECT machine_id FROM dim_machine
        UNION SELECT machine_id FROM staged_machines WHERE assembly_line BETWEEN 1 AND 5
    )
    AND operator_id IN (
        SELECT operator_id FROM dim_operator
        UNION SELECT operator_id FROM staged_operators WHERE length(shift) <= 20 AND length(experience_level) <= 20
    )
    AND date_id IN (
        SELECT date_id FROM dim_date
        UNION SELECT date_id FROM staged_dates WHERE full_date IS NOT NULL AND year IS NOT NULL
            AND day BETWEEN 1 AND 31 AND month BETWEEN 1 AND 12 AND week_number BETWEEN 1 AND 53
    )
"""

RELOADED_FACTS = f"""
SELECT production_id, engine_id,
    min(production_id) OVER (PARTITION BY engine_id, machine_id, operator_id, date_id, {_READING_COLUMNS_SQL})
        AS kept_production_id
FROM fact_production QUALIFY production_id > kept_production_id
"""

ORDERED_EXPORT_FACTS = f"""
SELECT row_number() OVER (ORDER BY full_date, production_id) AS position, production_id,
    nullif(engine_id, '') AS engine_id, machine_id, assembly_line,
    nullif(machine_description, '') AS machine_description, operator_id, date_id, full_date, {_READING_COLUMNS_SQL}
FROM {JOINED_FACTS}
"""

MERGED_DAILY_SUMMARY = f"""
WITH {ACCEPTANCE_CTES}, all_facts AS (
    SELECT *, false AS is_new FROM fact_production JOIN dim_machine USING (machine_id)
    UNION ALL BY NAME SELECT *, true AS is_new FROM accepted
)
SELECT date_id, assembly_line, count(*) AS units, count(*) FILTER (defect_flag) AS defects,
    avg(torque_value) AS avg_torque, sum(downtime_minutes)::DECIMAL(20,2) AS total_downtime,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM all_facts GROUP BY date_id, assembly_line
"""

DAILY_COUNTS_PER_STORE = f"""
WITH flagged AS (
    SELECT production_id FROM {JOINED_FACTS}
    QUALIFY abs(torque_value - avg(torque_value) OVER ()) > 3 * stddev_pop(torque_value) OVER () + 1e-9
)
SELECT if(full_date < '2026-05-01', 'archive', 'live') AS store, date_id, count(*) AS facts,
    max(production_id) AS max_production_id, sum(torque_value)::DECIMAL(20,2) AS torque_sum,
    sum(downtime_minutes)::DECIMAL(20,2) AS downtime_sum,
    count(*) FILTER (production_id IN (FROM flagged)) AS zscore_entries
FROM fact_production LEFT JOIN dim_date USING (date_id) GROUP BY 1, 2
"""
