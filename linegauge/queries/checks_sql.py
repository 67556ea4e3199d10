"""SQL equivalents of the `checks` queries."""

import string

from linegauge.queries.shared_sql import (
    ACCEPTANCE_CTES,
    CLEANING_CTES,
    DEFECT_RATE,
    IS_UUID,
    count_if_sql,
    overflow_check_sql,
    peer_zscore_sql,
)
from linegauge.schemas import (
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    DIMENSIONS,
    FACT_PRODUCTION,
    MEASURES,
    PRODUCTION_ANOMALIES,
    STAR_TABLES,
)

_STAGED_SPECS = {
    "staged_facts": FACT_PRODUCTION,
    "staged_dates": DIM_DATE,
    "staged_machines": DIM_MACHINE,
    "staged_operators": DIM_OPERATOR,
}


def _is_missing(column: str) -> str:
    return (
        f"coalesce(isnan({column}), true)"
        if column in MEASURES
        else f"{column} IS NULL"
    )


_CHECKED_COLUMNS = FACT_PRODUCTION.columns[1:]
FACT_LOAD_CHECKS = f"""
SELECT count(*) AS rows_checked,
    concat_ws(',', {", ".join(f"CASE WHEN bool_or({_is_missing(c)}) THEN '{c}' END" for c in _CHECKED_COLUMNS)}) AS null_columns,
    {count_if_sql(" OR ".join(map(_is_missing, _CHECKED_COLUMNS)))} AS rows_with_null,
    {count_if_sql("torque_value NOT BETWEEN 0 AND 1000 AND NOT isnan(torque_value)")} AS torque_out_of_range,
    rows_with_null + torque_out_of_range = 0 AS passed
FROM staged_facts
"""

_RULES = [
    *(
        (table, column, "not_null", _is_missing(column))
        for table, spec in _STAGED_SPECS.items()
        for column in spec.columns
        if column != "machine_description"
    ),
    ("staged_dates", "day", "range", "day NOT BETWEEN 1 AND 31"),
    ("staged_dates", "month", "range", "month NOT BETWEEN 1 AND 12"),
    ("staged_dates", "week_number", "range", "week_number NOT BETWEEN 1 AND 53"),
    ("staged_machines", "assembly_line", "range", "assembly_line NOT BETWEEN 1 AND 5"),
    ("staged_operators", "shift", "length", "length(shift) > 20"),
    ("staged_operators", "experience_level", "length", "length(experience_level) > 20"),
    ("staged_facts", "engine_id", "uuid", f"NOT {IS_UUID}"),
    *(
        ("staged_facts", measure, "overflow", overflow_check_sql(measure))
        for measure in MEASURES
    ),
]


def _violation_count_sql(table: str, column: str, rule: str, count_expr: str) -> str:
    label_columns = (
        f"'{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule"
    )
    return f"SELECT {label_columns}, {count_expr} AS violations FROM {table}"


VIOLATIONS_PER_RULE = " UNION ALL ".join(
    _violation_count_sql(*labels, count_if_sql(predicate))
    for *labels, predicate in _RULES
)

_SCORES = ("torque_zscore", "iforest_score")
_LOG_RULES = [
    *(
        (column, "not_null")
        for column in PRODUCTION_ANOMALIES.columns
        if column not in _SCORES
    ),
    *((column, "overflow") for column in (*MEASURES, *_SCORES)),
    ("engine_id", "uuid"),
    ("anomaly_type", "length"),
    ("anomaly_id", "primary_key"),
    ("production_id", "foreign_key"),
]

# A log written by the anomaly job has no violations, provided the facts have valid engine ids.
STORED_VIOLATIONS = " UNION ALL ".join(
    [
        *(
            _violation_count_sql(
                _STAGED_SPECS[table].name, column, rule, count_if_sql(predicate)
            )
            for table, column, rule, predicate in _RULES
        ),
        _violation_count_sql(
            "fact_production",
            "torque_value",
            "range",
            count_if_sql("torque_value NOT BETWEEN 0 AND 1000"),
        ),
        *(
            _violation_count_sql(
                t.name,
                t.key,
                "primary_key",
                f"count({t.key}) - count(DISTINCT {t.key})",
            )
            for t in STAR_TABLES
        ),
        *(
            _violation_count_sql(
                "fact_production",
                t.key,
                "foreign_key",
                count_if_sql(f"{t.key} NOT IN (FROM {t.name} SELECT #1)"),
            )
            for t in DIMENSIONS
        ),
        *(
            f"SELECT '{PRODUCTION_ANOMALIES.name}', '{column}', '{rule}', 0"
            for column, rule in _LOG_RULES
        ),
    ]
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{spec.key}' AS column_name, {spec.key} AS key_value, count(*) AS facts
    FROM staged_facts ANTI JOIN {spec.name} USING ({spec.key}) ANTI JOIN {table} USING ({spec.key})
    WHERE {spec.key} IS NOT NULL GROUP BY {spec.key}"""
    for table, spec in _STAGED_SPECS.items()
    if spec is not FACT_PRODUCTION
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {spec.key} AS key_value, count(*) AS occurrences,
        count(DISTINCT ({", ".join(spec.columns)})) AS versions
    FROM {table} WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) > 1"""
    for table, spec in _STAGED_SPECS.items()
)

_LOWERCASE_ENGINE_ID = f"translate(engine_id, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS engine_id"
ENGINE_OVERLAP = f"""
WITH {CLEANING_CTES}, incoming AS (
    SELECT {_LOWERCASE_ENGINE_ID}, count(*) AS incoming_records, min(source_row) AS first_source_row FROM cleaned GROUP BY 1
), held AS (
    SELECT {_LOWERCASE_ENGINE_ID}, count(*) AS facts, max(production_id) AS last_production_id FROM fact_production GROUP BY 1
)
SELECT engine_id, incoming_records, first_source_row, coalesce(facts, 0) AS stored_facts, last_production_id
FROM incoming LEFT JOIN held USING (engine_id) WHERE incoming_records > 1 OR facts > 0
"""

_MISSING_PERCENTAGES = " UNION ALL ".join(
    f"""SELECT 'column_missingness' AS scope, '{column}' AS entity, 'missing_pct' AS metric,
        100 * avg(({column} IS NULL)::INT) AS value FROM joined HAVING count(*) > 0"""
    for column in (*FACT_PRODUCTION.columns, "assembly_line", "machine_description")
)
QUALITY_REPORT = f"""
WITH joined AS (
    FROM fact_production JOIN dim_machine USING (machine_id)
), lines AS (
    SELECT 'line_' || assembly_line AS entity, count(*) AS units, {DEFECT_RATE} AS rate FROM joined GROUP BY ALL
), machines AS (
    SELECT *, coalesce({peer_zscore_sql("()")}, 0) AS zscore
    FROM (
        SELECT 'machine_' || machine_id AS entity, count(*) AS units, avg(torque_value) AS avg_torque
        FROM joined GROUP BY machine_id
    )
)
{_MISSING_PERCENTAGES}
UNION ALL SELECT 'assembly_line_defect_rate', entity, 'defect_rate_pct', rate FROM lines
UNION ALL SELECT 'assembly_line_volume', entity, 'record_count', units FROM lines
UNION ALL SELECT 'machine_avg_torque', entity, 'avg_torque', avg_torque FROM machines
UNION ALL SELECT 'machine_volume', entity, 'record_count', units FROM machines
UNION ALL SELECT 'machine_torque_drift', entity, 'zscore', zscore FROM machines
UNION ALL SELECT 'machine_torque_drift', entity, 'is_drift', (abs(zscore) > 3)::INT FROM machines
"""

DISTRIBUTION_SHIFT = f"""
WITH {ACCEPTANCE_CTES}, sides AS (
    SELECT 1 AS stored, assembly_line, {", ".join(MEASURES)} FROM fact_production JOIN dim_machine USING (machine_id)
    UNION ALL SELECT 0, assembly_line, {", ".join(MEASURES)} FROM accepted
), gaps AS (
    SELECT assembly_line, measure, value,
        sum(stored) OVER whole::BIGINT AS stored_units, sum(1 - stored) OVER whole::BIGINT AS incoming_units,
        abs(sum(1 - stored) OVER so_far * stored_units - sum(stored) OVER so_far * incoming_units) AS gap
    FROM (UNPIVOT sides ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
    WINDOW whole AS (PARTITION BY assembly_line, measure),
        so_far AS (PARTITION BY assembly_line, measure ORDER BY value)
)
SELECT assembly_line, measure, stored_units, incoming_units, gap / nullif(stored_units * incoming_units, 0) AS distance,
    CASE WHEN distance IS NOT NULL THEN value END AS at_value
FROM gaps QUALIFY row_number() OVER (PARTITION BY assembly_line, measure ORDER BY gap DESC, value) = 1
"""
