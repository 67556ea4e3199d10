"""SQL equivalents of the `dimensions` queries."""

from linegauge.queries.shared_sql import (
    INFERRED_OPERATOR_ATTRIBUTES,
    DATE_ATTRIBUTES,
    CLEANING_CTES,
)

REFRESHED_DATES = f"""
WITH {CLEANING_CTES}, incoming AS (SELECT {DATE_ATTRIBUTES} FROM (SELECT DISTINCT "timestamp"::DATE AS full_date FROM cleaned))
SELECT *, false AS is_new FROM dim_date
UNION ALL SELECT *, true FROM incoming ANTI JOIN dim_date USING (date_id)
"""

REFRESHED_MACHINES = f"""
WITH {CLEANING_CTES}, incoming AS (
    SELECT assembly_line, count(*) AS records FROM cleaned WHERE assembly_line BETWEEN 1 AND 5 GROUP BY ALL
), machines AS (
    SELECT *, false AS is_new FROM dim_machine
    UNION ALL
    SELECT (SELECT coalesce(max(machine_id), 0) FROM dim_machine) + row_number() OVER (ORDER BY assembly_line),
        assembly_line::SMALLINT, 'Assembly Line ' || assembly_line, true
    FROM incoming ANTI JOIN dim_machine USING (assembly_line)
)
SELECT m.*,
    if(machine_id = min(machine_id) OVER (PARTITION BY m.assembly_line), coalesce(records, 0), 0) AS incoming_records
FROM machines m LEFT JOIN incoming USING (assembly_line)
"""

REFRESHED_OPERATORS = f"""
WITH {CLEANING_CTES}
SELECT *, false AS is_new FROM dim_operator
UNION ALL SELECT DISTINCT {INFERRED_OPERATOR_ATTRIBUTES}, true FROM cleaned ANTI JOIN dim_operator USING (operator_id)
"""


def _deduplicated_changes_sql(sort_direction: str) -> str:
    return f"""(
        FROM staged_operators
        WHERE operator_id IS NOT NULL AND length(shift) <= 20 AND length(experience_level) <= 20
        QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY change_seq {sort_direction}) = 1
    )"""


LATEST_CHANGES = _deduplicated_changes_sql("DESC")

OPERATORS_UPSERT_KEEP = f"""
SELECT operator_id, coalesce(d.shift, c.shift) AS shift,
    coalesce(d.experience_level, c.experience_level) AS experience_level,
    CASE WHEN d.shift IS NULL THEN 'inserted' WHEN c.shift IS NULL THEN 'untouched' ELSE 'kept' END AS action
FROM dim_operator d FULL JOIN {_deduplicated_changes_sql("ASC")} c USING (operator_id)
"""

OPERATORS_UPSERT_UPDATE = f"""
SELECT operator_id, coalesce(c.shift, d.shift) AS shift,
    coalesce(c.experience_level, d.experience_level) AS experience_level,
    CASE WHEN d.shift IS NULL THEN 'inserted'
        WHEN c.shift != d.shift OR c.experience_level != d.experience_level THEN 'updated'
        ELSE 'unchanged' END AS action
FROM dim_operator d FULL JOIN {LATEST_CHANGES} c USING (operator_id)
"""
