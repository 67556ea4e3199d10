"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from linegauge.queries import (
    anomalies,
    anomalies_sql,
    checks,
    checks_sql,
    dimensions,
    dimensions_sql,
    loads,
    loads_sql,
    production,
    production_sql,
    records,
    records_sql,
    streams,
    streams_sql,
    torque,
    torque_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

REFERENCE_SQL = {
    loads.warehouse_init: loads_sql.TABLES_AFTER_RESET,
    loads.etl_job: loads_sql.APPENDED_FACTS,
    loads.etl_first_load: loads_sql.FIRST_LOAD_FACTS,
    loads.etl_restart: loads_sql.DATES_AFTER_LOAD,
    loads.etl_repeat_load: loads_sql.SIZES_OVER_TWO_LOADS,
    loads.end_to_end_run: loads_sql.RUN_SUMMARY,
    loads.remove_reloaded_facts: loads_sql.RELOADED_FACTS,
    loads.archive_old_facts: loads_sql.DAILY_COUNTS_PER_STORE,
    loads.star_csv_export: loads_sql.ORDERED_EXPORT_FACTS,
    loads.daily_summary_merge: loads_sql.MERGED_DAILY_SUMMARY,
    dimensions.refresh_dim_date: dimensions_sql.REFRESHED_DATES,
    dimensions.refresh_dim_machine: dimensions_sql.REFRESHED_MACHINES,
    dimensions.refresh_dim_operator: dimensions_sql.REFRESHED_OPERATORS,
    dimensions.dimension_upsert_keep: dimensions_sql.OPERATORS_UPSERT_KEEP,
    dimensions.dimension_upsert_update: dimensions_sql.OPERATORS_UPSERT_UPDATE,
    records.parse_raw_fields: records_sql.PARSED_RECORDS,
    records.clean_production: records_sql.CLEANED_RECORDS,
    records.cleaning_audit: records_sql.AUDIT_PER_FILE,
    records.rejected_records: records_sql.REJECTED_RECORDS,
    records.raw_missing_percentages: records_sql.RAW_MISSING_PERCENTAGES,
    records.feed_missing_percentages: records_sql.FEED_MISSING_PERCENTAGES,
    records.defect_rate_by_line: records_sql.LINE_DEFECT_RATES,
    records.align_to_shift: records_sql.ALIGNED_TIMES,
    records.unit_completion_time: records_sql.COMPLETION_TIMES,
    records.shift_kpis: records_sql.KPIS_PER_SHIFT,
    checks.fact_load_checks: checks_sql.FACT_LOAD_CHECKS,
    checks.domain_violations: checks_sql.VIOLATIONS_PER_RULE,
    checks.foreign_key_orphans: checks_sql.ORPHAN_KEYS,
    checks.duplicate_keys: checks_sql.DUPLICATE_KEYS,
    checks.incoming_engine_overlap: checks_sql.ENGINE_OVERLAP,
    checks.measure_distribution_shift: checks_sql.DISTRIBUTION_SHIFT,
    checks.warehouse_integrity: checks_sql.STORED_VIOLATIONS,
    checks.quality_job: checks_sql.QUALITY_REPORT,
    production.dashboard_metrics: production_sql.DASHBOARD_METRICS,
    production.production_kpis: production_sql.HEADLINE_KPIS,
    production.daily_torque_trend: production_sql.TORQUE_PER_DAY,
    production.cycle_time_histogram: production_sql.CYCLE_TIME_BINS,
    production.machine_kpis: production_sql.KPIS_PER_MACHINE,
    production.top_downtime_machines: production_sql.TOP_DOWNTIME_MACHINES,
    production.monthly_downtime_leaders: production_sql.TOP_DOWNTIME_MACHINES_PER_MONTH,
    production.filter_options: production_sql.FILTER_OPTIONS,
    production.kpi_cube: production_sql.KPIS_PER_PERIOD_AND_LINE,
    production.operator_group_kpis: production_sql.KPIS_PER_OPERATOR_GROUP,
    production.defect_rate_by_measure_bin: production_sql.DEFECTS_PER_MEASURE_BIN,
    production.engine_history: production_sql.ENGINE_PASSES,
    torque.torque_zscore: torque_sql.PLANT_OUTLIERS,
    torque.machine_torque_outliers: torque_sql.MACHINE_OUTLIERS,
    torque.machine_torque_drift: torque_sql.MACHINE_DRIFT,
    torque.operator_torque_drift: torque_sql.OPERATOR_DRIFT,
    torque.weekly_torque_drift: torque_sql.DRIFT_PER_WEEK,
    torque.rolling_torque_baseline: torque_sql.ROLLING_BASELINE_DRIFT,
    torque.torque_wear_trend: torque_sql.WEAR_PER_MACHINE,
    anomalies.standardize_features: anomalies_sql.STANDARDIZED_MEASURES,
    anomalies.contamination_flags: anomalies_sql.CONTAMINATION_FLAGS,
    streams.stream_operator_upsert: streams_sql.CURRENT_OPERATORS,
    streams.stream_cleaning_audit: streams_sql.AUDIT_PER_LINE,
    streams.stream_drop_resent: streams_sql.DISTINCT_RECORDS,
    streams.stream_daily_kpis: streams_sql.KPIS_PER_DAY_AND_LINE,
    streams.stream_sliding_torque: streams_sql.TORQUE_PER_WINDOW,
    streams.stream_torque_drift: streams_sql.OPERATOR_DRIFT_PER_DAY,
    streams.stream_torque_alerts: streams_sql.RUNNING_OUTLIERS,
    streams.stream_torque_incidents: streams_sql.INCIDENTS_PER_LINE,
}
NONDETERMINISTIC_ID_QUERIES = {
    loads.load_staged_star: loads_sql.VALID_STAGED_FACTS,
    streams.stream_etl_load: streams_sql.STREAMED_FACTS,
}


@pytest.fixture(scope="module")
def result_of(spark, sample_folder, awkward_folder, empty_folder):
    """Return a cached result lookup by query and folder. Small jobs are mostly idle, so all three run concurrently."""
    folders = sample_folder, awkward_folder, empty_folder

    @cache
    def run_on_all_folders(query):
        with ThreadPoolExecutor() as pool:
            return {
                folder: pool.submit(lambda path: query(spark, path).toArrow(), folder)
                for folder in folders
            }

    return lambda query, folder: run_on_all_folders(query)[folder].result()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, any_folder, query):
    assert_same_rows(
        result_of(query, any_folder), run_sql(any_folder, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize("query", NONDETERMINISTIC_ID_QUERIES)
def test_facts_with_nondeterministic_ids_match_reference_sql(
    result_of, any_folder, query
):
    facts = result_of(query, any_folder)
    assert_same_rows(
        facts.drop_columns("production_id"),
        run_sql(any_folder, NONDETERMINISTIC_ID_QUERIES[query]),
    )
    [(first_id,)] = collect_sorted_rows(
        run_sql(
            any_folder,
            "SELECT coalesce(max(production_id), 0) + 1 FROM fact_production",
        )
    )
    assert sorted(facts["production_id"].to_pylist()) == list(
        range(first_id, first_id + len(facts))
    )
