"""Check each job that has an exact result against its DuckDB reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillbook.matching import duckdb_sql as matching_sql
from tillbook.matching import duplicates, issuers
from tillbook.models import duckdb_sql as models_sql
from tillbook.models import price_levels
from tillbook.operators import skew
from tillbook.plans import (
    catch_up,
    item_upkeep,
    landing,
    mart,
    outcome_upkeep,
    rebuild,
    record_items_etl,
    stages,
)
from tillbook.plans import duckdb_sql as plans_sql
from tillbook.quality import (
    corrections,
    dates,
    labels,
    load_audits,
    profiles,
    reconciliation,
    sampling,
    validation,
)
from tillbook.quality import duckdb_sql as quality_sql
from tillbook.reports import (
    bookkeeping,
    charges,
    journal,
    prices,
    purchasing,
    recurring,
    spend,
)
from tillbook.reports import duckdb_sql as reports_sql
from tillbook.streaming import arrivals, items, outcome, uploads
from tillbook.streaming import duckdb_sql as streaming_sql

SQL_BY_JOB = {
    record_items_etl.record_items_etl_run: plans_sql.RECORD_ITEMS_SQL,
    stages.bills_extract_incremental: plans_sql.CHANGED_BILLS_SQL,
    stages.bill_items_transform: plans_sql.LANDED_ITEMS_SQL,
    stages.outcome_daily_pivot: plans_sql.DAILY_OUTCOME_SQL,
    stages.warehouse_high_water_mark: plans_sql.PENDING_BILLS_SQL,
    stages.legacy_items_transform: plans_sql.LEGACY_ITEMS_SQL,
    landing.landing_schema_merge: plans_sql.MERGED_LAYOUTS_SQL,
    landing.landing_compact: plans_sql.LATEST_STATES_SQL,
    landing.bill_version_history: plans_sql.VERSION_HISTORY_SQL,
    landing.bill_item_changes: plans_sql.ITEM_CHANGES_SQL,
    item_upkeep.bills_items_upsert: plans_sql.UPSERTED_ITEMS_SQL,
    item_upkeep.bills_items_compact: plans_sql.CURRENT_ITEMS_SQL,
    item_upkeep.deleted_bills_purge: plans_sql.PURGE_CORRECTIONS_SQL,
    catch_up.missed_bills_catch_up: plans_sql.MISSED_ITEMS_SQL,
    outcome_upkeep.outcome_daily_merge: plans_sql.MERGED_OUTCOME_SQL,
    outcome_upkeep.outcome_backfill: plans_sql.BACKFILLED_OUTCOME_SQL,
    rebuild.warehouse_rebuild_from_landing: plans_sql.REBUILT_OUTCOME_SQL,
    mart.expense_star_schema_load: plans_sql.DESCRIBED_FACTS_SQL,
    journal.accounting_journal_export: reports_sql.JOURNAL_POSTINGS_SQL,
    dates.bill_dates_clean: quality_sql.CLEANED_DATES_SQL,
    dates.bill_dates_repair: quality_sql.REPAIRED_DATES_SQL,
    labels.expense_type_lookup: quality_sql.LABEL_USAGE_SQL,
    labels.expense_label_suggestions: quality_sql.LABEL_SUGGESTIONS_SQL,
    labels.expense_types_reclassify: quality_sql.RECLASSIFIED_SPEND_SQL,
    validation.landed_bills_quarantine: quality_sql.QUARANTINED_BILLS_SQL,
    validation.bill_totals_check: quality_sql.INCONSISTENT_TOTALS_SQL,
    profiles.bills_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    profiles.item_json_profile: quality_sql.JSON_KEY_PROFILE_SQL,
    reconciliation.bills_extract_funnel: quality_sql.EXTRACT_FUNNEL_SQL,
    reconciliation.source_warehouse_reconcile: quality_sql.RECONCILIATION_SQL,
    load_audits.load_run_audit: quality_sql.RUN_SUMMARIES_SQL,
    load_audits.outcome_overcount_audit: quality_sql.OVERCOUNTS_SQL,
    load_audits.outcome_restatements: quality_sql.RESTATEMENTS_SQL,
    corrections.spend_correction_bridge: quality_sql.CORRECTION_BRIDGE_SQL,
    corrections.item_decimal_slips: quality_sql.DECIMAL_SLIPS_SQL,
    sampling.audit_sample: quality_sql.MONETARY_UNIT_SAMPLE_SQL,
    spend.outcome_period_rollup: reports_sql.PERIOD_STATEMENT_SQL,
    spend.outcome_calendar_rolling: reports_sql.ROLLING_CALENDAR_SQL,
    spend.expense_mix_monthly: reports_sql.EXPENSE_MIX_SQL,
    recurring.recurring_expenses: reports_sql.RECURRING_PAYMENTS_SQL,
    recurring.recurring_payment_gaps: reports_sql.MISSING_PAYMENTS_SQL,
    spend.daily_spend_anomalies: reports_sql.SPEND_SPIKES_SQL,
    bookkeeping.vat_monthly_summary: reports_sql.VAT_SUMMARY_SQL,
    bookkeeping.bill_entry_delay: reports_sql.ENTRY_DELAYS_SQL,
    bookkeeping.store_cohort_retention: reports_sql.COHORT_RETENTION_SQL,
    charges.bill_charges_allocation: reports_sql.ALLOCATED_CHARGES_SQL,
    purchasing.top_issuers_per_store: reports_sql.TOP_ISSUERS_SQL,
    purchasing.item_abc_classes: reports_sql.ABC_CLASSES_SQL,
    purchasing.reorder_intervals: reports_sql.RESTOCK_INTERVALS_SQL,
    purchasing.items_bought_together: reports_sql.FREQUENT_ITEM_PAIRS_SQL,
    prices.item_price_benchmark: reports_sql.MARKET_PRICES_SQL,
    prices.item_price_changes: reports_sql.PRICE_CHANGES_SQL,
    prices.purchase_price_index: reports_sql.CHAINED_PRICE_INDEX_SQL,
    prices.price_volume_variance: reports_sql.PRICE_AND_VOLUME_INDICES_SQL,
    items.stream_bill_items: streaming_sql.STREAMED_ITEMS_SQL,
    items.stream_items_upsert: streaming_sql.LATEST_ITEMS_SQL,
    outcome.stream_outcome_daily: streaming_sql.STREAMED_OUTCOME_SQL,
    outcome.stream_outcome_revisions: streaming_sql.REVISED_OUTCOME_SQL,
    arrivals.stream_landing_dedup: streaming_sql.DEDUPLICATED_BILLS_SQL,
    arrivals.stream_extract_lag_windows: streaming_sql.LAG_WINDOWS_SQL,
    uploads.stream_upload_sessions: streaming_sql.UPLOAD_SESSIONS_SQL,
    uploads.stream_spend_limit_alerts: streaming_sql.SPEND_LIMIT_ALERTS_SQL,
    issuers.issuer_name_groups: matching_sql.SPELLING_GROUPS_SQL,
    duplicates.duplicate_bill_groups: matching_sql.REPEATED_RECEIPTS_SQL,
    duplicates.near_duplicate_bills: matching_sql.SIMILAR_BILLS_SQL,
    duplicates.near_duplicate_bill_groups: matching_sql.SIMILAR_BILL_GROUPS_SQL,
    price_levels.issuer_price_levels: models_sql.PRICE_LEVELS_SQL,
}

SKEW_HANDLING_JOBS = [
    landing.bill_version_history,
    landing.bill_item_changes,
    mart.expense_star_schema_load,
    load_audits.load_run_audit,
    corrections.item_decimal_slips,
    sampling.audit_sample,
    spend.expense_mix_monthly,
    purchasing.item_abc_classes,
    prices.item_price_benchmark,
    uploads.stream_spend_limit_alerts,
]

TIMESTAMP_COMPARISON_JOBS = [
    stages.warehouse_high_water_mark,
    landing.landing_schema_merge,
    rebuild.warehouse_rebuild_from_landing,
    journal.accounting_journal_export,
    dates.bill_dates_clean,
    load_audits.outcome_restatements,
    bookkeeping.bill_entry_delay,
    bookkeeping.store_cohort_retention,
    arrivals.stream_extract_lag_windows,
]


def compare(spark, job, data_dir: str) -> None:
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple, Future]:
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (job, tables): pool.submit(
                compare, spark, job, request.getfixturevalue(tables)
            )
            for job, tables in cases
        }


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, tables, job):
    comparisons[job, tables].result()


@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS)
def test_hot_key_splitting_does_not_change_results(
    spark, odd_dir, configure, monkeypatch, job
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    compare(spark, job, odd_dir)


@pytest.mark.parametrize("job", TIMESTAMP_COMPARISON_JOBS)
def test_session_time_zone_does_not_change_results(spark, odd_dir, configure, job):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    compare(spark, job, odd_dir)
