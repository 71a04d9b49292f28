"""Every job with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

import pytest

from bursa.plans import bar_reports, explore, forecast, ingest, monitor, monthly_models, price_model, price_moves
from bursa.plans import profile_history, ticker_activity, ticker_peers, topic_hygiene
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

CASES = [
    (ingest.ingest_late_june_bars, ingest.LATE_JUNE_COLLECTION_SQL),
    (ingest.ingest_june_bars, ingest.JUNE_COLLECTION_SQL),
    (ingest.upsert_all_bars, ingest.ALL_BARS_COLLECTION_SQL),
    (ingest.latest_company_profiles, ingest.LATEST_COMPANY_PROFILES_SQL),
    (monitor.monitor_january_closes, monitor.JANUARY_CLOSES_SQL),
    (monitor.latest_january_closes, monitor.LATEST_JANUARY_CLOSES_SQL),
    (explore.join_bars_companies_on_day, explore.BARS_COMPANIES_ON_DAY_SQL),
    (explore.join_all_bars_companies, explore.ALL_BARS_COMPANIES_SQL),
    (explore.enrich_bars_with_latest_company, explore.BARS_WITH_LATEST_COMPANY_SQL),
    (topic_hygiene.record_event_time, topic_hygiene.RECORD_EVENT_TIME_SQL),
    (topic_hygiene.dedupe_replayed_records, topic_hygiene.DEDUPED_RECORDS_SQL),
    (topic_hygiene.quarantine_malformed_bars, topic_hygiene.MALFORMED_BARS_SQL),
    (topic_hygiene.latest_bar_versions, topic_hygiene.LATEST_BAR_VERSIONS_SQL),
    (topic_hygiene.archive_stock_topic, topic_hygiene.ARCHIVED_TOPIC_SQL),
    (price_model.category_index, price_model.CATEGORY_INDEX_SQL),
    (price_model.feature_vector_widths, price_model.FEATURE_WIDTHS_SQL),
    (price_model.feature_f_scores, price_model.F_SCORES_SQL),
    (price_model.price_model_coefficients, price_model.COEFFICIENTS_SQL),
    (price_model.price_model_june, price_model.JUNE_PREDICTIONS_SQL),
    (price_model.score_topic_with_price_model, price_model.TOPIC_PREDICTIONS_SQL),
    (price_model.refresh_and_refit_price_model, price_model.REFRESHED_PREDICTIONS_SQL),
    (bar_reports.ticker_daily_summary, bar_reports.TICKER_DAILY_SUMMARY_SQL),
    (bar_reports.reconcile_collection_with_topic, bar_reports.OUT_OF_STEP_SQL),
    (bar_reports.hourly_price_bars, bar_reports.HOURLY_BARS_SQL),
    (bar_reports.bar_version_lateness, bar_reports.VERSION_LATENESS_SQL),
    (forecast.price_model_holdout_error, forecast.HOLDOUT_ERROR_SQL),
    (forecast.next_close_forecast, forecast.NEXT_CLOSE_SQL),
    (profile_history.bars_with_profile_at_event_time, profile_history.PROFILE_AT_EVENT_TIME_SQL),
    (profile_history.updates_after_profile_change, profile_history.UPDATES_AFTER_PROFILE_SQL),
    (ticker_activity.ticker_update_bursts, ticker_activity.UPDATE_BURSTS_SQL),
    (ticker_activity.ticker_silences, ticker_activity.SILENCES_SQL),
    (price_moves.updates_outside_previous_band, price_moves.OUTSIDE_BAND_SQL),
    (price_moves.daily_top_movers, price_moves.TOP_MOVERS_SQL),
    (ticker_peers.ticker_peers, ticker_peers.TICKER_PEERS_SQL),
    (monthly_models.score_with_stored_monthly_models, monthly_models.MONTHLY_SCORES_SQL),
    (monthly_models.tune_price_model_over_time, monthly_models.TUNED_PENALTIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    got = job(spark, tables).toPandas()
    want = duck(tables).execute(sql).fetchdf()
    assert_same_rows(got, want)


def test_enrichment_without_broadcast_matches_sql(spark):
    tables = data_dir("odd")
    got = explore.enrich_bars_with_latest_company(spark, tables, max_broadcast_bytes=0).toPandas()
    want = duck(tables).execute(explore.BARS_WITH_LATEST_COMPANY_SQL).fetchdf()
    assert_same_rows(got, want)
