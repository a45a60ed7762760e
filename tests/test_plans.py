"""Compare every plan that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dewline.plans import (
    dashboard,
    dashboard_sql,
    edge,
    edge_sql,
    health,
    health_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests import odd_fleet
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

STATEMENTS = {
    ingestion.decode_telemetry: ingestion_sql.TELEMETRY_ROWS,
    ingestion.ingest_telemetry: ingestion_sql.TELEMETRY_ROWS,
    ingestion.ingest_from_log_end: ingestion_sql.TELEMETRY_AFTER_LOG_END,
    ingestion.debug_stream_view: ingestion_sql.COMPLETENESS_BY_HOUR,
    ingestion.archive_raw_messages: ingestion_sql.ARCHIVE_LISTING,
    ingestion.fan_out_consumers: ingestion_sql.CONSUMER_ROW_COUNTS,
    ingestion.replay_from_positions: ingestion_sql.PENDING_MESSAGES,
    ingestion.consumer_lag: ingestion_sql.CONSUMER_LAG,
    ingestion.upsert_device_state: ingestion_sql.DEVICE_STATE,
    ingestion.merge_late_readings: ingestion_sql.HOURS_BY_READING_TIME,
    messages.decode_message_shapes: messages_sql.DECODED_SHAPES,
    messages.quarantine_bad_messages: messages_sql.MESSAGE_STATUSES,
    messages.body_field_census: messages_sql.FIELD_PROFILE,
    messages.envelope_body_audit: messages_sql.ENVELOPE_MISMATCHES,
    messages.firmware_rejections: messages_sql.REJECTIONS_BY_FIRMWARE,
    messages.device_clock_errors: messages_sql.CLOCK_ERRORS,
    messages.sequence_gaps: messages_sql.COUNTER_DISCONTINUITIES,
    messages.delivery_delay_percentiles: messages_sql.DELAY_PERCENTILES,
    edge.gate_reads_by_commands: edge_sql.READS_WITH_COMMAND,
    edge.messages_while_stopped: edge_sql.TRAFFIC_DURING_PAUSES,
    edge.route_edge_messages: edge_sql.ROUTED_DELIVERIES,
    edge.running_received_count: edge_sql.RUNNING_RECEIVED,
    edge.scoring_module_intake: edge_sql.SCORER_INPUT_COUNTS,
    edge.drop_expired_messages: edge_sql.UNEXPIRED_ENTRIES,
    edge.edge_queue_depth: edge_sql.QUEUE_PEAKS,
    edge.edge_delivery_funnel: edge_sql.DELIVERY_FUNNEL,
    edge.edge_to_telemetry_table: edge_sql.HUB_ARRIVALS,
    training.stage_training_set: training_sql.USABLE_SAMPLES,
    scoring.score_history_latest_model: scoring_sql.SCORES_BY_LATEST_MODEL,
    scoring.score_with_model_in_force: scoring_sql.SCORES_BY_AS_OF_MODEL,
    scoring.classification_report: scoring_sql.CLASSIFICATION_REPORT,
    scoring.compare_model_versions: scoring_sql.MODEL_COMPARISON,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.ranking_quality: scoring_sql.RANKING_METRICS,
    scoring.probability_calibration: scoring_sql.CALIBRATION,
    scoring.alert_rule_versus_model: scoring_sql.RULE_VERSUS_MODEL,
    scoring.edge_prediction_audit: scoring_sql.EDGE_AGREEMENT,
    scoring.feature_drift: scoring_sql.POPULATION_STABILITY,
    scoring.anomaly_watchlist: scoring_sql.WATCHLIST,
    dashboard.chart_points: dashboard_sql.DRAWABLE_POINTS,
    dashboard.selected_device_series: dashboard_sql.SELECTION_CHARTS,
    dashboard.last_readings_overall: dashboard_sql.LAST_READINGS,
    dashboard.last_readings_per_device: dashboard_sql.LAST_READINGS_PER_DEVICE,
    dashboard.chart_downsample: dashboard_sql.DOWNSAMPLED_POINTS,
    reports.hourly_device_summary: reports_sql.HOURLY_SUMMARY,
    reports.site_daily_rollup: reports_sql.SITE_ROLLUP,
    reports.device_liveness: reports_sql.LIVENESS,
    reports.flag_temperature_alerts: reports_sql.FLAGGED_READINGS,
    reports.alert_episodes: reports_sql.ALERT_EPISODES,
    reports.daily_heat_exposure: reports_sql.HEAT_EXPOSURE,
    reports.co_alerting_groups: reports_sql.CO_ALERT_GROUPS,
    health.sensor_failure_streaks: health_sql.FAILURE_STREAKS,
    health.stuck_sensor_runs: health_sql.STUCK_RUNS,
    health.rolling_spike_flags: health_sql.SPIKE_FLAGS,
    health.site_peer_deviation: health_sql.PEER_DEVIATION,
    health.unlabeled_outlier_readings: health_sql.MAHALANOBIS_OUTLIERS,
    health.resample_minute_grid: health_sql.MINUTE_GRID,
    health.device_temperature_trends: health_sql.TEMPERATURE_TRENDS,
    live.dashboard_live_feed: live_sql.LAST_POINTS,
    live.live_last_points_per_device: live_sql.LAST_POINTS_PER_DEVICE,
    live.live_message_counts: live_sql.MESSAGE_TOTALS,
    live.live_site_windows: live_sql.SITE_WINDOWS,
    live.live_device_sessions: live_sql.DEVICE_SESSIONS,
    ingestion.debug_decoded_rows: ingestion_sql.TELEMETRY_ROWS,
    messages.correct_reading_times: messages_sql.READING_TIMES,
    reports.alert_free_survival: reports_sql.ALERT_FREE_SURVIVAL,
    live.live_drop_resends: live_sql.DEDUPLICATED_MESSAGES,
    live.live_late_readings: live_sql.LATE_READINGS,
    live.live_alert_transitions: live_sql.ALERT_TRANSITIONS,
    live.live_gate_and_number: live_sql.NUMBERED_READS,
    live.live_command_responses: live_sql.COMMAND_RESPONSES,
    live.live_model_redeploy: live_sql.SCORES_BY_DEPLOYMENT,
}

# Batch plans that split hot keys into slices. Slicing in streaming plans is tested separately.
ORDERED_PLANS = [
    messages.sequence_gaps,
    messages.delivery_delay_percentiles,
    edge.gate_reads_by_commands,
    edge.messages_while_stopped,
    edge.running_received_count,
    edge.edge_queue_depth,
    scoring.ranking_quality,
    scoring.feature_drift,
    dashboard.selected_device_series,
    reports.alert_episodes,
    reports.alert_free_survival,
    reports.daily_heat_exposure,
    reports.co_alerting_groups,
    health.sensor_failure_streaks,
    health.stuck_sensor_runs,
    health.rolling_spike_flags,
    health.site_peer_deviation,
    health.unlabeled_outlier_readings,
]


@pytest.fixture(scope="module")
def silent_dir(spark, tmp_path_factory):
    """Return a data directory with devices, routes and models but no messages."""
    return write_tables(
        tmp_path_factory.mktemp("silent_fleet"),
        device_registry=odd_fleet.REGISTRY,
        edge_routes=odd_fleet.ROUTES,
        model_versions=odd_fleet.MODELS,
    )


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def check(spark, outcomes, request):
    """Return a function that checks a plan against its reference SQL and returns the row count.

    On small tables, plans spend most of their time waiting, so the first case of a test runs all
    its selected cases concurrently. This also verifies that plans can share a SparkSession.
    """

    def run_plan(plan, data_dir):
        return plan(spark, data_dir).toArrow()

    def assert_matches_sql(plan, data_dir):
        if request.function not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(4) as pool:
                plans = (case.callspec.params["plan"] for case in cases)
                outcomes[request.function] = {
                    p: pool.submit(run_plan, p, data_dir) for p in plans
                }
        result = outcomes[request.function][plan].result()
        assert_same_rows(result, run_sql(STATEMENTS[plan], data_dir))
        return result.num_rows

    return assert_matches_sql


@pytest.mark.parametrize("plan", STATEMENTS)
def test_matches_sql_on_edge_cases(check, odd_dir, plan):
    assert check(plan, odd_dir) > 0


@pytest.mark.parametrize("plan", ORDERED_PLANS)
def test_matches_sql_with_hot_key_slicing(check, odd_dir, hot_keys, plan):
    check(plan, odd_dir)


@pytest.mark.parametrize("plan", STATEMENTS)
def test_matches_sql_on_recorded_tables(check, small_dir, plan):
    check(plan, small_dir)


@pytest.mark.parametrize("plan", STATEMENTS)
def test_matches_sql_with_no_messages(check, silent_dir, plan):
    check(plan, silent_dir)
