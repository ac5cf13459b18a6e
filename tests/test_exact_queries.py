"""Check every query with an exact result against its DuckDB reference SQL on the stored tables."""

import pytest

from aerosift.queries import (
    air,
    air_sql,
    common_sql,
    devices,
    devices_sql,
    health,
    health_sql,
    legacy,
    legacy_sql,
    models,
    models_sql,
    streams,
    streams_sql,
    telemetry,
    telemetry_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    telemetry.telemetry_full_run: telemetry_sql.DOWNLOADED_HOURS,
    telemetry.telemetry_cumulative_run: telemetry_sql.HOURS_OF_ALL_RUNS,
    telemetry.download_plan: telemetry_sql.PLANNED_REQUESTS,
    telemetry.telemetry_download: telemetry_sql.DOWNLOAD_OUTCOMES,
    telemetry.backfill_plan: telemetry_sql.BACKFILL_REQUESTS,
    telemetry.backfill_download: telemetry_sql.BACKFILLED_HISTORY,
    telemetry.telemetry_raw_merge: telemetry_sql.MERGED_PAYLOADS,
    telemetry.telemetry_extra_fields: telemetry_sql.EXTRA_FIELD_VALUES,
    telemetry.payload_field_inventory: telemetry_sql.FIELD_INVENTORY,
    telemetry.payload_rejects: telemetry_sql.REJECTED_PAYLOADS,
    telemetry.csv_merge_by_name: telemetry_sql.MERGED_CSV_FILES,
    telemetry.level0_hourly: common_sql.LEVEL0_HOURLY,
    telemetry.level1_capped: telemetry_sql.CAPPED_READINGS,
    telemetry.level1_hourly: common_sql.LEVEL1_HOURLY,
    telemetry.dedup_readings: telemetry_sql.DISTINCT_READINGS,
    telemetry.recent_readings: telemetry_sql.RECENT_READINGS,
    telemetry.small_field_extract: telemetry_sql.SMALL_FIELD_READINGS,
    telemetry.unified_readings: telemetry_sql.ALL_READINGS,
    telemetry.device_history_upsert: telemetry_sql.MERGED_HISTORY,
    telemetry.hourly_incremental_refresh: telemetry_sql.REFRESHED_HOURS,
    legacy.legacy_full_run: legacy_sql.HOURLY_FROM_FILES,
    legacy.legacy_country_run: legacy_sql.SENSOR_TOTALS_BY_TABLE,
    legacy.legacy_raw_merge: legacy_sql.RAW_READINGS,
    legacy.legacy_level0: legacy_sql.TYPED_READINGS,
    legacy.legacy_file_audit: legacy_sql.FILE_AUDIT,
    legacy.legacy_column_inventory: legacy_sql.COLUMN_INVENTORY,
    legacy.legacy_level0_hourly: common_sql.LEGACY_LEVEL0_HOURLY,
    legacy.legacy_level1: legacy_sql.LEGACY_LEVEL1_READINGS,
    legacy.legacy_level1_hourly: common_sql.LEGACY_LEVEL1_HOURLY,
    legacy.legacy_level2_hourly: legacy_sql.CALIBRATED_HOURS,
    legacy.shifted_hourly: legacy_sql.SHIFTED_HOURS,
    legacy.hourly_by_location: legacy_sql.HOURS_BY_LOCATION,
    legacy.time_ordered_export: legacy_sql.READINGS_IN_TIME_ORDER,
    devices.listing_file_entries: devices_sql.LISTING_ENTRIES,
    devices.listing_flatten: devices_sql.FLAT_LISTINGS,
    devices.registry_update: devices_sql.UPDATED_REGISTRY,
    devices.registry_update_basic: devices_sql.BASIC_REGISTRY,
    devices.registry_consolidate: devices_sql.CONSOLIDATED_REGISTRY,
    devices.resolve_country: devices_sql.SENSOR_COUNTRIES,
    devices.reverse_geocode: devices_sql.GEOCODED_POSITIONS,
    devices.reverse_geocode_sphere: devices_sql.POSITIONS_GEOCODED_ON_SPHERE,
    devices.short_names: devices_sql.SHORT_NAMES,
    devices.station_ids: devices_sql.STATION_IDS,
    devices.short_name_collisions: devices_sql.SHORT_NAME_COLLISIONS,
    devices.device_metadata_history: devices_sql.METADATA_VERSIONS,
    devices.registry_drift: devices_sql.REGISTRY_DRIFT,
    devices.device_lineage: devices_sql.DEVICE_LINEAGES,
    health.file_cadence: health_sql.FILE_REGULARITY,
    health.download_overlaps: health_sql.DOWNLOAD_OVERLAPS,
    health.clock_faults: health_sql.CLOCK_FAULTS,
    health.field_profile: health_sql.FIELD_PROFILE,
    health.completeness_rule_comparison: health_sql.COMPLETENESS_VERDICTS,
    health.qa_loss_report: health_sql.QA_LOSSES,
    health.fault_episodes: health_sql.FAULT_EPISODES,
    health.device_outages: health_sql.OUTAGES,
    health.device_uptime: health_sql.UPTIME,
    health.cadence_changes: health_sql.CADENCE_CHANGES,
    health.stuck_sensor_runs: health_sql.STUCK_RUNS,
    health.spike_readings: health_sql.SPIKES,
    health.impossible_values: health_sql.PHYSICAL_RULE_VIOLATIONS,
    health.device_location_stints: health_sql.LOCATION_PERIODS,
    air.daily_means: air_sql.DAILY_MEANS,
    air.rolling_24h_means: air_sql.ROLLING_MEANS,
    air.daily_aqi: air_sql.DAILY_INDEXES,
    air.nowcast_aqi: air_sql.NOWCASTS,
    air.hourly_gap_fill: air_sql.FILLED_HOURS,
    air.hourly_with_listed_site: air_sql.HOURS_WITH_LISTED_SITE,
    air.pollution_episodes: air_sql.POLLUTION_EPISODES,
    air.diurnal_profile: air_sql.DIURNAL_PROFILES,
    air.regional_rollup: air_sql.REGIONAL_SUMMARIES,
    air.top_polluted_sensors: air_sql.MOST_POLLUTED_SENSORS,
    air.site_clusters: air_sql.SITES,
    air.collocated_agreement: air_sql.COLLOCATED_PAIRS,
    air.neighbour_outliers: air_sql.NEIGHBOUR_OUTLIERS,
    air.indoor_outdoor_ratio: air_sql.INDOOR_OUTDOOR_RATIOS,
    air.pm_grid_map: air_sql.GRID_MAP,
    models.calibration_fit: models_sql.CALIBRATION_LINES,
    models.calibration_coverage: models_sql.CALIBRATION_COVERAGE,
    models.calibration_transfer: models_sql.TRANSFERRED_CALIBRATIONS,
    streams.stream_ingest_payloads: streams_sql.INGESTED_READINGS,
    streams.stream_legacy_level1_hourly: legacy_sql.LEVEL1_HOURLY_FROM_FILES,
    streams.stream_registry: devices_sql.REGISTRY_OF_ALL_LISTINGS,
    streams.stream_dedup_readings: streams_sql.FIRST_ARRIVALS,
    streams.stream_level0_hourly: streams_sql.FINALIZED_HOURS,
    streams.stream_device_state: streams_sql.DEVICE_STATUS,
    streams.stream_online_sessions: streams_sql.ONLINE_SESSIONS,
    streams.stream_pm_alerts: streams_sql.PM_ALERTS,
    streams.stream_monitor_residuals: streams_sql.MONITOR_RESIDUALS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
