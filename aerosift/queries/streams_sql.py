"""DuckDB SQL for the expected output of each streaming query after a full replay of the historical data."""

from aerosift.queries.common_sql import (
    COMPLETE_HOUR_MEANS,
    LEGACY_READINGS,
    READINGS,
    first_row_per_key,
    comma_join,
    to_utc,
)
from aerosift.queries.telemetry_sql import PAYLOAD_READINGS
from aerosift.schema import CORE_MEASURES, MASS_COLUMNS

_TIMESTAMPED_READINGS = f"FROM ({READINGS}) WHERE timestamp IS NOT NULL"
_FAULT_FREE_READINGS = f"""
    FROM ({LEGACY_READINGS})
    WHERE timestamp IS NOT NULL AND mcpm2x5 IS NOT NULL AND coalesce(device_status, 0) & 16 = 0"""

INGESTED_READINGS = f"""
    SELECT requested_device, source_file, row_idx, serial, timestamp, {comma_join(CORE_MEASURES)} FROM ({PAYLOAD_READINGS})"""

FIRST_ARRIVALS = f"""
    SELECT serial, timestamp, fetched_at, source_file, row_idx, {comma_join(MASS_COLUMNS)}
    FROM ({first_row_per_key(_TIMESTAMPED_READINGS, "serial, timestamp", "fetched_at, source_file, row_idx")})"""

FINALIZED_HOURS = f"""
    SELECT * FROM ({COMPLETE_HOUR_MEANS}) WHERE timestamp + INTERVAL 3 HOUR <= (SELECT max(timestamp) {_TIMESTAMPED_READINGS})"""

DEVICE_STATUS = f"""
    SELECT totals.*, mcpm2x5, temperature, rh, latitude, longitude
    FROM (
        SELECT serial, count(*) AS n_rows, max(fetched_at) AS last_fetched_at, min(timestamp) AS first_seen,
               max(timestamp) AS last_seen
        FROM ({READINGS}) GROUP BY ALL) totals
    LEFT JOIN ({first_row_per_key(_TIMESTAMPED_READINGS, "serial", "timestamp DESC, fetched_at DESC, source_file DESC, row_idx DESC")})
        USING (serial)"""

ONLINE_SESSIONS = f"""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY serial ORDER BY timestamp) + INTERVAL 1 HOUR AS resumes
        {_TIMESTAMPED_READINGS})
    SELECT serial, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_rows,
           avg(mcpm2x5) AS mean_pm25
    FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY serial ORDER BY timestamp) AS period FROM marked)
    GROUP BY serial, period"""

PM_ALERTS = f"""
    SELECT serial, date_trunc('hour', timestamp) - to_hours(back) AS window_start, count(*) AS n_rows,
           avg(mcpm2x5) AS mean_pm25, max(mcpm2x5) AS max_pm25
    FROM ({_FAULT_FREE_READINGS}), range(3) hours(back) GROUP BY ALL HAVING n_rows >= 3 AND mean_pm25 > 75"""

MONITOR_RESIDUALS = f"""
    SELECT source_file, row_idx, serial, site_name, timestamp, hour_start, mcpm2x5, ref_pm25,
           mcpm2x5 - ref_pm25 AS residual
    FROM ({_FAULT_FREE_READINGS})
    JOIN (SELECT * REPLACE ({to_utc("hour_start")} AS hour_start) FROM monitor_hours) USING (site_name)
    WHERE ref_pm25 >= 0 AND NOT isnan(ref_pm25) AND timestamp >= hour_start
      AND timestamp < hour_start + INTERVAL 1 HOUR"""
