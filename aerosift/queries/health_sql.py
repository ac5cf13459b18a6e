"""DuckDB SQL for the download quality and sensor health queries."""

from aerosift.queries.common_sql import (
    COMPLETE_HOUR_MEANS,
    DEDUPLICATED_READINGS,
    IN_PERIOD,
    LEGACY_LEVEL0_HOURLY,
    LEGACY_LEVEL1_HOURLY,
    LEGACY_READINGS,
    READINGS,
    VALID_POSITION,
    with_hour,
    compute_cadence,
    apply_mass_caps,
    format_each,
    first_row_per_key,
    compute_gaps,
    comma_join,
    apply_fault_masks,
    with_file_cadence,
)
from aerosift.schema import CORE_MEASURES, COUNT_COLUMNS, MASS_COLUMNS, MEASURES

_SENSOR_WINDOW = "PARTITION BY serial ORDER BY timestamp"

FILE_REGULARITY = f"""
    WITH r AS ({READINGS}),
    files AS (SELECT serial, source_file, count(*) AS n_rows, count(DISTINCT timestamp) AS n_times FROM r GROUP BY ALL),
    longest AS (
        SELECT serial, source_file, max(gap) AS max_gap FROM ({compute_gaps("FROM r", "serial, source_file")}) GROUP BY ALL),
    backward AS (
        SELECT serial, source_file, count(*) AS n FROM (
            FROM r WHERE timestamp IS NOT NULL
            QUALIFY timestamp < lag(timestamp) OVER (PARTITION BY serial, source_file ORDER BY row_idx))
        GROUP BY ALL)
    SELECT files.*, cadence_s / 60 AS cadence_min, n_modal / (n_times - 1) AS cadence_share,
           max_gap / 60 AS max_gap_min,
           coalesce(n, 0) AS n_backward
    FROM files LEFT JOIN ({compute_cadence("FROM r", "serial, source_file")}) USING (serial, source_file)
    LEFT JOIN longest USING (serial, source_file) LEFT JOIN backward USING (serial, source_file)"""

DOWNLOAD_OVERLAPS = f"""
    WITH judged AS (
        SELECT source_file,
               CASE WHEN timestamp IS NULL THEN 'untimed' WHEN row_number() OVER copies = 1 THEN 'new'
                    WHEN {" AND ".join(f"{name} IS NOT DISTINCT FROM first_value({name}) OVER copies" for name in CORE_MEASURES)}
                    THEN 'repeated' ELSE 'revised' END AS kind,
               timestamp < max(timestamp) OVER (
                   PARTITION BY serial ORDER BY epoch_us(fetched_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS is_behind
        FROM ({READINGS})
        WINDOW copies AS (PARTITION BY serial, timestamp ORDER BY fetched_at, source_file, row_idx))
    SELECT source_file, count(*) AS n_rows,
           {format_each("count(*) FILTER (kind = '@') AS n_@", ["new", "repeated", "revised", "untimed"])},
           count(*) FILTER (kind = 'new' AND is_behind) AS n_late
    FROM judged GROUP BY ALL"""

CLOCK_FAULTS = f"""
    SELECT serial, source_file, CASE WHEN timestamp < fetched_at THEN 'reset' ELSE 'ahead' END AS fault,
           count(*) AS n_rows, min(timestamp) AS earliest, max(timestamp) AS latest
    FROM ({READINGS})
    WHERE timestamp NOT BETWEEN fetched_at - INTERVAL 365 DAY AND fetched_at + INTERVAL 1 HOUR GROUP BY ALL"""

FIELD_PROFILE = f"""
    SELECT model, measure, count(*) AS n_rows, count(value) AS n_present, count(*) FILTER (value < 0) AS n_negative,
           count(DISTINCT serial) FILTER (value IS NOT NULL) AS n_serials,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM (
        SELECT model, serial, unnest({list(MEASURES)}) AS measure, unnest([{comma_join(MEASURES)}]) AS value
        FROM ({READINGS}))
    GROUP BY ALL"""

COMPLETENESS_VERDICTS = f"""
    WITH timed AS ({with_hour(with_file_cadence(READINGS))}),
    hours AS (
        SELECT serial, hour, count(*) AS n_rows, count(DISTINCT timestamp) AS n_times, max(cadence_s) AS file_cadence_s
        FROM timed GROUP BY ALL)
    SELECT serial, hour AS timestamp, n_rows, n_times, cadence_s / 60 AS hour_cadence_min,
           coalesce(n_rows * cadence_s >= 2700, false) AS passes_current,
           coalesce(n_times * cadence_s >= 2700, false) AS passes_distinct,
           coalesce(n_rows * file_cadence_s >= 2700, false) AS passes_legacy
    FROM hours LEFT JOIN ({compute_cadence("FROM timed", "serial, hour")}) USING (serial, hour)"""

_WITH_UNCAPPED = f"SELECT *, {format_each('@ AS uncapped_@', MASS_COLUMNS)} FROM ({apply_fault_masks(with_file_cadence(LEGACY_READINGS))})"

QA_LOSSES = f"""
    WITH sensors AS (
        SELECT serial, count(*) AS n_rows, count(*) FILTER (timestamp IS NULL) AS n_untimed,
               count(*) FILTER (device_status & 8 != 0) AS n_case_error,
               count(*) FILTER (device_status & 16 != 0) AS n_pm_error,
               count(*) FILTER ({" OR ".join(f"{name} < uncapped_{name}" for name in MASS_COLUMNS)}) AS n_capped,
               count(DISTINCT date_trunc('hour', timestamp)) AS hours_seen
        FROM ({apply_mass_caps(_WITH_UNCAPPED)}) GROUP BY ALL)
    SELECT sensors.*, coalesce(level0.n, 0) AS hours_level0, coalesce(level1.n, 0) AS hours_level1
    FROM sensors
    LEFT JOIN (SELECT serial, count(*) AS n FROM ({LEGACY_LEVEL0_HOURLY}) GROUP BY ALL) level0 USING (serial)
    LEFT JOIN (SELECT serial, count(*) AS n FROM ({LEGACY_LEVEL1_HOURLY}) GROUP BY ALL) level1 USING (serial)"""

FAULT_EPISODES = f"""
    WITH points AS (
        SELECT serial, timestamp, fault, bool_or(coalesce(device_status, 0) & mask != 0) AS is_faulty
        FROM ({LEGACY_READINGS}), (VALUES ('case', 8), ('pm', 16)) faults(fault, mask)
        WHERE timestamp IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT *, count(*) FILTER (NOT is_faulty) OVER series AS episode, lead(timestamp) OVER series AS following_time
        FROM points WINDOW series AS (PARTITION BY serial, fault ORDER BY timestamp))
    SELECT serial, fault, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS n_points,
           last(following_time ORDER BY timestamp) AS recovered_at
    FROM numbered WHERE is_faulty GROUP BY serial, fault, episode"""

OUTAGES = f"""
    SELECT serial, timestamp - to_seconds(gap) AS last_before, timestamp AS first_after, gap / 60 AS gap_min,
           cadence_s / 60 AS cadence_min, floor(gap / cadence_s)::BIGINT - 1 AS n_missed
    FROM ({compute_gaps(READINGS, "serial")}) JOIN ({compute_cadence(READINGS, "serial")}) USING (serial)
    WHERE gap > 3600 AND gap > 3 * cadence_s"""

UPTIME = f"""
    WITH devices AS (
        SELECT cloud_device_id, count(*) AS n, count(DISTINCT hour) AS seen, count(DISTINCT kept.timestamp) AS complete
        FROM ({with_hour(f"FROM ({READINGS}) WHERE {IN_PERIOD} AND cloud_device_id IS NOT NULL")}) r
        LEFT JOIN ({COMPLETE_HOUR_MEANS}) kept ON kept.serial = r.serial AND kept.timestamp = hour
        GROUP BY ALL)
    SELECT cloud_device_id,
           CASE WHEN r.cloud_device_id IS NULL THEN 'unregistered' WHEN n IS NULL THEN 'silent'
                ELSE 'reporting' END AS state,
           dev_email, coalesce(n, 0) AS n_rows, coalesce(seen, 0) AS hours_seen,
           coalesce(complete, 0) AS hours_complete,
           hours_complete / 480 AS uptime
    FROM device_registry r FULL JOIN devices USING (cloud_device_id)"""

CADENCE_CHANGES = f"""
    SELECT serial, reading_date, cadence_s / 60 AS cadence_min, lag(reading_date) OVER days AS previous_date,
           lag(cadence_s) OVER days / 60 AS previous_cadence_min
    FROM ({compute_cadence(f"SELECT *, timestamp::DATE AS reading_date FROM ({READINGS})", "serial, reading_date")})
    WINDOW days AS (PARTITION BY serial ORDER BY reading_date)
    QUALIFY cadence_min != previous_cadence_min"""

STUCK_RUNS = f"""
    WITH marked AS (
        SELECT *, coalesce(mcpm2x5 = lag(mcpm2x5) OVER ({_SENSOR_WINDOW})
                           AND timestamp <= lag(timestamp) OVER ({_SENSOR_WINDOW}) + INTERVAL 1 HOUR, false) AS continues
        FROM ({DEDUPLICATED_READINGS}))
    SELECT serial, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS n_points, mcpm2x5
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER ({_SENSOR_WINDOW}) AS run FROM marked)
    GROUP BY serial, run, mcpm2x5 HAVING n_points >= 6 AND run_end >= run_start + INTERVAL 2 HOUR"""

SPIKES = f"""
    SELECT serial, timestamp, mcpm2x5, median(mcpm2x5) OVER around AS local_median,
           mad(mcpm2x5) OVER around AS local_mad
    FROM ({DEDUPLICATED_READINGS}) WHERE mcpm2x5 IS NOT NULL
    WINDOW around AS ({_SENSOR_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY abs(mcpm2x5 - local_median) > greatest(50, 5 * local_mad)"""

LOCATION_PERIODS = f"""
    WITH marked AS (
        SELECT *, [latitude, longitude] IS DISTINCT FROM lag([latitude, longitude]) OVER ({_SENSOR_WINDOW}) AS has_moved
        FROM ({first_row_per_key(f"FROM ({READINGS}) WHERE timestamp IS NOT NULL AND {VALID_POSITION}", "serial, timestamp")}))
    SELECT serial, stint_no, latitude, longitude, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           count(*) AS n_points, count(*) FILTER (is_indoor) AS n_indoor
    FROM (SELECT *, (count(*) FILTER (has_moved) OVER ({_SENSOR_WINDOW}))::INT AS stint_no FROM marked) GROUP BY ALL"""

EXACT_ACTIVE_DEVICES = f"""
    WITH timed AS (
        SELECT serial, timestamp, timestamp::DATE AS reading_date FROM ({READINGS}) WHERE timestamp IS NOT NULL)
    SELECT reading_date, count(*) AS n_rows, count(DISTINCT serial) AS n_sensors,
           count(DISTINCT (serial, timestamp)) AS n_readings,
           (SELECT count(DISTINCT serial) FROM timed w
           WHERE w.reading_date BETWEEN d.reading_date - 6 AND d.reading_date)
               AS n_sensors_7d
    FROM timed d GROUP BY reading_date"""

PHYSICAL_RULE_VIOLATIONS = f"""
    WITH present AS (
        SELECT *, list_filter([{comma_join(MASS_COLUMNS)}], lambda x: x IS NOT NULL) AS masses,
               list_filter([{comma_join(COUNT_COLUMNS)}], lambda x: x IS NOT NULL) AS counts
        FROM ({READINGS})),
    judged AS (
        SELECT serial, timestamp, count(*) OVER (PARTITION BY serial) AS n_all,
               masses != list_sort(masses) AS mass_out_of_order, counts != list_sort(counts) AS count_out_of_order,
               list_min(masses || counts || [tpsize]) < 0 AS negative_particles,
               rh < 0 OR rh > 100 AS humidity_out_of_range
        FROM present)
    SELECT serial, rule, count(*) AS n_rows, count(*) / any_value(n_all) AS share,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (serial, timestamp, n_all)) INTO NAME rule VALUE broken)
    WHERE broken GROUP BY serial, rule"""
