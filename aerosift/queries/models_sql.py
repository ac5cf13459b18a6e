"""DuckDB SQL for model queries with exact results, and for the rows that trained models must cover."""

from aerosift.queries.common_sql import (
    LEGACY_LEVEL1_HOURLY,
    LEVEL1_HOURLY,
    VALID_POSITION,
    distance_km,
    first_row_per_key,
    null_if_nan,
    to_utc,
)

_LABELLED_HOURS = f"""
    SELECT * FROM ({LEGACY_LEVEL1_HOURLY})
    LEFT JOIN (
        SELECT site_name, {to_utc("hour_start")} AS timestamp, avg(ref_pm25) AS ref_pm25
        FROM monitor_hours WHERE ref_pm25 >= 0 AND NOT isnan(ref_pm25) GROUP BY ALL) USING (site_name, timestamp)
    WHERE mcpm2x5 IS NOT NULL"""

MONITOR_PAIRS = f"""
    SELECT serial, timestamp, site_name, mcpm2x5, ref_pm25 FROM ({_LABELLED_HOURS}) WHERE ref_pm25 IS NOT NULL"""

CALIBRATION_LINES = f"""
    WITH pairs AS ({MONITOR_PAIRS}),
    fitted AS (
        SELECT site_name, count(*) AS n_pairs, regr_slope(ref_pm25, mcpm2x5) AS slope,
               regr_intercept(ref_pm25, mcpm2x5) AS intercept
        FROM pairs GROUP BY ALL HAVING n_pairs >= 24 AND count(DISTINCT mcpm2x5) > 1)
    SELECT fitted.*, sqrt(avg(pow(ref_pm25 - mcpm2x5 * slope - intercept, 2))) AS rmse
    FROM fitted JOIN pairs USING (site_name) GROUP BY ALL"""

CALIBRATION_COVERAGE = rf"""
    WITH sites AS (SELECT site_name, count(*) AS n_hours FROM ({LEGACY_LEVEL1_HOURLY}) GROUP BY ALL),
    lines AS (SELECT site_name AS name, {null_if_nan("slope")} AS a, {null_if_nan("intercept")} AS b FROM calibrations)
    SELECT site_name, n_hours, count(*) FILTER (name = site_name) AS n_lines,
           CASE WHEN count(name) = 0 THEN 'unlisted' WHEN n_lines = 0 THEN 'misspelt'
                WHEN count(DISTINCT [a, b]) FILTER (name = site_name) > 1 THEN 'conflicting'
                WHEN count(a + b) FILTER (name = site_name) = 0 THEN 'incomplete'
                WHEN n_lines > 1 THEN 'repeated' ELSE 'ok' END AS verdict,
           CASE WHEN n_lines = 0 THEN min(name) END AS listed_as
    FROM sites
    LEFT JOIN lines ON lower(regexp_replace(name, '\s', '', 'g')) = lower(regexp_replace(site_name, '\s', '', 'g'))
    GROUP BY site_name, n_hours"""

TRANSFERRED_CALIBRATIONS = f"""
    WITH RECURSIVE sensors AS ({first_row_per_key("FROM legacy_readings", "serial")}),
    anchors AS (
        SELECT serial AS anchor_serial, slope, intercept
        FROM sensors
        JOIN ({first_row_per_key("FROM calibrations WHERE NOT isnan(slope + intercept)", "site_name", "slope, intercept")})
            USING (site_name)),
    placed AS (FROM sensors WHERE {VALID_POSITION}),
    links AS (SELECT a.serial, b.serial AS neighbour FROM placed a, placed b WHERE {distance_km("a", "b")} <= 0.5),
    paths(serial, anchor_serial, hops) AS (
        SELECT anchor_serial, anchor_serial, 0 FROM anchors
        UNION
        SELECT neighbour, anchor_serial, hops + 1 FROM paths JOIN links USING (serial)
        WHERE hops < (SELECT count(*) FROM placed))
    SELECT serial, anchor_serial, hops, slope, intercept
    FROM sensors LEFT JOIN ({first_row_per_key("FROM paths", "serial", "hops, anchor_serial")}) USING (serial)
    LEFT JOIN anchors USING (anchor_serial)"""

CORRECTABLE_HOURS = f"""
    SELECT serial, timestamp, mcpm2x5, rh, temperature, ref_pm25,
           CASE WHEN ref_pm25 IS NULL THEN 'unlabelled' WHEN hour(timestamp) % 4 = 0 THEN 'test'
                ELSE 'train' END AS split
    FROM ({_LABELLED_HOURS}) WHERE rh IS NOT NULL AND temperature IS NOT NULL"""

FORECASTABLE_HOURS = f"""
    SELECT serial, timestamp, CASE WHEN timestamp < '2022-12-20' THEN 'train' ELSE 'test' END AS split,
           lag(mcpm2x5) OVER series AS previous, mcpm2x5 AS actual
    FROM ({LEVEL1_HOURLY}) WHERE mcpm2x5 IS NOT NULL
    WINDOW series AS (PARTITION BY serial ORDER BY timestamp)
    QUALIFY lag(timestamp, 3) OVER series = timestamp - INTERVAL 3 HOUR"""

CLASSIFIABLE_DAYS = f"""
    SELECT serial, timestamp::DATE AS reading_date, is_indoor,
           CASE WHEN is_indoor IS NULL THEN 'unlabelled' WHEN day(timestamp::DATE) % 3 = 0 THEN 'test'
                ELSE 'train' END AS split
    FROM ({LEVEL1_HOURLY}) WHERE temperature IS NOT NULL AND rh IS NOT NULL
    GROUP BY serial, timestamp::DATE, is_indoor HAVING count(*) >= 18"""

DIURNAL_SHAPES = f"""
    WITH levels AS (
        SELECT serial, hour(timestamp) AS hour_of_day, ln(median(mcpm2x5)) AS level
        FROM ({LEVEL1_HOURLY}) WHERE mcpm2x5 > 0 GROUP BY ALL)
    SELECT serial, list(centred ORDER BY hour_of_day) AS shape
    FROM (SELECT *, level - avg(level) OVER (PARTITION BY serial) AS centred FROM levels)
    GROUP BY ALL HAVING count(*) = 24"""
