"""DuckDB SQL for the legacy pipeline queries."""

from aerosift.queries.common_sql import (
    LEGACY_LEVEL1_HOURLY,
    LEGACY_READINGS,
    LINES,
    compute_cadence,
    apply_mass_caps,
    format_each,
    parse_boolean,
    legacy_hourly,
    comma_join,
    apply_fault_masks,
    parse_double,
    filter_by_file_rule,
    null_if_nan,
    rounded_means,
    parse_integer,
    with_file_cadence,
)
from aerosift.queries.devices_sql import SENSOR_COUNTRIES
from aerosift.schema import (
    CORE_MEASURES,
    LEGACY_HEADERS,
    LEGACY_HOURLY_DECIMALS,
    LEGACY_TABLE_COLUMNS,
    POSITION_COLUMNS,
)

_HEADER_NAMES = {column: LEGACY_HEADERS[column][0] for column in LEGACY_TABLE_COLUMNS}
_METADATA_LINES = {
    "device_id": 1,
    "serial": 3,
    "site_name": 4,
    "is_indoor": 5,
    "latitude": 6,
    "longitude": 7,
}
_METADATA = [
    f"nullif(regexp_extract(lines[{line_no}], ',(.*)', 1), '') AS {column}"
    for column, line_no in _METADATA_LINES.items()
]
_PARSED_TIMESTAMP = "try_strptime(timestamp, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])"
_READING_COLUMNS = f"site_name, timestamp, longitude, latitude, is_indoor, {comma_join(CORE_MEASURES)}, device_status, cadence_min"

_FILES = f"""
    SELECT source_file, regexp_matches(source_file, '(^|/)8143[^/]*[.]csv$') AS is_selected,
           {comma_join(_METADATA)},
           coalesce(string_split(lines[9], ','), []) AS header, string_split(lines[10], ',') AS units,
           list_filter(lines[11:], lambda line: line != '') AS rest
    FROM (SELECT source_file, {LINES} AS lines FROM legacy_files)"""

_RAW = f"""
    WITH records AS (
        SELECT * EXCLUDE (rest), generate_subscripts(rest, 1) - 1 AS row_idx, string_split(unnest(rest), ',') AS cells
        FROM ({_FILES}) WHERE is_selected),
    bound AS (
        SELECT *, {comma_join(f"nullif(cells[list_position(header, '{header_name}')], '') AS {column}" for column, header_name in _HEADER_NAMES.items())}
        FROM records)
    SELECT *, cadence_s / 60 AS cadence_min
    FROM bound
    LEFT JOIN ({compute_cadence(f"SELECT source_file, {_PARSED_TIMESTAMP} AS timestamp FROM bound", "source_file")}) USING (source_file)"""

_TYPED = f"""
    SELECT * REPLACE (
        coalesce({parse_integer("serial")}, 0) AS serial, {_PARSED_TIMESTAMP} AS timestamp, {parse_boolean("is_indoor")} AS is_indoor,
        {parse_integer("device_status", "INT")} AS device_status, {format_each(parse_double("@") + " AS @", POSITION_COLUMNS + CORE_MEASURES)})
    FROM ({_RAW})"""

RAW_READINGS = f"SELECT source_file, row_idx, serial, {_READING_COLUMNS} FROM ({_RAW})"

TYPED_READINGS = f"SELECT source_file, row_idx, serial, NULL::VARCHAR AS country, {_READING_COLUMNS} FROM ({_TYPED})"

LEVEL1_HOURLY_FROM_FILES = legacy_hourly(_TYPED, 1)

HOURLY_FROM_FILES = f"""
    SELECT 0 AS level, * FROM ({legacy_hourly(_TYPED, 0)}) UNION ALL SELECT 1, * FROM ({LEVEL1_HOURLY_FROM_FILES})"""

FILE_AUDIT = f"""
    SELECT source_file, device_id, serial, site_name, len(rest) AS n_rows,
           len(list_filter(rest, lambda line: len(string_split(line, ',')) != len(header))) AS n_ragged,
           len(list_filter({list(_HEADER_NAMES.values())}, lambda name: NOT list_contains(header, name)))::INT
               AS n_missing_columns,
           CASE WHEN NOT is_selected THEN 'not_selected' WHEN NOT list_contains(header, 'Timestamp') THEN 'no_table'
                WHEN len(rest) = 0 THEN 'no_readings' WHEN serial IS NULL THEN 'no_serial' ELSE 'ok' END AS verdict
    FROM ({_FILES})"""

COLUMN_INVENTORY = f"""
    WITH headers AS (
        SELECT source_file, len(rest) AS n_rows, unnest(header) AS name, unnest(units) AS unit
        FROM ({_FILES}) WHERE list_contains(header, 'Timestamp')),
    cleaned AS (
        SELECT DISTINCT * REPLACE (CASE WHEN unit NOT LIKE 'Unnamed%' THEN unit ELSE '' END AS unit)
        FROM headers WHERE name != '')
    SELECT name, unit, count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows,
           CASE WHEN unit = '' THEN name ELSE name || ' (' || unit || ')' END AS label,
           list_contains({list(_HEADER_NAMES.values())}, name) AS is_merged
    FROM cleaned GROUP BY name, unit"""

LEGACY_LEVEL1_READINGS = f"""
    SELECT source_file, row_idx, serial, {_READING_COLUMNS} FROM ({apply_mass_caps(apply_fault_masks(with_file_cadence(LEGACY_READINGS)))})"""

CALIBRATED_HOURS = f"""
    SELECT hours.*, mcpm2x5 * slope + intercept AS pm25_calibrated, slope, intercept
    FROM ({LEGACY_LEVEL1_HOURLY}) hours
    JOIN (SELECT site_name, {format_each(null_if_nan("@") + " AS @", ["slope", "intercept"])} FROM calibrations)
        USING (site_name)"""

SENSOR_TOTALS_BY_TABLE = f"""
    WITH legacy_readings AS ({_TYPED}),
    assured_hours AS ({legacy_hourly("FROM legacy_readings", 1)}),
    all_rows AS (
        SELECT unnest(['raw', 'level0']) AS table_name, serial, mcpm2x5 FROM legacy_readings
        UNION ALL SELECT 'level1', serial, mcpm2x5 FROM ({apply_mass_caps(apply_fault_masks("FROM legacy_readings"))})
        UNION ALL SELECT 'level0_hourly', serial, mcpm2x5 FROM ({legacy_hourly("FROM legacy_readings", 0)})
        UNION ALL SELECT 'level1_hourly', serial, mcpm2x5 FROM assured_hours
        UNION ALL SELECT 'level2_hourly', serial, mcpm2x5 * {null_if_nan("slope")} + {null_if_nan("intercept")}
        FROM assured_hours JOIN calibrations USING (site_name))
    SELECT table_name, serial, country, origin, count(*) AS n_rows, avg(mcpm2x5) AS mean_pm25
    FROM all_rows JOIN ({SENSOR_COUNTRIES}) USING (serial) GROUP BY ALL"""

SHIFTED_HOURS = legacy_hourly(
    with_file_cadence(
        f"SELECT * REPLACE (timestamp + INTERVAL 345 MINUTE AS timestamp) FROM ({LEGACY_READINGS})"
    ),
    0,
)

HOURS_BY_LOCATION = f"""
    SELECT serial, hour AS timestamp, site_name, longitude, latitude, is_indoor, count(*) AS n_rows,
           {rounded_means(LEGACY_HOURLY_DECIMALS)}
    FROM ({filter_by_file_rule(with_file_cadence(LEGACY_READINGS))}) GROUP BY ALL"""

READINGS_IN_TIME_ORDER = f"""
    SELECT row_number() OVER (ORDER BY timestamp NULLS LAST, source_file, row_idx) AS position,
           source_file, row_idx, serial, site_name, strftime(timestamp, '%m/%d/%Y %H:%M') AS time_text,
           strftime(timestamp, '%Y') AS year_text, strftime(timestamp, '%m') AS month_text,
           strftime(timestamp, '%d') AS day_text, strftime(timestamp, '%H') AS hour_text, mcpm2x5
    FROM ({LEGACY_READINGS})"""
