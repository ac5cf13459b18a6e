"""Shared SQL fragments for the DuckDB reference queries that the Spark queries are tested against.

The SQL favours clear correctness over performance: it uses whole-series windows and cross joins, which the
Spark queries avoid. It expects a view for each stored table. Timestamps are returned as naive UTC.
"""

from collections.abc import Iterable, Mapping

from aerosift.schema import (
    ATTRIBUTE_COLUMNS,
    CLIMATE_COLUMNS,
    CORE_MEASURES,
    HOURLY_DECIMALS,
    LEGACY_ATTRIBUTE_COLUMNS,
    LEGACY_HOURLY_DECIMALS,
    MASS_COLUMNS,
    MEASURES,
    PARTICLE_COLUMNS,
    POSITION_COLUMNS,
)


def format_each(template: str, names: Iterable[str]) -> str:
    """Render ``template`` for each name, substituting it for every ``@``, and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def comma_join(names: Iterable[str]) -> str:
    return ", ".join(names)


def to_utc(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def null_if_nan(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d+)(\.0*)? *$', 1) AS {data_type})"


def parse_digits(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^[0-9]{{1,18}}$') AS BIGINT)"


def parse_boolean(expr: str) -> str:
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_iso_timestamp(expr: str) -> str:
    return f"try_strptime({expr}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])"


def distance_km(left: str, right: str) -> str:
    """Compute the great-circle (haversine) distance in km between the positions of two table aliases."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2)))))"""


def first_row_per_key(
    query: str, keys: str, order_by: str = "source_file, row_idx"
) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def compute_gaps(query: str, keys: str) -> str:
    """Select the distinct timestamps per key, with the ``gap`` in seconds since the previous timestamp."""
    return f"""
        SELECT *, epoch(timestamp - lag(timestamp) OVER (PARTITION BY {keys} ORDER BY timestamp)) AS gap
        FROM (SELECT DISTINCT {keys}, timestamp FROM ({query}) WHERE timestamp IS NOT NULL)"""


def compute_cadence(query: str, keys: str) -> str:
    """Select the most frequent gap per key as ``cadence_s``, and its count as ``n_modal``."""
    gap_counts = f"""
        SELECT {keys}, gap AS cadence_s, count(*) AS n_modal FROM ({compute_gaps(query, keys)}) WHERE gap > 0 GROUP BY ALL"""
    return first_row_per_key(gap_counts, keys, "n_modal DESC, cadence_s")


def with_file_cadence(query: str) -> str:
    return f"""
        WITH unmeasured AS ({query})
        SELECT unmeasured.*, cadence_s, cadence_s / 60 AS cadence_min
        FROM unmeasured LEFT JOIN ({compute_cadence("FROM unmeasured", "serial, source_file")}) USING (serial, source_file)"""


def apply_mass_caps(query: str) -> str:
    cap = "CASE WHEN cadence_min >= 10 THEN 1000 WHEN cadence_min >= 5 THEN 2000 WHEN cadence_min >= 1 THEN 5000 END"
    return f"SELECT * REPLACE ({format_each(f'CASE WHEN @ > {cap} THEN {cap} ELSE @ END AS @', MASS_COLUMNS)}) FROM ({query})"


def apply_fault_masks(query: str) -> str:
    return f"""
        SELECT * REPLACE (
            {format_each("CASE WHEN coalesce(device_status, 0) & 8 = 0 THEN @ END AS @", CLIMATE_COLUMNS)},
            {format_each("CASE WHEN coalesce(device_status, 0) & 16 = 0 THEN @ END AS @", PARTICLE_COLUMNS)})
        FROM ({query})"""


def rounded_means(decimals: Mapping[str, int]) -> str:
    return ", ".join(
        f"round_even(avg({name}) * {10**n}, 0) / {10**n} AS {name}"
        for name, n in decimals.items()
    )


def with_hour(query: str) -> str:
    return f"SELECT *, date_trunc('hour', timestamp) AS hour FROM ({query}) WHERE timestamp IS NOT NULL"


def filter_by_file_rule(query: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY serial, hour) AS entry_count FROM ({with_hour(query)})
        QUALIFY entry_count * cadence_s >= 2700"""


def legacy_hourly(query: str, level: int) -> str:
    """Build the legacy hourly table for ``level`` from Level 0 rows that include the cadence columns."""
    source = (
        f"FROM ({apply_mass_caps(apply_fault_masks('FROM typed'))}) WHERE mcpm1x0 IS NOT NULL"
        if level
        else "FROM typed"
    )
    return f"""
        WITH typed AS ({query}),
        means AS (
            SELECT serial, {rounded_means({**LEGACY_HOURLY_DECIMALS, "cadence_min": 1})}, entry_count, hour AS timestamp
            FROM ({filter_by_file_rule(source)}) GROUP BY serial, hour, entry_count)
        SELECT means.*, NULL::DOUBLE AS pm25_factor, NULL::DOUBLE AS pm10_factor, NULL::VARCHAR AS country,
               {format_each("sensors.@", LEGACY_ATTRIBUTE_COLUMNS)}
        FROM means JOIN ({first_row_per_key("FROM typed", "serial")}) sensors USING (serial)"""


def with_place(query: str) -> str:
    """Left join each row of ``query`` to its nearest place by Euclidean distance in degrees."""
    return f"""
        WITH unplaced AS ({query}),
        spots AS (SELECT DISTINCT latitude, longitude FROM unplaced WHERE {VALID_POSITION}),
        candidates AS NOT MATERIALIZED (
            SELECT s.*, place_id, (s.latitude - p.latitude) * (s.latitude - p.latitude)
                                  + (s.longitude - p.longitude) * (s.longitude - p.longitude) AS apart
            FROM spots s, places p),
        closest AS (
            SELECT latitude, longitude, min(place_id) AS place_id
            FROM candidates
            JOIN (SELECT latitude, longitude, min(apart) AS apart FROM candidates GROUP BY ALL)
                USING (latitude, longitude, apart)
            GROUP BY ALL)
        SELECT unplaced.*, place_id, city, country, country_code
        FROM unplaced LEFT JOIN closest USING (latitude, longitude)
        LEFT JOIN (SELECT * EXCLUDE (latitude, longitude) FROM places) USING (place_id)"""


def parse_csv_rows(kind: str, columns: Iterable[str]) -> str:
    """Parse the CSV files of the given ``kind`` into rows, selecting ``columns`` as strings."""
    split_template = """list_transform(
        regexp_extract_all(@ || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""
    return f"""
        WITH files AS (SELECT source_file, {LINES} AS lines FROM csv_files WHERE kind = '{kind}'),
        tables AS (
            SELECT source_file, {format_each(split_template, ["lines[1]"])} AS header, list_filter(lines[2:], lambda l: l != '') AS rest
            FROM files),
        records AS (
            SELECT source_file, header, generate_subscripts(rest, 1) - 1 AS row_idx, unnest(rest) AS line FROM tables)
        SELECT source_file, row_idx, {format_each("nullif(cells[list_position(header, '@')], '') AS @", columns)}
        FROM (SELECT *, {format_each(split_template, ["line"])} AS cells FROM records)"""


LINES = r"regexp_split_to_array(body, '\r?\n')"
VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
PERIOD_START = "TIMESTAMP '2022-12-02 15:00:00'"
PERIOD_END = "TIMESTAMP '2022-12-22 15:00:00'"
IN_PERIOD = f"timestamp >= {PERIOD_START} AND timestamp < {PERIOD_END}"

_UTC_TIMESTAMPS = format_each(f"{to_utc('@')} AS @", ["timestamp", "fetched_at"])
READINGS = f"SELECT * REPLACE ({_UTC_TIMESTAMPS}, {format_each(null_if_nan('@') + ' AS @', POSITION_COLUMNS + MEASURES)}) FROM readings"
LEGACY_READINGS = f"SELECT * REPLACE ({_UTC_TIMESTAMPS}, {format_each(null_if_nan('@') + ' AS @', POSITION_COLUMNS + CORE_MEASURES)}) FROM legacy_readings"

ENTRIES = f"""
    SELECT entry_id, dev_email, {to_utc("listed_at")} AS listed_at, account_id AS cloud_account_id,
           device_id AS cloud_device_id, {parse_digits("serial")} AS serial_number, metadata IS NOT NULL AS has_metadata,
           metadata.friendlyName AS friendly_name, metadata.is_indoor AS is_indoor,
           {format_each(null_if_nan("metadata.@") + " AS @", POSITION_COLUMNS)}
    FROM device_listings"""

DEDUPLICATED_READINGS = f"""
    SELECT *, count(*) OVER copies AS n_copies FROM ({READINGS}) WHERE timestamp IS NOT NULL
    WINDOW copies AS (PARTITION BY serial, timestamp)
    QUALIFY row_number() OVER (copies ORDER BY source_file, row_idx) = 1"""

COMPLETE_HOUR_MEANS = f"""
    WITH timed AS ({with_hour(READINGS)})
    SELECT serial, hour AS timestamp, count(*) AS n_rows, {rounded_means(HOURLY_DECIMALS)}
    FROM timed JOIN ({compute_cadence("FROM timed", "serial, hour")}) USING (serial, hour)
    GROUP BY serial, hour, cadence_s HAVING count(*) * cadence_s >= 2700"""

_SENSORS = f"SELECT serial, {comma_join(ATTRIBUTE_COLUMNS)} FROM ({first_row_per_key(READINGS, 'serial')})"

LEVEL0_HOURLY = f"""
    SELECT serial, {comma_join(HOURLY_DECIMALS)}, timestamp, {comma_join(ATTRIBUTE_COLUMNS)}
    FROM ({COMPLETE_HOUR_MEANS}) JOIN ({_SENSORS}) USING (serial)"""

LEVEL1_READINGS = apply_mass_caps(with_file_cadence(READINGS))

LEVEL1_HOURLY = f"""
    SELECT serial, {comma_join(HOURLY_DECIMALS)}, hour AS timestamp, {comma_join(ATTRIBUTE_COLUMNS)}, entry_count
    FROM (
        SELECT serial, hour, entry_count, {rounded_means(HOURLY_DECIMALS)}
        FROM ({filter_by_file_rule(f"FROM ({LEVEL1_READINGS}) WHERE mcpm1x0 IS NOT NULL")}) GROUP BY ALL)
    JOIN ({_SENSORS}) USING (serial)"""

LEGACY_LEVEL0_HOURLY = legacy_hourly(with_file_cadence(LEGACY_READINGS), 0)
LEGACY_LEVEL1_HOURLY = legacy_hourly(with_file_cadence(LEGACY_READINGS), 1)
