"""DuckDB SQL for the expected output of the current-generation telemetry queries."""

from aerosift.queries.common_sql import (
    DEDUPLICATED_READINGS,
    IN_PERIOD,
    LEGACY_READINGS,
    LEVEL0_HOURLY,
    LEVEL1_READINGS,
    PERIOD_END,
    PERIOD_START,
    READINGS,
    with_hour,
    parse_csv_rows,
    format_each,
    first_row_per_key,
    parse_boolean,
    parse_iso_timestamp,
    comma_join,
    parse_double,
    to_utc,
    parse_integer,
)
from aerosift.queries.devices_sql import UPDATED_REGISTRY
from aerosift.schema import (
    ALL_FIELDS,
    CORE_MEASURES,
    AQI_COLUMNS,
    MEASURES,
    POSITION_COLUMNS,
    TELEMETRY_COLUMNS,
)

_BATCH_NAME = "cloud_device_id || '_20221202T150000Z_20221222T150000Z' AS batch_name"

_TYPED_COLUMNS = f"""
    {parse_integer("serial")} AS serial, {parse_iso_timestamp("timestamp")} AS timestamp,
    {format_each(parse_boolean("@") + " AS @", ["is_indoor", "is_public"])}, {format_each(parse_double("@") + " AS @", POSITION_COLUMNS + MEASURES)}"""

_BODIES = f"""
    SELECT source_file, cloud_device_id AS requested_device, {to_utc("fetched_at")} AS fetched_at, text,
           CASE WHEN json_valid(text) THEN json_type(text) END AS kind
    FROM (SELECT *, decode(body, 'ignore') AS text FROM telemetry_payloads)"""

# Extract boolean flags as raw JSON so the string "true" keeps its quotes and does not match the boolean true.
_FIELDS = ", ".join(
    (
        f"(element -> '{name}')::VARCHAR AS {name}"
        if name.startswith("is_")
        else f"element ->> '{name}' AS {name}"
    )
    for name in TELEMETRY_COLUMNS
)

_ELEMENTS = f"""
    WITH arrays AS (
        SELECT *, json_extract(CASE WHEN kind = 'ARRAY' THEN text END, '$[*]') AS elements FROM ({_BODIES})),
    items AS (
        SELECT source_file, requested_device, fetched_at, generate_subscripts(elements, 1) - 1 AS row_idx,
               unnest(elements) AS element
        FROM arrays),
    fields AS (SELECT *, {_FIELDS} FROM items)
    SELECT * REPLACE ({_TYPED_COLUMNS})
    FROM (SELECT *, serial IS NOT NULL OR timestamp IS NOT NULL AS is_reading FROM fields)"""

PAYLOAD_READINGS = f"SELECT * FROM ({_ELEMENTS}) WHERE is_reading"

MERGED_PAYLOADS = f"SELECT source_file, row_idx, {comma_join(TELEMETRY_COLUMNS)} FROM ({PAYLOAD_READINGS})"

REJECTED_PAYLOADS = f"""
    SELECT source_file, -1::BIGINT AS row_idx, requested_device AS cloud_device_id,
           CASE WHEN regexp_full_match(coalesce(text, ''), '[ \\t\\r\\n]*') THEN 'no_body'
                WHEN kind IS NULL THEN 'invalid_json' ELSE 'not_array' END AS reason
    FROM ({_BODIES}) WHERE kind IS DISTINCT FROM 'ARRAY'
    UNION ALL
    SELECT source_file, row_idx, requested_device,
           CASE WHEN NOT is_reading THEN 'not_reading' WHEN serial IS NULL THEN 'bad_serial' ELSE 'bad_timestamp' END
    FROM ({_ELEMENTS}) WHERE serial IS NULL OR timestamp IS NULL"""

_FLAT_FIELDS = f"""
    WITH RECURSIVE
    readings AS (SELECT * EXCLUDE ({comma_join(TELEMETRY_COLUMNS[2:])}) FROM ({PAYLOAD_READINGS})),
    tree AS (
        SELECT source_file, row_idx, NULL::VARCHAR AS field, element AS node FROM readings
        UNION ALL
        SELECT source_file, row_idx, concat_ws('.', field, unnest(json_keys(node))), unnest(node -> '$.*')
        FROM tree WHERE json_type(node) = 'OBJECT')
    SELECT *, json_type(node) AS type, field IN {TELEMETRY_COLUMNS} AS known
    FROM tree JOIN readings USING (source_file, row_idx) WHERE json_type(node) != 'OBJECT'"""

FIELD_INVENTORY = f"""
    SELECT field, known, count(*) AS n_readings, count(*) FILTER (type = 'NULL') AS n_null,
           count(*) FILTER (type = 'BOOLEAN') AS n_boolean,
           count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
           count(*) FILTER (type = 'VARCHAR') AS n_text, count(*) FILTER (type = 'ARRAY') AS n_array,
           count(DISTINCT source_file) AS n_files, count(DISTINCT requested_device) AS n_devices,
           min(fetched_at) AS first_fetched_at
    FROM ({_FLAT_FIELDS}) GROUP BY field, known"""

EXTRA_FIELD_VALUES = f"""
    SELECT source_file, row_idx, serial, timestamp, field, node ->> '$' AS value
    FROM ({_FLAT_FIELDS}) WHERE NOT known AND type != 'NULL'"""

MERGED_CSV_FILES = f"SELECT * REPLACE ({_TYPED_COLUMNS}) FROM ({parse_csv_rows('telemetry', TELEMETRY_COLUMNS)})"

PLANNED_REQUESTS = f"""
    SELECT cloud_device_id, dev_email, {PERIOD_START} AS start_date, {PERIOD_END} AS end_date,
           '{",".join(ALL_FIELDS)}' AS fields, {_BATCH_NAME}
    FROM device_registry"""

_RESPONSES = first_row_per_key(
    f"FROM telemetry_payloads WHERE {to_utc('start_date')} = {PERIOD_START} AND {to_utc('end_date')} = {PERIOD_END}",
    "cloud_device_id",
    "fetched_at DESC, source_file DESC",
)

DOWNLOAD_OUTCOMES = f"""
    SELECT cloud_device_id, dev_email, {_BATCH_NAME},
           CASE WHEN dev_email IS NULL THEN 'no_account' WHEN body IS NULL THEN 'failed' ELSE 'stored' END AS outcome,
           CASE WHEN outcome = 'stored' THEN octet_length(body) END AS n_bytes,
           CASE WHEN outcome = 'stored' THEN sha256(body) END AS sha256
    FROM device_registry LEFT JOIN ({_RESPONSES}) USING (cloud_device_id)"""

DOWNLOADED_HOURS = f"""
    WITH stored AS (
        SELECT source_file FROM ({_RESPONSES}) JOIN ({UPDATED_REGISTRY}) USING (cloud_device_id)
        WHERE dev_email IS NOT NULL),
    readings AS (SELECT * FROM ({PAYLOAD_READINGS}) SEMI JOIN stored USING (source_file) WHERE serial IS NOT NULL)
    SELECT * FROM ({LEVEL0_HOURLY})"""

_NEXT_DAY_RESPONSES = first_row_per_key(
    f"FROM telemetry_payloads WHERE {to_utc('end_date')} = {PERIOD_END} + INTERVAL 1 DAY",
    "cloud_device_id",
    "fetched_at DESC, source_file DESC",
)

HOURS_OF_ALL_RUNS = f"""
    WITH stored AS (
        SELECT source_file FROM (({_RESPONSES}) UNION ALL ({_NEXT_DAY_RESPONSES}))
        JOIN ({UPDATED_REGISTRY}) USING (cloud_device_id) WHERE dev_email IS NOT NULL),
    readings AS (
        FROM (FROM ({PAYLOAD_READINGS}) SEMI JOIN stored USING (source_file) UNION ALL BY NAME ({MERGED_CSV_FILES}))
        WHERE serial IS NOT NULL),
    counts AS (
        SELECT serial, hour AS timestamp, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
        FROM ({with_hour("FROM readings")}) GROUP BY serial, hour)
    SELECT hours.*, n_rows, n_files FROM ({LEVEL0_HOURLY}) hours JOIN counts USING (serial, timestamp)"""

BACKFILL_REQUESTS = f"""
    WITH slots AS (
        SELECT cloud_device_id, dev_email, slot, {PERIOD_START} + to_days(slot::INT) AS opens
        FROM device_registry, range(20) days(slot)),
    missing AS (
        SELECT *, slot - row_number() OVER (PARTITION BY cloud_device_id ORDER BY slot) AS run
        FROM slots s
        WHERE NOT EXISTS (
            FROM ({READINGS}) r
            WHERE r.cloud_device_id = s.cloud_device_id AND timestamp >= opens AND timestamp < opens + INTERVAL 1 DAY))
    SELECT *, cloud_device_id || strftime(start_date, '_%Y%m%dT%H%M%SZ') || strftime(end_date, '_%Y%m%dT%H%M%SZ')
              AS batch_name
    FROM (
        SELECT cloud_device_id, min(opens) AS start_date, max(opens) + INTERVAL 1 DAY AS end_date,
               count(*)::INT AS n_days, dev_email
        FROM missing GROUP BY cloud_device_id, dev_email, run)"""

CAPPED_READINGS = f"""
    SELECT source_file, row_idx, serial, timestamp, cadence_min, {comma_join(CORE_MEASURES + AQI_COLUMNS)} FROM ({LEVEL1_READINGS})"""

DISTINCT_READINGS = f"SELECT serial, timestamp, source_file, row_idx, n_copies, {comma_join(CORE_MEASURES)} FROM ({DEDUPLICATED_READINGS})"

RECENT_READINGS = f"""
    SELECT source_file, row_idx, serial, timestamp, {comma_join(CORE_MEASURES)} FROM ({READINGS})
    WHERE timestamp >= {PERIOD_END} - INTERVAL 12 HOUR AND timestamp < {PERIOD_END}"""

SMALL_FIELD_READINGS = f"""
    SELECT {_BATCH_NAME}, cloud_account_id, cloud_device_id, timestamp, latitude, longitude, is_indoor,
           mcpm1x0, ncpm1x0, tpsize, temperature, rh
    FROM ({READINGS}) SEMI JOIN device_registry USING (cloud_device_id) WHERE {IN_PERIOD}"""

ALL_READINGS = f"""
    SELECT generation, source_file, row_idx, {comma_join(TELEMETRY_COLUMNS)}, fetched_at, site_name, device_status,
           timestamp::DATE AS reading_date
    FROM (
        SELECT 'current' AS generation, * FROM ({READINGS})
        UNION ALL BY NAME
        SELECT 'legacy' AS generation, * FROM ({LEGACY_READINGS}))"""


def _upsert_history(batch_sql: str, *extra_columns: str) -> str:
    return f"""
        SELECT serial, timestamp, source_file, row_idx,
               CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER reading THEN 'inserted' ELSE 'replaced' END
                   AS change,
               {comma_join(CORE_MEASURES + extra_columns)}
        FROM (SELECT false AS is_new, * FROM ({READINGS}) UNION ALL BY NAME SELECT true AS is_new, * FROM ({batch_sql}))
        WHERE serial IS NOT NULL AND timestamp IS NOT NULL
        WINDOW reading AS (PARTITION BY serial, timestamp)
        QUALIFY row_number() OVER (reading ORDER BY is_new DESC, fetched_at DESC, source_file DESC, row_idx DESC) = 1"""


MERGED_HISTORY = _upsert_history(PAYLOAD_READINGS)

_BACKFILL_RESPONSES = first_row_per_key(
    f"""SELECT r.batch_name, r.start_date, r.end_date, p.source_file, p.fetched_at AS arrived
        FROM ({BACKFILL_REQUESTS}) r JOIN telemetry_payloads p USING (cloud_device_id)
        WHERE dev_email IS NOT NULL AND {to_utc("p.start_date")} <= r.start_date AND {to_utc("p.end_date")} >= r.end_date""",
    "batch_name",
    "arrived DESC, source_file DESC",
)

BACKFILLED_HISTORY = _upsert_history(
    f"""FROM ({PAYLOAD_READINGS}) JOIN ({_BACKFILL_RESPONSES}) USING (source_file)
        WHERE timestamp >= start_date AND timestamp < end_date""",
    "batch_name",
)

REFRESHED_HOURS = f"""
    SELECT hours.*, last_load
    FROM ({LEVEL0_HOURLY}) hours
    JOIN (
        SELECT serial, hour AS timestamp,
               max(CASE WHEN fetched_at < '2022-12-15' THEN 1 WHEN fetched_at < '2022-12-22' THEN 2
                    ELSE 3 END) AS last_load
        FROM ({with_hour(READINGS)}) GROUP BY serial, hour) USING (serial, timestamp)"""
