"""DuckDB SQL for the device listing, registry, geocoding and naming queries."""

from aerosift.queries.common_sql import (
    ENTRIES,
    VALID_POSITION,
    parse_csv_rows,
    parse_digits,
    distance_km,
    format_each,
    first_row_per_key,
    parse_boolean,
    comma_join,
    parse_double,
    to_utc,
    parse_integer,
    with_place,
)
from aerosift.schema import POSITION_COLUMNS, REGISTRY_TYPES

_SHORT_NAME = """
    lower(country_code) || '_' || replace(regexp_replace(
        lower(friendly_name).replace('of', '_').replace('university', 'u').replace('univ', 'u')
            .replace('airport:', 'apt').replace('campus', '').replace('school', ''),
        '[ ,./()-]', '_', 'g'), '__', '_')
    || CASE is_indoor WHEN true THEN '_True' WHEN false THEN '_False' END AS short_name"""


def _extend_registry(entries_sql: str, order_by: str, extra_columns: str) -> str:
    unregistered_sql = f"FROM ({entries_sql}) ANTI JOIN device_registry USING (cloud_device_id) WHERE cloud_device_id IS NOT NULL"
    return f"""
        SELECT {comma_join(REGISTRY_TYPES)} FROM (
            SELECT * FROM device_registry
            UNION ALL BY NAME
            SELECT cloud_account_id, cloud_device_id, serial_number, country, friendly_name, {extra_columns}
            FROM ({with_place(first_row_per_key(unregistered_sql, "cloud_device_id", order_by))}))"""


LISTING_ENTRIES = f"""
    WITH arrays AS (
        SELECT dev_email, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
        FROM listing_files),
    items AS (
        SELECT dev_email, (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS e FROM arrays)
    SELECT dev_email, position, e ->> 'account_id' AS cloud_account_id, e ->> 'device_id' AS cloud_device_id,
           e ->> 'model' AS model, {parse_digits("(e ->> 'serial')")} AS serial_number,
           e ->> '$.metadata.friendlyName' AS friendly_name,
           {parse_boolean("(e -> '$.metadata.is_indoor')::VARCHAR")} AS is_indoor,
           {format_each(parse_double("(e ->> '$.metadata.@')") + " AS @", POSITION_COLUMNS)}
    FROM items WHERE json_type(e) = 'OBJECT'"""

FLAT_LISTINGS = f"""
    SELECT entry_id, dev_email, {to_utc("listed_at")} AS listed_at, account_id, device_id, model, serial,
           {format_each("metadata.@ AS metadata_@", ["friendlyName", "is_public", "is_indoor", "longitude", "latitude"])},
           status, {to_utc("created_at")} AS created_at, created_by, {to_utc("updated_at")} AS updated_at, updated_by
    FROM device_listings"""

_DESCRIPTIVE_COLUMNS = f"city, dev_email, is_indoor, {_SHORT_NAME}"
UPDATED_REGISTRY = _extend_registry(
    LISTING_ENTRIES, "dev_email, position", _DESCRIPTIVE_COLUMNS
)
REGISTRY_OF_ALL_LISTINGS = _extend_registry(ENTRIES, "entry_id", _DESCRIPTIVE_COLUMNS)
BASIC_REGISTRY = _extend_registry(ENTRIES, "entry_id", "'' AS short_name")

CONSOLIDATED_REGISTRY = f"""
    SELECT * EXCLUDE (source_file, row_idx)
             REPLACE ({parse_integer("serial_number")} AS serial_number, {parse_boolean("is_indoor")} AS is_indoor),
           source_file, count(*) OVER device AS n_copies
    FROM ({parse_csv_rows("registry", REGISTRY_TYPES)}) WHERE cloud_device_id IS NOT NULL
    WINDOW device AS (PARTITION BY cloud_device_id)
    QUALIFY row_number() OVER (device ORDER BY source_file, row_idx) = 1"""

SENSOR_COUNTRIES = f"""
    SELECT serial, coalesce(known, country) AS country,
           CASE WHEN known IS NOT NULL THEN 'lookup' WHEN placed.country IS NOT NULL THEN 'geocoded'
                ELSE 'unresolved' END AS origin
    FROM (SELECT DISTINCT serial FROM legacy_readings)
    LEFT JOIN (SELECT serial, min(country) AS known FROM serial_countries GROUP BY ALL) USING (serial)
    LEFT JOIN ({with_place(first_row_per_key(f"FROM legacy_readings WHERE {VALID_POSITION}", "serial"))}) placed
        USING (serial)"""

GEOCODED_POSITIONS = with_place(
    f"SELECT latitude, longitude, count(*) AS n_readings FROM readings WHERE {VALID_POSITION} GROUP BY ALL"
)

POSITIONS_GEOCODED_ON_SPHERE = f"""
    SELECT s.*, place_id, city, country, country_code, {distance_km("s", "p")} AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM ({ENTRIES}) WHERE {VALID_POSITION}) s, places p
    QUALIFY row_number() OVER (PARTITION BY s.latitude, s.longitude ORDER BY distance_km, place_id) = 1"""

_NAMED_ENTRIES = f"SELECT *, {_SHORT_NAME} FROM ({with_place(ENTRIES)})"

SHORT_NAMES = f"SELECT entry_id, country_code, short_name FROM ({_NAMED_ENTRIES})"

STATION_IDS = f"""
    SELECT entry_id, country_code,
           CASE WHEN starts_with(tidy, lower(country_code)) THEN tidy ELSE lower(country_code) || '_' || tidy END
               AS station_id
    FROM (
        SELECT *, regexp_replace(trim(
            lower(friendly_name).regexp_replace('[ .,''()/-]+', '_', 'g').replace('_of_', '_')
                .replace('university', 'u').replace('univ', 'u').replace('airport', 'apt')
                .replace('campus', '').replace('school', ''),
            '_'), '_+', '_', 'g') AS tidy
        FROM ({with_place(ENTRIES)}))"""

SHORT_NAME_COLLISIONS = f"""
    WITH named AS (FROM ({_NAMED_ENTRIES}) WHERE cloud_device_id IS NOT NULL AND short_name IS NOT NULL)
    SELECT cloud_device_id AS device_id, short_name, count(*) OVER (PARTITION BY short_name) AS n_devices,
           (row_number() OVER (PARTITION BY short_name ORDER BY cloud_device_id))::INT AS name_rank
    FROM ({first_row_per_key("FROM named", "cloud_device_id", "entry_id DESC")}) QUALIFY n_devices > 1"""

ENTRIES_WITH_METADATA = first_row_per_key(
    f"FROM ({ENTRIES}) WHERE cloud_device_id IS NOT NULL AND has_metadata",
    "cloud_device_id, listed_at",
    "entry_id DESC",
)

METADATA_VERSIONS = f"""
    WITH changes AS (
        SELECT *,
               to_json([friendly_name, is_indoor::VARCHAR, latitude::VARCHAR, longitude::VARCHAR])::VARCHAR AS described
        FROM ({ENTRIES_WITH_METADATA})
        QUALIFY described IS DISTINCT FROM lag(described) OVER (PARTITION BY cloud_device_id ORDER BY listed_at))
    SELECT cloud_device_id AS device_id, (row_number() OVER device)::INT AS version, friendly_name, is_indoor,
           latitude, longitude, listed_at AS valid_from, lead(listed_at) OVER device AS valid_to
    FROM changes WINDOW device AS (PARTITION BY cloud_device_id ORDER BY listed_at)"""

REGISTRY_DRIFT = f"""
    SELECT cloud_device_id,
           CASE WHEN l.cloud_device_id IS NULL THEN 'registry_only' WHEN r.cloud_device_id IS NULL THEN 'listing_only'
                ELSE 'both' END AS presence,
           r.friendly_name AS registry_name, l.friendly_name AS listed_name,
           CASE WHEN presence = 'both' THEN r.friendly_name IS DISTINCT FROM l.friendly_name END AS name_changed,
           CASE WHEN presence = 'both' THEN r.is_indoor IS DISTINCT FROM l.is_indoor END AS indoor_changed,
           CASE WHEN presence = 'both' THEN r.cloud_account_id IS DISTINCT FROM l.cloud_account_id END
               AS account_changed
    FROM device_registry r
    FULL JOIN ({first_row_per_key(f"FROM ({ENTRIES}) WHERE cloud_device_id IS NOT NULL", "cloud_device_id", "entry_id DESC")}) l
        USING (cloud_device_id)"""

DEVICE_LINEAGES = f"""
    WITH RECURSIVE pairs AS (
        SELECT cloud_device_id AS device_id, serial_number FROM ({ENTRIES}) WHERE cloud_device_id IS NOT NULL
        UNION SELECT cloud_device_id, serial_number FROM device_registry),
    reached(device_id, other) AS (
        SELECT device_id, device_id FROM pairs
        UNION
        SELECT reached.device_id, b.device_id
        FROM reached JOIN pairs a ON a.device_id = other JOIN pairs b ON a.serial_number = b.serial_number)
    SELECT reached.device_id, min(other) AS lineage_id, count(DISTINCT other) AS n_device_ids,
           count(DISTINCT serial_number) AS n_serials
    FROM reached JOIN pairs ON pairs.device_id = other GROUP BY ALL"""
