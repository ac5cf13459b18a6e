"""Expressions that build and parse names for devices, stations and download batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosift.functions.clock import format_compact_timestamp, utc_date
from aerosift.functions.text import flag_text

# Literal replacements used to build a short name, applied in order.
SHORT_NAME_REPLACEMENTS = (
    ("of", "_"),
    ("university", "u"),
    ("univ", "u"),
    ("airport:", "apt"),
    ("campus", ""),
    ("school", ""),
    (" ", "_"),
    (",", "_"),
    (".", "_"),
    ("-", "_"),
    ("/", "_"),
    ("(", "_"),
    (")", "_"),
    ("__", "_"),
)

# Regex replacements used to build a station id, applied in order.
STATION_ID_REPLACEMENTS = (
    (r"[.,'() /-]+", "_"),
    ("_of_", "_"),
    ("university", "u"),
    ("univ", "u"),
    ("airport", "apt"),
    ("campus", ""),
    ("school", ""),
    (r"^_+|_+\z", ""),
    ("_+", "_"),
)


def short_name(
    friendly_name: Column, country_code: Column, is_indoor: Column
) -> Column:
    """Build the registry's short device name, or null if any input is null.

    Replacements also apply inside words, so an outdoor ``Loft (East)`` in XA becomes ``xa_l_t_east__False``.
    Existing registries depend on these exact names; see :func:`station_id` for a cleaner identifier.
    """
    slug = F.lower(friendly_name)
    for old, new in SHORT_NAME_REPLACEMENTS:
        slug = F.replace(slug, F.lit(old), F.lit(new))
    return F.concat(
        F.lower(country_code), F.lit("_"), slug, F.lit("_"), flag_text(is_indoor)
    )


def station_id(friendly_name: Column, country_code: Column) -> Column:
    """A tidy id that starts with the country code: ``University of Dhaka`` in BD is ``bd_u_dhaka``."""
    slug = F.lower(friendly_name)
    prefix = F.lower(country_code)
    for pattern, replacement in STATION_ID_REPLACEMENTS:
        slug = F.regexp_replace(slug, pattern, replacement)
    return F.when(slug.startswith(prefix), slug).otherwise(
        F.concat(prefix, F.lit("_"), slug)
    )


def batch_name(
    device_id: Column | str, start: Column | str, end: Column | str
) -> Column:
    """Build the name of a device's download batch, e.g. ``dev1_20221202T150000Z_20221222T150000Z``.

    Uses the device id because short names are not unique.
    """
    return F.concat(
        device_id,
        F.lit("_"),
        format_compact_timestamp(start),
        F.lit("_"),
        format_compact_timestamp(end),
    )


def extract_batch_device_id(name: Column) -> Column:
    """Extract the device id from a :func:`batch_name`, or return null if the format does not match."""
    return F.nullif(
        F.regexp_extract(name, r"(?s)^(.*)(?:_\d{8}T\d{6}Z){2}\z", 1), F.lit("")
    )


def legacy_file_name(
    serial: Column | str, start: Column | str, end: Column | str
) -> Column:
    """Build the file name for a sensor's legacy download, e.g. ``81430000001_2022-05-01_2022-09-02.csv``."""
    start_date = utc_date(start).cast("string")
    end_date = utc_date(end).cast("string")
    return F.concat(serial, F.lit("_"), start_date, F.lit("_"), end_date, F.lit(".csv"))


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return a path's file name without its extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")
