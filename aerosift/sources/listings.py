"""Device listings: one JSON array per account, in a file named after the account."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.parsing import digits_to_serial, to_number
from aerosift.sources.files import read_files
from aerosift.sources.json_arrays import (
    explode_json_arrays,
    json_flag,
    mark_string_values,
)

LISTING_SUFFIX = "_device_list.json"

ENTRY_SCHEMA = (
    "account_id string, device_id string, model string, serial string, "
    "metadata struct<friendlyName: string, is_indoor: variant, latitude: string, longitude: string>"
)
_STRING_FIELDS = ("account_id", "device_id", "model", "metadata.friendlyName")


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``dev_email`` and ``body`` of every ``<dev_email>_device_list.json`` in ``folder``."""
    dev_email = F.left("source_file", F.length("source_file") - len(LISTING_SUFFIX))
    return read_files(spark, folder, f"*{LISTING_SUFFIX}").select(
        dev_email.alias("dev_email"), "body"
    )


def _parse_entry(entry: Column) -> Column:
    """Parse an entry into a struct. The IDs, model and name are null unless they are JSON strings."""

    def nullify_non_strings(fields: Column, marked_fields: Column) -> Column:
        validated = fields
        for path in _STRING_FIELDS:
            value, marked_value = (
                reduce(getitem, path.split("."), struct)
                for struct in (fields, marked_fields)
            )
            validated = validated.withField(
                path, F.when(marked_value.startswith(" "), value)
            )
        return validated

    parsed_versions = (
        F.array(F.from_json(text, ENTRY_SCHEMA))
        for text in (entry, mark_string_values(entry))
    )
    return F.zip_with(*parsed_versions, nullify_non_strings)[0]


def parse_listings(listings: DataFrame) -> DataFrame:
    """Parse listings into one row per element. Split the result with :func:`select_entries` and :func:`select_rejects`."""
    elements = explode_json_arrays(listings.select("dev_email", "body"), _parse_entry)
    entry_problem = F.when(F.isnull("record"), "not_object").when(
        F.isnull("record.device_id"), "no_device_id"
    )
    reason = F.coalesce("body_problem", entry_problem)
    return elements.select(
        "dev_email",
        F.col("row_idx").cast("int").alias("position"),
        F.col("record.account_id").alias("cloud_account_id"),
        F.col("record.device_id").alias("cloud_device_id"),
        "record.model",
        digits_to_serial(F.col("record.serial")).alias("serial_number"),
        F.col("record.metadata.friendlyName").alias("friendly_name"),
        json_flag(F.col("record.metadata.is_indoor")).alias("is_indoor"),
        to_number(F.col("record.metadata.latitude")).alias("latitude"),
        to_number(F.col("record.metadata.longitude")).alias("longitude"),
        F.isnotnull("record").alias("is_entry"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("content")).alias("content"),
    )


def select_entries(parsed: DataFrame) -> DataFrame:
    """Return the typed device entries, including duplicates and entries without a device ID."""
    return parsed.filter("is_entry").drop("is_entry", "reason", "content")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the listings and entries that cannot register a device, with their ``reason`` and ``content``."""
    return parsed.filter("reason IS NOT NULL").select(
        "dev_email", "position", "reason", "content"
    )
