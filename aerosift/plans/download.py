"""Plan and run downloads. The services return data for one device per request.

Responses from the current service are written to ``responses/<batch_name>.json`` under the output directory, and
every attempt is recorded in ``download_log/``.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import DAY, Period, to_micros, micros_between, shift_time
from aerosift.functions.names import batch_name, legacy_file_name
from aerosift.functions.text import flag_text, plain_decimal
from aerosift.operators.selection import filter_by_period, keep_last
from aerosift.schema import ALL_FIELDS, LEGACY_PREAMBLE
from aerosift.sinks.files import with_file_writes
from aerosift.sinks.landing import land_responses
from aerosift.sources.files import with_file_bodies
from aerosift.sources.service import Service
from aerosift.storage.blobs import MAX_NAME_BYTES
from aerosift.storage.scratch import materialize
from aerosift.storage.versioned import VersionedTable

MAX_CONCURRENT_REQUESTS = 8

_RESPONSE_METADATA_COLUMNS = ("n_bytes", "fetched_at", "source_file")


def _with_period(df: DataFrame, period: Period) -> DataFrame:
    return df.withColumns(
        {"start_date": F.lit(period.start), "end_date": F.lit(period.end)}
    )


def _build_requests(ranges: DataFrame, fields: Sequence[str]) -> DataFrame:
    name = batch_name("cloud_device_id", "start_date", "end_date")
    return ranges.withColumns({"fields": F.lit(list(fields)), "batch_name": name})


def _fail_invalid_file_names(responses: DataFrame, name_column: str) -> DataFrame:
    """Mark responses as failed if their file name is too long to store, so they do not abort the other writes."""
    is_valid_name = F.octet_length(name_column) <= MAX_NAME_BYTES
    error = F.when(is_valid_name, F.col("error")).otherwise(
        "the name is too long to store"
    )
    return responses.withColumns(
        {"body": F.when(is_valid_name, F.col("body")), "error": error}
    )


def plan_requests(
    registry: DataFrame,
    period: Period,
    fields: Sequence[str] = ALL_FIELDS,
    longest: timedelta | None = None,
) -> DataFrame:
    """Build one request per registered device, with its account, time range, fields and batch name.

    A period longer than ``longest`` is split into several requests per device, which bounds the response size.
    """
    requests = _with_period(registry.select("cloud_device_id", "dev_email"), period)
    if longest and longest < period.length:
        part_index = F.col("part")
        bounds = {
            "start_date": shift_time("start_date", longest, part_index),
            "end_date": F.least(
                shift_time("start_date", longest, part_index + 1), "end_date"
            ),
        }
        part_indices = F.sequence(
            F.lit(0), F.lit(math.ceil(period.length / longest) - 1)
        )
        requests = (
            requests.withColumn("part", F.explode(part_indices))
            .withColumns(bounds)
            .drop("part")
        )
    return _build_requests(requests, fields)


def plan_backfill(
    registry: DataFrame,
    readings: DataFrame,
    period: Period,
    fields: Sequence[str] = ALL_FIELDS,
    slot: timedelta = DAY,
) -> DataFrame:
    """Build one request per registered device and gap (consecutive slots of ``period`` with no readings)."""
    num_slots = math.ceil(period.length / slot)
    start = F.lit(period.start)
    slot_index = F.floor(micros_between(start, "timestamp") / to_micros(slot)).cast(
        "int"
    )
    filled_slots = (
        filter_by_period(readings, period)
        .select("cloud_device_id", slot_index.alias("slot"))
        .distinct()
    )
    slots_by_device = filled_slots.groupBy("cloud_device_id").agg(
        F.sort_array(F.collect_list("slot")).alias("filled")
    )

    # Candidate gaps lie between each filled slot and the next, and at both ends of the period.
    slots = F.coalesce("filled", F.array())
    gaps = F.zip_with(
        F.array_prepend(slots, -1),
        F.array_append(slots, num_slots),
        lambda previous_slot, next_slot: F.struct(
            (previous_slot + 1).alias("from_slot"), next_slot.alias("to_slot")
        ),
    )
    device_gaps = registry.join(slots_by_device, "cloud_device_id", "left").select(
        "cloud_device_id", "dev_email", F.inline(gaps)
    )
    ranges = device_gaps.filter("from_slot < to_slot").select(
        "cloud_device_id",
        shift_time(start, slot, F.col("from_slot")).alias("start_date"),
        F.least(shift_time(start, slot, F.col("to_slot")), F.lit(period.end)).alias(
            "end_date"
        ),
        (F.col("to_slot") - F.col("from_slot")).alias("n_days"),
        "dev_email",
    )
    return _build_requests(ranges, fields)


def download_listings(
    accounts: DataFrame, service: Service, max_concurrent: int = MAX_CONCURRENT_REQUESTS
) -> DataFrame:
    """Fetch the device listing of each ``dev_email`` once; the ``body`` of a failed request is null."""
    requests = (
        accounts.select("dev_email").distinct().repartition(max_concurrent, "dev_email")
    )
    return materialize(service(requests).select("dev_email", "body", "error"))


def download_responses(
    requests: DataFrame,
    service: Service,
    out_dir: str,
    *,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    resume: bool = False,
    wave_size: int = 100_000,
    landing: str | None = None,
) -> DataFrame:
    """Run ``requests`` and archive each raw response, overwriting any earlier response for the same batch.

    Returns the requests with their ``outcome`` (``stored``, ``failed`` or ``no_account``), the last attempt's
    ``error``, ``n_bytes``, ``fetched_at`` and the ``source_file`` that their readings will carry. A failed request
    does not abort the others, and any earlier response for its batch is retained and still used.

    Progress is logged after every chunk of about ``wave_size`` requests. With ``resume``, batches already logged
    as stored are skipped. A file stream does not reprocess overwritten files, so streaming consumers need a
    ``landing`` directory, where every distinct response is written under a unique name.
    """
    log = VersionedTable(requests.sparkSession, f"{out_dir}/download_log")
    pending = requests.filter("dev_email IS NOT NULL")
    if resume and log.exists():
        pending = pending.join(
            log.read().filter("is_stored"), "batch_name", "left_anti"
        )

    num_chunks = max(1, math.ceil(pending.count() / wave_size))
    for chunk_index in range(num_chunks):
        chunk = pending.filter(
            F.pmod(F.xxhash64("batch_name"), F.lit(num_chunks)) == chunk_index
        )
        chunk_requests = chunk.repartition(max_concurrent, "batch_name").selectExpr(
            "*", "batch_name || '.json' AS file_name"
        )
        responses = _fail_invalid_file_names(
            service(chunk_requests), "file_name"
        ).selectExpr(
            "batch_name",
            "file_name",
            "coalesce(origin, file_name) AS source_file",
            "body IS NOT NULL AS is_stored",
            "bigint(length(body)) AS n_bytes",
            "error",
            "fetched_at",
            "current_timestamp() AS attempted_at",
            "body",
        )
        log.append(with_file_writes(responses, f"{out_dir}/responses", "file_name"))

    outcome = (
        F.when(F.isnull("dev_email"), "no_account")
        .when(F.col("is_stored"), "stored")
        .otherwise("failed")
    )
    joined = requests.join(_get_latest_attempts(log), "batch_name", "left")
    outcomes = joined.select(
        *requests.columns,
        outcome.alias("outcome"),
        "error",
        *_RESPONSE_METADATA_COLUMNS,
    )
    if landing:
        land_responses(
            with_archived_bodies(outcomes.filter("outcome = 'stored'"), out_dir),
            landing,
        )
    return outcomes


def _get_latest_attempts(log: VersionedTable) -> DataFrame:
    """Return each batch's latest log entry, preferring stored responses, with the ``error`` of its last attempt."""
    attempts = log.read().withColumnRenamed("error", "attempt_error")
    last_error = F.max_by("attempt_error", "attempted_at")
    return keep_last(
        attempts, ["batch_name"], ["is_stored", "attempted_at"], error=last_error
    )


def read_stored_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return metadata for all batches archived in ``out_dir`` by any run. See :func:`download_responses`."""
    stored = _get_latest_attempts(
        VersionedTable(spark, f"{out_dir}/download_log")
    ).filter("is_stored")
    return stored.selectExpr(
        "batch_name", "'stored' AS outcome", *_RESPONSE_METADATA_COLUMNS
    )


def with_archived_bodies(outcomes: DataFrame, out_dir: str) -> DataFrame:
    """Add the archived ``body`` to the result of :func:`download_responses`; null unless it was stored."""
    files = outcomes.withColumn(
        "file_name", F.expr("if(outcome = 'stored', batch_name || '.json', null)")
    )
    return with_file_bodies(files, f"{out_dir}/responses", "file_name").drop(
        "file_name"
    )


def download_legacy_files(
    devices: DataFrame,
    service: Service,
    period: Period,
    out_dir: str,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Write a legacy file for each device that has a serial: its metadata lines, then the service's response.

    ``devices`` has one listing entry per device. Files are written to ``<device_id>/<serial>_<start>_<end>.csv``, so
    devices that share a serial do not collide. Returns ``device_id``, ``file_name``, ``source_file`` (the path
    relative to ``out_dir``) and any ``error``.
    """
    entries = devices.withColumnsRenamed(
        {"cloud_device_id": "device_id", "friendly_name": "friendlyName"}
    )
    requests = _with_period(
        entries.select(*LEGACY_PREAMBLE, "dev_email").dropna(
            subset=["device_id", "serial"]
        ),
        period,
    )

    formatters = {
        "is_indoor": flag_text,
        "latitude": plain_decimal,
        "longitude": plain_decimal,
    }
    responses = service(requests.repartition(max_concurrent, "device_id")).withColumns(
        {key: formatter(F.col(key)) for key, formatter in formatters.items()}
    )
    preamble = [
        F.concat(F.lit(f"{key},"), F.coalesce(key, F.lit("None")), F.lit("\n"))
        for key in LEGACY_PREAMBLE
    ]
    file_name = legacy_file_name("serial", "start_date", "end_date")
    files = responses.select(
        "device_id",
        file_name.alias("file_name"),
        F.concat_ws("/", "device_id", file_name).alias("source_file"),
        "error",
        F.concat(F.concat(*preamble, F.lit("\n")).cast("binary"), "body").alias("body"),
    )
    return materialize(
        with_file_writes(_fail_invalid_file_names(files, "source_file"), out_dir)
    )
