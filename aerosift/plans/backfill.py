"""Backfill the per-sensor history by downloading days that are missing from the stored readings.

In addition to the download outputs, this job uses ``history/``, ``backfill_outcomes/`` and
``quarantine/backfill/`` under the output directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.clock import Period
from aerosift.plans.download import (
    MAX_CONCURRENT_REQUESTS,
    download_responses,
    plan_backfill,
    with_archived_bodies,
)
from aerosift.plans.history import DeviceHistory
from aerosift.sinks.tables import write_table
from aerosift.sources.files import has_huge_files
from aerosift.sources.json_arrays import WHOLE_BODY_ROW_IDX
from aerosift.sources.payloads import parse_payloads, select_readings, rejects_of
from aerosift.sources.service import Service
from aerosift.storage.scratch import Workspace

_IN_REQUESTED_RANGE = "timestamp >= start_date AND timestamp < end_date"


def run_backfill(
    registry: DataFrame,
    readings: DataFrame,
    service: Service,
    period: Period,
    out_dir: str,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DeviceHistory:
    """Download the days of ``period`` for which a registered device has no ``readings``, and merge the results.

    A new history is initialised from ``readings``. Merged rows carry the ``batch_name`` of their request; rows
    outside the requested range are not merged. A failed request does not affect the others. The job is idempotent:
    rerunning it, or restarting it after an interruption, produces the same readings.
    """
    history = DeviceHistory(readings.sparkSession, f"{out_dir}/history")
    if not history.table.exists():
        history.merge(readings)

    with Workspace(readings.sparkSession) as workspace:
        requests = workspace.store(plan_backfill(registry, readings, period))
        outcomes = download_responses(
            requests, service, out_dir, max_concurrent=max_concurrent
        )
        stored = outcomes.filter("outcome = 'stored'")
        response_columns = [
            "batch_name",
            "start_date",
            "end_date",
            "source_file",
            "fetched_at",
            "body",
        ]
        responses = with_archived_bodies(stored, out_dir).select(response_columns)
        parsed = workspace.store(parse_payloads(responses, has_huge_files(stored)))
        write_table(rejects_of(parsed), f"{out_dir}/quarantine/backfill")
        write_table(_resolve_outcomes(outcomes, parsed), f"{out_dir}/backfill_outcomes")
        history.merge(
            select_readings(parsed)
            .filter(_IN_REQUESTED_RANGE)
            .drop("start_date", "end_date")
        )
    return history


def _resolve_outcomes(outcomes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each request with ``n_rows`` and its ``outcome``: ``filled``, ``empty``, ``failed`` or ``no_account``."""
    batch_stats = parsed.groupBy("batch_name").agg(
        F.expr(f"count_if(serial IS NOT NULL AND {_IN_REQUESTED_RANGE}) AS n_rows"),
        F.max(F.when(F.col("row_idx") == WHOLE_BODY_ROW_IDX, F.col("reason"))).alias(
            "unreadable"
        ),
    )
    outcome = (
        F.when(F.col("outcome") != "stored", F.col("outcome"))
        .when(F.isnotnull("unreadable"), "failed")
        .when(F.col("n_rows") > 0, "filled")
        .otherwise("empty")
    )
    joined = outcomes.join(batch_stats, "batch_name", "left").fillna(0, "n_rows")
    return joined.withColumns(
        {"outcome": outcome, "error": F.coalesce("error", "unreadable")}
    ).drop("unreadable")
