"""Writers for explicitly named files, containing either raw bytes or rows encoded as CSV."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.text import quoted
from aerosift.session import small_file_settings
from aerosift.sinks.tables import CSV_WRITE_OPTIONS, format_for_csv
from aerosift.storage.blobs import BlobFolder
from aerosift.storage.filesystem import make_folder, qualify_path


def with_file_writes(
    files: DataFrame, folder: str, path_column: str = "source_file"
) -> DataFrame:
    """Return ``files`` without ``body``; evaluating it writes each non-null body to the path in ``path_column``.

    Existing files are overwritten. Save the result to a table to keep a manifest of what was written.
    """
    spark = files.sparkSession
    folder_uri = qualify_path(spark, make_folder(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = BlobFolder(folder_uri)
        for batch in batches:
            for path, body in zip(batch[path_column], batch["body"]):
                if body.is_valid:
                    with blobs.create(path.as_py()) as stream:
                        stream.write(body.as_buffer())
            yield batch.drop_columns("body")

    return files.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        write_partition, files.drop("body").schema
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each non-null ``body`` to its ``source_file`` path under ``folder``."""
    with_file_writes(files.select("source_file", "body"), folder).write.format(
        "noop"
    ).mode("append").save()


def write_csv_files(
    df: DataFrame, files: DataFrame, folder: str, columns: Sequence[str]
) -> None:
    """Write ``columns`` of ``df`` as exactly one CSV file for each ``source_file`` in ``files``.

    A file with no rows is written with only a header, so no stale data remains. Rows are ordered by ``row_idx`` if
    that column exists. They are encoded into chunks before the shuffle, so the task that writes a file only has to
    stream the bytes.
    """
    spark = df.sparkSession
    folder_uri = qualify_path(spark, make_folder(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = BlobFolder(folder_uri)
        chunks = (
            pair
            for batch in batches
            for pair in zip(batch["source_file"].to_pylist(), batch["lines"])
        )
        for path, file_chunks in groupby(chunks, itemgetter(0)):
            with blobs.create(path) as stream:
                for _, lines in file_chunks:
                    stream.write(lines.as_buffer())
                    stream.write(b"\n")
        yield from ()

    csv_line = F.to_csv(F.struct(*map(quoted, columns)), CSV_WRITE_OPTIONS).alias(
        "lines"
    )
    row_index = (
        F.col("row_idx") if "row_idx" in df.columns else F.monotonically_increasing_id()
    )
    encoded = format_for_csv(df).select(
        "source_file", row_index.alias("place"), csv_line
    )
    header = F.to_csv(F.struct(*map(F.lit, columns)), CSV_WRITE_OPTIONS)
    headers = (
        files.select("source_file")
        .distinct()
        .select("source_file", F.lit(None), header)
    )
    csv_chunks = (
        encoded.mapInArrow(_concat_consecutive_lines, encoded.schema)
        .union(headers)
        .repartition("source_file")
    )
    with small_file_settings(spark):
        sorted_chunks = csv_chunks.sortWithinPartitions(
            "source_file", F.asc_nulls_first("place")
        )
        sorted_chunks.mapInArrow(write_partition, "source_file string").write.format(
            "noop"
        ).mode("append").save()


def _concat_consecutive_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines that are consecutive in both their batch and their file into a single row."""
    for batch in batches:
        file_ids = batch["source_file"].dictionary_encode().indices
        row_indexes = batch["place"].to_numpy()
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(file_ids) != 0) | (np.diff(row_indexes) != 1))
        )
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(batch)), batch["lines"]
        )
        yield batch.drop_columns("lines").take(run_starts).append_column(
            "lines", pc.binary_join(runs, "\n")
        )
