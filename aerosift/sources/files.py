"""Read directories of downloaded files as DataFrames of ``source_file``, ``n_bytes`` and ``body``.

Each download covers one device and one date range, and cannot be split without losing its header or row order.
Each file is therefore read as one row, and processing is parallelized across files. If some files are huge, their
tasks only split them into records, which are then shuffled in chunks before the expensive part of parsing.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosift.session import small_file_settings
from aerosift.sources.tables import CSV_READ_OPTIONS
from aerosift.storage.blobs import CONTINUATION_MARKER, BlobFolder
from aerosift.storage.filesystem import qualify_path

HUGE_FILE_SETTING = "spark.aerosift.hugeFileBytes"
DEFAULT_HUGE_FILE_BYTES = 4 * 1024 * 1024

_RECORDS_PER_CHUNK = 1000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BODIES_PER_BATCH = 16
_MAX_EXPLICIT_PATHS = 10_000


def read_files(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    """Recursively read the files in ``folder`` whose names match a glob, keyed by relative path.

    Spark does not list zero-byte files.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    with small_file_settings(spark):
        return _with_relative_paths(reader.load(folder), folder)


def stream_files(
    spark: SparkSession, folder: str, name_pattern: str = "*", max_files: int = 100_000
) -> DataFrame:
    """Stream new files in the same format as :func:`read_files`, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
        maxFilesPerTrigger=max_files,
    )
    # By default the source ignores files a week older than the newest one. Raise the limit to keep late arrivals.
    return _with_relative_paths(
        reader.option("maxFileAge", "36500d").load(folder), folder
    )


def _with_relative_paths(files_df: DataFrame, folder: str) -> DataFrame:
    relative_path = _decode_file_name(files_df.sparkSession, F.col("path"), folder)
    return files_df.select(relative_path, "length", "content").toDF(
        "source_file", "n_bytes", "body"
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _decode_file_name(spark: SparkSession, path: Column, folder: str) -> Column:
    encoded_name = F.substr(
        path, F.lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    return _percent_decode(
        F.replace(encoded_name, F.lit(CONTINUATION_MARKER), F.lit(""))
    )


def read_csv_files(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    schema: StructType,
    multi_line: DataFrame | None = None,
) -> DataFrame:
    """Read CSV files that share ``schema`` from ``folder``, adding a ``source_file`` column.

    A file with a line break in a field must be read by a single task. If ``multi_line`` lists the ``source_file`` of
    all such files, and there are few enough for an ``isin`` filter, the remaining files are read in splits.
    """
    reader = spark.read.schema(schema).options(
        timeZone="UTC", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    path = _decode_file_name(
        spark, _percent_decode(F.col("_metadata.file_path")), folder
    )

    def read(whole: bool) -> DataFrame:
        with small_file_settings(spark):
            return reader.csv(
                folder, **{**CSV_READ_OPTIONS, "multiLine": whole}
            ).withColumn("source_file", path)

    if multi_line is None:
        return read(whole=True)
    multi_line_paths = [
        file
        for (file,) in multi_line.select("source_file")
        .distinct()
        .take(_MAX_EXPLICIT_PATHS + 1)
    ]
    if not 0 < len(multi_line_paths) <= _MAX_EXPLICIT_PATHS:
        return read(whole=bool(multi_line_paths))
    is_multi_line = F.col("source_file").isin(multi_line_paths)
    return (
        read(whole=False)
        .filter(~is_multi_line)
        .union(read(whole=True).filter(is_multi_line))
    )


def empty_files_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the same columns as :func:`read_files`."""
    return spark.range(0).selectExpr(
        "string(null) AS source_file", "id AS n_bytes", "binary(null) AS body"
    )


def has_huge_files(files_df: DataFrame) -> bool:
    """Return whether any file exceeds both the size threshold and the average bytes per core, causing task skew.

    Uses ``n_bytes`` when the column is present, which avoids reading file bodies.
    """
    spark = files_df.sparkSession
    size = F.col("n_bytes") if "n_bytes" in files_df.columns else F.octet_length("body")
    threshold_bytes = int(
        spark.conf.get(HUGE_FILE_SETTING, str(DEFAULT_HUGE_FILE_BYTES))
    )
    bytes_per_core = F.sum(size) / spark.sparkContext.defaultParallelism
    with small_file_settings(spark):
        return bool(
            files_df.agg(
                F.max(size) > F.greatest(bytes_per_core, F.lit(threshold_bytes))
            ).first()[0]
        )


def explode_records(
    files_df: DataFrame, records_col: str, repartition: bool
) -> DataFrame:
    """Explode the array column ``records_col`` into one row per ``record``, with a zero-based ``row_idx``.

    A file without records keeps one row, with nulls in both columns. If ``repartition`` is set, chunks of
    records are first shuffled across all cores.
    """
    other_cols = [name for name in files_df.columns if name != records_col]
    chunks_df = files_df.withColumn("_offset", F.lit(0))
    if repartition:
        offsets = F.sequence(
            F.lit(0),
            F.greatest(F.size(records_col) - 1, F.lit(0)),
            F.lit(_RECORDS_PER_CHUNK),
        )
        record_chunks = F.transform(
            offsets, lambda offset: F.slice(records_col, offset + 1, _RECORDS_PER_CHUNK)
        )
        chunks_df = (
            files_df.select(
                *other_cols, F.posexplode(record_chunks).alias("_offset", records_col)
            )
            .withColumn("_offset", F.col("_offset") * _RECORDS_PER_CHUNK)
            .repartition(
                files_df.sparkSession.sparkContext.defaultParallelism,
                *other_cols,
                "_offset",
            )
        )
    exploded_df = chunks_df.select(
        *other_cols,
        "_offset",
        F.posexplode_outer(records_col).alias("row_idx", "record"),
    )
    return exploded_df.withColumn("row_idx", F.expr("bigint(_offset) + row_idx")).drop(
        "_offset"
    )


def with_file_bodies(df: DataFrame, folder: str, path_col: str) -> DataFrame:
    """Add a ``body`` column with the contents of the file named in ``path_col``, or null if the path is null.

    Only the requested files are read, which avoids listing a directory that may contain many more.
    """
    qualified_path = qualify_path(df.sparkSession, folder)

    def load_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = BlobFolder(qualified_path)
        for batch in batches:
            for start in range(0, batch.num_rows, _BODIES_PER_BATCH):
                chunk = batch.slice(start, _BODIES_PER_BATCH)
                bodies = [
                    None if file is None else blobs.read(file)
                    for file in chunk[path_col].to_pylist()
                ]
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    # File bodies are much larger than their paths, so sizing partitions by the input would produce far too few.
    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(
        load_bodies, StructType(list(df.schema)).add("body", "binary")
    )
