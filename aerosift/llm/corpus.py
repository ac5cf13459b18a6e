"""Helpers for reading document tables, building row keys and processing text in small Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerosift.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Word-level processing uses tens of bytes of memory per byte of text, so tasks process text in slices of this size.
SLICE_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` aliased as ``text``, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key from the document id and text hash, usable even with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def semi_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is in the ``row`` column of ``keys``."""
    return _join_by_row_key(docs, keys, "left_semi")


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is not in the ``row`` column of ``keys``."""
    return _join_by_row_key(docs, keys, "left_anti")


def _join_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup = materialize(keys.select("row").distinct())
    return docs.join(lookup, row_key(docs) == lookup["row"], how)


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with roughly ``slice_bytes`` of ``text`` each."""
    lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, object]], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices of ``df``, passing through any ``schema`` columns it does not return."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_text_slices(batch):
                computed = func(batch_slice)
                columns = [
                    computed[name] if name in computed else batch_slice[name]
                    for name in arrow_schema.names
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)
