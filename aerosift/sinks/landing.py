"""Landing zone for a streaming file source, which reads each path only once and skips empty files.

Each response is written as ``<source_file>;device=<id>;content=<digest>``, so a refetched response gets a new path
only if its content has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.names import extract_batch_device_id, file_stem
from aerosift.sinks.files import write_files

_FILENAME_TAGS_PATTERN = r";device=([^;]*);content=([0-9a-f]+)\z"


def land_responses(responses: DataFrame, folder: str) -> None:
    """Write each ``body`` to its ``source_file`` path, tagged with its ``cloud_device_id`` and content hash.

    A null or empty body is written as a blank line.
    """
    body = F.coalesce(F.nullif(F.col("body").cast("binary"), F.lit(b"")), F.lit(b"\n"))
    tags = F.url_encode("cloud_device_id"), F.left(F.sha2(body, 256), F.lit(16))
    tagged_path = F.format_string("%s;device=%s;content=%s", "source_file", *tags)
    write_files(
        responses.select(tagged_path.alias("source_file"), body.alias("body")), folder
    )


def parse_landed_responses(files: DataFrame) -> DataFrame:
    """Extract the ``requested_device``, original ``source_file``, ``content_id`` and ``body`` from landed files.

    Untagged files named ``<batch_name>.json`` are also supported and have a null content id.
    """
    path = F.col("source_file")
    device_tag, content_tag = (
        F.when(
            path.rlike(_FILENAME_TAGS_PATTERN),
            F.regexp_extract(path, _FILENAME_TAGS_PATTERN, group),
        )
        for group in (1, 2)
    )
    return files.select(
        F.coalesce(
            F.try_url_decode(device_tag), extract_batch_device_id(file_stem(path))
        ).alias("requested_device"),
        F.regexp_replace(path, _FILENAME_TAGS_PATTERN, "").alias("source_file"),
        content_tag.alias("content_id"),
        "body",
    )
