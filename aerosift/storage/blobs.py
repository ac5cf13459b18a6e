"""Read and write individually named files directly from executor tasks.

Spark's writers choose their own file names and cannot store a body byte for byte, so archives use
Arrow's file systems instead (local or mounted disks, HDFS, S3, GCS).
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile, fs

# Separates the segments of a long name. Unambiguous because percent-encoding never puts a slash after a percent sign.
CONTINUATION_MARKER = "%/%"
_MAX_SEGMENT_LENGTH = 240
# A name of this length fits the usual 4,096-byte path limit even if every byte is percent-encoded.
MAX_NAME_BYTES = 1000


def encode_file_name(name: str) -> str:
    """Encode ``name`` as a safe relative storage path. Ordinary names are unchanged.

    Names come from data, so characters that could allow path traversal, hide the file from Spark or be invalid on
    a file system are percent-encoded. A name too long for a file system is split across nested folders.
    """
    escaped = quote(name, safe="/@+,;= ()")
    escaped = re.sub(
        r"(?:^|(?<=/))[._/]|/\Z", lambda match: f"%{ord(match.group()):02X}", escaped
    )
    return re.sub(
        rf"(?<=[^/])(?=(?:[^/]{{{_MAX_SEGMENT_LENGTH}}})+(?:/|\Z))",
        CONTINUATION_MARKER,
        escaped,
    )


class BlobFolder:
    """A folder of files, addressed by a fully qualified path."""

    def __init__(self, folder: str) -> None:
        if folder.startswith("file:"):
            self._filesystem = fs.LocalFileSystem()
            self._root = folder.removeprefix("file:")
        else:
            self._filesystem, self._root = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", folder)
            )

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        """Create or replace a file atomically, so that a retried or lost task never leaves it partially written."""
        path = f"{self._root}/{encode_file_name(name)}"
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.draft-{uuid4().hex}"
        self._filesystem.create_dir(parent)
        with self._filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._filesystem.move(temp_path, path)

    def read(self, name: str) -> bytes:
        with self._filesystem.open_input_stream(
            f"{self._root}/{encode_file_name(name)}", compression=None
        ) as stream:
            return stream.read()
