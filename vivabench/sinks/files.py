"""Direct file I/O between tasks and shared storage, for formats that have no Spark writer."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see partial output from a lost task.

    A retried task overwrites the same file.
    """
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and path."""
    scheme, location = re.fullmatch(
        r"(?:([a-z][a-z0-9]*):(?=/))?(.*)", uri, re.S
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^/+", "/", location))
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
