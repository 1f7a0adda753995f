"""A rename-free Spark commit protocol for files written directly by tasks.

Each task attempt writes to final file names containing its id, so attempts never collide and object stores need no
copy step. Spark allows one attempt per task to commit. Each write adds two markers to the sibling journal folder
``<folder>-commits``: ``<id>.begun`` before the first file, and ``<id>.committed``, listing the committed attempts,
after the last. Readers filter on these markers, so a write becomes visible atomically and any file that a lost executor
finishes later is ignored.

The driver handles only one id per task. Per-file metadata stays in tables.
"""

import hashlib
import json
import posixpath
import re
import secrets
from abc import abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import chain
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from vivabench.functions.sql import literal, is_in
from vivabench.sinks.files import resolve_filesystem, open_file
from vivabench.storage import Folder, empty_table, temporary, write_with_metrics

# Extracts the attempt id (group 1) and its write id prefix (group 2) from a file name.
_ATTEMPT_ID_PATTERN = r"[.](([0-9a-f]{16})-[0-9]+)[.][a-z]+$"
_MARKER_PATTERN = r"^[0-9a-f]{16}[.](begun|committed)$"
_ROOT_FOLDER_PATTERN = r"([a-z][a-z0-9]*:(//[^/]*)?)?"

_FILE_METADATA_SCHEMA = "file STRING, bytes BIGINT, sha256 STRING"

_registered_formats = WeakKeyDictionary()


class TrackedOutputFile:
    """An output stream wrapper that tracks the size and SHA-256 checksum of the data written."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self._name = name
        self._stream = stream
        self._bytes = 0
        self._digest = hashlib.sha256()

    def write(self, data: bytes) -> int:
        self._digest.update(data)
        self._bytes += len(data)
        return self._stream.write(data)

    def flush(self) -> None:
        self._stream.flush()

    def entry(self) -> dict:
        """Return the manifest entry (``file``, ``bytes`` and ``sha256``) for the data written so far."""
        return {
            "file": self._name,
            "bytes": self._bytes,
            "sha256": self._digest.hexdigest(),
        }


@dataclass
class TaskAttempt(WriterCommitMessage):
    """The commit message for one task attempt. ``id`` is None if the task had no rows."""

    folder: str
    id: str | None

    @contextmanager
    def create(self, stem: str, extension: str) -> Iterator[TrackedOutputFile]:
        """Create ``<stem>.<attempt id>.<extension>`` under the output folder and open it for writing."""
        name = f"{stem}.{self.id}.{extension}"
        with _open_output_stream(f"{self.folder}/{name}") as stream:
            yield TrackedOutputFile(name, stream)


class CommittingWriter(DataSourceArrowWriter):
    """Base writer for data sources used with ``commit_files``. Subclasses implement ``write_files``."""

    def __init__(self, options: Mapping[str, str]):
        self._folder = options["folder"]
        self._id = options["write_id"]
        self._attempts = options["attempts"]

    @abstractmethod
    def write_files(self, attempt: TaskAttempt, rows: Iterator[dict]) -> Iterator[dict]:
        """Write a task's rows and yield each file's manifest ``entry``, plus any format-specific metadata."""

    def write(self, batches: Iterator[pa.RecordBatch]) -> TaskAttempt:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return TaskAttempt(self._folder, None)
        attempt = TaskAttempt(
            self._folder, f"{self._id}-{TaskContext.get().taskAttemptId()}"
        )
        _open_output_stream(f"{self._attempts}/begun/{attempt.id}").close()
        with _open_output_stream(f"{self._attempts}/{attempt.id}.json") as manifest:
            for entry in self.write_files(attempt, chain([first_row], rows)):
                manifest.write(f"{json.dumps(entry)}\n".encode())
        return attempt

    def commit(self, messages: list[TaskAttempt]) -> None:
        committed_ids = {attempt.id for attempt in messages if attempt.id}
        if any(
            start_marker.base_name not in committed_ids
            for start_marker in _list_files_recursively(f"{self._attempts}/begun")
        ):
            self._remove_own_files(but=committed_ids)
        with _open_output_stream(
            _marker_path(self._folder, self._id, "committed")
        ) as marker:
            marker.write(json.dumps(sorted(committed_ids)).encode())

    def abort(self, messages: list[TaskAttempt | None]) -> None:
        self._remove_own_files(but=set())

    def _remove_own_files(self, but: set[str]) -> None:
        """Delete this write's files, except those from the attempts in ``but``.

        This cleanup is for users who browse the folder directly. Only files with this write's random id are deleted.
        """
        filesystem, _ = resolve_filesystem(self._folder)
        for file in _list_files_recursively(self._folder):
            id_match = re.search(_ATTEMPT_ID_PATTERN, file.base_name)
            if id_match and id_match[2] == self._id and id_match[1] not in but:
                filesystem.delete_file(file.path)


def commit_files(
    df: DataFrame,
    folder: Folder,
    source: type[DataSource],
    options: Mapping[str, str],
    extra_schema: str,
    **metrics: str,
) -> tuple[DataFrame, dict[str, int]]:
    """Atomically write a DataFrame through a data source that uses a ``CommittingWriter``.

    Committed files are listed in a manifest at ``<folder>-files``, with ``file``, ``bytes``, ``sha256`` and the columns
    in the ``extra_schema`` DDL string. Returns the manifest and a dict of the file count and the sum of each
    ``metrics`` expression over the manifest. A folder can be written only once.
    """
    spark = df.sparkSession
    write_id = secrets.token_hex(8)
    manifest_dir = _manifest_folder(folder)
    if manifest_dir.exists():
        raise FileExistsError(f"{folder} has been written before.")
    _register_data_source(df, source)
    _open_output_stream(_marker_path(folder.uri, write_id, "begun")).close()
    with temporary(_journal_folder(folder)) as attempts_dir:
        commit_options = {
            "folder": folder.uri,
            "write_id": write_id,
            "attempts": attempts_dir.uri,
        }
        df.write.format(source.name()).mode("append").options(
            **options, **commit_options
        ).save()
        with open_file(_marker_path(folder.uri, write_id, "committed")) as marker:
            manifest_paths = [
                f"{attempts_dir}/{attempt_id}.json"
                for attempt_id in json.loads(marker.read())
            ]
        schema = f"{_FILE_METADATA_SCHEMA}, {extra_schema}"
        manifest_df = (
            spark.read.json(manifest_paths, schema, mode="FAILFAST")
            if manifest_paths
            else empty_table(spark, schema)
        )
        return write_with_metrics(manifest_dir, manifest_df, files="1", **metrics)


def read_committed_files(root: Folder, extension: str) -> DataFrame:
    """Recursively read files with the given extension using Spark's ``binaryFile`` source, skipping uncommitted ones.

    Uncommitted files are filtered by name and never opened. Files created externally or copied out of their export
    are included.
    """
    paths = [root.path, *_find_enclosing_journals(root)]
    glob_filter = f"*.{{{extension},begun,committed}}"
    files_df = root.spark.read.load(
        paths, "binaryFile", pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    name_col = "_metadata.file_name"
    write_ids = set()
    committed_ids = []
    for marker, content in (
        files_df.filter(f"{name_col} RLIKE {literal(_MARKER_PATTERN)}")
        .select(name_col, "content")
        .collect()
    ):
        write_ids.add(marker.partition(".")[0])
        # An empty or truncated marker commits nothing.
        with suppress(ValueError):
            committed_ids += json.loads(content)
    attempt_id_expr, write_id_expr = (
        f"regexp_extract({name_col}, {literal(_ATTEMPT_ID_PATTERN)}, {group})"
        for group in (1, 2)
    )
    is_visible = f"NOT {is_in(write_id_expr, sorted(write_ids))} OR {is_in(attempt_id_expr, committed_ids)}"
    return files_df.filter(f"endswith({name_col}, '.{extension}') AND ({is_visible})")


def verify_files(folder: Folder, extension: str) -> DataFrame:
    """Verify checksums and return the folder's manifest with each file's ``state``: 'intact', 'changed' or 'missing'.

    A file truncated to zero bytes is 'missing'. A file with the same extension that is not in the manifest is
    'unlisted', with nulls in the metadata columns.
    """
    manifest_df = folder.spark.read.parquet(_manifest_folder(folder).path)
    if folder.exists():
        relative_path_expr = f"substring(path, {len(folder.uri) + 2}) AS file"
        checksums_df = read_committed_files(folder, extension).selectExpr(
            relative_path_expr, "sha2(content, 256) AS found"
        )
    else:
        checksums_df = empty_table(folder.spark, "file STRING, found STRING")
    state_expr = """CASE WHEN sha256 IS NULL THEN 'unlisted' WHEN found IS NULL THEN 'missing'
        WHEN found = sha256 THEN 'intact' ELSE 'changed' END AS state"""
    return manifest_df.join(checksums_df, "file", "full").selectExpr(
        "* EXCEPT (found)", state_expr
    )


def _register_data_source(df: DataFrame, source: type[DataSource]) -> None:
    spark = df.sparkSession
    # Spark resolves formats through the active session, which is not set in threads started by the caller.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    if source not in _registered_formats.setdefault(spark, set()):
        spark.dataSource.register(source)
        _registered_formats[spark].add(source)


def _manifest_folder(folder: Folder) -> Folder:
    return Folder(folder.spark, f"{folder}-files")


def _journal_folder(folder: Folder) -> Folder:
    return Folder(folder.spark, f"{folder}-commits")


def _find_enclosing_journals(root: Folder) -> list[str]:
    """Return the existing journal paths for an export folder or one of its ``key=value`` partitions.

    Bucket and filesystem roots are skipped because they cannot have a sibling journal folder.
    """
    exports = [root, root.parent] if "=" in root.name else [root]
    journals = [
        _journal_folder(export)
        for export in exports
        if not re.fullmatch(_ROOT_FOLDER_PATTERN, export.path)
    ]
    return [journal.path for journal in journals if journal.exists()]


def _marker_path(folder: str, write_id: str, event: str) -> str:
    return f"{folder}-commits/{write_id}.{event}"


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 16)


def _list_files_recursively(uri: str) -> Iterator[fs.FileInfo]:
    """Yield all files under a folder, listing one subfolder at a time."""
    filesystem, path = resolve_filesystem(uri)
    pending_dirs = [path]
    while pending_dirs:
        for entry in filesystem.get_file_info(
            fs.FileSelector(pending_dirs.pop(), allow_not_found=True)
        ):
            if entry.is_file:
                yield entry
            elif entry.type == fs.FileType.Directory:
                pending_dirs.append(entry.path)
