"""Excel sink that writes text columns to .xlsx files from the executors."""

import hashlib
import itertools
import json
import logging
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from vivabench.sinks.commits import (
    TaskAttempt,
    CommittingWriter,
    TrackedOutputFile,
    commit_files,
)
from vivabench.storage import Folder

logger = logging.getLogger(__name__)

# Limits of the .xlsx format.
MAX_SHEET_ROWS = 1_048_576
MAX_CELL_LENGTH = 32_767

_MAX_SHEET_BYTES = 128 << 20
_WORKBOOK_STATS_SCHEMA = (
    "group STRING, rows_before BIGINT, rows BIGINT, cut_cells BIGINT"
)

# Static OOXML package parts for a single-sheet workbook.
_OOXML_NAMESPACE_BASE = "http://schemas.openxmlformats.org"
_MAIN = f"{_OOXML_NAMESPACE_BASE}/spreadsheetml/2006/main"
_LINKS = f"{_OOXML_NAMESPACE_BASE}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_PACKAGE_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_NAMESPACE_BASE}/package/2006/content-types">
        <Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml"
            ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_OOXML_NAMESPACE_BASE}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_OOXML_NAMESPACE_BASE}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>""",
}

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Matches markup, characters XML cannot represent, and underscores that would be parsed as an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")


def write_workbooks(
    df: DataFrame,
    folder: Folder,
    columns: Sequence[str],
    by: str | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write workbooks with ``columns`` as headers, in one subfolder per value of ``by``. Empty input produces none.

    Cells are always text, never formulas, and are truncated to the cell length limit. Null cells are omitted. The
    commit is atomic for readers; see ``sinks.commits``.

    Returns a manifest, also stored next to the folder, listing each ``file`` with its ``bytes``, ``sha256``, ``group``,
    ``rows`` and ``cut_cells``.
    """
    sheet_df = _to_sheet_rows(df, columns, by or "NULL").sortWithinPartitions(
        "group", "cells"
    )
    return _commit_workbooks(
        sheet_df,
        folder,
        columns,
        layout="per_task",
        by=by or "",
        max_rows=str(max_rows),
    )


def write_ordered_workbooks(
    df: DataFrame,
    folder: Folder,
    columns: Sequence[str],
    by: str,
    row_number_col: str,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Like ``write_workbooks``, but write one workbook per value of ``by``, ordered by the 1-based ``row_number_col``.

    A group rolls over to a new file only at the row limit, and its files are written in parallel.
    """
    offset_expr = (
        f"({row_number_col} - 1) DIV {max_rows - 1} * {max_rows - 1} AS rows_before"
    )
    sheet_df = _to_sheet_rows(
        df, columns, by, f"{row_number_col} AS place", offset_expr
    ).repartition("group", "rows_before")
    return _commit_workbooks(
        sheet_df.sortWithinPartitions("group", "place"),
        folder,
        columns,
        layout="per_group",
    )


def _to_sheet_rows(
    df: DataFrame, columns: Sequence[str], by: str, *extra_exprs: str
) -> DataFrame:
    # Keep one character past the limit so the writer can detect truncation.
    cell_exprs = ", ".join(
        f"left(STRING({column}), {MAX_CELL_LENGTH + 1})" for column in columns
    )
    return df.selectExpr(
        f"array({cell_exprs}) AS cells", f"STRING({by}) AS group", *extra_exprs
    )


def _commit_workbooks(
    sheet_df: DataFrame, folder: Folder, columns: Sequence[str], **options: str
) -> DataFrame:
    options["headers"] = json.dumps(list(columns))
    manifest_df, counts = commit_files(
        sheet_df,
        folder,
        _WorkbookDataSource,
        options,
        _WORKBOOK_STATS_SCHEMA,
        cut="cut_cells",
    )
    if counts["cut"]:
        logger.warning(
            "%d cells were cut at %d characters; see %s-files.",
            counts["cut"],
            MAX_CELL_LENGTH,
            folder,
        )
    return manifest_df


class _WorkbookDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "vivabench_workbooks"

    def writer(self, schema: StructType, overwrite: bool) -> CommittingWriter:
        return {"per_task": _PerTaskWriter, "per_group": _PerGroupWriter}[
            self.options["layout"]
        ](self.options)


class _WorkbookWriter(CommittingWriter):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._headers = json.loads(options["headers"])

    def _workbook(
        self,
        attempt: TaskAttempt,
        stem: str,
        rows: Iterator[dict],
        max_bytes: int | None = None,
    ) -> dict:
        with attempt.create(stem, "xlsx") as file:
            counts = _write_workbook(file, self._headers, rows, max_bytes)
        return file.entry() | counts


class _PerTaskWriter(_WorkbookWriter):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._by = options["by"]
        self._max_rows = int(options["max_rows"])

    def write_files(self, attempt: TaskAttempt, rows: Iterator[dict]) -> Iterator[dict]:
        file_counter = itertools.count()
        for group, group_rows in itertools.groupby(rows, itemgetter("group")):
            subfolder = f"{self._by}={quote(str(group), safe='')}/" if self._by else ""
            for first_row in group_rows:
                stem = f"{subfolder}part-{TaskContext.get().partitionId():05d}-{next(file_counter):03d}"
                sheet_rows = itertools.islice(
                    itertools.chain([first_row], group_rows), self._max_rows - 1
                )
                yield {
                    "group": group,
                    **self._workbook(attempt, stem, sheet_rows, _MAX_SHEET_BYTES),
                }


class _PerGroupWriter(_WorkbookWriter):
    def write_files(self, attempt: TaskAttempt, rows: Iterator[dict]) -> Iterator[dict]:
        for (group, row_offset), sheet_rows in itertools.groupby(
            rows, itemgetter("group", "rows_before")
        ):
            slug = re.sub("[^A-Za-z0-9]+", "-", str(group))[:60]
            stem = f"{slug}-{hashlib.sha256(repr(group).encode()).hexdigest()[:24]}-from-{row_offset + 1}"
            yield {
                "group": group,
                "rows_before": row_offset,
                **self._workbook(attempt, stem, sheet_rows),
            }


def _write_workbook(
    file: TrackedOutputFile,
    headers: list[str],
    rows: Iterator[dict],
    max_bytes: int | None,
) -> dict:
    """Stream rows into a workbook until the sheet XML exceeds ``max_bytes``. Return its ``rows`` and ``cut_cells``."""
    truncated_count = 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for path, text in _PACKAGE_PARTS.items():
            archive.writestr(path, text)
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=max_bytes is None
        ) as sheet:
            bytes_written = sheet.write(
                f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode()
            )
            for row_no, row in enumerate(
                itertools.chain([headers], map(itemgetter("cells"), rows)), 1
            ):
                cell_values = {
                    f"{_column_letters(index)}{row_no}": text
                    for index, text in enumerate(row)
                    if text is not None
                }
                truncated_count += sum(
                    len(text) > MAX_CELL_LENGTH for text in cell_values.values()
                )
                cells_xml = "".join(
                    _render_cell(address, text[:MAX_CELL_LENGTH])
                    for address, text in cell_values.items()
                )
                bytes_written += sheet.write(
                    f'<row r="{row_no}">{cells_xml}</row>'.encode()
                )
                if max_bytes and bytes_written > max_bytes:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return {"rows": row_no - 1, "cut_cells": truncated_count}


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _render_cell(address: str, text: str) -> str:
    escaped = _NEEDS_ESCAPE.sub(
        lambda match: _XML_ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_", text
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'
