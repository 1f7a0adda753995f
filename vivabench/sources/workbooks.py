"""Read columns of raw cell values from .xlsx files, parsing one file at a time on the executors."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from vivabench.sinks.commits import read_committed_files
from vivabench.sources.calls import map_rows
from vivabench.storage import Folder, resolve_current_run

CELLS_SCHEMA = (
    "file_path STRING, row_no INT, cells ARRAY<STRING>, problem STRING, detail STRING"
)

_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def read_workbook_files(spark: SparkSession, folder: str | Folder) -> DataFrame:
    """Return one row per .xlsx file under a folder, or in the current run of a versioned output.

    The result has the ``question_workbooks`` schema. Uncommitted export files are excluded.
    """
    files = read_committed_files(resolve_current_run(spark, folder), "xlsx")
    return files.selectExpr(
        "path AS file_path", "modificationTime AS modified_at", "content AS file_bytes"
    )


def read_columns(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Read the named columns of each file's first sheet into ``cells``, one row per data row.

    Headers must be in row 1. Missing cells are null. An invalid file yields a single row with ``problem`` set to
    'unreadable' or 'missing_column'.
    """
    parse_files = partial(_parse_workbooks, list(headers))
    return map_rows(
        files.selectExpr("file_path", "file_bytes"),
        parse_files,
        CELLS_SCHEMA,
        batch_rows=4096,
    )


def extract_questions(cells_df: DataFrame) -> DataFrame:
    """Return the non-empty cells of the first requested column as ``question``."""
    return cells_df.selectExpr("file_path", "row_no", "cells[0] AS question").filter(
        "question <> ''"
    )


def get_invalid_files(cells_df: DataFrame) -> DataFrame:
    """Return the files that are unreadable or lack a column, with the ``reason`` and ``detail``."""
    return cells_df.filter("problem IS NOT NULL").selectExpr(
        "file_path", "problem AS reason", "detail"
    )


def _parse_workbooks(headers: list[str], files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        try:
            rows = _extract_rows_by_headers(
                headers, zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
            )
        except Exception as error:
            rows = [
                {"problem": "unreadable", "detail": f"{type(error).__name__}: {error}"}
            ]
        for row in rows:
            yield {"file_path": file["file_path"], **row}


def _extract_rows_by_headers(
    headers: list[str], archive: zipfile.ZipFile
) -> list[dict]:
    """Extract rows eagerly so that a corrupt file yields no partial results. A sheet has at most 2^20 rows."""
    rows = _read_first_sheet(archive)
    row_no, header_cells = next(rows, (1, {}))
    first_column = {
        header: column
        for column, header in sorted(header_cells.items(), reverse=True)
        if row_no == 1
    }
    if missing := [header for header in headers if header not in first_column]:
        return [{"problem": "missing_column", "detail": ", ".join(missing)}]
    return [
        {"row_no": n, "cells": [cells.get(first_column[header]) for header in headers]}
        for n, cells in rows
    ]


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its cell values, keyed by column number."""
    workbook_path = next(
        path
        for _, rel_type, path in _read_relationships(archive, "")
        if rel_type == "officeDocument"
    )
    sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    sheet_rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    rels = _read_relationships(archive, workbook_path)
    shared_strings = [
        _parse_string_item(item)
        for _, rel_type, path in rels
        if rel_type == "sharedStrings" and path in archive.namelist()
        for item in _iter_xml_elements(archive, path, "si")
    ]
    row_no = 0
    for row in _iter_xml_elements(
        archive, next(path for rel_id, _, path in rels if rel_id == sheet_rel_id), "row"
    ):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column = (
                reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)
                or column + 1
            )
            for content in cell:
                if content.tag.endswith("}is"):
                    cells[column] = _parse_string_item(content)
                elif content.tag.endswith("}v") and content.text:
                    cells[column] = (
                        shared_strings[int(content.text)]
                        if cell.get("t") == "s"
                        else content.text
                    )
        yield row_no, cells


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of a package part."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return [
        (
            rel.get("Id"),
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))[1:],
        )
        for rel in rels
    ]


def _iter_xml_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
