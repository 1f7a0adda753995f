"""Plain-text sink for answers."""

from pyspark.sql import DataFrame

from vivabench.functions.text import escape_newlines
from vivabench.storage import Folder

_LINES_PER_FILE = 1_000_000


def write_answer_lines(pairs_df: DataFrame, folder: Folder) -> None:
    """Write one answer per line, with newlines escaped.

    Reading the files in name order gives each conversation's lines in reply order. A long conversation can span
    multiple files, so it does not have to fit in a single task.
    """
    answers_df = pairs_df.filter("answer IS NOT NULL").orderBy(
        "conversation_id", "turn_no"
    )
    answers_df.selectExpr(escape_newlines("answer")).write.option(
        "maxRecordsPerFile", _LINES_PER_FILE
    ).text(folder.path)
