"""Split texts that exceed a model's input limit into overlapping windows, then pool the results.

Each window is a separate row, so long texts are distributed across tasks and a rerun retries only the failed windows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.text import fingerprint
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.sources.calls import map_rows

_WINDOW_SCHEMA = (
    "whole_key BINARY, window_no INT, is_context BOOLEAN, weight BIGINT, text STRING"
)

_FIRST_WORD_END = re.compile(rb"(?<=\S)\s")
_LAST_WORD_END = re.compile(rb".*\S(?=\s)", re.DOTALL)

_WEIGHTED_MEAN = """aggregate(parts, array_repeat(0D, size(parts[0].numbers)),
    (mean, part) -> zip_with(mean, part.numbers, (sum, number) -> sum + number * part.weight / weight))"""
_CONCATENATED_TOKENS = "flatten(transform(parts, part -> slice(part.numbers, part.context_size + 1, size(part.numbers))))"


@dataclass(frozen=True)
class WindowSplitter:
    """Splits text into windows of at most ``max_bytes`` UTF-8 bytes, which also caps any byte-level token count.

    Each window repeats up to ``overlap_bytes`` of the previous one as context and ends on a word boundary if possible.
    Vectors are averaged, weighted by the length of each window's new text. With ``per_token``, outputs are instead
    concatenated without the context tokens, so every token is counted once and scored with its preceding context.
    """

    max_bytes: int = 8000
    overlap_bytes: int = 800
    per_token: bool = False

    def __post_init__(self):
        if not 0 <= self.overlap_bytes <= self.max_bytes - 4:
            raise ValueError(
                "A window must have room for a character beyond its overlap."
            )

    def cut(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(context, new_text)`` for each window. Concatenating the ``new_text`` values reproduces the input."""
        data, offset = text.encode(), 0
        while offset < len(data):
            start = max(offset - self.overlap_bytes, 0)
            word_boundary = (
                _FIRST_WORD_END.search(data, start, offset) if start else None
            )
            start = (
                word_boundary.start()
                if word_boundary
                else _find_character_boundary(data, start, 1)
            )
            end = min(start + self.max_bytes, len(data))
            word_boundary = (
                _LAST_WORD_END.match(data, offset, end + 1) if end < len(data) else None
            )
            end = (
                word_boundary.end()
                if word_boundary
                else _find_character_boundary(data, end, -1)
            )
            yield data[start:offset].decode(), data[offset:end].decode()
            offset = end

    def pieces(self, texts: DataFrame) -> DataFrame:
        """Split long texts into one row per model input. A context gets its own row if its tokens must be counted.

        Models tend to reject whitespace-only input, so such contexts are dropped, as are such windows unless the entire
        text is whitespace.
        """

        def split_rows(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                has_content = not row["text"].isspace()
                for window_no, (context, new_text) in enumerate(self.cut(row["text"])):
                    if has_content and (context + new_text).isspace():
                        continue
                    context = "" if context.isspace() else context
                    window = {
                        "whole_key": row["whole_key"],
                        "window_no": window_no,
                        "weight": len(new_text),
                    }
                    yield {**window, "is_context": False, "text": context + new_text}
                    if self.per_token and context:
                        yield {**window, "is_context": True, "text": context}

        return map_rows(
            texts.distinct().selectExpr(f"{fingerprint('text')} AS whole_key", "text"),
            split_rows,
            _WINDOW_SCHEMA,
        )

    def pool(self, chunks: DataFrame, results: DataFrame) -> DataFrame:
        """Pool chunk results into ``numbers`` for each original text, or set ``error_text`` if any chunk failed."""
        keyed_chunks = chunks.selectExpr(
            "* EXCEPT (text)", f"{fingerprint('text')} AS text_key"
        )
        windows = summarize(
            salted_join(
                keyed_chunks,
                results,
                ["text_key"],
                spread_by=["whole_key", "window_no"],
            ),
            ["whole_key", "window_no"],
            weight="max(weight)",
            numbers="first(IF(is_context, NULL, numbers), true)",
            context_size="coalesce(max(IF(is_context, size(numbers), NULL)), 0)",
            error_text="max(error_text)",
        )
        parts = (
            "sort_array(collect_list(struct(window_no, weight, numbers, context_size)))"
        )
        per_text = summarize(
            windows,
            ["whole_key"],
            parts=parts,
            weight="sum(weight)",
            error_text="max(error_text)",
        )
        pool_expr = f"IF(error_text IS NULL, {_CONCATENATED_TOKENS if self.per_token else _WEIGHTED_MEAN}, NULL) AS numbers"
        return per_text.selectExpr("whole_key AS text_key", pool_expr, "error_text")


def _find_character_boundary(data: bytes, offset: int, direction: int) -> int:
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += direction
    return offset
