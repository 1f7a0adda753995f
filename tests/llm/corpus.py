"""Small synthetic text corpora for tests."""

import random

from tests.helpers import frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "two words",
    "Two\tWORDS",
    "﻿mark, nul \0 and ÁÉÍ ñ İ ß ΟΔΟΣ.Α",
    "日本語のテキスト 👩‍👩‍👧 é \U0001d11e",
    "it's we'll 'tis I'M don't  '  's\n\n\n  indented   wide 　 \x1c\x85 end  ",
    "<|endoftext|> stands in<|endoftext|>the text 12345 6.78",
    "x" * 3000,
]

# Names that collide with the operators' output or temporary columns, plus two that need quoting.
COLLIDING_COLUMNS = """row score predicted size copies kept token_ids spans sketch digest text_sha256 rank task draw node
    group tile source_key row_key mentions text_key _salt a.b""".split() + [
    "two `words`"
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = "ta re mi lo ku sen dar pol vi ne ö é".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        return word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None, partitions=3):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [None] * len(texts)
    rows = [
        (doc_id, text, None, source, None)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def add_colliding_columns(docs_df):
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as the value."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in COLLIDING_COLUMNS)
    )


def assert_colliding_columns_preserved(rows, *overwritten_columns):
    assert all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten_columns
    )


def collect_sorted_by_id(df):
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )
