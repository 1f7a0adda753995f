"""Byte-pair encoding (BPE) tokenization."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pre-tokenization pattern for byte-level BPE: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: a file of base64 tokens with their ranks, and the pre-tokenization pattern."""

    path: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def installed(
        cls, name: str = "byte_bpe_50k", directory: str | None = None
    ) -> "Vocabulary":
        """Return the vocabulary for a rank file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(f"{directory or os.environ['TOKENIZER_DIR']}/{name}.tiktoken")


def _load_encoding(file_name: str, pattern: str):
    """Load an encoding from SparkFiles. It has no special tokens, so text resembling one is encoded as plain text."""
    import tiktoken

    entries = map(
        bytes.split, Path(SparkFiles.get(file_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        file_name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def with_token_ids(df: DataFrame, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full text. The vocabulary is shipped to the executors and loaded once per task."""
    df.sparkSession.sparkContext.addFile(vocabulary.path)

    @F.arrow_udf("ARRAY<INT>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _load_encoding(Path(vocabulary.path).name, vocabulary.pattern)
        for texts in batches:
            ids = [
                None if text is None else encoding.encode_ordinary(text)
                for text in texts.to_pylist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    return df.withColumn("token_ids", encode(text_col))
