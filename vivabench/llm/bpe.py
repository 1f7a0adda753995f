"""Byte-level BPE encoding and decoding for a DataFrame of documents, in a single pass with no shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.llm.bpe_transducer import BpeTransducer
from vivabench.llm.documents import TEXT, pack_rows, stateful_block_udf, unpack_rows
from vivabench.llm.utf8 import Utf8StreamDecoder
from vivabench.llm.word_cache import WordCache
from vivabench.llm.words import flatten_bytes, to_list_array, value_offsets
from vivabench.models.tokens import SPLIT_PATTERN
from vivabench.sinks.files import open_file

MAX_ENCODER_BYTES = 32 << 20

_DECODE_WINDOW = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one Base64 token and its rank per line) and the pre-tokenization pattern."""

    lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file. Its contents are serialized with the job, so executors do not need the file."""
        with open_file(path) as file:
            vocabulary = cls(file.read(), pattern)
        if sum(len(token) == 1 for token in vocabulary.ranks()) != 256:
            raise ValueError(
                f"{path} is no byte-level vocabulary: some byte has no token."
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        entries = (line.rpartition(b" ") for line in self.lines.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in entries}


class Encoder:
    """Splits texts with the vocabulary's pattern and encodes each piece with the transducer.

    The transducer and the word cache share the ``max_bytes`` budget. An encoder is not part of any reference cycle, so
    it is freed as soon as it goes out of scope.
    """

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = MAX_ENCODER_BYTES):
        self._transducer = BpeTransducer(vocabulary.ranks(), max_bytes // 2)
        self._encode_each = partial(
            _encode_each, regex.compile(vocabulary.pattern), self._transducer
        )
        self._cache = (
            WordCache(self._encode_each, max_bytes // 2)
            if vocabulary.pattern == SPLIT_PATTERN
            else None
        )

    @property
    def nbytes(self) -> int:
        """The size in bytes of the caches that grow with the input."""
        return self._transducer.nbytes + (self._cache.nbytes if self._cache else 0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)


def _encode_each(
    pattern: regex.Pattern, transducer: BpeTransducer, texts: pa.Array
) -> pa.ListArray:
    pieces, offsets = [], [0]
    for text in texts.to_numpy(False):
        # ``findall`` is faster, but returns capture groups instead of full matches if the pattern has any.
        matches = (
            (match[0] for match in pattern.finditer(text))
            if pattern.groups
            else pattern.findall(text)
        )
        pieces += map(str.encode, matches)
        offsets.append(len(pieces))
    ids = transducer.encode(pieces)
    return to_list_array(ids.values, value_offsets(ids)[offsets])


class Decoder:
    """Decodes token ids to text. Out-of-vocabulary ids become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {rank: token for token, rank in vocabulary.ranks().items()}
        self._spellings = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)]
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the text completed by each chunk of ids and then flushing any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for ids in chunks:
            token_bytes = self._spellings.take(
                np.minimum(np.asarray(ids, np.int64).view(np.uint64), unknown_id)
            )
            yield utf8_decoder.feed(flatten_bytes(token_bytes)[0].tobytes())
        yield utf8_decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets, texts = value_offsets(id_lists), []
        values = id_lists.flatten().fill_null(-1).to_numpy()
        for ids in np.split(values, offsets[1:-1] - offsets[0]):
            chunks = (
                ids[start : start + _DECODE_WINDOW]
                for start in range(0, len(ids), _DECODE_WINDOW)
            )
            texts.append("".join(self.stream(chunks)))
        return pa.array(texts, pa.string())


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each match of the split pattern independently and without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. If ``decode_again`` is set, the ids are
    also decoded to ``decoded_text`` in the same pass, to verify that the round trip is lossless.

    Letter and number classes follow the Unicode version of ``regex``. A tokenizer built on another version may split
    differently around characters added between the two versions.
    """
    text = F.expr(f"make_valid_utf8({TEXT})")
    if not decode_again:
        return docs.withColumn(
            "token_ids",
            stateful_block_udf("ARRAY<INT>", lambda: Encoder(vocabulary).encode)(text),
        )

    def build_round_trip():
        decoder = Decoder(vocabulary)
        encoder = Encoder(vocabulary)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "text"]
            )

        return round_trip

    round_trip_col = stateful_block_udf(
        "STRUCT<ids: ARRAY<INT>, text: STRING>", build_round_trip
    )(text)
    return unpack_rows(
        pack_rows(docs, round_trip_col.alias("trip")),
        token_ids="trip.ids",
        decoded_text="trip.text",
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    ids = F.expr("coalesce(CAST(token_ids AS ARRAY<BIGINT>), array())")
    return docs.withColumn(
        "decoded_text",
        stateful_block_udf("STRING", lambda: Decoder(vocabulary).decode)(ids),
    )
