"""Tokenizers paired with the byte sequence of each token, as required for token alignment."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vivabench.llm.documents import BlockFunction
from vivabench.llm.tokenizer_files import read_token_bytes, read_tokenizer
from vivabench.llm.word_cache import WordCache
from vivabench.llm.words import to_binary_array, flatten_bytes, value_offsets
from vivabench.sinks.files import open_file

# Each task runs two tokenizers, each with its own word cache.
_CACHE_BYTES = 48 << 20

_TOKENS_SPELLED_AT_ONCE = 1 << 18

# SentencePiece's symbol for a space.
_SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class SpelledTokenizer:
    """A tokenizer and its token bytes. ``start`` creates a per-task encoder for empty or space-prefixed texts."""

    start: Callable[[], BlockFunction]
    spellings: pa.BinaryArray

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        lengths = pc.binary_length(self.spellings).to_numpy()[ids]
        return lengths.cumsum(dtype=np.int32, out=lengths)

    def spells(self, id_lists: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Check whether each text's tokens decode to its exact bytes. Long texts are compared in chunks."""
        ids, token_offsets, (text_bytes, text_offsets) = (
            id_lists.values,
            value_offsets(id_lists),
            flatten_bytes(texts),
        )
        is_lossless = np.ones(len(texts), bool)
        compare_start = 0
        for chunk_start in range(0, len(ids) or 1, _TOKENS_SPELLED_AT_ONCE):
            chunk_end = min(chunk_start + _TOKENS_SPELLED_AT_ONCE, len(ids))
            decoded, byte_offsets = flatten_bytes(
                self.spellings.take(ids[chunk_start:chunk_end])
            )
            decoded_offsets = byte_offsets[
                token_offsets.clip(chunk_start, chunk_end) - chunk_start
            ]
            # If a text continues into the next chunk, compare only the bytes decoded so far.
            partial_idx = np.searchsorted(token_offsets, chunk_end, "right") - 1
            compare_end = (
                max(text_offsets[partial_idx], compare_start)
                + len(decoded)
                - decoded_offsets[partial_idx]
            )
            compare_end = min(
                compare_end, text_offsets[min(partial_idx + 1, len(texts))]
            )
            expected = to_binary_array(
                text_bytes, text_offsets.clip(compare_start, compare_end)
            )
            is_lossless &= pc.equal(
                to_binary_array(decoded, decoded_offsets), expected
            ).to_numpy(False)
            compare_start = compare_end
        return is_lossless


def load_byte_level_tokenizer(path: str) -> SpelledTokenizer:
    """Load a byte-level ``tokenizer.json`` file. Special token strings in the input are encoded as plain text."""
    encoder_factory = read_tokenizer(
        path, special_as_text=True, cache_bytes=_CACHE_BYTES
    )
    return SpelledTokenizer(
        encoder_factory, pa.array(read_token_bytes(path), pa.binary())
    )


def load_sentencepiece_tokenizer(path: str) -> SpelledTokenizer:
    """Load a SentencePiece model, which must add a prefix space. The file contents are shipped to the executors."""
    with open_file(path) as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(piece_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.vocab_size()))
        )
    ]
    if not token_bytes[processor.encode("a")[0]].startswith(b" "):
        raise ValueError(f"The model in {path} puts no space before a text.")
    spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)
    return SpelledTokenizer(
        partial(_build_sentencepiece_encoder, model, spans_words),
        pa.array(token_bytes, pa.binary()),
    )


def _build_sentencepiece_encoder(model: bytes, spans_words: bool) -> BlockFunction:
    processor = SentencePieceProcessor(model_proto=model)

    def encode(prefixed_texts: pa.Array) -> pa.ListArray:
        texts = pc.utf8_slice_codeunits(prefixed_texts, 1).to_numpy(False).tolist()
        return pa.array(
            processor.encode(texts, num_threads=1) if texts else [],
            pa.list_(pa.int32()),
        )

    return (
        encode
        if spans_words
        else WordCache(encode, _CACHE_BYTES, _is_space_run_start).encode
    )


def _is_space_run_start(
    before: np.ndarray, at: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Flag the start of each run of spaces, a safe split point if pieces contain only leading spaces."""
    return (
        (at == ord(" ")) & (before != ord(" ")) & (before != _SPACE_MARKER.encode()[-1])
    )
