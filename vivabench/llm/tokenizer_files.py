"""Encode texts as token ids using a ``tokenizer.json`` file and the ``tokenizers`` library."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vivabench.llm.documents import BlockFunction
from vivabench.llm.word_cache import MAX_CACHE_BYTES, WordCache
from vivabench.llm.words import flatten_bytes, to_list_array
from vivabench.sinks.files import open_file

# Matches a word of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Byte-level vocabularies remap bytes that are not visible Latin-1 characters to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


def read_tokenizer(
    path: str, special_as_text: bool = False, cache_bytes: int = MAX_CACHE_BYTES
) -> Callable[[], BlockFunction]:
    """Return a factory for per-task encoders that tokenize whole texts without adding special tokens.

    The file contents are shipped to the executors. A special token string in the input is encoded as that token unless
    ``special_as_text`` is set.
    """
    with open_file(path) as file:
        return partial(_start, file.read().decode(), special_as_text, cache_bytes)


def read_token_bytes(path: str) -> list[bytes]:
    """Return the byte sequence for each token id of a byte-level tokenizer."""
    with open_file(path) as file:
        vocabulary = Tokenizer.from_buffer(file.read()).get_vocab()
    unicode_to_byte = {
        chr(code_point): bytes([byte])
        for byte, code_point in enumerate(_BYTE_TO_UNICODE.tolist())
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = b"".join(
            unicode_to_byte.get(char) or char.encode() for char in token
        )
    return token_bytes


def _start(definition: str, special_as_text: bool, cache_bytes: int) -> BlockFunction:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text

    def encode_uncached(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not is_byte_level:
        return encode_uncached
    cache = WordCache(partial(_encode_words, tokenizer), cache_bytes)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(texts: pa.Array) -> pa.ListArray:
        """Encode using the word cache, except for texts with added tokens, which may span a word boundary."""
        block_bytes = flatten_bytes(texts)[0].tobytes()
        is_cacheable = np.ones(len(texts), bool)
        for token in (token for token in added_tokens if token.encode() in block_bytes):
            is_cacheable &= ~pc.match_substring(texts, token).to_numpy(False)
        if is_cacheable.all():
            return cache.encode(texts)
        id_lists = pa.concat_arrays(
            [
                encode_uncached(texts.filter(~is_cacheable)),
                cache.encode(texts.filter(is_cacheable)),
            ]
        )
        return id_lists.take(is_cacheable.argsort(kind="stable").argsort())

    return encode


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words by calling the model directly on each piece, which is much cheaper than building an ``Encoding``."""
    data, offsets = flatten_bytes(words)
    byte_level_words = (
        np.insert(_BYTE_TO_UNICODE.take(data), offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split(" ")
    )
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    ids = []
    token_offsets = [0]
    for i, is_single_piece in enumerate(
        pc.match_substring_regex(words, _SINGLE_PIECE_PATTERN).to_numpy(False).tolist()
    ):
        if is_single_piece:
            ids += [token.id for token in tokenize(byte_level_words[i])]
        else:
            ids += [
                token.id
                for piece, _ in pre_tokenize(words[i].as_py())
                for token in tokenize(piece)
            ]
        token_offsets.append(len(ids))
    return to_list_array(np.array(ids, np.int32), np.array(token_offsets))
