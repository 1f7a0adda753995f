"""Dense toxicity features: lexicon matches, proximity to second-person words, capitalization and obfuscation."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vivabench.llm.words import (
    Words,
    to_binary_array,
    byte_lookup_table,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    splitmix64,
    windows,
)

# Common insults and second-person words in English, Spanish, French and German.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb fool fuck idiot imbecile jerk loser moron pathetic scum shit stupid
    cabrón estúpido gilipollas idiota imbécil mierda abruti connard crétin merde salaud arschloch depp scheiße trottel
""".split()
SECOND_PERSON = "you your yours yourself u ur tú tu eres usted vosotros toi vous votre du dich dir dein euch".split()

PROXIMITY_WINDOW_WORDS = 4
STEM_BYTES = (4, 6)

# Leetspeak characters and the letters they represent.
_STAND_INS, _MEANT = b"013457@$!*", b"oieastasiu"

_LETTERS = byte_lookup_table(string.ascii_letters.encode())
_UPPERCASE = byte_lookup_table(string.ascii_uppercase.encode())
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_WORD_BYTES = _LETTERS | byte_lookup_table(
    string.digits.encode() + bytes(range(128, 256))
)
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(_STAND_INS, _MEANT), np.uint8)
_FILTER_BITS = 20


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and word stems in ascending order, each with a positive weight."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_words(cls, words: Iterable[str]) -> Lexicon:
        terms = np.unique(Words(pa.array([" ".join(words)])).hashes)
        return cls(terms, np.ones(len(terms)))

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each hash, or 0 if it is not in the lexicon."""
        candidate_idx = np.flatnonzero(
            self._listed_heads.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
        )
        term_idx = np.searchsorted(self.terms, hashes[candidate_idx], "right") - 1
        weights = np.zeros(len(hashes))
        weights[candidate_idx] = np.where(
            self.terms[term_idx] == hashes[candidate_idx], self.weights[term_idx], 0
        )
        return weights

    @cached_property
    def _listed_heads(self) -> np.ndarray:
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.terms >> 64 - _FILTER_BITS] = True
        return prefix_filter


class NormalizedTexts:
    """A block of texts split into words, with leetspeak such as ``1d10t`` normalized."""

    def __init__(self, texts: pa.Array):
        raw, offsets = flatten_bytes(texts)
        # Append a newline to each text so the rules below cannot match across text boundaries.
        data = np.insert(raw, offsets[1:], ord("\n"))
        offsets = offsets + np.arange(len(offsets))
        _replace_unicode_punctuation(data)
        self._disguises = _find_obfuscated_letters(data)
        data[self._disguises] = _LEETSPEAK_TABLE[data[self._disguises]]
        self.words = Words(to_binary_array(data, offsets), _WORD_BYTES)

    @cached_property
    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """The word and stem hashes used for lexicon lookups, and the source word index of each."""
        words = self.words
        hashes = [words.hashes]
        word_idx = [np.arange(len(words.hashes))]
        for stem_length in STEM_BYTES:
            long_word_idx = np.flatnonzero(words.lengths > stem_length)
            hashes.append(
                splitmix64(
                    hash_spans(
                        words.data,
                        words.starts[long_word_idx],
                        np.full(len(long_word_idx), stem_length),
                    )
                )
            )
            word_idx.append(long_word_idx)
        return np.concatenate(hashes), np.concatenate(word_idx)

    def tally(self, insult_lexicon: Lexicon, learned_lexicon: Lexicon) -> FeatureCounts:
        words, (hashes, word_idx) = self.words, self.terms
        is_insult = insult_lexicon.weigh(words.hashes) > 0
        term_weights = learned_lexicon.weigh(hashes)
        word_weights = np.zeros(len(is_insult))
        np.maximum.at(
            word_weights, word_idx[term_weights > 0], term_weights[term_weights > 0]
        )
        is_hit = is_insult | (word_weights > 0)
        is_obfuscated = np.zeros(len(word_weights), bool)
        is_obfuscated[np.searchsorted(words.starts, self._disguises, "right") - 1] = (
            True
        )
        is_second_person = Lexicon.of_words(SECOND_PERSON).weigh(words.hashes) > 0
        repeat_offsets = np.flatnonzero(
            (words.data[:-2] == words.data[1:-1]) & (words.data[:-2] == words.data[2:])
        )
        sums = {
            "words": words.counts,
            "insults": words.per_text(is_insult),
            "weight": words.per_text(word_weights),
            "addresses": words.per_text(is_second_person),
            "capitals": words.byte_counts @ _UPPERCASE,
            "shouted": words.per_text(
                _UPPERCASE[words.raw[words.ends - 1]] & (words.lengths > 1)
            ),
            "exclamations": words.byte_counts @ byte_lookup_table(b"!?"),
            "marks": words.byte_counts @ _PUNCTUATION,
            "disguised": words.per_text(is_obfuscated),
            "disguised_hits": words.per_text(is_obfuscated & is_hit),
            "stretched": np.diff(
                np.searchsorted(
                    repeat_offsets[words.data[repeat_offsets] != ord("\n")],
                    words.byte_offsets,
                )
            ),
            "spelled_out": words.per_text(words.lengths == 1),
        }
        return FeatureCounts(
            sums,
            np.flatnonzero(is_hit),
            word_weights[is_hit],
            np.flatnonzero(is_second_person),
        )


class FeatureCounts(NamedTuple):
    """Per-text sums, word indices and weights of lexicon ``hits``, and second-person word indices (``addresses``)."""

    sums: dict[str, np.ndarray]
    hits: np.ndarray
    weights: np.ndarray
    addresses: np.ndarray

    def then(self, other: FeatureCounts) -> FeatureCounts:
        """Merge these counts with those from the next window of the same texts."""
        word_offset = self.sums["words"].sum()
        return FeatureCounts(
            {name: total + other.sums[name] for name, total in self.sums.items()},
            np.append(self.hits, word_offset + other.hits),
            np.append(self.weights, other.weights),
            np.append(self.addresses, word_offset + other.addresses),
        )


def features(
    texts: pa.Array, insult_lexicon: Lexicon, learned_lexicon: Lexicon
) -> np.ndarray:
    """Return one feature vector per text. Long texts are processed in windows, which does not affect the result."""
    counts = reduce(
        FeatureCounts.then,
        (
            NormalizedTexts(window).tally(insult_lexicon, learned_lexicon)
            for window in windows(texts)
        ),
    )
    sums = counts.sums
    offsets = lengths_to_offsets(counts.sums["words"])
    n_words = np.maximum(sums["words"], 1)
    n_bytes = np.diff(flatten_bytes(texts)[1]) + 1
    hit_text_idx = np.searchsorted(offsets, counts.hits, "right") - 1
    context_start = np.maximum(
        counts.hits - PROXIMITY_WINDOW_WORDS, offsets[hit_text_idx]
    )
    context_end = np.minimum(
        counts.hits + PROXIMITY_WINDOW_WORDS + 1, offsets[hit_text_idx + 1]
    )
    is_targeted = np.searchsorted(counts.addresses, context_end) > np.searchsorted(
        counts.addresses, context_start
    )
    columns = [
        np.log1p(sums["words"]),
        sums["insults"],
        sums["insults"] / n_words,
        sums["weight"],
        sums["weight"] / n_words,
        *_top_weights_per_text(counts.weights, hit_text_idx, (3, len(texts))),
        sums["addresses"] / n_words,
        np.bincount(hit_text_idx[is_targeted], minlength=len(texts)),
        sums["capitals"] / n_bytes,
        sums["shouted"] / n_words,
        sums["exclamations"] / n_words,
        sums["marks"] / n_bytes,
        sums["disguised"] / n_words,
        sums["disguised_hits"],
        sums["stretched"] / n_bytes,
        sums["spelled_out"] / n_words,
    ]
    return np.column_stack(columns)


def _top_weights_per_text(
    weights: np.ndarray, text_idx: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return the top ``shape[0]`` weights of each text in descending order."""
    weights = weights[np.lexsort([-weights, text_idx])]
    ranks = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    top_weights = np.zeros(shape)
    is_top_k = ranks < shape[0]
    top_weights[ranks[is_top_k], text_idx[is_top_k]] = weights[is_top_k]
    return top_weights


def _find_obfuscated_letters(data: np.ndarray) -> np.ndarray:
    """Return offsets of leetspeak characters between letters, before them (except ! and *) or after (digits only)."""
    candidate_idx = np.flatnonzero(_LEETSPEAK_TABLE.take(data) != data)
    run_ids = candidate_idx - np.arange(len(candidate_idx))
    run_first = candidate_idx[np.searchsorted(run_ids, run_ids)]
    run_last = candidate_idx[np.searchsorted(run_ids, run_ids, "right") - 1]
    follows_letter = _LETTERS[data[run_first - 1]]
    precedes_letter = _LETTERS[data[run_last + 1]]
    is_digit = _WORD_BYTES[data[candidate_idx]]
    can_start_word = ~byte_lookup_table(b"!*")[data[candidate_idx]]
    return candidate_idx[
        precedes_letter & (follows_letter | can_start_word) | follows_letter & is_digit
    ]


def _replace_unicode_punctuation(data: np.ndarray) -> None:
    """Replace U+0080-U+00BF and U+2000-U+203F (inverted marks, curly quotes, dashes, wide spaces) with spaces."""
    latin1_idx = np.flatnonzero(data == 0xC2)
    general_punct_idx = np.flatnonzero(data == 0xE2)
    general_punct_idx = general_punct_idx[data[general_punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [
                latin1_idx,
                latin1_idx + 1,
                general_punct_idx,
                general_punct_idx + 1,
                general_punct_idx + 2,
            ]
        )
    ] = ord(" ")
