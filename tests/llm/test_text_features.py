"""Test classifier features and tree splits against plain Python references. The abusive text is synthetic."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from vivabench.llm import words as word_arrays
from vivabench.llm.boosting import BoostedTrees
from vivabench.llm.quality import compute_document_statistics
from vivabench.llm.toxicity_features import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    NormalizedTexts,
    features,
)

TEXT_FRAGMENTS = """you YOUR tú idiot 1d!ot m0r0n $tupid LOSER “fool” ¡idiota! grzbak grzbol grzbolski slang l0l 2024 a I !!! ?
    sooo * # é --""".split() + [
    " ",
    "\n\n\n",
    "\r\n",
]
WORD_WEIGHTS = {b"slang": 0.9, b"idiot": 0.3}
STEM_WEIGHTS = {b"grzb": 0.5, b"grzbol": 0.7}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        " ".join(
            rng.choices(
                TEXT_FRAGMENTS + generate_text(rng, 30).split(), k=rng.randrange(60)
            )
        )
        for _ in range(60)
    ]
    return [
        *EDGE_CASE_TEXTS[1:],
        *random_texts,
        "\n",
        "\n\n",
        "line\nLINE\nline two two",
    ]


def count_matching_bytes(chars, data):
    return sum(byte in chars.encode() for byte in data)


def abuse_features(text):
    data = bytearray(
        re.sub(rb"\xc2.|\xe2\x80.", lambda match: b" " * len(match[0]), text.encode())
    )
    obfuscated_offsets = set()
    for run in re.finditer(rb"[013457@$!*]+", bytes(data)):
        follows_letter = data[max(run.start() - 1, 0) : run.start()].isalpha()
        precedes_letter = data[run.end() :][:1].isalpha()
        for i in range(*run.span()):
            if (
                precedes_letter
                and (follows_letter or data[i] not in b"!*")
                or follows_letter
                and chr(data[i]).isdigit()
            ):
                data[i] = b"oieastasiu"[b"013457@$!*".index(data[i])]
                obfuscated_offsets.add(i)
    word_matches = list(re.finditer(rb"[A-Za-z0-9\x80-\xff]+", bytes(data)))
    words = [match[0].lower() for match in word_matches]
    n_words = max(len(word_matches), 1)
    n_bytes = len(data) + 1
    stem_weights_by_word = [
        [weight for stem, weight in STEM_WEIGHTS.items() if word[:-1].startswith(stem)]
        for word in words
    ]
    weights = [
        max([WORD_WEIGHTS.get(word, 0), *stem_weights])
        for word, stem_weights in zip(words, stem_weights_by_word)
    ]
    is_insult, is_second_person = (
        [word.decode() in lexicon for word in words]
        for lexicon in (INSULTS, SECOND_PERSON)
    )
    toxic_indices = [i for i in range(len(words)) if is_insult[i] or weights[i]]
    is_obfuscated = [
        bool(obfuscated_offsets & set(range(*match.span()))) for match in word_matches
    ]
    return [
        math.log(1 + len(words)),
        *(
            sum(values) / divisor
            for values in (is_insult, weights)
            for divisor in (1, n_words)
        ),
        *sorted([*weights, 0, 0, 0], reverse=True)[:3],
        sum(is_second_person) / n_words,
        sum(any(is_second_person[max(i - 4, 0) : i + 5]) for i in toxic_indices),
        count_matching_bytes(string.ascii_uppercase, data) / n_bytes,
        sum(len(match[0]) > 1 and match[0][-1:].isupper() for match in word_matches)
        / n_words,
        count_matching_bytes("!?", data) / n_words,
        count_matching_bytes(string.punctuation, data) / n_bytes,
        sum(is_obfuscated) / n_words,
        sum(is_obfuscated[i] for i in toxic_indices),
        len(re.findall(rb"(.)(?=\1\1)", data.lower())) / n_bytes,
        sum(len(word) == 1 for word in words) / n_words,
    ]


def quality_statistics(text):
    data = text.encode()
    words = data.split()
    lines = re.findall(rb"[^\r\n]+", data.lower())
    lower_words = [word.lower() for word in words]
    n_words = max(len(words), 1)
    n_bytes = max(len(b"".join(words)), 1)
    trigrams = [tuple(lower_words[i : i + 3]) for i in range(len(words) - 2)]
    symbol_pattern = rb"""[^A-Za-z0-9\x80-\xff.,;:'"()?\s-]"""
    char_classes = (
        rb"[A-Za-z\x80-\xff]",
        rb"[A-Z]",
        rb"""[.,;:'"()?-]""",
        symbol_pattern,
    )
    word_counts = [
        sum(len(word) <= 3 for word in words),
        sum(word[-1:].isupper() for word in words),
        sum(bool(re.search(symbol_pattern, word[:1] + word[-1:])) for word in words),
        sum(left == right for left, right in pairwise(lower_words)),
        len(lower_words) - len(set(lower_words)),
        max(Counter(lower_words).values(), default=1) - 1,
        len(trigrams) - len(set(trigrams)),
    ]
    ratios = [len(re.findall(pattern, data)) / n_bytes for pattern in char_classes] + [
        count / n_words for count in word_counts
    ]
    ratios.append((len(lines) - len(set(lines))) / max(len(lines), 1))
    sizes = len(words), n_bytes / n_words, n_words / max(len(lines), 1)
    return [*map(math.log1p, sizes), *(math.asin(ratio**0.5) for ratio in ratios)]


@pytest.mark.parametrize("window_bytes", [15, 1 << 20])
def test_abuse_features_match_reference_across_window_sizes(
    texts, monkeypatch, window_bytes
):
    def get_terms(word):
        return NormalizedTexts(pa.array([word])).terms[0].tolist()

    monkeypatch.setattr(word_arrays, "WINDOW_BYTES", window_bytes)
    term_weights = {get_terms(word)[0]: weight for word, weight in WORD_WEIGHTS.items()}
    term_weights |= {
        get_terms(stem + b"x")[-1]: weight for stem, weight in STEM_WEIGHTS.items()
    }
    learned_lexicon = Lexicon(
        np.array(sorted(term_weights), np.uint64),
        np.array([term_weights[term] for term in sorted(term_weights)]),
    )
    actual = features(pa.array(texts), Lexicon.of_words(INSULTS), learned_lexicon)
    assert actual == pytest.approx(np.array(list(map(abuse_features, texts))))
    assert np.ptp(actual, axis=0).all()


def test_quality_statistics(texts):
    assert compute_document_statistics(pa.array(texts)) == pytest.approx(
        np.array(list(map(quality_statistics, texts)))
    )


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 9, (600, 3)).astype(float)
    labels = (
        rng.random(600)
        < (samples[:, 0] > 3) * 0.5 + (samples[:, 1] * samples[:, 2] > 12) * 0.45
    ).astype(int)
    margins = np.full(600, math.log((labels.sum() + 1) / (601 - labels.sum())))

    def score_node(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 2)

    def find_leaves(mask, depth):
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in samples.T
            for threshold in range(8)
        ]
        best_split = max(splits, key=lambda split: sum(map(score_node, split)))
        if not depth or sum(map(score_node, best_split)) < score_node(mask) + 8:
            return [mask]
        return [leaf for child in best_split for leaf in find_leaves(child, depth - 1)]

    for _ in range(6):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        for mask in find_leaves(np.ones(600, bool), 3):
            margins[mask] += 0.2 * gradients[mask].sum() / (hessians[mask].sum() + 2)
    assert BoostedTrees.fit(samples, labels, trees=6).margins(samples) == pytest.approx(
        margins
    )
    assert len(set(margins)) > 4
