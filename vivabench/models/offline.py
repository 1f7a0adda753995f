"""Two deterministic offline models for dry runs and setup checks. Their outputs carry no semantic meaning."""

import math
import re

import numpy as np

from vivabench.models.inference import TextModel
from vivabench.sources.pacing import CallPolicy

DIMENSIONS = 32

# Python treats the four separator control characters as whitespace, but Unicode does not.
_WORD = re.compile(r"[\S\x1c-\x1f]+")

IN_PROCESS_POLICY = CallPolicy(retries=0, concurrency=None, wave_size=None)


def _code_point_histograms(texts: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    counts = np.bincount(
        text_indices * DIMENSIONS + code_points % DIMENSIONS,
        minlength=len(texts) * DIMENSIONS,
    )
    counts = counts.reshape(len(texts), DIMENSIONS)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def _word_length_logprobs(texts: list[str]) -> list[list[float]]:
    return [
        [-math.log(1 + len(word)) for word in _WORD.findall(text)] for text in texts
    ]


# Embeds a text as an L2-normalized histogram of its code points modulo 32.
CODE_POINT_EMBEDDER = TextModel(
    "code-point-histogram", _code_point_histograms, 512, IN_PROCESS_POLICY
)

# Assigns a log-probability of -ln(1 + n) to a word of n code points.
WORD_LENGTH_SCORER = TextModel(
    "word-length", _word_length_logprobs, 512, IN_PROCESS_POLICY
)
