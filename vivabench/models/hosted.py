"""Text models served through the common embedding and completion JSON APIs."""

import json
from operator import itemgetter

from vivabench.models.inference import TextModel
from vivabench.models.windows import WindowSplitter
from vivabench.sources.pacing import CallPolicy
from vivabench.sources.transport import FetchError, Request, Throttled, Transport, send

# HTTP status codes that indicate invalid input.
_INPUT_REJECTED_STATUSES = (400, 413, 422)

# Default size limits per text and per request. Windows overlap by 10%.
MAX_TEXT_BYTES = 8000
MAX_BATCH_BYTES = 250_000


class InputRejectedError(ValueError):
    """Raised when a model rejects one of the input texts."""


def hosted_embedder(
    transport: Transport,
    url: str,
    model: str,
    batch_size: int = 64,
    policy: CallPolicy = CallPolicy(),
    max_text_bytes: int = MAX_TEXT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> TextModel:
    """Create a model for an embedding endpoint, using the transport's credential for the 'embeddings' service."""

    def embed(texts: list[str]) -> list[list[float]]:
        response = _post_json(
            transport, "embeddings", url, {"model": model, "input": texts}, policy
        )
        return [
            item["embedding"]
            for item in sorted(response["data"], key=itemgetter("index"))
        ]

    splitter = WindowSplitter(max_text_bytes, max_text_bytes // 10)
    return TextModel(
        model, embed, batch_size, policy, batch_bytes=max_batch_bytes, windows=splitter
    )


def hosted_scorer(
    transport: Transport,
    url: str,
    model: str,
    batch_size: int = 16,
    policy: CallPolicy = CallPolicy(),
    max_text_bytes: int = MAX_TEXT_BYTES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> TextModel:
    """Create a model that gets token log-probabilities by echoing each text through the 'completions' service.

    The first token is omitted because it has no preceding context and therefore no log-probability.
    """

    def score(texts: list[str]) -> list[list[float]]:
        body = {
            "model": model,
            "prompt": texts,
            "max_tokens": 0,
            "temperature": 0,
            "echo": True,
            "logprobs": 0,
        }
        choices = sorted(
            _post_json(transport, "completions", url, body, policy)["choices"],
            key=itemgetter("index"),
        )
        return [
            [
                value
                for value in choice["logprobs"]["token_logprobs"]
                if value is not None
            ]
            for choice in choices
        ]

    splitter = WindowSplitter(max_text_bytes, max_text_bytes // 10, per_token=True)
    return TextModel(
        model, score, batch_size, policy, batch_bytes=max_batch_bytes, windows=splitter
    )


def _post_json(
    transport: Transport, service: str, url: str, body: dict, policy: CallPolicy
) -> dict:
    response = send(
        transport,
        Request(
            service, "POST", url, json.dumps(body), "Authorization", policy.timeout
        ),
    )
    if response.status in _INPUT_REJECTED_STATUSES:
        raise InputRejectedError(f"The {service} service answered {response.status}.")
    if response.throttles(now := policy.clock.now()):
        raise Throttled(response.retry_after(now))
    if response.status != 200:
        raise FetchError(f"The {service} service answered {response.status}.")
    try:
        return json.loads(response.body)
    except (TypeError, ValueError):
        raise FetchError(
            f"The {service} service answered with something other than JSON."
        ) from None
