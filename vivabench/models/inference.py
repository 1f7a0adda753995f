"""Batch inference over the distinct texts in a DataFrame, with results cached across runs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame

from vivabench.functions.sql import listed
from vivabench.functions.statuses import RETRY_STATUSES, TOO_MANY_REQUESTS
from vivabench.functions.text import fingerprint
from vivabench.models.windows import WindowSplitter
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import latest
from vivabench.operators.samples import TEXT_FIELDS
from vivabench.operators.skew import salted_join
from vivabench.sources.calls import map_rows, waves
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.transport import FetchError, MissingCredentialError, Throttled
from vivabench.storage import Folder, materialize_with_metrics, together

_STORE_SCHEMA = "text_key BINARY, numbers ARRAY<DOUBLE>, error_text STRING"


@dataclass(frozen=True)
class TextModel:
    """A model that maps each text in a batch to a list of numbers, such as an embedding or token log-probabilities.

    Results are cached under ``name``, so use a new name whenever the model changes. The exception types in ``outages``
    mean the service is unavailable or throttling; other errors are attributed to a text in the batch. Batches are
    limited to ``batch_size`` texts and ``batch_bytes``, although a single text may exceed the byte limit. Set
    ``windows`` for models with a maximum input length.
    """

    name: str
    call: Callable[[list[str]], Sequence[Sequence[float]]]
    batch_size: int = 64
    policy: CallPolicy = CallPolicy()
    outages: tuple[type[Exception], ...] = (FetchError, OSError)
    batch_bytes: int = 1 << 20
    windows: WindowSplitter | None = None

    def results(self, store: Folder) -> DataFrame:
        """Read the cached results, keyed by text fingerprint. Failed calls have a non-null ``error_text``."""
        return self._folder(store).read(_STORE_SCHEMA)

    def run(self, texts: DataFrame, store: Folder) -> DataFrame:
        """Run inference on each distinct ``text`` with no cached result, and return each text's result or error."""
        if not self.windows:
            return self._run_whole(texts, store)
        texts = texts.select("text")
        is_long = f"(octet_length(text) > {self.windows.max_bytes}) IS TRUE"
        chunks, counts = materialize_with_metrics(
            self.windows.pieces(texts.filter(is_long)), pieces="1"
        )
        if not counts["pieces"]:
            return self._run_whole(texts, store)
        results = self._run_whole(
            texts.filter(f"NOT {is_long}").union(chunks.select("text")), store
        )
        long_text_keys = chunks.selectExpr("whole_key AS text_key")
        return results.join(long_text_keys, "text_key", "left_anti").union(
            self.windows.pool(chunks, results)
        )

    def _run_whole(self, texts: DataFrame, store: Folder) -> DataFrame:
        cached = self.results(store).filter("error_text IS NULL")
        distinct_texts = (
            texts.selectExpr("text")
            .distinct()
            .selectExpr(f"{fingerprint('text')} AS text_key", "text")
        )
        for wave in waves(
            distinct_texts.join(cached, "text_key", "left_anti"),
            ["text_key"],
            self.policy,
        ):
            self._folder(store).append(
                map_rows(wave, self._call_in_batches, _STORE_SCHEMA, batch_rows=2048)
            )
        results = self.results(store)
        successes = results.filter("error_text IS NULL")
        errors = results.filter("error_text IS NOT NULL")
        return successes.union(
            latest(errors, ["text_key"], ["error_text"]).join(
                successes, "text_key", "left_anti"
            )
        )

    def _folder(self, store: Folder) -> Folder:
        return store / f"model-{quote(self.name, safe='')}"

    def _call_in_batches(self, rows: Iterator[dict]) -> Iterator[dict]:
        limiter = RateLimiter(self.policy)
        batch = []
        buffered_bytes = 0
        for row in rows:
            text_bytes = len((row["text"] or "").encode())
            if batch and (
                len(batch) == self.batch_size
                or buffered_bytes + text_bytes > self.batch_bytes
            ):
                yield from self._call_batch(batch, limiter)
                batch, buffered_bytes = [], 0
            batch.append(row)
            buffered_bytes += text_bytes
        if batch:
            yield from self._call_batch(batch, limiter)

    def _call_batch(self, batch: list[dict], limiter: RateLimiter) -> list[dict]:
        """Call the model, retrying outages per the policy and bisecting rejected batches to isolate invalid texts."""
        for _ in limiter.tries():
            try:
                results = zip(
                    batch, self.call([row["text"] for row in batch]), strict=True
                )
                limiter.served()
                return [
                    {**row, "numbers": np.asarray(output, np.float64).ravel()}
                    for row, output in results
                ]
            except MissingCredentialError:
                raise
            except Exception as error:
                error_text, status = type(error).__name__, getattr(
                    error, "status_code", None
                )
                if isinstance(error, Throttled) or status == TOO_MANY_REQUESTS:
                    limiter.throttled(getattr(error, "retry_after", None))
                if (
                    isinstance(error, (Throttled, *self.outages))
                    or status in RETRY_STATUSES
                ):
                    continue
            if len(batch) == 1:
                break
            middle = len(batch) // 2
            return self._call_batch(batch[:middle], limiter) + self._call_batch(
                batch[middle:], limiter
            )
        return [{**row, "error_text": error_text} for row in batch]


def apply_model(
    samples: DataFrame,
    fields: Sequence[str],
    model: TextModel,
    store: Folder,
    keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return one row per sample and ``field_name`` with the model output in ``numbers``, or ``error_text`` on failure.

    ``keys`` lists the columns that identify a sample. ``samples`` is read twice, so it should be materialized.
    Duplicate texts such as canned answers are sent to the model once, and the join back is salted to handle the skew.
    """
    stack_args = listed(f"'{name}', {name}" for name in fields)
    texts = samples.selectExpr(
        *keys, f"stack({len(fields)}, {stack_args}) AS (field_name, text)"
    )
    text_refs = texts.selectExpr(
        *keys, "field_name", f"{fingerprint('text')} AS text_key"
    )
    return salted_join(
        text_refs, model.run(texts, store), ["text_key"], "left", spread_by=keys
    ).drop("text_key")


def model_outputs(
    samples: DataFrame,
    embedder: TextModel,
    scorer: TextModel,
    store: Folder,
    keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return each sample's three embeddings, the token log-probabilities of its answer, and any ``failures``."""
    embeddings, logprobs = together(
        samples.sparkSession,
        lambda: apply_model(samples, TEXT_FIELDS, embedder, store / "embeddings", keys),
        lambda: apply_model(samples, TEXT_FIELDS[:1], scorer, store / "logprobs", keys),
    )
    sources = {
        "actual_embedding": "actual_response",
        "expected_embedding": "expected_response",
        "context_embedding": "context",
        "token_logprobs": "tokens",
    }
    outputs = embeddings.unionByName(
        logprobs.selectExpr(*keys, "'tokens' AS field_name", "numbers", "error_text")
    )
    columns = {
        column: f"first(IF(field_name = '{name}', numbers, NULL), true)"
        for column, name in sources.items()
    }
    failures_expr = (
        "collect_list(IF(error_text IS NULL, NULL, struct(field_name, error_text)))"
    )
    return summarize(outputs, keys, **columns, failures=failures_expr)
