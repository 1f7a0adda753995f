"""Spark data source for the tracing service that pushes query filters down as search parameters."""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from math import prod
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)

from vivabench.operators.ordering import latest
from vivabench.session import settings
from vivabench.sources.pacing import RateLimiter
from vivabench.sources.trace_service import TraceService
from vivabench.sources.transport import FetchError
from vivabench.storage import materialize

# Observation keys that the service can filter on.
SEARCHABLE_KEYS = (
    "traceId",
    "parentId",
    "type",
    "name",
    "level",
    "userId",
    "version",
    "model",
)

# An IN filter expands to one search per value. Filters that would exceed this many searches are left to Spark.
_MAX_SEARCHES = 32


def read_observations(
    spark: SparkSession, service: TraceService, condition: str | Column = "true"
) -> DataFrame:
    """Return deduplicated observations matching ``condition``, with ``id``, searchable keys and full ``observation``.

    ``=`` and ``IN`` predicates on searchable keys are pushed down to the service. Spark still evaluates the whole
    condition, so a service that ignores a filter affects only performance. Keys without a string value are null. A page
    that is still invalid after retries raises an error. The result is materialized, so later actions repeat no requests.
    """
    source_name = f"trace_observations_{uuid.uuid4().hex}"

    class ObservationDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return f"{', '.join(f'{key} STRING' for key in ('id', *SEARCHABLE_KEYS, 'observation'))}, page_no INT, place INT"

        def reader(self, schema) -> DataSourceReader:
            return _SearchReader(service)

    spark.dataSource.register(ObservationDataSource)
    with settings(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        observations_df = materialize(
            spark.read.format(source_name).load().filter(condition)
        )
    # Deduplicate, because an observation can shift to the next page during pagination.
    return latest(
        observations_df,
        ["id", "IF(id IS NULL, observation, NULL)"],
        ["page_no", "place"],
    ).drop("page_no", "place")


@dataclass
class _PagePartition(InputPartition):
    """Every ``step``-th page of each search, starting at ``first``. ``totals`` holds page counts at planning time."""

    totals: dict[str, int]
    first: int
    step: int


class _SearchReader(DataSourceReader):
    def __init__(self, service: TraceService):
        self._service, self._terms = service, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if (
                isinstance(predicate, (EqualTo, In))
                and predicate.attribute[0] in SEARCHABLE_KEYS
            ):
                values = (
                    {predicate.value}
                    if isinstance(predicate, EqualTo)
                    else set(predicate.value) - {None}
                )
                search_terms = self._terms | {
                    predicate.attribute[0]: values
                    & self._terms.get(predicate.attribute[0], values)
                }
                if prod(map(len, search_terms.values())) <= _MAX_SEARCHES:
                    self._terms = search_terms
        return filters

    def partitions(self) -> list[InputPartition]:
        """Get each search's page count from its first page, then distribute its pages round-robin across partitions."""
        rate_limiter = RateLimiter(self._service.policy)
        keys = sorted(self._terms)
        page_counts = {}
        for values in product(*(sorted(self._terms[key]) for key in keys)):
            query = urlencode(list(zip(keys, values)))
            page_counts[query] = max(self._page(query, 1, rate_limiter)[1], 1)
        max_pages = max(page_counts.values(), default=1)
        num_partitions = min(self._service.policy.concurrency or max_pages, max_pages)
        return [
            _PagePartition(page_counts, first_page, num_partitions)
            for first_page in range(1, num_partitions + 1)
        ]

    def read(self, partition: _PagePartition) -> Iterator[tuple]:
        rate_limiter = RateLimiter(self._service.policy)
        for query, last_planned_page in partition.totals.items():
            page_numbers = range(partition.first, last_planned_page + 1, partition.step)
            for page_no in page_numbers:
                rows, total_pages = self._page(query, page_no, rate_limiter)
                yield from rows
                if total_pages <= page_no:
                    break
            # The task with the last planned page also reads any pages added since planning.
            while last_planned_page in page_numbers and total_pages > page_no:
                rows, total_pages = self._page(
                    query, page_no := page_no + 1, rate_limiter
                )
                yield from rows

    def _page(
        self, query: str, page_no: int, rate_limiter: RateLimiter
    ) -> tuple[list[tuple], int]:
        """Fetch a page and return its rows and the reported page count, which is treated as 0 for an empty page."""
        response = self._service.fetch_page(query, page_no, rate_limiter)
        try:
            payload = (
                json.loads(response["body"])
                if 200 <= response["http_status"] <= 399
                else None
            )
        except (TypeError, ValueError):
            payload = None
        if not isinstance(payload, dict) or not isinstance(payload.get("data"), list):
            raise FetchError(
                f"Page {page_no} of {query!r} is bad: {response['error_text'] or response['http_status']}"
            )
        total_pages = (
            payload["meta"].get("totalPages")
            if isinstance(payload.get("meta"), dict)
            else None
        )
        rows = [
            (
                *(_string_or_none(entry.get(key)) for key in ("id", *SEARCHABLE_KEYS)),
                json.dumps(entry),
                page_no,
                position,
            )
            for position, entry in enumerate(payload["data"])
            if isinstance(entry, dict)
        ]
        return rows, total_pages if type(total_pages) is int and payload["data"] else 0


def _string_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None
