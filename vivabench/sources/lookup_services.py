"""Call the lookup services and append the results to a response log."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivabench.operators.lookups import (
    PLAN_CATEGORY,
    backlog,
    get_latest_responses,
    filter_students_needing_plan,
)
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.service_health import LOOKUP_RETRIES
from vivabench.operators.service_requests import resolve_endpoints, render_requests
from vivabench.operators.services import Endpoint, Service
from vivabench.sources.calls import IdRange, generate_ids_for_task, map_rows, waves
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.tables import SCHEMAS
from vivabench.sources.transport import Request, Transport, attempts
from vivabench.storage import Folder, empty_table

LOOKUP_POLICY = CallPolicy(retries=LOOKUP_RETRIES)

_LOG_SCHEMA = f"{SCHEMAS['service_responses']}, waited_s DOUBLE, retry_after_s DOUBLE, due_wait_s DOUBLE"
_REQUEST_COLUMNS = ("category", "http_method", "url", "request_body", "auth_header")
_OPTIONAL_COLUMNS_SCHEMA = "request_body STRING, auth_header STRING, student_id STRING, plan_id STRING, max_tries INT"


@dataclass(frozen=True)
class LookupServices:
    """Client for the live lookup services. If ``max_age`` is set, older responses are refetched."""

    transport: Transport
    catalog: dict[str, Endpoint]
    log_path: str
    policy: CallPolicy = LOOKUP_POLICY
    max_age: timedelta | None = None

    def log(self, spark: SparkSession) -> DataFrame:
        """Read all logged attempts in the ``service_responses`` schema, plus the wait time columns."""
        return Folder(spark, self.log_path).read(_LOG_SCHEMA)

    def refresh(
        self, students_df: DataFrame, services: Sequence[Service], as_of: datetime
    ) -> DataFrame:
        """Execute the lookups that have no final response in the log, and return the updated log.

        Plans are fetched first, once for all services that depend on them. Those services are then called even for
        students whose plan is unknown.
        """
        endpoints = resolve_endpoints(services, self.catalog)
        if dependent_endpoints := [
            endpoints[service.category] for service in services if service.needs_plan
        ]:
            pending_plans_df = self._backlog(
                filter_students_needing_plan(students_df, services),
                [Service(PLAN_CATEGORY)],
                as_of,
            )
            self.call(
                pending_plans_df,
                as_of,
                {PLAN_CATEGORY: _resolve_plan_endpoint(dependent_endpoints)},
            )
        self.call(self._backlog(students_df, services, as_of), as_of, endpoints)
        return self.log(students_df.sparkSession)

    def call(
        self,
        pending_df: DataFrame,
        as_of: datetime,
        endpoints: dict[str, Endpoint] | None = None,
    ) -> None:
        """Execute the given lookups and log every attempt.

        ``pending_df`` must have the columns ``category``, ``student_id``, ``plan_id`` and ``plan_json``.
        """
        ids = IdRange.after(
            Folder(pending_df.sparkSession, self.log_path), "response_id", "call_id"
        )
        lookups = pending_df.selectExpr(
            "category", "student_id", "plan_id", "plan_json"
        )
        for wave_df in waves(lookups, ["category", "student_id"], self.policy):
            requests_df = render_requests(wave_df, endpoints or self.catalog, as_of)
            ids = ids.append(
                map_rows(
                    requests_df,
                    partial(_execute_lookups, self.transport, self.policy, ids.first),
                    _LOG_SCHEMA,
                )
            )

    def _backlog(
        self, students_df: DataFrame, services: Sequence[Service], as_of: datetime
    ) -> DataFrame:
        return backlog(
            get_latest_responses(
                students_df, self.log(students_df.sparkSession), services
            ),
            as_of,
            self.max_age,
        )


def make_calls(
    requests_df: DataFrame,
    transport: Transport,
    log: Folder,
    policy: CallPolicy = LOOKUP_POLICY,
) -> DataFrame:
    """Deduplicate requests by ``call_id``, execute those not yet logged, and return the log of all attempts.

    Required columns are ``call_id``, ``category``, ``http_method`` and ``url``. Optional columns are ``request_body``,
    ``auth_header``, ``student_id`` and ``plan_id`` (both only logged), and ``max_tries`` for requests that are unsafe
    to retry freely. A call's attempts are written together, so any call in the log is complete.
    """
    optional_cols_df = empty_table(log.spark, _OPTIONAL_COLUMNS_SCHEMA)
    requests_df = requests_df.unionByName(optional_cols_df, allowMissingColumns=True)
    requests_df = requests_df.selectExpr(
        "BIGINT(call_id) AS call_id",
        *dict.fromkeys([*_REQUEST_COLUMNS, *optional_cols_df.columns]),
    )
    # Attach the null check to url: wrapping call_id would hide its partitioning from Spark and add a shuffle.
    url_col = F.expr(
        "IF(call_id IS NULL, raise_error('Every request needs a call_id.'), url)"
    )
    pending_df = top_n_per_key(
        requests_df.withColumn("url", url_col),
        ["call_id"],
        _REQUEST_COLUMNS,
        1,
        "_rank",
    ).drop("_rank")
    pending_df = pending_df.join(
        log.read(_LOG_SCHEMA).filter("attempt = 1"), "call_id", "left_anti"
    )
    ids = IdRange.after(log, "response_id")
    for wave_df in waves(pending_df, ["call_id"], policy):
        ids = ids.append(
            map_rows(
                wave_df,
                partial(_execute_lookups, transport, policy, ids.first),
                _LOG_SCHEMA,
            )
        )
    return log.read(_LOG_SCHEMA)


def _execute_lookups(
    transport: Transport, policy: CallPolicy, first_id: int, lookups: Iterator[dict]
) -> Iterator[dict]:
    rate_limiter = RateLimiter(policy)
    new_ids = generate_ids_for_task(first_id)
    for lookup in lookups:
        request = Request(*map(lookup.get, _REQUEST_COLUMNS), policy.timeout)
        call_id = next(new_ids)
        for attempt in attempts(
            transport, request, rate_limiter, max_tries=lookup.get("max_tries")
        ):
            yield {
                "call_id": call_id,
                **lookup,
                **attempt,
                "response_id": next(new_ids),
            }


def _resolve_plan_endpoint(dependent_endpoints: Sequence[Endpoint]) -> Endpoint:
    urls = {endpoint.plan_url_template for endpoint in dependent_endpoints}
    if len(urls) > 1 or None in urls:
        raise ValueError(
            "Services that need a plan must name one and the same plan_url_template."
        )
    return Endpoint("GET", urls.pop(), auth_header=dependent_endpoints[0].auth_header)
