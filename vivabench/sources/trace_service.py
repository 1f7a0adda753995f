"""Search the tracing service and fetch the matching observations."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vivabench.functions.json_values import DOCUMENT, parse_json
from vivabench.functions.statuses import succeeded
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import latest
from vivabench.operators.skew import salted_join
from vivabench.sources.calls import IdRange, map_rows, waves
from vivabench.sources.pacing import CallPolicy, RateLimiter
from vivabench.sources.transport import Request, Transport, attempts
from vivabench.storage import Folder, materialize, materialize_with_metrics, scratch

_FETCH_SCHEMA = """search_id BIGINT, query STRING, page_no INT, http_status INT, error_text STRING, reply_id STRING,
    body STRING"""
_PAGES_SCHEMA = f"{_FETCH_SCHEMA}, size INT, total_pages BIGINT, run_no BIGINT"
_HAS_NEXT_PAGE = "size > 0 AND total_pages > page_no"
_SEARCH_KEY = ["search_id", "query"]

# Each round fetches up to this multiple of the last page number, so an inflated page total wastes few requests.
_PAGE_LOOKAHEAD = 32


@dataclass(frozen=True)
class SearchResult:
    """The fetched pages and each search's ``last_page``, where sequential pagination would stop."""

    pages: DataFrame
    ends: DataFrame

    @property
    def broken(self) -> DataFrame:
        """The searches that ended on a missing or invalid page, with that page's number and status."""
        last_page_columns = (
            "last_page.page_no",
            "last_page.http_status",
            "last_page.error_text",
        )
        return self.ends.filter("last_page.size IS NULL").select(
            "search_id", *last_page_columns
        )

    @property
    def observations(self) -> DataFrame:
        """The observations returned by each search, with a flag for whether the search is ``complete``.

        An observation can shift to the next page during pagination, so deduplication keeps its last occurrence.
        """
        pages_df = salted_join(
            self.pages.filter("size > 0"),
            self.ends,
            ["search_id"],
            spread_by=["page_no"],
            wide=True,
        )
        ids_expr = DOCUMENT["data"].cast("ARRAY<STRUCT<id: BINARY, traceId: BINARY>>")
        entries_expr = f"zip_with({ids_expr}, from_json(body, 'data ARRAY<STRING>').data, (ids, written) -> struct(ids, written))"
        entries_df = parse_json(
            pages_df.filter("page_no <= last_page.page_no"), "body"
        ).selectExpr(
            "search_id",
            "page_no",
            "reply_id",
            "last_page",
            f"posexplode({entries_expr}) AS (place, entry)",
        )
        observations_df = entries_df.filter("entry.ids IS NOT NULL").selectExpr(
            "search_id",
            "STRING(entry.ids.id) AS observation_id",
            "page_no",
            "reply_id",
            "STRING(entry.ids.traceId) AS trace_id",
            "entry.written AS observation",
            "last_page.size IS NOT NULL AS complete",
            "place",
        )
        dedup_keys = [
            "search_id",
            "observation_id",
            "IF(observation_id IS NULL, observation, NULL)",
        ]
        return latest(observations_df, dedup_keys, ["page_no", "place"]).drop("place")


@dataclass(frozen=True)
class TraceService:
    """Client for a service that responds to ``GET url?query&page=n`` with ``{"data": [...], "meta": {"totalPages": n}}``.

    ``reply_header`` is the header that carries the response ID, if the service sends one. If ``log_path`` is set, pages
    are persisted there and a rerun resumes each search, fetching only the pages that are missing or failed.
    """

    transport: Transport
    url: str
    policy: CallPolicy = CallPolicy(wave_size=None)
    auth_header: str = "Authorization"
    reply_header: str = "x-request-id"
    log_path: str | None = None

    def search(self, searches_df: DataFrame) -> SearchResult:
        """Run each search, given as a ``search_id`` and a URL ``query``. A failed search does not stop the others.

        A search continues while its pages are non-empty and report that more pages follow. Those pages are fetched in
        parallel, so a long search is distributed across tasks.
        """
        spark, searches_df = (
            searches_df.sparkSession,
            searches_df.select(_SEARCH_KEY).distinct(),
        )
        log_folder = (
            Folder(spark, self.log_path) if self.log_path else scratch(spark) / "pages"
        )
        run_no = IdRange.after(log_folder, "run_no").first
        searches_df = materialize(searches_df) if run_no > 1 else searches_df

        def read_logged_pages() -> DataFrame:
            log_df = log_folder.read(_PAGES_SCHEMA).filter(
                f"size IS NOT NULL OR run_no = {run_no}"
            )
            return (
                salted_join(
                    log_df, searches_df, _SEARCH_KEY, "left_semi", spread_by=["page_no"]
                )
                if run_no > 1
                else log_df
            )

        pending_df = (
            _outstanding(searches_df, read_logged_pages())
            if run_no > 1
            else searches_df.selectExpr("*", "1 AS page_no")
        )
        page_expr = "struct(page_no, size, total_pages, query, http_status, error_text)"
        while True:
            for batch_df in waves(pending_df, ["search_id", "page_no"], self.policy):
                fetched_df = map_rows(
                    batch_df, self._fetch_pages, _FETCH_SCHEMA, batch_rows=16
                )
                count_exprs = (
                    f"{DOCUMENT['data'].length} AS size",
                    f"{DOCUMENT['meta']['totalPages'].integer} AS total_pages",
                )
                parsed_df = parse_json(
                    fetched_df, f"IF({succeeded('http_status')}, body, NULL)"
                )
                log_folder.append(
                    parsed_df.selectExpr(
                        *fetched_df.columns, *count_exprs, f"{run_no}L AS run_no"
                    )
                )
            pages_df = read_logged_pages()
            terminal_page_expr = f"min(IF({_HAS_NEXT_PAGE}, NULL, {page_expr}))"
            last_page_expr = f"coalesce({terminal_page_expr}, max({page_expr}))"
            last_pages_df = summarize(
                pages_df,
                ["search_id"],
                last_page=last_page_expr,
                is_open=f"{terminal_page_expr} IS NULL",
            )
            last_pages_df, metrics = materialize_with_metrics(
                last_pages_df, open="is_open"
            )
            if not metrics["open"]:
                return SearchResult(pages_df, last_pages_df)
            max_page_expr = f"INT(least(last_page.total_pages, last_page.page_no * {_PAGE_LOOKAHEAD}L))"
            next_pages_expr = (
                f"explode(sequence(last_page.page_no + 1, {max_page_expr})) AS page_no"
            )
            pending_df = last_pages_df.filter("is_open").selectExpr(
                "search_id", "last_page.query", next_pages_expr
            )

    def fetch_page(self, query: str, page_no: int, rate_limiter: RateLimiter) -> dict:
        """Fetch one page and return the log row of its final attempt."""
        url = f"{self.url}?{query}{'&' if query else ''}page={page_no}"
        request = Request(
            "traces", "GET", url, None, self.auth_header, self.policy.timeout
        )
        *_, last_attempt = attempts(self.transport, request, rate_limiter)
        return {
            **last_attempt,
            "reply_id": last_attempt["headers"].get(self.reply_header),
        }

    def _fetch_pages(self, pages: Iterator[dict]) -> Iterator[dict]:
        rate_limiter = RateLimiter(self.policy)
        return (
            {**page, **self.fetch_page(page["query"], page["page_no"], rate_limiter)}
            for page in pages
        )


def _outstanding(searches_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return the missing pages up to each search's cursor: its final page if known, else its highest fetched page."""
    cursors_df = summarize(
        fetched_df,
        _SEARCH_KEY,
        cursor=f"coalesce(min(IF({_HAS_NEXT_PAGE}, NULL, page_no)), max(page_no))",
    )
    pages_expr = "explode(sequence(1, coalesce(cursor, 1))) AS page_no"
    expected_df = searches_df.join(cursors_df, _SEARCH_KEY, "left").selectExpr(
        *_SEARCH_KEY, pages_expr
    )
    return expected_df.join(fetched_df, [*_SEARCH_KEY, "page_no"], "left_anti")
