"""HTTP transport layer. A transport is any callable that maps a request to a response; it runs on the executors."""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from email.utils import parsedate_to_datetime
from urllib.parse import urljoin, urlsplit

from vivabench.functions.sql import to_utc
from vivabench.functions.statuses import (
    RETRY_STATUSES,
    TOO_MANY_REQUESTS,
    UNFOLLOWED_REDIRECT,
)
from vivabench.sources.pacing import RateLimiter

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_SEE_OTHER = 303
_MAX_REDIRECTS = 10
_DEFAULT_PORTS = {"http": 80, "https": 443}


@dataclass(frozen=True)
class Request:
    """An HTTP request. It holds the service name and authentication header name, but never a credential."""

    service: str
    method: str
    url: str
    body: str | None
    auth_header: str | None
    timeout: float


@dataclass(frozen=True)
class Response:
    """An HTTP response with lowercase header names. A transport raises only if it received no response."""

    status: int
    body: str | None
    headers: Mapping[str, str] = field(default_factory=dict)

    def retry_after(self, now: datetime) -> float | None:
        """Return the Retry-After delay in seconds, or None unless the status is retryable and the header is valid.

        An HTTP date is measured from the response's Date header to tolerate clock skew, falling back to ``now``.
        """
        header_value = (
            self.headers.get("retry-after", "").strip()
            if self.status in RETRY_STATUSES
            else ""
        )
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", header_value):
            return float(header_value)
        if retry_at := _parse_http_date(header_value):
            return max(
                (
                    retry_at - (_parse_http_date(self.headers.get("date", "")) or now)
                ).total_seconds(),
                0.0,
            )
        return None

    def throttles(self, now: datetime) -> bool:
        """Return whether the response indicates rate limiting rather than a failure."""
        return self.status == TOO_MANY_REQUESTS or self.retry_after(now) is not None


Transport = Callable[[Request], Response]


class FetchError(RuntimeError):
    """Raised when a service failure would leave a result incomplete."""


class Throttled(FetchError):
    """Raised when a service is rate limiting requests. ``retry_after`` is the requested delay in seconds, if any."""

    def __init__(self, retry_after: float | None = None):
        super().__init__("The service is throttling its callers.")
        self.retry_after = retry_after


class MissingCredentialError(RuntimeError):
    """Raised when a credential is not configured. Retrying cannot help, so it is never treated as a failed request."""


def attempts(
    transport: Transport,
    request: Request,
    rate_limiter: RateLimiter,
    should_retry: Callable[[Response], bool] = lambda response: False,
    max_tries: int | None = None,
) -> Iterator[dict]:
    """Send a request until it gets a non-retryable response or exhausts its retries, yielding one log row per attempt.

    An exception is treated as a connection failure. Only its class is logged, as the message could leak a credential.
    ``should_retry`` identifies responses to retry despite their status. Each row records the wait before the attempt
    (``waited_s``), any delay the service requested (``retry_after_s``), and the wait before the next attempt
    (``due_wait_s``), which is None on the final attempt.
    """
    clock = rate_limiter.policy.clock
    for attempt in rate_limiter.tries(request.service, max_tries):
        row = {
            "attempt": attempt,
            "requested_at": clock.now(),
            "waited_s": rate_limiter.waited,
        }
        start_time = clock.monotonic()
        try:
            response = send(transport, request)
        except MissingCredentialError:
            raise
        except Exception as error:
            row |= {
                "http_status": None,
                "body": None,
                "headers": {},
                "error_text": type(error).__name__,
            }
        else:
            row |= {
                "http_status": response.status,
                "body": response.body,
                "headers": response.headers,
            }
            row["error_text"] = (
                UNFOLLOWED_REDIRECT if response.status in _REDIRECT_STATUSES else None
            )
            if response.status not in RETRY_STATUSES and not should_retry(response):
                rate_limiter.served()
            elif response.throttles(now := clock.now()):
                row["retry_after_s"] = response.retry_after(now)
                rate_limiter.throttled(row["retry_after_s"])
        yield {
            **row,
            "latency_ms": round((clock.monotonic() - start_time) * 1000),
            "due_wait_s": rate_limiter.due_wait,
        }


def send(transport: Transport, request: Request) -> Response:
    """Send a request, following only same-origin redirects so that credentials never reach another origin."""
    response = transport(request)
    for _ in range(_MAX_REDIRECTS):
        if (
            response.status not in _REDIRECT_STATUSES
            or "location" not in response.headers
        ):
            break
        redirect_url = urljoin(request.url, response.headers["location"])
        if _get_origin(redirect_url) != _get_origin(request.url):
            break
        request = replace(request, url=redirect_url)
        if response.status == _SEE_OTHER:
            request = replace(request, method="GET", body=None)
        response = transport(request)
    return response


def _parse_http_date(text: str) -> datetime | None:
    try:
        return to_utc(parsedate_to_datetime(text)) if text else None
    except (ValueError, OverflowError):
        return None


def _get_origin(url: str) -> tuple:
    parts = urlsplit(url)
    return parts.scheme, parts.netloc.lower().removesuffix(
        f":{_DEFAULT_PORTS.get(parts.scheme)}"
    )


def _read_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise MissingCredentialError(
            f"The environment variable {env_var} is not set on the executors."
        )
    return os.environ[env_var]


@dataclass(frozen=True)
class Token:
    """An auth header value read from an executor environment variable, with an optional scheme such as 'Bearer'."""

    variable: str
    scheme: str = ""

    def __call__(self) -> str:
        return f"{self.scheme} {_read_secret(self.variable)}".strip()


@dataclass(frozen=True)
class BasicAuth:
    """An HTTP Basic auth header value built from two executor environment variables."""

    user_variable: str
    secret_variable: str

    def __call__(self) -> str:
        credentials = (
            f"{_read_secret(self.user_variable)}:{_read_secret(self.secret_variable)}"
        )
        return "Basic " + base64.b64encode(credentials.encode()).decode()


class HttpTransport:
    """A transport backed by ``requests``, with one connection pool per task and one credential per service name.

    Redirects are handled by ``send``.
    """

    def __init__(self, credentials: Mapping[str, Callable[[], str]] | None = None):
        self._credentials = dict(credentials or {})
        self._session = None

    def __call__(self, request: Request) -> Response:
        if self._session is None:
            import requests

            self._session = requests.Session()
        headers = {"Accept": "application/json", "Content-Type": "application/json"}
        if request.auth_header and request.service in self._credentials:
            headers[request.auth_header] = self._credentials[request.service]()
        body = None if request.body is None else request.body.encode()
        response = self._session.request(
            request.method,
            request.url,
            data=body,
            headers=headers,
            timeout=request.timeout,
            allow_redirects=False,
        )
        text = response.content.decode("utf-8-sig", errors="replace")
        return Response(
            response.status_code,
            text,
            {name.lower(): value for name, value in response.headers.items()},
        )
