"""SQL predicates that classify HTTP status codes. A null status indicates a connection failure."""

from vivabench.functions.sql import is_in

# Transient errors for which a retry may succeed.
RETRY_STATUSES = (429, 500, 502, 503, 504)
TOO_MANY_REQUESTS = 429

# Error recorded when a live call ends on a redirect. The call counts as failed regardless of its status code.
UNFOLLOWED_REDIRECT = "UnfollowedRedirect"


def succeeded(status: str) -> str:
    """Check whether the status is 2xx or 3xx; never null."""
    return f"({status} IS NOT NULL AND {status} >= 200 AND {status} <= 399)"


def exactly_ok(status: str) -> str:
    """Check whether the status is exactly 200; never null."""
    return f"({status} <=> 200)"


def is_retryable(status: str) -> str:
    """Check whether the status indicates a connection failure or a transient error; never null."""
    return f"({status} IS NULL OR {is_in(status, RETRY_STATUSES)})"
