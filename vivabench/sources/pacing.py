"""Adaptive rate limiting and retry backoff for remote calls.

Tasks share no state. Each uses additive increase/multiplicative decrease (AIMD): it halves its rate to a service when
throttled and raises it by a fixed step after each served call. This is enough for independent senders to converge on
equal shares of the service's capacity (Chiu and Jain, "Analysis of the Increase and Decrease Algorithms for Congestion
Avoidance in Computer Networks", 1989).
"""

import itertools
import random
import time
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from math import inf

# Upper bound on the delay caused by exponential backoff or rate reduction.
_MAX_BACKOFF_SECONDS = 60.0

# Cap on a task's estimated rate, in calls per second, when it is first throttled.
_MAX_RATE = 1000.0

# Maximum number of served calls needed to recover from one halving of the rate.
_RECOVERY_CALLS = 32

# Above this ratio of throttling events to served calls, the service no longer sustains its previous rate.
_OVERLOAD_RATIO = 0.75


class Clock:
    """Time source for call timestamps and rate limiting. Subclass it to run a job in simulated time."""

    def now(self) -> datetime:
        return datetime.now(timezone.utc)

    def monotonic(self) -> float:
        return time.monotonic()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, retry and batching settings for a job's calls. All durations are in seconds.

    ``rate`` is the cluster-wide limit in calls per second, and ``concurrency`` is the number of calling tasks (None
    lets Spark decide). Results are checkpointed roughly every ``wave_size`` calls, which bounds the work an interrupted
    job can lose (None writes once, at the end).

    The retry delay starts at ``backoff`` and doubles; ``prompt_retry`` skips the first delay. A Retry-After value from
    the service overrides the backoff, but aborts the call if it exceeds ``max_wait``. Delays after throttling are
    extended by a random fraction of up to ``jitter``, so tasks do not all retry at once.

    Throttled attempts do not count against ``retries`` until a service has throttled a task continuously for
    ``patience`` seconds. A service that always throttles therefore costs that time once, rather than once per call.
    """

    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    rate: float | None = None
    concurrency: int | None = 8
    wave_size: int | None = 100_000
    prompt_retry: bool = False
    jitter: float = 0.25
    patience: float = 900.0
    max_wait: float = 3600.0
    clock: Clock = Clock()

    def __post_init__(self):
        if self.rate and not self.concurrency:
            raise ValueError(
                "A rate can only be shared among a fixed number of tasks; set concurrency too."
            )

    def backoff_after(self, attempt: int) -> float:
        """Return the backoff delay after a failed attempt, used when the service does not specify one."""
        if attempt == 1 and self.prompt_retry:
            return 0.0
        return min(
            self.backoff * 2 ** min(attempt - 1, 32),
            max(self.backoff, _MAX_BACKOFF_SECONDS),
        )


class RateLimiter:
    """Applies a task's share of the rate limit, retry backoff and per-service throttling to its sequential calls.

    During an attempt, ``waited`` is how long the task slept before it, and ``due_wait`` is the minimum delay before the
    call's next attempt, or None if it will not be retried.
    """

    def __init__(self, policy: CallPolicy):
        self.policy = policy
        self.waited = 0.0
        self.due_wait = None
        self._interval = policy.concurrency / policy.rate if policy.rate else 0.0
        self._next_call = -inf
        self._lanes = defaultdict(_ServiceRateState)
        self._random = random.Random()
        self._lane = _ServiceRateState()
        self._attempt = 0
        self._tries_left = 0
        self._max_tries = inf

    def tries(self, service: str = "", max_tries: int | None = None) -> Iterator[int]:
        """Yield a call's attempt numbers, starting at 1, sleeping until each attempt is due.

        An attempt counts as failed unless ``served`` or ``throttled`` is called before the iterator is advanced.
        """
        clock, self._lane = self.policy.clock, self._lanes[service]
        self._tries_left, self._max_tries, self.due_wait = (
            self.policy.retries + 1,
            max_tries or inf,
            0.0,
        )
        for self._attempt in itertools.count(1):
            self.waited = max(
                self.due_wait,
                max(self._next_call, self._lane.opens_at) - clock.monotonic(),
            )
            if self.waited > 0:
                clock.sleep(self.waited)
            self._next_call = clock.monotonic() + self._interval
            self._lane.enter(clock.monotonic())
            self._tries_left -= 1
            self._set_due_wait(self.policy.backoff_after(self._attempt))
            yield self._attempt
            if self.due_wait is None:
                return

    def served(self) -> None:
        """Record that the attempt received a final response, whether success or error."""
        self.due_wait = None
        self._lane.speed_up()

    def throttled(self, retry_after: float | None = None) -> None:
        """Record a throttled attempt. The service's optional ``retry_after`` delay also applies to the next call."""
        policy = self.policy
        now = self.policy.clock.monotonic()
        self._lane.slow_down(now)
        if retry_after is not None and retry_after > policy.max_wait:
            self.due_wait = None
            return
        backoff = policy.backoff_after(self._attempt)
        self._lane.held_until = now + (retry_after or backoff) * (
            1 + policy.jitter * self._random.random()
        )
        if (
            retry_after or policy.backoff
        ) and now - self._lane.throttled_since < policy.patience:
            self._tries_left += 1
        self._set_due_wait(backoff if retry_after is None else retry_after)

    def _set_due_wait(self, delay: float) -> None:
        self.due_wait = (
            delay if self._tries_left and self._attempt < self._max_tries else None
        )


class _ServiceRateState:
    """AIMD state for one task's calls to one service. ``rate`` is unlimited until the first throttled call.

    The additive step is based on the highest rate the service has sustained. If it shrank with every halving, a service
    that rejects a few calls at any rate would progressively slow down a long-running task.
    """

    def __init__(self):
        self.rate = inf
        self.held_until = -inf
        self.throttled_since = None
        self._step = 0.0
        self._last_call = -inf
        self._usual_gap = 0.0
        self._sustained = 0.0
        self._stretch_start = -inf
        self._served = 0
        self._throttled = 0

    @property
    def opens_at(self) -> float:
        return max(self.held_until, self._last_call + 1 / self.rate)

    def enter(self, now: float) -> None:
        if self._last_call > -inf and self.throttled_since is None:
            self._usual_gap += (now - self._last_call - self._usual_gap) / 2
        self._last_call = now

    def speed_up(self) -> None:
        self.rate, self.throttled_since = self.rate + self._step, None
        self._served += 1

    def slow_down(self, now: float) -> None:
        """Halve the effective rate, once per sequence of consecutive throttled attempts."""
        if self.throttled_since is None:
            self._measure(now)
            effective_rate = min(self.rate, 1 / max(self._usual_gap, 1 / _MAX_RATE))
            self.rate, self.throttled_since = (
                max(effective_rate / 2, 1 / _MAX_BACKOFF_SECONDS),
                now,
            )
            self._step = max(self.rate, self._sustained / 2) / _RECOVERY_CALLS

    def _measure(self, now: float) -> None:
        """Update the sustained rate, measuring between throttling events so burst capacity does not inflate it."""
        rate = (self._served - 1) / max(
            now - self._stretch_start, self._served / _MAX_RATE
        )
        self._sustained, self._throttled = (
            max(self._sustained, rate),
            self._throttled + 1,
        )
        if self._served >= _RECOVERY_CALLS or self.rate == inf:
            if self._throttled > _OVERLOAD_RATIO * self._served:
                self._sustained = rate
            self._stretch_start, self._served, self._throttled = now, 0, 0
