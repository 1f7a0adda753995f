"""Execute a table of prepared requests against services that may fail or throttle."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from vivabench.operators.service_health import get_failed_calls, build_throttling_report
from vivabench.sources.lookup_services import LOOKUP_POLICY, make_calls
from vivabench.sources.pacing import CallPolicy, Clock
from vivabench.sources.transport import Transport
from vivabench.storage import Folder, VersionedOutput, together, write_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupResult:
    """All attempts so far with their timing and waits, the ``failed`` calls, and the ``throttling`` cost per service."""

    run: Folder
    tries: DataFrame
    failed: DataFrame
    throttling: DataFrame


def run_lookups(
    requests: DataFrame,
    transport: Transport,
    output: str | Folder,
    rate: float | None = None,
    clock: Clock | None = None,
    policy: CallPolicy = LOOKUP_POLICY,
) -> LookupResult:
    """Execute requests in the ``make_calls`` input format, always respecting the retry delay a service asks for.

    ``rate`` (cluster-wide calls per second) and ``clock`` override the policy's values. Attempts are persisted in
    ``output/tries``, so a rerun makes only the unfinished calls. A failed call does not stop the others.
    """
    root = Folder(requests.sparkSession, output)
    policy = replace(policy, rate=rate or policy.rate, clock=clock or policy.clock)
    attempts = make_calls(requests, transport, root / "tries", policy)
    with VersionedOutput(root.spark, root).publish() as run:
        (failed_calls, metrics), throttling_report = together(
            root.spark,
            lambda: write_with_metrics(
                run / "failed", get_failed_calls(attempts), calls="1"
            ),
            lambda: (run / "throttling").write(build_throttling_report(attempts)),
        )
    if metrics["calls"]:
        logger.warning("%d lookups failed; see %s/failed.", metrics["calls"], run)
    return LookupResult(run, attempts, failed_calls, throttling_report)
