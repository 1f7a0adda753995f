"""Streaming replication of a continuous trace export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivabench.operators.traces import current_versions
from vivabench.sources.tables import SCHEMAS
from vivabench.storage import Folder
from vivabench.streaming.runner import start_stream
from vivabench.streaming.tables import MergeOnReadTable


class TraceMirror:
    """Maintains the latest version of each observation. A late-arriving older version never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self._folder = Folder(spark, folder)
        self._table = MergeOnReadTable(
            self._folder / "observations",
            SCHEMAS["trace_observations"],
            current_versions,
        )

    def start(
        self, observations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over exported observations."""
        return start_stream(observations, self.load_batch, self._folder, interval)

    def observations(self) -> DataFrame:
        """Return the latest version of each observation received so far."""
        return self._table.read()

    def load_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the latest version of each observation in a micro-batch."""
        self._table.upsert(current_versions(batch))
