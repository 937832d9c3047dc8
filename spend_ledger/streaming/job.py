"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Passes each micro-batch of `stream_df` to `apply`, storing the checkpoint and tables under `base_dir`.

    Spark replays an interrupted micro-batch on restart, so `apply` must be idempotent.
    """

    def __init__(
        self, stream_df: DataFrame, base_dir: str, output_mode: str = "append"
    ) -> None:
        self._writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{base_dir}/checkpoint"
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `"1 minute"`). If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self._writer.foreachBatch(self.apply).trigger(**trigger).start()

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()
