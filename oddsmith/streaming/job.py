"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmith.sources.filesystem import scratch_scope


class StreamingJob(ABC):
    """Passes each micro-batch of ``stream`` to ``store`` and checkpoints progress under ``output_folder``."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, output_folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output_folder = output_folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a restart, Spark may replay the last batch with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        return (
            self.stream.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()
