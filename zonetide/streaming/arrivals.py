"""File stream reader and a handle for running and reading incrementally maintained views."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonetide.sources.tables import SCHEMAS

Result = TypeVar("Result")


def read_file_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


@dataclass(frozen=True)
class StreamingView(Generic[Result]):
    """A materialized view and the stream that updates it. Each run resumes from the checkpoint."""

    writer: DataStreamWriter
    read: Callable[[], Result]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every `interval`."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> Result:
        """Process all available data, stop the query, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()
