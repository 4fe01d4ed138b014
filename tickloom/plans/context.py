"""Shared job context and defaults."""

from pyspark.sql import SparkSession

from tickloom.sources.datasets import DataFolder
from tickloom.sources.store import Store
from tickloom.streaming.runner import BatchWriter, start_foreach_batch, await_streams

# Default job parameters, used unless the caller overrides them.
DEFAULT_SYMBOL = "ZORVAK"
DEFAULT_CURRENCIES = ("EUR", "RUB")


class JobContext:
    """A job's input datasets and output store."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None, name: str
    ) -> None:
        self.name = name
        self.data = DataFolder(spark, data_dir)
        self.store = Store.open(spark, work_dir, name)
        self.progress = self.store.progress(name)

    def drain(self, dataset: str, write_batch: BatchWriter) -> None:
        """Stream a dataset's available records through ``write_batch``, resuming from this job's last checkpoint."""
        await_streams(
            start_foreach_batch(self.data.stream(dataset), write_batch, self.progress)
        )
