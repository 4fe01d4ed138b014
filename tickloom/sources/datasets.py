"""Batch and streaming readers for the datasets in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.archive import read_archive
from tickloom.sources.files import Location, read_file_stream
from tickloom.sources.schemas import DATASETS, MESSAGE_COLUMNS, STORED_TO_TABLE_COLUMNS
from tickloom.sources.store import Store

# Maps each dataset with a store-specific layout to its subfolder and reader function.
_STORE_READERS = {
    "stored_stocks": ("stocks", lambda store: store.stocks().read()),
    "stored_currencies": ("currencies", lambda store: store.currencies().read()),
    "stock_messages": (
        "stock_log",
        lambda store: store.published("stock").read().select(*MESSAGE_COLUMNS),
    ),
    "fx_messages": (
        "fx_log",
        lambda store: store.published("fx").read().select(*MESSAGE_COLUMNS),
    ),
    "tick_archive": (
        "archive",
        lambda store: read_archive(store.spark, store.folder("archive")),
    ),
}


class DataFolder:
    """A folder containing either the datasets listed in :data:`tickloom.sources.schemas.DATASETS` or a store.

    When given a store, batch jobs read the tables, topics and archive written by its streams.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        if name in _STORE_READERS and not self._holds(f"{name}.parquet"):
            subfolder, read_from_store = _STORE_READERS[name]
            if self._holds(subfolder):
                return read_from_store(Store(self.spark, self.path)).toDF(
                    *StructType.fromDDL(DATASETS[name]).names
                )
        return self.spark.read.schema(DATASETS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stocks_table(self) -> DataFrame:
        """Read ``stored_stocks`` with columns renamed to match the keyed table."""
        return self.read("stored_stocks").withColumnsRenamed(STORED_TO_TABLE_COLUMNS)

    def archived_ticks(self) -> DataFrame:
        """Read ``tick_archive`` with columns renamed to match an archive folder's schema."""
        return self.read("tick_archive").withColumnsRenamed(STORED_TO_TABLE_COLUMNS)

    def currencies_table(self) -> DataFrame:
        """Read ``stored_currencies`` with columns renamed to match the keyed table."""
        return self.read("stored_currencies").withColumnRenamed("quote_time", "time")

    def pattern(self, name: str) -> str:
        """Return a dataset's path as a glob pattern, which a file stream accepts for both folders and single files."""
        return f"{self.path}/{{{name}.parquet}}"

    def stream(self, name: str) -> DataFrame:
        """Read a dataset as a stream whose first micro-batch contains all existing data."""
        return read_file_stream(self.spark, self.pattern(name), DATASETS[name])

    def _holds(self, name: str) -> bool:
        return Location(self.spark, f"{self.path}/{name}").exists()
