"""The tick archive, stored as Parquet files partitioned by symbol."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import scoped_settings
from tickloom.sources.files import Location
from tickloom.sources.tables import MARK_SUCCESS, PARQUET_SETTINGS, create_empty_df

# For each bar, the row with the highest archive_seq is the current version.
ARCHIVED_TICKS_SCHEMA = (
    "archive_seq bigint, symbol string, time timestamp, value float, volume int"
)

PARTITION_COLUMN = "symbol_folder"
_GENERATION_PREFIX = "generation-"

# Opening one file per symbol dominates the cost of an archive write. Coalescing partitions by size would produce a
# few long-running tasks and leave most cores idle.
ARCHIVE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def symbol_folder(symbol: Column) -> Column:
    """Return a symbol's partition value: the symbol itself if it is a plain ticker, otherwise its SHA-256 hash.

    File systems may ignore case, limit names and mangle whitespace or Unicode. The exact symbol is stored in the files.
    """
    return F.when(symbol.rlike(r"\A[A-Z0-9][A-Z0-9.-]{0,31}\z"), symbol).otherwise(
        F.sha2(symbol, 256)
    )


def rebalance_by_symbol(ticks_df: DataFrame) -> DataFrame:
    """Rebalance ticks by symbol and add the partition column. Skewed symbols are split across multiple tasks."""
    return ticks_df.hint("rebalance", "symbol").withColumn(
        PARTITION_COLUMN, symbol_folder(F.col("symbol"))
    )


def write_archive(ticks_df: DataFrame, path: str) -> None:
    """Write ``ticks_df`` as the next archive generation. Readers see the previous one until the write completes."""
    spark = ticks_df.sparkSession
    generation = max(_list_generations(spark, path), default=0) + 1
    with scoped_settings(spark, ARCHIVE_SETTINGS):
        writer = (
            rebalance_by_symbol(ticks_df)
            .write.options(**MARK_SUCCESS)
            .partitionBy(PARTITION_COLUMN)
        )
        writer.parquet(f"{path}/{_GENERATION_PREFIX}{generation}")


def read_archive(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    schema: str = ARCHIVED_TICKS_SCHEMA,
) -> DataFrame:
    """Read an archive written by a stream or :func:`write_archive`, optionally only the partition for ``symbol``.

    Return an empty DataFrame if the symbol is not in the archive.
    """
    reader = spark.read.schema(f"{schema}, {PARTITION_COLUMN} string")
    if Location(spark, f"{path}/_spark_metadata").exists():
        # The file sink's metadata log excludes uncommitted batches and allows partition pruning without listing folders.
        ticks_df = reader.parquet(path)
        partition_filter = (
            F.lit(True)
            if symbol is None
            else F.col(PARTITION_COLUMN) == symbol_folder(F.lit(symbol))
        )
        return ticks_df.filter(partition_filter).drop(PARTITION_COLUMN)

    folder = _find_latest_complete_generation(spark, path)
    if symbol is not None:
        partition_value = spark.range(1).select(symbol_folder(F.lit(symbol))).first()[0]
        folder = f"{folder}/{PARTITION_COLUMN}={partition_value}"
        if not Location(spark, folder).exists():
            return create_empty_df(spark, schema)
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with scoped_settings(spark, discovery_settings):
        return reader.parquet(folder).drop(PARTITION_COLUMN)


def _list_generations(spark: SparkSession, path: str) -> list[int]:
    names = Location(spark, path).children()
    return [
        int(name.removeprefix(_GENERATION_PREFIX))
        for name in names
        if name.startswith(_GENERATION_PREFIX)
    ]


def _find_latest_complete_generation(spark: SparkSession, path: str) -> str:
    for generation in sorted(_list_generations(spark, path), reverse=True):
        folder = f"{path}/{_GENERATION_PREFIX}{generation}"
        if Location(spark, f"{folder}/_SUCCESS").exists():
            return folder
    raise FileNotFoundError(f"{path} holds no complete archive.")
