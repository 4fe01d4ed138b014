"""Adapters for a message broker and an external database. Their Spark connectors must be on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.upserts import deduplicate_by_version
from tickloom.sources.files import read_file_stream
from tickloom.sources.tables import TableSpec

# The schema of Spark's Kafka source, and the mapping from message log columns to Kafka columns.
_KAFKA_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, "
    "headers array<struct<key: string, value: binary>>"
)
_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "appended_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}
_KAFKA_EARLIEST = -2


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message log schema, extracting ``poll_seq`` if headers are included."""
    columns = [
        F.col(kafka_column).alias(log_column)
        for log_column, kafka_column in _KAFKA_COLUMN_MAPPING.items()
    ]
    if "headers" in records_df.columns:
        header = F.get(
            F.filter("headers", lambda header: header["key"] == "poll_seq"), 0
        )
        columns.append(
            header["value"].cast("string").try_cast("bigint").alias("poll_seq")
        )
    return records_df.select(*columns)


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert published messages to Kafka records. The broker ignores their offsets and timestamps and assigns its own."""
    header = F.struct(
        F.lit("poll_seq").alias("key"),
        F.col("poll_seq").cast("string").cast("binary").alias("value"),
    )
    columns = (
        F.col(log_column).alias(kafka_column)
        for log_column, kafka_column in _KAFKA_COLUMN_MAPPING.items()
    )
    return messages_df.select(*columns, F.array(header).alias("headers"))


def build_kafka_subscription_options(
    start_offsets: Mapping[str, int | None],
) -> dict[str, str]:
    """Build Kafka source options that subscribe to each topic from its start offset; ``None`` means earliest."""
    topic_offsets = {
        topic: {"0": _KAFKA_EARLIEST if offset is None else offset}
        for topic, offset in start_offsets.items()
    }
    return {
        "subscribe": ",".join(start_offsets),
        "startingOffsets": json.dumps(topic_offsets),
    }


def connector_messages(
    spark: SparkSession, data_source: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream topics as a message log, either from ``kafka`` or from files of Kafka records at the ``path`` option.

    Each topic has a single partition, so ``minPartitions`` is set to split a high-volume topic across multiple tasks.
    """
    if data_source != "kafka":
        reader_options = {
            name: value for name, value in options.items() if name != "path"
        }
        return from_kafka(
            read_file_stream(
                spark,
                options["path"],
                _KAFKA_RECORD_SCHEMA,
                reader_options,
                data_source,
            )
        )
    defaults = {
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "includeHeaders": "true",
    }
    return from_kafka(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )


@dataclass(frozen=True)
class ConnectorLog:
    """An append-only sink backed by a Spark connector. For ``kafka``, rows need ``topic``, ``key`` and ``value``."""

    data_source: str
    options: Mapping[str, str]

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to the sink. Delivery is at-least-once because the sink cannot deduplicate by ``label``."""
        df.write.format(self.data_source).options(**self.options).mode("append").save()
        return df


class ConnectorTopics(ConnectorLog):
    """A sink that writes published messages to topics as Kafka records through a Spark connector."""

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return super().append(to_kafka(df.sortWithinPartitions("topic", "msg_offset")))


@dataclass(frozen=True)
class ConnectorTable:
    """A batch sink for a table in a database that upserts by primary key, such as Cassandra."""

    data_source: str
    options: Mapping[str, str]
    spec: TableSpec

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert the latest row for each key. Replaying a batch is idempotent, so ``label`` is not needed."""
        df = df.select(*(name for name in self.spec.columns if name in df.columns))
        if version_columns := [
            name for name in self.spec.version if name in df.columns
        ]:
            df = deduplicate_by_version(df, self.spec.keys, version_columns).drop(
                *version_columns
            )
        return ConnectorLog(self.data_source, self.options).append(df)
