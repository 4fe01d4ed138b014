"""Append-only logs and last-write-wins tables, stored as folders of Parquet files.

Each write is one Spark job into a new subfolder, a *segment*, with one *partition* per UTC day in the data. A segment
is committed once it contains a manifest of all live partitions. Nothing is overwritten, so a failed write leaves the
table unchanged and concurrent readers are unaffected. Each folder supports one writer process at a time.

A day's partitions are compacted as they accumulate, so their count grows logarithmically with the number of writes.
"""

import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.functions.times import DAY, period_number
from tickloom.operators.ranges import collect_epoch_days
from tickloom.operators.upserts import deduplicate_by_version, require_unique_keys
from tickloom.session import scoped_settings
from tickloom.sources.files import Location, ManagedFolder, read_file_stream
from tickloom.sources.workspace import materialize

# Spark's default timestamp encoding has no min/max statistics, which range reads need for data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Compaction threshold: this many partitions of one day on one level are merged into one partition on the next level.
FOLD_PARTS = 16

_DELTA, _REWRITE = "delta", "rewrite"
_SETTLED_LEVEL = 99
_ALL_DAYS = "all"
_PREFIX = "segment="
_DIGITS = 10
_SPEC_FILE = "_table.json"
_LIVE_FILE = "_live.json"

# Listing a few hundred small folders on the driver is faster than launching a Spark job for it.
_LIST_DIRECTLY = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}

_write_locks: dict[str, threading.RLock] = defaultdict(threading.RLock)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


class _Segment(NamedTuple):
    """A single write attempt. A delta adds new rows; a rewrite replaces existing partitions."""

    number: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def named(cls, folder: str) -> "_Segment":
        number, kind, attempt, label = folder.removeprefix(_PREFIX).split("-", 3)
        return cls(int(number), kind, attempt, label)

    @property
    def folder(self) -> str:
        return f"{_PREFIX}{self.number:0{_DIGITS}d}-{self.kind}-{self.attempt}-{self.label}"


class _SegmentPartition(NamedTuple):
    """One day partition of a segment, with its compaction level."""

    segment: str
    day: str
    level: int

    @property
    def folder(self) -> str:
        return f"{self.segment}/day={self.day}"


class _SegmentFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        time: str | None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._order, self._time = order, time
        self._lock = _write_locks[self.path]

    def is_written(self, label: str | None = None) -> bool:
        """Return whether a committed write exists, restricted to ``label`` if given."""
        return self._newest(self._attempts(), label) is not None

    def days(self) -> list[int]:
        """Return the sorted epoch days that have their own partitions."""
        return sorted({int(part.day) for part in self._live() if part.day != _ALL_DAYS})

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted segments and partitions. They can be deleted once no reader needs them."""
        attempts = self._attempts()
        latest = self._newest(attempts)
        live_parts = self._live()
        referenced = {part.segment for part in live_parts}
        obsolete = []
        for segment in (attempt for attempt in attempts if latest and attempt < latest):
            unused = (
                set(self._own_parts(segment)) - set(live_parts)
                if segment.folder in referenced
                else [segment]
            )
            obsolete += sorted(f"{self.path}/{entry.folder}" for entry in unused)
        return obsolete

    def _attempts(self) -> list[_Segment]:
        """List all segments, committed or not, newest first."""
        names = Location(self.spark, self.path).children()
        return sorted(
            (_Segment.named(name) for name in names if name.startswith(_PREFIX)),
            reverse=True,
        )

    def _newest(
        self, attempts: list[_Segment], label: str | None = None
    ) -> _Segment | None:
        candidates = (segment for segment in attempts if label in (None, segment.label))
        return next(
            (
                segment
                for segment in candidates
                if self._file(segment, _LIVE_FILE).exists()
            ),
            None,
        )

    def _live(self) -> list[_SegmentPartition]:
        return self._live_after(self._newest(self._attempts()))

    def _live_after(self, segment: _Segment | None) -> list[_SegmentPartition]:
        return (
            [
                _SegmentPartition(*part)
                for part in json.loads(self._file(segment, _LIVE_FILE).read_text())
            ]
            if segment
            else []
        )

    def _own_parts(self, segment: _Segment) -> list[_SegmentPartition]:
        return [
            part for part in self._live_after(segment) if part.segment == segment.folder
        ]

    def _live_on(self, days: Collection[int] | None) -> list[_SegmentPartition]:
        return [
            part
            for part in self._live()
            if days is None or part.day == _ALL_DAYS or int(part.day) in days
        ]

    def _file(self, segment: _Segment, name: str = "") -> Location:
        return Location(self.spark, f"{self.path}/{segment.folder}/{name}")

    def _scan(self, partitions: Sequence[_SegmentPartition]) -> DataFrame:
        """Read ``partitions``, including the ``segment`` and ``day`` partition columns."""
        schema = StructType(
            [
                *self.schema,
                StructField("segment", StringType()),
                StructField("day", StringType()),
            ]
        )
        if not partitions:
            return create_empty_df(self.spark, schema)
        with scoped_settings(self.spark, _LIST_DIRECTLY):
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            return reader.parquet(
                *(f"{self.path}/{part.folder}" for part in partitions)
            )

    def _merge(self, partitions: Sequence[_SegmentPartition]) -> DataFrame:
        """Return the merged rows of ``partitions``, without the partition columns."""
        return self._scan(partitions).drop("segment", "day")

    def _add(self, rows: DataFrame, label: str | None) -> DataFrame:
        """Write a delta segment, unless one with this label is already committed, and return its rows."""
        with self._lock:
            if label and (committed := self._newest(self._attempts(), label)):
                _write_to_noop_sink(rows)
                added = self._own_parts(committed)
            else:
                added = self._write(rows, _DELTA, label=label)
            self._fold_crowded_days()
        return self._merge(added)

    def _fold_crowded_days(self) -> None:
        while True:
            live_parts = self._live()
            eligible = [
                key
                for key, n in Counter((p.level, p.day) for p in live_parts).items()
                if n >= FOLD_PARTS
            ]
            if not eligible:
                return
            level, _ = min(eligible)
            to_compact = [
                part
                for part in live_parts
                if part.level <= level and (level, part.day) in eligible
            ]
            self._write(self._merge(to_compact), _REWRITE, to_compact, level + 1)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        replaced: Collection[_SegmentPartition] = (),
        level: int = 0,
        label: str | None = None,
        by_day: bool = True,
    ) -> list[_SegmentPartition]:
        """Write a segment that supersedes the ``replaced`` partitions, and return the new partitions."""
        attempts = self._attempts()
        by_day = by_day and self._time is not None
        if (
            attempts
            and attempts[0].label == label
            and self._file(attempts[0], "_SUCCESS").exists()
        ):
            # The data was fully written before a crash. Streams may have read it, so reuse it to avoid duplicates.
            segment, folder = attempts[0], None
            _write_to_noop_sink(rows)
        else:
            segment = _Segment(
                attempts[0].number + 1 if attempts else 0,
                kind,
                uuid.uuid4().hex[:8],
                label or "job",
            )
            folder = ManagedFolder(self.spark, f"{self.path}/{segment.folder}")
            self._write_files(rows, folder.path, by_day)

        days = [
            name.removeprefix("day=")
            for name in self._file(segment).children()
            if name.startswith("day=")
        ]
        added = [_SegmentPartition(segment.folder, day, level) for day in days]
        if added or replaced:
            retained = set(self._live_after(self._newest(attempts))) - set(replaced)
            self._file(segment, _LIVE_FILE).create_text(
                json.dumps([*sorted(retained), *added])
            )
        elif folder:
            folder.remove()
        return added

    def _write_files(self, rows: DataFrame, folder: str, by_day: bool) -> None:
        partition_cols = {"day": period_number(self._time, DAY)} if by_day else {}
        if partition_cols or self._order:
            rows = rows.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, *self._order
            )
        with scoped_settings(rows.sparkSession, PARQUET_SETTINGS):
            writer = (
                rows.write.mode("append")
                .options(**MARK_SUCCESS)
                .partitionBy(*partition_cols)
            )
            writer.parquet(folder if by_day else f"{folder}/day={_ALL_DAYS}")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            )
        )


class AppendLog(_SegmentFolder):
    """An append-only log, partitioned by the day of the optional ``time`` column, with files sorted by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str] = (),
        time: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, order, time)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as written. The write is skipped if ``label`` is already committed."""
        return self._add(self._conform(rows), label)

    def append_missing(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Like :meth:`append`, but only for distinct ``rows`` not yet in the log. Reads only the days they cover."""
        rows = self._conform(rows).distinct()
        with self._lock:
            if self.is_written():
                rows = materialize(rows)
                rows = rows.subtract(
                    self.read(
                        collect_epoch_days(rows, self._time) if self._time else None
                    )
                )
            return self.append(rows, label)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the log's contents with ``rows`` and return them as written."""
        with self._lock:
            return self._merge(
                self._write(self._conform(rows), _REWRITE, self._live(), _SETTLED_LEVEL)
            )

    def remove(self, add_flag: Callable[[DataFrame], DataFrame], flag_col: str) -> None:
        """Delete the rows for which ``add_flag`` sets ``flag_col`` to true. Only affected partitions are rewritten."""
        with self._lock:
            if not (live := self._live()):
                return
            matches = (
                add_flag(self._scan(live))
                .filter(flag_col)
                .select(F.concat(F.lit(_PREFIX), "segment"), "day")
                .distinct()
            )
            matched_partitions = set(map(tuple, matches.collect()))
            if affected := [
                part for part in live if (part.segment, part.day) in matched_partitions
            ]:
                retained = add_flag(self._merge(affected)).filter(
                    f"{flag_col} is not true"
                )
                self._write(self._conform(retained), _REWRITE, affected, _SETTLED_LEVEL)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the whole log, or only the partitions that may contain rows for ``days``."""
        return self._merge(self._live_on(days))

    def stream(self, reader: str | None = None) -> DataFrame:
        """Stream the log's current snapshot, followed by later appends. Rewritten rows are not emitted again.

        To resume from a checkpoint, pass a stable ``reader`` name, which pins the initial snapshot across restarts.
        """
        attempts = self._attempts()
        latest = self._newest(attempts)
        snapshot = [
            latest.number if latest else -1,
            [part.folder for part in self._live_after(latest)],
        ]
        if reader:
            snapshot_file = Location(self.spark, f"{self.path}/_readers/{reader}.json")
            if not snapshot_file.exists():
                snapshot_file.create_text(json.dumps(snapshot))
            snapshot = json.loads(snapshot_file.read_text())
        last_number, snapshot_folders = snapshot

        last_attempts = {segment.label: segment for segment in reversed(attempts)}
        retried = [
            seg.number
            for seg in attempts
            if seg.label != "job" and seg != last_attempts[seg.label]
        ]
        # This is evaluated per row, and a regex over the full path would cost more than reading the row.
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        delta_number = F.regexp_extract(
            folder, rf"^{_PREFIX}(\d+)-{_DELTA}-", 1
        ).try_cast("bigint")
        files = read_file_stream(
            self.spark,
            f"{self.path}/{_PREFIX}*",
            self.schema,
            {"recursiveFileLookup": "true"},
        )
        return files.filter(
            folder.isin(snapshot_folders)
            | ((delta_number > last_number) & ~delta_number.isin(retried))
        )


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and merge rules of a keyed table.

    ``version`` names the columns that determine the latest row for a key; without them, the later segment wins.
    A row that fails the SQL condition ``present_if`` is a tombstone for its key. ``time`` optionally names a key
    column used to partition the rows by day.
    """

    schema: str
    keys: tuple[str, ...]
    version: tuple[str, ...] = ()
    present_if: str = "true"
    time: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


class KeyedTable(_SegmentFolder):
    """A merge-on-read table. An upsert writes only the incoming rows, and reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        super().__init__(spark, path, spec.schema, spec.keys, spec.time)
        self.spec = spec

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using the spec stored in its folder."""
        metadata = json.loads(Location(spark, f"{path}/{_SPEC_FILE}").read_text())
        return cls(
            spark,
            path,
            TableSpec(
                **metadata
                | {name: tuple(metadata[name]) for name in ("keys", "version")}
            ),
        )

    def create(self) -> None:
        """Store the table's spec in its folder, or validate it against the spec already stored there."""
        spec_json = json.dumps(asdict(self.spec), indent=2)
        spec_file = Location(self.spark, f"{self.path}/{_SPEC_FILE}")
        if not spec_file.exists():
            spec_file.create_text(spec_json)
        elif spec_file.read_text() != spec_json:
            raise ValueError(f"{self.path} holds a table with another schema or key.")

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows`` and return the rows written. The write is skipped if ``label`` is already committed.

        ``rows`` must have unique keys unless they include version columns to deduplicate by. Unversioned rows are
        treated as older than any versioned row.
        """
        return self._add(self.latest(rows), label)

    def latest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``rows``, cast to the table's schema."""
        provided = [name for name in self.spec.version if name in rows.columns]
        rows = self._conform(
            rows.withColumns(
                {col: F.lit(None) for col in self.spec.version if col not in provided}
            )
        )
        return (
            deduplicate_by_version(rows, self.spec.keys, provided) if provided else rows
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``, which must have unique keys, and return them as written.

        Rows are clustered by key across all days. Range partitioning on the full key spreads large groups over files.
        """
        with self._lock:
            clustered = self.latest(rows).repartitionByRange(*self.spec.keys)
            return self._merge(
                self._write(
                    clustered, _REWRITE, self._live(), _SETTLED_LEVEL, by_day=False
                )
            )

    def load(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`replace`, but for external data: fails before writing if a key is null or duplicated."""
        require_unique_keys(rows, self.spec.keys)
        return self.replace(rows)

    def read(
        self, days: Collection[int] | None = None, *, with_version: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``days``. Filters on key columns are pushed down to the scan."""
        rows = self._merge(self._live_on(days)).filter(self.spec.present_if)
        if days is not None:
            rows = rows.filter(period_number(self.spec.time, DAY).isin(list(days)))
        return rows if with_version else rows.drop(*self.spec.version)

    def compact(self) -> None:
        """Compact overlapping partitions into one per day, so that reads need no shuffle."""
        with self._lock:
            if overlapping := _find_overlapping_partitions(self._live()):
                self._write(
                    self._merge(overlapping).filter(self.spec.present_if),
                    _REWRITE,
                    overlapping,
                    _SETTLED_LEVEL,
                )

    def _write_files(self, rows: DataFrame, folder: str, by_day: bool) -> None:
        # Updates span many days. Rebalance so that a day's file count depends on its size, not on the number of tasks.
        if by_day:
            rows = (
                rows.withColumn("day", period_number(self.spec.time, DAY))
                .hint("rebalance", "day")
                .drop("day")
            )
        super()._write_files(rows, folder, by_day)

    def _merge(self, partitions: Sequence[_SegmentPartition]) -> DataFrame:
        overlapping = _find_overlapping_partitions(partitions)
        non_overlapping_rows = super()._merge(
            sorted(set(partitions) - set(overlapping))
        )
        if not overlapping:
            return non_overlapping_rows
        rows = self._scan(overlapping).withColumn(
            "segment", F.substring("segment", 1, _DIGITS).cast("bigint")
        )
        deduplicated = deduplicate_by_version(
            rows.drop("day"), self.spec.keys, (*self.spec.version, "segment")
        )
        return deduplicated.drop("segment").union(non_overlapping_rows)


def _write_to_noop_sink(rows: DataFrame) -> None:
    """Evaluate ``rows`` and discard them. A replayed micro-batch must still run to update the stream's state."""
    rows.write.format("noop").mode("append").save()


def _find_overlapping_partitions(
    partitions: Sequence[_SegmentPartition],
) -> list[_SegmentPartition]:
    """Return the partitions that may share keys with another partition."""
    day_counts = Counter(part.day for part in partitions)
    return [
        part
        for part in partitions
        if day_counts[part.day] > 1 or (day_counts[_ALL_DAYS] and len(partitions) > 1)
    ]
