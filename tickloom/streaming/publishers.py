"""Publishers that convert batches of raw provider responses into topic messages.

Each ``publish`` method can be passed to :func:`tickloom.streaming.runner.start_foreach_batch` or called directly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.decoding import wire_time
from tickloom.operators import payloads
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import FX_FIELDS, STOCK_FIELDS, encode, pair_topic
from tickloom.operators.sequences import with_running_totals
from tickloom.operators.upserts import deduplicate_by_version
from tickloom.session import run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import TableSpec
from tickloom.sources.workspace import materialize, materialize_with_count
from tickloom.streaming.writers import AppendSink

_MARKERS_SPEC = TableSpec(
    "symbol string, last_seq bigint, last_marker string", ("symbol",)
)
_END_OFFSETS_SPEC = TableSpec("topic string, end_offset bigint", ("topic",))
_LEDGER_SCHEMA = "poll_seq bigint, polled_at timestamp, topic string, marker string, reason string, messages int"

# Before writing, polls are repartitioned by topic and ranges of 4,096 poll numbers to spread hot topics across tasks.
_GATHERED_BITS = 12


class SnapshotChangeFilter:
    """Keeps the snapshots whose refresh marker changed. Stores each symbol's latest marker in ``table_name``.

    Batches must arrive in ``poll_seq`` order; rows within a batch may be in any order.
    """

    def __init__(self, store: Store, table_name: str = "markers") -> None:
        self._markers = store.table(table_name, _MARKERS_SPEC)
        self.passed = store.log(
            "passed_polls",
            "poll_seq bigint, symbol string, marker string, previous_marker string",
        )

    def write_passing(self, polls: DataFrame, label: str | None = None) -> None:
        """Append the valid polls whose marker changed to :attr:`passed`."""
        valid = payloads.validate_intraday(polls).filter("reason is null")
        classified = self.assess(
            valid.select("symbol", "poll_seq", "marker").distinct()
        )
        self.passed.append(classified.filter("reason is null"), label)
        self.remember(classified, label)

    def assess(self, snapshots: DataFrame) -> DataFrame:
        """Add ``previous_marker`` and a rejection ``reason``, which is null for accepted snapshots.

        The reason is ``unchanged``, or ``late`` if an earlier batch contained this poll or a later one for its symbol.
        """
        with_state = lookup_join(snapshots, self._markers.read(), ["symbol"], "left")
        # Give late snapshots the stored marker so they cannot affect change detection for subsequent snapshots.
        is_late = F.expr("(poll_seq <= last_seq) is true")
        aligned = with_state.withColumn(
            "marker", F.when(is_late, F.col("last_marker")).otherwise(F.col("marker"))
        )
        reason = F.when(is_late, "late").when(~F.col("changed"), "unchanged")
        return materialize(
            payloads.detect_snapshot_changes(aligned, F.col("last_marker")).withColumn(
                "reason", reason
            )
        )

    def has_late(self, classified: DataFrame) -> bool:
        return (
            self._markers.is_written()
            and not classified.filter("reason = 'late'").isEmpty()
        )

    def remember(self, classified: DataFrame, label: str | None) -> None:
        """Upsert each symbol's latest marker. Call this after all other writes for the batch."""
        on_time = classified.filter("reason is distinct from 'late'")
        markers = on_time.selectExpr(
            "symbol", "poll_seq as last_seq", "marker as last_marker"
        )
        self._markers.upsert(
            deduplicate_by_version(markers, ["symbol"], ["last_seq"]), label
        )


class Publisher:
    """Publishes a feed's messages to ``target`` (by default the store's :attr:`log`) and quarantines bad responses.

    Each topic's offsets are contiguous from 0, in poll order within a batch. Offsets and a ledger of poll metadata are
    stored separately from the messages, so messages can expire and redelivered polls are still deduplicated.
    """

    feed: str

    def __init__(
        self,
        store: Store,
        format_time: Callable[[Column], Column] = wire_time,
        target: AppendSink | None = None,
    ) -> None:
        self.log = store.published(self.feed)
        self.rejects = store.rejects(self.feed)
        self._ledger = store.log(
            f"{self.feed}_publisher/polls",
            _LEDGER_SCHEMA,
            ("topic", "poll_seq"),
            "polled_at",
        )
        self._end_offsets = store.table(
            f"{self.feed}_publisher/end_offsets", _END_OFFSETS_SPEC
        )
        self._spell_time, self._target = format_time, target or self.log

    def publish(self, polls: DataFrame, label: str | None = None) -> None:
        raise NotImplementedError

    def latest_polls(self) -> DataFrame:
        """Return ``polled_at`` for all polls on the ledger's latest day, including rejected ones."""
        return self._ledger.read(self._ledger.days()[-1:]).select("polled_at")

    def _encode(self, polls: DataFrame) -> DataFrame:
        """Return one row per message in the parsed ``polls``, with its ``position`` in the poll and its ``text``."""
        raise NotImplementedError

    def _send(
        self, parsed: DataFrame, accepted: DataFrame, max_polls: int, label: str | None
    ) -> None:
        """Publish the ``parsed`` polls listed in ``accepted``, which provides each poll's ``messages`` count."""
        if label and self._end_offsets.is_written(label):
            return
        counts = accepted.select("topic", "poll_seq", "messages")
        counts = lookup_join(
            counts, self._end_offsets.read(), ["topic"], "left"
        ).fillna(0, ["end_offset"])
        running_sum = F.sum, F.col("messages")
        totals = with_running_totals(
            counts, ["topic"], ["poll_seq"], payloads.poll_block(), so_far=running_sum
        )
        first_offsets = totals.selectExpr(
            "poll_seq", "end_offset + so_far - messages as first_offset"
        )
        repartitioned = (
            lookup_join(
                parsed,
                first_offsets,
                ["poll_seq"],
                lookup_rows=max_polls,
                fine_keys=True,
            )
            .withColumn("range", F.shiftright("poll_seq", _GATHERED_BITS))
            .repartition("topic", "range")
            .dropDuplicates(["topic", "range", "poll_seq"])
        )
        # Use the poll time as the message timestamp, so republishing the same polls produces the same log.
        messages = self._encode(repartitioned).selectExpr(
            "topic",
            "0 as msg_partition",
            "first_offset + position - 1 as msg_offset",
            "polled_at as appended_at",
            "binary(null) as msg_key",
            "binary(text) as msg_value",
            "poll_seq",
            "position",
        )
        self._target.append(messages, label)
        end_offsets = counts.groupBy("topic").agg(
            F.expr("max(end_offset) + sum(messages) as end_offset")
        )
        self._end_offsets.upsert(end_offsets, label)

    def _reject(
        self, polls: DataFrame, rejected: DataFrame, max_polls: int, label: str | None
    ) -> None:
        reasons = rejected.selectExpr("poll_seq", "topic as instrument", "reason")
        rejected_polls = lookup_join(
            polls, reasons, ["poll_seq"], lookup_rows=max_polls, fine_keys=True
        )
        self.rejects.append(rejected_polls.dropDuplicates(["poll_seq"]), label)


class IntradayPublisher(Publisher):
    """Publishes every bar of every changed snapshot to its symbol's topic, oldest first.

    Bars without a parseable timestamp cannot be ordered and are quarantined in :attr:`timeless_bars`.

    A late poll is compared with its predecessor in poll order. If it shows that a successor rejected as unchanged was
    in fact a change, that is published too. A published successor is never retracted, even if it proves unchanged.
    """

    feed = "stock"

    def __init__(
        self,
        store: Store,
        format_time: Callable[[Column], Column] = wire_time,
        target: AppendSink | None = None,
    ) -> None:
        super().__init__(store, format_time, target)
        self.timeless_bars = store.log(
            "quarantine/bars",
            "poll_seq bigint, symbol string, bar_key string, bar string",
        )
        self._gate = SnapshotChangeFilter(store, "stock_publisher/markers")

    def publish(self, polls: DataFrame, label: str | None = None) -> None:
        # Resolve ordering on the narrow ledger rows, then join in the bars, which are hundreds of times larger.
        parsed, count = materialize_with_count(self._parse(polls))
        new_polls = self._ledger.append_missing(parsed, label)
        classified = self._gate.assess(
            new_polls.filter("reason is null")
            .withColumn("symbol", F.col("topic"))
            .drop("reason")
        )
        resolved = classified.select(*new_polls.columns)
        recovered = None
        if self._gate.has_late(classified):
            resolved, recovered = self._settle_late(resolved)
            recovered, recovered_count = materialize_with_count(self._parse(recovered))
            resolved, count = (
                resolved.union(recovered.select(*new_polls.columns)),
                count + recovered_count,
            )
            parsed = parsed.union(recovered)

        accepted = resolved.filter("reason is null")
        rejected = new_polls.union(resolved).filter("reason is not null")
        invalid_bars = parsed.selectExpr(
            "poll_seq", "topic as symbol", "inline(timeless_bars)"
        ).distinct()
        run_concurrently(
            polls.sparkSession,
            lambda: self._send(parsed, accepted, count, label),
            lambda: self._reject(polls, rejected, count, label),
            lambda: self.timeless_bars.append(
                invalid_bars.join(accepted, "poll_seq", "left_semi"), label
            ),
        )
        if recovered is not None:
            published = recovered.selectExpr("poll_seq", "true as sent")
            self.rejects.remove(
                lambda df: lookup_join(
                    df, published, ["poll_seq"], "left", fine_keys=True
                ),
                "sent",
            )
        self._gate.remember(classified, label)

    def _parse(self, polls: DataFrame) -> DataFrame:
        snapshots = payloads.parse_snapshots(
            polls.selectExpr("poll_seq", "polled_at", "symbol as topic", "payload")
        )
        return snapshots.withColumn("messages", F.array_size("bars"))

    def _settle_late(self, classified: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Reclassify late polls using their symbols' full history. Also return past rejects now found to be changes."""
        late_topics = classified.filter("reason = 'late'").select("topic").distinct()
        history = lookup_join(
            self._ledger.read().filter("reason is null"),
            late_topics,
            ["topic"],
            "left_semi",
        )
        flagged = payloads.detect_snapshot_changes(
            history.selectExpr("topic as symbol", "poll_seq", "marker")
        )
        changes = materialize(flagged.filter("changed").select("poll_seq", "changed"))

        reason = F.expr("if(reason = 'late', if(changed, null, 'unchanged'), reason)")
        resolved = (
            classified.join(changes, "poll_seq", "left")
            .withColumn("reason", reason)
            .drop("changed")
        )
        unchanged = (
            self.rejects.read()
            .filter("reason = 'unchanged'")
            .withColumnRenamed("instrument", "symbol")
        )
        return resolved, lookup_join(
            unchanged, changes, ["poll_seq"], "left_semi", fine_keys=True
        )

    def _encode(self, polls: DataFrame) -> DataFrame:
        time = self._spell_time(F.col("bar_key"))
        text = encode(
            STOCK_FIELDS, time=time, value=F.col("value"), volume=F.col("volume")
        )
        return payloads.explode_bars(polls).withColumn("text", text)


class FxPublisher(Publisher):
    """Publishes every quote, changed or not, to the topic of the requested currency pair."""

    feed = "fx"

    def publish(self, polls: DataFrame, label: str | None = None) -> None:
        validated = payloads.validate_fx(polls).withColumn("topic", pair_topic())
        parsed, count = materialize_with_count(
            validated.select("poll_seq", "polled_at", "topic", "quote", "reason")
        )
        new_polls = self._ledger.append_missing(
            parsed.selectExpr("*", "null as marker", "1 as messages"), label
        )
        run_concurrently(
            polls.sparkSession,
            lambda: self._send(
                parsed, new_polls.filter("reason is null"), count, label
            ),
            lambda: self._reject(
                polls, new_polls.filter("reason is not null"), count, label
            ),
        )

    def _encode(self, polls: DataFrame) -> DataFrame:
        quote = F.col("quote")
        text = encode(
            FX_FIELDS,
            from_currency=quote.from_currency,
            to_currency=quote.to_currency,
            exchange_rate=quote.exchange_rate,
            time=self._spell_time(quote.refreshed),
        )
        return polls.withColumns({"position": F.lit(1), "text": text})
