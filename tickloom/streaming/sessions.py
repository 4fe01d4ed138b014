"""Gap-based sessionization of message activity per topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ranges import collect_epoch_days
from tickloom.sources.store import Store
from tickloom.sources.tables import TableSpec

SESSION_GAP = timedelta(minutes=10)

_ARRIVALS_SCHEMA = "topic string, msg_offset bigint, appended_at timestamp"
_SESSIONS_SPEC = TableSpec(
    "topic string, first_at timestamp, last_at timestamp, messages bigint",
    ("topic", "last_at"),
    present_if="messages > 0",
    time="last_at",
)


class FeedSessions:
    """A table of sessions per topic, including open ones. Inactivity longer than ``gap`` ends a session.

    Spark's session windows emit only closed sessions and drop late rows. Here, a late message can still extend
    a session or merge two sessions. Sessions are partitioned by end date, so a batch skips those that closed
    before its earliest message.
    """

    def __init__(self, store: Store, gap: timedelta = SESSION_GAP) -> None:
        self._seen = store.log(
            "seen", _ARRIVALS_SCHEMA, ("appended_at",), "appended_at"
        )
        self._sessions = store.table("sessions", _SESSIONS_SPEC)
        self._gap = gap

    def update(self, messages: DataFrame, label: str | None = None) -> None:
        new_arrivals = self._seen.append_missing(messages, label)
        if (
            first_day := min(
                collect_epoch_days(new_arrivals, "appended_at", self._gap), default=None
            )
        ) is None:
            return
        # Messages in the same gap-sized time bucket always share a session, so pre-aggregate to one row per bucket.
        buckets = new_arrivals.groupBy(
            "topic", period_number("appended_at", self._gap).alias("period")
        ).agg(
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.count("*").alias("messages"),
        )
        recent_df = self._sessions.read(
            [day for day in self._sessions.days() if day >= first_day]
        )
        stored_df = _filter_sessions_within_gap(
            recent_df, new_arrivals, self._gap
        ).withColumn("stored", F.lit(True))
        intervals = (
            buckets.drop("period")
            .withColumn("stored", F.lit(False))
            .unionByName(stored_df)
        )
        self._sessions.upsert(_merged(intervals, self._gap), label)

    def read(self) -> DataFrame:
        return self._sessions.read()


def _filter_sessions_within_gap(
    sessions: DataFrame, arrivals: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within ``gap`` of any day on which their topic has ``arrivals``."""
    days = F.sequence(
        period_number(shift_timestamp("first_at", -gap), DAY),
        period_number(shift_timestamp("last_at", gap), DAY),
    )
    active_days = arrivals.select(
        "topic", period_number("appended_at", DAY).alias("day")
    ).distinct()
    matched_df = lookup_join(
        sessions.withColumn("day", F.explode(days)),
        active_days,
        ["topic", "day"],
        "left_semi",
    )
    return matched_df.drop("day").distinct()


def _merged(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge intervals and return the changed sessions, plus a tombstone for each stored session that now ends later."""
    topic_window = Window.partitionBy("topic").orderBy("first_at", "stored")
    prev_max_end = F.max("last_at").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        micros_between(prev_max_end, "first_at") > micros(gap), F.lit(True)
    )
    sessionized_df = intervals.withColumn("opens", is_start).withColumn(
        "session", F.count_if("opens").over(topic_window)
    )

    session_window = Window.partitionBy("topic", "session")
    is_end = F.row_number().over(session_window.orderBy(F.desc("last_at"))) == 1
    aggregated_df = sessionized_df.withColumn("closes", is_end).withColumns(
        {
            "changed": F.bool_or(~F.col("stored")).over(session_window),
            "absorbed": F.col("stored")
            & (F.col("last_at") < F.max("last_at").over(session_window)),
            "first_at": F.min("first_at").over(session_window),
            "messages": F.when(
                F.col("closes"), F.sum("messages").over(session_window)
            ).otherwise(0),
        }
    )
    return aggregated_df.filter("changed and (closes or absorbed)")
