"""Materialized views of the stock stream that stay correct when bars are redelivered or revised."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite_positive, relative_change
from tickloom.functions.times import HOUR, period_start
from tickloom.operators.candles import candle_aggregates
from tickloom.operators.messages import ticks
from tickloom.operators.ranges import collect_epoch_days, filter_to_updated_periods
from tickloom.operators.upserts import detect_changes, deduplicate_by_version
from tickloom.sources.store import STOCKS_SPEC, Store
from tickloom.sources.tables import TableSpec

# Stores each symbol's latest bar (place = 1) and previous bar (place = 2).
_PRICE_BOARD_SPEC = TableSpec(
    f"{STOCKS_SPEC.schema}, msg_offset bigint, place int", ("symbol", "place")
)

_CANDLES_SPEC = TableSpec(
    "symbol string, period_start timestamp, open_value float, high_value float, low_value float, close_value float, "
    "volume bigint, bars bigint",
    ("symbol", "period_start"),
    present_if="bars > 0",
    time="period_start",
)


class PriceBoard:
    """Tracks each symbol's latest bar with a valid price and its change from the previous bar."""

    def __init__(self, store: Store) -> None:
        self._board = store.table("price_board", _PRICE_BOARD_SPEC)

    def update(self, messages: DataFrame, label: str | None = None) -> None:
        board = self._board.read()
        valid_bars = (
            ticks(messages).filter(is_finite_positive("value")).drop("appended_at")
        )
        bars = deduplicate_by_version(
            valid_bars.unionByName(board.drop("place")),
            ["symbol", "time"],
            ["msg_offset"],
        )
        # Spark also applies this limit before the shuffle, so each task emits at most two bars per symbol.
        rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("time")))
        latest_bars = bars.withColumn("place", rank).filter("place <= 2")
        self._board.upsert(
            detect_changes(board, latest_bars, _PRICE_BOARD_SPEC.keys), label
        )

    def read(self) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("place")
        with_change = self._board.read().withColumns(
            {
                "previous_time": F.lead("time").over(symbol_window),
                "change": relative_change(F.lead("value").over(symbol_window), "value"),
            }
        )
        return with_change.filter("place = 1").drop("msg_offset", "place")


class LiveCandles:
    """Maintains OHLC candles, correcting them when a bar is revised.

    Highs and lows cannot be retracted, so the current bars are stored and each batch recomputes the affected candles.
    """

    def __init__(self, store: Store, length: timedelta = HOUR) -> None:
        self._bars = store.stocks("candle_bars")
        self._candles = store.table("candles", _CANDLES_SPEC)
        self._length = length

    def update(self, messages: DataFrame, label: str | None = None) -> None:
        has_history = self._bars.is_written()
        affected_bars = self._bars.upsert(ticks(messages), label)
        if has_history:
            candidates = self._bars.read(
                collect_epoch_days(affected_bars, "time", self._length)
            )
            affected_bars = filter_to_updated_periods(
                candidates, affected_bars, ["symbol"], "time", self._length
            )
        # Null out invalid bars instead of dropping them: a period with no valid bars gets bars = 0, a tombstone.
        has_valid_price = is_finite_positive("value")
        masked = affected_bars.select(
            "symbol",
            period_start("time", self._length).alias("period_start"),
            *(
                F.when(has_valid_price, F.col(name)).alias(name)
                for name in ("time", "value", "volume")
            ),
        )
        self._candles.upsert(
            masked.groupBy(*_CANDLES_SPEC.keys).agg(
                *candle_aggregates("time", "value")
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self._candles.read()
