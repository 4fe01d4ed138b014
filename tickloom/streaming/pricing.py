"""As-of join of the stock stream with the FX quote stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite_positive
from tickloom.functions.times import MINUTE, period_number
from tickloom.operators.as_of import join_rates_as_of
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import quotes, ticks
from tickloom.operators.ranges import collect_epoch_days
from tickloom.operators.upserts import detect_changes
from tickloom.session import run_concurrently
from tickloom.sources.schemas import PRICE_CURRENCY
from tickloom.sources.store import STOCKS_SPEC, Store
from tickloom.sources.tables import TableSpec
from tickloom.sources.workspace import materialize

MAX_QUOTE_AGE = timedelta(minutes=15)

_PRICED_BARS_SPEC = TableSpec(
    "symbol string, time timestamp, value float, quote_time timestamp, exchange_rate float, converted_value double",
    STOCKS_SPEC.keys,
    time="time",
)


class PricedBars:
    """A table of bars converted to ``currency`` using the latest quote at most ``max_age`` older than each bar.

    Spark's stream-stream join can neither select the latest quote nor update an emitted row. Instead, both sides are
    stored, and each batch prices its own bars plus any its quotes may affect, so either side can arrive first or
    days late. Only the affected days are read, and only changed rows are written.
    """

    def __init__(
        self, store: Store, currency: str, max_age: timedelta = MAX_QUOTE_AGE
    ) -> None:
        self._bars = store.stocks("pricing_bars")
        self._quotes = store.currencies("pricing_quotes")
        self._priced = store.table("priced_bars", _PRICED_BARS_SPEC)
        self._currency, self._max_age = currency, max_age

    def update(self, messages: DataFrame, label: str | None = None) -> None:
        """Process a batch of messages from :func:`~tickloom.operators.messages.union_feeds`."""
        is_target_pair = (F.col("from_currency") == PRICE_CURRENCY) & (
            F.col("to_currency") == self._currency
        )
        valid_quotes = quotes(messages.filter("feed = 'fx'")).filter(
            is_target_pair & is_finite_positive("exchange_rate")
        )
        has_history = self._bars.is_written()
        new_quotes, new_bars = run_concurrently(
            messages.sparkSession,
            lambda: self._quotes.upsert(valid_quotes, label),
            lambda: self._bars.upsert(ticks(messages.filter("feed = 'stock'")), label),
        )
        bars = self._affected_bars(new_bars, new_quotes) if has_history else new_bars

        days = collect_epoch_days(bars, "time", self._max_age)
        rates = self._quotes.read(days).selectExpr(
            "to_currency as currency", "time as quote_time", "exchange_rate"
        )
        priced = join_rates_as_of(
            bars.select(*STOCKS_SPEC.keys, "value"),
            "time",
            rates,
            [self._currency],
            self._max_age,
        )
        priced = priced.withColumn(
            "converted_value", F.expr("double(value) * exchange_rate")
        )
        self._priced.upsert(
            detect_changes(self._priced.read(days), priced, STOCKS_SPEC.keys), label
        )

    def _affected_bars(self, new_bars: DataFrame, new_quotes: DataFrame) -> DataFrame:
        """Return the current version of the batch's bars and of the bars in each new quote's period or the next."""
        period = period_number("time", max(self._max_age, MINUTE))
        quote_periods = new_quotes.select(
            F.explode(F.array(period, period + 1)).alias("period")
        ).distinct()
        quote_periods = quote_periods.withColumn("quoted", F.lit(True))
        new_bar_keys = new_bars.select(*STOCKS_SPEC.keys, F.lit(True).alias("sent"))
        days = collect_epoch_days(
            new_bars.select("time").union(new_quotes.select("time")),
            "time",
            self._max_age,
        )
        candidates = lookup_join(
            self._bars.read(days).withColumn("period", period),
            quote_periods,
            ["period"],
            "left",
        )
        return materialize(
            candidates.join(new_bar_keys, list(STOCKS_SPEC.keys), "left").filter(
                "quoted or sent"
            )
        )

    def read(self) -> DataFrame:
        return self._priced.read()
