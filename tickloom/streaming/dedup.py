"""Streaming deduplication with no limit on how late duplicates can arrive."""

from pyspark.sql import DataFrame

from tickloom.operators.messages import quotes
from tickloom.sources.store import CURRENCIES_SPEC, Store


class QuoteDeduplicator:
    """Logs quotes deduplicated by pair, time and rate: exact duplicates are dropped and revised rates are kept.

    Quotes are checked against the log itself, so executors accumulate no state. A batch reads only the days it covers.
    """

    def __init__(self, store: Store) -> None:
        self._log = store.log(
            "distinct_quotes", CURRENCIES_SPEC.schema, ("time",), "time"
        )

    def update(self, messages: DataFrame, label: str | None = None) -> None:
        self._log.append_missing(quotes(messages), label)

    def read(self) -> DataFrame:
        return self._log.read()
