"""Small edge-case datasets with valid keys and otherwise dirty data.

All data is synthetic, including the corrupted payloads and messages. It covers timestamps off the five-minute grid
and across midnight, NaN and infinite values, names that differ only in case or whitespace, arrival times that are
out of order relative to their offsets, and duplicate rows.
"""

import json
import math
from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.support import at

SYMBOLS = ["ZORVAK", "zorvak", "ZORVAK ", "", "007", "a/b=c%41", "Ünï€", "𝔸", "ｚ"]
EDGE_CASE_NUMBERS = [None, 0.0, -3.5, math.nan, math.inf, -math.inf]
EDGE_CASE_JSON_NUMBERS = [None, 0, -2.5, "12.5", "1e2", 1e39, 1e-40, "+7"]
EDGE_CASE_JSON_NUMBERS += ["n/a", "", "12,5", "12f", "0x10", True, [1], {"Value": 1}]
EDGE_CASE_VOLUMES = [
    None,
    0,
    -4,
    "12",
    "12.7",
    12.7,
    3_000_000_000,
    2**31 - 1,
    2**70,
    "many",
]
INVALID_TIMESTAMPS = [
    None,
    "None",
    "",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024",
    1704103200,
]
EDGE_CASE_TIME_ZONES = ["UTC", "Asia/Kolkata", "Exchange/Local", "", None]
EDGE_CASE_JSON = [
    None,
    "",
    " \n",
    "{}",
    "{ }\n",
    "null",
    "[1, 2]",
    '[{"Value": 1}]',
    "7",
    "<html>",
    '{"Value": 1,',
]
EDGE_CASE_JSON += ['{"a": {}', '{"Value": 1, "a": {"b": tru}, "Volume": 2}']

_MINUTE = timedelta(minutes=1)
_PAIRS = [
    *[
        ("USD", "EUR"),
        ("EUR", "USD"),
        ("USD", "RUB"),
        ("EUR", "RUB"),
        ("GBP", "USD"),
        ("EUR", "GBP"),
        ("USD", "USD"),
    ],
    *[
        ("USD", "eur"),
        ("USD", "EUR "),
        ("GBP", "AAA"),
        ("RUB", "AAA"),
        ("BBB", "AAA"),
        ("BBB", "𝔸"),
        ("XXX", "YYY"),
    ],
]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    bars = _generate_stored_stocks(rng)
    stock_messages = _generate_stock_messages(rng)
    fx_messages = _generate_fx_messages(rng)
    return {
        "intraday_polls": _with_duplicates(rng, _generate_intraday_polls(rng)),
        "fx_polls": _with_duplicates(rng, _generate_fx_polls(rng)),
        "stock_messages": _with_duplicates(rng, stock_messages),
        "fx_messages": _with_duplicates(rng, fx_messages),
        "feed_topics": _generate_feed_topics(rng, stock_messages, fx_messages),
        "stored_stocks": bars,
        "stored_currencies": _generate_stored_currencies(rng),
        "tick_archive": _generate_tick_archive(rng, bars),
    }


def _maybe_replace(rng: Random, value, replacements: list, probability: float = 0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _fuzz_timestamp(rng: Random, time: datetime):
    variants = [f"{time}.000", time.isoformat(), f"{time}.25"]
    return _maybe_replace(
        rng, _maybe_replace(rng, str(time), variants, 0.2), INVALID_TIMESTAMPS, 0.04
    )


def _fuzz_json(rng: Random, body: dict) -> str | None:
    body = {key: value for key, value in body.items() if rng.random() > 0.02}
    extra_fields = [
        {"Note": None},
        {"Remark": "é"},
        {"Remark": 5, "value": [], "a.b": {"Volume": 1}, "": False},
    ]
    body |= _maybe_replace(rng, {}, extra_fields)
    text = json.dumps(
        body, indent=_maybe_replace(rng, None, [2]), ensure_ascii=rng.random() < 0.5
    )
    return _maybe_replace(
        rng,
        text,
        [
            *EDGE_CASE_JSON,
            text[:-1],
            text + " trailing",
            f" {text}\n",
            json.dumps(text),
        ],
        0.08,
    )


def _generate_stored_stocks(rng: Random) -> list[tuple]:
    sessions = [at("10:00", day) for day in range(10)] + [
        at("23:00", day) for day in (2, 6, 8)
    ]
    times = [
        start + step * 5 * _MINUTE for start in sorted(sessions) for step in range(48)
    ]
    market_returns = [rng.gauss(0, 0.003) for _ in times]
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        log_price = math.log(20 + symbol_index)
        for time, market_return in zip(times, market_returns):
            log_price += (
                market_return
                if symbol_index < 4
                else rng.gauss(0, 0.003) - market_return * (symbol_index == 4)
            )
            outlier_factor = _maybe_replace(rng, 1, [1.3], 0.002 * (symbol_index > 2))
            price = round(math.exp(log_price + rng.gauss(0, 0.001)) * outlier_factor, 3)
            volume = rng.randint(50, 99) * (1 + symbol_index * (time.hour == 11))
            volume = _maybe_replace(rng, volume, [None, 0, -9, 2**31 - 1], 0.04)
            if rng.random() > 0.02 * symbol_index:
                rows.append(
                    (
                        symbol,
                        time,
                        _maybe_replace(rng, price, EDGE_CASE_NUMBERS, 0.02),
                        volume,
                    )
                )
            if symbol_index in (1, 5) and time.day < 4:
                off_grid_time = time + timedelta(seconds=97, microseconds=3)
                rows.append(
                    (symbol, off_grid_time, round(price * rng.uniform(1, 1.001), 3), 5)
                )
    rows += [("FLAT", time, 10.1, 100) for time in times]
    rows += [("ONE", times[0], 5.0, 1), ("NONE", times[0], None, None)]
    before_epoch = datetime(1969, 12, 31, 23, 30)
    rows += [
        ("OLD", before_epoch + step * 5 * _MINUTE, 1.0 + step % 3, 7)
        for step in range(30)
        if step != 4
    ]
    return rows


def _generate_stored_currencies(rng: Random) -> list[tuple]:
    intervals = [
        timedelta(microseconds=1),
        *[3 * _MINUTE] * 12,
        15 * _MINUTE,
        16 * _MINUTE,
        timedelta(seconds=20),
    ]
    rows = []
    for pair_index, pair in enumerate(_PAIRS):
        rate = 1 + pair_index / 1000
        for start in [at("09:30", day) for day in (0, 1, 2, 5)] + [at("23:00", 2)]:
            time = start
            for step in range(45 * (rng.random() < 0.9)):
                rate *= (
                    1
                    if 10 < step < 18
                    else math.exp(rng.gauss(0, 0.0005 if step < 30 else 0.003))
                )
                rows.append(
                    (*pair, time, _maybe_replace(rng, rate, EDGE_CASE_NUMBERS, 0.04))
                )
                time += rng.choice(intervals)
    return rows


def _generate_tick_archive(rng: Random, bars: list[tuple]) -> list[tuple]:
    bars_in_range = [bar for bar in bars if at("10:30", 0) <= bar[1] <= at("11:00", 1)]
    return [
        (
            3 * i,
            symbol,
            _maybe_replace(rng, time, [None, time + _MINUTE]),
            _maybe_replace(rng, value, EDGE_CASE_NUMBERS),
            _maybe_replace(rng, volume, [None, 1]),
        )
        for i, (symbol, time, value, volume) in enumerate(
            rng.choices(bars_in_range, k=900)
        )
    ]


def _generate_log_rows(
    rng: Random, entries: list[tuple[str, datetime, dict]]
) -> list[tuple]:
    offsets: dict[str, int] = {}
    rows = []
    for topic, appended_at, body in entries:
        step = _maybe_replace(rng, 1, [2, 5, 64, 2**21, 2**25])
        offsets[topic] = offsets.get(topic, rng.choice([-70, 0, 2**40])) + step
        text = _fuzz_json(rng, body)
        value = (
            None
            if text is None
            else _maybe_replace(
                rng, text.encode(), [text.encode("latin-1", "replace")], 0.5
            )
        )
        key = _maybe_replace(rng, None, [b"", b"key", b"\xff"])
        rows.append(
            (
                topic,
                0,
                offsets[topic],
                appended_at,
                key,
                _maybe_replace(rng, value, [b"\xc3(\xfa"], 0.01),
            )
        )
    return rows


def _generate_stock_messages(rng: Random) -> list[tuple]:
    entries = []
    for i in range(1200):
        slot = rng.randrange(6 + i // 100)
        body = {
            "Timestamp": _fuzz_timestamp(rng, at("10:20") + slot * 10 * _MINUTE),
            "Value": _maybe_replace(
                rng, 10 + slot + (rng.random() < 0.3) / 4, EDGE_CASE_JSON_NUMBERS, 0.15
            ),
            "Volume": _maybe_replace(rng, slot, EDGE_CASE_VOLUMES),
        }
        entries.append(
            (
                rng.choice(SYMBOLS),
                at("12:00") + (i // 2 + rng.randint(-70, 70)) * _MINUTE,
                body,
            )
        )
    return _generate_log_rows(
        rng,
        [*entries, ("silent", at("03:00", 2), {}), ("USD_and_EUR", at("12:00"), {})],
    )


def _generate_fx_messages(rng: Random) -> list[tuple]:
    entries = []
    for i in range(1500):
        pair = rng.choice(_PAIRS[:1] * 4 + _PAIRS[:9])
        appended_at = at("09:00") + (i * 2 // 3 + rng.randint(-2, 2)) * _MINUTE
        minutes_late = _maybe_replace(rng, 0, [-20, 1, 14, 31, 90, 500], 0.3)
        body = {
            "From Currency Code": _maybe_replace(
                rng, pair[0], [None, "", "7", 7, "true", True, ["USD"]], 0.03
            ),
            "To Currency Code": pair[1],
            "Exchange Rate": _maybe_replace(
                rng, round(rng.gauss(1, 0.003), 3), EDGE_CASE_JSON_NUMBERS
            ),
            "Last Refreshed": _fuzz_timestamp(
                rng, appended_at - minutes_late * _MINUTE
            ),
        }
        entries.append(
            (
                _maybe_replace(rng, "_and_".join(pair), ["USD_and_RUB"], 0.05),
                appended_at,
                body,
            )
        )
    return _generate_log_rows(rng, entries)


def _generate_feed_topics(
    rng: Random, stock_messages: list[tuple], fx_messages: list[tuple]
) -> list[tuple]:
    topic_configs = {
        "unused": ("stock", True, 5, None),
        "news": ("other", True, None, None),
    }
    for feed, messages in (("stock", stock_messages), ("fx", fx_messages)):
        for topic, _, offset, *_ in messages[:300]:
            retention = rng.choice([None, -1, 0, 110_000_000, 125_000_000, 2**63 - 1])
            topic_configs[topic] = (
                feed,
                rng.random() < 0.8,
                _maybe_replace(rng, offset, [None], 0.3),
                retention,
            )
    return [
        (topic, *values) for topic, values in topic_configs.items() if topic != "zorvak"
    ]


def _maybe_inject_api_error(rng: Random, payload: str | None) -> str | None:
    return _maybe_replace(
        rng,
        payload,
        ['{"Note": "Slow down"}', '{"note": 1}', '{"Error Message": "No"}'],
        0.2,
    )


def _generate_intraday_polls(rng: Random) -> list[tuple]:
    # New York's daylight saving transitions: one skips an hour and the other repeats one.
    dst_nights = [datetime(2024, 3, 10, 1, 30), datetime(2024, 11, 3, 0, 30)]
    times = [night + step * 30 * _MINUTE for night in dst_nights for step in range(5)]
    rows = []
    for _, poll_seq in zip(range(160), count(-5, 3_001)):
        series = {}
        for time in rng.sample(times, rng.randint(0, 8)):
            prices = {
                "1. open": "10",
                "2. high": "12",
                "3. low": "9",
                "4. close": str(rng.randint(9, 13)),
            }
            bar = {
                key: _maybe_replace(rng, text, EDGE_CASE_JSON_NUMBERS, 0.05)
                for key, text in prices.items()
            }
            bar["5. volume"] = _maybe_replace(rng, "100", EDGE_CASE_VOLUMES, 0.2)
            series[str(_fuzz_timestamp(rng, time))] = _maybe_replace(
                rng, bar, [None, {}, "none", []], 0.05
            )
        meta = {
            "3. Last Refreshed": rng.choice(["A", "A", "A", "a", "B", "B", "", None]),
            "6. Time Zone": _maybe_replace(
                rng, "America/New_York", EDGE_CASE_TIME_ZONES, 0.4
            ),
        }
        body = {
            "Meta Data": _maybe_replace(
                rng, meta, [None, "text", [meta], json.dumps(meta)], 0.05
            ),
            "Time Series (5min)": _maybe_replace(
                rng, series, [None, 3, "", [series], json.dumps(series)], 0.08
            ),
        }
        polled_at = at("09:00") + rng.randrange(200) * _MINUTE
        payload = _maybe_inject_api_error(rng, _fuzz_json(rng, body))
        rows.append(
            (
                poll_seq,
                rng.choice(SYMBOLS[:5]),
                polled_at,
                rng.choice([None, 0, 1]),
                payload,
            )
        )
    return rows


def _generate_fx_polls(rng: Random) -> list[tuple]:
    rows = []
    for i in range(600):
        pair = rng.choice(_PAIRS[:4])
        polled_at = at("09:00") + (i // 4 + rng.randint(-9, 9)) * _MINUTE
        quote = {
            "1. From_Currency Code": _maybe_replace(rng, pair[0], [None, "usd", "USD"]),
            "3. To_Currency Code": pair[1],
            "5. Exchange Rate": _maybe_replace(
                rng, f"{rng.gauss(1, 0.01):.6f}", EDGE_CASE_JSON_NUMBERS
            ),
            "6. Last Refreshed": _fuzz_timestamp(rng, polled_at),
            "8. Bid Price": _maybe_replace(
                rng,
                f"{rng.gauss(0.99, 0.01):.2f}",
                [*EDGE_CASE_JSON_NUMBERS, "-", "1e999"],
            ),
            "9. Ask Price": f"{rng.gauss(1.01, 0.01):.2f}",
        }
        body = {
            "Realtime Currency Exchange Rate": _maybe_replace(
                rng, quote, [None, {}, [quote], json.dumps(quote)]
            )
        }
        payload = _maybe_inject_api_error(rng, _fuzz_json(rng, body))
        rows.append((i * 997, *pair, polled_at, rng.choice([None, 0, 1]), payload))
    return rows
