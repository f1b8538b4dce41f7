"""A small market dataset covering every edge case that the input tables allow.

All data is synthetic, including the deliberately corrupted payloads and CSV lines.
It is skewed (one symbol has a third of the rows), IDs cross zero and 32-bit boundaries, and timestamps have ties.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.rows import make_arrow_table
from tickloom.market import TIMEFRAMES
from tickloom.schemas import INPUT_SCHEMAS

LOCAL_TZ = timezone(timedelta(hours=5, minutes=30))
BUSY = "ACME-FUT"
LISTED_SYMBOLS = [
    BUSY,
    "A_B_3min",
    "M&M 50",
    "acme-fut",
    "ＷＩＤＥ",
    "📈",
    "INDEX",
    "FLAT",
]
UNLISTED = ["", "a/b:c", "TRAIL ", "100%41", ".hidden", "UNKNOWN"]
TOKENS = {
    symbol: str(700 + index) for index, symbol in enumerate([*LISTED_SYMBOLS, "SILENT"])
}

# A Wednesday to a Saturday, then the following Monday to Wednesday.
SESSION_OPENS = [
    datetime(2025, 2, day, 9, 15, tzinfo=LOCAL_TZ) for day in (5, 6, 7, 8, 10, 11, 12)
]

EDGE_CASE_FIELDS = [
    None,
    0,
    0.0,
    -0.0,
    "0",
    "",
    " ",
    False,
    True,
    "false",
    "null",
    [],
    {},
    "[]",
    [1],
    {"a": 1},
]
EDGE_CASE_NUMBERS = [
    "12.5",
    " 7 ",
    "1e2",
    "-3",
    "+4.",
    ".5",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1d",
    "1,5",
    "--",
]

EDGE_CASE_MESSAGES = [
    None,
    "",
    "pong",
    "42",
    "null",
    '"{\\"token\\":\\"700\\"}"',
    "[]",
    "{}",
    "[[{}],null,3]",
    '[{},"{}",[],{"ltp":5}]',
    '\n\t {"token" : "701" , "ltp" : 1E3 , "volume" : -0} \r\n',
    '{"token":"700","ltp":',
    '{"token":"700","ltp":5} trailing',
    '{"ltp":5},{"ltp":6}',
    '[{"ltp":5}]]',
    "{'token':'700'}",
    '{"token":"\\u0037\\u0030\\u0031","ltp":"\\u0039"}',
    '{"Token":"700","LTP":5,"depth":{"token":"702","ltp":8}}',
    '{"token":-5,"name":7,"ltp":1}',
    '{"token":700.0,"name":"","ltp":2}',
    '{"token":"0700","name":"12","ltp":3}',
    '{"token":true,"name":"true","ltp":4}',
    '{"token":"x","name":"{}","ltp":4,"time":1e11}',
    '{"token":"x","name":{},"ltp":4,"exchange_timestamp":-1,"time":1738727100}',
]

EDGE_CASE_RESPONSES = [
    (None, None),
    (None, "RATE limit"),
    (
        '{"status":true,"data":[["2025-02-05T09:15:00Z",1,1,1,1,1]]}',
        "could not generate",
    ),
    (None, ""),
    ("<html>busy</html>", None),
    ("[]", None),
    ('{"status":false,"errorcode":"AB1004"}', None),
    ('{"status":false,"errorcode":"AB1004","message":""}', None),
    ('{"status":0,"errorcode":"ab1004","message":null}', None),
    ('{"status":"","errorcode":null}', None),
    ('{"status":"false","data":[]}', None),
    ('{"status":1,"data":{"a":1}}', None),
    ('{"status":true,"data":[null]}', None),
    ('{"status":true,"data":[[]]}', None),
    ('{"status":true,"data":["2025-02-05T09:15:00Z"]}', None),
    ('{"status":true,"data":[["2025-02-30T09:15:00Z",1]]}', None),
    ('{"status":true,"data":[["2025-02-05T09:15:00",1]]}', None),
    ('{"status":true,"data":[["2025-02-05T09:15Z",1]]}', None),
    ('{"status":true,"data":[["2025-02-05T09:15:00Z",1,2,3,4,5,6]]}', None),
    (
        '{"status":"0","data":[["2025-02-04 22:45:00-05:00"],["2025-02-05T03:45:00Z",[1],{},true]]}',
        None,
    ),
    ('{"status":true,"data":[["2025-02-05T09:15:00Z",1,', None),
]

EDGE_CASE_LINES = [
    "",
    "\r",
    "Datetime,Open,High,Low,Close,Volume",
    "2025-02-05 09:1",
    "2025-02-30 09:15:00,1,1,1,1,1",
    "2025-02-05T09:15:00,1,1,1,1,1",
    '"2025-02-05 09:15:00",1,1,1,1,1',
    "2025-02-05 09:15:00,1,1,1,1,1,1",
    " 2025-02-04 03:45:00+00:00 , 1 ,\t2,x,,1e2\r",
    "2025-02-04 09:18:00,,,,,,,,,,",
]


class EdgeCaseMarket:
    """Test data generator. Each public method returns the rows of the input table with the same name."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def _chance(self, share: float) -> bool:
        return self.random.random() < share

    def _rarely(
        self, usual: object, *edge_cases: object, share: float = 0.04
    ) -> object:
        return self.random.choice(edge_cases) if self._chance(share) else usual

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        rows_with_ids, row_id = [], -(2**38)
        for row in rows:
            row_id += self.random.choice([1, 1, 1, 7, 2**31])
            rows_with_ids.append((row_id, *row))
        return rows_with_ids

    def _trades(self, count: int) -> list[tuple]:
        """Generate (symbol, time, price, volume, arrival) tuples in arrival order. Prices share one random walk."""
        arrivals = sorted(
            self.random.choice(SESSION_OPENS)
            + timedelta(seconds=self.random.randrange(-30, 1160) * 20)
            for _ in range(count)
        )
        trades, base_price = [], 50_000
        for arrival in arrivals:
            if trades and self._chance(0.03):
                trades.append((*self.random.choice(trades[-60:])[:4], arrival))
                continue
            symbol = (
                BUSY
                if self._chance(0.3)
                else self._rarely(self.random.choice(LISTED_SYMBOLS), *UNLISTED)
            )
            base_price += self.random.randint(-40, 40)
            price = (
                500.0
                if symbol == "FLAT"
                else float(base_price + self.random.randint(-150, 150))
            )
            price = self._rarely(
                self._rarely(price, None), 0.0, -5.0, price * 10, share=0.004
            )
            volume = 0.0 if symbol == "INDEX" else float(self.random.randint(1, 90))
            delay = self._rarely(
                self.random.choice([0, 0, 1e-6, 0.25]),
                60,
                120,
                121,
                9e4,
                -60,
                -61,
                share=0.1,
            )
            trades.append(
                (
                    symbol,
                    arrival - timedelta(seconds=delay),
                    price,
                    self._rarely(volume, None, -volume),
                    arrival,
                )
            )
        return trades

    def ticks(self) -> list[tuple]:
        late_ts = SESSION_OPENS[-1] + timedelta(hours=15)
        edge_case_ticks = [
            ("NO PRICE", late_ts, None, 3.0, late_ts),
            ("ONCE", late_ts, 1.0, None, late_ts),
            (
                BUSY,
                datetime(1969, 12, 31, 23, 59, 30, tzinfo=timezone.utc),
                49_000.0,
                1.0,
                late_ts,
            ),
        ]
        return self._numbered(self._trades(6500) + edge_case_ticks)

    def _tick_object(
        self, symbol: str, ts: datetime, price: float | None, volume: float | None
    ) -> dict:
        token = TOKENS.get(symbol, "999")
        epoch = ts.timestamp()
        tick = {
            "token": self._rarely(token, int(token), f" {token}"),
            "name": self._rarely(symbol, *EDGE_CASE_FIELDS),
            "last_traded_price": self._rarely(
                price, *EDGE_CASE_FIELDS, *EDGE_CASE_NUMBERS
            ),
            "ltp": self._rarely(None, price, *EDGE_CASE_FIELDS, share=0.5),
            "volume": self._rarely(volume, *EDGE_CASE_FIELDS, *EDGE_CASE_NUMBERS),
            "exchange_timestamp": self._rarely(
                epoch, str(epoch), epoch * 1000, *EDGE_CASE_FIELDS, share=0.1
            ),
            "time": self._rarely(None, epoch, share=0.5),
        }
        return {
            field: value
            for field, value in tick.items()
            if value is not None or self._chance(0.2)
        }

    def feed_messages(self) -> list[tuple]:
        messages, pending = [], []
        for *trade, arrival in self._trades(6500):
            pending.append(
                self._rarely(self._tick_object(*trade), "beat", None, share=0.01)
            )
            if self._chance(0.5):
                payload = json.dumps(pending[0] if len(pending) == 1 else pending)
                messages.append(
                    (arrival, self._rarely(1, 2, None, share=0.02), payload)
                )
                pending = []
        messages += [(messages[-1][0], 1, payload) for payload in EDGE_CASE_MESSAGES]
        rows_with_ids = self._numbered(messages)
        return (
            rows_with_ids
            + self.random.choices(rows_with_ids, k=60)
            + rows_with_ids[5:6] * 40
        )

    def _bars(self, start: datetime, minutes: int, count: int) -> Iterator[tuple]:
        """Yield (time, open, high, low, close, volume) tuples with gaps, runs of nulls and misaligned timestamps."""
        close, is_null = 500.0, False
        for index in range(count):
            open_price = close
            close = round(close + self.random.choice([0, 0.05, -0.05, 1.3, -1.25]), 2)
            is_null = self._chance(0.6 if is_null else 0.06)
            values = [
                open_price,
                max(open_price, close) + 0.1,
                min(open_price, close),
                None if is_null else close,
                10.0 * index,
            ]
            time = start + timedelta(
                minutes=minutes * index, seconds=self._rarely(0, 20, 60)
            )
            if self._chance(0.95):
                yield time, *(
                    self._rarely(value, None, 0.0, -1.0, share=0.01) for value in values
                )

    def _loads(
        self, start_times: list[datetime], symbols: list[str]
    ) -> Iterator[tuple]:
        """Yield (run_id, symbol, timeframe, bars) tuples. Bars are sometimes reversed or have duplicate timestamps."""
        for run_id, start in enumerate(start_times, 1):
            for symbol in symbols:
                for timeframe in TIMEFRAMES:
                    n_bars = (
                        90
                        if symbol == BUSY
                        else self.random.choice([0, 1, 13, 14, 15, 30])
                    )
                    bars = list(self._bars(start, timeframe.minutes, n_bars))
                    bars += self._bars(
                        start, timeframe.minutes, self._rarely(0, 3, share=0.3)
                    )
                    yield run_id, symbol, timeframe.label, self._rarely(
                        bars, bars[::-1], share=0.1
                    )

    def candles(self) -> list[tuple]:
        start_times = [
            SESSION_OPENS[0],
            SESSION_OPENS[0] + timedelta(minutes=15),
            SESSION_OPENS[-3],
            SESSION_OPENS[-2],
            SESSION_OPENS[1],
        ]
        rows = [
            (*load, *bar)
            for *load, bars in self._loads(
                start_times, LISTED_SYMBOLS[:4] + UNLISTED[:5]
            )
            for bar in bars
        ]
        duplicate_key_rows = [
            (2, BUSY, "3min", SESSION_OPENS[0], 1.0, 2.0, 0.5, 1.0 + index, None)
            for index in range(200)
        ]
        return self._numbered(rows + duplicate_key_rows)

    def stored_bars(self) -> list[tuple]:
        start_times = [
            SESSION_OPENS[0] - timedelta(days=1),
            SESSION_OPENS[0],
            SESSION_OPENS[2],
        ]
        return self._numbered(
            [
                (*load[1:3], *bar)
                for load in self._loads(start_times, LISTED_SYMBOLS[:6])
                for bar in load[3]
            ]
        )

    def candle_responses(self) -> list[tuple]:
        responses = [
            (9, f"ODD{index}", "1min", *response)
            for index, response in enumerate(EDGE_CASE_RESPONSES)
        ]
        for *request, bars in self._loads(
            SESSION_OPENS[:1] * 2 + SESSION_OPENS[1:2],
            LISTED_SYMBOLS[:4] + UNLISTED[:5],
        ):
            data = [
                [
                    time.isoformat(self.random.choice("T ")),
                    *(self._rarely(x, *EDGE_CASE_NUMBERS) for x in values),
                ]
                for time, *values in bars
            ]
            failures = self.random.choices(
                EDGE_CASE_RESPONSES[:8], k=self.random.choice([0, 0, 1, 2, 4])
            )
            success = [
                (json.dumps({"status": True, "data": data}), None)
            ] * self._chance(0.9)
            responses += [(*request, *attempt) for attempt in failures + success]
        return self._numbered(responses)

    def bar_files(self) -> list[tuple]:
        file_names = [
            "notes.txt",
            "live_X_5min.csv",
            "X_one_minute.csv",
            "X_ONE_MINUTE.csv.bak",
            "live_1min.csv",
        ]
        for symbol in [*LISTED_SYMBOLS[:6], "live_X", "TRAIL ", "_under", "a+b%20[1]*"]:
            for timeframe in self.random.sample(TIMEFRAMES, 2):
                file_names += [
                    f"{symbol}_{timeframe.interval_name}.csv",
                    f"live_{symbol}_{timeframe.label}.csv",
                ]
        rows = []
        for file_name in file_names:
            time_format = "%Y-%m-%d %H:%M:%S" + (
                "" if file_name.endswith("min.csv") else "+05:30"
            )
            stale_indicators = self.random.choice(
                [[], [None] * 5, [1.5, 2.5, None, 55.0, "x"]]
            )
            lines = ["Datetime,Open,High,Low,Close,Volume,EMA9,EMA20,EMA50,RSI,VWAP"]
            for time, *values in [
                *self._bars(SESSION_OPENS[0], 3, 12),
                *self._bars(SESSION_OPENS[0], 3, 2),
            ]:
                fields = [
                    "" if value is None else str(value)
                    for value in (*values, *stale_indicators)
                ]
                lines.append(
                    self._rarely(
                        ",".join([time.strftime(time_format), *fields]),
                        *EDGE_CASE_LINES,
                        share=0.15,
                    )
                )
            step = self._rarely(1, 3, share=0.2)
            rows += [
                (file_name, 1 + step * index, line) for index, line in enumerate(lines)
            ]
        return rows

    def instruments(self) -> list[tuple]:
        return [
            (token, symbol, *(("SIDE", 2) if symbol == "M&M 50" else ("MAIN", 1)))
            for symbol, token in TOKENS.items()
        ]

    def subscriptions(self) -> list[tuple]:
        rows = [
            (1, [*TOKENS.values(), "999"]),
            (1, ["700", "700", None, " 701"]),
            (2, ["700"]),
            (2, []),
            (3, None),
        ]
        return self._numbered(rows)

    def fetch_runs(self) -> list[tuple]:
        minute_offsets = [
            -600,
            15,
            45,
            112.5,
            112.5,
            200,
            131 + 1 / 3,
            374,
            700,
            890,
            1440 + 260,
            7 * 1440 + 100,
        ]
        return [
            (run_id, SESSION_OPENS[0] + timedelta(minutes=offset))
            for run_id, offset in enumerate(minute_offsets, 1)
        ]

    def timeframes(self) -> list[tuple]:
        return [
            (timeframe.label, timeframe.interval_name, timeframe.minutes)
            for timeframe in TIMEFRAMES
        ]


def write_tables(folder: Path, seed: int = 1, empty: bool = False) -> None:
    """Write all input tables as Parquet in random row order. With ``empty``, only ``timeframes`` has rows."""
    market = EdgeCaseMarket(seed)
    for table in INPUT_SCHEMAS:
        rows = [] if empty and table != "timeframes" else getattr(market, table)()
        market.random.shuffle(rows)
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
