"""Generate small random market datasets with frequent ties, duplicates, nulls and invalid records.

All data, including the corrupted payloads and CSV lines, is synthetic.
"""

import random
from datetime import timedelta

from tests.support import (
    bar,
    to_csv_line,
    day,
    hour,
    to_json_payload,
    response,
    make_staged_file,
    make_trade,
    write_datasets,
)
from wickline.functions.utc import DAY, HOUR
from wickline.schemas import BAR_COLUMNS

CLEAN_PAIRS = (
    "QORVEX_SPOT_AAA_USD",
    "Y_SPOT_AAA_USD",
    'X_SPOT_B,"V2"_USD',
    "É猫_SPOT_ZYRAQ_EUR",
)
MALFORMED_PAIRS = (
    "QORVEX_SPOT_AAA_USD ",
    "qorvex_spot_aaa_usd",
    "X_FTS_C_USD_6",
    "X_IDX_C",
    "ONE",
    "",
)
PAIRS = CLEAN_PAIRS + MALFORMED_PAIRS

_PAYLOAD_CORRUPTIONS = (
    lambda text: text[: len(text) // 2],
    lambda text: text + " trailing",
    lambda text: text + text,
    lambda text: text[1:-1],
    lambda text: text[:-1] + ", null]",
    lambda text: text[:-1] + ", 5]",
    lambda text: text[:-1] + ', {"price_open": "1.5"}]',
    lambda text: text[:-1] + ', {"trades_count": 1.5}]',
    lambda text: text[:-1] + ', {"time_open": 1772323200}]',
    lambda text: text[:-1] + ', {"time_open": "2026-02-30T00:00:00Z"}]',
    lambda text: text[:-1] + ', {"extra": {"price_open": "x"}, "Price_Low": []}]',
    lambda text: " \n" + text.replace(", ", ",\r\n\t") + "\n",
    lambda text: "<html>down</html>",
    lambda text: "[]",
    lambda text: None,
)

_LINE_CORRUPTIONS = (
    lambda line: line + ",extra",
    lambda line: line.partition(",")[2],
    lambda line: line + '"',
    lambda line: '"' + line,
    lambda line: "2026-13-01," + line.partition(",")[2],
    lambda line: '"2026-03-02",' + line.partition(",")[2],
    lambda line: ",,,,NaN,,,,,1.5,A",
    lambda line: '"","",,,1e-8,.5,5.,-1E+3,+2,"7",""',
    lambda line: "",
    lambda line: " ",
)


class _MarketDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def chance(self, probability):
        return self.random.random() < probability

    def price(self):
        return (
            self.random.choice([0.0, -1.0, 80.0])
            if self.chance(0.04)
            else self.quarter(7, 10)
        )

    def quarter(self, low, high):
        return self.random.randint(4 * low, 4 * high) / 4

    def bar(self, pair, start, period):
        row = bar(pair, start, self.price(), period, price_open=self.price())
        row["volume_traded"] = self.random.choice([0.0, -1.0, 1.0, 2.0, 2.0, 3.5, 20.0])
        row["time_close"] -= timedelta(minutes=self.random.randint(0, 2))
        if pair not in CLEAN_PAIRS:
            if self.chance(0.08):
                row["time_period_start"] += timedelta(minutes=20)
            if self.chance(0.08):
                row["time_period_end"] -= timedelta(microseconds=1)
            row.update({name: None for name in BAR_COLUMNS if self.chance(0.03)})
        return row

    def bars(self, pair, starts, period):
        rows = []
        for start in starts:
            if self.chance(0.85):
                rows.append(self.bar(pair, start, period))
                while pair not in CLEAN_PAIRS and self.chance(0.15):
                    rows.append(
                        rows[-1] if self.chance(0.5) else self.bar(pair, start, period)
                    )
        self.random.shuffle(rows)
        return rows

    def stored(self, time_fn, period, lengths):
        rows = []
        for pair, length in zip(PAIRS, lengths, strict=True):
            end = 8 - self.random.choice([0, 0, 1, 4])
            rows += self.bars(pair, map(time_fn, range(end - length, end)), period)
        rows += [
            bar("FLAT_SPOT_AAA_USD", time_fn(i), 0.1, period) for i in range(-40, 8)
        ]
        return rows + [bar(None, time_fn(1), 5.0, period)] * 60

    def runs(self, run_times, time_fn, period, span):
        return [
            {"run_at": run_at, **row}
            for run_idx, run_at in enumerate(run_times)
            for pair in (*PAIRS, "NEW_SPOT_AAA_USD")
            if self.chance(0.8)
            for row in self.bars(
                pair, map(time_fn, range(8 + run_idx - span, 9 + run_idx)), period
            )
        ]

    def responses(self, time_fn, period, span):
        rows = []
        for response_id in self.random.sample(range(1000), 150):
            pair, offset = self.random.choice(PAIRS), self.random.randint(7, 14)
            starts = [
                time_fn(offset - lag)
                for lag in (*range(span), 1095, 1096)
                if self.chance(0.6)
            ]
            payload = to_json_payload(self.bars(pair, starts, period))
            if self.chance(0.35) and payload != "[]":
                payload = self.random.choice(_PAYLOAD_CORRUPTIONS)(payload)
            status = self.random.choice([None, 429]) if self.chance(0.1) else 200
            fetched_at = time_fn(offset) + timedelta(
                minutes=self.random.choice([0, 0, 5])
            )
            rows.append(response(response_id, pair, fetched_at, payload, status))
        return rows

    def files(self):
        rows = []
        for file_id in self.random.sample(range(1000), 120):
            feed = self.random.choice(["daily", "hourly"] * 5 + ["Daily"])
            time_fn, period = (hour, HOUR) if feed == "hourly" else (day, DAY)
            starts = map(
                time_fn, self.random.sample(range(4, 12), self.random.randint(0, 3))
            )
            lines = [
                to_csv_line(row)
                for row in self.bars(self.random.choice(PAIRS), starts, period)
            ]
            lines = [
                (
                    self.random.choice(_LINE_CORRUPTIONS)(line)
                    if self.chance(0.2)
                    else line
                )
                for line in lines
            ]
            staged_at = day(self.random.randint(9, 12))
            line_ending = self.random.choice(["\n", "\r\n"])
            rows.append(make_staged_file(file_id, feed, staged_at, lines, line_ending))
        return rows

    def trades(self):
        delays = [
            timedelta(seconds=seconds)
            for seconds in (1, 1, 2, -5, -20_000, 7200, 7201, 2e5)
        ]
        rows = []
        for trade_id in self.random.sample(range(-500, 5000), 1500):
            pair = PAIRS[0] if self.chance(0.4) else self.random.choice(PAIRS)
            traded_at = hour(self.random.randint(2 * 24 * 5, 2 * 24 * 16) // 9 * 4.5)
            delay = self.random.choice(delays)
            row = make_trade(
                trade_id, pair, traded_at, self.price(), self.quarter(0, 2), delay
            )
            nullable_columns = ("asset_pair", "traded_at", "price", "quantity")
            row.update({name: None for name in nullable_columns if self.chance(0.03)})
            rows += [row] * self.random.choice([1, 1, 1, 2, 3])
        self.random.shuffle(rows)
        return rows


def write_edge_case_datasets(output_dir, seed):
    """Write every input dataset to ``output_dir`` and return the directory path."""
    generator = _MarketDataGenerator(seed)
    return write_datasets(
        output_dir,
        historical_data=generator.stored(
            day, DAY, (1200, 70, 45, 12, 400, 60, 35, 3, 1, 40)
        ),
        real_time_data=generator.stored(
            hour, HOUR, (200, 60, 2, 0, 90, 50, 0, 20, 5, 35)
        ),
        daily_batches=generator.runs(
            [hour(220 + 10 * run) for run in range(6)], day, DAY, span=34
        ),
        hourly_batches=generator.runs(
            [hour(9 + 4 * run) for run in range(9)], hour, HOUR, span=3
        ),
        history_responses=generator.responses(day, DAY, span=9),
        latest_responses=generator.responses(hour, HOUR, span=4),
        staged_files=generator.files(),
        trades=generator.trades(),
    )
