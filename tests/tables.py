"""Generate small input tables with edge-case rows. All names and values are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
NULL_AND_NON_FINITE_VALUES = [None, NAN, INF, -INF]
# Deliberate edge cases: empty, padded, quoted and multi-line text, two Unicode normal forms, and null-like strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " pad ",
    'say "a,b"',
    "two\nlines",
    "cr\r\nlf\r",
    "\\N",
    "null",
    "#",
    "é",
    "é",
    "😀",
    "￮",
]


def write_table(
    data_dir: Path,
    table_name: str,
    rows: Iterable[Sequence],
    file_stem: str | None = None,
) -> str:
    """Write rows to Parquet using the table's declared schema, and return the directory path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    data_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        data_dir / f"{file_stem or table_name}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


class EdgeCaseTableFactory:
    """Generate a mix of realistic and invalid rows, with one method per table."""

    def __init__(self, seed: int = 7):
        self.chance = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        """Write all the tables, and return the directory path."""
        for table_name in SCHEMAS:
            write_table(data_dir, table_name, getattr(self, table_name)())
        return str(data_dir)

    def mostly(
        self, value: object, edge_cases: Sequence = (None,), share: float = 0.1
    ) -> object:
        """Return a random edge case with probability `share`, otherwise `value`."""
        return self.chance.choice(edge_cases) if self.chance.random() < share else value

    def text(self, *choices: str) -> str | None:
        return self.mostly(self.chance.choice(choices), EDGE_CASE_TEXTS, 0.15)

    def site_users(self) -> Iterable[tuple]:
        invalid_dates = [
            None,
            "2013-02-30",
            "2013-2-3",
            " 2013-02-03",
            "2013-02-03\n",
            "0000-00-00",
            "03/02/2013",
        ]
        invalid_timestamps = [
            None,
            20130230101010,
            2013020310101,
            20130203241010,
            20130203101060,
            -2013020310101,
            0,
        ]
        for i in range(120):
            yield (
                f"user{i}",
                self.mostly(
                    f"2013-{i % 12 + 1:02d}-{i % 28 + 1:02d}", invalid_dates, 0.3
                ),
                self.mostly(20120311023000 + i % 60, invalid_timestamps, 0.3),
                self.mostly("2014-01-05", invalid_dates, 0.5),
                self.text("FEMALE", "Male", "male"),
                self.mostly(
                    15.0 + i % 70,
                    [
                        *NULL_AND_NON_FINITE_VALUES,
                        14.9,
                        19.5,
                        100.0,
                        100.5,
                        1985.0,
                        2014.0,
                        -1.0,
                    ],
                    0.4,
                ),
                self.text("email", "social"),
                self.mostly(i % 3),
                self.text("en", "ca", "CA", "fr"),
                *(self.text("a", "b") for _ in range(4)),
                self.text("iPad", "ipad", "Mac Desktop", "Other/Unknown"),
                self.text("Fox", "Owl") if i < 110 else "OnlyNew",
                (
                    self.chance.choice(
                        ["none", "none", "XA", "XA", "xa", "XB", "XC", "XD", ""]
                    )
                    if i < 95
                    else None
                ),
            )

    def user_sessions(self) -> Iterable[tuple]:
        yield from [("user1", "count", "view", "page", "phone", 5.0)] * 150
        yield "user2", None, None, None, None, None
        for _ in range(450):
            user_id = self.mostly(
                f"user{self.chance.choice([1, self.chance.randrange(3, 150)])}",
                [None, "", "USER1"],
            )
            seconds = self.mostly(
                round(self.chance.expovariate(0.01), 1),
                [*NULL_AND_NON_FINITE_VALUES, -3.0, 0.0, -0.0],
            )
            yield user_id, *(
                self.text("count", "view", "type_view") for _ in range(4)
            ), seconds

    def countries(self) -> Iterable[tuple]:
        yield "XA", 10.5, -20.0, 0.0, 5e5, "aa", 0.0
        yield "XB", NAN, 3.0, INF, None, " b,b ", 70.0
        yield "XC", 1.0, 2.0, 3.0, 4.0, None, 5.0
        yield "XZ", 1.0, 2.0, 3.0, 4.0, "", 5.0

    def age_gender_buckets(self) -> Iterable[tuple]:
        yield from [("XA", "0-4", "male", 10.5)] * 2
        yield from (
            (code, None, "female", amount)
            for code in ("XA", "XB", "XD", "XZ", None)
            for amount in NULL_AND_NON_FINITE_VALUES
        )

    def feature_scores(self) -> Iterable[tuple]:
        names = [
            "age",
            "age",
            "language",
            "action=count",
            "language:XA",
            "weighted_feature",
            "retired",
            None,
        ]
        scores = [(name, 0.1) for name in names] + [
            ("gender", score) for score in (*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0)
        ]
        return ((i, *score) for i, score in enumerate(scores))

    def signal(self, mode: int) -> list[list[float]]:
        return [
            [
                mode * (sensor == 0)
                + math.sin(step / (1 + mode))
                + self.chance.gauss(0, 0.5)
                for sensor in range(9)
            ]
            for step in range(128)
        ]

    def sensor_segments(self) -> Iterable[tuple]:
        def one_hot(mode: int) -> list[int]:
            return [int(i == mode) for i in range(6)]

        # Mode 4 is absent from the training set, and mode 5 from the test set.
        rows = [
            ("train", self.signal(mode), one_hot(mode))
            for mode in (0, 1, 2, 3, 5)
            for _ in range(8)
        ]
        rows += [
            ("test", self.signal(mode), one_hot(mode))
            for mode in range(5)
            for _ in range(2)
        ]
        valid_signal = rows[-1][1]
        rows += [
            ("test", valid_signal, one_hot(0)),
            ("other", valid_signal, one_hot(0)),
        ]
        rows.append(
            ("train", [[0.1, *step[1:]] for step in self.signal(0)], one_hot(0))
        )
        ragged = [valid_signal[0][:8], valid_signal[1] + [1.0], *valid_signal[2:]]
        invalid_signals = [
            None,
            [],
            valid_signal[:5],
            valid_signal + valid_signal[:1],
            [None, *valid_signal[1:]],
            ragged,
        ]
        invalid_signals += [
            [[value, *valid_signal[0][1:]], *valid_signal[1:]]
            for value in NULL_AND_NON_FINITE_VALUES
        ]
        rows += [("train", samples, one_hot(1)) for samples in invalid_signals]
        invalid_labels = [
            None,
            [],
            [0] * 6,
            [1, 1, 0, 0, 0, 0],
            [2, -1, 0, 0, 0, 0],
            [1, None, 0, 0, 0, 0],
            [1, 0],
            [None] * 6,
        ]
        rows += [("test", valid_signal, flags) for flags in invalid_labels]
        return ((i * 3 - 9, *row) for i, row in enumerate(rows))

    def gas_quotes(self) -> Iterable[tuple]:
        start, rows = date(2016, 1, 4), []
        for day in range(0, 950, 3):
            price = round(200 + 30 * math.sin(day / 58) + self.chance.gauss(0, 3), 3)
            if not 400 < day < 425:
                rows.append(
                    (
                        1,
                        start + timedelta(day),
                        self.mostly(price, [*NULL_AND_NON_FINITE_VALUES, 0.0, 0.0]),
                    )
                )
            rows.append((2, start + timedelta(day), 0.1))
        rows += [(1, start + timedelta(30), float(price)) for price in range(150, 250)]
        rounding_ties = [0.0, 1.001, 0.0, 1.002, 0.0, 1.003, -3.0]
        rows += [
            (3, start + timedelta(day), price)
            for day, price in enumerate(rounding_ties)
        ]
        rows += [
            (4, start, 0.0),
            (5, None, 9.0),
            (6, start, 5.0),
            (6, start + timedelta(21), -5.0),
        ]
        self.chance.shuffle(rows)
        return ((i, *row) for i, row in enumerate(rows))

    def gas_contracts(self) -> Iterable[tuple]:
        for contract_id in range(160):
            start = date(2015, 12, 1) + timedelta(self.chance.randrange(1200))
            days = self.chance.choice([-3, 0, 1, 9, 40, 200])
            dates = self.mostly(start, share=0.05), self.mostly(
                start + timedelta(days), share=0.05
            )
            term_choices = [2.0, -0.5], [190.0], [1e3]
            terms = (
                self.mostly(
                    self.chance.choice(choices), NULL_AND_NON_FINITE_VALUES, 0.05
                )
                for choices in term_choices
            )
            limit_choices = (
                ["0", "0.001", "-0.001"],
                ["0.001", "0.0300001"],
                ["0", "0.2", "0.041"],
                ["0.041", "1"],
            )
            limits = (
                self.mostly(Decimal(self.chance.choice(choices)), share=0.03)
                for choices in limit_choices
            )
            contract_type = self.mostly(
                ["capped", "flexible"][contract_id % 2], [None, "Capped"], 0.05
            )
            yield contract_id, contract_type, self.mostly(
                1, [None, 2, 3, 4, 6, 99], 0.4
            ), *dates, *terms, *limits

    def curve_points(self) -> Iterable[tuple]:
        def curve(x: float) -> float:
            return (
                0.6 * math.log(2 * x)
                + 2.8 * math.cos(math.pi * (x - 1.1) * 0.52)
                + 0.1 * x
            )

        rows = [
            (1, x / 10, curve(x / 10) + self.chance.gauss(0, 0.1))
            for x in range(1, 121)
        ]
        rows += [
            (
                2,
                x / 2,
                self.mostly(
                    curve(x / 2) + self.chance.gauss(0, 0.1), NULL_AND_NON_FINITE_VALUES
                ),
            )
            for x in range(1, 37)
        ]
        rows += [(1, 0.0, -INF), (1, NAN, 1.0), rows[0], (5, None, None)]
        rows += [(3, float(x % 9), 1.0 * x) for x in range(30)] + [
            (4, x - 3.0, 2.0) for x in range(12)
        ]
        self.chance.shuffle(rows)
        return ((i * 2, *row) for i, row in enumerate(rows))

    def futures_candles(self) -> Iterable[tuple]:
        price_a, price_b = 100.0, 50.0
        for step in range(660):
            # The timestamps include an hour skipped by daylight saving time in many time zones.
            timestamp = datetime(2020, 12, 1, 2) + timedelta(
                days=step // 3, minutes=40 * (step % 3)
            )
            price_a = price_a + self.chance.gauss(0.1, 1)
            price_b = price_b + self.chance.gauss(0, 1)
            cointegrated_price = price_a + price_b / 2 + self.chance.gauss(0, 0.2)
            for ticker, price, is_listed in (
                ("b", price_a, step > 7),
                ("B", price_b, step < 650),
                ("b ", cointegrated_price, True),
            ):
                for _ in range(self.chance.choice([0, 1, 1, 1, 2]) * is_listed):
                    yield 1, self.mostly(timestamp, share=0.02), ticker, self.mostly(
                        price, [*NULL_AND_NON_FINITE_VALUES, price + 1]
                    )
            if step < 120:
                yield from (
                    (2, timestamp, ticker, price)
                    for ticker, price in (
                        ("", 0.1),
                        ('a,"b"', price_a),
                        ("c\n", price_b),
                    )
                )
            if step < 12:
                yield 3, timestamp, "abcd"[step % 4], price_a
                yield 4, timestamp, "abc"[step // 4], price_a
                yield 5, timestamp, None, 1.0

    def listings(self) -> Iterable[tuple]:
        for i in range(400):
            size = round(self.chance.uniform(25, 150), 1)
            bedrooms = self.chance.choice([0, 1, 2, 2, 3, 9])
            building = self.chance.choice([0, 0, 0, *range(8), i + 8])
            price = round(
                size * (5000 + 700 * (building % 8)) * self.chance.uniform(0.9, 1.1), -3
            )
            yield (
                (i * 7919) % 1009 - 300,
                self.mostly(["N", "n", ""][building % 3], [None, "N"], 0.05),
                self.mostly(f"House {building}", EDGE_CASE_TEXTS),
                self.mostly(
                    size, [*NULL_AND_NON_FINITE_VALUES, 0.0, -40.0, 9.9, 10.0], 0.05
                ),
                self.mostly(bedrooms, share=0.03),
                (
                    None
                    if bedrooms == 9
                    else self.mostly(
                        bedrooms * self.chance.choice([0.5, 1.0]),
                        [*NULL_AND_NON_FINITE_VALUES, 1e12],
                    )
                ),
                self.mostly(price, [*NULL_AND_NON_FINITE_VALUES, 9e7, 0.0], 0.05),
            )

    def track_points(self) -> Iterable[tuple]:
        def make_track_rows(
            scene: int, track: int, points: Iterable[tuple[int, int]]
        ) -> Iterable[tuple]:
            return (
                (scene, track, f"10:{second // 60:02d}:{second % 60:02d}", *xy)
                for second, xy in enumerate(points)
            )

        for track in range(40):
            y_offset = self.chance.choice([0, 0, 0, 400, 100 * track])
            n_steps = self.chance.randint(2, 6)
            points = (
                (500 * i // n_steps, y_offset + self.chance.randint(-60, 60))
                for i in range(n_steps + 1)
            )
            yield from make_track_rows(1, track, points)
        line = [(7 * i, 0) for i in range(70)]
        shapes = [
            line,
            line[::-1],
            [(x, 100) for x, _ in line[:65]],
            line[::10],
            line[::10],
            [(0, 0)],
        ]
        for track, shape in enumerate(shapes):
            yield from make_track_rows(2, track - 2, shape)
        for time_str in (
            None,
            "",
            "24:00:00",
            "1:00:00",
            "10:00:00 ",
            "10:00:00\n",
            "10:00:01",
        ):
            yield 2, 1, time_str, 3, 3
        yield from [
            (2, None, "10:00:00", 1, 1),
            (2, 9, "10:00:00", None, 1),
            (3, 1, "00:00:00", 5, 5),
        ] * 2
        yield from [
            (4, 1, "23:59:59", 2**31 - 1, 0),
            (4, 2, "23:59:59", -(2**31), 1),
            (4, 3, "00:00:00", 2**31 - 4, 4),
        ]
