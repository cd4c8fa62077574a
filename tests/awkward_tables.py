"""Small edge-case input tables. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
FIRST_MONDAY = date(2020, 1, 6)
HISTORY_WEEKS = 110

SCHEMAS = {
    **TABLE_SCHEMAS,
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
    "part": "p_partkey bigint, p_brand string, p_type string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_CODES = [
    " padded ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#hash",
    "null",
    "É",
    "E\u0301",
]
EDGE_CASE_CODES += ["Ａ", "\U0001f955", '"', '""', " ", "\ttab", "\r"]
EDGE_CASE_WEEKS = [
    None,
    "",
    "2022-02-30",
    "0000-01-03",
    "2022-3-7",
    " 2022-03-07",
    "2022-03-07\n",
    "20220307",
]
EDGE_CASE_WEEKS += [
    "2022-03-07T00:00",
    "２０２２-03-07",
    "0001-01-01",
    "1582-10-10",
    "2022-03-09",
    "9999-01-04",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    " ",
    "1O0",
    " 1O0",
    "11O0",
    "12d",
    "0x1F",
    "1,204",
    "NaN",
    "inf",
    "1e999",
    "-1e999",
]
EDGE_CASE_COUNTS += [
    "5.",
    ".5",
    ".",
    "+7",
    "-3",
    " 84 ",
    "\t84",
    "84\n",
    "1e2",
    "1E-2",
    "1e",
    "007",
    "٨٤",
    "1_0",
]
EDGE_CASE_COUNTS += ["9" * 400, 'see "note",\nline two ' * 200]


def monday(index: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=index)


def _maybe_missing(rng: random.Random, value, rate: float = 0.06):
    """Return `value`, replaced with probability `rate` by null (null or NaN for floats)."""
    if rng.random() >= rate:
        return value
    return rng.choice([None, NAN]) if isinstance(value, float) else None


def _generate_demand_week(
    rng: random.Random, market: int, week: int, codes: list[str]
) -> list[tuple]:
    """Generate one week of clean rows for a market, with orders driven by subscribers, seasonality and events."""
    is_marketing = week % 5 == 0
    is_holiday = week % 9 == 0
    subscribers = float(400 + 2 * week + rng.randint(-20, 20))
    rows = []
    for i, code in enumerate(codes):
        seasonality = 1 + 0.3 * math.sin(math.tau * week / 52 + i)
        orders = (
            subscribers
            / 5
            * seasonality
            * (1.2 if is_marketing else 1)
            * (0.8 if is_holiday else 1)
        )
        counts = (
            float(round(orders + rng.gauss(0, 4))),
            subscribers,
            subscribers // 2 + week % 3,
        )
        rows.append((market, monday(week), code, *counts, is_marketing, is_holiday))
    return rows


def _corrupt_row(rng: random.Random, row: tuple) -> tuple:
    """Inject missing values and perturb the fortnightly count so it is inconsistent within its week."""
    values = (*row[3:5], row[5] + rng.randint(0, 3), *row[6:])
    return (*row[:3], *(_maybe_missing(rng, value) for value in values))


def _history(rng: random.Random) -> list[tuple]:
    rows = []
    for week in range(HISTORY_WEEKS):
        rows += _generate_demand_week(
            rng, 1, week, ["A", "B", "retired"] if week < 55 else ["A", "B"]
        )
        if week not in (70, 71):
            week_rows = _generate_demand_week(
                rng, 2, week, ["A", "a", "", *EDGE_CASE_CODES[:4]]
            )
            rows += [_corrupt_row(rng, row) for row in week_rows if rng.random() < 0.9]
        if week >= 98:
            rows += [
                _corrupt_row(rng, row)
                for row in _generate_demand_week(rng, 3, week, EDGE_CASE_CODES)
            ]
        if week >= 54:
            rows.append(
                (
                    4,
                    monday(week),
                    "flat",
                    5.0,
                    100.0,
                    None,
                    week % 4 == 0,
                    week % 4 == 0,
                )
            )
            rows.append(
                (
                    5,
                    monday(week),
                    "zero",
                    0.0,
                    10.0 * week,
                    float(week % 2),
                    week % 3 == 0,
                    False,
                )
            )
        if week >= 96:
            rows.append(
                (
                    6,
                    monday(week),
                    "sale",
                    float(week % 4),
                    0.0,
                    1.0,
                    week % 2 == 0,
                    None,
                )
            )
            rows.append((6, monday(week), "refund", -2.0, 0.0, 3.0, None, None))
    for market, n_weeks in ((7, 1), (8, 4), (9, 5), (-10, 7)):
        rows += [
            row
            for week in range(n_weeks)
            for row in _generate_demand_week(rng, market, 100 + week, ["A", "B"])
        ]
    rows += [
        (11, monday(week), "blank", None, None, None, None, None)
        for week in range(100, 109)
    ]
    for code, days in (("A", (0, 13, 27, 48, 55, 80)), ("B", (3, 22, 41, 62))):
        rows += [
            (2**40, monday(90) + timedelta(day), code, day / 8, 5.0, 2.5, False, True)
            for day in days
        ]
    return rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    def to_feed_record(row: tuple) -> tuple:
        market, week, code, orders, weekly_subscribers, *rest = row
        count = None if orders is None else f"{orders:g}"
        subscribers = (
            None
            if weekly_subscribers is None or math.isnan(weekly_subscribers)
            else int(weekly_subscribers)
        )
        return market, week.isoformat(), code, count, subscribers, *rest

    records = []
    for week in range(HISTORY_WEEKS - 2, HISTORY_WEEKS + 50):
        records += map(to_feed_record, _generate_demand_week(rng, 1, week, ["A", "B"]))
    for week in (*range(HISTORY_WEEKS - 1, HISTORY_WEEKS + 9), 70, 20):
        records += [
            to_feed_record(_corrupt_row(rng, row))
            for row in _generate_demand_week(
                rng, 2, week, ["A", "a", *EDGE_CASE_CODES[:3]]
            )
        ]
        records += [
            to_feed_record(_corrupt_row(rng, row))
            for row in _generate_demand_week(rng, 3, week, EDGE_CASE_CODES)
        ]
        records.append(
            (
                4,
                monday(week).isoformat(),
                "flat" if week % 4 else "Flat",
                "5",
                100,
                None,
                False,
                False,
            )
        )
    for count, week in zip(EDGE_CASE_COUNTS, range(80, 200)):
        records.append((5, monday(week).isoformat(), "zero", count, 7, NAN, None, True))
    records += [
        (12, week, code, "3", 1, 1.0, True, True)
        for week in EDGE_CASE_WEEKS
        for code in ("A", "", None)
    ]
    records.append((13, None, None, None, None, None, None, None))

    records += rng.sample(records, 40)
    records += [
        (*row[:3], rng.choice(["900", "1", "void", None]), *row[4:])
        for row in rng.sample(records, 40)
    ]
    start = datetime(2022, 2, 1, tzinfo=timezone.utc)
    feed_rows = [
        (
            3 * i - 50,
            row[0],
            start + timedelta(days=rng.randrange(60), hours=rng.uniform(0, 24)),
            *row[1:],
        )
        for i, row in enumerate(records)
    ]
    return feed_rows + rng.choices(feed_rows, k=60) + [feed_rows[7]] * 200


def _forecasts(rng: random.Random, series_keys: list[tuple]) -> tuple[list, list]:
    runs = {
        "001": range(70, 110),
        "002": range(100, 110),
        "01": range(105, 118),
        "": range(96, 99),
        "é/x": [109],
    }
    totals, shares = [], []
    for run, weeks in runs.items():
        for week in map(monday, weeks):
            for market in sorted({market for market, _ in series_keys}):
                total = rng.choice(
                    [rng.uniform(50, 400), rng.uniform(50, 400), 100.5, 7.0, -4.0]
                )
                if rng.random() < 0.95 and (market, run) != (1, "002"):
                    totals.append((market, run, week, _maybe_missing(rng, total)))
            for market, code in series_keys:
                share = rng.choice(
                    [rng.uniform(-0.05, 0.6), rng.uniform(0, 0.6), 0.25, 0.25, 0.0]
                )
                if rng.random() < 0.9:
                    shares += [
                        (market, run, week, code, _maybe_missing(rng, share))
                    ] * rng.choice([1, 1, 3])
    return totals, shares


def _generate_calendar(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(60):
        start = monday(60) + timedelta(rng.randrange(400))
        end = rng.choice([None, start + timedelta(rng.randint(-3, 12))])
        event_type = rng.choice(
            ["marketing", "marketing", "holiday", "holiday", "Holiday", None]
        )
        events.append(
            (
                rng.choice([None, "north", "north", "South", "nowhere"]),
                event_type,
                start,
                end,
            )
        )
    events.append(("north", "marketing", date(2021, 1, 2), date(2021, 1, 3)))
    events.append(("unknown", "holiday", date(2021, 12, 1), date(9999, 12, 31)))
    return [
        (event_id, *event, None) for event_id, event in enumerate(events + events[:3])
    ]


def _generate_order_lines(rng: random.Random) -> dict[str, list]:
    days = [day for day in range(90) if not 60 <= day < 76]
    order_dates = (
        datetime(1999, 11, 1) + timedelta(rng.choice(days), hours=23) for _ in range(50)
    )
    line_items = [
        (
            rng.randrange(55),
            _maybe_missing(rng, rng.randrange(12)),
            _maybe_missing(rng, rng.randint(-2, 9) / 2),
        )
        for _ in range(250)
    ]
    parts = [
        (key, rng.choice(["x", "X", None]), rng.choice(["big", "small", "", None]))
        for key in range(10)
    ]
    return {
        "orders": [
            (key, _maybe_missing(rng, key % 7), _maybe_missing(rng, day))
            for key, day in enumerate(order_dates)
        ],
        "customer": [
            (0, "home"),
            (1, "home"),
            (2, "Home"),
            (3, None),
            (4, "unknown"),
            (5, ""),
            (99, "idle"),
        ],
        "lineitem": line_items + line_items[:20],
        "part": [*parts, (99, "x", "never sold")],
    }


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, in random order."""
    rng = random.Random(seed)
    history = _history(rng)
    series_keys = sorted({(market, code) for market, _, code, *_ in history})
    listed_boxes = [
        (market, code)
        for market, code in series_keys
        if code != "retired" and market != 9
    ]
    totals, shares = _forecasts(rng, series_keys)
    event_types = ["marketing", "marketing", "holiday", "holiday", "Marketing", None]
    tables = {
        "demand_history": history,
        "demand_feed": _generate_feed(rng),
        "demand_uploads": [
            (upload_id, upload_id % 3, "export.csv", text)
            for upload_id, text in enumerate(UPLOADS)
        ],
        "markets": [
            (1, "One", "north"),
            (2, "Two", "South"),
            (3, None, None),
            (4, "Four", "unknown"),
            (99, "", ""),
        ],
        "listed_boxes": [
            *listed_boxes,
            (2, "unsold"),
            (99, "A"),
            (2, "A"),
            (6, "sale"),
        ],
        "total_forecasts": totals,
        "share_forecasts": shares,
        "uplift_overrides": [
            (
                override_id,
                market,
                _maybe_missing(rng, code),
                rng.choice(event_types),
                _maybe_missing(rng, uplift, 0.2),
                None,
            )
            for override_id, (market, code) in enumerate(
                rng.choices(series_keys, k=120)
            )
            for uplift in [rng.uniform(-1, 1)]
        ],
        "event_calendar": _generate_calendar(rng),
        **_generate_order_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table in `SCHEMAS`. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


HEADER = "week,box_type,box_orders,weekly_subscribers,fortnightly_subscribers,is_marketing_week,holiday_week"
UPLOADS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"{HEADER}\n2020-01-06,A,1O0,1O0,2.5,TRUE,0\n2020-01-06,A,1O0,1O0,2.5,TRUE,0\n",
    f"\ufeff\r\n{HEADER}\r\n\r\n2020-01-13, A ,7\r\n,,,,,,\r\n \r\n2020-01-20,B,8,9,1e999, true,fAlSe,extra,cells",
    f'"note, first",{HEADER},"last ""one"""\n"x, ""y""","2020-01-06","say ""hi"", ok"," 84","",NaN,"1",yes,z\n',
    ",".join(reversed(HEADER.split(",")))
    + '\n1,false,3,2,1,"""",2020-02-30\n0,1,.5,5.,-3,"",2020-02-29\n',
    f'{HEADER}\n2020-01-06,"{chr(34) * 20_000}",back\\,1,1,1,1\n2020-01-06,\U0001f955\ufeff,1,1,1,1,1\r',
    HEADER.replace("week,box", "Week,box") + "\n2020-01-06,A,1,1,1,1,1\n",
    HEADER.replace(",holiday_week", ", holiday_week").replace("box_orders,", "")
    + "\n2020-01-06,A,1,1,1,1\n",
]
