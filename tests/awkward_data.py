"""Synthetic input tables for tests, dense in edge cases that are rare in real data."""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import NAN, arrow_table

# The last two values sort in opposite order by code point and by UTF-16 code unit.
FAMILIES = ["STAPLES", "staples", "STAPLES ", 'A,"B"', "", None, "Ａ", "\U0001f34e"]
STORES = [
    (1, "Velmorra", "North", "D", 1),
    (2, "Velmorra", "South", "D", 1),
    (3, None, "North", None, None),
    (4, "Quay", None, "A", None),
    (5, "Silent", "South", "B", 2),
    (-6, "", "North", "A", 1),
    (2**53 + 1, "Quay", "South", "A", 3),
]
AMOUNTS = [None, NAN, 0, 0, 1, 1, 2, 2.5, 7.125, 40, -1, -1, -3]
PROMOTION_VALUES = [None, NAN, 0, 0, 0, 1, 2, -1]

# Synthetic CSV field values, including deliberately malformed ones.
DATE_STRINGS = [
    "2017-05-03",
    " 2017/05/04",
    "20170605\t",
    "2017-05-03 23:45:10",
    "2017-02-30",
]
DATE_STRINGS += [
    "03.05.2017",
    "2017-5-3",
    "2017",
    "2017-05-03 25:00:00",
    "soon",
    "",
    " NA ",
    None,
]
NUMBER_STRINGS = [
    "12",
    "12.9",
    "-12.9",
    "0012",
    "+5.0",
    "1.2e+02",
    ".5",
    "7.",
    " 3\t",
    "NaN",
    "1e999",
]
NUMBER_STRINGS += [
    "Infinity",
    "12,50",
    "7 pcs",
    "12d",
    "0x1F",
    "٣",
    "4\n",
    "",
    "NA",
    "na",
    None,
]
NOTES = [None, "", "NA", ' say "hi", ', "back\\", '\\"', "two\nlines", "#1", " kept "]


def date_from_offset(offset: int) -> datetime.date:
    """Return a date near the Unix epoch, so tests cover both negative and positive epoch days."""
    return datetime.date(1969, 10, 20) + datetime.timedelta(offset)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    store_numbers = [store[0] for store in STORES if store[1] != "Silent"] + [99, None]
    series_keys = [(store, family) for store in store_numbers for family in FAMILIES]

    def make_nullable_date(offset: int) -> datetime.date | None:
        return None if rng.random() < 0.03 else date_from_offset(offset)

    def generate_sales(
        key: tuple, start_offset: int, n_days: int, n_rows: int
    ) -> list[tuple]:
        dates = [
            make_nullable_date(start_offset + rng.randrange(n_days))
            for _ in range(n_rows)
        ]
        return [
            (date, *key, rng.choice(AMOUNTS), rng.choice(PROMOTION_VALUES))
            for date in dates
        ]

    sales = [(None, 77, "NEVER DATED", 5, 0)] * 2
    for key in rng.sample(series_keys, 45):
        n_days, density = rng.choice([1, 2, 9, 45, 70, 130]), rng.choice([0.03, 0.5, 2])
        sales += generate_sales(
            key, rng.choice([0, 40, 70, 380]), n_days, 1 + int(n_days * density)
        )
    rng.shuffle(sales)

    late_sales = []
    for key in rng.sample(series_keys, 30):
        late_sales += generate_sales(key, rng.randrange(-30, 450), 40, 12)
    sent_at = datetime.datetime(1970, 7, 31, 23, 59, 59)
    feed = [
        (n, sent_at + datetime.timedelta(seconds=n % 2), *row)
        for n, row in enumerate(late_sales)
    ]
    feed += rng.choices(feed, k=100)
    rng.shuffle(feed)

    text_choices = (
        DATE_STRINGS,
        NUMBER_STRINGS,
        FAMILIES,
        NUMBER_STRINGS,
        NUMBER_STRINGS,
        NOTES,
    )
    holiday_choices = (
        ["Holiday", "Work Day", None],
        ["National", "Regional", "Regional", "Local", "Local", None],
        ["North", "Velmorra", "Quay", "velmorra", None],
        NOTES,
        [True, False, False, None],
    )
    request_choices = ([None, -1, 0, 1, 45], [None, True, False])
    return {
        "daily_sales": [(7 * n - 500, *row) for n, row in enumerate(sales)],
        "sales_text": [(n, *map(rng.choice, text_choices)) for n in range(400)],
        "sales_feed": feed,
        "stores": STORES,
        "holidays": [(-1, None, "Holiday", "National", "All", "Undated", False)]
        + [
            (
                seq,
                make_nullable_date(rng.randrange(150)),
                *map(rng.choice, holiday_choices),
            )
            for seq in rng.sample(range(1000), 120)
        ],
        "segment_filters": [
            (1, None, None, None, None, None, None),
            (
                2,
                ["Velmorra", "Velmorra", None],
                None,
                None,
                None,
                date_from_offset(75),
                None,
            ),
            (3, None, ["North"], ["D", None], None, None, date_from_offset(80)),
            (4, None, None, None, [None, "", None, "STAPLES"], None, None),
            (5, None, None, ["A"], None, *[date_from_offset(72)] * 2),
            (6, [], None, None, None, None, None),
            (7, ["Quay"], None, [], None, None, None),
            (8, None, None, None, None, date_from_offset(50), date_from_offset(0)),
        ],
        "forecast_requests": [
            (n, *rng.choice(series_keys), *map(rng.choice, request_choices))
            for n in range(150)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``folder`` and return the folder's path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
