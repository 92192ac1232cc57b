"""A small synthetic retail dataset covering the edge cases that the input tables may contain."""

import datetime as dt
import random
from collections.abc import Iterator
from pathlib import Path

from tests.builders import write_input

FIRST_DAY = dt.date(2016, 2, 1)
DAYS = 150
CLOSED_DAY = 100

# The last two sort one way by code point and the other way in UTF-16.
FAMILIES = ["BREAD", "bread", "BREAD ", 'NUTS, "SALTED"', "Ａ TEA", "\U0001f34e FRUIT"]
STORES = [1, 2, 3, 70_000]

# Edge-case series: (store, family) -> sales by day offset.
SPECIAL_SERIES = {
    (1, "NEVER SELLS"): dict.fromkeys(range(DAYS), 0.0),
    (1, "CONSTANT"): dict.fromkeys(range(DAYS), 2.5),
    (2, "NO FIGURES"): dict.fromkeys(range(DAYS)),
    (2, "ONE ROW"): {DAYS - 1: 4.0},
    (2, "SPARSE"): {n: float(n * n % 11) for n in range(1, DAYS, 4)},
    (3, "DISCONTINUED"): {n: float(n * n % 7) for n in range(40)},
    (3, "RELAUNCHED"): {
        n: float(n * n % 13) for n in [*range(20), *range(DAYS - 10, DAYS)]
    },
    (3, "RETURNS"): {n: -float(1 + n * n % 5) for n in range(DAYS)},
}
STOCKOUTS = {
    (1, "BREAD"): range(60, 72),
    (2, "bread"): range(DAYS - 9, DAYS),
    (3, "BREAD"): range(93, 108),
}


def write_edge_case_inputs(folder: Path) -> str:
    """Write all input tables to a folder in random row order, adding duplicate rows to some of them."""
    rng = random.Random(7)
    sales = [(5_000_000_000 + i, *row) for i, row in enumerate(_sales(rng))]
    tables_with_duplicates = {
        "daily_sales": sales,
        "future_days": [(i, *row) for i, row in enumerate(_future_days(rng))],
        "store_traffic": list(_traffic(rng)),
        "holidays_events": _holidays(),
        "sales_reports": [(i, *row) for i, row in enumerate(_reports(rng))],
    }
    tables_without_duplicates = {
        "stores": _stores(),
        "oil_prices": list(_oil(rng)),
        "family_margins": _margins(),
        "promo_candidates": [(i, *row) for i, row in enumerate(_candidates(rng))],
    }
    for table, rows in (tables_with_duplicates | tables_without_duplicates).items():
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10)
            if table in tables_with_duplicates
            else rows
        )
        write_input(folder, table, rng.sample(rows, len(rows)))
    return str(folder)


def _day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(offset)


def _sometimes_null(rng: random.Random, value):
    return None if rng.random() < 0.02 else value


def _promotion(rng: random.Random) -> int | None:
    return _sometimes_null(rng, rng.choice([0, 0, 0, 0, 1, 3]))


def _sales(rng: random.Random) -> Iterator[tuple]:
    for store in STORES:
        for family in FAMILIES:
            level = rng.choice([2, 20, 300])
            for n in range(DAYS):
                out_of_stock = n in STOCKOUTS.get((store, family), ())
                if n == CLOSED_DAY or (rng.random() < 0.02 and not out_of_stock):
                    continue
                promotion = _promotion(rng)
                demand = (
                    level
                    * (1 + n % 7 / 10)
                    * (1.5 if promotion else 1)
                    * rng.uniform(0.7, 1.3)
                )
                units = rng.choices(
                    [demand, 0, -1, 40 * demand], weights=[94, 4, 1, 1]
                )[0]
                yield _day(n), store, family, (
                    0.0 if out_of_stock else _sometimes_null(rng, float(units))
                ), promotion
    for (store, family), sales_by_day in SPECIAL_SERIES.items():
        for n, units in sales_by_day.items():
            if n != CLOSED_DAY:
                yield _day(n), store, family, units, _promotion(rng)


def _future_days(rng: random.Random) -> Iterator[tuple]:
    for store in [*STORES, 9]:
        for family in [*FAMILIES, "BRAND NEW"]:
            for n in range(DAYS, DAYS + 16):
                yield _day(n), store, family, _promotion(rng)


def _stores() -> list[tuple]:
    return [
        (1, "Alder", "North", "A", 1),
        (2, "North", "North", "e", None),
        (3, None, None, None, 17),
        (9, "Birch", "South", "E", 4),
    ]


def _traffic(rng: random.Random) -> Iterator[tuple]:
    for store, start_offset in ((1, 0), (2, 30), (70_000, 0)):
        for n in range(start_offset, DAYS):
            if n == CLOSED_DAY or (n != CLOSED_DAY + 1 and rng.random() > 0.1):
                yield _day(n), store, _sometimes_null(rng, rng.randint(100, 900))


def _oil(rng: random.Random) -> Iterator[tuple]:
    for n in range(2, DAYS + 16):
        is_weekend = _day(n).weekday() >= 5
        if n >= 80 or not is_weekend:
            yield _day(n), None if is_weekend or n < 4 else rng.uniform(40, 60)


def _holidays() -> list[tuple]:
    return [
        (_day(-20), "Holiday", "National", "Land", "before all sales", False),
        (_day(10), "Holiday", "National", "Land", 'two "lines",\nand spaces ', False),
        (_day(10), "Event", "National", "Land", "", False),
        (_day(10), "Eve", "Local", "Alder", None, False),
        (_day(20), "Holiday", "National", "Land", "moved", True),
        (_day(30), "Holiday", "National", "Land", "unknown if moved", None),
        (_day(40), None, "National", None, "no type", False),
        (_day(50), "Festival", "Regional", "North", "state", False),
        (_day(60), "Festival", "Local", "North", "city named like its state", False),
        (_day(70), "Festival", "Local", "Alder", "moved", True),
        (_day(80), "Observed", "national", "Land", "odd spelling", False),
        (_day(90), "Observed", None, None, None, False),
        (_day(91), "Observed", "Local", None, "no place", False),
        (_day(140), "Holiday", "National", "Land", "in the holdout", False),
    ]


def _reports(rng: random.Random) -> Iterator[tuple]:
    for _ in range(200):
        key = (
            _day(rng.choice([0, 50, 51, CLOSED_DAY, DAYS - 1])),
            rng.choice([1, 2, 9]),
            rng.choice(FAMILIES[:3]),
        )
        values = (
            float(rng.randint(-2, 50)),
            rng.randint(0, 3),
            rng.choice(["", "recount"]),
        )
        received_at = dt.datetime(2016, 7, rng.randint(1, 3))
        yield received_at, *(
            None if rng.random() < 0.06 else field for field in (*key, *values)
        )


def _margins() -> list[tuple]:
    return [
        (FAMILIES[0], 3.0, 2.5, 1.0, 0.5),
        (FAMILIES[1], 2.0, 1.5, 2.5, 0.0),
        (FAMILIES[3], 4.0, None, 2.0, None),
        (FAMILIES[4], 1.0, 0.9, 0.5, 1.0),
        (FAMILIES[5], 5.0, 4.0, 1.0, 2.0),
    ]


def _candidates(rng: random.Random) -> Iterator[tuple]:
    families = [*FAMILIES, *(family for _, family in SPECIAL_SERIES)]
    for _ in range(150):
        week_start = _day(DAYS + 4 + 7 * rng.randrange(3))
        yield rng.choice(STORES), week_start, rng.choice(families), rng.choice(
            [None, -5.0, 0.0, 10.0, 20.0]
        )
