"""A small synthetic retail dataset for tests, with edge cases in every table."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.inputs import TABLE_COLUMNS

SALES_DAYS = range(1, 1942)
HOLDOUT_DAYS = range(1914, 1942)
DAYS_NOT_IN_CALENDAR = {700, 1913, 1920}
WEEK_WITHOUT_PRICES = 150
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# One tuple per series: item, department, category, store, state, demand, week numbers with prices.
SERIES = [
    ("tea", "drinks", "FOOD", "CA_1", "CA", 6, range(282)),
    (
        "tea",
        "drinks",
        "FOOD",
        "TX_1",
        "TX",
        20,
        sorted({*range(10, 282)} - {90, 91, 92, 275}),
    ),
    ("Tea ", "drinks", "FOOD", "TX_1", "TX", 2, range(282)),
    ("pâté", "deli", "FOOD", "CA_1", "CA", "patchy", range(40, 282)),
    ("pâté", "deli", "FOOD", "NY_1", "NY", 3, range(200)),
    ("soap", "bath", "HOME", "WI_1", "WI", "never", range(282)),
    ("soap", "bath", "HOME", "CA_1", "CA", 4, []),
    ("soap", "bath", "HOME", "TX_1", "TX", 9, range(282)),
    ("mop", "bath", "HOME", "WI_1", "WI", "last minute", range(260, 282)),
    ("kite", "toys", "PLAY", "WI_2", "WI", 5, range(274, 282)),
    ("kite", "toys", "PLAY", "CA_1", "CA", 1, range(279, 282)),
]


def make_week_key(week: int) -> int:
    """Return a week key that is deliberately non-chronological and overflows int32."""
    return 3_000_000_000 + week * 37 % 283


def make_series_id(item_id: str, store_id: str) -> str:
    return f"{item_id}_{store_id}_evaluation"


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from rows given in the input table's declared column order."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_COLUMNS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_day_columns(base_table: pa.Table, days, row_values, dtype) -> pa.Table:
    """Append one column per day, sorted lexicographically by column name."""
    day_columns = {
        f"d_{day}": pa.array(values, dtype)
        for day, values in zip(days, zip(*row_values))
    }
    return pa.table(
        {
            **dict(zip(base_table.column_names, base_table.columns)),
            **dict(sorted(day_columns.items())),
        }
    )


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    return {
        "unit_sales": _build_sales(rng),
        "retail_calendar": _build_calendar(),
        "sell_prices": _build_prices(),
        "candidate_forecasts": _build_forecasts(rng),
        "daily_reports": _build_reports(rng),
        "price_updates": _build_price_updates(rng),
        **{name: _lines(name, files) for name, files in CSV_FILES.items()},
    }


def _build_sales(rng) -> pa.Table:
    def generate_sales(demand) -> list:
        if demand == "never":
            return [int(day == 1930) for day in SALES_DAYS]
        if demand == "last minute":
            return [3 * (day >= 1912) for day in SALES_DAYS]
        if demand == "patchy":
            return [None if day % 383 < 3 else day % 4 for day in SALES_DAYS]
        return [int(rng.poisson(demand * (1 + (day % 7 < 2)))) for day in SALES_DAYS]

    ids_table = table(
        "unit_sales", [(make_series_id(row[0], row[3]), *row[:5]) for row in SERIES]
    )
    return with_day_columns(
        ids_table, SALES_DAYS, [generate_sales(row[5]) for row in SERIES], pa.int32()
    )


def _build_calendar() -> pa.Table:
    def build_row(day: int) -> tuple:
        day_date = date(2019, 2, 1) + timedelta(day)
        event_1 = ("Fête, grande", "Cultural") if day % 30 == 0 else (None, None)
        event_2_by_offset = {
            0: ("Fête, grande", "Cultural"),
            7: ("Derby", "Sport"),
            9: ("Quiet", "NaN"),
        }
        events = (*event_1, *event_2_by_offset.get(day % 45, (None, None)))
        snap_flags = (int(day_date.day <= 10), int(5 < day_date.day <= 15), 0)
        week_key = make_week_key((day - 1) // 7)
        return (
            f"d_{day}",
            str(day_date),
            week_key,
            f"{day_date:%A}",
            day_date.month,
            day_date.year,
            *events,
            *snap_flags,
        )

    days = [day for day in range(1969, 0, -1) if day not in DAYS_NOT_IN_CALENDAR]
    return table("retail_calendar", map(build_row, days))


def _build_prices() -> pa.Table:
    rows = [
        (
            store_id,
            item_id,
            make_week_key(week),
            None if week == 60 + i else 1.99 + i + week // 25 % 3 * 0.35,
        )
        for i, (item_id, _, _, store_id, _, _, weeks) in enumerate(SERIES)
        for week in weeks
        if week != WEEK_WITHOUT_PRICES
    ]
    unmatched_rows = [
        ("CA_1", "ghost", make_week_key(5), None),
        ("CA_1", "tea", 1, 9.0),
        ("CA_1", "ghost", 1, 2.0),
    ]
    return table("sell_prices", rows + rows[::9] + unmatched_rows * 2)


def _build_forecasts(rng) -> pa.Table:
    series_ids = [make_series_id(row[0], row[3]) for row in SERIES]
    keys = [(series_id, "planner") for series_id in series_ids] + [
        (series_id, "sloppy/one") for series_id in series_ids[:4] * 2
    ]
    keys += [("evaluation_of_evaluation", "sloppy/one"), ("Evaluation", "stranger")]
    forecasts = [
        [None if x < -0.5 else float(x) for x in rng.normal(3, 3, len(HOLDOUT_DAYS))]
        for _ in keys
    ]
    keys_table = table("candidate_forecasts", [*keys, keys[0]])
    return with_day_columns(
        keys_table, HOLDOUT_DAYS, [*forecasts, forecasts[0]], pa.float64()
    )


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _build_reports(rng) -> pa.Table:
    store_item_pairs = [(row[3], row[0]) for row in SERIES[:-1]] + [("XX_9", "tea")]
    days = [
        3,
        383,
        640,
        700,
        1050,
        1900,
        1912,
        1925,
        1941,
        1942,
        1943,
        1950,
        1968,
        1970,
    ]
    day_labels = [
        *(f"d_{day}" for day in days),
        None,
        "d_01950",
        "d_1950\n",
        "D_1950",
        "d_99999999999",
    ]
    rows = [
        (
            int(report_id),
            *_random_choice(rng, store_item_pairs),
            _random_choice(rng, day_labels),
            _random_choice(rng, [None, -1, 0, 0, 1, 2, 3, 8, 40]),
            datetime(2024, 5, 27, 23, 59) + timedelta(hours=12 * int(rng.integers(6))),
        )
        for report_id in rng.permutation(400)
    ]
    return table("daily_reports", rows + rows[::7])


def _build_price_updates(rng) -> pa.Table:
    store_item_pairs = [(row[3], row[0]) for row in SERIES] + [("CA_1", "ghost")]
    rows = [
        (
            int(update_id),
            *_random_choice(rng, store_item_pairs),
            _random_choice(
                rng,
                [
                    1,
                    *map(
                        make_week_key, (0, 61, 91, WEEK_WITHOUT_PRICES, 275, 277, 278)
                    ),
                ],
            ),
            _random_choice(rng, [None, 0.0, -1.0, 1.25, 2.5, 7.77, 12.0]),
            bool(rng.random() < 0.25),
            datetime(2024, 6, 1 + int(rng.integers(3))),
        )
        for update_id in rng.permutation(120)
    ]
    return table("price_updates", rows + rows[::7])


def _lines(table_name: str, files: dict[str, list]) -> pa.Table:
    rows = [
        (file, line_no, text)
        for file, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return table(table_name, [*reversed(rows), ("headless.csv", 2, "a,b,c")])


_ID_HEADER = "id,item_id,dept_id,cat_id,store_id,state_id"
_CALENDAR_HEADER = (
    "d,date,wm_yr_wk,weekday,month,year,event_name_1,event_type_1,event_name_2,event_type_2,"
    "snap_CA,snap_TX,snap_WI"
)
_PRICES_HEADER = "store_id,item_id,wm_yr_wk,sell_price"

# Synthetic CSV files. Many lines are intentionally malformed.
CSV_FILES = {
    "sales_csv_lines": {
        "a.csv": [
            f"{_ID_HEADER},d_1,d_2,d_3",
            "s1,tea,dr,FOOD,CA_1,CA,1,2,3",
            "s2,tea,dr,FOOD,TX_1,TX,,007,999999999",
            "s3,tea,dr,FOOD,WI_1,WI,1, 2,3",
            "s3,tea,dr,FOOD,WI_1,WI,1,-2,3",
            "s3,tea,dr,FOOD,WI_1,WI,1,٢,3",
            "s3,tea,dr,FOOD,WI_1,WI,1,1234567890,3",
            's3,tea,dr,FOOD,WI_1,WI,1,"2,2",3',
            's3,tea,"",FOOD,WI_1,WI,1,2,3',
            "s3,tea,dr,FOOD,WI_1,WI,1,2",
            f"{_ID_HEADER},d_1,d_2,d_3",
            "",
        ],
        "b.csv": [
            f'"d_10",d_01,d_0,{_ID_HEADER},d_2',
            '"5",x,y,s1,tea,"dr, ""hot""",FOOD,CA_1,CA,""',
            "6,x,y,twin,tea,dr,FOOD,CA_1,CA,4",
            '5,x,y,s4,te"a,dr,FOOD,CA_1,CA,1',
        ],
        "c.csv": [f"{_ID_HEADER},d_1,d_1", "s1,tea,dr,FOOD,CA_1,CA,9,9"],
        "d.csv": [_ID_HEADER, "twin,tea,dr,FOOD,CA_1,CA"],
    },
    "calendar_csv_lines": {
        "a.csv": [
            _CALENDAR_HEADER,
            "d_1,2024-02-28,1,Wednesday,2,2024,,,,,1,0,0",
            'd_2,2024-02-29,1,Thursday,02,2024,"Fête, ""grande"""," ",,"",0,0,0',
            "d_3,2023-02-29,1,Friday,3,2024,,,,,0,0,0",
            "d_3,2024-3-1,1,Friday,3,2024,,,,,0,0,0",
            "d_03,2024-03-01,1,Friday,3,2024,,,,,0,0,0",
            "d_3,2024-03-01,1,,3,2024,,,,,0,0,0",
            "d_10,2024-03-08,2,Friday,3,2024,,,,,0,0,0",
            "d_1,2024-02-28,1,Wednesday,2,2024,,,,,0,1,0",
        ],
        "b.csv": [
            _CALENDAR_HEADER.lower(),
            "d_1,2024-02-28,9,Wednesday,2,2024,,,,,1,0,0",
        ],
    },
    "price_csv_lines": {
        "Z.csv": [_PRICES_HEADER, "CA_1,tea,1,9.99", "TX_1,tea,1,3.5", "CA_1,tea,2,4"],
        "a.csv": [
            f"comment,{_PRICES_HEADER}",
            f'"{'long, ""text"" ' * 4000}",CA_1,tea,01,2.50',
            ",TX_1,tea,1,",
            ",WI_1,tea,1,1.",
            ",WI_1,tea,1,.5",
            ",WI_1,tea,1,1e3",
            '"open,WI_1,tea,1,1',
            '"a"b,WI_1,tea,1,1',
            ",WI_1,tea,1,1,",
        ],
        "é.csv": [f'"{_PRICES_HEADER}', "CA_1,tea,1,7"],
        "null.csv": [None, "CA_1,tea,1,7", None],
    },
}
