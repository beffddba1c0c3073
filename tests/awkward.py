"""Small edge-case input tables covering ties, nulls, boundary values and malformed records.

All data is synthetic, including the corrupted CSV lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from screentide.schemas import ACTIVITY_SCHEMA
from screentide.sources.tables import TABLE_SCHEMAS, table_path
from tests.comparing import make_arrow_table, use

_INT_MAX = 2**31 - 1
_START = datetime(2023, 9, 25)

# The emoji and the fullwidth tilde sort differently by code point than in UTF-16.
_APPLICATIONS = [
    *"ABCDEFGH",
    "a",
    "A ",
    "Café",
    "Cafe\u0301",
    "l'App, 2",
    "🎈",
    "～",
    "",
    None,
]
_CATEGORIES = ["jeux", "Jeux", "santé, bien-être", "l'info\\", "", None]
_USERS = [*range(1, 25), -7, 2**40, 2**63 - 1, None]
_VALID_AGE_GENDERS = ["14-F", "15-M", "25-H", "26-f", "35-m", "36-F", "45-M", "46-F"]
_EDGE_CASE_AGE_GENDERS = [
    *(
        "inconnu",
        "31",
        "31-",
        "-F",
        " 31 -H",
        "\t31\n-F",
        "31.5-f",
        "31.-M",
        ".5-M",
        "31-h",
    ),
    *(
        "31-M ",
        "31-M-fr",
        "31–M",
        "Femme 30-39",
        "-1-M",
        "+31-F",
        "137-F",
        "0-F",
        "031-H",
    ),
    *(
        "2147483647-M",
        "2147483648-M",
        "00000000031-F",
        "3 1-F",
        "٣١-F",
        "1e1-F",
        "",
        "-",
        None,
    ),
]
_DURATIONS = [10, 10, 10, 20, 20, 30, 600, 3600, 3600, 0, -5, None]
_COUNTS = [0, 0, 0, 1, 1, 2, 6, -1, None]

_HEADER = ",".join(ACTIVITY_SCHEMA.names)
_VALID_LINE = "2023-10-29 00:30:00,1,31-F,A,10,1,2,1"
_EDGE_CASE_LINES = [
    _VALID_LINE,
    _VALID_LINE,
    "2023-10-29T00:30:00Z,2,31-f,A,30,1,2,1",
    "2023-10-29T02:30:00+02:00,3,31-F,A,50,+1,-2,007",
    "2023-10-28 20:00:00-03:30,9223372036854775807,20-H,B,2147483647,1,2,1",
    '"2023-10-29 23:00:00","4","20-m","l\'App, 2","5","","0","0"',
    '2023-10-30 10:00:00,5,"",",",1,1,1,1',
    "2023-10-30 10:00:00,5, 31 -H , A ,1,1,1,1",
    "2023-03-12 02:30:00,5,31-H,🎈,1,1,1,1",
    "",
    "   ",
    '""',
    ",",
    ",,,,,,,",
    ",,,,,,,,",
    "#2023-10-30 10:00:00,1,31-F,A,10,1,2,1",
    _HEADER,
    "2023-10-30 10:00:00,6,31-F",
    _VALID_LINE + "," * 30_000,
    _VALID_LINE + "," + "x" * 50_000,
    "2023-02-30 10:00:00,1,31-F,A,10,1,2,1",
    "2023-10-30 24:00:00,1,31-F,A,10,1,2,1",
    "2023-10-30 23:59:60,1,31-F,A,10,1,2,1",
    "2023-10-30T10:00:00+25:00,1,31-F,A,10,1,2,1",
    "30/10/2023 10:00,1,31-F,A,ten,1,2,1",
    " 2023-10-30 10:00:00,1,31-F,A,10,1,2,1",
    "2023-10-30 10:00:00,9223372036854775808,31-F,A,10,1,2,1",
    "2023-10-30 10:00:00,1,31-F,A,2147483648,1,2,1",
    "2023-10-30 10:00:00,1,31-F,A,3.5, 1,2 ,٣",
]
_CLEAN_LINES = [
    "2023-10-30 10:00:00,1,2,,1,x",
    "2023-10-30T10:00:00Z,4294967296,2.5,,-1,3",
]
_LOOKUP_LINES = [
    "A,jeux",
    "A,jeux",
    'B,"santé, bien-être",more',
    '"l\'App, 2",jeux ',
    "C",
    ",x",
    "",
]


def _generate_activity(
    rng: random.Random, min_rows: int, days: list[int]
) -> list[tuple]:
    """Generate skewed activity: one user and one application each get about a third of the rows."""

    def with_probability(probability: float, value, default):
        return value if rng.random() < probability else default

    rows = []
    while len(rows) < min_rows:
        timestamp = _START + timedelta(
            rng.choice(days), hours=rng.choice([0, 1, 2, 21, 22, 23])
        )
        timestamp += with_probability(
            0.1, timedelta(minutes=30, microseconds=rng.randrange(2)), timedelta()
        )
        user = with_probability(1 / 3, 0, rng.choice(_USERS))
        user_rng = random.Random(user or 0)
        age_gender = with_probability(
            0.8,
            user_rng.choice(_VALID_AGE_GENDERS),
            rng.choice(_VALID_AGE_GENDERS + _EDGE_CASE_AGE_GENDERS),
        )
        application = with_probability(
            1 / 3,
            "A",
            rng.choice(user_rng.sample(_APPLICATIONS, 4) if user else _APPLICATIONS),
        )
        counters = [
            with_probability(0.01, _INT_MAX, rng.choice(_COUNTS)) for _ in range(3)
        ]
        row = (
            with_probability(0.02, None, timestamp),
            user,
            age_gender,
            application,
            rng.choice(_DURATIONS),
        )
        rows += [(*row, *counters)] * with_probability(0.05, 3, 1)
    return rows


def _generate_feed(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    delays = [timedelta(hours=hours) for hours in (-0.5, 1, 1, 2, 24, 25, 300)]
    delays += [timedelta(hours=24, microseconds=1), timedelta(microseconds=-1)]
    deliveries = [
        (delivery_id, (row[0] or _START) + rng.choice(delays), *row)
        for delivery_id, row in enumerate(rows)
    ]
    deliveries += rng.choices(deliveries, k=len(rows) // 5)
    rng.shuffle(deliveries)
    return deliveries


def _number_lines(file_id: int, lines: list[str], first: int = 1) -> list[tuple]:
    return [
        (file_id, line_number, line) for line_number, line in enumerate(lines, first)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, spanning an empty week and a 25-hour DST day."""
    rng = random.Random(seed)
    daily_activity = [
        use(
            _START + timedelta(day),
            100 + day % 4,
            _VALID_AGE_GENDERS[day % 2],
            "Steady",
            7,
        )
        for day in range(14, 34)
    ]
    activity_1 = (
        _generate_activity(rng, 700, [*range(7), *range(14, 32)]) + daily_activity
    )
    activity_2 = _generate_activity(rng, 500, [3, *range(30, 45)]) + rng.sample(
        activity_1, 30
    )
    activity_2 += [
        use(user=200, app="Untimed", time=None),
        use(None, 201, None, None, None),
    ]
    activity_2 += [use(user=202, app="Huge", time=_INT_MAX)] * 2
    corrections = [(*row[:4], 99, 0, 1, 0) for row in rng.sample(activity_2, 60)]
    lookup = [(rng.choice(_APPLICATIONS), rng.choice(_CATEGORIES)) for _ in range(16)]
    change_times = [None, *(_START + timedelta(day, hours=22) for day in (2, 20, 40))]
    return {
        "activity_1": activity_1,
        "activity_2": activity_2,
        "activity_feed": _generate_feed(
            rng, _generate_activity(rng, 500, [33, 34, 35, 46, 47]) + corrections
        ),
        "app_categories": [
            *lookup,
            *lookup[:2],
            ("Steady", "calme"),
            ("Unused", "jeux"),
        ],
        "category_updates": [
            tuple(map(rng.choice, (_APPLICATIONS, _CATEGORIES, change_times)))
            for _ in range(40)
        ],
        "activity_csv_lines": [
            *_number_lines(1, [_HEADER, *_EDGE_CASE_LINES]),
            *_number_lines(2, [_HEADER]),
            *_number_lines(3, ["", _VALID_LINE]),
            *_number_lines(4, [_VALID_LINE], first=2),
            *_number_lines(
                -5, ['"quand",qui,,"rien, du tout",n,x,absent', *_CLEAN_LINES]
            ),
            *_number_lines(6, [_VALID_LINE]),
            *_number_lines(6, [_VALID_LINE, "7"], first=5_000_000),
        ],
        "category_csv_lines": _number_lines(
            1, ["application,category", *_LOOKUP_LINES]
        ),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(to_arrow_schema(schema), tables.get(name, []))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)
