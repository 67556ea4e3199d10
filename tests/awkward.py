"""Small synthetic test tables covering edge cases: ties, orphaned foreign keys, extreme ids and malformed values."""

import math
import random
from datetime import date, datetime, timedelta

from linegauge.schemas import MEASURES, RAW_FIELDS, STAGED_FACTS
from tests.support import (
    HEADER,
    csv_text,
    day,
    make_engine_id,
    make_fact,
    make_raw_record,
    make_staged_fact,
    make_feed_record,
)

_random = random.Random(7)

_NUMBERS = [".5", "3.", "1E2", " +4.5e+0 ", "-0", "1.005", "2.675"]
_NUMBERS += ["1 0", "0x10", "37f", "1d", "４", "\t5", "5\n", "1e", "."]
_TEXTS = {
    "engine_id": [make_engine_id(1).upper(), make_engine_id(1), make_engine_id(900)],
    "assembly_line": ["3.0", "3.7", " 5", "2147483648", "inf", "two"],
    "operator_id": [
        "-3",
        "-4",
        "119",
        "120",
        "139.9",
        "140",
        "2147483647.9",
        "-2147483648.9",
        "-2147483649",
        "1e12",
    ],
    "torque_value": [
        *_NUMBERS,
        "0",
        "1000",
        "999.996",
        "1000.004",
        "-0.001",
        "Infinity",
        "+nan",
    ],
    "temperature_celsius": [*_NUMBERS, "-40.125", "99999999.994"],
    "defect_flag": ["TRUE", " true ", "fAlSe", "0.0", "-0", "-1", "inf", "yes", "F"],
    "downtime_minutes": ["ERR", "-2.675", " NA"],
    "timestamp": [
        "2027-01-01",
        "2024-12-30T00:00:00Z",
        "2026-01-01T23:30:00-05:00",
        "2026-03-01 01:00:00+05:30",
        " 2026-01-01 06:05:12.123456789 ",
        "1969-12-31 23:59:59.9999999",
        "1582-10-10 12:00:00",
        "0001-01-01",
        "9999-12-31 23:59:59",
        "2026-02-30 06:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 06:00:60",
        "2026-01-01 06:00",
        "2026-01-01Z",
        "2026-1-1",
        "06:00:00",
    ],
}
_RAW_VARIANTS = [
    {field: text}
    for field in RAW_FIELDS
    for text in (None, "", "NA", "#N/A N/A", *_TEXTS.get(field, ()))
]
_RULE_VIOLATIONS = [
    {"assembly_line": "6"},
    {"assembly_line": "0.9", "engine_id": "abc"},
    {"engine_id": f" {make_engine_id(5)}"},
    {"engine_id": f"{make_engine_id(5)}\n"},
    {"engine_id": 'É "x",\r\ny\\'},
    {"temperature_celsius": "99999999.995"},
    {"cycle_time_seconds": "-inf", "downtime_minutes": "1e8"},
]

_DAYS = [date(2026, 2, 20) + timedelta(days) for days in range(45) if days % 8]
_DAYS += [date(2025, 12, 29), date(2026, 1, 4), date(2026, 8, 31), date(2026, 9, 1)]
_MACHINES = [
    (machine_id, 1 + machine_id % 2, f"Bay {machine_id // 2}")
    for machine_id in range(1, 14)
]
_MACHINES += [
    (20, 2, None),
    (21, 2, ""),
    (22, 4, ' Prüfstand, 1/2" \\\r\nNA '),
    (2**40, 9, "Idle"),
]


def _make_typical_row(row_factory, row_id: int, **overrides) -> dict:
    defaults = {
        "torque_value": round(_random.gauss(500, 15), 3),
        "temperature_celsius": round(_random.gauss(90, 5), 3),
        "cycle_time_seconds": float(_random.randrange(280, 321)),
        "defect_flag": _random.random() < 0.1,
        "operator_id": _random.choice([100] * 7 + [*range(101, 115)]),
    }
    return row_factory(row_id, **{**defaults, **overrides})


def _make_stored_fact(production_id: int) -> dict:
    machine_id = _random.choice([1] * 8 + [machine[0] for machine in _MACHINES[:-1]])
    date_id = day(_random.choice(_DAYS))["date_id"]
    return _make_typical_row(
        make_fact,
        production_id,
        machine_id=machine_id,
        date_id=date_id,
        engine_id=make_engine_id(production_id % 3 and production_id),
    )


_FACTS = [_make_stored_fact(production_id) for production_id in range(1, 1200, 2)]
_FACTS += [
    {**_FACTS[0], "production_id": production_id} for production_id in (-5, 2, 2**50)
]
_FACTS += [
    make_fact(2000 + i, machine_id=i, downtime_minutes=10.25)
    for i in (1, 3, 5, 7, 9, 11, 13, 20, 21)
]
_FACTS += [
    make_fact(3000 + i, machine_id=12, operator_id=777, torque_value=700)
    for i in range(4)
]
_FACTS += [
    make_fact(4000, machine_id=99, torque_value=990, cycle_time_seconds=9999),
    make_fact(4001, date_id=19990101, torque_value=-50, cycle_time_seconds=-5),
    make_fact(4002, engine_id=""),
    make_fact(4003, engine_id=make_engine_id(900).upper(), downtime_minutes=-0.4),
]

_BOUNDARY_TIMES = [
    timedelta(hours=hour, microseconds=offset)
    for hour in (0, 6, 14, 22)
    for offset in (-1, 0)
]
_FEED_VARIANTS = [
    *({field: None} for field in RAW_FIELDS),
    *(
        {measure: value}
        for measure in MEASURES
        for value in (math.nan, math.inf, -math.inf, -1.0, 0.0)
    ),
    *({"timestamp": datetime(2027, 1, 1) + offset} for offset in _BOUNDARY_TIMES),
    {"timestamp": datetime(1969, 12, 31, 23, 50)},
    {"timestamp": datetime(2026, 12, 21, 21, 55)},
    {"timestamp": datetime(2026, 12, 21, 21, 58), "downtime_minutes": 10.0},
    {"cycle_time_seconds": 1e9 + 1},
    {"engine_id": ""},
    {"assembly_line": -7, "defect_flag": None},
    {"torque_value": 1000.0},
]
_FEED = [
    _make_typical_row(
        make_feed_record,
        n,
        assembly_line=1 + n % 2,
        timestamp=datetime(2026, 12, 31) + timedelta(minutes=7 * n),
    )
    for n in range(-20, 300)
]
# Line 3 has constant torque until its last readings, and every variant has a late-arriving duplicate.
_FEED += [
    make_feed_record(400 + i, assembly_line=3, torque_value=500.1 + (i > 40))
    for i in range(44)
]
_FEED += [
    {**make_feed_record(500 + i, **overrides), "arrival_seq": start_seq + i}
    for i, overrides in enumerate(_FEED_VARIANTS)
    for start_seq in (500, 1100)
]
_FEED.append(make_feed_record(1200))

TABLES = {
    "raw_production": [
        *(
            make_raw_record(300 - 7 * i, 1 + i % 3, **overrides)
            for i, overrides in enumerate(_RAW_VARIANTS)
        ),
        *(
            make_raw_record(2**40 + i, 10 + i, **overrides)
            for i, overrides in enumerate(_RULE_VIOLATIONS)
        ),
        make_raw_record(2001, 10, operator_id="555", timestamp="2030-01-01"),
        make_raw_record(2002, -1, assembly_line="6", torque_value="-1"),
    ],
    "csv_files": [
        (upload_id, "export.csv", content)
        for upload_id, content in enumerate(
            [
                "",
                "\n\r\n",
                HEADER,
                "\N{BYTE ORDER MARK}\r\n"
                + csv_text(
                    make_raw_record(1), make_raw_record(2, torque_value="-1")
                ).replace("\n", "\r\n\r\n"),
                csv_text(
                    make_raw_record(1),
                    make_raw_record(2, operator_id="NA"),
                    columns=RAW_FIELDS[::-1],
                ).rstrip(),
                csv_text(
                    make_raw_record(1, note='"a,""b""\r\n\nc\\"'),
                    make_raw_record(2, note='5" bolt'),
                    columns=("note", *RAW_FIELDS),
                ),
                csv_text(make_raw_record(1, torque_value='"NA"', engine_id='""'))
                + HEADER
                + '\n \n,,\n""\na,b,c,d,e,f,g,h,i,j,k\n',
                csv_text(
                    make_raw_record(1), make_raw_record(2, assembly_line="6")
                ).replace("timestamp", '"timestamp",torque_value,'),
                csv_text(make_raw_record(1)).replace(",", ";"),
                csv_text(make_raw_record(1))
                .replace("engine_id", "Engine_ID")
                .replace("timestamp", " timestamp"),
            ]
        )
    ],
    "unit_feed": _FEED,
    "fact_production": _FACTS,
    "dim_date": [day(full_date) for full_date in (*_DAYS, date(2020, 1, 1))],
    "dim_machine": _MACHINES,
    "dim_operator": [
        (100, "Day", "Mid"),
        (101, "day", "Mid"),
        (102, "", ""),
        (103, "Day", "Mid"),
        (120, "Day", "Junior"),
    ],
    "staged_facts": [
        *(
            {**make_staged_fact(i), column: None}
            for i, column in enumerate(STAGED_FACTS.fieldNames())
        ),
        *(
            make_staged_fact(50, **{m: value})
            for m in MEASURES
            for value in (math.nan, math.nan, -math.inf, 1e8, 1.005)
        ),
        *(
            make_staged_fact(60, temperature_celsius=value)
            for value in (99999999.994, 99999999.995, -99999999.995)
        ),
        *(
            make_staged_fact(None, torque_value=value)
            for value in (1000.0, 1000.004, -0.001)
        ),
        *(
            make_staged_fact(61, engine_id=text)
            for text in (
                make_engine_id(61).upper(),
                make_engine_id(61),
                make_engine_id(61) + "\n",
                "",
            )
        ),
        *(make_staged_fact(62, machine_id=key) for key in (30, 31, 32, 32)),
        *(make_staged_fact(63, operator_id=key) for key in (200, 201, 202, 999)),
        *(
            make_staged_fact(64, date_id=key)
            for key in (20250901, 20250902, 20250903, 30)
        ),
        *[make_staged_fact(65)] * 3,
    ],
    "staged_dates": [
        *[day(date(2025, 9, 1))] * 2,
        day(date(2025, 9, 2), day=32, month=0, week_number=54),
        day(date(2025, 9, 3), full_date=None),
        day(date(2026, 3, 1), day=2),
        *[(None,) * 6] * 2,
    ],
    "staged_machines": [
        (30, 5, None),
        (30, 5, "Annex"),
        (31, 6, ""),
        (1, 3, "Moved"),
        (None, 1, ""),
        (33, None, ""),
    ],
    "staged_operators": [
        (9, 100, "Night", "Senior"),
        (3, 100, "Evening", "Mid"),
        (-4, 103, "Day", "Mid"),
        (12, 101, "x" * 21, "Mid"),
        (5, 200, "\N{NUT AND BOLT}" * 20, ""),
        (2, 200, " Day", "junior"),
        (20, 200, None, "Mid"),
        (1, 200, "Day", None),
        (6, 201, "Day", " " * 21),
        (7, None, "Day", "Mid"),
        (8, 202, "Day", "Mid"),
        (10, 202, "Day", "Mid"),
    ],
}
