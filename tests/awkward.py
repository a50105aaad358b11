"""Input tables that exercise edge cases. All content, including the corrupted texts, is synthetic."""

import json
import math
from datetime import date, timedelta
from random import Random

from tests.builders import (
    HEADER,
    NOON,
    day,
    make_daily_file_row,
    to_epoch_seconds,
    multipolygon,
    polygon,
    rectangle,
    make_report,
    make_feature_row,
)
from wardcast.schema import REPORT_FIELDS

REGION_CODES = [
    "01",
    "02",
    "03",
    "05",
    "06",
    "07",
    "08",
    "09",
    "10",
    "100",
    "7",
    "07 ",
    "é",
    "",
]
_REGION_NAMES = [
    "Valle",
    "valle",
    "Valle ",
    " ",
    "Vallé",
    "Valle\u0301",
    'The "Hills"',
    "A, B",
    "Two\nlines",
    "C:\\",
    "😀",
]
_EDGE_CASE_COUNTS = [None, None, 0, -5, 2**31 - 1, -(2**31)]

_EDGE_CASE_FIELDS = {
    "date": [
        "",
        " ",
        "2024-02-30",
        "0000-01-01",
        "2024-1-5",
        "2024-01/05",
        "13/01/2024",
        "2024-01-05x",
        "Jan 5 2024",
    ],
    "code": ["", "-7", "7.0", "1234567890", "٧", "7 7", "\t7"],
    "count": [
        "",
        " ",
        "-3",
        "-0",
        " 12 ",
        "007",
        "999999999",
        "1000000000",
        "1.5",
        "+4",
        "n/a",
        "1e3",
        "5\n",
    ],
}

EDGE_CASE_TEXTS = [
    "",
    "\n\r\n",
    "service started",
    HEADER,
    f"\ufeff{HEADER}\r\n",
    f"\ufeff\ufeff{HEADER}\n2024-01-02,1,A,1,1,1",
    f"\n\n{HEADER}\n\n2024-01-02,1,A,1,1,1\r\n\r\n \n",
    f"{HEADER},data\n2024-01-03,2,A,1,2,3,1999-01-01",
    f"{HEADER}\n2024-01-03,2,A\rB,1,2,3\n,,,,,\n2024-01-04,2,A,1,2,3\r",
    f'{HEADER}\n2024-01-03,3,"",1,2,3\n""\n"2024-01-04","3","""",1,"",3',
    f'{HEADER}\n2024-01-02,1,"cut short',
    f'{HEADER}\n2024-01-02,1,in"side,1,1,1',
    f'{HEADER}\n2024-01-02,1,"closed" late,1,1,1',
    f"{HEADER}\n0001-01-01,5,A,1,2,3\n2040-06-01,5,A,999999999,0,-999999999\n9999-12-31,5,A,7,8,9",
    HEADER.replace(",", ";") + "\n2024-01-02;1;A;1;1;1",
    HEADER.upper() + "\n2024-01-02,1,A,1,1,1",
]

EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "{}",
    "not json",
    "{'message': 'single quotes'}",
    '{"message": "cut',
    '{"message": "a"} trailing',
    '{"message": "a"}{"message": "b"}',
    '{"message": "a"},{"message": "b"}',
    '[{"message": "in a list"}]',
    '{"message": "raw\ttab"}',
    '{"message": "bad \\x escape"}',
    '{"message": null, "uuid": "kept"}',
    '{"message": 5, "uuid": 6}',
    '{"message": true}',
    '{"message": []}',
    '{"message": [null, 1, {"a": "b"}, ["c"], ""]}',
    '{"message": {"message": "nested"}}',
    '{"Message": "capital", "extra": {"message": "nested", "uuid": "nested"}}',
    ' {"uuid": "first", "message": "\\u00e8 \\ud83d\\ude00 \\u0000 \\/", "fault": "x"}\n',
]

EDGE_CASE_GEOMETRIES = [
    None,
    "",
    "[]",
    '{"type": "Point", "coordinates": [1, 2]}',
    '{"type": "Polygon"}',
    polygon(),
    polygon([]),
    multipolygon(),
    multipolygon([]),
    polygon(rectangle(0, 0, 1, 1))[:-9],
    polygon(rectangle(0, 0, 1, 1)) + "}",
    polygon(rectangle(0, 0, 1, 1)).replace("Polygon", "polygon"),
    polygon(rectangle(0, 0, 1, 1)[:-1]),
    polygon([[0, 0], [1, 1], [0, 0]]),
    polygon([rectangle(0, 0, 1, 1)]),
    multipolygon(rectangle(0, 0, 1, 1)),
    polygon(rectangle(0, 0, 180.5, 1)),
    polygon(rectangle(0, -91, 1, 1)),
    polygon(rectangle(0, 0, None, 1)),
    polygon(rectangle(0, 0, "1", 1)),
    polygon(rectangle(0, 0, "NaN", 1)),
    polygon([[*position, 5] for position in rectangle(0, 0, 1, 1)]),
    polygon(rectangle(0, 0, 1, 1), None),
]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    random = Random(seed)
    generators = (
        _stats_history,
        _report_lines,
        _topic_records,
        _daily_files,
        _weekly_polls,
        _shipper_events,
    )
    rows_by_table = {
        generator.__name__[1:]: generator(random)
        for generator in (*generators, _region_features, _dashboard_views)
    }
    return {
        name: random.sample(rows, len(rows)) for name, rows in rows_by_table.items()
    }


def _stats_history(random: Random) -> list[tuple]:
    """Generate rows whose ids, sequence numbers and timestamps sort differently, with a third in one hot region."""
    reports = []
    for region in REGION_CODES:
        intercept, slope, edge_case_rate = (
            random.randint(0, 900),
            random.randint(-9, 9),
            random.choice([0, 0.02, 0.3]),
        )
        for day_number in range(random.randint(-75, -50), random.randint(-20, 4)):
            if random.random() < 0.9:
                base_counts = [
                    intercept + slope * day_number + random.randint(0, 9) * noise_scale
                    for noise_scale in range(3)
                ]
                counts = [
                    (
                        random.choice(_EDGE_CASE_COUNTS)
                        if random.random() < edge_case_rate
                        else count
                    )
                    for count in base_counts
                ]
                reports.append((region, day(day_number), counts))
    resent_reports = random.sample(reports, 80)
    reports += [
        (region, report_date, random.choice([counts, [1, None, 3]]))
        for region, report_date, counts in resent_reports
    ]
    reports += [
        (
            "07",
            day(random.choice([-40, -3, -2, -1])),
            [random.choice([1, 1, 2, None])] * 3,
        )
        for _ in range(400)
    ]
    reports += [
        ("single", day(-5), [4, None, -4]),
        *(("blank", day(day_number), [None] * 3) for day_number in range(-9, -5)),
    ]
    reports += [
        ("far", report_date, [2**31 - 1, report_date.day, 0])
        for report_date in (date(2019, 12, 31), date(2021, 2, 28), day(-1))
    ]

    rows = []
    for row_id, (region, report_date, counts) in zip(
        random.sample(range(-50, 5000), len(reports)), reports
    ):
        message_seq = (max(report_date, day(-80)) - day(1)).days + random.choice(
            [0, 0, 0, 1, 2, 30, -3]
        )
        stored_at = NOON + timedelta(
            message_seq, microseconds=random.choice([0, 0, 1, -1, 999_999, 5 * 10**10])
        )
        epoch_seconds = to_epoch_seconds(report_date) - random.choice([0] * 9 + [3600])
        rows.append(
            (
                row_id,
                message_seq,
                stored_at,
                report_date,
                epoch_seconds,
                region,
                random.choice(_REGION_NAMES),
                *counts,
            )
        )
    return rows


def _generate_report_fields(random: Random, base_day: int) -> list[str]:
    def maybe_inject_edge_case(field_type: str, default: str) -> str:
        return (
            random.choice(_EDGE_CASE_FIELDS[field_type])
            if random.random() < 0.08
            else default
        )

    date_format = random.choice(
        [
            "%Y-%m-%d",
            "%Y-%m-%dT23:30:00-05:00",
            " %Y/%m/%d  ",
            "%m/%d/%Y 5 pm",
            "%Y-%m-%dT",
        ]
    )
    return [
        maybe_inject_edge_case(
            "date",
            day(base_day - random.choice([0] * 6 + [1, 9, 45])).strftime(date_format),
        ),
        maybe_inject_edge_case(
            "code",
            random.choice(["1", "2", " 3 ", "7", "7", "007", "100", "0", "999999999"]),
        ),
        random.choice([*_REGION_NAMES, *_REGION_NAMES, ""]),
        *(
            maybe_inject_edge_case(
                "count", str(random.randint(0, 40) + 3 * abs(base_day))
            )
            for _ in range(3)
        ),
    ]


def _generate_report_text(random: Random, base_day: int) -> str:
    def format_csv_field(field: str) -> str:
        needs_quotes = any(char in field for char in ',"\n') or random.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    column_order = random.choice([range(6), range(7), [6, 5, 4, 3, 2, 1, 0]])
    rows = [
        [*REPORT_FIELDS, "lat"],
        *(
            [*_generate_report_fields(random, base_day), "4.5"]
            for _ in range(random.randint(1, 9))
        ),
    ]
    lines = [
        ",".join(format_csv_field(row[index]) for index in column_order) for row in rows
    ]
    lines[-1] = random.choice([lines[-1]] * 8 + [lines[-1] + ",", "2024-01-01,1"])
    line_ending = random.choice(["\n", "\r\n"])
    return line_ending.join(lines) + random.choice(["", line_ending])


def _generate_report_texts(random: Random) -> list[str]:
    texts = [
        _generate_report_text(random, day_number)
        for day_number in range(1, 25)
        for _ in range(3)
    ]
    texts += [make_report(("7", 4, count), ("7", 5, count)) for count in range(20)]
    for text in [*EDGE_CASE_TEXTS, *random.sample(texts, 10), ""]:
        texts.insert(random.randrange(len(texts)), text)
    return texts


def _report_lines(random: Random) -> list[tuple]:
    lines = [
        (
            3 * index,
            NOON,
            *(
                field or random.choice(["", None])
                for field in _generate_report_fields(random, index // 30)
            ),
            "note",
        )
        for index in range(400)
    ]
    return lines + random.sample(lines, 40)


def _topic_records(random: Random) -> list[tuple]:
    texts = _generate_report_texts(random)
    envelopes = [
        json.dumps({"message": text, "uuid": "u"}, ensure_ascii=random.random() < 0.5)
        for text in texts
    ]
    values = [
        None if text is None else text.encode()
        for text in [*EDGE_CASE_JSON, *envelopes]
    ]
    values += [
        b'{"message": "\xff"}',
        b'{"message": "\xed\xa0\x80"}',
        b'{"message": "\xc0\xaf"}',
    ]
    timestamps = [NOON + timedelta(minutes=random.randint(-200, 200)) for _ in values]
    return [
        (2 * index - 9, None, value, timestamp)
        for index, (value, timestamp) in enumerate(zip(values, timestamps))
    ]


def _daily_files(random: Random) -> list[tuple]:
    files = []
    for fetch_id in range(150):
        day_number = random.randint(-8, 24)
        body = random.choice(
            [_generate_report_text(random, day_number)] * 4
            + [None, random.choice(EDGE_CASE_TEXTS)]
        )
        files.append(
            make_daily_file_row(
                fetch_id,
                day_number,
                body,
                random.choice([200] * 6 + [404, None]),
                random.choice(["a", "A", "b"]),
            )
        )
    invalid_names = [
        "regions-20240230.csv",
        "Regions-20240101.csv",
        "regions-20240101.csv\n",
        "regions-2024011.csv",
        "",
    ]
    return files + [
        (500 + n, "stray", name, NOON, 200, _generate_report_text(random, 1))
        for n, name in enumerate(invalid_names)
    ]


def _weekly_polls(random: Random) -> list[tuple]:
    texts = _generate_report_texts(random)
    responses = [
        [*texts[start : start + 7], *random.choice([[], [None], [3]])]
        for start in range(0, len(texts), 7)
    ]
    bodies = [
        *EDGE_CASE_JSON,
        *(json.dumps({"message": response}) for response in responses),
    ]
    return [
        (5 * index, "a", NOON, body)
        for index, body in enumerate(random.sample(bodies, len(bodies)))
    ]


def _shipper_events(random: Random) -> list[tuple]:
    payloads = [
        json.dumps({"uuid": "old", "extra": {"message": 1}, "message": text})
        for text in _generate_report_texts(random)
    ]
    return [
        (index - 3, NOON, payload)
        for index, payload in enumerate([*payloads, *EDGE_CASE_JSON])
    ]


def _region_features(random: Random) -> list[tuple]:
    geometries = {
        code: polygon(rectangle(n, 40, n + 1, 41))
        for n, code in enumerate(REGION_CODES[:10])
    }
    geometries |= {
        "7": polygon(rectangle(0, 30, 8, 38), rectangle(2, 32, 6, 36)),
        "07 ": multipolygon(
            [rectangle(3, 33, 4, 34)], [[[12, 30], [16, 30], [12, 34.0], [12.0, 30]]]
        ),
        "é": polygon(rectangle(45, 55.77657, 46, 57)),
        "pole": polygon(rectangle(179.5, 85, 180, 90)),
        "speck": polygon(rectangle(-0.0, 0, 1e-7, 1e-7)),
    }
    uploads = [
        *geometries.items(),
        ("01", polygon(rectangle(-1, 39, 0, 40))),
        (None, geometries["02"]),
        ("02", geometries["02"]),
    ]
    uploads += [
        (random.choice(["03", "single", f"odd {n}"]), geometry)
        for n, geometry in enumerate(EDGE_CASE_GEOMETRIES)
    ]
    rows = [
        make_feature_row(feature_id, code, geometry)
        for feature_id, (code, geometry) in enumerate(uploads)
    ]
    return [
        *rows,
        (900, "blank", None, None, None, polygon(rectangle(20, 20, 21, 21.94305))),
    ]


def _dashboard_views(random: Random) -> list[tuple]:
    extents = [
        None,
        (None, 0, 1, 1),
        (5, 30, 1, 40),
        (0, 0, math.nan, 50),
        (math.nan, 0, 9, 50),
        (200, 0, 210, 5),
    ]
    extents += [
        (-math.inf, -math.inf, math.inf, math.inf),
        (-500, -99, 500, 99),
        (180, 90, 181, 91),
        (0, 0, 0, 0),
    ]
    for _ in range(150):
        west = random.randint(-2, 34) / 2
        south = random.randint(58, 84) / 2
        extents.append(
            (
                west,
                south,
                west + random.choice([0, 0.25, 1, 6]),
                south + random.choice([0, 0.25, 1, 6]),
            )
        )
    region_filters = [
        None,
        [],
        [None],
        ["07"],
        ["07", "07", None, "01"],
        ["7", "unknown"],
    ]
    date_bounds = [None, None, day(-60), day(-20), day(-2), day(50)]
    return [
        (
            view_id,
            NOON,
            extent,
            random.choice(region_filters),
            random.choice(date_bounds),
            random.choice(date_bounds),
        )
        for view_id, extent in enumerate(extents)
    ]
