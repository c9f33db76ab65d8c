"""Generate a small dataset made up mostly of edge cases.

All values are synthetic, and the malformed files are intentional. Keys are drawn from small pools,
so that duplicates and ties in every sort column are common.
"""

import csv
import json
import random
from datetime import date, datetime, timedelta

from tests.support import to_csv_text, write_source_tables

STUDENT_IDS = [f"S-{number:04}" for number in range(14)] + [
    "S-10000",
    " s-0003",
    "S-0004\n",
    "",
]
UNMATCHED_STUDENT_IDS = ["s-0001 ", "S-9999", "\u017f-0001", None]
NAMES = ["Ann Lee", " ann  LEE ", "Éa", "éa", 'Bo, "B"', "two\nlines"]
NAMES += ["\U0001f600", "\uffee", "  ", None]
CLASSES = ["CLASS-01"] * 4 + [
    "CLASS-02",
    "CLASS-103",
    "class-02",
    "CLASS-01 ",
    "UNKNOWN",
    None,
]
SUBJECTS = ["Math"] * 4 + ["math", "Éco", "E\u0301co", "", None]
STATUSES = ["PRESENT"] * 4 + ["ABSENT"] * 5 + ["present", "LATE", "", None]
DATES = [date(2024, 12, 24) + timedelta(days=offset) for offset in range(0, 75, 2)]
EDGE_CASE_DATES = [date(2015, 1, 31), date(2052, 2, 29), date(1969, 12, 31), None]
# The first timestamp falls in a daylight saving time gap.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 1, 5, 6),
    datetime(1969, 1, 1, 0, 1),
    None,
]
LOAD_TIMESTAMPS = [
    datetime(2025, 1, 6, 6),
    datetime(2025, 1, 6, 23, 59, 59, 999999),
] + [datetime(2025, 1, 13) + timedelta(weeks=weeks) for weeks in range(0, 9, 2)]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "2025-1-5",
    "2025-01-05T24:00:00",
    "2025-01-05 10:00",
    "soon",
]


def write_edge_case_data(output_dir, seed=1):
    draw = random.Random(seed)
    return write_source_tables(
        output_dir,
        student_feed=_generate_staged_records(draw, _generate_student, 110),
        attendance_feed=_generate_staged_records(
            draw, _generate_attendance_record, 900
        ),
        assessment_feed=_generate_staged_records(
            draw, _generate_assessment_result, 500
        ),
        student_files=_generate_landing_records(
            draw,
            [_generate_csv_text(draw, _generate_student) for _ in range(7)]
            + _MALFORMED_CSV,
        ),
        attendance_files=_generate_landing_records(
            draw,
            [_generate_csv_text(draw, _generate_attendance_record) for _ in range(12)]
            + _MALFORMED_CSV,
        ),
        assessment_files=_generate_landing_records(
            draw, [_generate_json_text(draw) for _ in range(14)] + _MALFORMED_JSON
        ),
    )


_MALFORMED_CSV = [
    "",
    "\ufeff\n\n",
    "student_id;status\nS-0001;ABSENT\n",
    "Student_id,class_id\n1,2",
]
_MALFORMED_JSON = [
    "",
    "[]",
    "{}",
    "7",
    '[{"score": 1}, 2]',
    '{"data": null}',
    '[{"a": 1}',
    "{} {}",
]


def _generate_student(draw):
    student_id = draw.choice([*STUDENT_IDS, None])
    student_rng = random.Random(student_id or 0)
    return {
        "student_id": student_id,
        "student_name": draw.choice([student_rng, student_rng, draw]).choice(NAMES),
        "class_id": draw.choice([student_rng, student_rng, draw]).choice(CLASSES),
        "grade_level": draw.choice([10] * 9 + [11, 11, 0, -1, None]),
        "enrollment_status": draw.choice(["ACTIVE"] * 9 + ["INACTIVE", "active", None]),
        "updated_at": draw.choice(TIMESTAMPS),
    }


def _generate_attendance_record(draw):
    return {
        "attendance_id": _generate_fact_id(draw, "ATT", 900),
        "student_id": _choose_fact_student_id(draw),
        "attendance_date": draw.choice(DATES + EDGE_CASE_DATES),
        "status": draw.choice(STATUSES),
        "created_at": draw.choice(TIMESTAMPS),
    }


def _generate_assessment_result(draw):
    return {
        "assessment_id": _generate_fact_id(draw, "ASM", 600),
        "student_id": _choose_fact_student_id(draw),
        "subject": draw.choice(SUBJECTS),
        "score": draw.choice([*range(-1, 33), 1000, 2**31 - 1, -(2**31), None]),
        "max_score": draw.choice([32, 32, 160, 100, 100, 3, 0, -32, -(2**31), None]),
        "assessment_date": draw.choice(DATES + EDGE_CASE_DATES + [date(2025, 1, 12)]),
        "created_at": draw.choice(TIMESTAMPS),
    }


def _generate_fact_id(draw, prefix, pool_size):
    return draw.choice(
        [f"{prefix}-{draw.randrange(pool_size)}"] * 18 + [f"{prefix}-0", None]
    )


def _choose_fact_student_id(draw):
    return draw.choice(STUDENT_IDS + UNMATCHED_STUDENT_IDS + ["S-0000"] * 9)


def _generate_staged_records(draw, record_factory, count):
    rows = [
        record_factory(draw)
        | {
            "ingested_at": draw.choice(LOAD_TIMESTAMPS),
            "source_file": draw.choice("abB"),
        }
        for _ in range(count)
    ]
    return rows + draw.sample(rows, count // 10)


def _generate_landing_records(draw, texts):
    texts = texts + texts[:2]
    draw.shuffle(texts)
    arrival_times = [
        datetime(2025, 4, 1, 6),
        datetime(2025, 4, 1, 18),
        datetime(2025, 4, 3),
        LOAD_TIMESTAMPS[0],
    ]
    return [
        {"file_text": text, "received_at": draw.choice(arrival_times)} for text in texts
    ]


def _to_raw_value(draw, value):
    """Return a random source-file representation of the value, which may be unparseable."""
    if isinstance(value, date):
        valid_strings = [str(value), value.isoformat(), f"{value:%Y-%m-%d}T07:08:09.25"]
        return draw.choice(valid_strings * 12 + INVALID_TIMESTAMPS)
    if isinstance(value, int):
        return draw.choice(
            [value] * 20 + [str(value), value + 0.7, "ten", " 7", 2**31, True]
        )
    return draw.choice([value] * 20 + ["NA", "null"])


def _records(draw, record_factory):
    records = [record_factory(draw) for _ in range(draw.randrange(1, 14))]
    if record_factory is _generate_student:
        records[0]["student_id"] = draw.choice(UNMATCHED_STUDENT_IDS)
    return [
        {name: _to_raw_value(draw, value) for name, value in row.items()}
        for row in records
    ]


def _generate_csv_text(draw, record_factory):
    records = [row | {"note": 'a,\r\n\n"b"'} for row in _records(draw, record_factory)]
    columns = draw.sample(list(records[0]), len(records[0]))
    line_ending = draw.choice(["\n", "\r\n"])
    quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    text = to_csv_text(records, columns, lineterminator=line_ending, quoting=quoting)
    return (
        draw.choice(["", "\ufeff", line_ending])
        + text
        + draw.choice(["", line_ending, "cut,short"])
    )


def _generate_json_text(draw):
    records = _records(draw, _generate_assessment_result)
    records[-1][draw.choice(list(records[-1]))] = draw.choice(
        [12, 1.5, False, [1], {"a": {}}]
    )
    records[0].pop(draw.choice([*records[0], None, None, None]), None)
    records[0]["detail"] = {"data": [{"score": 3}]}
    envelopes = [
        records,
        {"data": records, "assessments": 1},
        {"assessments": records},
        records[0],
    ]
    return json.dumps(draw.choice(envelopes), indent=draw.choice([None, 2]))
