"""Tests for reading landing files. All inputs are synthetic, and some are deliberately malformed."""

import csv
import json
import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from rollbook.schemas import (
    ASSESSMENTS,
    ATTENDANCE,
    FEEDS,
    FILE_IDENTITY_COLUMNS,
    STUDENTS,
)
from rollbook.sources import queries
from rollbook.sources.csv_files import NULL_TOKENS
from rollbook.sources.json_documents import explode_documents
from rollbook.sources.landing import (
    check_csv_files,
    check_file_encoding,
    read_landed_files,
    parse_files,
)
from tests.support import (
    to_csv_text,
    write_landing_files,
    mark,
    result,
    collect_rows,
    student,
    write_source_tables,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(11)
    tokens = [
        "a",
        "é",
        "数",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\t",
        "\ufeff",
        "\x85",
    ]
    files, expected = [], []
    for i in range(60):
        alphabet = rng.sample(tokens, 3)
        names = [
            "".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(8)
        ]
        records = [
            student(f"S-{i}", student_name=name, note=name[::-1]) for name in names
        ]
        columns = rng.sample(list(records[0]), len(records[0]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        files.append(to_csv_text(records, columns, quoting=quoting))
        expected += [(f"S-{i}", name, 10, None) for name in names]

    parsed_df = queries.read_student_csv(
        spark, write_source_tables(tmp_path, student_files=files)
    )
    assert collect_rows(
        parsed_df, "student_id", "student_name", "grade_level", "problem"
    ) == sorted(expected)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    name = 'long, "quoted"\n' * 50_000
    data_dir = write_source_tables(
        tmp_path, student_files=[to_csv_text([student("S-1", student_name=name)])]
    )
    assert collect_rows(queries.read_student_csv(spark, data_dir), "student_name") == [
        (name,)
    ]


def test_only_exact_null_tokens_are_parsed_as_null(spark, tmp_path):
    non_null_values = [" NA", "Na", "none"]
    records = [
        student("S-1", student_name=name) for name in [*NULL_TOKENS, *non_null_values]
    ]
    parsed_df = queries.read_student_csv(
        spark, write_source_tables(tmp_path, student_files=[to_csv_text(records)])
    )
    assert [
        name for (name,) in collect_rows(parsed_df, "student_name")
    ] == non_null_values + [None] * len(NULL_TOKENS)


def test_only_valid_dates_in_supported_formats_are_parsed(spark, tmp_path):
    valid_dates = ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29 00:00:00.123456"]
    invalid_dates = [
        "2025-02-29",
        "2025",
        " 2025-01-10",
        "2025-01-10T08:00:00Z",
        "10/01/2025",
    ]
    records = [mark(text, "S-1", day=text) for text in valid_dates + invalid_dates]
    data_dir = write_source_tables(tmp_path, attendance_files=[to_csv_text(records)])
    parsed_rows = queries.read_attendance_csv(spark, data_dir).collect()
    assert {
        row.attendance_id: (row.attendance_date, row.problem) for row in parsed_rows
    } == {
        **dict.fromkeys(valid_dates, (date(2024, 2, 29), None)),
        **dict.fromkeys(invalid_dates, (None, "bad_date")),
    }


def test_csv_check_validates_header(spark, tmp_path):
    header = ",".join(ATTENDANCE.columns)
    files = [
        header,
        f"\ufeff\r\n{header}\r\n\r\nATT-1",
        header.replace("status", "Status"),
        "",
    ]
    validation_df = queries.landing_csv_check(
        spark, write_source_tables(tmp_path, attendance_files=files)
    )
    assert collect_rows(
        validation_df, "file_id", "accepted", "missing_columns", "record_count"
    ) == [
        (1, True, "", 0),
        (2, True, "", 1),
        (3, False, "status", 0),
        (4, False, ",".join(sorted(ATTENDANCE.columns)), 0),
    ]


def test_json_check_reports_envelope_and_validation_errors(spark, tmp_path):
    record = result("ASM-1", "S-1", 85)
    expected_by_document = {
        json.dumps([record, {}]): ("array", None, 2),
        json.dumps({"assessments": [record, record], "data": [record]}): (
            "data",
            None,
            1,
        ),
        json.dumps({"assessments": [record]}, indent=2): ("assessments", None, 1),
        json.dumps(record): ("single", None, 1),
        json.dumps({"results": [record]}): ("single", "missing_columns", 0),
        json.dumps({"data": record}): ("data", "not_records", 0),
        json.dumps([record, None]): ("array", "not_records", 0),
        "null": (None, "not_records", 0),
        json.dumps([record])[:-1]: (None, "not_json", 0),
        json.dumps([record]) + json.dumps([record]): (None, "not_json", 0),
        json.dumps(record) + ", 1": (None, "not_json", 0),
    }
    validation_df = queries.landing_json_check(
        spark, write_source_tables(tmp_path, assessment_files=expected_by_document)
    )
    validation_rows = collect_rows(
        validation_df, "file_id", "envelope", "problem", "record_count"
    )
    assert [row[1:] for row in validation_rows] == list(expected_by_document.values())


def test_json_scores_are_truncated_toward_zero_or_rejected(spark, tmp_path):
    cases = [(85.7, 85), (-0.9, 0), ("-12", -12), (1e2, 100), (2**31 - 0.5, 2**31 - 1)]
    cases += [
        (raw_score, None)
        for raw_score in ("85.7", " 85", True, None, [85], 2**31, 1e300)
    ]
    records = [
        result(100 + i, "S-1", raw_score) for i, (raw_score, _) in enumerate(cases)
    ]
    data_dir = write_source_tables(tmp_path, assessment_files=[json.dumps(records)])
    parsed_rows = collect_rows(
        queries.read_assessment_json(spark, data_dir),
        "assessment_id",
        "score",
        "problem",
    )
    assert parsed_rows == [
        (str(100 + i), score, "bad_number" if score is None else None)
        for i, (_, score) in enumerate(cases)
    ]


@pytest.fixture
def nested_documents(tmp_path):
    nested_fields = {"a": {"b": {"c": {"d": {"e": {"f": [True]}}}}}}
    records = [
        result(
            "ASM-1",
            "S-1",
            85,
            detail={"parts": [{"points": 2}, {"points": 3}]},
            weight=1,
        ),
        result(
            "ASM-2",
            "S-1",
            {"raw": 7},
            detail={"parts": [{"points": 1}]},
            weight=0.5,
            **nested_fields,
        ),
        result("ASM-3", "S-1", "ten", Score="clashes with a declared name"),
    ]
    return write_source_tables(
        tmp_path, assessment_files=[json.dumps({"data": records}), "not json"]
    )


def test_nested_fields_flatten_to_typed_columns_at_any_depth(spark, nested_documents):
    flattened_df = queries.flatten_nested_assessments(spark, nested_documents).orderBy(
        "record_no"
    )
    extra_columns = flattened_df.columns[flattened_df.columns.index("created_at") + 1 :]
    assert [
        {name: row[name] for name in extra_columns if row[name]}
        for row in flattened_df.collect()
    ] == [
        {"detail_parts_points": [2, 3], "weight": 1.0},
        {
            "detail_parts_points": [1],
            "weight": 0.5,
            "score_raw": 7,
            "a_b_c_d_e_f": [True],
        },
        {"score_2": "clashes with a declared name", "score_unread": "ten"},
    ]
    expected_types = {
        "score_raw": "bigint",
        "weight": "double",
        "a_b_c_d_e_f": "array<boolean>",
    }
    assert expected_types.items() <= dict(flattened_df.dtypes).items()


def test_flattens_wide_records_and_documents_missing_required_keys(spark, tmp_path):
    wide_fields = {"answers": list(range(250)), **{f"field{i}": i for i in range(250)}}
    nested_record = {
        "exam": {"assessment_id": "X"},
        "parts": [{"points": 2}, {"grid": [[1], []]}],
    }
    files = [
        json.dumps(result("ASM-1", "S-1", 85, **wide_fields)),
        json.dumps([nested_record]),
    ]
    flattened_df = queries.flatten_nested_assessments(
        spark, write_source_tables(tmp_path, assessment_files=files)
    )
    first, second = (row.asDict() for row in flattened_df.orderBy("file_id").collect())
    assert {name: first[name] for name in wide_fields} == wide_fields
    assert (second["exam_assessment_id"], second["parts_points"]) == ("X", [2, None])
    assert second["parts_grid"] == [None, "[[1],[]]"]


def test_json_validation_has_no_length_depth_or_digit_limit(spark, tmp_path):
    def build_json_with_extra_field(text):
        return json.dumps(result(10**39, "S-1", 85))[:-1] + f', "extra": {text}}}'

    nested_template = '[{"a":' * 20_000 + "%s" + "}]" * 20_000
    valid_files = [
        build_json_with_extra_field(text)
        for text in (f'"{"x" * 21_000_000}"', nested_template % "1", "9" * 5000)
    ]
    files = valid_files + [
        build_json_with_extra_field(text)
        for text in (nested_template % "NaN", nested_template % "1]", "Infinity")
    ]
    parsed_df = queries.read_assessment_json(
        spark, write_source_tables(tmp_path, assessment_files=files)
    )
    assert collect_rows(parsed_df, "file_id", "assessment_id") == [
        (i, str(10**39)) for i in (1, 2, 3)
    ]


def test_invalid_utf8_lines_are_counted_across_splits(spark, tmp_path):
    valid_line = "é 数 \ufffd\r\n".encode()
    contents = [
        b"",
        valid_line * 9,
        valid_line * 5 + b"\xe9\n" + valid_line + b"\xc0\xaf\n\xed\xa0\x80\n\xe6\x95",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"students_{i}.csv").write_bytes(content)
    split_validation_df = check_file_encoding(
        read_landed_files(spark, str(tmp_path), STUDENTS), piece_bytes=7
    )
    for validation_df in (
        split_validation_df,
        queries.landing_encoding_check(spark, str(tmp_path)),
    ):
        assert collect_rows(
            validation_df, "size_bytes", "accepted", "bad_lines", "first_bad_line"
        ) == [
            (0, True, 0, None),
            (83, False, 4, 6),
            (108, True, 0, None),
        ]


def test_flatten_handles_empty_input(spark, empty_data):
    assert queries.flatten_nested_assessments(spark, empty_data).isEmpty()


def test_landing_files_are_discovered_recursively_by_name(spark, tmp_path):
    write_landing_files(
        tmp_path / "2025" / "north",
        students_north=[student("S-1")],
        teachers=[student("T-1")],
    )
    os.utime(tmp_path / "2025" / "north" / "students_north.csv", (0, 86_400))

    (file,) = read_landed_files(spark, str(tmp_path), STUDENTS).collect()
    assert file.file_path.endswith("/north/students_north.csv")
    assert file.received_at == datetime(1970, 1, 2)
    with pytest.raises(FileNotFoundError, match="no attendance files"):
        read_landed_files(spark, str(tmp_path), ATTENDANCE)


def make_split_edge_cases(feed):
    """Build file contents that exercise split boundaries.

    Covers mixed line endings, quotes and brackets inside values, and errors late in the file.
    """
    if feed is not ASSESSMENTS:
        header = ",".join(feed.columns)
        fields = ['"a\r\nb"', '5" tall', '"x""\n,y"', "é", '"open']
        lines = [f"K{i},{field},2025-01-10" for i, field in enumerate(fields)]
        return [
            header + "\r\n" + "\n".join(lines * 2),
            f"\ufeff\n{header}\n" + "\r\n".join(lines),
        ]
    subjects = ["},{", '\\"},{"', "\\", "é]"] * 3
    records = [
        result(i, "S-1", 7, subject=text, more=[{}, {}])
        for i, text in enumerate(subjects)
    ]
    documents = [
        records,
        [{}] * 40 + records,
        records + [7],
        {
            "other": records,
            "assessments": records + [7],
            "data": records[:5],
            "z": records,
        },
        {"assessments": records, "data": {"a": {}, "b": {}}},
        {"assessments": records},
        records[0] | {"other": records},
    ]
    texts = [
        json.dumps(document, indent=indent)
        for document in documents
        for indent in (None, 1)
    ]
    return [*texts, texts[0][:-1], texts[0][:-1] + ",]", texts[0] * 2]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_parsing_is_independent_of_split_size(spark, awkward_data, tmp_path, feed):
    texts = pq.read_table(f"{awkward_data}/{feed.landing_table}.parquet")[
        "file_text"
    ].to_pylist()
    texts += make_split_edge_cases(feed)
    for i, text in enumerate(texts):
        (tmp_path / f"{feed.name} [{i}]+%.{feed.file_format}").write_bytes(
            text.encode()
        )

    def validate_and_parse(location, piece_bytes):
        files_df = read_landed_files(spark, location, feed)
        if feed is ASSESSMENTS:
            validation_df = explode_documents(files_df, feed, (), piece_bytes).drop(
                "record", "leaves"
            )
        else:
            validation_df = check_csv_files(files_df, feed, piece_bytes)
        parsed_df = parse_files(files_df, feed, piece_bytes)
        return [
            collect_rows(df.drop(*FILE_IDENTITY_COLUMNS, "record_no"))
            for df in (validation_df, parsed_df)
        ]

    table_dir = write_source_tables(tmp_path / "table", **{feed.landing_table: texts})
    assert validate_and_parse(str(tmp_path), piece_bytes=23) == validate_and_parse(
        table_dir, piece_bytes=2**30
    )
