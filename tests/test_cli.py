"""Tests for the command-line interface, using synthetic school data."""

import re
from pathlib import Path

import pytest

from rollbook.catalog import QUERIES
from rollbook.cli import main
from rollbook.schemas import ATTENDANCE, CLASS_DAYS
from tests.support import write_landing_files, mark, collect_rows_as_text, write_loads

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_run_prints_summary_and_tables_are_queryable(school_landing, tmp_path, capsys):
    assert run_cli("run", "--landing", school_landing, "--warehouse", tmp_path) == 0
    assert "student_performance_summary" in capsys.readouterr().out

    statement = "SELECT max(avg_score) FROM gold.class_daily_performance"
    assert run_cli("sql", "--warehouse", tmp_path, statement) == 0
    assert "87.50" in capsys.readouterr().out


def test_failures_return_nonzero_exit_code(built_school, tmp_path, caplog):
    assert (
        run_cli("run", "--landing", tmp_path / "nowhere", "--warehouse", tmp_path) == 1
    )
    assert run_cli("overview", "--warehouse", tmp_path) == 1
    assert run_cli("sql", "--warehouse", built_school, "SELECT nothing") == 1
    assert "there is no landing folder" in caplog.text
    assert "there is no warehouse" in caplog.text


def test_refresh_propagates_file_and_streaming_loads_to_gold(school, tmp_path):
    write_landing_files(tmp_path, export=[mark("A", "S-0001", "2025-01-13")])
    stream_path = tmp_path / "inbox" / ATTENDANCE.history_table / "load.parquet"
    write_loads(stream_path, ATTENDANCE, [mark("B", "S-0001", "2025-01-14")])

    for command in [
        ("load", "attendance", tmp_path / "export.csv"),
        ("stream", "attendance_to_bronze", "--inbox", tmp_path / "inbox"),
        ("refresh", "--retries", 0),
    ]:
        assert run_cli(*command, "--warehouse", school.root) == 0
    assert school.snapshot().row_count(CLASS_DAYS) == 4


def test_insert_requires_matching_csv_header(school, tmp_path):
    header = ",".join(CLASS_DAYS.columns)
    row = "CLASS-09,2025-01-12,9,8,6,2,0.75,0,0,0.00"
    swapped_header = header.replace(
        "present_count,absent_count", "absent_count,present_count"
    )
    for filename, header_line, exit_code in [
        ("wrong.csv", swapped_header, 1),
        ("right.csv", header, 0),
    ]:
        (tmp_path / filename).write_text(f"{header_line}\n{row}\n")
        assert (
            run_cli("insert", "--warehouse", school.root, tmp_path / filename)
            == exit_code
        )
    assert collect_rows_as_text(school.read(CLASS_DAYS), *CLASS_DAYS.columns)[2:] == [
        row.replace(",", " ")
    ]


def test_transform_is_skipped_when_not_due(school):
    version = school.snapshot().version
    assert (
        run_cli("transform", "--warehouse", school.root, "--if-due", "--retries", 0)
        == 0
    )
    assert school.snapshot().version == version


def test_query_accepts_parameters_and_writes_output(spark, built_school, tmp_path):
    output_path = tmp_path / "result"
    options = ("--set", "limit=1", "--output", output_path)
    assert run_cli("query", "class_daily_dashboard", built_school, *options) == 0
    assert collect_rows_as_text(spark.read.parquet(str(output_path))) == [
        "CLASS-01 2025-01-10 2 2 0 100.00 2 87.50"
    ]


def test_all_classes_are_shown_unless_filtered(built_school, capsys):
    def get_displayed_classes(*command):
        assert run_cli(*command, "--warehouse", built_school) == 0
        return re.findall("CLASS-(..)", capsys.readouterr().out)

    assert get_displayed_classes("classes") == ["01", "02"]
    assert get_displayed_classes("classes", "--class-id", "CLASS-02") == ["02"]
    assert get_displayed_classes("dashboard", "--rows", 1) == ["01", "01", "01"]


def test_overview_shows_full_rows(built_school, capsys):
    assert (
        run_cli("overview", "--warehouse", built_school, "--table", "bronze_students")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "bronze.students: 3 rows" in stdout
    assert "Pupil S-0002" in stdout


def test_list_shows_every_query_with_description(capsys):
    assert run_cli("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(QUERIES)
