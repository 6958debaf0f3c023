"""Test loading CSV files from disk, using synthetic data with many deliberately malformed lines."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from cardsift.jobs.loading import (
    RAW_TABLE,
    REJECTED_FILES_TABLE,
    load_whole_files,
    load_with_quarantine,
)
from cardsift.schema import LINE_ARCHIVE_SCHEMA
from cardsift.session import overridden
from cardsift.sources.files import HadoopPath
from cardsift.sources.replay import restore_csv_drop
from cardsift.sources.tables import create_small_dataframe
from tests.awkward import AMOUNT_FORMATS, BAD_LINES
from tests.rows import HEADER, at, collect_by_key, csv_line, write_csv


def make_numbered_lines(numbers):
    return [csv_line(amount=number) for number in numbers]


def test_ids_follow_file_and_line_order_across_splits_and_encodings(
    spark, namespace, tmp_path
):
    input_dir = tmp_path / "drop"
    write_csv(input_dir, "B.csv", make_numbered_lines(range(1, 401)))
    write_csv(
        input_dir, "a 1+1.csv", make_numbered_lines(range(401, 601)), ending="\r\n"
    )
    write_csv(input_dir, "b.csv", [])
    (input_dir / "c.csv").write_text("")
    (input_dir / "d.csv.gz").write_bytes(
        gzip.compress(
            "\n".join([HEADER, *make_numbered_lines(range(601, 701))]).encode()
        )
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 2500}):
        raw_df = load_whole_files(str(input_dir), namespace, loaded_at=at(5))
    assert collect_by_key(raw_df, "id", "amount", "raw_loaded_at") == {
        i: (i, at(5)) for i in range(1, 701)
    }


@pytest.mark.usefixtures("small_groups_are_busy")
def test_multipart_file_loads_as_single_file(spark, namespace):
    lines = [HEADER, *make_numbered_lines(range(1, 144))]
    archive_df = create_small_dataframe(
        spark,
        [("x.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
        LINE_ARCHIVE_SCHEMA,
    )
    input_dir = restore_csv_drop(archive_df)
    assert len(HadoopPath(spark, f"{input_dir}/file=x.csv").child_names()) == 12
    assert collect_by_key(load_whole_files(input_dir, namespace), "id", "amount") == {
        i: i for i in range(1, 144)
    }


def test_file_with_malformed_line_is_rejected_without_consuming_ids(
    namespace, tmp_path, caplog
):
    input_dir = tmp_path / "drop"
    write_csv(input_dir, "1.csv", make_numbered_lines([1]))
    write_csv(input_dir, "2.csv", [csv_line(), csv_line(v7="oops"), "", csv_line()])
    write_csv(input_dir, "3.csv", make_numbered_lines([2, 3]))
    assert collect_by_key(
        load_whole_files(str(input_dir), namespace), "id", "amount"
    ) == {1: 1, 2: 2, 3: 3}
    rejected_files = collect_by_key(
        namespace.read(REJECTED_FILES_TABLE),
        "file_name",
        "line_no",
        "bad_column",
        "line",
    )
    assert rejected_files == {"2.csv": (3, "v7", csv_line(v7="oops"))}
    assert "Refused 1 file" in caplog.text


def test_reports_hidden_files_skipped_by_spark(namespace, tmp_path):
    input_dir = tmp_path / "drop"
    for folder, name in (
        (input_dir, "a.csv"),
        (input_dir, "_late.csv"),
        (input_dir / "more", ".b.csv"),
        (input_dir, "_SUCCESS"),
    ):
        write_csv(folder, name, [csv_line()])
    expected_reasons = {"_late.csv": "hidden_name", ".b.csv": "hidden_name"}
    assert load_whole_files(str(input_dir), namespace).count() == 1
    assert (
        collect_by_key(namespace.read(REJECTED_FILES_TABLE), "file_name", "reason")
        == expected_reasons
    )
    assert (
        collect_by_key(
            load_with_quarantine(str(input_dir), namespace), "file_name", "reason"
        )
        == expected_reasons
    )


def test_quarantines_malformed_lines_with_reason_and_loads_valid_lines(
    namespace, tmp_path
):
    valid_lines = [
        csv_line(time_seconds=i, amount=text) for i, text in enumerate(AMOUNT_FORMATS)
    ]
    write_csv(tmp_path / "drop", "mixed 5%.csv", [*BAD_LINES, *valid_lines])
    quarantine_df = load_with_quarantine(str(tmp_path / "drop"), namespace)
    assert collect_by_key(
        quarantine_df, "line_no", "file_name", "line", "reason", "bad_column"
    ) == {
        line_no: ("mixed 5%.csv", line, *error)
        for line_no, (line, error) in enumerate(BAD_LINES.items(), start=2)
    }
    assert collect_by_key(namespace.read(RAW_TABLE), "time_seconds", "amount") == dict(
        enumerate(AMOUNT_FORMATS.values())
    )
