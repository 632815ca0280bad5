"""Tests for raw file ingestion. All exports are synthetic, and many are deliberately corrupt."""

import gzip
import hashlib
import io
import os
from datetime import UTC, datetime
from itertools import permutations

import pyarrow as pa
import pytest

from spendsift.sources import raw_files
from spendsift.sources.extra_columns import expand_extras
from spendsift.sources.small import literal_table
from tests import brute_force
from tests.builders import make_export_bytes, random_texts, collect_tuples

HEADER = "id;panel;designation\n"
BODIES = random_texts(
    [*'aé ;;"\n\n\r\\\x00\N{LINE SEPARATOR}', '""', "\r\n"], 3000, longest=12
)


def gzip_text(text: str, encoding: str = "utf-8") -> bytes:
    return gzip.compress(text.encode(encoding), mtime=0)


def make_files_df(spark, files: dict[str, bytes]):
    return literal_table(spark, files.items(), "raw_file string, file_bytes binary")


def test_check_files_assigns_expected_statuses(spark):
    large_csv = HEADER + "".join(f"{n};a;b\n" for n in range(50_000))
    cases_by_status = {
        "ok": [
            gzip_text(HEADER),
            gzip_text("\n\r\ndesignation;x;id;panel"),
            gzip_text(HEADER) + gzip_text("1"),
        ],
        "unreadable": [
            b"",
            HEADER.encode(),
            gzip_text(large_csv)[:-3],
            gzip_text(large_csv) + b"garbage",
            gzip_text(large_csv.replace("panel", "other"))[:-3],
            gzip_text(HEADER + "1;2;3;4\n" + large_csv + "é", "latin-1"),
        ],
        "missing_columns": [
            gzip_text(""),
            gzip_text("id;Panel;designation\n1;2;3;4"),
            gzip_text("id ;panel"),
        ],
        "malformed": [
            gzip_text(HEADER + "1;a;b;\n"),
            gzip_text(HEADER + '1;a;"b\n2;a;b\n'),
            gzip_text(large_csv + '"'),
        ],
    }
    files = {
        f"{status}-{n}.csv.gz": data
        for status, cases in cases_by_status.items()
        for n, data in enumerate(cases)
    }
    files["ignored-0.csv.gz.tmp"] = gzip_text(HEADER)
    checked_df = raw_files.check_files(make_files_df(spark, files))
    assert dict(collect_tuples(checked_df, "raw_file", "status")) == {
        name: name.split("-")[0] for name in files
    }


def test_random_files_match_reference_parser(spark):
    files = {f"{n}.csv.gz": gzip_text(HEADER + body) for n, body in enumerate(BODIES)}
    expected = {
        name: brute_force.parse_export(name, data) for name, data in files.items()
    }

    checked_df = raw_files.check_files(make_files_df(spark, files))
    assert collect_tuples(checked_df) == sorted(
        (name, status, header, len(rows) if header else None)
        for name, (status, header, rows) in expected.items()
    )
    valid_files = {
        name: files[name] for name, (status, _, _) in expected.items() if status == "ok"
    }
    assert collect_tuples(
        raw_files.read_records(make_files_df(spark, valid_files)).drop("extras")
    ) == sorted(
        (name, n, *row.values())
        for name in valid_files
        for n, row in enumerate(expected[name][2], 1)
    )


def test_reads_files_with_names_spark_would_skip(spark, tmp_path):
    names = [".a.csv.gz", "10:30.csv.gz", "_é b.csv.gz", "c.csv.gz"]
    for name in names:
        (tmp_path / name).write_bytes(make_export_bytes([("1", "a", "b")]))
    assert collect_tuples(
        raw_files.scan_folder(spark, str(tmp_path)).records, "raw_file"
    ) == list(zip(names))


def test_modified_after_excludes_older_files(spark, tmp_path):
    for name, mtime in (("old.csv.gz", 1_000), ("new.csv.gz", 3_000)):
        (tmp_path / name).write_bytes(make_export_bytes([]))
        os.utime(tmp_path / name, (mtime, mtime))
    cutoff = datetime.fromtimestamp(2_000, UTC)
    files_df = raw_files.list_files(spark, str(tmp_path), modified_after=cutoff)
    assert collect_tuples(files_df, "raw_file") == [("new.csv.gz",)]


def test_empty_folder_yields_no_records(spark, tmp_path):
    assert raw_files.scan_folder(spark, str(tmp_path)).records.count() == 0


def test_scan_preserves_values_and_reports_rejected_files(
    spark, warehouse, tmp_path, caplog
):
    rows = [("007", "NA", 'a;"b"\r\nc\\'), ("", " NULL ", "ورق " * 100_000)]
    rows += [(str(n), "p", "d") for n in range(12_000)]
    name = "é 1+1 100%[x].csv.gz"
    (tmp_path / name).write_bytes(make_export_bytes(rows))
    (tmp_path / "bad.csv.gz").write_bytes(
        make_export_bytes(rows, ["id", "libelle", "designation"])
    )
    (tmp_path / "notes.txt").write_text("not an export")
    (tmp_path / "cut.csv.gz").write_bytes(make_export_bytes(rows * 3)[:-9])
    empty_files = [f"empty-{n:03d}.csv.gz" for n in range(148)]
    for file_name in empty_files:
        (tmp_path / file_name).touch()

    refused_table = warehouse.refused_files
    scan = raw_files.scan_folder(spark, str(tmp_path), refused_files=refused_table)
    assert collect_tuples(scan.records.drop("extras")) == [
        (name, n, *row) for n, row in enumerate(rows, 1)
    ]
    assert collect_tuples(refused_table.latest(), "raw_file", "status") == [
        ("bad.csv.gz", "missing_columns"),
        *((file_name, "unreadable") for file_name in ("cut.csv.gz", *empty_files)),
    ]
    location = f"{refused_table.path}/{refused_table.latest_part()}"
    assert caplog.messages == [f"150 refused raw files are listed in {location}"]


def test_columns_are_aligned_by_name(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip_text("unite;designation;id;panel\nkg;d;1;p\n;e")
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip_text("id;panel;designation;n°;n°;ID\n2;q;f;x;y;z")
    )
    scan = raw_files.scan_folder(spark, str(tmp_path))
    wide_df = expand_extras(scan.records, raw_files.extra_column_names(scan.files))
    assert wide_df.columns[5:] == ["ID_", "n°", "n°.1", "unite"]
    assert collect_tuples(wide_df) == [
        ("a.csv.gz", 1, "1", "p", "d", None, None, None, "kg"),
        ("a.csv.gz", 2, "", "", "e", None, None, None, ""),
        ("b.csv.gz", 1, "2", "q", "f", "z", "x", "y", None),
    ]


def test_streamed_file_matches_in_memory_bytes(spark, tmp_path):
    content = make_export_bytes([("1", "a", "b")])
    (tmp_path / "a b%é.csv.gz").write_bytes(content)
    listing_df = raw_files.list_files(spark, str(tmp_path))
    checked_df = raw_files.check_files(listing_df)
    assert collect_tuples(checked_df, "size_bytes", "record_count") == [
        (len(content), 1)
    ]
    for files_df in (listing_df, make_files_df(spark, {"a b%é.csv.gz": content})):
        scan = raw_files.scan_files(files_df)
        assert collect_tuples(scan.files, "md5", "record_count") == [
            (hashlib.md5(content).hexdigest(), 1)
        ]
        assert collect_tuples(scan.records) == [
            ("a b%é.csv.gz", 1, "1", "a", "b", None)
        ]


@pytest.mark.parametrize("separator", [",", "¦"])
def test_supports_custom_separator(spark, separator):
    text = 'id,panel,designation\n1,a;b,"c,æ"'.replace(",", separator)
    records_df = raw_files.read_records(
        make_files_df(spark, {"a.csv.gz": gzip_text(text)}), separator=separator
    )
    assert collect_tuples(records_df, "panel", "designation") == [
        ("a;b", f"c{separator}æ")
    ]


@pytest.mark.parametrize(
    ("ending", "status"), [('"\n2', "ok"), ("", "malformed"), ('";', "malformed")]
)
def test_file_status_is_independent_of_record_length(spark, ending, status):
    content = (
        gzip_text(f'{HEADER}1;a;"')
        + gzip_text("x" * (1 << 20) + '"";\n') * 140
        + gzip_text(ending)
    )
    checked_df = raw_files.check_files(make_files_df(spark, {"a.csv.gz": content}))
    assert collect_tuples(checked_df, "status", "record_count") == [
        (status, 2 if status == "ok" else None)
    ]


def test_extra_column_names_handles_many_header_permutations(spark):
    headers = [(["id", *order],) for order in permutations("abcdefgh")]
    checked_df = literal_table(spark, headers, "column_names array<string>")
    assert raw_files.extra_column_names(checked_df) == list("abcdefgh")


def test_large_folder_listing_is_paginated(spark, tmp_path, monkeypatch, capsys):
    for name in (
        ".hidden",
        "_SUCCESS",
        ".a.crc",
        *(f"{n}.csv.gz" for n in range(99_997)),
    ):
        (tmp_path / name).touch()
    (tmp_path / "folder.csv.gz").mkdir()
    page_sizes = []

    def spy_literal_table(spark, page, schema):
        page_sizes.append(len(page))
        return literal_table(spark, page, schema)

    monkeypatch.setattr(raw_files, "literal_table", spy_literal_table)
    listing_df = raw_files.list_files(spark, str(tmp_path))
    assert page_sizes == [raw_files.FILES_PER_PAGE] * 5
    assert (
        listing_df.filter("size_bytes = 0").select("path").distinct().count() == 100_000
    )
    listing_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out


def test_lists_files_on_non_local_file_system(spark, tmp_path):
    for name, content in {
        "a.csv.gz": b"123",
        "empty.csv.gz": b"",
        ".hidden": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./raw", tmp_path.as_uri()
    )
    assert collect_tuples(
        raw_files.list_files(spark, "viewfs://test/raw"), "path", "size_bytes"
    ) == [
        ("viewfs://test/raw/.hidden", 0),
        ("viewfs://test/raw/a.csv.gz", 3),
        ("viewfs://test/raw/empty.csv.gz", 0),
    ]
