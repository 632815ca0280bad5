import gzip
import hashlib
import json
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from spendsift.llm import warc
from spendsift.sources.small import literal_table
from tests.llm.builders import (
    PAGES_SCHEMA,
    collect_multiset,
    prose,
    with_clashing_columns,
)

RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def round_trip(spark, base_dir, pages, **options):
    warc.write_archives(pages, str(base_dir / "whole"), **options)
    report = warc.normalize_archives(
        spark, str(base_dir / "whole"), str(base_dir / "members")
    )
    assert report.filter("error IS NOT NULL").count() == 0
    return warc.read_records(warc.read_index(spark, str(base_dir / "members")))


def expected_records(rows, min_revisit_bytes=0):
    results = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        is_revisit = ids and page_id != max(ids) and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", max(ids)) if is_revisit else ("response", None)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        results[page_id, len(payload), digest, *type_and_ref] += 1
    return results


def record(record_type: str, block: bytes, extra_headers: bytes = b"") -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    header = b"WARC/1.0\r\nwarc-type: %s\r\n%sContent-Length: %d" % (
        record_type.encode(),
        extra_headers,
        len(block),
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_size):
    # The URL of page 2 and the HTML of page 3 are crafted to look like WARC record headers.
    rows = [
        *(
            (1, None, None),
            (2, "http://a/\r\nContent-Length: 0\r\n\r\n", ""),
            (-5, "", "é😀\0"),
        ),
        *(
            (3, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
            (4, "u", prose(1, 400_000)),
        ),
        *((6, "u", "same"), (9, "é", "same"), (9, "é", "same")),
        *((7, "u", "same"), (None, "u", "same")),
        *((None, "u", "no id"), (None, "v", "no id"), (10, "u", "\n\nleading")),
    ]
    pages = with_clashing_columns(
        literal_table(spark, rows, PAGES_SCHEMA), "payload", "original"
    )
    records = round_trip(spark, tmp_path / "a b%20[c]", pages)
    assert collect_multiset(records, *RESULT_COLUMNS) == expected_records(rows)
    responses = records.filter("record_type = 'response'").collect()
    assert {row.payload.decode() for row in responses} == {
        html or "" for _, _, html in rows
    }
    referenced_ids = {
        row[0] for row in records.select("refers_to_record").dropna().collect()
    }
    assert referenced_ids == {
        row.record_id for row in responses if row.page_id in (2, 9)
    }


def test_small_payloads_are_not_deduplicated_and_archives_roll_over(spark, tmp_path):
    rows = [(n, "u", "abc" if n % 2 else "abcd") for n in range(40)]
    pages = literal_table(spark, rows, PAGES_SCHEMA).coalesce(1)
    records = round_trip(
        spark, tmp_path, pages, min_revisit_bytes=4, archive_bytes=4000
    )
    assert collect_multiset(records, *RESULT_COLUMNS) == expected_records(rows, 4)
    assert len(list((tmp_path / "whole").glob("*.warc.gz"))) > 3


def test_empty_input(spark, tmp_path):
    assert (
        round_trip(spark, tmp_path, literal_table(spark, [], PAGES_SCHEMA)).count() == 0
    )


def test_output_is_byte_identical_regardless_of_row_order(spark, tmp_path):
    rows = [(n, "u", str(n % 5)) for n in range(20)]
    for name, ordered_rows in (("a", rows), ("b", rows[::-1])):
        pages = literal_table(spark, ordered_rows, PAGES_SCHEMA).coalesce(1)
        warc.write_archives(
            pages, str(tmp_path / name), captured_at=datetime(2020, 1, 1, tzinfo=UTC)
        )
    first, second = (
        path.read_bytes() for path in tmp_path.glob("*/pages-000000-0000.warc.gz")
    )
    assert first == second


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, source, tmp_path):
    records = [
        record("warcinfo", b"software: none"),
        record(
            "resource",
            Random(1).randbytes(3 << 20),
            b"WARC-Target-URI: http://a/\r\n\tb\r\n",
        ),
        record("metadata", b""),
    ]
    data = b"".join(records)
    (source / "whole.warc.gz").write_bytes(gzip.compress(data))
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(data[:99]) + gzip.compress(data[99:])
    )
    report = warc.normalize_archives(spark, str(source), str(tmp_path / "out"))
    assert collect_multiset(report, "n_records", "error") == {(3, None): 2}

    for name in ("whole.warc.gz", "cut.warc.gz"):
        written = (tmp_path / "out" / name).read_bytes()
        entries = list(
            map(json.loads, (tmp_path / "out" / f"{name}.idx").read_text().splitlines())
        )
        members = [written[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == written
        assert [zlib.decompress(member, 31) for member in members] == records
        assert [entry["url"] for entry in entries] == [None, "http://a/ b", None]

    warcinfo_index = warc.read_index(spark, str(tmp_path / "out")).filter(
        "record_type = 'warcinfo'"
    )
    assert collect_multiset(
        warc.read_records(warcinfo_index), "payload", "page_id"
    ) == {(b"software: none", None): 2}


def test_single_archive_is_split_across_tasks(spark, source, tmp_path):
    data = b"".join(record("resource", b"%d" % n) for n in range(800))
    (source / "one.warc.gz").write_bytes(gzip.compress(data))
    warc.normalize_archives(spark, str(source), str(tmp_path / "out"))
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    partition_counts = collect_multiset(records, spark_partition_id())
    assert partition_counts.total() == 800 and max(partition_counts.values()) <= 150


def test_corrupt_archive_is_reported_and_leaves_no_partial_output(
    spark, source, tmp_path
):
    valid_record = record("resource", prose(1, 500).encode())
    # Synthetic archives, deliberately corrupted for this test.
    corrupt_archives = {
        "truncated": gzip.compress(valid_record * 3)[:-30],
        "checksum": gzip.compress(valid_record)[:-8] + bytes(8),
        "plain": valid_record,
        "empty": b"",
        "other": gzip.compress(b"not an archive"),
        "short": gzip.compress(valid_record + valid_record[:-10]),
        "no-length": gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n"),
    }
    for name, data in {**corrupt_archives, "good": gzip.compress(valid_record)}.items():
        (source / f"{name}.warc.gz").write_bytes(data)
    report = warc.normalize_archives(spark, str(source), str(tmp_path / "out"))
    outcomes = collect_multiset(report, "n_records", isnull("error"))
    assert outcomes == {(1, True): 1, (None, False): len(corrupt_archives)}
    names = {
        path.name for path in (tmp_path / "out").iterdir() if "STARTED" not in path.name
    }
    assert names == {"good.warc.gz", "good.warc.gz.idx"}


def test_reads_archives_with_file_names_spark_would_skip(spark, source, tmp_path):
    names = (".a", "_b", "10:30")
    for name in names:
        (source / f"{name}.warc.gz").write_bytes(
            gzip.compress(record("resource", name.encode()))
        )
    warc.normalize_archives(spark, str(source), str(tmp_path / "out"))
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert {row.payload.decode() for row in records.collect()} == set(names)


def test_rejects_non_empty_output_directory(spark, source):
    (source / "a.warc.gz").write_bytes(gzip.compress(record("resource", b"")))
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, str(source), str(source))
