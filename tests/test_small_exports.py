"""Tests that small exports are parsed in batches, preserving each record's file and position."""

import pyarrow as pa

from spendsift.sources import raw_files
from spendsift.sources.small import literal_table
from tests.builders import make_export_bytes, collect_tuples


def test_small_exports_with_same_header_are_parsed_in_one_batch(spark):
    files, expected = [], []
    for file_no in range(10, 30):
        name = f"{file_no}.csv.gz"
        lines = [(f"{file_no}-{n}", "Sel", 'fin;\n"gros"') for n in range(file_no % 5)]
        if file_no % 2:
            content = make_export_bytes(lines)
        else:
            header = ["unite", "designation", "panel", "id"]
            content = make_export_bytes(
                [(name, *reversed(line)) for line in lines], header
            )
        files.append((name, content))
        unit = None if file_no % 2 else name
        expected += [(name, n, *line, unit) for n, line in enumerate(lines, 1)]

    scan = raw_files.scan_files(
        literal_table(spark, files, "raw_file string, file_bytes binary")
    )
    columns = ("raw_file", "row_seq", "id", "panel", "designation", "extras.unite")
    assert collect_tuples(scan.records, *columns) == expected
    batches = list(
        raw_files._parse_block_batches(
            scan.separator, scan.blocks.toArrow().to_batches()
        )
    )
    assert (len(batches), len(pa.Table.from_batches(batches))) == (2, len(expected))
