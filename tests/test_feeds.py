"""Drop-file validation and typing over the stored feed lines, against a plain Python CSV reading."""

import csv
import io
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from optcost.sources.feeds import  csv_scan, profile_fields
from optcost.sources.tables import feed_lines
from tests.helpers import  spark_rows

NUMBER = re.compile(r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$")


def _records(lines):
    """(first line number, fields, quoted flags, text) per record, via the csv module."""
    out = []
    text = "\n".join(lines)
    reader = csv.reader(io.StringIO(text))
    prev = 0
    for fields in reader:
        start = prev + 1
        prev = reader.line_num
        if not fields:
            continue
        while lines[start - 1] == "":
            start += 1
        raw = "\n".join(lines[start - 1 : prev])
        quoted = [f.startswith('"') for f in _raw_fields(raw)]
        out.append((start, fields, quoted, raw))
    return out


def _raw_fields(raw):
    return re.findall(r',("(?:[^"]|"")*(?:"|$)|[^,]*)', "," + raw)


def test_csv_scan_fails_whole_file_on_long_record(spark, tmp_path):
    # made-up drop files
    (tmp_path / "base_data_1.csv").write_text(
        "VIN,Options_Code,Model_Text,Sales_Price,Dealer_Code,Market,Sold_At\n"
        'V1,OP1,"K410, winter", 12.50 ,D1,GB,2025-01-01\nV2,N/A,K410,$900,D1,GB,\nV3,OP1\n',
        encoding="utf-8",
    )
    (tmp_path / "base_data_2.csv").write_text(
        "VIN,Options_Code,Model_Text,Sales_Price,Dealer_Code,Market,Sold_At\nV9,OP,K,1,D,GB,x,extra\nV8,OP,K,1,D,GB,x\n",
        encoding="utf-8",
    )
    rows, failures = csv_scan(spark, str(tmp_path))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("base_data_1.csv", 2, "V1", "OP1", "K410, winter", 12.5, "D1", "GB", "2025-01-01"),
        ("base_data_1.csv", 3, "V2", None, "K410", None, "D1", "GB", None),
        ("base_data_1.csv", 4, "V3", "OP1", None, None, None, None, None),
    ]
    assert [r["file_name"] for r in failures.collect()] == ["base_data_2.csv"]


def test_profile_does_not_depend_on_how_records_are_split_into_files(spark):
    # made-up cost files
    header, records = "Options_Code,Model,Material_Cost", ["b,K1,1.", 'b,"K,1",.5', "a,NA,x", "a,,1e3", "c,K1", ' a,"n/a",NaN']

    def profile(files):
        lines = [(f"options_data_{i}", n, line) for i, file in enumerate(files) for n, line in enumerate([header, *file], 1)]
        return sorted(spark_rows(profile_fields(spark.createDataFrame(lines, "file_name string, line_no long, line string"))))

    whole = profile([records])
    assert whole == profile([records[:2], records[2:]])
    assert whole == [
        ("options", "Material_Cost", 5, 1, 4, 3, "text", ".5", 1),
        ("options", "Model", 5, 3, 2, 0, "text", "K,1", 1),
        ("options", "Options_Code", 5, 0, 3, 0, "text", "a", 2),
    ]
    assert [r[2:] for r in profile([[]])] == [(0, 0, 0, 0, "empty", None, 0)] * 3
