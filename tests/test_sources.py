"""Readers and writers: CSV folders, workbooks, JDBC and the suffix router."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from tablescope.plans.exports import clean_to_csv
from tablescope.sources.validation import validate_lines

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def write_files(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="tablescope-csv-")
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return root


# Made-up uploads for the test: a byte-order mark, carriage returns, quoted
# commas and doubled quotes, missing-value tokens, a blank and a short line.
UPLOAD_A = (
    "\ufeffid,name,amount,when,flag\r\n"
    '1,"Smith, J",10.5,2020-01-02,true\r\n'
    '2,"say ""hi""",NA,2020-01-03 04:05:06,false\r\n'
    "\r\n"
    "3, padded ,#N/A,,true\r\n"
    "4,short\r\n"
).encode("utf-8")
UPLOAD_B = "id,name,amount,when,flag\n5,Øyvind,7,2021-12-31,null\n".encode("utf-8")


def test_lines_are_validated_value_by_value(spark):
    # Made-up uploads for the test, with values that do not fit their columns.
    lines = ["\ufeffref,at,n,price\r", ' a ,2020-02-29,7,1.5\r', '"b, c",2021-02-29,7.0,n.a.\r', "\r", "NA,2020-01-01 10:20:30,,\r", "d"]
    rows = [(1, i + 1, v) for i, v in enumerate(lines)] + [(2, 1, "n,ref"), (2, 2, "x,e"), (2, 3, "3, ")]
    df = spark.createDataFrame(rows, "f long, i int, t string")
    types = {"ref": "string", "at": "timestamp", "n": "long", "price": "double"}
    got = validate_lines(df, "f", "i", "t", types).drop("t")
    assert sorted(map(tuple, got.withColumn("at", F.col("at").cast("string")).collect())) == [
        (1, 2, "a", "2020-02-29 00:00:00", 7, 1.5, "", True),
        (1, 3, "b, c", None, None, None, "at,n,price", False),
        (1, 5, None, "2020-01-01 10:20:30", None, None, "", True),
        (1, 6, "d", None, None, None, "", True),
        (2, 2, "e", None, None, None, "n", False),
        (2, 3, None, None, 3, None, "", True),
    ]


def _workbook(rows: list[list[str | None]], sheets: int) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(
        f'<row r="{i + 1}">'
        + "".join(
            f'<c r="{chr(65 + j)}{i + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(r) if v is not None
        )
        + "</row>"
        for i, r in enumerate(rows)
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, sheets + 1))
            + "</sheets></workbook>",
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, sheets + 1))
            + "</Relationships>",
        )
        for i in range(1, sheets + 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_cleaning_parses_its_source_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def parse(text):
        parsed.add(1)
        return float(text) if text else None

    # Made-up values for the test.
    raw = spark.createDataFrame([("1", "a"), ("3", None), (None, "a"), ("1", "a")], "x string, name string")
    export = clean_to_csv(raw.select(parse("x").alias("x"), "name"), tempfile.mkdtemp(prefix="tablescope-csv-"))
    assert parsed.value == 4
    assert sorted(tuple(r) for r in export.table.collect()) == [(1.0, "a"), (3.0, "a")]
    assert (export.rows_read, export.repeated_rows_removed) == (4, 2)
