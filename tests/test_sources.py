import datetime as dt
import decimal
import io
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import types as T

from creditlake.sources.csv_extracts import read_csv_extracts

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("ts", T.TimestampType()),
])


def write_csv(path, text):
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(text)


def test_csv_extracts_keep_every_value(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up extract rows: NULL, empty string, quotes, commas, a line break and padding.
    write_csv(folder / "a.csv",
              'id,note,value,ts\r\n'
              'P1,,1.50,2024-01-02T03:04:05.123456Z\r\n'
              'P2,"",0.00,2024-01-02T03:04:05Z\r\n'
              'P3,"  two, ""quoted""\nlines\n",-2.25,\r\n')
    rows = sorted(read_csv_extracts(spark, str(folder), SCHEMA).collect())
    assert [tuple(r) for r in rows] == [
        ("P1", None, decimal.Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        ("P2", "", decimal.Decimal("0.00"), dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("P3", '  two, "quoted"\nlines\n', decimal.Decimal("-2.25"), None),
    ]


def test_csv_header_must_match_schema(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    write_csv(folder / "b.csv", "id,remark,value,ts\r\nP1,x,1.00,\r\n")
    with pytest.raises(Exception, match="header"):
        read_csv_extracts(spark, str(folder), SCHEMA).collect()


def _xlsx(rows_xml, shared):
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId7" Target="worksheets/data.xml" Type="x"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>',
        "xl/worksheets/data.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


WB_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("note", T.StringType()), T.StructField("ts", T.TimestampType())
])

# Header in a different column order; a blank cell, an empty shared string and an inline string.
ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45292.5</v></c><c r="B2" t="s"><v>3</v></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><t> x </t></is></c><c r="C3" t="s"><v>4</v></c></row>'
)
SHARED = ["ts", "id", "note", "P1", ""]
