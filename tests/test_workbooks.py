"""Workbooks of made-up rows, with the faults that real exports have."""

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tillcast.sources.workbooks import read_workbooks, workbook_folder, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: tuple[str, ...] = ()) -> bytes:
    """A workbook whose first sheet is stored as its second part, behind a sheet of notes."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="data" sheetId="2" r:id="b"/>'
                           '<sheet name="notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{"".join(f"<si><t>{s}</t></si>" for s in shared)}</sst>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


SALES = workbook(
    '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2"><v>105</v></c><c r="B2"><v>43101</v></c><c r="C2"><v>1.5</v></c></row>'
    '<row r="3"/>'
    '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4" t="s"><v>4</v></c><c r="C4" t="e"><v>#N/A</v></c></row>',
    ("date", "shop_id", " item_price ", " 106 ", "29.10.2019"))
STOCK = workbook(
    '<row r="1"><c r="A1" t="inlineStr"><is><t>store</t></is></c><c r="AB1" t="inlineStr"><is><t>days with 0 balance</t></is></c></row>'
    '<row r="2"><c r="A2"><v>7.0</v></c><c r="AB2" t="inlineStr"><is><t>3,0</t></is></c></row>')


@pytest.fixture
def files(spark):
    rows = [("sales/a.xlsx", SALES), ("stock/b.xlsx", STOCK), ("sales/cut.xlsx", SALES[:300]), ("sales/empty.xlsx", b"")]
    return spark.createDataFrame(rows, "file_name string, content binary")


def test_cells_are_typed_by_heading(files):
    rows = workbook_rows(files).where("problem is null").orderBy("file_name", "sheet_row").collect()
    assert [(r.sheet_row, r.shop_id, r.date, r.item_price, r.zero_balance_days) for r in rows] == [
        (2, 105, datetime.date(2018, 1, 1), 1.5, None),
        (4, 106, datetime.date(2019, 10, 29), None, None),
        (2, 7, None, None, "3,0"),
    ]


def test_broken_workbooks_are_named(files):
    broken = workbook_rows(files).where("problem is not null").collect()
    assert sorted(r.file_name for r in broken) == ["sales/cut.xlsx", "sales/empty.xlsx"]


def test_folder(spark, tmp_path):
    (tmp_path / "stock").mkdir()
    (tmp_path / "stock" / "b.xlsx").write_bytes(STOCK)
    assert workbook_rows(workbook_folder(spark, str(tmp_path))).count() == 1


def test_delivered_workbooks(spark, odd):
    rows = read_workbooks(spark, odd).cache()
    given = spark.read.parquet(f"{odd}/workbooks.parquet")
    assert rows.select("file_name").distinct().count() == given.count()
    read = rows.where("problem is null")
    sales, stock = (read.where(F.col("file_name").startswith(kind)) for kind in ("sales/", "stock/"))
    assert sales.where("date is not null and item_id is not null").count() > 0.9 * sales.count() > 0
    assert stock.where("shop_id is not null and month is not null").count() > 0.9 * stock.count() > 0
    assert sales.where("month(date) <> month or year(date) <> year").isEmpty()
