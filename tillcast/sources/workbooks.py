"""Decode XLSX workbooks of sales and stock rows, first sheet of each, into one typed table.

A workbook is a zip archive and cannot be split, so the unit of parallelism is
the file. A ``mapInPandas`` step unpacks the XML and hands out cells as text in
small steps; built-in expressions then type them. Columns are found by their
heading, in any order. Dates may be day serials (1900 system) or text.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from tillcast.functions.columns import coerce_date, coerce_numeric, trim_spaces
from tillcast.sources.schemas import WORKBOOK_ROWS

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"
SERIAL_DAY_ZERO = "1899-12-30"
ROWS_PER_STEP = 10_000
FAULTS = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError)

# Headings of stock sheets and the columns they fill; other headings name their column.
STOCK_HEADINGS = {"store": "shop_id", "itemid": "item_id", "days with 0 balance": "zero_balance_days"}


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _column_index(reference: str) -> int:
    n = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    """Path of the first sheet in workbook order, whatever its part is called."""
    first = ET.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet").get(LINK)
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{PACKAGE}Relationship")
    target = {link.get("Id"): link.get("Target") for link in links}[first]
    return target[1:] if target.startswith("/") else f"xl/{target}"


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Number and filled cells (by column index) of each row of the first sheet; blank rows are left out.

    Error cells such as ``#N/A`` count as empty.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(s) for s in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        number = 0
        for _, row in ET.iterparse(book.open(_first_sheet(book))):
            if row.tag != f"{MAIN}row":
                continue
            number = int(row.get("r", number + 1))
            cells = {}
            for place, cell in enumerate(row.iter(f"{MAIN}c")):
                kind, value = cell.get("t"), cell.findtext(f"{MAIN}v")
                if kind == "inlineStr":
                    value = _text(cell)
                elif kind == "s" and value is not None:
                    value = shared[int(value)]
                if value and kind != "e":
                    cells[_column_index(cell.get("r")) if cell.get("r") else place] = value
            row.clear()
            if cells:
                yield number, cells


def _records(file_name: str, content: bytes) -> Iterator[dict]:
    heads = None
    try:
        for number, cells in sheet_rows(content):
            if heads is None:
                names = {i: text.strip().lower() for i, text in cells.items()}
                heads = {i: STOCK_HEADINGS.get(name, name) for i, name in names.items()}
            else:
                yield {"file_name": file_name, "sheet_row": number} | {heads.get(i): v for i, v in cells.items()}
    except FAULTS as fault:
        yield {"file_name": file_name, "problem": f"{type(fault).__name__}: {fault}"}


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = WORKBOOK_ROWS.names
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            step = []
            for record in _records(file_name, content):
                step.append([record.get(c) for c in columns])
                if len(step) == ROWS_PER_STEP:
                    yield pd.DataFrame(step, columns=columns, dtype=object)
                    step = []
            if step:
                yield pd.DataFrame(step, columns=columns, dtype=object)


def _typed(name: str, kind) -> Column:
    if isinstance(kind, StringType):
        return F.col(name)
    number = coerce_numeric(name)
    if isinstance(kind, DateType):
        day = F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), F.floor(number).try_cast("int"))
        return F.when(number.isNotNull(), day).otherwise(coerce_date(trim_spaces(name)))
    if isinstance(kind, IntegralType):
        return F.when(number == F.floor(number), number.try_cast(kind))
    return number


def workbook_rows(files: DataFrame) -> DataFrame:
    """Typed rows of the first sheet of each workbook in ``files`` (file_name, content).

    ``file_name`` and ``sheet_row`` tell where a row came from. A cell that does
    not read as its column's type is null, and so is a column the sheet lacks. A
    workbook that cannot be opened gives one row that states its ``problem``.
    """
    keep = ["file_name", "sheet_row", "problem"]
    as_text = ", ".join(f"{f.name} {'int' if f.name == 'sheet_row' else 'string'}" for f in WORKBOOK_ROWS.fields)
    # Many small workbooks share one file of the table; deal them out to all tasks.
    cells = files.select("file_name", "content").repartition("file_name").mapInPandas(_decode, as_text)
    return cells.select(*keep, *[_typed(f.name, f.dataType).alias(f.name)
                                 for f in WORKBOOK_ROWS.fields if f.name not in keep])


def workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The XLSX files under ``folder``, as :func:`workbook_rows` takes them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return files.load(folder).select(F.col("path").alias("file_name"), "content")


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Sales and stock rows of all delivered workbooks; stock rows have no sales measures and the reverse."""
    return workbook_rows(spark.read.parquet(f"{root}/workbooks.parquet"))
