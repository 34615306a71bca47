"""Read the bulletin's XLSX workbooks into typed cells.

Spark has no XLSX reader, so Python tasks extract only the cells. Header and week detection and
sheet reshaping are implemented as Spark joins in ``operators.bulletin``.
"""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import chain, islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.feeds import BULLETIN_FEED
from forecourt.operators.bulletin import SHEET_KINDS
from forecourt.schemas import CELL, FILE_KEY, to_ddl
from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Number format IDs that the XLSX standard defines as dates.
BUILT_IN_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
DAY_ZERO_1900 = date(1899, 12, 30)
DAY_ZERO_1904 = date(1904, 1, 1)
PHANTOM_LEAP_DAY = 60

CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    zlib.error,
)
MAX_BATCH_CELLS = 10_000
SCAN_SCHEMA = pa.schema(
    {
        "raw_day": pa.date32(),
        "file_name": pa.string(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
        "date_value": pa.date32(),
        "problem": pa.string(),
    }
)


def _extract_text(element: ElementTree.Element) -> str:
    """Return an element's plain or rich text, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _parse_column_index(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - ord("@")) * 26**i
            for i, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _is_date_format(format_code: str) -> bool:
    symbols = set(FORMAT_LITERAL_PATTERN.sub("", format_code).lower())
    return bool(symbols & {"d", "y"}) or ("m" in symbols and not symbols & {"h", "s"})


class _WorkbookReader:
    def __init__(self, content: bytes):
        self.archive = ZipFile(io.BytesIO(content))
        if corrupt_member := self.archive.testzip():
            raise BadZipFile(f"{corrupt_member} is damaged")
        targets = {
            rel.attrib["Id"]: posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in self._find("xl/_rels/workbook.xml.rels", "{*}Relationship")
        }
        self.sheet_parts = {
            sheet.get("name"): targets[rel_id]
            for sheet in self._find("xl/workbook.xml", "{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        settings = self._find("xl/workbook.xml", "{*}workbookPr")
        self.is_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self.strings = [
            _extract_text(item) for item in self._find("xl/sharedStrings.xml", "{*}si")
        ]
        is_date = dict.fromkeys(BUILT_IN_DATE_FORMATS, True) | {
            int(num_fmt.attrib["numFmtId"]): _is_date_format(
                num_fmt.attrib["formatCode"]
            )
            for num_fmt in self._find("xl/styles.xml", "{*}numFmts/{*}numFmt")
        }
        styles = enumerate(self._find("xl/styles.xml", "{*}cellXfs/{*}xf"))
        self.date_styles = {
            i for i, style in styles if is_date.get(int(style.get("numFmtId", 0)))
        }

    def cells(self, sheet: str) -> Iterator[dict]:
        """Yield a sheet's non-empty cells. A row or cell with no reference takes the next index."""
        if sheet not in self.sheet_parts:
            raise LookupError(f"no sheet {sheet!r}")
        row_no = -1
        for _, row in ElementTree.iterparse(self.archive.open(self.sheet_parts[sheet])):
            if not row.tag.endswith("}row"):
                continue
            row_no = int(row.get("r", row_no + 2)) - 1
            col_no = -1
            for cell in row:
                col_no = (
                    _parse_column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else col_no + 1
                )
                if value := self._value(cell):
                    yield {"sheet": sheet, "row_no": row_no, "col_no": col_no, **value}
            row.clear()

    def _find(self, part: str, xpath: str) -> list[ElementTree.Element]:
        if part not in self.archive.namelist():
            return []
        return ElementTree.fromstring(self.archive.read(part)).findall(xpath)

    def _value(self, cell: ElementTree.Element) -> dict | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "n":
            return (
                self._number(float(raw_value), int(cell.get("s", 0)))
                if raw_value
                else None
            )
        if cell_type == "inlineStr":
            raw_value = "".join(_extract_text(item) for item in cell.findall("{*}is"))
        elif cell_type == "s" and raw_value:
            raw_value = self.strings[int(raw_value)]
        elif cell_type != "str":
            return None
        return {"text_value": raw_value} if raw_value else None

    def _number(self, number: float, style_index: int) -> dict | None:
        if not math.isfinite(number):
            return None
        if style_index not in self.date_styles:
            return {"number_value": number}
        epoch = DAY_ZERO_1904 if self.is_1904 else DAY_ZERO_1900
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        leap_offset = 1 if not self.is_1904 and 0 < number < PHANTOM_LEAP_DAY else 0
        ordinal = epoch.toordinal() + math.floor(number) + leap_offset
        return (
            {"date_value": date.fromordinal(ordinal)}
            if 1 <= ordinal <= date.max.toordinal()
            else None
        )


def _to_record_batches(rows: Iterator[dict]) -> list[pa.RecordBatch]:
    """Convert rows to compact Arrow batches, since a workbook is buffered until fully parsed."""
    chunks = iter(lambda: list(islice(rows, MAX_BATCH_CELLS)), [])
    return [pa.RecordBatch.from_pylist(chunk, SCAN_SCHEMA) for chunk in chunks]


def scan_workbooks(
    files_df: DataFrame, sheets: Sequence[str] = tuple(SHEET_KINDS)
) -> DataFrame:
    """Return one row per non-empty cell in the given sheets of the landed workbooks.

    Each workbook also produces one row with a null ``sheet``. If the workbook is unreadable or is
    missing a sheet, that is its only row and ``problem`` holds the error message.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw_day, file_name, content in zip(*batch.columns):
                file_key = {"raw_day": raw_day.as_py(), "file_name": file_name.as_py()}
                try:
                    workbook = _WorkbookReader(content.as_py())
                    cells = (
                        file_key | cell
                        for sheet in sheets
                        for cell in workbook.cells(sheet)
                    )
                    output_batches = _to_record_batches(chain([file_key], cells))
                except CORRUPT_WORKBOOK_ERRORS as error:
                    error_fields = {"problem": f"not a readable workbook: {error}"}
                    output_batches = _to_record_batches(iter([file_key | error_fields]))
                yield from output_batches

    workbooks_df = files_df.filter(col("source") == BULLETIN_FEED.name).select(
        *FILE_KEY, "content"
    )
    return workbooks_df.mapInArrow(
        parse_workbooks, f"{to_ddl(FILE_KEY | CELL)}, problem string"
    )


def get_non_empty_cells(scan_df: DataFrame) -> DataFrame:
    """Return the cell rows of a workbook scan, dropping the per-file status rows."""
    return scan_df.filter(col("sheet").isNotNull()).drop("problem")
