"""Builders for feed files containing synthetic records."""

import gzip
import io
import json
from datetime import date, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from forecourt.sources.station_files import FEED_FIELDS
from tests.support.rows import DAY, NOON

STATION_FILE = "fuel_es.json.gz"
WORKBOOK_FILE = "eu_bulletin_history.xlsx"
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
# Styles 1 and 2 are dates. Style 3 is a number whose format has a "d" in quotes and brackets.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;per day&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def make_station_json(records: list[dict], **json_options) -> str:
    stations = [
        {
            field: record[name]
            for name, field in FEED_FIELDS.items()
            if record[name] is not None
        }
        for record in records
    ]
    return json.dumps(
        {"Fecha": "01/01/1999 00:00:00", "ListaEESSPrecio": stations}, **json_options
    )


def make_station_file(records: list[dict]) -> bytes:
    return gzip.compress(make_station_json(records).encode())


def make_workbook_from_xml(
    sheets: dict[str, str], strings_xml: str = "", is_1904: bool = False
) -> bytes:
    """Build a workbook from each sheet's row XML. Parts are numbered in reverse sheet order."""
    parts = {
        f"worksheets/sheet{len(sheets) - i}.xml": name for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for part, name in parts.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="{part}" Target="{part}"/>' for part in parts
    )
    properties_xml = f'<workbookPr date1904="{int(is_1904)}"/>'
    members = {
        "workbook.xml": f"<workbook {SPREADSHEET_XMLNS} {RELATIONSHIPS_XMLNS}>{properties_xml}<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{STYLES_XML}</styleSheet>",
        "sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{strings_xml}</sst>",
    } | {
        part: f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
        for part, name in parts.items()
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in members.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_workbook_file(
    sheets: dict, shared_strings: bool = True, is_1904: bool = False
) -> bytes:
    """Build a workbook from cell grids keyed by sheet name. Supports up to 26 columns."""
    strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            serial = (
                value - (date(1904, 1, 1) if is_1904 else date(1899, 12, 30))
            ).days
            return f'<c r="{address}" s="{1 + serial % 2}"><v>{serial}.75</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}" s="3"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        non_empty_cells = (
            (chr(ord("A") + i), value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(render_cell(f"{c}{row_no}", v) for c, v in non_empty_cells)}</row>'

    xml = {
        name: "".join(render_row(*r) for r in enumerate(grid, 1))
        for name, grid in sheets.items()
    }
    return make_workbook_from_xml(xml, "".join(strings), is_1904)


def fetch(
    fetch_id: int, content: bytes, file_name=STATION_FILE, raw_day: date = DAY
) -> dict:
    return {
        "fetch_id": fetch_id,
        "raw_day": raw_day,
        "file_name": file_name,
        "landed_at": NOON + timedelta(minutes=fetch_id),
        "content": content,
    }


def write_landing_file(
    root: Path, raw_day: date, content: bytes, file_name: str = STATION_FILE
) -> None:
    day_dir = root / raw_day.isoformat()
    day_dir.mkdir(parents=True, exist_ok=True)
    (day_dir / file_name).write_bytes(content)
