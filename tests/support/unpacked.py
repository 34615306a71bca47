"""Pure-Python reference parsers for the sample's raw files, used to verify the jobs that read them.

Workbooks are parsed with regular expressions that only support the sample's uniform XML layout.
"""

import gzip
import html
import io
import json
import re
from datetime import date, timedelta
from pathlib import Path
from zipfile import BadZipFile, ZipFile

from forecourt.sources.station_files import FEED_FIELDS
from tests.support.compare import query_rows
from tests.support.rows import NOON, TAXED, UNTAXED, read_table, write_tables

CELL_PATTERN = re.compile(r'<c r="(\D+)(\d+)" ([^>/]*)>(.*?)</c>', re.S)


def _parse_stations(content: bytes) -> list[dict]:
    document = json.loads(gzip.decompress(content).decode("utf-8-sig"))
    return [
        {"pos": pos} | {name: station.get(field) for name, field in FEED_FIELDS.items()}
        for pos, station in enumerate(document["ListaEESSPrecio"])
    ]


def _parse_cells(content: bytes) -> list[dict]:
    archive = ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall("<si>(.*?)</si>", parts["sharedStrings.xml"], re.S)
    is_1904 = re.search('date1904="(1|true)"', parts["workbook.xml"])
    relationship_ids = dict(
        re.findall('name="(.*?)" sheetId=".*?" r:id="(.*?)"', parts["workbook.xml"])
    )
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    cells = []
    for sheet in (TAXED, UNTAXED):
        xml = parts[targets[relationship_ids[sheet]].removeprefix("/xl/")]
        for letters, row, cell_attrs, inner_xml in CELL_PATTERN.findall(xml):
            inner_xml = (
                shared_strings[int(inner_xml[3:-4])]
                if cell_attrs == 't="s"'
                else inner_xml
            )
            text = html.unescape(re.sub("<.*?>", "", inner_xml))
            if cell_attrs in ('s="1"', 's="2"'):
                epoch = date(1904, 1, 1) if is_1904 else date(1899, 12, 30)
                value = {"date_value": epoch + timedelta(days=int(float(text)))}
            else:
                value = (
                    {"text_value": text}
                    if cell_attrs[0] == "t"
                    else {"number_value": float(text)}
                )
            col_no = (
                ord(letters[-1])
                - 65
                + (26 * (ord(letters[0]) - 64) if letters[1:] else 0)
            )
            cells.append(
                {"sheet": sheet, "row_no": int(row) - 1, "col_no": col_no} | value
            )
    return cells


class ParsedRawFiles:
    """Station records and workbook cells parsed from raw files, plus the set of unreadable files."""

    def __init__(self, sample_dir: str):
        self.sample = sample_dir
        self.sources, self.unreadable = {}, set()
        self.rows = {"fuel_es": [], "eu_bulletin": []}
        for raw_day, file_name, content, source in query_rows(
            sample_dir, "SELECT * FROM landed_files"
        ):
            self.sources[raw_day, file_name] = source
            file_metadata = {
                "raw_day": raw_day,
                "file_name": file_name,
                "landed_at": NOON,
            }
            try:
                parsed_rows = (
                    _parse_stations(content)
                    if source == "fuel_es"
                    else _parse_cells(content)
                )
                self.rows[source] += [file_metadata | row for row in parsed_rows]
            except (BadZipFile, EOFError, KeyError, OSError, json.JSONDecodeError):
                self.unreadable.add((raw_day, file_name))

    def write(
        self, output_dir: Path, file_keys=None, with_stored_tables: bool = False
    ) -> str:
        """Write the rows of the selected files (all files by default) as input tables."""
        records, cells = (
            [
                row
                for row in rows
                if file_keys is None or (row["raw_day"], row["file_name"]) in file_keys
            ]
            for rows in self.rows.values()
        )
        table_names = (
            ("sources", "products", "price_snapshots") if with_stored_tables else ()
        )
        stored_tables = {name: read_table(self.sample, name) for name in table_names}
        return write_tables(
            output_dir, station_records=records, bulletin_cells=cells, **stored_tables
        )
