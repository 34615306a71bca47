"""Tests for decoding, listing and archiving feed files. All corrupt contents are synthetic."""

import gzip
from datetime import date

import pytest

from forecourt.jobs.archive import archive_files
from forecourt.jobs.delivery import audit_files, get_unreadable_files
from forecourt.paths import ClusterPath
from forecourt.schemas import CELL
from forecourt.sources import landing
from forecourt.sources.station_files import (
    FEED_FIELDS,
    extract_station_records,
    scan_station_files,
)
from forecourt.sources.workbooks import get_non_empty_cells, scan_workbooks
from tests.support import payloads
from tests.support.compare import assert_same_rows, rows
from tests.support.payloads import (
    WORKBOOK_FILE,
    fetch,
    write_landing_file,
    make_station_file,
    make_workbook_file,
)
from tests.support.rows import (
    DAY,
    TAXED,
    UNTAXED,
    WEEK,
    cells,
    day,
    make_station_record,
    make_price_sheet,
)

RECORDS = [
    make_station_record("1", brand=' "Ñ" \\ 😀 '),
    make_station_record("1", 1, lat=None, price_g98="n/a"),
]
SHEETS = {
    "Notes": [["ignored"]],
    UNTAXED: make_price_sheet(
        ["ES_price_wo_tax_euro95", None, "a < b & c"], [WEEK, 951.25, None, "1500"]
    ),
    TAXED: make_price_sheet(
        ["ES_price_with_tax_euro95"], [WEEK, 1542.5], [], [date(2005, 1, 4), 0]
    ),
}


@pytest.fixture
def files_of(tables_of):
    """Return a factory that builds landed files from {label: content}, naming each by its label."""

    def make_landed_files(name_pattern, contents):
        fetches = [
            fetch(i, contents[label], name_pattern % label)
            for i, label in enumerate(contents)
        ]
        return landing.get_landed_files(tables_of(raw_files=fetches).raw_files)

    return make_landed_files


def test_station_files_round_trip_across_encodings(files_of):
    pretty_json = payloads.make_station_json(
        RECORDS, indent=2, ensure_ascii=False
    ).encode("utf-8-sig")
    contents = {
        "plain": make_station_file(RECORDS),
        "pretty": gzip.compress(pretty_json + b"\r\n"),
        "two_members": gzip.compress(pretty_json[:99])
        + gzip.compress(pretty_json[99:]),
    }
    scan = scan_station_files(files_of("fuel_es_%s.json.gz", contents))
    expected = [
        tuple(record[name] for name in ("pos", *FEED_FIELDS)) for record in RECORDS
    ]
    assert_same_rows(
        rows(extract_station_records(scan), "pos", *FEED_FIELDS),
        expected * len(contents),
    )


def test_corrupt_station_files_yield_no_rows_and_are_reported_unreadable(files_of):
    valid_json = payloads.make_station_json(RECORDS).encode()
    invalid_payloads = {
        "cut_text": valid_json[:-40],
        "last_brace_missing": valid_json[:-1],
        "trailing_text": valid_json + b" oops",
        "trailing_brace": valid_json + b"}",
        "trailing_key": valid_json + b',"x":1',
        "trailing_element": valid_json + b",{}",
        "closes_the_envelope": valid_json + b',{"end_mark":"x"}]}',
        "two_documents": valid_json + valid_json,
        "single_quotes": b"{'ListaEESSPrecio': []}",
        "not_utf8": valid_json.replace(b"Villa", b"\xff"),
        "error_page": b"<html>503</html>",
        "no_list": b'{"Fecha": ""}',
        "list_is_text": b'{"ListaEESSPrecio": "none"}',
        "only_a_list": b"[]",
    }
    contents = {
        label: gzip.compress(content) for label, content in invalid_payloads.items()
    }
    contents |= {
        "empty": b"",
        "not_gzip": valid_json,
        "cut_checksum": make_station_file(RECORDS)[:-3],
    }
    scan = scan_station_files(
        files_of("fuel_es_%s.json.gz", contents | {"ok": make_station_file([])})
    )
    assert rows(extract_station_records(scan)) == []
    unreadable = {name for (name,) in rows(get_unreadable_files(scan), "file_name")}
    assert unreadable == {f"fuel_es_{label}.json.gz" for label in contents}


def test_workbooks_round_trip_in_both_date_systems_and_string_styles(files_of):
    contents = {
        "shared": make_workbook_file(SHEETS),
        "inline": make_workbook_file(SHEETS, shared_strings=False, is_1904=True),
    }
    scan = scan_workbooks(files_of("eu_bulletin_history_%s.xlsx", contents))
    source_cells = cells({name: SHEETS[name] for name in (TAXED, UNTAXED)})
    expected = [tuple(cell.get(name) for name in CELL) for cell in source_cells]
    expected = [
        (*row[:4], None if row[4] is None else float(row[4]), row[5])
        for row in expected
    ]
    assert_same_rows(rows(get_non_empty_cells(scan), *CELL), expected * len(contents))


def test_workbook_scan_handles_uncommon_cell_types(files_of):
    shared_strings_xml = (
        "<si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="str"><f>A1</f><v>sum</v></c></row>'
        '<row r="5"><c r="AB5"><f>1+1</f><v>2</v></c><c s="1"><v>59</v></c><c s="1"/></row>'
        '<row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"><v>61</v></c></row>'
    )
    content = payloads.make_workbook_from_xml(
        {TAXED: sheet_xml, UNTAXED: ""}, shared_strings_xml
    )
    scan = scan_workbooks(files_of("eu_bulletin_history%s.xlsx", {"": content}))
    assert rows(get_non_empty_cells(scan), *list(CELL)[1:]) == [
        (0, 0, "rich ", None, None),
        (0, 2, "sum", None, None),
        (4, 27, None, 2.0, None),
        (4, 28, None, None, date(1900, 2, 28)),
        (5, 2, None, None, date(1900, 3, 1)),
    ]


def test_corrupt_workbooks_yield_no_rows_and_are_reported_unreadable(files_of):
    valid_workbook = make_workbook_file(SHEETS)
    unclosed_row_sheets = {TAXED: "<row><c><v>1</v></c></row>", UNTAXED: "<row>"}
    contents = {
        "empty": b"",
        "cut": valid_workbook[:-30],
        "other_sheet_corrupt": make_workbook_file(SHEETS, False).replace(
            b"ignored", b"IGNORED"
        ),
        "one_sheet": make_workbook_file({TAXED: SHEETS[TAXED]}),
        "unclosed_row": payloads.make_workbook_from_xml(unclosed_row_sheets),
    }
    scan = scan_workbooks(files_of("eu_bulletin_history_%s.xlsx", contents))
    assert rows(get_non_empty_cells(scan)) == []
    assert len(rows(get_unreadable_files(scan))) == len(contents)


def test_landing_folder_round_trips_with_empty_files(spark, files_of, tmp_path):
    contents = {
        "a b%20ñ": make_station_file(RECORDS),
        "[x]": make_station_file([]),
        "empty": b"",
    }
    files_df = files_of("fuel_es_%s.json.gz", contents)
    root = ClusterPath(spark, str(tmp_path / "a b"))
    landing.write_landing(files_df, root)
    write_landing_file(tmp_path / "a b", DAY, b"stray", "fuel_es.json.gz.tmp")

    columns = ("raw_day", "file_name", "source", "content")
    assert_same_rows(
        rows(landing.read_landing(root), *columns), rows(files_df, *columns)
    )
    assert_same_rows(
        rows(audit_files(landing.read_landing(root)), "verdict", "n_items", "n_bad"),
        [("bad_records", 2, 1), ("ok", 0, 0), ("unreadable", None, None)],
    )


@pytest.mark.parametrize("name", ["latest", "20260719", "2026-02-30"])
def test_landing_inventory_rejects_invalid_day_folder_names(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(ValueError, match="not a day folder"):
        landing.build_landing_inventory(ClusterPath(spark, str(tmp_path)))


def test_read_landing_raises_on_missing_day_folder(spark, tmp_path):
    write_landing_file(tmp_path, DAY, b"")
    with pytest.raises(FileNotFoundError, match=str(day(1))):
        landing.read_landing(ClusterPath(spark, str(tmp_path)), [DAY, day(1)])


def test_write_landing_rejects_path_traversal(spark, tables_of, tmp_path):
    files_df = tables_of(raw_files=[fetch(1, b"x", "../escaped")]).raw_files
    with pytest.raises(Exception, match="not a plain file name"):
        landing.write_landing(files_df, ClusterPath(spark, str(tmp_path)))


def test_archive_keeps_latest_fetch_per_file(store, tables_of):
    first_batch = [
        fetch(1, b"a"),
        fetch(5, b"b", "fuel_es_2.json.gz"),
        fetch(3, b"c", WORKBOOK_FILE),
    ]
    second_batch = [
        fetch(6, b""),
        fetch(2, b"old", "fuel_es_2.json.gz"),
        fetch(7, b"d", raw_day=day(1)),
    ]
    for fetches in (first_batch, second_batch, first_batch):
        archive_files(
            store, landing.get_landed_files(tables_of(raw_files=fetches).raw_files)
        )
    assert sorted(rows(store.archive.read(), "content")) == [
        (b"",),
        (b"b",),
        (b"c",),
        (b"d",),
    ]
