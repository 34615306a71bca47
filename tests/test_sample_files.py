"""Compare the plans that read raw files with a reference implementation in plain Python and SQL."""

import pytest

from forecourt.plans import feeds, loading, streams
from tests.support.compare import assert_same_rows, rows, query_rows
from tests.support.unpacked import ParsedRawFiles

FILE_COUNTS_SQL = """
    SELECT raw_day, file_name, count(DISTINCT pos), count(DISTINCT pos) FILTER (reason IS NOT NULL),
           count(number) FILTER (field LIKE 'price%'), 0
    FROM checked_fields GROUP BY ALL
    UNION ALL
    SELECT raw_day, file_name, sum(n_cells)::BIGINT, 0,
           count(price_eur), count(*) - count(price_eur)
    FROM statements GROUP BY ALL
"""
LOADED_PRICES_SQL = """
    SELECT 'fuel_es', external_id, raw_day,
           arg_max(brand || ' — ' || municipality || ' (' || category || ')', raw_day)
               OVER (PARTITION BY external_id),
           price_eur, NULL
    FROM day_prices
    UNION ALL
    SELECT 'eu_bulletin', country || ':' || category, week,
           country || ' — ' || IF(category = 'g95', 'Euro-super 95', 'Automotive diesel'),
           price_eur, price_pre_tax_eur
    FROM current_statements
"""
STATUS_SQL = """
    SELECT (SELECT count(*)
            FROM (SELECT station_id FROM stations UNION SELECT station_id FROM offers)),
           (SELECT count(*) FROM price_snapshots)
               + (SELECT count(*) FROM loaded_station_prices)
               - (SELECT count(*) FROM station_prices)
               + (SELECT count(*) FROM current_statements
                  ANTI JOIN bulletin_prices USING (country, category, week)),
           (SELECT count(DISTINCT collected_at) FROM loaded_station_prices),
           collected_at,
           (round(avg(mills) FILTER (category = 'g95')) / 1000)::DECIMAL(10, 3),
           (round(avg(mills) FILTER (category = 'g98')) / 1000)::DECIMAL(10, 3),
           (round(avg(mills) FILTER (category = 'diesel')) / 1000)::DECIMAL(10, 3)
    FROM (SELECT *, (price_eur * 1000)::BIGINT AS mills FROM loaded_station_prices)
    GROUP BY collected_at ORDER BY collected_at DESC LIMIT 1
"""


@pytest.fixture(scope="module")
def unpacked(sample):
    return ParsedRawFiles(sample)


@pytest.fixture(scope="module")
def all_rows(unpacked, tmp_path_factory):
    return unpacked.write(tmp_path_factory.mktemp("unpacked"))


@pytest.fixture(scope="module")
def counts(unpacked, all_rows):
    """Map each file to its counts of items, invalid records, accepted items and skipped items."""
    counts_by_file = {row[:2]: row[2:] for row in query_rows(all_rows, FILE_COUNTS_SQL)}
    return {file: counts_by_file.get(file, (0, 0, 0, 0)) for file in unpacked.sources}


@pytest.fixture(scope="module")
def bad_files(unpacked, counts):
    return unpacked.unreadable | {
        file for file, file_counts in counts.items() if file_counts[1]
    }


@pytest.fixture(scope="module")
def first_bad_day(bad_files):
    return min(bad_files)[0]


@pytest.fixture(scope="module")
def loaded_rows(spark, sample, pool):
    """Start the three slow loads concurrently and return a function that collects a plan's rows."""
    load_plans = (
        loading.daily_refresh,
        loading.replay_landing_zone,
        streams.incremental_ingest,
    )
    futures = {plan: pool.submit(plan, spark, sample) for plan in load_plans}
    return lambda plan: rows(futures[plan].result())


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (feeds.station_feed_scan, "station_records"),
        (feeds.workbook_scan, "bulletin_cells"),
    ],
)
def test_scans(spark, sample, all_rows, plan, table):
    scan_df = plan(spark, sample)
    expected = query_rows(all_rows, f"SELECT {', '.join(scan_df.columns)} FROM {table}")
    assert_same_rows(rows(scan_df), expected)


def test_landed_file_audit(spark, sample, unpacked, counts, bad_files):
    def get_expected_audit_result(file):
        if file in unpacked.unreadable:
            return "unreadable", None, None
        return "bad_records" if file in bad_files else "ok", *counts[file][:2]

    expected = [
        (*file, source, *get_expected_audit_result(file))
        for file, source in unpacked.sources.items()
    ]
    assert_same_rows(rows(feeds.landed_file_audit(spark, sample)), expected)


def test_run_journal(spark, sample, unpacked, counts, bad_files, first_bad_day):
    expected = [
        (
            *file,
            source,
            *(("failed", 0, 0) if file in bad_files else ("ok", *counts[file][2:])),
        )
        for file, source in unpacked.sources.items()
        if file[0] < first_bad_day or (file[0] == first_bad_day and file in bad_files)
    ]
    expected.sort(key=lambda run: (run[0], run[2] != "fuel_es", run[1]))
    runs_by_id = {run[-1]: run[:-1] for run in rows(loading.run_journal(spark, sample))}
    assert [runs_by_id[run_id] for run_id in sorted(runs_by_id)] == expected
    assert [(min(runs_by_id),)] > query_rows(sample, "SELECT max(id) FROM runs")


def test_replay_landing_zone(loaded_rows, unpacked, first_bad_day, tmp_path):
    files_before_failure = {
        file for file in unpacked.sources if file[0] < first_bad_day
    }
    reference_folder = unpacked.write(tmp_path, files_before_failure)
    assert_same_rows(
        loaded_rows(loading.replay_landing_zone),
        query_rows(reference_folder, LOADED_PRICES_SQL),
    )


def test_incremental_ingest(loaded_rows, unpacked, bad_files, tmp_path):
    reference_folder = unpacked.write(tmp_path, set(unpacked.sources) - bad_files)
    assert_same_rows(
        loaded_rows(streams.incremental_ingest),
        query_rows(reference_folder, LOADED_PRICES_SQL),
    )


def test_daily_refresh(loaded_rows, unpacked, first_bad_day, tmp_path):
    def build_expected_row(day):
        if day >= first_bad_day:
            return day, "stopped", *[None] * 7
        files_to_date = {file for file in unpacked.sources if file[0] <= day}
        reference_folder = unpacked.write(
            tmp_path, files_to_date, with_stored_tables=True
        )
        return day, "published", *query_rows(reference_folder, STATUS_SQL)[0]

    expected = [build_expected_row(day) for day in {day for day, _ in unpacked.sources}]
    assert_same_rows(loaded_rows(loading.daily_refresh), expected)
