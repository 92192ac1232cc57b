"""Streams end with the batch result, however rows are batched, delayed, resent or interrupted."""

import datetime as dt
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.sources import files
from shelfcast.sources.tables import create_local_dataframe
from shelfcast.streaming import ledger, runs_sql
from shelfcast.streaming.reports import LatestReports
from shelfcast.streaming.sales import (
    DailyTotals,
    EnrichedSales,
    ForecastMonitor,
    PromoLift,
    StockoutAlerts,
)
from tests.builders import day, read_input, make_sales_df, make_series_rows
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_chain import FIRST_DAY

SQL_BY_JOB = {
    LatestReports: runs_sql.LATEST_REPORTS,
    DailyTotals: runs_sql.DAILY_TOTALS,
    EnrichedSales: runs_sql.ENRICHED_SALES,
    PromoLift: runs_sql.LIFT_EVENTS,
    ForecastMonitor: runs_sql.WEEKLY_FORECAST_ERRORS,
    StockoutAlerts: runs_sql.STOCKOUT_ALERTS,
}


def write_stream_files(data_dir: str, table: str, folder: Path) -> str:
    """Cut a table by date into four files. A tenth of the rows come late, and a fifth file only resends rows."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    draw = random.Random(6)
    cuts = [FIRST_DAY + dt.timedelta(days) for days in (65, 135, 145)]
    due = [
        sum((date or FIRST_DAY) >= cut for cut in cuts)
        for date in rows["date"].to_pylist()
    ]
    arrival = [
        draw.randint(number, 3) if draw.random() < 0.1 else number for number in due
    ]
    parts = [rows.filter([found == number for found in arrival]) for number in range(4)]
    folder.mkdir()
    for number, part in enumerate([*parts, rows.slice(0, 50)]):
        pq.write_table(part, folder / f"{number}.parquet")
        os.utime(folder / f"{number}.parquet", (1_700_000_000 + number,) * 2)
    return str(folder)


@pytest.mark.parametrize("kind", SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_a_stream_that_stops_within_a_batch_resumes_to_the_batch_result(
    spark, odd_dir, tmp_path, monkeypatch, kind
):
    def new_job():
        return kind(
            spark, str(tmp_path / "output"), *[odd_dir] * (kind is EnrichedSales)
        )

    def stop_before_the_third_commit(session, path, text):
        if "/table/" in path and "version=2" in path:
            raise OSError("the machine went away")
        write_text(session, path, text)

    arrivals = write_stream_files(odd_dir, kind.source_table, tmp_path / "arrivals")
    write_text = files.write_text
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(files, "write_text", stop_before_the_third_commit)
        new_job().run(arrivals, files_per_batch=1)
    assert_matches_sql(
        new_job().run(arrivals, files_per_batch=1), SQL_BY_JOB[kind], odd_dir
    )


def test_replaying_a_finished_batch_changes_nothing(spark, odd, tmp_path):
    job = LatestReports(spark, str(tmp_path))
    batch = odd.as_stored("sales_reports")
    for batch_id in (0, 0, 1):
        job.apply_batch(batch, batch_id)
    assert_matches_sql(job.result(), runs_sql.LATEST_REPORTS, odd.folder)

    reports = read_input(odd.folder, "sales_reports")
    incomplete = reports.report_id[
        reports[["date", "store_nbr", "family"]].isna().any(axis=1)
    ]
    assert sorted(row.report_id for row in job.set_aside.rows().collect()) == sorted(
        incomplete
    )


def test_late_rows_merge_and_then_cancel_alerts(spark, tmp_path):
    rows = make_series_rows([2] * 40 + [-500] + [0] * 15)
    job = StockoutAlerts(spark, str(tmp_path))

    def alerts_after(batch_id: int, arriving: list) -> list:
        job.apply_batch(make_batch_df(spark, arriving), batch_id)
        return sorted(job.result().select("start_date", "n_days").collect())

    assert alerts_after(0, rows[:40] + rows[41:48] + rows[49:]) == [
        (day(41), 7),
        (day(49), 7),
    ]
    assert alerts_after(1, [rows[48]]) == [(day(41), 15)]
    assert alerts_after(2, [rows[40]]) == []


def make_batch_df(spark, rows: list):
    """Rows of ``series_rows`` as they arrive."""
    return make_sales_df(spark, rows).selectExpr("0L AS id", "*")


@pytest.mark.parametrize(
    "kind", [PromoLift, StockoutAlerts, ForecastMonitor], ids=lambda kind: kind.__name__
)
def test_new_idle_and_long_dead_series_make_a_batch_read_no_old_month(
    spark, tmp_path, kind
):
    series = [
        make_series_rows(
            [3 + n % 5 for n in range(365)],
            [1 - n % 2 for n in range(365)],
            family="STEADY",
        ),
        make_series_rows([0] * 365, family="NEVER SELLS"),
        make_series_rows([5] * 40 + [0] * 325, family="LONG DEAD"),
        make_series_rows([7] * 365, [1] * 365, family="NEW")[-1:],
    ]
    job = kind(spark, str(tmp_path / "in steps"))
    job.apply_batch(
        make_batch_df(spark, [row for rows in series for row in rows[:-1]]), 0
    )
    old_files = list(tmp_path.glob("in steps/ledger/*/month=2017-0*/*.parquet"))
    for path in old_files:
        path.write_text("made unreadable for the test")
    job.apply_batch(make_batch_df(spark, [rows[-1] for rows in series]), 1)

    at_once = kind(spark, str(tmp_path / "at once"))
    at_once.apply_batch(
        make_batch_df(spark, [row for rows in series for row in rows]), 0
    )
    assert old_files and not job.result().isEmpty()
    assert_same_rows(job.result(), at_once.result())


def test_only_a_series_with_a_very_late_row_is_read_from_far_back(spark, tmp_path):
    rows = [
        row for store in range(150) for row in make_series_rows([1] * 365, store=store)
    ]
    job = PromoLift(spark, str(tmp_path))
    job.apply_batch(make_batch_df(spark, rows), 0)
    first_fresh = [(store, "TEA", day(364 if store else 70)) for store in range(150)]
    touched = create_local_dataframe(
        spark, first_fresh, "store_nbr bigint, family string, first_fresh date"
    )
    starts = dict(
        job.index.context(touched, 28)
        .groupBy("store_nbr")
        .agg({"date": "min"})
        .collect()
    )
    assert starts == {
        store: dt.date(2017, 11 if store else 2, 1) for store in range(150)
    }


def test_many_batches_are_read_from_few_parts_and_nothing_is_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MERGE_FACTOR", 3)
    monkeypatch.delattr(files, "matching")
    log = ledger.BatchLog(spark, str(tmp_path), "date date")
    for batch_id in range(20):
        log.append(create_local_dataframe(spark, [(day(-17 * batch_id),)], "date date"))
    parts = {path.split("/")[-3] for path in log.rows().inputFiles()}
    assert parts == {"versions=0-8", "versions=9-17", "version=18", "version=19"}
    assert sorted(log.rows().collect()) == [
        (day(-17 * batch_id),) for batch_id in reversed(range(20))
    ]
