"""Tests for ingestion and input validation. All corrupt files and malformed lines here are synthetic."""

import csv
import datetime as dt
import math
import re
import shutil
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.jobs.ingest import (
    convert_csv_to_parquet,
    ingest_sales_csv,
    profile_inputs,
    validate_inputs,
)
from shelfcast.sources.inputs import CSV_DIALECT, Inputs, load_input, read_csv
from shelfcast.sources.schemas import (
    DELIVERY_TABLES,
    SCHEMAS,
    SchemaError,
    get_table_ddl,
)
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import read_input

NULL_ROW = (None,) * 6
NEW_YEAR = dt.date(2017, 1, 1)
TYPE_PARSERS = {
    "bigint": int,
    "int": int,
    "double": float,
    "boolean": lambda s: bool(["false", "true"].index(s.lower())),
}

SALES_LINES = {
    "1,2017-01-01,2,TEA,3.5,0": ("ok", 1, NEW_YEAR, 2, "TEA", 3.5, 0),
    ' 1 , 2017-01-01 ,"2", TEA ,-1e2 ,+4': ("ok", 1, NEW_YEAR, 2, " TEA ", -100.0, 4),
    '1,2017-01-01,2,"12"" PIZZA, \\ É",.5,0': (
        "ok",
        1,
        NEW_YEAR,
        2,
        '12" PIZZA, \\ É',
        0.5,
        0,
    ),
    ',,,"", ,': ("ok", *NULL_ROW),
    "1,2017-02-30,2,TEA,3,0": ("bad_date", 1, None, 2, "TEA", 3.0, 0),
    "1,2017-1-1,2,TEA,3,0": ("bad_date", 1, None, 2, "TEA", 3.0, 0),
    "1,2017-01-01 10:00,2,TEA,3,0": ("bad_date", 1, None, 2, "TEA", 3.0, 0),
    "1,soon,2,TEA,many,0": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3,0,": ("malformed", *NULL_ROW),
    '1,2017-01-01,2,TEA,3,"0': ("malformed", *NULL_ROW),
    '1,2017-01-01,2,TEA,3,0,"': ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,NaN,0": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,1e999,0": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3d,0": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3,1.5": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3,3000000000": ("malformed", *NULL_ROW),
    "1,2017-01-01,2,TEA,3,0," + 'a""' * 50_000: ("malformed", *NULL_ROW),
    " ": ("malformed", *NULL_ROW),
}


def reference_parse_line(line: str, table: str) -> tuple:
    """Parse a line with Python's ``csv`` module and return its expected status and values."""
    status, values = "ok", []
    try:
        for text, field in zip(
            next(csv.reader([line], strict=True)), SCHEMAS[table], strict=True
        ):
            dtype = field.dataType.simpleString()
            text = text if dtype == "string" else text.strip()
            value = TYPE_PARSERS.get(dtype, str)(text) if text else None
            if text and dtype == "double" and not math.isfinite(value):
                raise ValueError(text)
            if text and dtype == "date":
                timestamp = (
                    pd.to_datetime(text, errors="coerce")
                    if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                    else pd.NaT
                )
                status, value = (
                    ("bad_date", None)
                    if pd.isna(timestamp)
                    else (status, timestamp.date())
                )
            values.append(value)
    except (ValueError, csv.Error):
        return "malformed", *[None] * len(SCHEMAS[table])
    return status, *values


def test_archived_sales_lines_match_reference_parser(
    spark, medium_dir, tmp_path, caplog
):
    lines = read_input(medium_dir, "csv_lines").query(
        "dataset == 'train' and line_no != 1 and line != ''"
    )
    expected = sorted(
        (row.line_id, *reference_parse_line(row.line, "daily_sales"))
        for row in lines.itertuples()
    )
    assert (
        sorted(ingest_sales_csv(spark, medium_dir, str(tmp_path)).collect()) == expected
    )

    statuses = Counter(row[1] for row in expected)
    assert (
        len(pd.read_parquet(tmp_path / "daily_sales.parquet"))
        == statuses["ok"] + statuses["bad_date"]
    )
    assert (
        pd.read_parquet(tmp_path / "rejected" / "daily_sales").line.count()
        == statuses["malformed"]
    )
    assert f"turned {statuses['bad_date']} dates into null" in caplog.text


def test_archived_delivery_counts_match_reference_parser(spark, medium_dir):
    archive = read_input(medium_dir, "csv_lines")
    report = {
        row.dataset: row for row in convert_csv_to_parquet(spark, medium_dir).collect()
    }
    assert set(report) == set(DELIVERY_TABLES)
    for dataset, table in DELIVERY_TABLES.items():
        lines = archive[archive.dataset == dataset]
        statuses = Counter(
            reference_parse_line(line, table)[0]
            for line in lines.query("line_no != 1 and line != ''").line
        )
        counts = (
            lines.file_name.nunique(),
            statuses["ok"] + statuses["bad_date"],
            statuses["malformed"],
            statuses["bad_date"],
        )
        assert report[dataset][1:6] == (
            "converted" if len(lines) else "skipped",
            *counts,
        )


def test_csv_folder_conversion_is_idempotent(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    output_dir = tmp_path / "output"
    delivery_dir.mkdir()
    (delivery_dir / "oil_1.csv").write_text(
        "date,dcoilwtico\n2017-01-01,50\n\n2017-01-02,high\n"
    )
    (delivery_dir / "oil_2.csv").write_text(
        "date,dcoilwtico\nyesterday,51\n2017-01-01,50\n"
    )
    (delivery_dir / "stores.csv").write_text("store_nbr,city,state,type,cluster\n")
    for _ in range(2):
        report = {
            row.dataset: row[1:6]
            for row in convert_csv_to_parquet(
                spark, str(delivery_dir), str(output_dir)
            ).collect()
        }

    assert report["oil"] == ("converted", 2, 3, 1, 1)
    assert report["stores"] == ("converted", 1, 0, 0, 0)
    assert report["train"] == ("skipped", 0, 0, 0, 0)
    assert Counter(Inputs(spark, str(output_dir)).oil.collect()) == {
        (NEW_YEAR, 50): 2,
        (None, 51): 1,
    }
    (rejected,) = pd.read_parquet(output_dir / "rejected" / "oil_prices").itertuples()
    assert (rejected.file_name.split("/")[-1], rejected.line_no, rejected.line) == (
        "oil_1.csv",
        4,
        "2017-01-02,high",
    )


@pytest.mark.parametrize("job", [convert_csv_to_parquet, ingest_sales_csv])
def test_ingestion_rejects_input_dir_as_output_dir(spark, tmp_path, job):
    with pytest.raises(ValueError, match="must not be the input folder"):
        job(spark, str(tmp_path), f"{tmp_path}/")


def test_csv_fallback_for_corrupt_parquet_preserves_values(spark, tmp_path, caplog):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        " ",
        "#tag",
        "back\\slash\\",
        "麺",
        "null",
    ]
    rows = [(n, text, text, None, n) for n, text in enumerate(texts)]
    create_local_dataframe(spark, rows, get_table_ddl("stores")).write.options(
        **CSV_DIALECT
    ).csv(str(tmp_path / "stores.csv"))
    (tmp_path / "stores.parquet").write_text("PAR1 cut short")

    loaded = load_input(spark, "stores", str(tmp_path), str(tmp_path))
    assert (loaded.source, loaded.rows.schema) == ("csv", SCHEMAS["stores"])
    assert sorted(loaded.rows.collect()) == rows
    assert "unreadable, falling back to CSV" in caplog.text


def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "2k",
        }
    )
    header = "store_nbr,city,state,type,cluster\n"
    (tmp_path / "plain file.csv").write_text(header + "1,Alder,North,A,1\n" * 1000)
    (tmp_path / "broken.csv").write_text(header + '2,"two\nlines",North,A,1\n')
    df = read_csv(spark, str(tmp_path), "stores")
    assert Counter(row.city for row in df.collect()) == {"Alder": 1000, "two\nlines": 1}
    assert df.select(F.spark_partition_id()).distinct().count() > 5


def test_detects_corrupt_parquet_with_intact_footer(spark, odd, tmp_path):
    content = bytearray(Path(odd.path("daily_sales")).read_bytes())
    content[4:2000] = bytes(1996)
    (tmp_path / "daily_sales.parquet").write_bytes(content)
    (tmp_path / "daily_sales.csv").write_text(",".join(SCHEMAS["daily_sales"].names))
    assert (
        load_input(spark, "daily_sales", str(tmp_path), str(tmp_path)).source == "csv"
    )


def test_transient_failure_is_not_treated_as_corruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "stores.csv").write_text("store_nbr,city,state,type,cluster")
    monkeypatch.setattr(
        Inputs,
        "fingerprint",
        lambda *_: spark.sql("SELECT raise_error('executor lost')").collect(),
    )
    with pytest.raises(PySparkException, match="executor lost"):
        load_input(spark, "stores", odd_dir, str(tmp_path))


def test_readable_parquet_is_preferred(spark, odd_dir):
    profile = {
        (row.table_name, row.column_name): row[2:]
        for row in profile_inputs(spark, odd_dir).collect()
    }
    assert profile["stores", "state"] == ("parquet", 4, 1, 2)


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Input 'stores'"):
        load_input(spark, "stores", str(tmp_path), str(tmp_path))


def test_schema_validation_reports_missing_columns_and_type_mismatches(
    spark, odd, tmp_path
):
    invalid_dir = shutil.copytree(
        odd.folder, tmp_path / "broken", ignore=shutil.ignore_patterns("stores.*")
    )
    stores = odd.stores.drop("city").withColumn(
        "cluster", F.col("cluster").cast("string")
    )
    stores.write.parquet(str(invalid_dir / "stores.parquet"))
    with pytest.raises(
        SchemaError,
        match="stores: column 'city' is missing; column 'cluster' is string, expected int",
    ):
        validate_inputs(spark, str(invalid_dir))
