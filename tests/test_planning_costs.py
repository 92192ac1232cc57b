"""Tests for planning, whose shuffle and storage costs scale with series and blocks of days rather than rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import null_to_zero
from shelfcast.keys import ROW_KEY
from shelfcast.operators.cross_effects import compute_rival_sums, with_rival_sums
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import day, make_sales_df, make_series_rows
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("families_per_block", [1, 10])
def test_series_level_rival_sums_match_row_level_sums(spark, families_per_block):
    promotions = {
        "TEA": [1, 0, None, 2, 0, 1],
        "COFFEE": [0, 3, 1, 1],
        "JUICE": [0] * 8,
        "SOAP": [1] * 5,
    }
    series = [
        make_series_rows([1.0] * len(counts), counts, family=name)
        for name, counts in promotions.items()
    ]
    sales = make_sales_df(
        spark, series[0][1:], *series[1:], make_series_rows([1.0], store=2)
    )
    pair_rows = [
        (1, "COFFEE", "TEA"),
        (1, "JUICE", "TEA"),
        (1, "COFFEE", "JUICE"),
        (1, "MILK", "TEA"),
        (2, "MILK", "TEA"),
    ]
    pairs = create_local_dataframe(
        spark, pair_rows, "store_nbr long, family_i string, family_j string"
    )
    value_col = F.col("onpromotion")
    row_level_sums = sales.join(
        compute_rival_sums(sales, pairs, value_col, F.lit(True)), ROW_KEY, "left"
    )
    expected = row_level_sums.withColumn("rival_sum", null_to_zero("rival_sum"))
    assert_same_rows(
        with_rival_sums(sales, pairs, value_col, families_per_block), expected
    )
