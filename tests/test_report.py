"""Test the business rules of the daily report."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.errors import MissingColumnsError
from barlake.operators.ohlcv import PriceColumns, summarise, summarise_series
from barlake.operators.report import (
    daily_bars,
    price_report,
    with_previous_close,
    with_previous_close_since,
)
from barlake.schemas import BAR_SCHEMA, DAY_KEYS
from barlake.sources.tables import create_local_dataframe
from tests.builders import march
from tests.comparison import assert_same_table, sorted_table_rows

BARS = [
    # The close uses start_price, the input is unsorted, and the day before the start date supplies the previous close.
    ("AAA", march(21), "16:00", 20.0, 20.5, 19.5, 20.25, 100),
    ("AAA", march(22), "15:00", 21.0, 22.0, 20.75, 21.9, 30),
    ("AAA", march(22), "08:00", 20.1, 20.4, 19.8, 20.3, 70),
    ("AAA", march(23), "09:00", 18.9, 19.0, 18.0, 18.1, 10),
    # Null and NaN prices are skipped, null volume counts as 0, and the previous close carries across a date gap.
    ("BBB", march(22), "08:00", None, 5.5, 4.5, 5.0, 1),
    ("BBB", march(22), "09:00", 5.0, math.nan, 4.75, 5.1, 2),
    ("BBB", march(22), "10:00", math.nan, 6.0, 4.9, 5.2, 3),
    ("BBB", march(25), "09:00", 6.0, 6.0, 6.0, 6.0, None),
    # Rounding is half-to-even in binary floating point and is applied after the change is computed.
    ("CCC", march(22), "09:00", 0.125, 1.015, 0.125, 0.125, 5),
    ("CCC", march(23), "09:00", 0.25, 10.005, 0.25, 0.25, 5),
    # The percentage change is null when the previous close is zero or null.
    ("DDD", march(22), "09:00", 0.0, 0.0, 0.0, 0.0, 1),
    ("DDD", march(23), "09:00", 2.0, 2.0, 2.0, 2.0, 1),
    ("DDD", march(24), "09:00", None, None, None, None, 1),
    ("DDD", march(25), "09:00", 3.0, 3.0, 3.0, 3.0, 1),
    # Bars are ordered by time (nulls last), with price as the tiebreaker.
    ("EEE", march(22), "09:00", 8.0, 8.0, 8.0, 8.0, 1),
    ("EEE", march(22), "09:00", 7.0, 7.0, 7.0, 7.0, 1),
    ("EEE", march(23), None, 4.0, 4.0, 4.0, 4.0, 1),
    ("EEE", march(23), "09:00", 9.0, 9.0, 9.0, 9.0, 1),
    # Bars with a null ISIN or trade date are dropped.
    (None, march(22), "09:00", 1.0, 1.0, 1.0, 1.0, 1),
    ("AAA", None, "09:00", 1.0, 1.0, 1.0, 1.0, 1),
]
EXPECTED_REPORT = [
    ("AAA", march(22), 20.1, 21.0, 19.8, 22.0, 100, 5.0),
    ("AAA", march(23), 18.9, 18.9, 18.0, 19.0, 10, -10.0),
    ("BBB", march(22), 5.0, 5.0, 4.5, 6.0, 6, None),
    ("BBB", march(25), 6.0, 6.0, 6.0, 6.0, 0, 20.0),
    ("CCC", march(22), 0.12, 0.12, 0.12, 1.01, 5, None),
    ("CCC", march(23), 0.25, 0.25, 0.25, 10.01, 5, 100.0),
    ("DDD", march(22), 0.0, 0.0, 0.0, 0.0, 1, None),
    ("DDD", march(23), 2.0, 2.0, 2.0, 2.0, 1, None),
    ("DDD", march(24), None, None, None, None, 1, None),
    ("DDD", march(25), 3.0, 3.0, 3.0, 3.0, 1, None),
    ("EEE", march(22), 7.0, 8.0, 7.0, 8.0, 2, None),
    ("EEE", march(23), 9.0, 4.0, 4.0, 9.0, 2, -50.0),
]


@pytest.fixture
def bars(spark):
    return create_local_dataframe(spark, BAR_SCHEMA, BARS)


@pytest.mark.parametrize("partitions", [1, 7])
def test_report_matches_expected_rows(bars, partitions):
    assert (
        sorted_table_rows(price_report(bars.repartition(partitions), march(22)))
        == EXPECTED_REPORT
    )


def test_closing_price_column_is_configurable(bars):
    report = price_report(bars, march(22), PriceColumns(closing="end_price"))
    assert sorted_table_rows(report)[0] == (
        "AAA",
        march(22),
        20.1,
        21.9,
        19.8,
        22.0,
        100,
        8.15,
    )


def test_missing_column_raises_even_if_unused(bars):
    with pytest.raises(MissingColumnsError, match="end_price"):
        price_report(bars.drop("end_price"), march(22))


def test_incremental_previous_closes_match_full_history(bars):
    daily_df = daily_bars(bars)
    expected_df = with_previous_close(daily_df).filter("trade_date >= '2022-03-25'")
    assert_same_table(with_previous_close_since(daily_df, march(25)), expected_df)


any_price = st.one_of(
    st.none(), st.floats(), st.integers(0, 10**12).map(lambda micros: micros / 1e6)
)
any_time = st.one_of(
    st.none(), st.sampled_from(["00:00", "09:05", "23:59"]), st.text("019:", max_size=6)
)


@given(
    st.lists(
        st.tuples(st.sampled_from("ABCDEFGHIJ"), any_time, any_price, any_price),
        min_size=80,
    )
)
def test_packed_tick_aggregation_matches_unpacked(spark, rows):
    bars = create_local_dataframe(
        spark,
        BAR_SCHEMA,
        [(isin, march(1), time, a, a, b, b, 1) for isin, time, a, b in rows],
    )
    price_cols = PriceColumns(closing="end_price")
    packed_df = summarise_series(bars, ["isin"], "trade_date", price_cols)
    unpacked_df = summarise(bars, DAY_KEYS, price_cols)
    assert set(packed_df.collect()) == set(unpacked_df.collect())
