"""Test intraday metrics on synthetic bars containing nulls, duplicates and edge-case values."""

from datetime import datetime
from math import inf, nan, nextafter

from hypothesis import given
from hypothesis import strategies as st

from barlake.operators.intraday import resample, running_vwap
from barlake.operators.ohlcv import PriceColumns, summarise_series
from barlake.schemas import BAR_SCHEMA
from barlake.sources.tables import create_local_dataframe
from tests.builders import make_flat_bars, march
from tests.comparison import sorted_table_rows

INVALID_BARS = [
    (None, march(1), "09:00", 1 / 3, 1),
    ("A", None, "09:00", 1 / 3, 1),
    *[
        ("A", march(1), time, 1.0, 1)
        for time in (None, "", "9:00", "24:00", "09:60", "09:00:00", "09:00\n")
    ],
]


def test_resample_counts_duplicate_and_unpriced_bars_and_excludes_invalid_bars(spark):
    duplicate_bars = [
        ("A", march(1), "00:00", 2.0, 1),
        ("A", march(1), "00:14", 1 / 3, 2),
    ] * 2
    unpriced_bars = [
        ("", march(1), "23:45", None, None),
        ("", march(1), "23:59", nan, None),
    ]
    assert sorted_table_rows(
        resample(
            make_flat_bars(spark, duplicate_bars + unpriced_bars + INVALID_BARS), 15
        )
    ) == [
        ("", datetime(2022, 3, 1, 23, 45), None, None, None, None, 0, 2),
        ("A", datetime(2022, 3, 1), 2.0, 1 / 3, 1 / 3, 2.0, 6, 4),
    ]
    assert sorted_table_rows(resample(make_flat_bars(spark, []), 15)) == []


def test_resample_orders_packable_and_non_packable_prices_by_time_then_exact_value(
    spark,
):
    below = nextafter(5.0, 0)
    above = nextafter(5.0, inf)
    ticks = {
        "A": [("09:03", 5.0), ("09:03", above), ("09:03", below)],
        "B": [("09:03", 4.0), ("09:03", above), ("09:03", 6.0)],
        "C": [
            ("09:00", nan),
            ("09:01", inf),
            ("09:02", 5.0),
            ("09:13", -1.0),
            ("09:14", nan),
        ],
        "D": [("09:00", 5.0), ("09:01", -inf), ("09:13", 1e300), ("09:14", 0.0)],
    }
    bars_df = make_flat_bars(
        spark, [(isin, march(1), *tick, 1) for isin in ticks for tick in ticks[isin]]
    )
    assert sorted_table_rows(
        resample(bars_df, 15).select("isin", "opening_price", "closing_price", "bars")
    ) == [
        ("A", below, above, 3),
        ("B", 4.0, 6.0, 3),
        ("C", inf, -1.0, 5),
        ("D", 5.0, 0.0, 4),
    ]


any_price = st.one_of(
    st.none(), st.floats(), st.integers(0, 10**12).map(lambda micros: micros / 1e6)
)
clock_time = st.sampled_from(["00:00", "09:05", "23:59"])


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, *"ABCDEFGHIJ"]), clock_time, any_price, any_price
        ),
        min_size=80,
    )
)
def test_single_shuffle_summary_matches_default(spark, rows):
    bars_df = create_local_dataframe(
        spark,
        BAR_SCHEMA,
        [(isin, march(1), time, a, a, b, b, 1) for isin, time, a, b in rows],
    )
    bars_df = bars_df.withColumn("latest", bars_df.trade_time)
    price_columns = PriceColumns(closing="end_price")
    single_shuffle_df = summarise_series(
        bars_df, ["isin"], "trade_date", price_columns, ["latest"], shuffle_once=True
    )
    default_df = summarise_series(
        bars_df, ["isin"], "trade_date", price_columns, ["latest"]
    )
    assert single_shuffle_df.dtypes == default_df.dtypes
    assert single_shuffle_df.sort("isin").collect() == default_df.sort("isin").collect()


def test_vwap_counts_duplicates_and_excludes_invalid_bars(spark):
    valid_bars = [("A", march(1), "09:00", 10.0, 1)] * 2 + [
        ("A", march(1), "10:00", 20.0, 2)
    ]
    bad_price_bars = [
        ("A", march(1), "09:30", price, 1) for price in (None, nan, inf, 0.0, -1.0)
    ]
    bad_volume_bars = [
        ("A", march(1), "09:30", 10.0, volume) for volume in (None, 0, -1)
    ]
    assert sorted_table_rows(
        running_vwap(
            make_flat_bars(
                spark, valid_bars + bad_price_bars + bad_volume_bars + INVALID_BARS
            )
        )
    ) == [
        ("A", march(1), "09:00", 2, 2, 10.0, 2, 10.0),
        ("A", march(1), "10:00", 2, 4, 15.0, 2, 20.0),
    ]
    assert sorted_table_rows(running_vwap(make_flat_bars(spark, []))) == []


def test_vwap_preserves_trade_time_for_every_minute_of_day(spark):
    times = [f"{hour:02}:{minute:02}" for hour in range(24) for minute in range(60)]
    vwap_df = running_vwap(
        make_flat_bars(spark, [("", march(27), time, 1.0, 1) for time in times])
    )
    assert sorted_table_rows(
        vwap_df.select("trade_time", "day_volume", "hour_volume")
    ) == [
        (time, bar_count, min(bar_count, 60)) for bar_count, time in enumerate(times, 1)
    ]
