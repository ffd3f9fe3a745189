"""Test sketch estimates against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from barlake.operators.sketches import (
    estimate_active_instruments,
    find_frequent_instruments,
    estimate_volume_quantiles,
)
from barlake.sources.tables import read_table


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def bars(spark, awkward_dir, request):
    """Return the edge-case bars, or synthetic bars with too many ISINs and volumes for any sketch to be exact."""
    if request.param == "awkward":
        return read_table(spark, awkward_dir, "price_bars").select(
            "isin", "trade_date", "traded_volume"
        )
    return spark.range(150_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, id, -floor(1 / (rand(1) + 1e-4)))) AS isin",
        "date_add(DATE '2022-03-30', int(id % 7)) AS trade_date",
        "bigint(exp(rand(2) * 42)) + id % 7 AS traded_volume",
    )


@pytest.fixture(scope="module")
def rows(bars):
    return [
        row
        for row in zip(*bars.toArrow().to_pydict().values(), strict=True)
        if row[0] is not None
    ]


def week_start(day):
    return day - timedelta(days=day.weekday())


def test_active_instrument_estimates_are_within_five_percent(bars, rows):
    isins_by_period = defaultdict(list)
    for isin, day, _ in rows:
        for period in (
            [("day", day), ("week", week_start(day)), ("month", day.replace(day=1))]
            if day
            else []
        ):
            isins_by_period[period].append(isin)

    estimates = estimate_active_instruments(bars, "day", "week", "month").collect()

    assert {row[:2]: row.bars for row in estimates} == {
        period: len(isins) for period, isins in isins_by_period.items()
    }
    for row in estimates:
        assert row.instruments == pytest.approx(
            len(set(isins_by_period[row[:2]])), rel=0.05
        )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(bars):
    original_df, duplicated_df = (
        estimate_active_instruments(df, "week").drop("bars")
        for df in (bars, bars.union(bars).repartition(3))
    )
    assert set(original_df.collect()) == set(duplicated_df.collect())


def test_volume_quantiles_are_observed_values_within_rank_tolerance(bars, rows):
    volumes = defaultdict(list)
    for isin, _, volume in rows:
        if volume is not None and volume >= 0:
            volumes[isin].append(volume)

    estimates = estimate_volume_quantiles(bars).collect()

    assert {row.isin: row.bars for row in estimates} == {
        isin: len(values) for isin, values in volumes.items()
    }
    for isin, count, *quantiles in estimates:
        ranked = list(enumerate(sorted(volumes[isin]), start=1))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in [
                volume
                for rank, volume in ranked
                if abs(rank - probability * count) <= 0.005 * count + 1
            ]


def test_frequent_instruments_include_heavy_hitters_and_exclude_rare_items(bars, rows):
    counts = Counter((week_start(day), isin) for isin, day, _ in rows if day)
    weekly_totals = Counter(week_start(day) for _, day, _ in rows if day)

    actual = find_frequent_instruments(bars).collect()

    assert {
        key for key, count in counts.items() if count >= 0.002 * weekly_totals[key[0]]
    } <= {row[:2] for row in actual}
    for week, isin, week_bars, estimate in actual:
        assert week_bars == weekly_totals[week]
        assert counts[week, isin] >= 0.001 * week_bars
        assert abs(estimate - counts[week, isin]) <= 0.001 * week_bars
