"""Test analytics and audit queries on small tables against hand-calculated expected values."""

from datetime import date, datetime

import pandas as pd
import pytest
from pytest import approx

from barlake.operators.trends import compute_ema_trend
from barlake.plans import analytics, bars, ledgers, reports
from tests.awkward_tables import PRICES, SCHEMAS, write_table
from tests.builders import make_daily_series, march
from tests.comparison import sorted_table_rows


def make_bar(
    isin: str, day: int, price: float, time: str = "09:00", volume: int = 1, **overrides
) -> dict:
    defaults = {
        "security_id": ord(isin[0]),
        "received_at": datetime(2022, 4, 1),
        **dict.fromkeys(PRICES, price),
    }
    return {
        **defaults,
        "isin": isin,
        "trade_date": march(day),
        "trade_time": time,
        "traded_volume": volume,
        **overrides,
    }


def closes(isin: str, *prices: float) -> list[dict]:
    return [make_bar(isin, day, price) for day, price in enumerate(prices, start=1)]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            write_table(
                tmp_path, name, [tuple(map(row.get, SCHEMAS[name])) for row in rows]
            )
        return sorted_table_rows(query(spark, str(tmp_path)).select(*columns or "*"))

    return run_query


def test_correction_restates_trade_date_and_next_day_change(result_of):
    correction = make_bar("A", 22, 8.0, volume=5, received_at=datetime(2022, 4, 2))
    input_bars = [
        make_bar("A", 22, 10.0, volume=5),
        correction,
        make_bar("A", 23, 12.0),
        make_bar("A", 24, 6.0),
        make_bar("B", 22, 1.0),
    ]
    assert result_of(reports.restate_corrected_bars, price_bars=input_bars) == [
        ("A", march(22), 8.0, 8.0, 8.0, 8.0, 5, None, "updated"),
        ("A", march(23), 12.0, 12.0, 12.0, 12.0, 1, 50.0, "updated"),
    ]


def test_lineage_tracks_returns_across_isin_and_security_id_changes(result_of):
    daily_closes = [
        ("OLD", 10.0, 1),
        ("MID", 11.0, 1),
        ("MID", 22.0, 2),
        ("NEW", 11.0, 2),
    ]
    input_bars = [
        make_bar(isin, day, price, security_id=security_id)
        for day, (isin, price, security_id) in enumerate(daily_closes, start=1)
    ]
    columns = "trade_date", "current_isin", "previous_isin", "change_prev_close_pct"
    assert result_of(bars.lineage_close_history, *columns, price_bars=input_bars) == [
        (march(1), "NEW", None, None),
        (march(2), "NEW", "OLD", 10.0),
        (march(3), "NEW", "MID", 100.0),
        (march(4), "NEW", "MID", -50.0),
    ]


def test_drawdown_streak_and_moving_average(result_of):
    input_bars = closes("A", 10.0, 20.0, 15.0, 10.0, 5.0, 5.0, 20.0)
    assert result_of(analytics.max_drawdown, price_bars=input_bars) == [
        ("A", 0.75, march(2), march(5), march(7))
    ]
    assert result_of(analytics.price_streaks) == [
        ("A", march(3), march(5), "down", 3, -75.0)
    ]
    assert result_of(analytics.rolling_close_stats, "trade_date", "mean_5")[3:] == [
        (march(4), None),
        (march(5), 12.0),
        (march(6), 11.0),
        (march(7), 11.0),
    ]


def test_forward_fills_closing_price_for_missing_dates(result_of):
    input_bars = [make_bar("A", 4, 1.0), make_bar("A", 7, 2.0)]
    actual = result_of(
        analytics.filled_daily_closes,
        "calendar_date",
        "closing_price",
        "days_stale",
        price_bars=input_bars,
    )
    assert actual == [
        (march(4), 1.0, 0),
        (march(5), 1.0, 1),
        (march(6), 1.0, 2),
        (march(7), 2.0, 0),
    ]


@pytest.mark.parametrize("days", [1, 16, 17, 4_000])
def test_ema_matches_pandas_across_block_boundaries(spark, days):
    prices = pd.Series([10.0 + day * day % 7 for day in range(days)])
    actual = compute_ema_trend(
        make_daily_series(spark, "closing_price", {"A": prices})
    ).toPandas()
    ema_ratio = (
        prices.ewm(span=12, adjust=False).mean()
        / prices.ewm(span=26, adjust=False).mean()
    )
    assert actual.signal_9.tolist() == approx(
        ema_ratio.ewm(span=9, adjust=False).mean().tolist()
    )


def test_top_movers_and_market_breadth(result_of):
    input_bars = [
        *closes("A", 10.0, 20.0),
        *closes("B", 10.0, 9.0),
        *closes("C", 10.0, 10.0),
        make_bar("D", 2, 5.0),
    ]
    movers = result_of(
        analytics.top_movers,
        "side",
        "place",
        "isin",
        "change_pct",
        price_bars=input_bars,
    )
    assert movers == [("gainer", 1, "A", 100.0), ("loser", 1, "B", -10.0)]
    # A's return is clipped to 20%, so the mean return of A, B and C is 10% / 3.
    assert result_of(analytics.market_breadth_index) == [
        (march(1), 0, 0, 0, 3, 0, 100.0),
        (march(2), 1, 1, 1, 1, 0, approx(103.333333)),
    ]


def test_intraday_metrics(result_of):
    input_bars = [
        make_bar("A", 1, 10.0, "09:00", 1),
        make_bar("A", 1, 20.0, "09:14", 3),
        make_bar("A", 1, 40.0, "10:01", 1),
    ]
    assert result_of(
        bars.intraday_vwap, "trade_time", "day_vwap", "hour_vwap", price_bars=input_bars
    ) == [
        ("09:00", 10.0, 10.0),
        ("09:14", 17.5, 17.5),
        ("10:01", 22.0, 25.0),
    ]
    assert result_of(bars.quarter_hour_bars) == [
        ("A", datetime(2022, 3, 1, 9), 10.0, 20.0, 10.0, 20.0, 4, 2),
        ("A", datetime(2022, 3, 1, 10), 40.0, 40.0, 40.0, 40.0, 1, 1),
    ]
    assert result_of(bars.fixing_prices, "price", "age_minutes") == [
        (20.0, 46),
        (40.0, 179),
        (40.0, 359),
    ]
    assert result_of(
        analytics.turnover_rollup, "group_depth", "trade_month", "turnover"
    ) == [
        (1, "all", 110.0),
        (2, "all", 110.0),
        (3, "2022-03", 110.0),
    ]


def test_job_backlog_and_planned_dates(result_of):
    schedule = {"src_file_extract_date": "2022-03-01", "run_at": datetime(2023, 3, 4)}
    jobs = [
        {"job_id": 1, "meta_key": "old", **schedule},
        {"job_id": 2, "meta_key": "new", **schedule},
    ]
    ledger_rows = [
        {"meta_key": "old", "source_date": day}
        for day in ("2022-03-01", " 2022-03-03", "2022-03-01", "soon")
    ]
    assert result_of(
        ledgers.job_backlog, job_configs=jobs, job_ledgers=ledger_rows
    ) == [
        (1, march(1), march(4), 4, 2, 2, march(2), 2),
        (2, march(1), march(4), 4, 0, 4, march(1), 3),
    ]
    assert result_of(ledgers.plan_job_dates) == [
        *[(1, day, "incremental") for day in (march(2), march(4))],
        *[(2, day, "bootstrap") for day in (date(2022, 2, 28), march(1), march(2))],
    ]
