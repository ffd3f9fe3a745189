"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from barlake.jobs import extract
from barlake.plans import analytics, bars, reports
from barlake.plans.house import SETTINGS, get_source_bucket
from barlake.sources.bar_files import read_bar_lines, rejected_lines
from tests.builders import march


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_report,
        reports.weekly_monthly_report,
        analytics.filled_daily_closes,
        analytics.rolling_close_stats,
        analytics.smoothed_closes,
        analytics.max_drawdown,
        analytics.price_streaks,
        bars.realized_volatility,
        bars.intraday_vwap,
    ],
)
def test_bars_are_hash_aggregated_before_the_first_of_two_shuffles(
    spark, sample_dir, plan_of, query
):
    *downstream_stages, scan_stage = plan_of(query(spark, sample_dir)).split(
        "Exchange hashpartitioning"
    )
    assert len(downstream_stages) == 2
    assert "HashAggregate" in scan_stage
    assert not re.search("Sort|Window|Python|security_desc", scan_stage)
    assert not re.search("Exchange|Python|Join", "".join(downstream_stages))


def test_resampling_reshuffles_only_ticks_that_cannot_be_packed(
    spark, sample_dir, plan_of
):
    main_branch, off_grid_branch, second_scan = plan_of(
        bars.quarter_hour_bars(spark, sample_dir)
    ).split("FileScan")
    _, scan_stage = main_branch.split("Exchange")
    assert "HashAggregate" in scan_stage
    assert not re.search("Sort|Join|Python", main_branch)
    assert re.search("Filter .*rint", off_grid_branch)
    assert not re.search("min_price|max_price|traded_volume", second_scan)


def test_vwap_formats_time_strings_after_the_shuffle(spark, sample_dir, plan_of):
    after_window, up_to_window = plan_of(bars.intraday_vwap(spark, sample_dir)).split(
        "Window"
    )
    shuffle_stages, _ = up_to_window.split("partial_sum", 1)
    assert "lpad" in after_window
    assert not re.search("trade_time|lpad", shuffle_stages)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(reports.daily_report(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(isin), IsNotNull(trade_date)]" in plan
    assert "end_price" not in plan


def test_top_movers_apply_partial_group_limit_before_shuffling_by_date(
    spark, sample_dir, plan_of
):
    plan = plan_of(analytics.top_movers(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(trade_date.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_corrections_add_only_one_scan_to_the_base_report(spark, sample_dir, plan_of):
    assert (
        plan_of(reports.restate_corrected_bars(spark, sample_dir)).count("FileScan")
        == 2
    )


def test_files_are_pruned_by_key_and_each_line_is_split_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        rejected_lines(
            read_bar_lines(get_source_bucket(spark, sample_dir), [march(22), march(24)])
        )
    )
    assert (
        "GreaterThanOrEqual(object_key,2022-03-22), LessThan(object_key,2022-03-25)"
        in plan
    )
    assert len(re.findall(r"regexp_extract_all\(concat\(,, line_text", plan)) == 1
    assert "Python" not in plan


def test_parsed_lines_are_hash_aggregated_and_never_sorted(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(extract, "checkpoint", lambda df: df)
    summaries, _ = extract.FileBars(get_source_bucket(spark, sample_dir)).summaries(
        [march(22)], SETTINGS
    )
    parsing_stage = plan_of(summaries).split("Exchange hashpartitioning(isin")[-1]
    assert "HashAggregate" in parsing_stage and "Sort" not in parsing_stage
