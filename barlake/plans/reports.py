"""Price report variants built from the typed bars."""

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.extract import TableBars
from barlake.jobs.settings import ReportSettings
from barlake.operators.numbering import number_and_sort
from barlake.operators.report import (
    compute_correction_impact,
    daily_bars,
    build_period_report,
    price_report,
    with_previous_close,
)
from barlake.plans.house import FIRST_DATE, RUN_AT, create_empty_target, price_bars
from barlake.schemas import DAY_KEYS
from barlake.sources.formats import read_by_extension, write_by_extension
from barlake.sources.storage import join_path
from barlake.workspace import new_scratch_path

END_PRICE_REPORT_CONFIG = {
    "src_file_extract_date": "2022-03-22",
    "opening_role": "start_price",
    "closing_role": "end_price",
    "trg_col_op_price": "opening_price_eur",
    "trg_col_clos_price": "closing_price_eur",
    "trg_col_min_price": "minimum_price_eur",
    "trg_col_max_price": "maximum_price_eur",
    "trg_col_dail_trad_vol": "daily_traded_volume",
    "trg_col_ch_prev_clos": "change_prev_closing_pct",
    "trg_key": "data_daily_report_1_",
    "trg_key_date_format": "%Y%m%d_%H%M%S",
    "trg_format": "csv",
}


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLCV and the percent change from the previous close, per instrument and day."""
    return price_report(price_bars(spark, data_dir), FIRST_DATE)


def configured_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report defined by :data:`END_PRICE_REPORT_CONFIG` and read it back."""
    settings = ReportSettings.from_mapping(END_PRICE_REPORT_CONFIG)
    bars_df = TableBars(price_bars(spark, data_dir)).bars(settings)
    target = create_empty_target(spark, settings)
    return target.read_snapshot(
        target.write_snapshot(
            price_report(bars_df, settings.first_date, settings.roles), RUN_AT
        )
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report to Parquet, sorted and numbered by instrument and date, and read it back."""
    path = join_path(new_scratch_path(spark, "ordered"), "report.parquet")
    report_df = number_and_sort(daily_report(spark, data_dir), DAY_KEYS)
    write_by_extension(report_df, path)
    return read_by_extension(spark, path, report_df.schema)


def daily_bars_with_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded daily bars for all dates, each with the instrument's previous trade date and close."""
    return with_previous_close(daily_bars(price_bars(spark, data_dir)))


def weekly_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unrounded price report per calendar week and per month."""
    return build_period_report(daily_bars(price_bars(spark, data_dir)), "week", "month")


def restate_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows affected by duplicate or superseded bars, with their corrected values."""
    return compute_correction_impact(price_bars(spark, data_dir), FIRST_DATE)
