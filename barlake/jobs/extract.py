"""Bar sources for the report job: CSV files or a typed table. The source is read once per run."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from barlake.errors import require_columns
from barlake.functions.building import is_in_dates
from barlake.jobs.settings import ReportSettings
from barlake.operators.bars import has_day_keys
from barlake.operators.ohlcv import summarise_series, with_open_and_close
from barlake.operators.report import daily_bars
from barlake.schemas import BAR_COLUMNS, BAR_HEADERS, BAR_TYPES
from barlake.sources.bar_files import (
    QUARANTINE_COLUMNS,
    has_headers,
    read_bar_lines,
    require_headers,
)
from barlake.sources.buckets import Bucket
from barlake.sources.formats import quote_identifier
from barlake.workspace import checkpoint


@dataclass(frozen=True)
class ExtractResult:
    """Unrounded daily bars and the lines rejected during parsing. Both are already materialized."""

    daily: DataFrame
    rejected: DataFrame | None = None


class BarSource(Protocol):
    """A source of minute bars."""

    def extract(
        self, dates: Collection[date] | None, settings: ReportSettings
    ) -> ExtractResult:
        """Aggregate minute bars into daily bars for ``dates``, or for all dates if ``None``."""


@dataclass(frozen=True)
class FileBars:
    """A bar source backed by CSV files with date-prefixed keys."""

    bucket: Bucket

    def extract(
        self, dates: Collection[date] | None, settings: ReportSettings
    ) -> ExtractResult:
        summaries_df, rejected_df = self.summaries(dates, settings)
        return ExtractResult(with_open_and_close(summaries_df), rejected_df)

    def summaries(
        self, dates: Collection[date] | None, settings: ReportSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Return mergeable daily summaries of valid lines, plus the rejected lines, in one pass over the files.

        Parsing dominates the cost of a run, so each rejected line passes through the aggregation as its own
        group. Only the aggregated result is checkpointed and then split into the two outputs.
        """
        parsed_df = read_bar_lines(
            self.bucket,
            dates,
            {**BAR_HEADERS, **settings.source_names},
            settings.missing_values,
        )
        rejection = col("rejection")
        flagged_df = parsed_df.withColumn(
            "rejection", when(col("reason").isNotNull(), struct(*QUARANTINE_COLUMNS))
        )
        flagged_df = flagged_df.withColumn(
            "is_complete", has_headers(settings.required_columns)
        )
        daily_df = summarise_series(
            flagged_df,
            ["isin", "rejection"],
            "trade_date",
            settings.roles,
            greatest=["is_complete"],
        )
        checkpointed_df = checkpoint(daily_df)
        # One file with every required column passes validation; scan all headers only if there is none.
        if (
            settings.required_columns
            and checkpointed_df.filter("is_complete").isEmpty()
        ):
            require_headers(self.bucket, dates, settings.required_columns)
        return (
            checkpointed_df.filter(rejection.isNull() & has_day_keys()).drop(
                "rejection", "is_complete"
            ),
            checkpointed_df.filter(rejection.isNotNull()).select("rejection.*"),
        )


@dataclass(frozen=True)
class TableBars:
    """A bar source backed by a typed table."""

    table: DataFrame

    def bars(self, settings: ReportSettings) -> DataFrame:
        """Select the eight bar columns with their canonical names and types. Raise if any is missing."""
        source_names = {
            column: settings.source_names.get(column, column) for column in BAR_COLUMNS
        }
        require_columns(
            self.table.columns,
            [*source_names.values(), *settings.required_columns],
            "the bar table",
        )
        return self.table.select(
            *[
                col(quote_identifier(name)).cast(BAR_TYPES[column]).alias(column)
                for column, name in source_names.items()
            ]
        )

    def extract(
        self, dates: Collection[date] | None, settings: ReportSettings
    ) -> ExtractResult:
        bars_df = self.bars(settings)
        if dates is not None:
            bars_df = bars_df.filter(is_in_dates("trade_date", dates))
        return ExtractResult(checkpoint(daily_bars(bars_df, settings.roles)))
