"""Instrument reference data derived from bars: name history, ISIN lineage and trading gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
)

from barlake.functions.numbers import percent_change
from barlake.operators.bars import filter_keyed_bars
from barlake.operators.components import find_component_roots
from barlake.operators.report import instrument_days
from barlake.operators.skew import join_by_date, with_group_aggregates
from barlake.operators.versions import get_latest_versions
from barlake.schemas import DAY_KEYS
from barlake.workspace import checkpoint


def market_days(df: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date`` with its zero-based ``day_no`` and the total number of ``market_days``.

    The window is unpartitioned, but holds only one row per date.
    """
    window = Window.orderBy("trade_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = df.select("trade_date").distinct()
    return days.withColumns(
        {
            "day_no": row_number().over(window) - 1,
            "market_days": count("*").over(full_window),
        }
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps of one or more market days between an instrument's consecutive trading dates."""
    active_days = filter_keyed_bars(bars).select(*DAY_KEYS).distinct()
    window = instrument_days()
    return (
        join_by_date(active_days, market_days(active_days))
        .select(
            "isin",
            col("trade_date").alias("last_seen"),
            lead("trade_date").over(window).alias("next_seen"),
            (lead("day_no").over(window) - col("day_no") - 1).alias("missed_days"),
        )
        .filter(col("missed_days") > 0)
    )


def build_name_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of instrument names, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Each day's name comes from its most recently received bar. Reverting to an earlier name starts a new version.
    """
    name = col("security_desc")
    window = instrument_days()
    daily_names = (
        filter_keyed_bars(bars)
        .filter(name.isNotNull())
        .groupBy(*DAY_KEYS)
        .agg(F.max(struct("received_at", name))["security_desc"].alias("security_desc"))
    )
    changes = daily_names.withColumn(
        "is_new", ~name.eqNullSafe(lag(name).over(window))
    ).filter("is_new")
    return changes.select(
        "isin",
        row_number().over(window).alias("version_no"),
        name,
        col("trade_date").alias("valid_from"),
        lead("trade_date").over(window).alias("valid_to"),
    )


def resolve_lineages(bars: DataFrame) -> DataFrame:
    """Map each ISIN to the minimum and the current ISIN among those transitively connected by shared listings."""
    listings = checkpoint(
        bars.filter(col("isin").isNotNull())
        .groupBy("isin", "security_id")
        .agg(F.max("trade_date").alias("last_date"))
    )
    # Linking a listing's ISINs to its minimum ISIN gives the same components as linking all pairs.
    edges = with_group_aggregates(
        listings, ["security_id"], "isin", F.min("isin").alias("least_isin")
    )
    roots = find_component_roots(edges.select("isin", "least_isin")).withColumnRenamed(
        "node", "isin"
    )
    isins = (
        listings.groupBy("isin")
        .agg(F.max("last_date").alias("last_date"))
        .join(roots, "isin", "left")
        .withColumn("lineage_isin", coalesce("root", "isin"))
    )
    latest_first = struct(col("last_date").isNull(), -unix_date("last_date"), "isin")
    aggregates = count("*").alias("codes"), F.min(latest_first)["isin"].alias(
        "current_isin"
    )
    return with_group_aggregates(isins, ["lineage_isin"], "isin", *aggregates).select(
        "isin", "lineage_isin", "codes", "current_isin"
    )


def build_lineage_closes(daily: DataFrame, lineages: DataFrame) -> DataFrame:
    """Build a close history per lineage from :func:`resolve_lineages`, with percent changes spanning ISIN changes.

    If several of a lineage's ISINs trade on the same day, the one with the most bars is used.
    """
    candidates = daily.join(lineages, "isin").select(
        "current_isin", "trade_date", "isin", "closing_price", "bars"
    )
    window = Window.partitionBy("current_isin").orderBy("trade_date")
    close = col("closing_price")
    return (
        get_latest_versions(candidates, ["current_isin", "trade_date"], "bars")
        .withColumn("previous_isin", lag("isin").over(window))
        .withColumn(
            "change_prev_close_pct", percent_change(close, lag(close).over(window))
        )
        .drop("bars")
    )
