"""Plan and validate many report jobs at once from tables of their configs and ledgers.

Jobs are joined to their ledger gaps as date ranges rather than individual days, so the cost scales with
the backlog instead of the length of each job's history.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    transform,
    when,
)

from barlake.functions.dates import (
    LEDGER_TIME_PATTERN,
    calendar_days,
    days_in_range,
    format_time,
    horizon_date,
    parse_date,
)
from barlake.operators.ledgers import date_range, find_ledger_gaps, initial_load_range
from barlake.operators.skew import salted_join
from barlake.schemas import BAR_HEADERS, DAY_DIRECTIVES, FORMATS

# The report also selects the end price, but only uses it when configured to.
_REQUIRED_HEADERS = [
    header for column, header in BAR_HEADERS.items() if column != "end_price"
]


def get_planned_days(configs: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return the days for each job's next run: its pending days, or the three initial load days if it has no ledger."""
    has_ledger = col("has_ledger")
    initial_ranges = array(
        date_range(*initial_load_range(col("first_date"), col("horizon_date")))
    )
    ranges = _jobs_with_pending_ranges(configs, ledgers).select(
        "job_id",
        when(has_ledger, "incremental").otherwise("bootstrap").alias("run_kind"),
        inline(when(has_ledger, col("pending")).otherwise(initial_ranges)),
    )
    days = explode(calendar_days(col("first"), col("last")))
    return ranges.select("job_id", days.alias("source_date"), "run_kind")


def compute_backlog(configs: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Count each job's due, done and pending days, and how far its earliest pending day lags the horizon."""
    horizon = col("horizon_date")
    days_due = days_in_range(col("first_date"), horizon)
    days_pending = aggregate(
        "pending",
        lit(0),
        lambda acc, span: acc + days_in_range(span["first"], span["last"]),
    )
    earliest_pending = array_min("pending.first")
    return _jobs_with_pending_ranges(configs, ledgers).select(
        "job_id",
        "first_date",
        horizon,
        days_due.alias("days_due"),
        (days_due - days_pending).alias("days_done"),
        days_pending.alias("days_pending"),
        earliest_pending.alias("earliest_pending"),
        datediff(horizon, earliest_pending).alias("days_behind"),
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    """Validate each job's config, returning one flag per check plus ``runnable``. A null setting fails its check."""
    key_counts = configs.groupBy("meta_key").count()
    duplicate_keys = key_counts.filter(col("count") > 1)
    checks = {
        "first_date_ok": parse_date(col("src_file_extract_date")).isNotNull(),
        "columns_ok": reduce(
            and_,
            [array_contains("src_columns", header) for header in _REQUIRED_HEADERS],
        ),
        "target_ok": reduce(
            and_,
            map(col("trg_key_date_format").contains, DAY_DIRECTIVES),
            col("trg_key") != "",
        ),
        "format_ok": col("trg_format").isin(
            *FORMATS, *[f".{name}" for name in FORMATS]
        ),
        # A ledger must have a single writer: a second job would treat the first job's dates as its own.
        "ledger_ok": (col("meta_key") != "") & col("count").isNull(),
    }
    check_cols = [
        coalesce(check, lit(False)).alias(name) for name, check in checks.items()
    ]
    results = salted_join(
        configs, duplicate_keys, ["meta_key"], counts=key_counts
    ).select("job_id", *check_cols)
    return results.withColumn("runnable", reduce(and_, map(col, checks)))


def plan_next_snapshots(configs: DataFrame) -> DataFrame:
    """Return the key and file format of each job's next snapshot, and the timestamp string for its ledger."""
    run_at = col("run_at")
    extension = col("trg_format")
    key = col("snapshot_key")
    dot = when(extension.startswith("."), "").otherwise(".")
    with_snapshot_key = configs.withColumn(
        "snapshot_key",
        concat(
            "trg_key", format_time(run_at, col("trg_key_date_format")), dot, extension
        ),
    )
    return with_snapshot_key.select(
        "job_id",
        key,
        coalesce(*[when(key.endswith(f".{name}"), name) for name in FORMATS]).alias(
            "file_format"
        ),
        format_time(run_at, lit(LEDGER_TIME_PATTERN)).alias("ledger_time"),
    )


def _jobs_with_pending_ranges(configs: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return jobs that have a ledger key and a first date, with ``has_ledger`` and an array of ``pending`` ranges."""
    first_date = col("first_date")
    horizon = col("horizon_date")
    jobs = configs.select(
        "job_id",
        "meta_key",
        parse_date(col("src_file_extract_date")).alias("first_date"),
        horizon_date(col("run_at")).alias("horizon_date"),
    ).dropna(subset=["meta_key", "first_date"])

    unbounded = lit(None).cast("date")
    gaps = coalesce("gaps", array(date_range(unbounded, unbounded)))
    due = transform(
        gaps,
        lambda gap: date_range(
            greatest(gap["first"], first_date), least(gap["last"], horizon)
        ),
    )
    return salted_join(
        jobs, find_ledger_gaps(ledgers, "meta_key"), ["meta_key"]
    ).withColumns(
        {
            "has_ledger": col("gaps").isNotNull(),
            "pending": F.filter(due, lambda span: span["first"] <= span["last"]),
        }
    )
