"""Test models against brute-force results, naive baselines on held-out days, and injected anomalies."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from barlake.models.factor import factor_loadings
from barlake.models.forecasts import forecast_direction, forecast_volume
from barlake.models.similarity import Banding, find_similar_pairs
from barlake.models.splits import adjust_for_splits
from barlake.models.unusual_days import unusual_day_scores
from barlake.operators.report import daily_bars
from barlake.operators.trends import compute_daily_closes
from barlake.plans import models
from barlake.plans.models import FORECAST_FROM
from barlake.sources.tables import read_table
from tests.builders import make_daily_series, make_flat_bars, march
from tests.comparison import assert_same_table, sorted_table_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    returns = query_to_pandas("WITH {{daily_returns}} FROM daily_returns", data_dir)
    return returns.pivot(index="isin", columns="trade_date", values="daily_return")


def exact_similar_pairs(matrix: pd.DataFrame) -> dict[tuple[str, str], float]:
    eligible = matrix.fillna(0).loc[lambda df: (df != 0).sum(axis=1) >= 20]
    normalized = eligible.div(np.linalg.norm(eligible, axis=1), axis=0)
    return {
        pair: cosine
        for pair, cosine in (normalized @ normalized.T).stack().items()
        if pair[0] < pair[1] and cosine >= 0.8
    }


def assert_high_recall(pairs_df, true_pairs):
    actual = sorted_table_rows(pairs_df)
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(true_pairs)
    assert [row[2] for row in actual] == pytest.approx(
        [true_pairs[row[:2]] for row in actual]
    )


def test_similar_instruments_have_high_recall_and_no_false_positives(spark, data_dir):
    true_pairs = exact_similar_pairs(build_return_matrix(data_dir))
    assert_high_recall(models.approx_similar_instruments(spark, data_dir), true_pairs)


def test_blockwise_search_has_high_recall_for_large_cluster_near_threshold(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(150, 40))
    values[:60] += 2 * rng.normal(size=40)
    matrix = pd.DataFrame(values / 100, index=[f"I{i:03}" for i in range(150)])
    returns = make_daily_series(spark, "daily_return", dict(matrix.iterrows()))
    assert_high_recall(
        find_similar_pairs(returns, block_rows=12), exact_similar_pairs(matrix)
    )


def test_lsh_comparisons_grow_subquadratically():
    for num_vectors in (10**5, 10**7):
        banding = Banding.sized_for(num_vectors, 0.8, 0.01)
        assert banding.bands * num_vectors / 2**banding.bits < 15 * math.sqrt(
            num_vectors
        )


def assert_leading_loadings(loadings_df, matrix: pd.DataFrame):
    actual = loadings_df.toPandas().set_index("isin").sort_index()
    matrix = matrix[matrix.count(axis=1) >= 20]
    u, singular_values, _ = np.linalg.svd(matrix.fillna(0), full_matrices=False)
    assert actual.return_days.to_dict() == matrix.count(axis=1).to_dict()
    assert actual.loading.to_numpy() == pytest.approx(
        u[:, 0] * singular_values[0] * np.sign(u[:, 0].sum()), abs=1e-4
    )


def test_factor_loadings_match_exact_svd(spark, data_dir):
    assert_leading_loadings(
        models.market_factor_loadings(spark, data_dir), build_return_matrix(data_dir)
    )


def test_factor_iteration_converges_when_date_count_exceeds_block_size(spark):
    rng = np.random.default_rng(4)
    matrix = pd.DataFrame(
        (rng.normal(size=(26, 40)) + rng.normal(size=40)) / 100,
        index=map(chr, range(65, 91)),
    )
    returns = make_daily_series(spark, "daily_return", dict(matrix.iterrows()))
    assert_leading_loadings(factor_loadings(returns, block=8), matrix)


def test_constant_prices_have_zero_loading(spark):
    assert sorted_table_rows(
        factor_loadings(make_daily_series(spark, "daily_return", {"A": [0] * 20}))
    ) == [("A", 20, 0.0)]


def test_clusters_converge_with_inertia_no_worse_than_mean_hour_baseline(
    spark, data_dir
):
    hours = query_to_pandas(
        "WITH {{timed_bars}} SELECT isin, hour(moment) AS clock FROM timed_bars",
        data_dir,
    )
    counts = pd.crosstab(hours["isin"], hours.clock).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = (
        models.cluster_trading_profiles(spark, data_dir)
        .toPandas()
        .set_index("isin")
        .sort_index()
    )

    assert actual.bars.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(actual.cluster_no).mean()
    assert set(centroids.index) <= {0, 1, 2, 3}
    residuals = profiles - centroids.loc[actual.cluster_no].values
    assert actual.centre_distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (actual.centre_distance <= min_distances + 1e-12).mean() >= 0.99
    sorted_by_mean_hour = profiles.values[
        np.argsort(profiles.values @ profiles.columns.values, kind="stable")
    ]
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum()
        for group in np.array_split(sorted_by_mean_hour, 4)
    )
    assert (actual.centre_distance**2).sum() <= baseline_inertia + 1e-12


def compute_volume_errors(spark, data_dir) -> tuple[float, float]:
    """Return the root mean squared log error of the model and of a last-volume baseline on held-out days."""
    holdout = query_to_pandas(
        """SELECT isin, trade_date, sum(traded_volume)::BIGINT AS actual_volume,
                  lag(actual_volume) OVER days AS last_volume
           FROM price_bars WHERE isin IS NOT NULL AND trade_date IS NOT NULL AND traded_volume > 0
           GROUP BY isin, trade_date WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
           QUALIFY row_number() OVER days > 5 AND trade_date >= '2022-05-16'""",
        data_dir,
    )
    forecasts = models.forecast_daily_volume(spark, data_dir).toPandas()
    merged = holdout.merge(forecasts)
    assert len(merged) == len(holdout) == len(forecasts)
    assert np.isfinite(np.log(merged.predicted_volume)).all()
    errors = [
        np.log(predicted / merged.actual_volume)
        for predicted in (merged.predicted_volume, merged.last_volume)
    ]
    return tuple(math.sqrt((error**2).mean()) for error in errors)


def test_volume_forecasts_outperform_last_volume_baseline(spark, data_dir):
    model_error, baseline_error = compute_volume_errors(spark, data_dir)
    assert model_error <= 0.9 * baseline_error


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_direction_forecasts_are_calibrated_and_match_last_return_baseline_auc(
    spark, data_dir
):
    holdout = query_to_pandas(
        """WITH {{closes}}
           SELECT isin, trade_date, closing_price > previous_close AS went_up,
                  lag(closing_price / previous_close) OVER days AS last_return
           FROM closes WINDOW days AS (PARTITION BY isin ORDER BY trade_date)
           QUALIFY row_number() OVER days > 5 AND trade_date >= '2022-05-16'""",
        data_dir,
    )
    forecasts = models.predict_close_direction(spark, data_dir).toPandas()
    merged = holdout.merge(forecasts)

    assert len(merged) == len(holdout) == len(forecasts)
    assert merged.probability_up.between(0, 1).all()
    assert ((merged.probability_up - merged.went_up) ** 2).mean() <= 0.26
    baseline_auc = roc_auc(-merged.last_return, merged.went_up)
    assert roc_auc(merged.probability_up, merged.went_up) >= baseline_auc - 0.03


@pytest.mark.parametrize("training_days", [0, 1, 100])
def test_direction_forecasts_match_baseline_auc_across_training_sizes(
    spark, training_days
):
    """Simulate 50 instruments with noisy random-walk closes, giving 0, 50 or 5,000 training examples."""
    rng = np.random.default_rng(7)
    num_days = training_days + 45
    log_prices = np.cumsum(rng.normal(size=(num_days, 50)), axis=0) + rng.normal(
        size=(num_days, 50)
    )
    days = [
        FORECAST_FROM + timedelta(days=day - training_days - 5)
        for day in range(num_days)
    ]
    prices = pd.DataFrame(
        np.exp(log_prices * rng.uniform(0.005, 0.02, 50)), days, map(str, range(50))
    )
    bars = make_flat_bars(
        spark,
        [
            (isin, day, "09:00", price, 1)
            for (day, isin), price in prices.stack().items()
        ],
    )

    forecasts = (
        forecast_direction(compute_daily_closes(bars), FORECAST_FROM)
        .toPandas()
        .set_index(["trade_date", "isin"])
    )

    last_returns = prices.pct_change().shift().stack().loc[forecasts.index]
    assert (
        len(forecasts) == 2_000
        and ((forecasts.probability_up - forecasts.went_up) ** 2).mean() < 0.25
    )
    assert (
        roc_auc(forecasts.probability_up, forecasts.went_up)
        > roc_auc(-last_returns, forecasts.went_up) - 0.02
    )


@pytest.mark.parametrize(
    "forecast",
    [
        lambda bars: forecast_volume(bars, FORECAST_FROM).drop("actual_volume"),
        lambda bars: forecast_direction(compute_daily_closes(bars), FORECAST_FROM).drop(
            "went_up"
        ),
    ],
    ids=["volume", "direction"],
)
class TestEveryForecast:
    def test_has_no_lookahead_bias(self, spark, sample_dir, forecast):
        bars = read_table(spark, sample_dir, "price_bars")
        cutoff = lit(FORECAST_FROM + timedelta(days=8))
        scale = when(col("trade_date") >= cutoff, 7).otherwise(1)
        perturbed_bars = bars.withColumns(
            {name: col(name) * scale for name in ("start_price", "traded_volume")}
        )
        assert_same_table(
            *[
                forecast(df).where(col("trade_date") <= cutoff)
                for df in (perturbed_bars, bars)
            ]
        )

    def test_falls_back_to_prior_without_training_data(self, spark, forecast):
        bars = make_flat_bars(
            spark,
            [
                ("A", FORECAST_FROM + timedelta(days=day), "09:00", 1.0, 1)
                for day in range(6)
            ],
        )
        ((_, _, prediction),) = sorted_table_rows(forecast(bars))
        assert 0 < prediction <= 1

    def test_handles_constant_training_data(self, spark, forecast):
        bars = make_flat_bars(
            spark,
            [
                ("A", FORECAST_FROM - timedelta(days=day), "09:00", 1.0, 1)
                for day in range(200)
            ],
        )
        ((_, _, prediction),) = sorted_table_rows(forecast(bars))
        assert 0 <= prediction <= 1


def generate_market_bars(
    instruments: int, days: int, seed: int
) -> dict[tuple[str, int], list[list]]:
    """Generate a few random-walk ``[time, price, volume]`` bars for each instrument and day index."""
    rng, bars = np.random.default_rng(seed), {}
    for i in range(instruments):
        volatility, mean_log_volume = rng.uniform(0.004, 0.015), rng.uniform(4, 9)
        for day, base_price in enumerate(
            50 * np.exp(np.cumsum(rng.normal(0, volatility, days)))
        ):
            bars[f"I{i}", day] = [
                [
                    f"1{hour}:00",
                    base_price * rng.lognormal(0, volatility / 3),
                    int(rng.lognormal(mean_log_volume, 0.5)),
                ]
                for hour in range(rng.integers(3, 8))
            ]
    return bars


def make_daily_bars(spark, bars):
    rows = [
        (isin, march(1) + timedelta(days=day), *bar)
        for (isin, day), day_bars in bars.items()
        for bar in day_bars
    ]
    return daily_bars(make_flat_bars(spark, rows))


def test_flags_only_injected_anomalies_and_reports_their_cause(spark):
    bars = generate_market_bars(instruments=30, days=31, seed=5)
    for bar in bars["I1", 30]:
        bar[1] *= 1.3
    bars["I2", 10][1][1] *= 10
    bars["I3", 20][0][2] *= 2000
    bars["I4", 5][1][1] = 0.0

    scores = unusual_day_scores(make_daily_bars(spark, bars))

    assert scores.count() == len(bars)
    assert sorted_table_rows(
        scores.where("needs_review").select("isin", "trade_date", "main_cause")
    ) == [
        ("I1", march(31), "price_move"),
        ("I2", march(11), "price_range"),
        ("I3", march(21), "volume"),
        ("I4", march(6), "unusable_price"),
    ]


def test_every_reported_day_gets_a_finite_score(spark, data_dir):
    scores = models.score_unusual_days(spark, data_dir).toPandas()
    assert len(scores) == len(
        query_to_pandas(
            "SELECT DISTINCT isin, trade_date FROM price_bars", data_dir
        ).dropna()
    )
    assert np.isfinite(scores.score).all()


def test_adjusts_for_injected_splits_but_not_bad_ticks_or_crashes(spark):
    bars = generate_market_bars(instruments=10, days=31, seed=6)

    def inject_level_shift(isin, first_day, price_ratio, volume_ratio=1):
        for bar in (bar for day in range(first_day, 31) for bar in bars[isin, day]):
            bar[1:] = bar[1] / price_ratio, int(bar[2] * volume_ratio)

    inject_level_shift("I0", 8, 2, 2)
    inject_level_shift("I0", 20, 5, 5)
    inject_level_shift("I1", 15, 0.1, 0.1)
    inject_level_shift("I2", 30, 3)
    inject_level_shift("I3", 15, 1.6, 4)
    # Single-bar days at a tenth of the price: mid-series, on the last day, and on the last day with 10x volume.
    for isin, day, volume_ratio in [("I4", 15, 1), ("I5", 30, 1), ("I6", 30, 10)]:
        time, price, _ = bars[isin, day][0]
        bars[isin, day] = [
            [time, price / 10, sum(bar[2] for bar in bars[isin, day]) * volume_ratio]
        ]
    bars["I7", 15][-1][1] *= 10

    adjusted_df = adjust_for_splits(make_daily_bars(spark, bars))

    assert sorted_table_rows(
        adjusted_df.where("split_ratio != 1").select(
            "isin", "trade_date", "split_ratio"
        )
    ) == [
        ("I0", march(9), 2.0),
        ("I0", march(21), 5.0),
        ("I1", march(16), 0.1),
        ("I2", march(31), 3.0),
        ("I6", march(31), 10.0),
    ]
    first_row = adjusted_df.where("isin = 'I0' AND trade_date = '2022-03-01'").first()
    assert first_row.adjusted_close == pytest.approx(first_row.closing_price / 10)
    assert first_row.adjusted_volume == pytest.approx(first_row.traded_volume * 10)
    assert {
        row.isin for row in adjusted_df.where("abs(change_pct) > 10").collect()
    } == {"I3", "I4", "I5", "I7"}


def test_detects_small_split_ratios_unless_volume_falls_with_price(spark):
    cases = {
        "3:2": (1.5, 1.5),
        "6:1": (6, 6),
        "7:1": (7, 7),
        "15:1": (15, 15),
        "level": (2, 1),
        "collapse": (2, 0.1),
    }
    rows = [
        (
            name,
            march(day),
            "09:00",
            84 / (price_ratio if day > 7 else 1),
            int(1000 * (volume_ratio if day > 7 else 1)),
        )
        for name, (price_ratio, volume_ratio) in cases.items()
        for day in range(1, 15)
    ]
    adjusted_df = adjust_for_splits(daily_bars(make_flat_bars(spark, rows))).where(
        col("trade_date") == march(8)
    )
    expected = {
        name: (price_ratio, 0.0) for name, (price_ratio, _) in cases.items()
    } | {"collapse": (1.0, -50.0)}
    assert {
        row.isin: (row.split_ratio, row.change_pct) for row in adjusted_df.collect()
    } == expected


def test_closes_are_adjusted_for_unambiguous_splits_without_false_positives(
    spark, data_dir
):
    daily_stats = query_to_pandas(
        """WITH days AS (
               SELECT isin, trade_date, last(start_price ORDER BY trade_time NULLS LAST, start_price) AS closing_price,
                      sum(greatest(traded_volume, 0)) AS volume
               FROM (FROM price_bars UNION ALL FROM venture_bars)
               WHERE isin IS NOT NULL AND trade_date IS NOT NULL AND isfinite(start_price) AND start_price > 0
               GROUP BY ALL)
           SELECT *, lag(closing_price) OVER series / closing_price AS jump,
                  median(closing_price) OVER earlier / median(closing_price) OVER later AS step,
                  median(volume) OVER later / median(volume) OVER earlier AS volume_move,
                  count(*) OVER earlier + count(*) OVER later AS rows_around
           FROM days
           WINDOW series AS (PARTITION BY isin ORDER BY trade_date),
                  earlier AS (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                  later AS (series ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)""",
        data_dir,
    )
    adjusted = models.adjust_closes_for_splits(spark, data_dir).toPandas()
    merged = daily_stats.merge(adjusted).sort_values(
        ["isin", "trade_date"], ascending=False
    )
    assert len(merged) == len(daily_stats) == len(adjusted)
    adjustment_factor = (
        merged.groupby("isin").split_ratio.cumprod() / merged.split_ratio
    )
    assert merged.adjusted_close.to_numpy() == pytest.approx(
        merged.closing_price / adjustment_factor
    )

    def relative_error(ratio):
        return np.maximum(abs(merged.jump / ratio - 1), abs(merged.step / ratio - 1))

    volume_follows_price = merged.volume_move ** -np.sign(merged.jump - 1) >= 2
    is_round_ratio = np.any(
        [
            relative_error(ratio**power) <= 0.05
            for ratio in (1.5, *range(2, 21))
            for power in (1, -1)
        ],
        axis=0,
    )
    is_detected = merged.split_ratio != 1
    assert is_detected[
        is_round_ratio & (merged.rows_around == 10) & ~volume_follows_price
    ].all()
    assert ((relative_error(merged.split_ratio) <= 0.1001) & ~volume_follows_price)[
        is_detected
    ].all()
