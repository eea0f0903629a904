"""Test the models against brute-force reference fits and synthetic series with known results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.market import at, make_flat_bars, make_df, make_tick
from tickloom.models import (
    anomalies,
    direction,
    factors,
    forecast,
    garch,
    neighbours,
    regimes,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.plans import audits, models
from tickloom.plans.common_sql import POSITIVE_ARCHIVE, RATIO_STORE, RETURNS
from tickloom.schemas import RATIO_SCHEMA
from tickloom.sources.inputs import read_table


def table(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def load_return_matrix(data_dir: str, condition: str = "true") -> pd.DataFrame:
    """Load returns with one row per minute and one column per product. Missing returns are NaN."""
    returns = table(data_dir, f"WITH {RETURNS} SELECT * FROM moves WHERE {condition}")
    return returns.pivot(index="start_time", columns="product_id", values="move")


def make_bars_with_returns(spark, returns: dict):
    return make_flat_bars(
        spark,
        {
            product: np.exp(np.cumsum([0, *series]))
            for product, series in returns.items()
        },
    )


def test_ratio_forecasts_match_least_squares_fit_on_training_split(spark, data_dir):
    points = table(
        data_dir,
        f"WITH {RATIO_STORE} SELECT * FROM points WHERE isfinite(ratio) AND ratio > 0",
    )
    train, holdout = [], []
    for _, pair in points.sort_values("time").groupby("product_id"):
        log_return = np.log(pair.ratio / pair.ratio.shift())
        lags = {name: log_return.shift(lag) for lag, name in enumerate("yabc")}
        examples = pair.assign(previous=pair.ratio.shift(), **lags).dropna()
        train.append(examples.iloc[: len(examples) * 4 // 5])
        holdout.append(examples.iloc[len(examples) * 4 // 5 :])
    train = pd.concat(train)
    holdout = pd.concat(holdout)
    weights = np.linalg.lstsq(train[list("abc")], train.y)[0]
    expected = holdout.assign(
        forecast=holdout.previous * np.exp(holdout[list("abc")] @ weights)
    )
    result_df = models.ratio_forecast(spark, data_dir)
    assert_rows_equal(result_df, expected[result_df.columns].itertuples(index=False))


def test_forecasts_constant_growth_with_collinear_lags(spark):
    ratios_df = make_df(
        spark, RATIO_SCHEMA, [("A", at(minute), 2.0**minute) for minute in range(14)]
    )
    assert_rows_equal(
        forecast.forecast_ratios(ratios_df).select("time", "forecast"),
        [(at(12), 4096.0), (at(13), 8192.0)],
    )


def test_direction_scores_match_newton_logistic_fit_on_training_split(spark, data_dir):
    sql = f"""
        WITH {POSITIVE_ARCHIVE},
        closing AS (
            SELECT *, date_trunc('minute', time) AS start_time FROM valid
            QUALIFY row_number() OVER (
                PARTITION BY product_id, start_time ORDER BY time DESC, sequence DESC NULLS LAST, arrival_id DESC) = 1
        )
        SELECT a.product_id, a.start_time,
               (a.best_bid_size - a.best_ask_size) / (a.best_bid_size + a.best_ask_size) AS imbalance,
               b.price > a.price AS rose
        FROM closing a JOIN closing b ON a.product_id = b.product_id AND b.start_time = a.start_time + INTERVAL 1 MINUTE
        WHERE isfinite(a.best_bid_size + a.best_ask_size) AND a.best_bid_size > 0 AND a.best_ask_size > 0"""
    examples = table(data_dir, sql)
    minutes = sorted(set(examples.start_time))
    train_mask = (examples.start_time < minutes[len(minutes) * 4 // 5]).to_numpy()
    design_matrix = np.c_[np.ones(len(examples)), examples.imbalance]
    weights = np.zeros(2)
    for _ in range(20):
        x = design_matrix[train_mask]
        probs = 1 / (1 + np.exp(-design_matrix[train_mask] @ weights))
        weights += np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x, x.T @ (examples.rose[train_mask] - probs)
        )
    expected = examples.assign(p_rise=1 / (1 + np.exp(-design_matrix @ weights)))[
        ~train_mask
    ]
    assert_rows_equal(
        models.next_bar_direction(spark, data_dir),
        expected.itertuples(index=False),
        absolute=1e-4,
    )


def test_rise_probability_is_below_one_when_all_labels_are_positive(spark):
    ticks = [
        make_tick(
            "A", n, n, 1.0 + n, arrival_id=n, best_bid_size=1.0, best_ask_size=2.0
        )
        for n in range(11)
    ]
    probs = [
        row[-1]
        for row in collect_sorted_rows(
            direction.score_directions(make_df(spark, "ticks", ticks))
        )
    ]
    assert len(probs) == 2 and all(0.99 < prob < 1 for prob in probs)


def scatter(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def assert_good_regimes(result_df) -> None:
    actual = pd.DataFrame(collect_sorted_rows(result_df), columns=result_df.columns)
    assert list(actual.groupby("regime").volatility.mean().sort_values().index) == [
        0,
        1,
        2,
    ]
    points = actual[["volatility", "swing"]].to_numpy()
    points, rng, best_inertia = (
        points / points.std(axis=0),
        np.random.default_rng(0),
        math.inf,
    )
    for _ in range(30):
        centroids = rng.choice(points, 3, replace=False)
        for _ in range(60):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, scatter(points, labels))
    assert scatter(points, actual.regime.to_numpy()) <= 1.02 * best_inertia


def test_regime_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    result_df = models.market_regime_clusters(spark, data_dir)
    sql = f"""
        WITH {RETURNS}
        SELECT product_id, time_bucket(INTERVAL 30 MINUTE, start_time) AS period_start,
               sqrt(avg(move * move)) AS volatility, ln(max(close) / min(close)) AS swing
        FROM moves GROUP BY ALL HAVING count(*) >= 10"""
    assert_matches_sql(result_df.drop("regime"), data_dir, sql)
    assert_good_regimes(result_df)


def test_regime_clustering_is_robust_to_single_outlier(spark):
    rng = np.random.default_rng(1)
    volatilities = {f"P{i}": 1e-4 * (1 + i % 4) for i in range(40)} | {"wild": 3.0}
    bars_df = make_bars_with_returns(
        spark,
        {product: rng.normal(0, sigma, 29) for product, sigma in volatilities.items()},
    )
    assert_good_regimes(regimes.cluster_regimes(bars_df))


def test_regime_clustering_separates_similar_outliers_among_low_volatility_periods(
    spark,
):
    volatilities = {f"P{i}": 1e-4 * (1 + i) for i in range(8)} | {
        "wild": 3.0,
        "wilder": 3.02,
    }
    assert_good_regimes(
        regimes.cluster_regimes(
            make_bars_with_returns(
                spark, {p: [v, -v] * 6 for p, v in volatilities.items()}
            )
        )
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([0, 0], [0, 0]), ([2, 1, 2], [1, 0, 1]), ([3, 1, 2], [2, 0, 1])],
)
def test_regime_count_matches_distinct_points_even_when_nearly_equal(
    spark, sizes, expected
):
    bars_df = make_bars_with_returns(
        spark, {f"P{n}": [0.01 + size * 1e-6] * 12 for n, size in enumerate(sizes)}
    )
    assert [
        row[-1] for row in collect_sorted_rows(regimes.cluster_regimes(bars_df))
    ] == expected


def test_factors_match_covariance_eigenvectors(spark, data_dir):
    returns = load_return_matrix(
        data_dir, "product_id IN (SELECT product_id FROM subscriptions)"
    ).fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(returns.cov())
    expected = []
    for component in (1, 2, 3):
        eigenvector, variance_ratio = (
            eigenvectors[:, -component],
            eigenvalues[-component] / eigenvalues.sum(),
        )
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        expected += [
            (component, product, loading, variance_ratio)
            for product, loading in zip(returns.columns, loadings)
        ]
    assert_rows_equal(models.return_factors(spark, data_dir), expected, absolute=1e-8)


@pytest.mark.parametrize(
    ("moves", "expected"),
    [
        (
            {"A": [0.3, -0.3, 0.6], "B": [-0.4, 0.4, -0.8]},
            [(1, "A", -0.6, 1.0), (1, "B", 0.8, 1.0)],
        ),
        ({"A": [0, 0, 0], "B": [0, 0]}, []),
        ({"A": [0.1], "B": [0.2]}, []),
    ],
)
def test_zero_variance_components_are_dropped(spark, moves, expected):
    assert_rows_equal(
        factors.principal_factors(make_bars_with_returns(spark, moves)), expected
    )


def test_factors_match_svd_for_thousands_of_products(spark):
    rng = np.random.default_rng(6)
    returns = 1e-3 * (rng.normal(size=(60, 3)) * [3, 2, 1] @ rng.normal(size=(3, 4200)))
    returns += 1e-4 * rng.normal(size=returns.shape)
    actual = collect_sorted_rows(
        factors.principal_factors(
            make_bars_with_returns(
                spark, {f"{n:04}": r for n, r in enumerate(returns.T)}
            )
        )
    )
    components = np.linalg.svd(returns - returns.mean(axis=0), full_matrices=False)[2][
        :3
    ]
    components *= np.sign(components[range(3), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert [loading for _, _, loading, _ in actual] == pytest.approx(
        components.ravel(), abs=1e-7
    )


def run_garch_recursion(returns: np.ndarray, alpha, beta):
    """Return the mean GARCH(1,1) loss and next-step variance. `alpha` and `beta` may be scalars or arrays."""
    long_run_variance = np.mean(returns**2)
    variance, loss = long_run_variance, 0.0
    for log_return in returns:
        loss = loss + np.log(variance) + log_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * variance
        )
    return loss / len(returns), variance


def assert_near_optimal(result_df, returns_by_product: dict) -> None:
    grid = np.concatenate([[0, 1], 1 / (1 + np.exp(np.linspace(-10, 10, 200)))])
    persistence, alpha_share = np.meshgrid(0.999 * grid, grid)
    fits = collect_sorted_rows(result_df)
    eligible_products = [
        product
        for product, returns in returns_by_product.items()
        if len(returns) >= 36 and returns.any()
    ]
    assert [fit[0] for fit in fits] == sorted(eligible_products)
    for product, count, mean_square, alpha, beta, next_volatility in fits:
        returns = returns_by_product[product]
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        loss, variance = run_garch_recursion(returns, alpha, beta)
        assert (count, mean_square, next_volatility) == pytest.approx(
            (len(returns), np.mean(returns**2), variance**0.5)
        )
        assert (
            loss
            <= run_garch_recursion(
                returns, persistence * alpha_share, persistence * (1 - alpha_share)
            )[0].min()
            + 0.005
        )


def test_garch_loss_is_close_to_fine_grid_search(spark, data_dir):
    returns_by_product = {
        product: returns.dropna().to_numpy()
        for product, returns in load_return_matrix(data_dir).items()
    }
    assert_near_optimal(
        models.volatility_model_fit(spark, data_dir), returns_by_product
    )


def test_garch_handles_spikes_zero_returns_and_volatility_shifts(spark):
    noise = np.random.default_rng(2).normal(0, 1e-3, 3200)
    returns_by_product = {
        "shift": noise * np.repeat([1, 30], 1600),
        "spike": np.concatenate([noise[:300], [2, -2], noise[300:600]]),
        "stalls": np.concatenate([noise[:20], np.zeros(200)]),
        "wakes": np.concatenate([np.zeros(60), noise[:5]]),
        "fades": noise[:40] * 0.8 ** np.arange(40),
        "still": np.zeros(50),
        "short": noise[:35],
    }
    assert_near_optimal(
        garch.fit_garch(make_bars_with_returns(spark, returns_by_product)),
        returns_by_product,
    )


def assert_good_partners(result_df, returns: pd.DataFrame) -> None:
    returns = returns.fillna(0).loc[:, lambda matrix: matrix.any()]
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    cosines = unit_vectors.T @ unit_vectors
    k = min(5, len(cosines) - 1)
    actual = collect_sorted_rows(result_df)
    assert Counter(
        product for product, _ in {row[:2] for row in actual}
    ) == dict.fromkeys(cosines, k)
    assert all(
        a != b and similarity == pytest.approx(cosines[a][b], abs=1e-9)
        for a, b, similarity in actual
    )
    exact_top_k_mean = np.sort(cosines - 3 * np.eye(len(cosines)), axis=1)[
        :, -k:
    ].mean()
    assert np.mean([similarity for *_, similarity in actual]) >= exact_top_k_mean - 0.02


def test_approximate_neighbours_are_close_to_brute_force_search(spark, data_dir):
    assert_good_partners(
        models.pair_candidates(spark, data_dir), load_return_matrix(data_dir)
    )


def test_finds_weakly_correlated_sectors_when_product_count_exceeds_cell_size(
    spark, monkeypatch
):
    scored_pairs = []
    original_true_cosines = neighbours._true_cosines

    def spy_true_cosines(candidates_df, daily_df):
        scored_pairs.extend(collect_sorted_rows(candidates_df))
        return original_true_cosines(candidates_df, daily_df)

    monkeypatch.setattr(neighbours, "_true_cosines", spy_true_cosines)
    rng = np.random.default_rng(3)
    sectors = np.repeat(rng.normal(size=(120, 150)), 6, axis=1)
    returns = pd.DataFrame(
        1e-3 * (0.8 * sectors + rng.normal(size=sectors.shape))
    ).add_prefix("P")
    assert_good_partners(
        neighbours.find_similar_products(
            make_bars_with_returns(spark, returns), cell_size=100
        ),
        returns,
    )
    assert len(scored_pairs) == len(set(scored_pairs))


def test_products_with_disjoint_time_ranges_are_not_neighbours(spark):
    """Plain modulo hashing would map every time range to the same few buckets, causing spurious similarity."""
    rng = np.random.default_rng(5)
    rows, returns = [], {}
    for i in range(72):
        minutes = i // 6 * neighbours.SKETCH_WIDTH + np.arange(5)
        closes = np.exp(np.cumsum(rng.normal(5e-4, 1e-3, 5)))
        rows += [
            (f"P{i}", at(int(minute)), close) for minute, close in zip(minutes, closes)
        ]
        returns[f"P{i}"] = pd.Series(np.diff(np.log(closes)), minutes[1:])
    bars_df = make_df(
        spark, "product_id string, start_time timestamp, close double", rows
    )
    assert_good_partners(
        neighbours.find_similar_products(bars_df), pd.DataFrame(returns)
    )


def test_anomaly_scores_match_mahalanobis_distance(spark, data_dir):
    tick_measures = (
        anomalies.compute_tick_measures(
            filter_valid_ticks(read_table(spark, data_dir, "ticks"))
        )
        .toArrow()
        .to_pandas()
    )
    expected = []
    for _, ticks in tick_measures.groupby("product_id"):
        features = ticks[list(anomalies.MEASURES)]
        z_scores = (
            ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
        )
        unit_vectors = z_scores / np.maximum(np.linalg.norm(z_scores, axis=0), 1e-300)
        robust_scale = (
            features.move.abs().quantile(0.5, interpolation="lower")
            / anomalies.NORMAL_MEDIAN
        )
        z_scores[:, 0] = features.move.fillna(0) / max(
            anomalies.MIN_MOVE_SCALE, robust_scale
        )
        correlations = anomalies.SHRINKAGE * unit_vectors.T @ unit_vectors
        np.fill_diagonal(correlations, 1)
        expected += zip(
            ticks.arrival_id,
            np.sqrt((z_scores @ np.linalg.inv(correlations) * z_scores).sum(axis=1)),
        )
    assert_rows_equal(
        models.tick_anomaly_scores(spark, data_dir).select("arrival_id", "score"),
        expected,
        absolute=1e-6,
    )


def test_injected_anomalies_score_highest(spark):
    rng = np.random.default_rng(4)
    ticks = []
    for i in range(600):
        price = 100 + rng.normal(0, 0.002)
        activity = rng.normal()
        book_fields = {
            "best_bid": price,
            "best_ask": price + 0.1 * math.exp(activity / 4),
            "last_size": math.exp(activity),
        }
        arrival_fields = {"arrival_id": i, "received_at": at(i + rng.uniform(0, 0.01))}
        ticks.append(make_tick("A", i, i, price, **book_fields, **arrival_fields))
    ticks[300]["price"] = 150.0
    ticks[100]["received_at"] = at(400)
    # Multivariate outlier: size and spread are each typical, but other large trades have wide spreads.
    ticks[200] |= {
        "last_size": math.exp(2),
        "best_ask": ticks[200]["best_bid"] + 0.1 * math.exp(-1.8 / 4),
    }
    top_scores_df = (
        anomalies.score_ticks(make_df(spark, "ticks", ticks))
        .orderBy(desc("score"))
        .limit(3)
    )
    assert_rows_equal(
        top_scores_df.select("arrival_id", "main_cause"),
        [(300, "move"), (100, "delay"), (200, "size")],
    )


def test_most_sample_price_spikes_score_in_top_percentile(spark, sample_dir):
    scores = dict(
        collect_sorted_rows(
            models.tick_anomaly_scores(spark, sample_dir).select("arrival_id", "score")
        )
    )
    spike_scores = [
        scores[spike[0]]
        for spike in collect_sorted_rows(audits.price_spike_ticks(spark, sample_dir))
    ]
    assert np.mean(spike_scores >= np.quantile(list(scores.values()), 0.99)) >= 0.9


def test_anomaly_scores_are_finite_with_far_future_timestamp(spark):
    ticks = [
        make_tick("A", n, minute, 1.0, arrival_id=n, received_at=at(n))
        for n, minute in enumerate([0, 1, 1e8])
    ]
    scores = [
        score
        for (score,) in collect_sorted_rows(
            anomalies.score_ticks(make_df(spark, "ticks", ticks)).select("score")
        )
    ]
    assert len(scores) == 3 and all(map(math.isfinite, scores))
