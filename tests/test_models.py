"""Tests that validate approximate aggregates and models against exact results and held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadledger.models import (
    anomalies,
    baseline,
    forecast,
    gap_fill,
    revision_risk,
    similarity,
    weekly_shapes,
)
from loadledger.operators import sketches
from loadledger.plans import analytics
from loadledger.plans import common_sql as sql
from loadledger.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import day, make_df, rows_of, make_series_rows, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, connect

VALID_VALUES_SQL = f"FROM {sql.with_zscore('respondent_series', 'respondent')} WHERE value IS NOT NULL AND NOT is_outlier"


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample, tmp_path_factory):
    return (
        sample
        if request.param == "sample"
        else write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
    )


def query_to_pandas(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def median_error(pdf, prediction_col):
    scored_pdf = pdf[pdf.actual > 0]
    assert len(scored_pdf) >= 1000
    return (
        (scored_pdf[prediction_col] - scored_pdf.actual).abs() / scored_pdf.actual
    ).median()


def assert_quantiles(row, values):
    values = np.asarray(values)
    assert row.n == len(values)
    for name, estimate in list(row.asDict().items())[2:]:
        quantile = int(name[1:]) / 100
        assert (values < estimate).sum() <= (quantile + 0.005) * row.n + 1
        assert (values <= estimate).sum() >= (quantile - 0.005) * row.n - 1


def test_demand_quantile_rank_error_is_within_half_percent(spark, data_dir):
    values_pdf = query_to_pandas(
        data_dir,
        f"SELECT {sql.start_of('month')}::VARCHAR AS month, value FROM {sql.FINITE_SERIES}",
    )
    rows = sketches.demand_quantiles(
        read_table(spark, data_dir, "respondent_series")
    ).collect()
    assert len(rows) == values_pdf.month.nunique() + 1
    for row in rows:
        assert_quantiles(
            row,
            (
                values_pdf.value[values_pdf.month == str(row.month_start)]
                if row.month_start
                else values_pdf.value
            ),
        )


def test_revision_size_quantile_rank_error_is_within_half_percent(spark, data_dir):
    query = f"""SELECT type, list(abs(value - value_old) / abs(value_old)) FROM {sql.READINGS_WITH_PREVIOUS}
        WHERE value <> value_old AND value_old <> 0 GROUP BY type"""
    sizes_by_type = dict(query_to_pandas(data_dir, query).itertuples(index=False))
    rows = sketches.revision_size_quantiles(
        read_table(spark, data_dir, "raw_snapshots")
    ).collect()
    assert len(rows) == len(sizes_by_type)
    for row in rows:
        assert_quantiles(row, sizes_by_type[row.type])


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""SELECT week_start, count(*), count(DISTINCT ({sql.KEY})), count(DISTINCT respondent)
        FROM (SELECT *, {sql.start_of("week", "snapshot_date")} AS week_start FROM raw_snapshots)
        GROUP BY ROLLUP (week_start) ORDER BY week_start NULLS FIRST"""
    estimates = rows_of(
        sketches.distinct_observations(read_table(spark, data_dir, "raw_snapshots"))
    )
    with connect(data_dir) as connection:
        for estimate, exact in zip(
            estimates, connection.sql(query).fetchall(), strict=True
        ):
            assert estimate[:2] == exact[:2]
            assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("block_size", [24, 1024])
def test_peer_similarity_is_close_to_exact_nearest_neighbors(
    spark, data_dir, block_size
):
    matrix = query_to_pandas(data_dir, VALID_VALUES_SQL).pivot(
        index="period", columns="respondent", values="value"
    )
    centered = (matrix - matrix.mean()).loc[:, matrix.nunique() > 1].fillna(0)
    unit_vectors = centered / np.linalg.norm(centered, axis=0)
    cosine_matrix = unit_vectors.T @ unit_vectors
    series_df = read_table(spark, data_dir, "respondent_series")
    peers_pdf = (
        similarity.similar_series(series_df, block_size=block_size)
        .toPandas()
        .sort_values(["respondent", "position"])
    )

    assert peers_pdf.groupby("respondent").peer.nunique().to_dict() == dict.fromkeys(
        cosine_matrix.index, 5
    )
    assert (peers_pdf.respondent != peers_pdf.peer).all()
    assert peers_pdf.groupby("respondent").similarity.is_monotonic_decreasing.all()
    assert list(peers_pdf.similarity) == pytest.approx(
        [cosine_matrix.at[pair] for pair in zip(peers_pdf.respondent, peers_pdf.peer)]
    )
    assert (
        peers_pdf.similarity.mean()
        >= np.sort(cosine_matrix.to_numpy(), axis=1)[:, -6:-1].mean() - 0.02
    )


@pytest.mark.parametrize("count", [1, 3, 100])
def test_identical_series_return_all_peers_up_to_limit(spark, count):
    series_df = make_df(
        spark,
        "respondent_series",
        [row for n in range(count) for row in make_series_rows(str(n), [1, 5, 2])],
    )
    similarities = rows_of(
        similarity.similar_series(series_df, block_size=12), "similarity"
    )
    assert similarities == [(pytest.approx(1),)] * count * min(5, count - 1)


def test_similarity_is_scale_invariant_at_extreme_magnitudes(spark):
    rows = [
        row
        for scale in (1e-300, 1e307)
        for row in make_series_rows(str(scale), [scale, 5 * scale, 2 * scale])
    ]
    peers_df = similarity.similar_series(make_df(spark, "respondent_series", rows))
    assert rows_of(peers_df, "similarity") == [(pytest.approx(1),)] * 2


def test_baseline_matches_least_squares_fit(spark, data_dir):
    fitted_pdf = baseline.seasonal_baseline(
        read_table(spark, data_dir, "respondent_series")
    ).toPandas()
    valid_counts = (
        query_to_pandas(data_dir, VALID_VALUES_SQL).groupby("respondent").size()
    )
    assert (
        fitted_pdf.groupby("respondent").trained.sum().to_dict()
        == valid_counts[valid_counts >= 365].to_dict()
        != {}
    )
    for _, group in fitted_pdf.groupby("respondent"):
        t = (
            pd.to_datetime(group.period)
            .to_numpy()
            .astype("datetime64[D]")
            .astype(float)
        )
        fourier_terms = [
            trig_fn(k * np.pi * t / 365.25)
            for k in (2, 4)
            for trig_fn in (np.sin, np.cos)
        ]
        design_matrix = np.column_stack([pd.get_dummies(t % 7), t, *fourier_terms])
        expected = (
            design_matrix
            @ np.linalg.pinv(design_matrix[group.trained])
            @ group.value[group.trained]
        )
        assert list(group.expected) == pytest.approx(list(expected), rel=1e-6, abs=1e-6)


def test_baseline_is_null_for_weekday_missing_from_training_data(spark):
    values = [1e6] + [... if n % 7 == 0 else 10 + n % 3 for n in range(1, 500)]
    fitted_df = baseline.seasonal_baseline(
        make_df(spark, "respondent_series", make_series_rows("A", values))
    )
    assert rows_of(fitted_df.filter(F.isnull("expected")), "period", "trained") == [
        (day(1), False)
    ]


def test_forecast_outperforms_naive_last_value_baseline(spark, sample):
    backtest_pdf = forecast.backtest(
        read_table(spark, sample, "respondent_series")
    ).toPandas()
    query = f"""SELECT respondent, arg_max(value, period) AS last_value FROM {sql.FINITE_SERIES}
        WHERE period < DATE '{backtest_pdf.period.min()}' GROUP BY ALL"""
    backtest_pdf = backtest_pdf.merge(query_to_pandas(sample, query))
    assert median_error(backtest_pdf, "forecast") <= 0.9 * median_error(
        backtest_pdf, "last_value"
    )


def test_forecast_covers_active_series_and_ignores_held_out_values(spark, data_dir):
    series_df = read_table(spark, data_dir, "respondent_series")
    result_df = forecast.backtest(series_df)
    query = f"""
        WITH known AS (SELECT *, max(period) OVER () - 14 AS cutoff FROM {sql.FINITE_SERIES}),
        wanted AS (
            SELECT respondent, cutoff + unnest(range(1, 15))::INT AS period FROM known k
            WHERE cutoff - k.period BETWEEN 0 AND 55 GROUP BY respondent, cutoff HAVING count(*) >= 28)
        SELECT respondent, period, value AS actual FROM wanted LEFT JOIN known USING (respondent, period)"""
    assert_matches_sql(result_df.drop("forecast"), query, data_dir)
    rows = result_df.drop("actual").collect()
    assert rows and np.isfinite([row.forecast for row in rows]).all()
    is_held_out = F.col("period") >= min(row.period for row in rows)
    perturbed_df = series_df.withColumn(
        "value", F.col("value") + F.when(is_held_out, 1000).otherwise(0)
    )
    assert_same_rows(forecast.backtest(perturbed_df).drop("actual").collect(), rows)


def test_gap_fill_outperforms_linear_interpolation(spark, sample):
    filled_pdf = gap_fill.fill_masked_days(
        read_table(spark, sample, "respondent_series")
    ).toPandas()
    assert median_error(filled_pdf, "estimate") <= 0.85 * median_error(
        filled_pdf, "linear"
    )


def test_gap_fill_covers_all_interior_gaps_and_ignores_masked_values(spark, data_dir):
    series_df = read_table(spark, data_dir, "respondent_series")
    result_df = gap_fill.fill_masked_days(series_df)
    interpolated_sql = sql.cleaned_series(
        "respondent_series", sound="day(period) NOT BETWEEN 10 AND 14"
    )
    query = f"""SELECT respondent, period, value_raw AS actual, value AS linear
        FROM {interpolated_sql} WHERE action = 'interpolated'"""
    assert_matches_sql(result_df.drop("estimate"), query, data_dir)
    rows = result_df.drop("actual").collect()
    assert np.isfinite([row.estimate for row in rows]).all()
    masked_df = series_df.withColumn(
        "value", F.when(~F.dayofmonth("period").between(10, 14), F.col("value"))
    )
    assert_same_rows(
        gap_fill.fill_masked_days(masked_df).drop("actual").collect(), rows
    )


def test_weekly_profiles_form_four_compact_converged_clusters(spark, sample):
    clusters_df = weekly_shapes.cluster_weekly_shapes(
        read_table(spark, sample, "respondent_series")
    )
    clusters_pdf = clusters_df.toPandas()
    profiles = np.stack(clusters_pdf.profile)
    centroids = np.stack(
        [profiles[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters_pdf.cluster)
    assert list(clusters_pdf.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (clusters_pdf.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_weekly_profiles_are_normalized_weekday_medians(spark, data_dir):
    query = f"""
        SELECT respondent, [m / list_avg(medians) FOR m IN medians] AS profile
        FROM (
            SELECT respondent, list(middle ORDER BY weekday) AS medians
            FROM (SELECT respondent, isodow(period) AS weekday, median(value) AS middle, count(*) AS n
                  FROM {sql.FINITE_SERIES} GROUP BY ALL)
            WHERE n >= 4 AND middle > 0 GROUP BY respondent HAVING count(*) = 7)"""
    profiles_df = weekly_shapes.weekly_profiles(
        read_table(spark, data_dir, "respondent_series")
    )
    assert_matches_sql(profiles_df, query, data_dir)


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_each_distinct_profile_gets_own_cluster_even_if_rare(spark, shapes):
    sunday_values = [1] * 60 + [1.001, 1.002, 50][: shapes - 1]
    rows = [
        row
        for n, value in enumerate(sunday_values)
        for row in make_series_rows(str(n), [1, 1, 1, 1, 1, 1, value] * 4)
    ]
    clusters_df = weekly_shapes.cluster_weekly_shapes(
        make_df(spark, "respondent_series", rows)
    )
    assert rows_of(clusters_df.select("cluster", "profile").distinct(), "cluster") == [
        (n,) for n in range(shapes)
    ]


def test_revision_risk_meets_minimum_roc_auc(spark, sample):
    backtest_pdf = revision_risk.backtest(
        read_table(spark, sample, "raw_snapshots")
    ).toPandas()
    num_revised = backtest_pdf.revised.sum()
    num_unrevised = (~backtest_pdf.revised).sum()
    assert min(num_revised, num_unrevised) >= 500
    assert (
        backtest_pdf.probability.rank()[backtest_pdf.revised].mean()
        - (num_revised + 1) / 2
    ) / num_unrevised >= 0.75


def test_revision_risk_scores_every_new_key_without_data_leakage(spark, data_dir):
    snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    query = f"""SELECT {sql.KEY}, min(snapshot_date) AS first_seen, count(DISTINCT value) > 1 AS revised
        FROM {sql.READINGS} GROUP BY ALL HAVING first_seen > (SELECT max(snapshot_date) - 28 FROM raw_snapshots)"""
    assert_matches_sql(
        revision_risk.backtest(snapshots_df).drop("probability"), query, data_dir
    )

    (cutoff,), (next_run,) = rows_of(snapshots_df.select("snapshot_date").distinct())[
        -4:-2
    ]

    def score_next_run(df):
        probabilities_df = revision_risk.revision_probabilities(df, cutoff)
        return (
            probabilities_df.filter(F.col("first_seen") == next_run)
            .drop("revised")
            .collect()
        )

    with_future = score_next_run(snapshots_df)
    without_future = score_next_run(
        snapshots_df.filter(F.col("snapshot_date") <= next_run)
    )
    assert without_future and all(0 <= row.probability <= 1 for row in without_future)
    assert_same_rows(with_future, without_future)


def test_flags_faults_but_not_spikes_shared_by_peers(spark):
    rng = np.random.default_rng(1)
    days = np.arange(500)
    rows = make_series_rows("short", [1, 900, None]) + make_series_rows(
        "constant", [5] * 60
    )
    expected_faults = set()
    for region in range(3):
        weather_effect = rng.normal(0, 0.02, len(days))
        weather_effect[100 + region] = 0.35
        for member in range(8):
            name = f"{region}/{member}"
            fault_day = 200 + 10 * member + region
            seasonality = 1 + 0.1 * (days % 7 < 5) + 0.2 * np.cos(days / 58 + member)
            values = (
                10**member
                * seasonality
                * (1 + weather_effect + rng.normal(0, 0.01, len(days)))
            )
            values[fault_day] *= (1.35, 0, 10, -1)[member % 4]
            rows += make_series_rows(name, values.tolist())
            expected_faults.add((name, day(fault_day + 1)))
    scores_df = anomalies.anomaly_scores(make_df(spark, "respondent_series", rows))
    assert scores_df.count() == len(rows) - 1
    assert (
        set(rows_of(scores_df.filter("is_fault"), "respondent", "period"))
        == expected_faults
    )


def test_fault_detection_has_high_precision_and_recall_on_held_out_reviews(
    spark, sample
):
    scores_df = analytics.learned_anomaly_scores(spark, sample).filter("held_out")
    labeled_df = scores_df.join(
        read_table(spark, sample, "day_reviews"), ["respondent", "period"]
    )
    counts = Counter(rows_of(labeled_df, "verdict", "is_fault"))
    tp = counts["fault", True]
    fn = counts["fault", False]
    fp = counts["real", True]
    assert tp > 20 and tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9


def test_thresholds_fit_reviews_and_stay_near_defaults_without_reviews(spark):
    examples = [
        (-20, 0, "real"),
        (30, 0, "fault"),
        (1, 2, "real"),
        (None, 3, "fault"),
        (25, 0, "unsure"),
        (1, 0, None),
    ] * 9
    rows = [
        ("A", day(i), *example)
        for i, example in enumerate([*examples, (99, 0, "real")])
    ]
    labeled_df = make_df(
        spark,
        "respondent string, period date, score double, stuck_score double, verdict string",
        rows,
    )
    scores_df = labeled_df.drop("verdict")
    reviews_df = labeled_df.select("respondent", "period", "verdict")
    thresholds = anomalies.fit_thresholds(scores_df, reviews_df)
    assert 20 < thresholds.score <= 30 and 2 < thresholds.stuck_score <= 3
    assert anomalies.fit_thresholds(scores_df, reviews_df.limit(0)) == pytest.approx(
        anomalies.FaultThresholds(), rel=0.1
    )


def test_short_series_is_scored_against_median_unless_median_is_zero(spark):
    rows = make_series_rows("short", [100, 104, 98, 1000, 101]) + make_series_rows(
        "zero", [0, 0, 5]
    )
    scores_df = anomalies.anomaly_scores(make_df(spark, "respondent_series", rows))
    predictions = rows_of(scores_df, "respondent", "period", "is_fault")
    assert [is_fault for *_, is_fault in predictions] == [
        False,
        False,
        False,
        True,
        False,
        None,
        None,
        None,
    ]


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    # Recent weeks have no Sunday values, so the 50% Sunday drop can only be learned from data over a year old.
    values = [14, 14, 14, 14, 14, 14, 7] * 8 + [14, 14, 14, 14, 14, 14, ...] * 60
    forecast_df = forecast.forecast(
        make_df(spark, "respondent_series", make_series_rows("A", values)),
        day(len(values)),
        7,
    )
    assert [
        value for _, value in rows_of(forecast_df, "period", "forecast")
    ] == pytest.approx([14] * 6 + [7])
