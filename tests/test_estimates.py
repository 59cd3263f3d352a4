"""Check that sketches stay within their error bounds and models beat naive baselines on held-out data."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tailback.operators.sketches import find_heavy_hitters
from tailback.plans import learning, traffic
from tailback.plans.incidents import approx_clearance_percentiles
from tailback.plans.incidents_sql import INCIDENT_EPISODES
from tailback.plans.inputs_sql import ARCHIVE
from tests.catalogue import JOBS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    ping,
    collect_row_counts,
    run_sql,
    write_tables,
)

APPROXIMATE_JOBS = [
    name
    for name, job in JOBS.items()
    if name.startswith("approx_") or job.__module__ == learning.__name__
]


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large", "rough"])
def source(request):
    return request.getfixturevalue(request.param)


def read_parquet_rows(source_dir, table_name):
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def test_approx_distinct_commuters_is_within_tolerance_at_every_cube_level(
    spark, source
):
    sql = f"WITH {ARCHIVE} SELECT route, ts::DATE, count(*), count(DISTINCT user_id) FROM p GROUP BY CUBE (1, 2)"
    exact_counts = {row[:3]: row[3] for row in collect_row_counts(run_sql(sql, source))}
    estimates = traffic.approx_distinct_commuters(spark, source).collect()
    assert len(estimates) == len(exact_counts)
    for scope, route, day, pings, commuters in estimates:
        assert (route is not None, day is not None) == (
            "route" in scope,
            "day" in scope,
        )
        assert abs(commuters - exact_counts[route, day, pings]) <= max(
            2, 0.05 * exact_counts[route, day, pings]
        )


def test_approx_heavy_senders_includes_all_heavy_hitters_and_excludes_infrequent_users(
    spark, source
):
    counts = run_sql(
        "SELECT user_id, count(*) FROM pings WHERE user_id IS NOT NULL GROUP BY 1",
        source,
    )
    exact_counts = dict(collect_row_counts(counts).elements())
    total = sum(exact_counts.values())
    heavy_hitters = traffic.approx_heavy_senders(spark, source).collect()
    assert {user for user, pings in exact_counts.items() if pings >= total / 1000} <= {
        row.user_id for row in heavy_hitters
    }
    for user, estimate, total_pings in heavy_hitters:
        assert exact_counts[user] >= total / 2000
        assert abs(estimate - exact_counts[user]) <= total / 2000
        assert total_pings == total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = """
        CASE WHEN id % 1000 = 1 THEN '' WHEN id % 2001 = 2 THEN 'light' WHEN id % 3 = 0 THEN 'busy'
        ELSE string(id) END"""
    heavy_hitters_df = find_heavy_hitters(
        spark.range(600_000, numPartitions=6).selectExpr(f"{user_id_expr} AS user_id")
    )
    assert_rows_equal(heavy_hitters_df.select("user_id"), [("",), ("busy",)])


def test_clearance_percentiles_are_within_one_percent_rank_error(spark, source):
    episodes = run_sql(INCIDENT_EPISODES, source).to_pandas().dropna()
    episodes_by_route = {None: episodes, **dict(list(episodes.groupby("route")))}
    percentile_rows = approx_clearance_percentiles(spark, source).collect()
    assert len(percentile_rows) == len(episodes_by_route)
    for scope, route, cleared_count, *estimates in percentile_rows:
        clearance_times = episodes_by_route[route].elapsed_seconds
        assert (scope, cleared_count) == (
            "all" if route is None else "route",
            len(clearance_times),
        )
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            assert estimate in clearance_times.values
            assert 100 * (clearance_times <= estimate).mean() >= percentile - 1
            assert 100 * (clearance_times < estimate).mean() <= percentile + 1


def test_duration_model_beats_mean_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    history = read_parquet_rows(sample, "hist_traffic")
    split = datetime(2025, 2, 1)
    train_rows = [row for row in history if row["tod"] and row["tod"] < split]
    mean = np.mean(
        [row["duration"] for row in train_rows if row["duration"] is not None]
    )
    predictions_df = learning.incident_duration_model(spark, sample)
    predictions_pdf = predictions_df.toPandas()
    assert (
        predictions_pdf.duration - predictions_pdf.predicted
    ).abs().mean() <= 0.85 * (predictions_pdf.duration - mean).abs().mean()

    altered_test_rows = [
        {**row, "duration": row["duration"] and 99}
        for row in history
        if row["tod"] and row["tod"] >= split
    ]
    altered_df = learning.incident_duration_model(
        spark, write_tables(tmp_path, hist_traffic=train_rows + altered_test_rows)
    )
    assert collect_row_counts(altered_df.drop("duration")) == collect_row_counts(
        predictions_df.drop("duration")
    )


def test_duration_predictions_are_null_only_without_training_data(spark, rough):
    trained_df = learning.incident_duration_model(spark, rough)
    assert trained_df.selectExpr("every(coalesce(predicted >= 0, false))").first()[0]
    untrained_df = learning.incident_duration_model(
        spark, rough, split=date(2020, 1, 1)
    )
    assert untrained_df.selectExpr("every(predicted IS NULL)").first()[0]


def test_detection_model_meets_auc_threshold(spark, large):
    scored_df = learning.incident_detection_model(spark, large)
    labels_sql = f"""
        WITH {ARCHIVE},
        cells AS (SELECT DISTINCT route, loc, date_trunc('minute', ts) AS minute_start FROM p WHERE ts >= '2025-03-24')
        SELECT *, EXISTS (FROM r WHERE kind = 'incident' AND r.route = cells.route AND r.loc - cells.loc BETWEEN 0 AND 2
                          AND date_diff('minute', r.ts, minute_start) IN (0, 1))::INTEGER AS label
        FROM cells"""
    assert_matches_sql(scored_df.drop("score"), labels_sql, large)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    is_positive = scored_pdf.label == 1
    roc_auc = (
        scored_pdf.score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert roc_auc >= 0.7


def test_detection_model_has_no_label_leakage(spark, rough, tmp_path):
    split = datetime(2025, 3, 17)
    train_reports = [
        row
        for row in read_parquet_rows(rough, "incident_reports")
        if row["ts"] and row["ts"] < split
    ]
    truncated_source = write_tables(
        tmp_path,
        pings=read_parquet_rows(rough, "pings"),
        incident_reports=train_reports,
    )
    scores = [
        collect_row_counts(
            learning.incident_detection_model(
                spark, source_dir, split=split.date(), distance=0
            ).drop("label")
        )
        for source_dir in (rough, truncated_source)
    ]
    assert scores[0] == scores[1]
    assert len({score for *_, score in scores[0]}) > 1


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    hourly_load_sql = f"""
        WITH {ARCHIVE},
        loads AS (SELECT route, date_trunc('hour', ts) AS hour_start, count(*) AS pings FROM p GROUP BY ALL),
        trained AS (
            SELECT route, sum(pings) / 3 / 168 AS average FROM loads
            WHERE hour_start >= '2025-03-03' AND hour_start < '2025-03-24' GROUP BY ALL)
        SELECT route, hour_start, coalesce(pings, 0) AS actual, coalesce(last_week, 0) AS last_week, average
        FROM (SELECT *, TIMESTAMP '2025-03-24' + to_hours(unnest(range(168))) AS hour_start FROM trained)
        LEFT JOIN loads USING (route, hour_start)
        LEFT JOIN (SELECT route, hour_start + INTERVAL 7 DAY AS hour_start, pings AS last_week FROM loads)
        USING (route, hour_start)"""
    forecast_df = learning.route_load_forecast(spark, large)
    assert_matches_sql(
        forecast_df.drop("forecast"),
        f"SELECT route, hour_start, actual FROM ({hourly_load_sql})",
        large,
    )
    forecast_pdf = forecast_df.toPandas()
    baseline_pdf = run_sql(hourly_load_sql, large).to_pandas()
    assert (forecast_pdf.forecast >= 0).all()
    assert ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).sum() < (
        (baseline_pdf.last_week - baseline_pdf.actual) ** 2
    ).sum()
    assert forecast_pdf.forecast.sum() == pytest.approx(baseline_pdf.average.sum())


def test_forecast_ignores_pings_outside_training_window(spark, tmp_path):
    days = ["2025-03-02"] * 9 + ["2025-03-03"] * 15 + ["2025-03-24"] * 7
    pings = [ping(seq, 7, 1, "u", at("08:30", day)) for seq, day in enumerate(days)]
    forecast_df = learning.route_load_forecast(
        spark, write_tables(tmp_path, pings=pings)
    ).where("forecast > 0")
    assert_rows_equal(
        forecast_df,
        [
            (7, at("08:00", f"2025-03-{day}"), 7 * (day == 24), 1.0)
            for day in range(24, 29)
        ],
    )


def test_each_route_is_assigned_to_nearest_centroid(spark, source):
    counts = run_sql(
        f"WITH {ARCHIVE} SELECT route, hour(ts) AS hour, count(*) AS pings FROM p GROUP BY ALL",
        source,
    )
    counts = (
        counts.to_pandas()
        .pivot(index="route", columns="hour", values="pings")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 24]
    clusters_pdf = (
        learning.route_profile_clusters(spark, source)
        .toPandas()
        .set_index("route")
        .sort_index()
    )
    assert list(clusters_pdf.ping_count.items()) == list(counts.sum(axis=1).items())
    assert list(clusters_pdf.peak_hour) == list(counts.idxmax(axis=1))
    assert set(clusters_pdf.cluster_num) == {0, 1, 2, 3}

    profiles = counts.div(clusters_pdf.ping_count, axis=0)
    centroids = profiles.groupby(clusters_pdf.cluster_num).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert clusters_pdf.distance.values == pytest.approx(
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_num]
    )
    assert clusters_pdf.distance.values == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("kinds", [1, 4])
def test_one_cluster_per_profile_when_distinct_profiles_do_not_exceed_k(
    spark, tmp_path, kinds
):
    hours = [0] * 40 + list(range(kinds))
    pings = [
        ping(route, route, 1, "u", at(f"0{hour}:00"))
        for route, hour in enumerate(hours)
    ] * 24
    clusters_df = learning.route_profile_clusters(
        spark, write_tables(tmp_path, pings=pings)
    )
    assert_rows_equal(
        clusters_df.selectExpr("count(DISTINCT cluster_num)", "max(distance)"),
        [(kinds, 0.0)],
    )


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
