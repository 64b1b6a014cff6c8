"""Verify that the models outperform their baselines on held-out data."""

import numpy as np
import pytest

from canvass.jobs import learning
from tests.compare import SQL_STATEMENTS, bag, run_sql
from tests.made_up import november_ts, read_rows, write_tables

READINGS_SQL = """
    SELECT DISTINCT ON (precinct, ts) * FROM vote_feed
    WHERE precinct IS NOT NULL AND ts IS NOT NULL
      AND totalvotes IS NOT NULL AND amber IS NOT NULL AND cobalt IS NOT NULL
    ORDER BY totalvotes DESC, amber DESC, cobalt DESC
"""
OUTCOMES_SQL = f"""
    SELECT precinct, max_by(totalvotes, ts) FILTER (ts < '2020-11-05') AS early_total,
        max_by(totalvotes, ts) AS final_total, max_by(amber > cobalt, ts) AS amber_won
    FROM ({READINGS_SQL}) GROUP BY precinct HAVING early_total > 0 AND max(ts) > '2020-11-05'
"""
CURVES_SQL = f"""
    WITH closes AS (
        SELECT precinct, date, max_by(totalvotes, ts) AS final_total,
            coalesce(max_by(totalvotes, ts) FILTER (ts::DATE <= date), 0) AS total
        FROM ({READINGS_SQL}), range(DATE '2020-11-03', DATE '2020-11-12', INTERVAL 1 DAY) days(date)
        GROUP BY ALL HAVING final_total > 0
    )
    SELECT precinct, final_total,
        list(least(1, greatest(0, total / final_total)) ORDER BY date) AS curve
    FROM closes GROUP BY ALL
"""


def make_reading(precinct, day_time, total, amber, cobalt):
    counts = {"totalvotes": total, "amber": amber, "cobalt": cobalt}
    return {
        "precinct": precinct,
        "locality": "North",
        "ts": november_ts(day_time),
        **counts,
    }


def test_winner_probabilities_outperform_base_rate(spark, sample, tmp_path):
    pdf = learning.predict_final_winner(spark, sample, str(tmp_path)).toPandas()
    labels = pdf.amber_won.astype(float)
    brier_score = ((pdf.p_amber - labels) ** 2).mean()
    baseline = labels.var(ddof=0)
    assert len(pdf) >= 300 and brier_score <= 0.35 * baseline
    report = spark.read.parquet(f"{tmp_path}/error").first()
    assert (report.held_out_error, report.baseline_error) == pytest.approx(
        (brier_score, baseline)
    )


def test_turnout_forecasts_outperform_early_total_baseline(spark, sample, tmp_path):
    pdf = learning.forecast_final_turnout(spark, sample, str(tmp_path)).toPandas()
    mae = (pdf.predicted_total - pdf.final_total).abs().mean()
    baseline = (pdf.early_total - pdf.final_total).abs().mean()
    assert len(pdf) >= 300 and mae <= 0.7 * baseline
    report = spark.read.parquet(f"{tmp_path}/error").first()
    assert (report.held_out_error, report.baseline_error) == pytest.approx(
        (mae, baseline)
    )


FORECAST_CASES = [
    (learning.predict_final_winner, "p_amber", 1),
    (learning.forecast_final_turnout, "predicted_total", 2**40),
]


@pytest.mark.parametrize(("job", "estimate", "highest"), FORECAST_CASES)
def test_forecasts_cover_eligible_precincts(spark, awkward, job, estimate, highest):
    result_df = job(spark, awkward)
    observed_df = result_df.drop(estimate)
    assert bag(observed_df) == bag(run_sql(OUTCOMES_SQL, awkward), observed_df.columns)
    assert result_df.toPandas()[estimate].between(0, highest).all()


@pytest.mark.parametrize(
    ("job", "estimate"), [forecast[:2] for forecast in FORECAST_CASES]
)
def test_forecast_has_no_target_leakage(spark, sample, tmp_path, job, estimate):
    before = job(spark, sample).orderBy("precinct").first()
    new_outcome = make_reading(
        before.precinct, "20 00:00", 9000, *sorted([0, 9000], reverse=not before[1])
    )
    modified_dir = write_tables(
        tmp_path, vote_feed=[*read_rows(sample, "vote_feed"), new_outcome]
    )
    after = job(spark, modified_dir).orderBy("precinct").first()
    assert after[:-1] != before[:-1]
    assert after[estimate] == pytest.approx(before[estimate], rel=1e-6)


@pytest.mark.parametrize("precincts", [1, 2, 6])
def test_models_handle_small_samples_of_identical_precincts(spark, tmp_path, precincts):
    feed_rows = [
        make_reading(f"Alder {i}", day_time, total, 0, total)
        for i in range(precincts)
        for day_time, total in (("04 10:00", 10), ("06 10:00", 20))
    ]
    input_dir = write_tables(tmp_path, vote_feed=feed_rows)
    for job, column, max_value in [
        *FORECAST_CASES,
        (learning.cluster_counting_curves, "distance", 0),
    ]:
        assert (
            job(spark, input_dir).toPandas()[column].between(0, max_value).sum()
            == precincts
        )


@pytest.mark.parametrize("endings", [2, 3, 4])
def test_models_handle_identical_early_counts_with_few_outcomes(
    spark, tmp_path, endings
):
    feed_rows = []
    for i in range(24):
        late_votes = 10 * (i % endings)
        feed_rows.append(make_reading(f"Alder {i}", "04 10:00", 10, 4, 6))
        feed_rows.append(
            make_reading(f"Alder {i}", "06 10:00", 10 + late_votes, 4 + late_votes, 6)
        )
    input_dir = write_tables(tmp_path, vote_feed=feed_rows)
    for job, column, max_value in FORECAST_CASES:
        assert (
            job(spark, input_dir).toPandas()[column].between(0, max_value).sum() == 24
        )
    clusters_pdf = learning.cluster_counting_curves(spark, input_dir).toPandas()
    assert (
        clusters_pdf.cluster_no.nunique() == endings
        and clusters_pdf.distance.max() < 1e-9
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_are_compact_and_ordered_by_counting_speed(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    result_pdf = learning.cluster_counting_curves(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    pdf = result_pdf.merge(
        run_sql(CURVES_SQL, input_dir).to_pandas(), "outer", ["precinct", "final_total"]
    )
    assert len(pdf) == len(result_pdf)

    curves = np.stack(pdf.curve)
    labels = pdf.cluster_no.to_numpy()
    centroids = np.stack([curves[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(curves[:, None] - centroids, axis=2)
    assert pdf.distance.to_numpy() == pytest.approx(distances[range(len(pdf)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (pdf.distance**2).sum() <= 0.5 * ((curves - curves.mean(axis=0)) ** 2).sum()
    assert (np.diff(centroids.sum(axis=1)) < 0).all()

    clusters_pdf = (
        spark.read.parquet(f"{tmp_path}/clusters").orderBy("cluster_no").toPandas()
    )
    assert np.stack(clusters_pdf.mean_curve) == pytest.approx(centroids)
    assert list(clusters_pdf.precincts) == list(np.bincount(labels))


def test_injected_anomalous_batches_rank_first(spark, tmp_path):
    rng = np.random.default_rng(5)
    anomalies = {(7, 3): (4000, 4000), (8, 4): (0, 130), (9, 5): (60, -60)}
    feed_rows = []
    for i in range(40):
        amber = cobalt = 0
        for hour in range(10):
            batch_size = int(rng.integers(60, 140))
            amber_gain = int(rng.binomial(batch_size, 0.5))
            gains = anomalies.get((i, hour), (amber_gain, batch_size - amber_gain))
            amber = amber + gains[0]
            cobalt = cobalt + gains[1]
            feed_rows.append(
                make_reading(f"P{i}", f"06 0{hour}:00", amber + cobalt, amber, cobalt)
            )
    scored_df = learning.score_suspicious_batches(
        spark, write_tables(tmp_path, vote_feed=feed_rows)
    )
    top = {
        (row.precinct, row.main_signal)
        for row in scored_df.where("ranking <= 3").collect()
    }
    assert top == {("P7", "size"), ("P8", "split"), ("P9", "split")}
    assert scored_df.where("score > 4").count() == 3


def test_every_batch_gets_a_finite_score(spark, awkward):
    scored_df = learning.score_suspicious_batches(spark, awkward)
    keys = ["precinct", "ts", "total_gain"]
    assert bag(scored_df, keys) == bag(
        run_sql(SQL_STATEMENTS["precinct_increments"], awkward), keys
    )
    assert np.isfinite(scored_df.select("score").toPandas().score).all()
