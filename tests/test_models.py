"""Model tests covering exact reference solutions, holdout accuracy and target leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelwright.models.popularity import predict_popular_low_budget, score_popularity
from reelwright.models.ratings import predict_feed_ratings, rater_adjusted_scores
from reelwright.models.revenue import predict_revenue
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.sources.tables import read_table
from tests.odd_rows import RATING_FEED, TABLES, make_catalog_row
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
    write_tables,
)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_adjusted_scores_match_dense_ridge_solution(spark, tmp_path):
    rng = random.Random(7)
    num_users = 30
    num_films = 12
    # Two weakly connected clusters of high-volume raters, which makes convergence slow.
    ratings = [
        (rng.randrange(15), rng.randrange(6), rng.uniform(3, 5)) for _ in range(3_000)
    ]
    ratings += [
        (rng.randrange(15, 30), rng.randrange(6, 11), rng.uniform(0, 3))
        for _ in range(900)
    ]
    ratings += [(0, 7, 5.0), (29, 11, 0.5)]
    rows = [*ratings, (None, 1, 1.0), (1, None, 1.0), (1, 77, None)]
    data_dir = write_tables(
        tmp_path, film_ratings=[(i, *row, 0) for i, row in enumerate(rows)]
    )

    design_matrix = np.zeros((len(ratings), num_users + num_films))
    labels = np.array([row[2] for row in ratings])
    for i, (user, film, _) in enumerate(ratings):
        design_matrix[i, [user, num_users + film]] = 1
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(num_users + num_films)
    film_biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (labels - labels.mean())
    )[num_users:]
    counts = design_matrix[:, num_users:].sum(axis=0)
    totals = labels @ design_matrix[:, num_users:]
    expected = np.column_stack(
        [range(num_films), counts, totals / counts, labels.mean() + film_biases]
    )
    result = sorted(collect_rows(rater_adjusted_scores(spark, data_dir)))
    np.testing.assert_allclose(result, expected, rtol=0, atol=1e-9)


def test_rating_predictions_outperform_mean_baseline(spark, sample_dir, warehouse):
    scored_pdf = predict_feed_ratings(
        spark, sample_dir, warehouse.folder.path
    ).toPandas()
    has_ids = "user_id IS NOT NULL AND movie_id IS NOT NULL"
    ((mean,),) = query_duckdb(
        sample_dir, f"SELECT avg(rating) FROM film_ratings WHERE {has_ids}"
    )
    in_range = "rating BETWEEN 0.5 AND 5"
    events_sql = (
        f"SELECT DISTINCT event_no FROM rating_feed WHERE {has_ids} AND {in_range}"
    )
    assert_same_rows(
        zip(scored_pdf.event_no.tolist(), strict=True),
        query_duckdb(sample_dir, events_sql),
    )
    model_rmse = rmse(scored_pdf.predicted_rating - scored_pdf.rating)
    baseline_rmse = rmse(mean - scored_pdf.rating)
    assert (
        scored_pdf.predicted_rating.between(0.5, 5).all()
        and model_rmse < 0.9 * baseline_rmse
    )
    metrics_df = warehouse.read("model_quality").select(
        "test_rows", "value", "baseline"
    )
    assert_same_rows(metrics_df, [(len(scored_pdf), model_rmse, baseline_rmse)])


def test_feed_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    in_range_rows = [row for row in RATING_FEED if row[4] and 0.5 <= row[4] <= 5]
    modified_rows = [(*row[:4], 0.5, row[5]) for row in in_range_rows]
    modified_dir = write_tables(tmp_path, **TABLES | {"rating_feed": modified_rows})
    original_df, modified_df = (
        predict_feed_ratings(spark, d).drop("rating") for d in (odd_dir, modified_dir)
    )
    assert original_df.where("predicted_rating IS NULL").isEmpty()
    assert_same_rows(original_df, modified_df)


def test_popularity_meets_auc_threshold_and_saved_model_matches(
    spark, large_sample_dir, warehouse
):
    scored_df = predict_popular_low_budget(
        spark, large_sample_dir, warehouse.folder.path
    )
    scored_pdf = scored_df.toPandas()
    positive_scores, negative_scores = (
        scored_pdf.score[scored_pdf.popular == label].to_numpy()
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5
    assert scored_pdf.score.between(0, 1).all() and auc > 0.85
    assert warehouse.read("model_quality").first().value == pytest.approx(auc, abs=1e-3)

    catalog_df = typed_catalog(read_table(spark, large_sample_dir, "film_catalog"))
    rescored_df = score_popularity(
        warehouse, catalog_df.join(scored_df, "row_pos", "left_semi")
    )
    assert_same_rows(
        rescored_df.select("row_pos", "score"), scored_df.select("row_pos", "score")
    )


def test_rare_category_in_high_cardinality_feature_affects_prediction(spark, tmp_path):
    common_genres = "[" + ", ".join(f"{{'name': 'G{i}'}}" for i in range(1_200)) + "]"
    rare_genre = "[{'name': 'Rare'}]"
    holdout_date = "2020-01-01"
    rows = [make_catalog_row(i, genres=common_genres) for i in range(3)] + [
        make_catalog_row(3, genres=None)
    ]
    rows += [make_catalog_row(4, genres=rare_genre, revenue="90000000")]
    rows += [
        make_catalog_row(i, genres=genres, release_date=holdout_date)
        for i, genres in [(5, None), (6, rare_genre)]
    ]
    catalog = [row | {"row_pos": i} for i, row in enumerate(rows)]
    scored_df = predict_revenue(spark, write_tables(tmp_path, film_catalog=catalog))
    predictions = dict(collect_rows(scored_df.select("row_pos", "predicted_revenue")))
    assert predictions[6] > 1.2 * predictions[5]


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_revenue_predictions_outperform_budget_multiple_baseline(
    spark, request, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    scored_pdf = predict_revenue(spark, data_dir, warehouse.folder.path).toPandas()
    assert (scored_pdf.predicted_revenue > 0).all() and np.isfinite(
        scored_pdf.predicted_revenue
    ).all()

    train_set = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    train_set = train_set.where(
        "budget > 0 AND revenue > 0 AND release_date < '2015-01-01'"
    ).toPandas()
    test_set = scored_pdf.dropna(subset="revenue")
    mean_log_ratio = np.log(train_set.revenue / train_set.budget).mean()
    model_rmse = rmse(np.log(test_set.predicted_revenue / test_set.revenue))
    baseline_rmse = rmse(np.log(test_set.budget / test_set.revenue) + mean_log_ratio)
    assert model_rmse < 0.85 * baseline_rmse
    metrics_df = warehouse.read("model_quality").select(
        "test_rows", "value", "baseline"
    )
    assert_same_rows(metrics_df, [(len(test_set), model_rmse, baseline_rmse)])


@pytest.mark.parametrize("job", [predict_popular_low_budget, predict_revenue])
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job
):
    original_df = job(spark, sample_dir)
    holdout_positions = {
        position for (position,) in collect_rows(original_df.select("row_pos"))
    }
    outcomes = {
        "popularity": "99",
        "revenue": "1",
        "vote_average": "1",
        "vote_count": "1",
    }
    rows = read_table_rows(sample_dir, "film_catalog")
    modified_rows = [
        row | outcomes if row["row_pos"] in holdout_positions else row for row in rows
    ]
    modified_df = job(spark, write_tables(tmp_path, film_catalog=modified_rows))
    columns = ["row_pos", original_df.columns[-1]]
    assert_same_rows(modified_df.select(columns), original_df.select(columns))


@pytest.mark.parametrize("job", [predict_popular_low_budget, predict_revenue])
@pytest.mark.parametrize("earlier_films", [0, 1, 2])
def test_films_are_scored_with_little_or_no_training_data(
    spark, tmp_path, job, earlier_films
):
    null_features = {"genres": None, "original_language": None, "runtime": None}
    rows = [
        make_catalog_row(
            0, release_date="2020-01-01", budget="1", id=None, **null_features
        )
    ]
    rows += [
        make_catalog_row(
            n, popularity=str(9 * n), revenue=f"{n + 1}e6", **null_features
        )
        for n in range(2)
    ]
    catalog = [row | {"row_pos": i} for i, row in enumerate(rows[: earlier_films + 1])]
    ((*_, score),) = collect_rows(
        job(spark, write_tables(tmp_path, film_catalog=catalog))
    )
    assert 0 < score < np.inf
