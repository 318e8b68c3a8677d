"""Tests that film similarity is exact when users and films are split across many small tasks."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from reelwright.operators import layout
from reelwright.plans.insights import audiences
from tests.odd_rows import make_catalog_row, page
from tests.support import assert_same_rows, write_tables

FILM_IDS = range(1, 61)
TASK_ROWS = 250


@pytest.fixture
def likes(monkeypatch):
    """Return skewed (film, user) pairs: every user likes film 1, and user 0 likes every film."""
    monkeypatch.setattr(layout, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(audiences, "BASKET_FILMS", 7)
    monkeypatch.setattr(audiences, "TILE_BASKETS", 4)
    rng = random.Random(3)
    other_likes = [
        (film, user)
        for user in range(1, 100)
        for film in (1, *rng.choices(FILM_IDS, k=3))
    ]
    return [(film, 0) for film in FILM_IDS] + other_likes


def test_pair_counts_have_bounded_partition_size(spark, likes):
    likes_df = spark.createDataFrame(likes, "kaggle_id bigint, user_id bigint")
    partition_sizes = (
        audiences._count_shared_fans(likes_df, 2)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    counts = [row["count"] for row in partition_sizes]
    assert sum(counts) == len(FILM_IDS) * (len(FILM_IDS) - 1)
    assert max(counts) < 2 * TASK_ROWS


def test_partitioned_similarity_matches_exact_jaccard(spark, tmp_path, likes):
    data_dir = write_tables(
        tmp_path,
        wiki_records=[(i, json.dumps(page(i))) for i in FILM_IDS],
        film_catalog=[
            make_catalog_row(i, id=str(i)) | {"row_pos": i} for i in FILM_IDS
        ],
        film_ratings=[(i, user, film, 4.0, 0) for i, (film, user) in enumerate(likes)],
    )
    fans_by_film = {i: {user for film, user in likes if film == i} for i in FILM_IDS}
    expected = []
    for film, fans in fans_by_film.items():
        overlaps = {i: len(fans & fans_by_film[i]) for i in FILM_IDS if i != film}
        scores = [
            (i, count, count / len(fans | fans_by_film[i]))
            for i, count in overlaps.items()
        ]
        top_scores = sorted(scores, key=lambda score: (-score[2], -score[1], score[0]))[
            :10
        ]
        expected += [(film, rank, *score) for rank, score in enumerate(top_scores, 1)]
    assert_same_rows(audiences.similar_films(spark, data_dir), expected)
