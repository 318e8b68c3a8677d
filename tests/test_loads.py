"""Tests for full loads: output tables, reruns and failure handling."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from reelwright.plans.loads.bulk_ratings import audit_chunks
from reelwright.plans.movies.building import MOVIE_COLUMNS
from reelwright.plans.movies.enriching import movies_with_ratings
from reelwright.plans.wiki.fields import drop_sparse_columns, tabulate_wiki_records
from reelwright.scratch import create_small_dataframe
from reelwright.sources.tables import read_table
from tests.odd_rows import RATINGS, TABLES
from tests.support import assert_same_rows, collect_rows, write_tables


def with_read_failure_at(ratings_df, position: int):
    """Inject a read failure into ratings with ``line_pos`` at or after ``position``."""
    failure_expr = F.when(F.col("line_pos") >= position, F.raise_error("disk lost"))
    return ratings_df.withColumn("rating", failure_expr.otherwise(F.col("rating")))


def test_chunk_audit_detects_missing_duplicate_and_unexpected_rows(spark):
    schema = "line_pos bigint, rating double"
    source_df = create_small_dataframe(
        spark, [(position, 1.0) for position in (10, 20, 30, 40, 50)], schema
    )
    target_positions = (5, 10, 10, 15, 20, 25, 40, 50, 55)
    target_df = create_small_dataframe(
        spark, [(p, None if p == 20 else 1.0) for p in target_positions], schema
    )
    expected = [(0, 10, 20, 2, 4, 3), (1, 30, 40, 2, 1, 1), (2, 50, 50, 1, 1, 1)]
    assert_same_rows(audit_chunks(source_df, target_df, chunk_rows=2), expected)


def test_chunk_audit_matches_range_join_across_many_blocks(spark):
    rng = random.Random(9)
    schema = "line_pos bigint, rating double"
    source_positions = sorted(rng.sample(range(-(10**7), 10**7), 1_000))
    target_positions = rng.choices(source_positions, k=900) + rng.sample(
        range(-(2 * 10**7), 2 * 10**7), 300
    )
    expected = []
    for chunk_id, start in enumerate(range(0, len(source_positions), 150)):
        chunk = source_positions[start : start + 150]
        target_count = sum(
            chunk[0] <= position <= chunk[-1] for position in target_positions
        )
        expected.append(
            (chunk_id, chunk[0], chunk[-1], len(chunk), target_count, target_count)
        )
    dfs = [
        create_small_dataframe(spark, [(p, 1.0) for p in positions], schema)
        for positions in (source_positions, target_positions)
    ]
    assert_same_rows(audit_chunks(*dfs, chunk_rows=150), expected)


def test_enriched_table_has_one_column_per_distinct_rating(spark, odd_dir, warehouse):
    movies_with_ratings(spark, odd_dir, warehouse.folder.path)
    distinct_ratings = sorted(
        {rating for _, movie_id, rating, _ in RATINGS if movie_id and rating}
    )
    count_columns = [f"rating_{rating}" for rating in distinct_ratings]
    assert "rating_3.25" in count_columns and "rating_1.0" not in count_columns
    assert (
        warehouse.read("movies_with_ratings").columns == MOVIE_COLUMNS + count_columns
    )


def test_rating_columns_are_not_limited_by_pivot_max_values(
    spark, tmp_path, warehouse, settings
):
    settings({"spark.sql.pivotMaxValues": 10})
    ratings = [(i, 1, 101, (i - 7) * 1e-5, 0) for i in range(300)]
    data_dir = write_tables(tmp_path / "in", **TABLES | {"film_ratings": ratings})
    movies_with_ratings(spark, data_dir, warehouse.folder.path)
    movie_df = warehouse.read("movies_with_ratings").where("imdb_id = 'tt0000001'")
    assert collect_rows(movie_df.drop(*MOVIE_COLUMNS)) == [(1,) * 300]


def test_wide_table_has_one_column_per_key_and_preserves_cell_types(
    spark, tmp_path, warehouse
):
    records = [json.dumps({f"key {i}": "x" for i in range(1_100)}), '{"key 0": 1e999}']
    data_dir = write_tables(tmp_path / "in", wiki_records=list(enumerate(records)))
    expected = [(0, f"key {i}", "string", "x") for i in range(1_100)]
    cells_df = tabulate_wiki_records(spark, data_dir, warehouse.folder.path)
    assert_same_rows(cells_df, [*expected, (1, "key 0", "other", None)])
    assert len(warehouse.read("wiki_wide").columns) == 1 + 1_100


def test_drop_sparse_columns_writes_only_retained_fields(spark, odd_dir, warehouse):
    report_df = drop_sparse_columns(spark, odd_dir, warehouse.folder.path)
    dense_df = warehouse.read("wiki_dense")
    column_mapping = dict(collect_rows(warehouse.read("wiki_dense_columns")))
    assert set(dense_df.columns) == {"record_pos", *column_mapping.values()}
    null_counts = [
        (field, dense_df.where(F.isnull(name)).count())
        for field, name in column_mapping.items()
    ]
    assert_same_rows(report_df.where("kept").select("field", "null_rows"), null_counts)
