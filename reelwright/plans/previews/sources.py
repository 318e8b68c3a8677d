"""Row previews and summary statistics for checking that all three sources arrived complete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions.cells import cell, cell_string
from reelwright.jobs import entry_point
from reelwright.operators.columns import stack_cases, union_all
from reelwright.operators.ordering import first_rows, last_rows, slice_rows
from reelwright.operators.records import parse_records
from reelwright.operators.statistics import estimate_quartiles
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.sources.tables import read_table

# Source name -> (table, position column, column that identifies the film).
SOURCES = {
    "wiki": ("wiki_records", "record_pos", "record"),
    "catalog": ("film_catalog", "row_pos", "id"),
    "ratings": ("film_ratings", "line_pos", "movie_id"),
}
CATALOG_MEASURES = ("budget", "revenue", "runtime", "popularity")


def _select_from_sources(
    spark: SparkSession, data_dir: str, selector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``selector`` to each source's ``file_pos`` and ``film``, and union the results."""
    return union_all(
        selector(
            read_table(spark, data_dir, table)
            .select(pos_col, film_col)
            .toDF("file_pos", "film")
        ).withColumns(
            {"film": F.col("film").cast("string"), "source_name": F.lit(name)}
        )
        for name, (table, pos_col, film_col) in SOURCES.items()
    )


def _with_film_ref(df: DataFrame) -> DataFrame:
    """Add a ``film_ref`` identifier. Pages are parsed after row selection, when few remain."""
    is_wiki = F.col("source_name") == "wiki"
    film_ref = F.when(is_wiki, cell_string(cell("url"))).otherwise(F.col("film"))
    return parse_records(df, "film").withColumn("film_ref", film_ref)


@entry_point
def source_heads_and_tails(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the first and last rows of each source."""

    def select_head_and_tail(df: DataFrame) -> DataFrame:
        return union_all(
            selector(df, "file_pos", rows).withColumn("file_end", F.lit(label))
            for label, selector in (("head", first_rows), ("tail", last_rows))
        )

    window = Window.partitionBy("source_name", "file_end").orderBy("file_pos")
    preview = _select_from_sources(spark, data_dir, select_head_and_tail)
    preview = _with_film_ref(preview.withColumn("row_no", F.row_number().over(window)))
    return preview.select("source_name", "file_end", "row_no", "file_pos", "film_ref")


@entry_point
def slice_sources(
    spark: SparkSession, data_dir: str, start: int = 3595, stop: int = 3600
) -> DataFrame:
    """Return each source's rows from zero-based index ``start`` up to ``stop``."""
    rows = _select_from_sources(
        spark, data_dir, lambda df: slice_rows(df, "file_pos", start, stop)
    )
    return _with_film_ref(rows).select(
        "source_name", "row_index", "file_pos", "film_ref"
    )


@entry_point
def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of high-cardinality numeric columns, excluding zeros (unknown values)."""
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    ratings = read_table(spark, data_dir, "film_ratings")
    values = union_all(
        stack_cases(
            df,
            "measure",
            {name: {"value": F.col(name).cast("double")} for name in names},
        )
        for df, names in ((catalog, CATALOG_MEASURES), (ratings, ["epoch_seconds"]))
    )
    return estimate_quartiles(values.where("value != 0"), "value", ["measure"])
