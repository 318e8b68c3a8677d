"""Cast the raw catalog to typed rows. Invalid rows are quarantined and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.functions.scalars import (
    FLAGS,
    to_flag,
    to_integer,
    to_iso_date,
    to_number,
)
from reelwright.jobs import entry_point
from reelwright.operators.columns import compact_partitions
from reelwright.operators.validation import (
    ColumnType,
    TextSchema,
    find_cast_failures,
    cast_strict,
    find_domain_violations,
)
from reelwright.sources.tables import CATALOG_COLUMNS, read_table
from reelwright.sources.warehouse import Warehouse

CATALOG = "catalog"
CATALOG_QUARANTINE = "catalog_quarantine"

CATALOG_TYPES = TextSchema(
    {
        "budget": ColumnType(to_integer, strict=True, required=True),
        "id": ColumnType(to_integer, strict=True),
        "popularity": ColumnType(to_number, strict=True),
        "release_date": ColumnType(to_iso_date, strict=True),
        "revenue": ColumnType(to_number),
        "runtime": ColumnType(to_number),
        "vote_average": ColumnType(to_number),
        "vote_count": ColumnType(to_integer),
        "video": ColumnType(to_flag),
    }
)
_STRICT_FLAG_TYPE = ColumnType(
    lambda text: F.when(text.isin(*FLAGS), text), strict=True, required=True
)
_CATALOG_TYPES_WITH_ADULT = TextSchema(
    {"adult": _STRICT_FLAG_TYPE, **CATALOG_TYPES.types}
)
TYPED_COLUMNS = (
    "id imdb_id title original_title tagline overview original_language belongs_to_collection "
    "genres spoken_languages production_companies production_countries homepage poster_path "
    "status video budget revenue runtime popularity vote_average vote_count release_date"
).split()


def is_not_adult() -> Column:
    """Match rows where ``adult`` is exactly ``False``, which also excludes column-shifted rows."""
    return F.col("adult") == "False"


def _get_provenance_columns(raw_df: DataFrame) -> list[str]:
    """Return the provenance columns, such as row position, source file or delivery."""
    return [name for name in raw_df.columns if name not in CATALOG_COLUMNS]


def typed_catalog(raw_df: DataFrame) -> DataFrame:
    """Return valid non-adult rows with typed columns. Duplicate rows and ids are preserved."""
    typed_df = cast_strict(raw_df.where(is_not_adult()), CATALOG_TYPES)
    return typed_df.select(*_get_provenance_columns(raw_df), *TYPED_COLUMNS)


def find_invalid_values(raw_df: DataFrame) -> DataFrame:
    """Return each value that causes :func:`typed_catalog` to reject a non-adult row."""
    return find_cast_failures(
        raw_df.where(is_not_adult()), CATALOG_TYPES, _get_provenance_columns(raw_df)
    )


def build_quarantine_rows(raw_df: DataFrame) -> DataFrame:
    """Return each invalid or corrupt row once per failing column, with all raw columns for repair."""
    not_flagged_adult = raw_df.where(~to_flag(F.col("adult")))
    return compact_partitions(
        find_cast_failures(not_flagged_adult, _CATALOG_TYPES_WITH_ADULT, raw_df.columns)
    )


@entry_point
def clean_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the typed catalog without adult or corrupt rows, and quarantine invalid rows."""
    raw_df = read_table(spark, data_dir, "film_catalog")
    warehouse = Warehouse(spark, target)
    with warehouse.change() as transaction:
        together(
            spark,
            lambda: transaction.replace(
                CATALOG_QUARANTINE, build_quarantine_rows(raw_df)
            ),
            lambda: transaction.replace(CATALOG, typed_catalog(raw_df)),
        )
    return warehouse.read(CATALOG)


@entry_point
def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalog value that fails a strict type check."""
    return find_invalid_values(read_table(spark, data_dir, "film_catalog"))


@entry_point
def adult_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt catalog rows, such as those with shifted fields, by their invalid adult flag."""
    corrupt_df = find_domain_violations(
        read_table(spark, data_dir, "film_catalog"), "adult", FLAGS
    )
    return corrupt_df.select("row_pos", "adult", "id", "imdb_id", "budget", "title")
