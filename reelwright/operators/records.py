"""Operators on semi-structured records, stored as key-value pairs in the map column ``fields``."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from reelwright.functions.cells import FIELDS, CELL_TYPES, cell, cell_type, is_non_null
from reelwright.operators.columns import with_column_no_pushdown
from reelwright.scratch import materialize

RECORD_TYPE = "map<string,variant>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = '{"end of the text to parse":0}'


def parse_json_strictly(
    df: DataFrame, json_col: str, data_type: str, output_col: str
) -> DataFrame:
    """Add ``json_col`` parsed as ``data_type``, or null unless it is exactly one such JSON value."""
    # Spark ignores anything after the first JSON value. Wrapping the text in an array that ends
    # with a sentinel forces it to parse any trailing content too.
    sentinel = f"[{END_MARKER}]" if data_type.startswith("array") else END_MARKER
    wrapped = F.concat(F.lit("["), json_col, F.lit(f",{sentinel}]"))
    values = F.col("_values")
    parsed = df.withColumn(
        "_values", F.from_json(wrapped, f"array<{data_type}>", STRICT_JSON_OPTIONS)
    )
    is_single_value = F.to_json(F.slice(values, 2, 2)) == f"[{sentinel}]"
    return with_column_no_pushdown(
        parsed, output_col, F.when(is_single_value, F.get(values, 0))
    ).drop("_values")


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse a JSON string or variant into ``fields``. Non-objects yield null and so have no keys."""
    if isinstance(df.schema[record_col].dataType, VariantType):
        return with_column_no_pushdown(
            df, FIELDS, F.col(record_col).try_cast(RECORD_TYPE)
        )
    return parse_json_strictly(df, record_col, RECORD_TYPE, FIELDS)


def _filter_fields_by_keys(keys: Sequence[str], include: bool = True) -> Column:
    """Filter ``fields`` to ``keys``, or to all other keys if ``include`` is false."""
    return F.map_filter(FIELDS, lambda key, _: key.isin(*keys) == include)


def update_fields(
    df: DataFrame, updates: Mapping[str, Column], without: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``updates`` into each record. Keys set to SQL null or only in ``without`` are dropped."""
    entries = [part for key, value in updates.items() for part in (F.lit(key), value)]
    non_null_updates = F.map_filter(
        F.create_map(*entries), lambda _, value: value.isNotNull()
    )
    return df.withColumn(
        FIELDS,
        F.map_concat(
            _filter_fields_by_keys([*updates, *without], False), non_null_updates
        ),
    )


def nest_keys_in_map(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Move ``keys`` from each record into the map ``output_col``, which is null if none exist."""
    nested = _filter_fields_by_keys(keys)
    return df.withColumns(
        {
            output_col: F.when(F.size(nested) > 0, nested),
            FIELDS: _filter_fields_by_keys(keys, False),
        }
    )


def merge_key_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename alias keys to their target key.

    ``aliases`` lists each target's aliases in descending priority; the target itself ranks last.
    The first key present is used, even if its value is JSON null. Values are never combined.
    """
    resolved = {
        target: cell(*alias_keys, target) for target, alias_keys in aliases.items()
    }
    return update_fields(
        df, resolved, without=[key for keys in aliases.values() for key in keys]
    )


def rename_keys(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename keys. If a record already has the new key, its existing value is preserved."""
    for old_key, new_key in renames.items():
        df = update_fields(df, {new_key: cell(new_key, old_key)}, without=[old_key])
    return with_column_no_pushdown(df, FIELDS, F.col(FIELDS))


def explain_alias_merges(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], keep_cols: Sequence[str]
) -> DataFrame:
    """Audit :func:`merge_key_aliases`: the source key and overwrite count per record and target."""
    rankings = [
        F.struct(
            F.lit(target).alias("target_key"),
            F.lit([*alias_keys, target]).alias("ranking"),
        )
        for target, alias_keys in aliases.items()
    ]
    candidates = df.select(*keep_cols, FIELDS, F.inline(F.array(*rankings)))
    present_keys = F.filter("ranking", lambda key: F.map_contains_key(FIELDS, key))
    candidates = with_column_no_pushdown(candidates, "present", present_keys).where(
        F.size("present") > 0
    )
    source_key = F.get("present", 0)
    return candidates.select(
        *keep_cols,
        "target_key",
        source_key.alias("source_key"),
        F.try_element_at(FIELDS, source_key).alias("cell"),
        (F.size("present") - 1).alias("overwritten"),
    )


def explode_fields(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each record into one row per key, with columns ``field`` and ``cell``."""
    return df.select(*keep_cols, F.explode(FIELDS).alias("field", "cell"))


def profile_keys(df: DataFrame, position: str) -> DataFrame:
    """Return each key's record count, counts by value type, and first ``position``."""
    cells = explode_fields(df, [position]).withColumn("shape", cell_type(F.col("cell")))
    return cells.groupBy("field").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.col("shape") == type_name).alias(f"{type_name}_cells")
            for type_name in CELL_TYPES
        ),
        F.min(position).alias("first_pos"),
    )


def list_keys_by_frequency(df: DataFrame) -> list[str]:
    """Return all distinct record keys, most frequent first."""
    counts = (
        df.select(F.explode(F.map_keys(FIELDS)).alias("field")).groupBy("field").count()
    )
    return [
        field for _, field in sorted(counts.select(-F.col("count"), "field").collect())
    ]


def build_column_names(
    keys: Sequence[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map each key to a unique, portable column name.

    Column names are case-insensitive in Spark and most databases, so "Release date" and
    "Release Date" become ``release_date`` and ``release_date_2``, in input order.
    """
    column_names, used_names = {}, set(reserved)
    for key in keys:
        base_name = re.sub("[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        column_names[key] = name
    return column_names


def normalize_json_nulls(df: DataFrame) -> DataFrame:
    """Convert JSON null values to SQL null, preserving their keys."""
    normalized = F.transform_values(
        FIELDS, lambda _, value: F.when(is_non_null(value), value)
    )
    return df.withColumn(FIELDS, normalized)


def pivot_records(
    df: DataFrame, column_names: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Pivot records into a wide table with one variant column per key in ``column_names``."""
    fields = F.col(FIELDS)
    columns = [F.try_element_at(fields, F.lit(key)) for key in column_names]
    return df.select(*keep_cols, *columns).toDF(*keep_cols, *column_names.values())


def unpivot_fields(
    df: DataFrame, column_names: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot variant columns into one row per non-null value, as ``field`` and ``cell``."""
    keys = F.lit(list(column_names)).cast("array<string>")
    cells = F.array(*column_names.values()).cast("array<variant>")
    entries = F.arrays_zip(keys.alias("field"), cells.alias("cell"))
    return df.select(
        *keep_cols, F.inline(F.filter(entries, lambda entry: entry["cell"].isNotNull()))
    )


def count_field_shapes(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count values by field and type (``shape``).

    ``first_cells`` sums to the input row count, including rows with no keys.
    """
    cells = df.select(
        *group_cols, F.posexplode_outer(FIELDS).alias("place", "field", "cell")
    )
    counts = cells.groupBy(
        *group_cols, "field", cell_type(F.col("cell")).alias("shape")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("first_cells"),
    )
    return materialize(counts, "shapes")


def detect_schema_drift(
    baseline: DataFrame, observed: DataFrame, batch_col: str, expected_percent: int = 10
) -> DataFrame:
    """Compare two :func:`count_field_shapes` results for new keys, new types and missing keys.

    ``observed`` must be grouped by ``batch_col``. A key is missing if it appears in at least
    ``expected_percent`` of the baseline rows but in no record of the batch.
    """
    by_field = baseline.where(F.col("field").isNotNull()).groupBy("field")
    by_field = by_field.agg(
        F.collect_set("shape").alias("shapes"), F.sum("records").alias("rows")
    )

    drift_type = F.when(F.col("shapes").isNull(), "new_key").when(
        ~F.array_contains("shapes", F.col("shape")), "new_shape"
    )
    additions = observed.join(by_field, "field", "left").select(
        batch_col, drift_type.alias("problem"), "field", "shape", "records"
    )

    # The collect is bounded by 100 / expected_percent times the average number of keys per record.
    baseline_rows = baseline.agg(F.sum("first_cells")).scalar()
    common_fields = by_field.where(
        F.col("rows") * 100 >= baseline_rows * expected_percent
    )
    expected_keys = F.lit(
        [row.field for row in common_fields.select("field").collect()]
    ).cast("array<string>")
    present_keys = F.collect_set(
        F.when(F.array_contains(expected_keys, F.col("field")), F.col("field"))
    )
    missing_by_batch = observed.groupBy(batch_col).agg(
        F.array_except(expected_keys, present_keys).alias("absent")
    )
    missing = missing_by_batch.select(
        batch_col,
        F.lit("missing_key").alias("problem"),
        F.explode("absent").alias("field"),
        F.lit(0).alias("records"),
    )
    return additions.dropna(subset=["problem", "field"]).unionByName(
        missing, allowMissingColumns=True
    )
