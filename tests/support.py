"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def write_tables(folder: Path, files: int = 1, **tables: list) -> str:
    """Write all source tables as Parquet from tuples or dicts; omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(","))
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
            for row in tables.get(name, [])
        ]
        table_dir = folder / f"{name}.parquet"
        rows_per_file = math.ceil(len(rows) / files)
        table_dir.mkdir(parents=True)
        for i in range(files):
            part = pa.Table.from_pylist(
                rows[i * rows_per_file : (i + 1) * rows_per_file], schema
            )
            pq.write_table(part, table_dir / f"part-{i}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class PlanLog:
    """Reads the physical plans of the session's actions from Spark's event log, by job tag."""

    def __init__(self, spark: SparkSession):
        self._listeners = spark.sparkContext._jsc.sc().listenerBus()
        (self._file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
        self._bytes_read = 0
        self._plans = defaultdict(str)

    def of(self, job_tag: str) -> str:
        self._listeners.waitUntilEmpty(120_000)
        with self._file.open("rb") as event_log:
            event_log.seek(self._bytes_read)
            for line in takewhile(lambda line: line.endswith(b"\n"), event_log):
                self._bytes_read += len(line)
                event = json.loads(line)
                for tag in event.get("jobTags", []):
                    self._plans[tag] += event.get("physicalPlanDescription", "")
        return self._plans[job_tag]


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def query_duckdb(
    data_dir: str, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL over the source tables, checking the result's column names if given."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        assert columns is None or list(result.columns) == list(columns)
        return result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two multisets of rows are equal, with a tolerance for floats only."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
