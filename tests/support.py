"""Helpers for building small source datasets and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart import build_session
from tallymart.sources.schemas import SCHEMAS
from tallymart.storage import files

NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local SparkSession in a DST time zone. Results must not depend on the time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow source table. Dates and amounts may be strings; trailing nulls are optional."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def parse(value, field: pa.Field):
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return datetime.fromisoformat(value)
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return value

    records = [
        {f.name: parse(value, f) for f, value in zip(schema, row)} for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_sources(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables as Parquet. Tables missing from `tables` are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `source_dir`."""
    with duckdb.connect() as conn:
        for file in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return pa.table(conn.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows sorted with nulls first, for order-insensitive comparison."""
    rows = rows_of(result) if isinstance(result, DataFrame | pa.Table) else result
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(
    actual: DataFrame, expected: DataFrame | pa.Table, check_row_order: bool = False
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = map(
        rows_of if check_row_order else sorted_rows, tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def capture_plans(job: Callable[[], DataFrame | None]) -> dict[str, str]:
    """Return the query plan of each Parquet write by path, then that of the job's result, if any."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain(df: DataFrame) -> str:
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain("formatted")
        return buffer.getvalue()

    def capture_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = explain(writer._df)
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        result_df = job()
    return plans if result_df is None else plans | {"result": explain(result_df)}


def max_fixed_partitions(job: Callable[[], DataFrame], key: str) -> int:
    """Return the largest partition count among shuffles on `key` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM"
    return max(
        map(int, re.findall(shuffle_pattern, "".join(capture_plans(job).values()))),
        default=0,
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_marker(fragment: str, after: bool = False) -> Iterator[None]:
    """Raise `Stopped` just before or after creating a marker file whose path contains `fragment`."""
    original_create = files.create_text

    def create_or_stop(spark: SparkSession, path: str, text: str) -> None:
        if after or fragment not in path:
            original_create(spark, path, text)
        if fragment in path:
            raise Stopped(path)

    with mock.patch.object(files, "create_text", create_or_stop):
        yield
