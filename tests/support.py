"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showtally.sources.schemas import SCHEMAS

_PARSERS = {"date32[day]": date.fromisoformat, "timestamp[us]": datetime.fromisoformat}


class Stopped(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*args, **kwargs):
    raise Stopped


def session(
    day: str,
    subscriber: int | None,
    content: int = 1,
    minutes: int | None = 10,
    **other,
):
    """Build a session row that starts at noon on ``day``."""
    noon = f"{day} 12:00"
    return {
        "session_id": 1,
        "subscriber_id": subscriber,
        "content_id": content,
        "session_start": noon,
        "session_start_date": day,
        "session_date": day,
        "duration_minutes": minutes,
        "ingested_at": noon,
    } | other


def profile(subscriber: int | None, **other):
    return {
        "subscriber_id": subscriber,
        "subscription_plan": "premium",
        "is_active": True,
    } | other


def title(content: int, **other):
    return {
        "content_id": content,
        "title": f"Title {content}",
        "is_active": True,
    } | other


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Dates and timestamps may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def parse_value(field: pa.Field, value):
        return (
            _PARSERS.get(str(field.type), str)(value)
            if isinstance(value, str)
            else value
        )

    records = (
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    parsed_records = [
        {name: parse_value(arrow_schema.field(name), row[name]) for name in row}
        for row in records
    ]
    return pa.Table.from_pylist(parsed_records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates and timestamps converted to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized_rows = [
        tuple(str(v) if isinstance(v, date) else v for v in row) for row in rows
    ]
    return sorted(normalized_rows, key=_sort_key)


def read_data_files(folder: Path | str) -> dict[str, bytes]:
    """Read every non-hidden Parquet file under ``folder`` as bytes, keyed by relative path."""
    paths = {
        str(path.relative_to(folder)): path for path in Path(folder).rglob("*.parquet")
    }
    return {
        name: path.read_bytes() for name, path in paths.items() if name[0] not in "._"
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows scanned from files. The query must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_join_row_counts(df: DataFrame) -> list[int]:
    """Return the output row count of each join. ``df`` must already have been executed."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif "Join" in name:
            counts.append(node.metrics().apply("numOutputRows").value())
    return counts


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL for a built-in query, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    try:
        return getattr(
            import_module(f"{package}.duckdb_sql"), query.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def run_sql(sql: str, data_dir: Path | str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: Path | str
) -> None:
    """Assert that the schema and rows match the SQL output, ignoring row order and ``run_ts``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    if "run_ts" in actual.column_names:
        assert actual["run_ts"].null_count == 0 and len(actual["run_ts"].unique()) <= 1
        actual = actual.drop_columns("run_ts")
        expected = expected.drop_columns("run_ts")
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _close(actual_row, expected_row), (
            actual_row,
            expected_row,
        )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "zone-less timestamp"
        return str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for the local session."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    ):
        counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]
