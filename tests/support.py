"""Test helpers for writing small exports and comparing results."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from almoner.model.tables import ENTITIES, MONEY, RELATIONSHIP_NAMES, TIME
from almoner.operators.skew import HOT_KEY_ROWS
from almoner.sources.export import DECLARED_TABLES
from almoner.sources.files import Location

EXPORTED_TABLES = (*(table.name for table in ENTITIES), "links", "requests")

# Disable automatic broadcasts and lower the hot key threshold so small inputs exercise the large-table code paths.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS: "3",
}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at_publication(published: bool) -> Iterator[None]:
    """Simulate a crash once all rows are written: just after the commit if `published`, otherwise just before."""
    create_text = Location.create_text

    def simulate_crash(location: Location, text: str) -> None:
        if published:
            create_text(location, text)
        raise Stopped

    with patch.object(Location, "create_text", simulate_crash):
        yield


def as_records(table_name: str, rows: Iterable[dict | tuple]) -> list[dict]:
    """Convert dicts or tuples of leading column values to records matching the table's schema.

    Missing columns are null. Timestamps and monetary amounts may be given as strings.
    """
    table = DECLARED_TABLES[table_name]

    def cast_value(field, value):
        if value is not None and field.type == MONEY:
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and field.type == TIME
            else value
        )

    row_dicts = (
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    )
    return [
        {field.name: cast_value(field, row.get(field.name)) for field in table.fields}
        for row in row_dicts
    ]


def add_file(folder: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows to an exported table as a new Parquet part file."""
    table_folder = Path(folder) / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        as_records(table_name, rows),
        to_arrow_schema(DECLARED_TABLES[table_name].schema),
    )
    pq.write_table(
        arrow_table,
        table_folder / f"part-{len(list(table_folder.iterdir())):03d}.parquet",
    )


def write_export(folder: Path, files: int = 1, **tables: list) -> str:
    """Write an export with the given tables and relationships, leaving all others empty, and return its path."""
    link_rows = [
        {"kind": name, **row}
        for name in RELATIONSHIP_NAMES
        for row in as_records(name, tables.get(name, []))
    ]
    tables = {**tables, "links": [*tables.get("links", []), *link_rows]}
    for name in EXPORTED_TABLES:
        for part in range(files):
            add_file(folder, name, tables.get(name, [])[part::files])
    return str(folder)


def request_log(*entries: tuple[str, dict]) -> list[dict]:
    """Build request records from (kind, fields) pairs, with sequential IDs starting at 1."""
    return [
        {
            "request_id": request_id,
            "submitted_at": "2025-06-10 09:30:00",
            "kind": kind,
            **fields,
        }
        for request_id, (kind, fields) in enumerate(entries, 1)
    ]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def statuses(outcomes: DataFrame) -> list[str]:
    return [status for _, status in sorted_tuples(outcomes, "request_id", "status")]


def sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(
        job.__name__.removeprefix("run_") + ".sql"
    )


def sql_rows(folder: str, query: str) -> list[dict]:
    """Run a query in DuckDB over the tables of an export."""
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def sql_tuples(folder: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in sql_rows(folder, query)]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal, ignoring row order but not column order."""
    actual_counts = Counter(map(_comparable, actual))
    expected_counts = Counter(map(_comparable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _comparable(value):
    if isinstance(value, dict):
        return tuple((name, _comparable(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
