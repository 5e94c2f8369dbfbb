r"""Lossless CSV export and restore of a database.

Each table is a directory of UTF-8 files with a header row. Quotes are doubled and null is ``\N``. In
strings, line breaks and a few other characters are percent-encoded as in a URL. Each record is therefore
a single line, which keeps files of any size splittable and limits corruption to the affected record.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.model.tables import LINKS, RELATIONSHIP_NAMES, TEXT, Table
from almoner.operators.frames import union_by_name
from almoner.session import map_concurrently
from almoner.sources.export import DECLARED_TABLES
from almoner.sources.files import Location
from almoner.sources.warehouse import Update, Warehouse, Written, open_output

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Characters that are unsafe in a single-line CSV record. The percent sign must be encoded first and decoded last.
ESCAPE_SEQUENCES = {
    "%": "%25",
    "\\": "%5C",
    "\n": "%0A",
    "\r": "%0D",
    "\0": "%00",
    "\ufeff": "%EF%BB%BF",
}

CORRUPT_RECORD_COLUMN = "unreadable_line"


def write_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write a table as CSV. The output directory must not already exist."""
    encoded = df.withColumns(
        {name: _replace_all(name, ESCAPE_SEQUENCES) for name in _text_columns(table)}
    )
    encoded.select(table.columns).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a CSV table with its declared schema, keeping corrupt records in ``unreadable_line``."""
    df = (
        spark.read.schema(table.schema.add(CORRUPT_RECORD_COLUMN, TEXT))
        .options(
            **CSV_OPTIONS,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            enforceSchema=False,
        )
        .csv(path)
    )
    decode_map = {
        code: character for character, code in reversed(ESCAPE_SEQUENCES.items())
    }
    return df.withColumns(
        {name: _replace_all(name, decode_map) for name in _text_columns(table)}
    )


def export_csv(source: Warehouse, csv_dir: str) -> None:
    """Write the entity tables and the combined links table as CSV, one directory per table."""
    names = [
        name for name in source.database.names if name not in RELATIONSHIP_NAMES
    ] + [LINKS.name]
    map_concurrently(
        source.spark,
        lambda name: write_csv(
            source.table(name), DECLARED_TABLES[name], f"{csv_dir}/{name}"
        ),
        names,
    )


def restore_csv(csv_dir: str, target: Warehouse) -> None:
    """Publish every declared table found in ``csv_dir``, quarantining corrupt records in ``unreadable_lines``."""

    def restore_table(name: str) -> Written:
        df = read_csv(target.spark, DECLARED_TABLES[name], f"{csv_dir}/{name}")
        parse_status = F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNull(), "restored"
        ).otherwise("unreadable")
        return target.write(
            name, df.withColumn("verdict", parse_status), folder_per="verdict"
        )

    names = [
        name
        for name in Location(target.spark, csv_dir).child_names()
        if name in DECLARED_TABLES
    ]
    if not names:
        raise FileNotFoundError(f"{csv_dir} has no folder named after a table")
    outputs = map_concurrently(target.spark, restore_table, names)
    tables = {
        name: output.only("restored").narrowed(DECLARED_TABLES[name].columns)
        for name, output in outputs.items()
    }
    corrupt_records = union_by_name(
        target.read(output.only("unreadable")).select(
            F.lit(name).alias("table_name"), CORRUPT_RECORD_COLUMN
        )
        for name, output in outputs.items()
    )
    target.publish(Update(replace={**tables, "unreadable_lines": corrupt_records}))


def _text_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.type == TEXT]


def _replace_all(column: str, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        replacements.items(),
        F.col(column),
    )


def run_export_csv(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Export the database as CSV files."""
    export_csv(Warehouse(spark, data_dir), csv_dir)


def run_restore_csv(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Restore a database from a directory of CSV files and return the corrupt records."""
    warehouse = open_output(spark, data_dir, output_dir)
    restore_csv(data_dir, warehouse)
    return warehouse.table("unreadable_lines")


def run_restore_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery with a CSV round trip: export the database, restore it and return the restored events."""
    warehouse = open_output(spark, data_dir, output_dir)
    csv_dir = str(warehouse.own_folder(f"csv/{uuid4().hex}"))
    export_csv(Warehouse(spark, data_dir), csv_dir)
    restore_csv(csv_dir, warehouse)
    return warehouse.table("org_events")
