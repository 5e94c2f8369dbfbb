"""A job's output directory: versioned Parquet tables with atomic multi-table commits.

Spark stages rows in new directories that are not yet visible to readers. A small version file then lists
the directories that make up each table. Readers use the latest version file, so a job that fails midway
has no visible effect, and no job ever overwrites or deletes a file.

A warehouse starts from the tables of an export and reads them in place until they are replaced.
Appending a day's deposits therefore writes only that day's rows. Once records have been added to a table
in this way, its files in the export must not change. The warehouse itself may be moved or copied.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.database import Database
from almoner.model.requests import REQUESTS
from almoner.model.tables import (
    ANNOTATIONS,
    LINKS,
    RELATIONSHIP_NAMES,
    REQUIRED_NAMES,
    TABLES,
)
from almoner.operators.frames import conform_to_schema, empty, union_by_name
from almoner.session import map_concurrently
from almoner.sources import export
from almoner.sources.files import Location
from almoner.sources.scratch import shared_folder
from almoner.sources.sizes import has_small_input

# Upsert layers are merged on read, so they are compacted into one when their count exceeds this limit.
MAX_UPSERT_LAYERS = 16

# Parquet page row limit. Upserts are sorted by key, so a point lookup reads about this many rows per file.
PAGE_ROWS = 2048


class UnknownTableError(LookupError):
    """Raised when a requested table is neither declared nor published."""


class VersionMismatchError(ValueError):
    """Raised when a job would combine tables from inconsistent versions of the database."""


@dataclass(frozen=True)
class Written:
    """Metadata for the Parquet directories that store all or part of a table.

    If ``extends_export`` is set, the table also includes the export's rows, and ``export_bytes`` is the size of
    those files when the table was first extended. ``layers`` lists the upsert directories, oldest first: rows in
    a layer supersede all earlier rows with the same ``upsert_key``.
    """

    schema: dict
    folders: Sequence[str] = ()
    folder_per: str | None = None
    extends_export: bool = False
    layers: Sequence[str] = ()
    upsert_key: Sequence[str] = ()
    export_bytes: int | None = None

    def relocated(self, old_root: str, new_root: str) -> "Written":
        """Return a copy with paths under ``old_root`` rebased to ``new_root``."""

        def rebase_paths(folders: Sequence[str]) -> list[str]:
            return [
                (
                    new_root + path.removeprefix(old_root)
                    if path.startswith(old_root)
                    else path
                )
                for path in folders
            ]

        return replace(
            self, folders=rebase_paths(self.folders), layers=rebase_paths(self.layers)
        )

    def narrowed(self, columns: Sequence[str]) -> "Written":
        """Return a copy that reads only the given columns from the same files."""
        full_schema = StructType.fromJson(self.schema)
        return replace(
            self, schema=StructType([full_schema[name] for name in columns]).jsonValue()
        )

    def only(self, value: object) -> "Written":
        """Return a copy restricted to the partition with the given value."""
        partition_paths = [
            folder
            for folder in self.folders
            if folder.endswith(f"/{self.folder_per}={value}")
        ]
        return replace(self, folders=partition_paths, folder_per=None)

    def without(self, value: object) -> "Written":
        """Return a copy that excludes the partition with the given value."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if folder not in self.only(value).folders
            ],
        )


@dataclass(frozen=True)
class Upsert:
    """Rows that replace all existing rows with the same key, plus optional keys to delete."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Update:
    """The changes to commit in a single version.

    ``issued_ids`` records the last id issued per table, so that deleted ids are not reused.
    ``last_ids`` does the same and also guarantees that the table has no larger id, so the next batch can skip
    scanning for the maximum. Any later change to the table invalidates the guarantee unless it sets it again.
    ``progress`` records a job's progress atomically with the rows it wrote.
    """

    append: Mapping[str, DataFrame | Written] = field(default_factory=dict)
    replace: Mapping[str, DataFrame | Written] = field(default_factory=dict)
    upsert: Mapping[str, Upsert | Written] = field(default_factory=dict)
    issued_ids: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def __or__(self, other: "Update") -> "Update":
        """Merge two updates that affect different tables."""
        return Update(
            **{
                attr: {**entries, **vars(other)[attr]}
                for attr, entries in vars(self).items()
            }
        )


@dataclass(frozen=True)
class Version:
    """The contents of one version file."""

    number: int
    export: str
    tables: Mapping[str, Written] = field(default_factory=dict)
    issued_ids: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def relocated(self, old_root: str, new_root: str) -> "Version":
        return replace(
            self,
            tables={
                name: table.relocated(old_root, new_root)
                for name, table in self.tables.items()
            },
        )


class Warehouse:
    """The latest version of the tables in a directory. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str, start_from: str | None = None):
        """Open ``folder``, falling back to the tables in ``start_from`` until the first version is published."""
        self.spark = spark
        self.folder = Location(spark, folder)
        origin = Location(spark, start_from) if start_from else self.folder
        self.version = (
            _read_latest_version(self.folder)
            or _read_latest_version(origin)
            or Version(0, str(origin))
        )

    @property
    def database(self) -> Database:
        """A snapshot of the declared tables, unaffected by later versions."""
        version = self.version

        def table_exists(name: str) -> bool:
            return name in version.tables or export.has_table(
                self.spark, version.export, name
            )

        names = list(TABLES) if table_exists(ANNOTATIONS.name) else REQUIRED_NAMES
        link_relationships = (
            RELATIONSHIP_NAMES - version.tables.keys()
            if table_exists(LINKS.name)
            else ()
        )
        read_table = partial(self._table, version)
        return Database(
            self.spark,
            read_table,
            names,
            version.issued_ids,
            link_relationships,
            version.last_ids,
        )

    def __contains__(self, name: str) -> bool:
        return name in self.version.tables

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is unpublished and ``like`` is given, return an empty DataFrame with that schema."""
        if like is not None and name not in self:
            return empty(self.spark, like.schema)
        if name not in self and name not in export.DECLARED_TABLES:
            published = ", ".join(sorted(self.version.tables)) or "none"
            raise UnknownTableError(
                f"{self.folder} has no table {name!r}; those published there are: {published}"
            )
        return self._table(self.version, name)

    def as_delivered(self, name: str) -> DataFrame:
        """Read a relationship as originally exported, before any job modified it."""
        return self._exported(self.version, name)

    def write(
        self, name: str, rows: DataFrame, folder_per: str | None = None
    ) -> Written:
        """Stage rows in a new directory, which is not visible to readers until it is published.

        If ``folder_per`` is given, the output is partitioned by that column, which is omitted from the stored schema.
        """
        folder = str(
            self.own_folder(
                f"tables/{name}/{self.version.number + 1}-{uuid4().hex[:12]}"
            )
        )
        if folder_per is None:
            rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder)
            return Written(rows.schema.jsonValue(), [folder])
        rows.write.partitionBy(folder_per).parquet(folder)
        partitions = [
            child
            for child in Location(self.spark, folder).child_names()
            if child.startswith(f"{folder_per}=")
        ]
        folders = [f"{folder}/{child}" for child in sorted(partitions)]
        return Written(rows.drop(folder_per).schema.jsonValue(), folders, folder_per)

    def write_upsert(self, name: str, upsert: Upsert) -> Written:
        """Stage an upsert, sorted by key, to be published in the next version.

        The staged rows are available through ``read``, so other tables can be derived from them without an
        intermediate copy. Each deleted key appears as a tombstone row whose non-key columns are null.
        """
        df = (
            conform_to_schema(upsert.rows, TABLES[name].schema)
            if name in TABLES
            else upsert.rows
        )
        dfs = [df.withColumn("_removed", F.lit(False))]
        if upsert.removed is not None:
            dfs.append(
                upsert.removed.select(*upsert.key, F.lit(True).alias("_removed"))
            )
        versioned_df = union_by_name(dfs).withColumn(
            "_version", F.lit(self.version.number + 1).cast("long")
        )
        layer = self.write(name, _sort_for_write(versioned_df, upsert.key))
        return Written(
            df.schema.jsonValue(), layer.folders, upsert_key=list(upsert.key)
        )

    def read(self, metadata: Written) -> DataFrame:
        """Read the output of ``write``, whether or not it has been published."""
        return self._scan(metadata.folders, StructType.fromJson(metadata.schema))

    def publish(self, update: Update) -> None:
        """Write all changes in the update, then commit them atomically as a new version."""
        updated_tables = map_concurrently(
            self.spark,
            lambda name: self._updated(name, update),
            {*update.append, *update.replace, *update.upsert},
        )
        current = self.version
        valid_last_ids = {
            name: last_id
            for name, last_id in current.last_ids.items()
            if name not in updated_tables
        }
        version = Version(
            current.number + 1,
            current.export,
            {**current.tables, **updated_tables},
            {**current.issued_ids, **update.issued_ids, **update.last_ids},
            {**current.progress, **update.progress},
            {**valid_last_ids, **update.last_ids},
        )
        version_file = self.own_folder("_versions") / f"{version.number:012d}.json"
        version_file.create_text(
            json.dumps(
                asdict(version.relocated(f"{self.folder}/", "./")), sort_keys=True
            )
        )
        self.version = version

    def compact(self) -> None:
        """Compact each unpartitioned table that spans multiple directories into one with evenly sized files."""

        def compact_table(name: str) -> Written:
            return replace(
                tables[name],
                folders=self.write(
                    name, self.read(tables[name]).hint("rebalance")
                ).folders,
            )

        tables = self.version.tables
        fragmented = [
            name
            for name, table in tables.items()
            if len(table.folders) > 1 and not table.folder_per
        ]
        self.publish(
            Update(replace=map_concurrently(self.spark, compact_table, fragmented))
        )

    def own_folder(self, path: str) -> Location:
        """Resolve an output path in the warehouse. All writes go through this check, so exports stay read-only."""
        if str(self.folder) == self.version.export:
            raise ValueError(
                f"{self.folder} is read as an export, not a warehouse; write to another folder"
            )
        return self.folder / path

    def _table(self, version: Version, name: str) -> DataFrame:
        if name == LINKS.name and version.tables.keys() & RELATIONSHIP_NAMES:
            return export.stack_links(
                lambda relationship: self._table(version, relationship)
            )
        metadata = version.tables.get(name)
        if metadata is None:
            return self._exported(version, name)
        df = self.read(metadata)
        if metadata.extends_export:
            if metadata.export_bytes not in (
                None,
                export.table_bytes(self.spark, version.export, name),
            ):
                raise VersionMismatchError(
                    f"{name} has changed in {version.export} since {self.folder} added to it, so ids may repeat; "
                    "restore its files, and bring new rows in with append_folder"
                )
            df = self._exported(version, name).unionByName(df)
        if not metadata.layers:
            return df
        upserts_df = self._newest_upserts(metadata)
        join_key = F.struct(*metadata.upsert_key).alias("_key")
        unchanged_df = df.select("*", join_key).join(
            upserts_df.select(join_key), "_key", "left_anti"
        )
        return union_by_name(
            [unchanged_df, upserts_df.where(~F.col("_removed"))]
        ).select(df.columns)

    def _newest_upserts(self, metadata: Written) -> DataFrame:
        schema = (
            StructType.fromJson(metadata.schema)
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        df = self._scan(metadata.layers, schema)
        if len(metadata.layers) == 1:
            return df
        latest_version = F.max("_version").over(
            Window.partitionBy(*metadata.upsert_key)
        )
        return (
            df.withColumn("_newest", latest_version)
            .where(F.col("_version") == F.col("_newest"))
            .drop("_newest")
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty(self.spark, schema)
        # Each directory is independent, so disable partition discovery for `column=value` path segments.
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _exported(self, version: Version, name: str) -> DataFrame:
        if name in RELATIONSHIP_NAMES and LINKS.name in version.tables:
            return export.unstack_links(self.read(version.tables[LINKS.name]), name)
        return export.read_table(self.spark, version.export, name)

    def _updated(self, name: str, update: Update) -> Written:
        if name in update.upsert:
            return self._upserted(name, update.upsert[name])
        base = (
            self._as_written(name, update.replace[name])
            if name in update.replace
            else self.version.tables.get(name)
        )
        if name not in update.append:
            return base
        appended = self._as_written(name, update.append[name])
        if base is None:
            return self._on_top_of_export(name, appended)
        return replace(base, folders=[*base.folders, *appended.folders])

    def _upserted(self, name: str, upsert: Upsert | Written) -> Written:
        layer = (
            upsert if isinstance(upsert, Written) else self.write_upsert(name, upsert)
        )
        table = self.version.tables.get(name) or self._on_top_of_export(
            name, Written(layer.schema)
        )
        table = replace(
            table, layers=[*table.layers, *layer.folders], upsert_key=layer.upsert_key
        )
        if len(table.layers) > MAX_UPSERT_LAYERS:
            compacted_df = _sort_for_write(
                self._newest_upserts(table), layer.upsert_key
            )
            table = replace(table, layers=self.write(name, compacted_df).folders)
        return table

    def _on_top_of_export(self, name: str, metadata: Written) -> Written:
        """Mark a declared table's first write as extending the export.

        The export size is recorded only for entity tables, since links may contain duplicates.
        """
        is_entity = name in TABLES and name not in RELATIONSHIP_NAMES
        export_bytes = (
            export.table_bytes(self.spark, self.version.export, name)
            if is_entity
            else None
        )
        return replace(
            metadata, extends_export=name in TABLES, export_bytes=export_bytes
        )

    def _as_written(self, name: str, rows: DataFrame | Written) -> Written:
        if isinstance(rows, Written):
            return rows
        return self.write(
            name,
            conform_to_schema(rows, TABLES[name].schema) if name in TABLES else rows,
        )


def open_database(spark: SparkSession, data_dir: str) -> Database:
    """Open the database in an export or warehouse directory."""
    return Warehouse(spark, data_dir).database


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log from an export, or from a warehouse's source export."""
    return Warehouse(spark, data_dir).table(REQUESTS.name)


def open_source_stream(
    warehouse: Warehouse, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files from the export in ``data_dir``, or from its source export if it is a warehouse.

    Raises ``VersionMismatchError`` if a job has modified the table, since the exported files are then stale.
    """
    source = Warehouse(warehouse.spark, data_dir)
    for candidate in (source, warehouse):
        if name in candidate:
            raise VersionMismatchError(
                f"jobs have changed {name} in {candidate.folder}, and a stream cannot follow such changes"
            )
    return export.stream_table(
        warehouse.spark, source.version.export, name, files_per_batch
    )


def open_output(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open a job's output warehouse. Without ``output_dir``, use a new one in the shared directory."""
    return Warehouse(
        spark,
        output_dir or f"{shared_folder(spark)}/warehouse-{uuid4().hex}",
        start_from=data_dir,
    )


def _sort_for_write(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort by key within partitions. Large inputs are rebalanced first, so that no task sorts a whole input split."""
    return (
        rows if has_small_input(rows) else rows.hint("rebalance", *key)
    ).sortWithinPartitions(*key)


def _read_latest_version(folder: Location) -> Version | None:
    latest_file = folder.last_match("_versions/[0-9]*.json")
    if latest_file is None:
        return None
    content = json.loads(latest_file.read_text())
    tables = {name: Written(**table) for name, table in content["tables"].items()}
    return Version(**{**content, "tables": tables}).relocated("./", f"{folder}/")


def run_read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table of an export or a warehouse, such as funds or quarantined_requests."""
    return Warehouse(spark, data_dir).table(table)


def run_compact_warehouse(spark: SparkSession, data_dir: str) -> None:
    """Compact the small files that incremental batches have written to a warehouse."""
    Warehouse(spark, data_dir).compact()
