"""Access to the tables used by every report and write operation."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.model.tables import ENTITY_BY_KEY, LINKS, REQUIRED_NAMES, TABLES, Table
from almoner.operators.frames import conform_to_schema, empty
from almoner.operators.skew import flag_matches, lookup_join
from almoner.session import map_concurrently
from almoner.sources.scratch import materialize
from almoner.sources.sizes import has_small_input, will_be_broadcast


class Database:
    """The declared tables as DataFrames, accessed as ``db.funds`` or ``db["funds"]``.

    A database is immutable and loads each table lazily on first use. Rows may violate the declared
    constraints; only the primary keys of entity tables are assumed to be non-null and unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        names: Sequence[str] = REQUIRED_NAMES,
        issued_ids: Mapping[str, int] | None = None,
        in_links: Iterable[str] = (),
        last_ids: Mapping[str, int] | None = None,
    ):
        """``in_links`` lists the relationship tables that ``read`` also exposes in the combined ``links`` table.

        ``last_ids`` holds precomputed ``last_id`` values, so those tables do not need to be scanned.
        """
        self.spark = spark
        self.names = tuple(names)
        self.issued_ids = dict(issued_ids or {})
        self._in_links = frozenset(in_links)
        self._last_ids = dict(last_ids or {})
        self._read = cache(read)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Database":
        """Create a database from arbitrary DataFrames, such as JDBC reads. Omitted tables are empty."""
        return cls(spark, lambda name: empty(spark, TABLES[name].schema)).with_tables(
            tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(TABLES[name].name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def with_tables(
        self,
        tables: Mapping[str, DataFrame],
        issued_ids: Mapping[str, int] | None = None,
    ) -> "Database":
        """Return a copy with the given tables replaced, each cast to its declared schema."""
        overrides = {
            name: conform_to_schema(df, TABLES[name].schema)
            for name, df in tables.items()
        }
        return Database(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._read(name),
            [name for name in TABLES if name in self.names or name in overrides],
            {**self.issued_ids, **(issued_ids or {})},
            self._in_links - overrides.keys(),
        )

    def scans(self, tables: Sequence[Table]) -> dict[tuple[Table, ...], DataFrame]:
        """Read several tables in as few scans as possible, tagging each row with its ``table_name``.

        Tables stored in ``links`` share one scan, in which columns outside a row's own table schema are null.
        """
        link_tables = tuple(table for table in tables if table.name in self._in_links)
        other_tables = [table for table in tables if table not in link_tables]
        scans = {
            (table,): self[table.name].withColumn("table_name", F.lit(table.name))
            for table in other_tables
        }
        if link_tables:
            kind = F.col("kind")
            tables_by_column = {
                column: [table.name for table in link_tables if column in table.columns]
                for column in LINKS.columns
            }
            projection = [
                F.when(kind.isin(names), F.col(column)).alias(column)
                for column, names in tables_by_column.items()
                if names
            ]
            links = self._read(LINKS.name).where(
                kind.isin([table.name for table in link_tables])
            )
            scans[link_tables] = links.select(*projection, kind.alias("table_name"))
        return scans

    def ids(self, key: str) -> DataFrame:
        """Return an entity's primary key column."""
        return self[ENTITY_BY_KEY[key].name].select(key)

    def names_by(self, key: str, alias: str = "name") -> DataFrame:
        """Return an entity's primary key and name columns."""
        return self[ENTITY_BY_KEY[key].name].select(key, F.col("name").alias(alias))

    def pairs(self, relationship: str, *foreign_keys: str) -> DataFrame:
        """Return a relationship's distinct non-null pairs whose ``foreign_keys`` reference existing records."""
        return self.only_stored(
            self[relationship].dropna().distinct(),
            *foreign_keys,
            source=self[relationship],
        )

    def pairs_with(
        self, relationship: str, lookup_df: DataFrame, key: str
    ) -> DataFrame:
        """Join a relationship's distinct pairs to ``lookup_df`` on ``key``."""
        return lookup_join(
            self.pairs(relationship), lookup_df, key, source=self[relationship]
        )

    def only_stored(
        self, df: DataFrame, *foreign_keys: str, source: DataFrame | None = None
    ) -> DataFrame:
        """Keep the rows whose ``foreign_keys`` all reference existing records."""
        valid_df = self.flag_stored(df, *foreign_keys, source=source)
        for flag_col in (f"{key}_stored" for key in foreign_keys):
            valid_df = valid_df.where(flag_col).drop(flag_col)
        return valid_df

    def flag_stored(
        self, df: DataFrame, *foreign_keys: str, source: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``<key>_stored`` column for each foreign key, true if it references an existing record.

        ``source`` is a table that contains all the keys in ``df`` and is cheaper to scan. When the existing
        ids are too large to broadcast, the orphaned keys are computed first. These are usually small enough
        to broadcast, which avoids shuffling ``df``.
        """
        source = df if source is None else source
        for key in foreign_keys:
            flag_col = f"{key}_stored"
            existing_ids = self.ids(key)
            if has_small_input(source) or will_be_broadcast(existing_ids):
                df = flag_matches(df, existing_ids, key, flag_col, source)
            else:
                orphaned_keys = materialize(
                    source.select(key)
                    .dropna()
                    .distinct()
                    .join(existing_ids, key, "left_anti")
                )
                df = flag_matches(df, orphaned_keys, key, flag_col, source)
                df = df.withColumn(flag_col, F.col(key).isNotNull() & ~F.col(flag_col))
        return df

    def last_id(self, table_name: str) -> int:
        """Return the high-water mark for new ids: the largest id stored or previously issued, or 0 if none."""
        # Open the table even if the id is cached, since that detects an export that changed after its ids were recorded.
        df = self[table_name]
        if table_name not in self._last_ids:
            max_ids = df.agg(F.max(TABLES[table_name].key[0])).first()[
                0
            ], self.issued_ids.get(table_name)
            self._last_ids[table_name] = max(
                (max_id for max_id in max_ids if max_id is not None), default=0
            )
        return self._last_ids[table_name]

    def last_ids(self, *keys: str) -> dict[str, int]:
        """Return ``last_id`` by table name for the entities with these key columns, skipping string keys."""
        tables = [ENTITY_BY_KEY[key] for key in keys]
        return map_concurrently(
            self.spark,
            self.last_id,
            [table.name for table in tables if table.is_numbered],
        )

    def register_views(self) -> None:
        """Register every table as a temporary view for Spark SQL."""
        for name in self.names:
            self[name].createOrReplaceTempView(name)
