"""Shared request validation helpers: parse fields, assign statuses and generate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import first_matching_name
from almoner.functions.parsing import parse_field
from almoner.model.requests import FIELDS_BY_KIND, REQUESTS
from almoner.model.tables import TABLES, get_child_tables
from almoner.operators.frames import union_by_name
from almoner.operators.ordering import with_global_row_number
from almoner.operators.skew import lookup_join, with_group_aggregates
from almoner.sources.scratch import materialize, materialize_if_large
from almoner.sources.sizes import (
    has_small_input,
    repartition_by_input_size,
    will_be_broadcast,
)


def get_typed_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return deduplicated, parsed requests of the given kinds, with ``bad_value`` set if any field is invalid.

    Fields that do not apply to a request's kind are set to null, regardless of their input value.
    """
    return materialize_if_large(parse_requests(requests, *kinds))


def parse_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Like ``get_typed_requests`` but without materializing, for callers that write the result themselves."""
    header_columns = ["request_id", "kind", "submitted_at"]
    kinds_by_field = {
        name: [kind for kind in kinds if name in FIELDS_BY_KIND[kind]]
        for name in REQUESTS.columns
    }
    raw_fields = {
        name: F.when(is_kind(*kinds_by_field[name]), F.col(name)).alias(name)
        for name in kinds_by_field
        if kinds_by_field[name]
    }
    parsed_fields = {name: parse_field(name, F.col(name)) for name in raw_fields}
    return _deduplicate_requests(
        requests.where(is_kind(*kinds)).select(*header_columns, *raw_fields.values())
    ).select(
        *header_columns,
        *(field.value.alias(name) for name, field in parsed_fields.items()),
        F.coalesce(*(field.problem for field in parsed_fields.values()))
        .isNotNull()
        .alias("bad_value"),
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate rows. For a large log with few duplicate ids, full rows are shuffled only for those ids."""
    if has_small_input(requests):
        return requests.distinct()
    id_counts = (
        repartition_by_input_size(
            requests.select(F.col("request_id").alias("_id")), "_id"
        )
        .groupBy("_id")
        .count()
    )
    duplicate_ids = materialize(id_counts.where(F.col("count") > 1).select("_id"))
    if not will_be_broadcast(duplicate_ids):
        return requests.distinct()
    join_condition = F.col("request_id").eqNullSafe(F.col("_id"))
    duplicates = requests.join(duplicate_ids, join_condition, "left_semi")
    return union_by_name(
        [
            requests.join(duplicate_ids, join_condition, "left_anti"),
            duplicates.distinct(),
        ]
    )


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def assign_status(
    requests: DataFrame, otherwise: str = "accepted", **rejection_rules: Column
) -> DataFrame:
    """Add ``status``: the name of the first matching rejection rule in argument order, or ``otherwise``."""
    return requests.withColumn(
        "status", first_matching_name(rejection_rules, otherwise)
    )


def is_accepted() -> Column:
    return F.col("status") == "accepted"


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(is_accepted())


def null_unless_accepted(*columns: str) -> list[Column]:
    """Return the given columns, set to null for rejected requests."""
    return [F.when(is_accepted(), F.col(column)).alias(column) for column in columns]


def missing(key: str) -> Column:
    """Check whether the key is null or matches no existing record. Call ``Database.flag_stored`` first."""
    return ~F.col(f"{key}_stored")


def is_dangling_key(key: str) -> Column:
    """Check whether the key is non-null but matches no existing record. Call ``Database.flag_stored`` first."""
    return F.col(key).isNotNull() & missing(key)


def flag_duplicates(
    requests: DataFrame, keys: Sequence[str], flag_column: str = "repeated"
) -> DataFrame:
    """Flag each request that has the same keys as a request with a lower id."""
    with_min_id = with_group_aggregates(requests, keys, _first=F.min("request_id"))
    return with_min_id.withColumn(
        flag_column, F.col("_first") < F.col("request_id")
    ).drop("_first")


def assign_ids(db: Database, validated: DataFrame, *tables: str) -> DataFrame:
    """Assign sequential primary keys to accepted requests in request order, continuing from each table's last id."""
    numbered = with_global_row_number(
        validated, ["request_id"], "_serial", where=is_accepted()
    )
    return numbered.withColumns(
        {TABLES[table].key[0]: F.col("_serial") + db.last_id(table) for table in tables}
    )


def with_reference_counts(db: Database, requests: DataFrame, key: str) -> DataFrame:
    """Add one column per child table with the number of its rows that reference the request's key."""
    child_tables = [child.name for child in get_child_tables(key)]
    if not child_tables:
        return requests
    child_rows = union_by_name(db.scans(get_child_tables(key)).values()).dropna(
        subset=key
    )
    reference_counts = child_rows.groupBy(key).agg(
        *(
            F.count_if(F.col("table_name") == child).alias(child)
            for child in child_tables
        )
    )
    return lookup_join(requests, reference_counts, key, "left").fillna(0, child_tables)
