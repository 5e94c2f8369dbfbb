"""Entity resolution across donor, member and volunteer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.functions.text import normalise_text
from almoner.operators.frames import union_by_name
from almoner.operators.graph import connected_components
from almoner.operators.skew import lookup_join, with_group_aggregates
from almoner.operators.spelling import link_similar_texts
from almoner.sources.scratch import materialize
from almoner.sources.warehouse import open_database

TABLE_BY_ROLE = {"donor": "donors", "member": "members", "volunteer": "volunteers"}


def resolve_supporter_identities(db: Database) -> DataFrame:
    """Map each record to its person's canonical record (first by role and id) and record count.

    Two records match if they share valid contact info (containing an @ or a digit) and their names are at most
    two edits apart, ignoring case and surrounding spaces. Each connected component of matches is one person.
    """
    records = union_by_name(
        db[table].select(
            F.struct(
                F.lit(role).alias("role"), F.col(f"{role}_id").alias("record_id")
            ).alias("record"),
            normalise_text("contact_info").alias("block"),
            normalise_text("name").alias("text"),
        )
        for role, table in TABLE_BY_ROLE.items()
    )
    can_match = is_true(F.col("block").rlike("[@0-9]") & (F.col("text") != ""))
    matched = lookup_join(
        records.where(can_match),
        _cluster_similar_names(records.where(can_match)),
        ["block", "text"],
    )
    singletons = records.where(~can_match).withColumns(
        {"person": F.col("record"), "record_count": F.lit(1)}
    )
    return matched.unionByName(singletons).select(
        "record.*",
        F.col("person.role").alias("person_role"),
        F.col("person.record_id").alias("person_id"),
        "record_count",
    )


def _cluster_similar_names(records: DataFrame) -> DataFrame:
    """Resolve each distinct contact and name to a person, deduplicating exact matches before fuzzy matching."""
    deduplicated = records.groupBy("block", "text").agg(
        F.min("record").alias("record"), F.count("*").alias("records")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    components = materialize(connected_components(link_similar_texts(nodes)))
    clustered = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    resolved = with_group_aggregates(
        clustered, "component", person=F.min("record"), record_count=F.sum("records")
    )
    return resolved.select("block", "text", "person", "record_count")


def run_resolve_supporter_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the donor, member and volunteer records of the same person, allowing for typos in names."""
    return resolve_supporter_identities(open_database(spark, data_dir))
