"""Fuzzy matching of texts within an edit distance of two, in blocks of any size.

A text is compared pairwise within its block when that is cheaper than indexing it. In a large block
it is instead indexed by its variants with up to two characters deleted, since two matching texts
always share a deletion variant (Bocek, Hunt and Stiller, 2007). Either way the cost per text
depends on its length rather than its block size, and no match is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.skew import many_to_many_join, lookup_join, with_group_aggregates
from almoner.session import shuffle_partitions
from almoner.sources.scratch import materialize

MAX_EDITS = 2

# Blocks up to this size are always compared pairwise, regardless of text length.
_SMALL_BLOCK = 32


def link_similar_texts(texts: DataFrame) -> DataFrame:
    """Return ``(source, target)`` edges between matching texts in a block, given ``(node, block, text)`` rows.

    Every edge links two matching texts, and any two matching texts are connected by a path. A cluster
    of texts that all match each other therefore needs only one edge per text.
    """
    block_sizes = texts.groupBy("block").count().where(F.col("count") > 1)
    variants_per_text = F.pow(F.length("text"), 2) / 2
    use_index = F.col("count") > F.greatest(variants_per_text, F.lit(_SMALL_BLOCK))
    texts = materialize(
        lookup_join(texts, block_sizes, "block").select(
            "node", "block", "text", use_index.alias("indexed")
        )
    )

    candidates = _candidates_within_block(texts)
    indexed_texts = texts.where("indexed")
    if not indexed_texts.isEmpty():
        candidates = candidates.unionByName(_candidates_by_deletion(indexed_texts))
    return candidates.where(
        F.levenshtein("source_text", "target_text", MAX_EDITS) >= 0
    ).select("source", "target")


def _candidates_within_block(texts: DataFrame) -> DataFrame:
    unindexed_texts = (
        texts.where(~F.col("indexed"))
        .drop("indexed")
        .toDF("source", "block", "source_text")
    )
    pairs = many_to_many_join(
        unindexed_texts,
        texts.toDF("target", "block", "target_text", "indexed"),
        "block",
    )
    is_canonical_pair = F.col("indexed") | (F.col("source") < F.col("target"))
    return pairs.where(is_canonical_pair).select(
        "source", "target", "source_text", "target_text"
    )


def _candidates_by_deletion(texts: DataFrame) -> DataFrame:
    """Return candidate pairs of texts that share a deletion variant.

    Texts with the same variant and deletion positions differ only by substitutions, so a text that matches
    one through that variant matches them all. Each such group is reduced to one representative, so a variant
    has at most one representative per combination of deletion positions.
    """
    variants = _deletion_variants(texts)
    with_node_range = with_group_aggregates(
        variants, "remainder", source=variants, low=F.min("node"), high=F.max("node")
    )
    shared_variants = materialize(
        with_node_range.where(F.col("low") < F.col("high")).select(variants.columns)
    )

    representatives = shared_variants.groupBy("remainder", "gaps").agg(
        F.min("node").alias("target")
    )
    in_group_pairs = lookup_join(
        shared_variants, representatives, ["remainder", "gaps"]
    ).select(F.col("node").alias("source"), "target")
    targets = representatives.select("remainder", "target")
    cross_group_pairs = many_to_many_join(
        targets.toDF("remainder", "source"), targets, "remainder"
    ).select("source", "target")
    pairs = (
        in_group_pairs.unionByName(cross_group_pairs)
        .where(F.col("source") > F.col("target"))
        .distinct()
    )
    for endpoint in ("source", "target"):
        pairs = lookup_join(
            pairs,
            texts.select("node", "text").toDF(endpoint, f"{endpoint}_text"),
            endpoint,
        )
    return pairs


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Return one row per way of deleting up to two characters. Positions are 1-based; 0 means no deletion."""

    def delete_char(text: Column, position_col: str) -> Column:
        return F.concat(
            F.left(text, F.col(position_col) - 1),
            F.substr(text, F.col(position_col) + 1),
        )

    positions = (
        texts.repartition(shuffle_partitions(texts.sparkSession), "node")
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn(
            "earlier",
            F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
        )
    )
    variant_hash = F.xxhash64(
        "block", delete_char(delete_char(F.col("text"), "later"), "earlier")
    )
    return positions.select(
        "node",
        variant_hash.alias("remainder"),
        F.xxhash64("earlier", "later").alias("gaps"),
    )
