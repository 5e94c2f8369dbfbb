"""Credential detection in documents, using only built-in Spark functions.

Each rule's regular expression is compiled to a Boolean trigram query. An inverted index returns the
candidate documents for that query, and the expression runs only on those, so an extra rule costs little more
than scanning its own candidates. A rule without a mandatory trigram runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import spans
from almoner.llm.corpus import join_verdicts, read_corpus, sanitise_text, with_text
from almoner.llm.trigram_index import (
    bitmap_mask,
    bitmap_block,
    build_index,
    document_number,
    search,
)
from almoner.llm.trigram_query import ANY_TEXT, trigram_query, trigrams_in


@dataclass(frozen=True)
class Rule:
    """A detection rule. An entire ``pattern`` match is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer (?=[a-z._~+/-]{0,64}[0-9])[a-z0-9._~+/-]{20,}=*"),
    Rule("userinfo", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
    Rule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: each rule's leftmost non-overlapping matches, sorted by start offset, then by rule order.

    A match that is too short is dropped, and the search resumes after it. A null or empty text has no
    spans. Every row is preserved and scanned independently, even if its id is null or duplicated.

    ``index`` is the output of ``build_index`` for these documents. If omitted, one is built for the trigrams
    the rules query. Texts are not shuffled as long as the candidate bitmaps (one per 64 ids) are few enough
    for ``join_verdicts`` to broadcast; otherwise they are shuffled once.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != ANY_TEXT
    }
    scan_df = docs.select(
        F.struct("*").alias("document"),
        document_number().alias("number"),
        sanitise_text().alias("text"),
    )
    if queries:
        if index is None:
            index = build_index(
                docs, only=set().union(*map(trigrams_in, queries.values()))
            )
        candidates_df = search(index, list(queries.values()))
        scan_df = join_verdicts(
            scan_df.withColumn("block", bitmap_block(F.col("number"))),
            candidates_df,
            "block",
            "left",
        )

    def apply_rule(rule: Rule) -> Column:
        if rule not in queries:
            return _verified(rule)
        candidate_bitmap = F.col("candidates")[list(queries).index(rule)]
        return F.when(
            candidate_bitmap.bitwiseAND(bitmap_mask(F.col("number"))) != 0,
            _verified(rule),
        ).otherwise(F.array())

    secrets = spans.sort_spans(
        F.concat(*map(apply_rule, rules)), [rule.kind for rule in rules]
    )
    return scan_df.select(
        F.col("document").withField("secrets", secrets).alias("document")
    ).select("document.*")


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret with ``[kind]``, preserving all rows and columns. Null and secret-free texts are unchanged."""
    secrets_df = find_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("original")), rules
    )
    redacted_text = F.when(
        F.col("text").isNotNull(), spans.mask_spans(sanitise_text(), F.col("secrets"))
    )
    redacted_df = secrets_df.select(
        F.col("original").withField("text", redacted_text).alias("document")
    ).select("document.*")
    return with_text(redacted_df, F.col("text"))


def _verified(rule: Rule) -> Column:
    def meets_min_length(match: Column) -> Column:
        group_value = (
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return F.length(group_value) >= rule.min_length

    valid_matches = F.filter(
        spans.matches(F.col("text"), rule.pattern), meets_min_length
    )
    return F.transform(
        valid_matches, lambda match: match.withField("kind", F.lit(rule.kind))
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the password, key and token spans in each document, with counts for the three base rules."""
    secrets_df = find_secrets(read_corpus(spark, data_dir).select("doc_id", "text"))
    return secrets_df.select(
        "doc_id",
        *spans.summarize_spans(F.col("secrets"), [rule.kind for rule in BASE_RULES]),
    )
