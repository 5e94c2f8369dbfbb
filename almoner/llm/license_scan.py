"""Template-based detection of license notices and license texts in documents.

The scan is a single pass with no shuffle. A template's automaton runs only on documents that contain all of
its mandatory words, so for nearly every document the only cost is tokenisation.
"""

from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus, sanitise_text
from almoner.llm.token_automata import Automaton, split_words
from almoner.llm.workers import apply_text_udf


class Template(NamedTuple):
    label: str
    markup: str
    is_mention: bool = False


# Names that identify a license family wherever they appear, but are not license grants themselves.
MENTIONS = (
    Template("gpl", "GNU General Public License", is_mention=True),
    Template("apache", "Apache License", is_mention=True),
    Template("cc-by", "CC BY", is_mention=True),
    Template("mit", "MIT License", is_mention=True),
)

# The Creative Commons licenses: their short and long names, and the versions in use.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives|Attribution-NoDerivs",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives|Attribution-NonCommercial-NoDerivs",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# A match with this many fixed words scores 0.5.
HALF_SCORE_WORDS = 4

_MATCHES_SCHEMA = "array<struct<label: string, is_mention: boolean, first_word: long, length: long, fixed_words: long>>"


def load_standard_templates() -> list[Template]:
    """Load the mention, Creative Commons and bundled templates. ``---`` separates templates within a bundled file."""
    templates = list(MENTIONS)
    for file in sorted(
        files(__package__).joinpath("license_templates").iterdir(),
        key=lambda file: file.name,
    ):
        label = file.name.removesuffix(".txt")
        templates += [
            Template(label, markup)
            for markup in file.read_text(encoding="utf-8").split("\n---\n")
        ]
    for short_name, long_name in CREATIVE_COMMONS.items():
        name_markup = f'<<var;name="issuer";match="CC|Creative Commons">> <<var;name="terms";match="{short_name}|{long_name}">>'
        templates += [
            Template(f"cc-{short_name}-{version}", f"{name_markup} {version}")
            for version in CREATIVE_COMMONS_VERSIONS
        ]
    return templates


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all exact matches of each template's mandatory wording.

    Matches use zero-based word offsets and are sorted by first word, then by template order. A null or
    empty text has no words and no matches. Each row is scanned independently.
    """
    compiled = [
        (template, Automaton(template.markup))
        for template in (load_standard_templates() if templates is None else templates)
    ]
    vocabulary = set().union(*(automaton.mandatory for _, automaton in compiled))

    def scan(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        present_words = vocabulary.intersection(words)
        candidates = [
            (template, automaton)
            for template, automaton in compiled
            if automaton.mandatory <= present_words
        ]
        matches = [
            (match, template)
            for template, automaton in candidates
            for match in automaton.matches(words)
        ]
        matches.sort(key=lambda pair: pair[0].first_word)
        return len(words), [
            (template.label, template.is_mention, *match) for match, template in matches
        ]

    scan_result = apply_text_udf(
        docs.sparkSession,
        scan,
        f"struct<n_words: long, licenses: {_MATCHES_SCHEMA}>",
        sanitise_text(),
    )
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "licenses": scan_result["licenses"]}
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes. The score approaches 1 as more fixed words match."""
    mentions = F.filter("licenses", lambda match: match["is_mention"])
    max_fixed_words = F.zeroifnull(F.array_max("licenses.fixed_words"))
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        _format_labels(mentions).alias("base_labels"),
        _format_labels(F.col("licenses")).alias("labels"),
        (max_fixed_words / (max_fixed_words + HALF_SCORE_WORDS)).alias("score"),
    )
