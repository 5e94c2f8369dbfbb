"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.corpus import SCHEMAS

SYLLABLES = {
    "en": "th ing er an wh ly sh ou ed".split(),
    "de": "sch ung ein ge ü keit pf zu ach".split(),
    "fr": "eau é oi que elle ç eux ai è".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "İSTANBUL ıI ß ẞ ſ K",
    "no break em\u0085next\x1cfile\x00nul",
    "😀 é́ 中文 𝒳 tail  ",
]

# Fragments that cover both sides of every byte-level pre-tokenization rule.
SPLITTING_FRAGMENTS = [
    *"the A s ll ' 's 're 42 . !! é ß 中 😀 ² « — <|endoftext|>".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x00",
        "\x7f",
        "\u0085",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u3000",
    ],
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key document original number block candidates digest group slice guess host id draw".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly selected words replaced by newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def random_fragment_texts(
    fragments: list[str], count: int, max_fragments: int = 14
) -> list[str]:
    """Generate random concatenations of the fragments to fuzz for unexpected edge cases."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def with_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write two Parquet files per table and return the path. Omitted tables are empty; rows may omit trailing columns."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)
