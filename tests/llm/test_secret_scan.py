import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_secrets,
    redact_secrets,
    run_secret_scan,
)
from almoner.llm.trigram_index import build_index, search
from almoner.llm.trigram_query import ANY_TEXT, AllOf, AnyOf, trigram_query
from tests.llm.samples import EDGE_CASE_TEXTS, random_fragment_texts, with_ids
from tests.support import sorted_tuples

# All credentials in this file are fake.
ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRETS = {
    "pem": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
    "jwt": "eyJtestxxxx.eyJtestyyyy.testzzzz",
    "bearer": "Bearer " + "test1" * 5,
    "userinfo": "://user:madeup@",
    "github": "ghp_" + "test" * 9,
    "slack": "xoxb-test-test-test",
    "stripe": "sk_live_" + "test" * 4,
    "google": "AIza" + "testx" * 7,
}
FRAGMENTS = [
    *"token Token PASSWD api_key apikey ſecret = : \" ' abc xyz789 é 😀 AKIA".split(),
    " ",
    "\n",
    "0f" * 7,
]


def expected_row(doc_id, text):
    patterns = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in matches)
    counts = [
        sum(rank == rule_index for _, rank, _ in matches) for rule_index in range(3)
    ]
    return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_spans_match_full_scan(spark, corpus, sample_texts, any_size):
    chunk_boundary_texts = ["x" * pad + " token=abcdef" for pad in range(245, 260)]
    long_texts = ["é " * 200_000 + ACCESS_KEY, "secret=abcdef " * 20_000]
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_fragment_texts([*FRAGMENTS, ACCESS_KEY], 1500),
            *chunk_boundary_texts,
            *long_texts,
            *sample_texts,
        ]
    )
    assert sorted_tuples(run_secret_scan(spark, corpus(documents=rows))) == [
        expected_row(*row) for row in rows
    ]


def test_match_below_min_length_still_consumes_input(spark, corpus):
    result = run_secret_scan(
        spark,
        corpus(documents=with_ids(["token: token: abcdefgh", "😀 token=token=a"])),
    )
    assert sorted_tuples(result, "doc_id", "spans") == [(0, ""), (1, "assign:2:15")]


def test_extra_rules_add_spans_without_changing_base_digest(spark, corpus):
    rows = with_ids(f"see {secret} here" for secret in FAKE_SECRETS.values())
    result = sorted_tuples(
        run_secret_scan(spark, corpus(documents=rows)), "doc_id", "spans", "base_sha256"
    )
    assert [spans for _, spans, _ in result] == [
        f"{kind}:4:{4 + len(secret)}" for kind, secret in FAKE_SECRETS.items()
    ]
    assert {digest for *_, digest in result} == {sha256().hexdigest()}


def test_redaction_preserves_rows_and_schema(documents):
    text_with_secrets = f'😀 token = "{"ab" * 15}" and é{ACCESS_KEY}!'
    docs = documents(
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (1, "clean"),
            (None, f"﻿{ACCESS_KEY}﻿a"),
            (-70, ACCESS_KEY),
            (2, None),
        ]
    )
    redacted = redact_secrets(docs)
    expected_text = '😀 [assign]" and é[access]!'
    assert redacted.dtypes == docs.dtypes
    assert sorted_tuples(redacted, "doc_id", "text", "n_chars", "block") == [
        (None, "﻿[access]﻿a", 11, "extra"),
        (-70, "[access]", 8, "extra"),
        (1, "clean", 5, "extra"),
        *[(1, expected_text, len(expected_text), "extra")] * 2,
        (2, None, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert sorted_tuples(run_secret_scan(spark, corpus())) == []


def test_only_index_candidates_are_verified(documents):
    docs = documents(
        [
            (0, "nothing"),
            (1, ACCESS_KEY),
            (2, "kia aki"),
            (65, ACCESS_KEY),
            (200, "nothing"),
        ]
    )
    index = build_index(docs)
    assert sorted_tuples(search(index, [trigram_query("AKIA[A-Z]+")])) == [
        (0, [0b110]),
        (1, [0b10]),
    ]
    result = find_secrets(docs, BASE_RULES, index.where("block = 1"))
    assert sorted_tuples(result.where("size(secrets) > 0"), "doc_id") == [(65,)]


def test_trigram_query_reflects_regex_structure():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(("aki", "kia"))
    assert trigram_query("(?:abc|xyz)+.*end") == AllOf((AnyOf(("abc", "xyz")), "end"))
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "[^a]bc", r"\p{L}abc", "[a-z&&[^b]]cd", "(?iu:secret)"],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == ANY_TEXT


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    parts = st.sampled_from(
        "abc d Ef [gh] [^x] . é x? y* (?:pq)+ (?:r|stu) (?:vwx){0,2} z{3} [a-c] (?:|kl)".split()
    )
    pattern = "".join(data.draw(st.lists(parts, min_size=1, max_size=7)))
    assert holds(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
