import re
from hashlib import sha256

import numpy as np

from almoner.llm.label_model import (
    estimate_accuracies,
    fit_classifier,
    compute_posteriors,
)
from almoner.llm.personal_data import redact_personal_data, run_personal_data_scan
from tests.llm.samples import EDGE_CASE_TEXTS, random_fragment_texts, with_ids
from tests.support import sorted_tuples

# All names, addresses and numbers in this file are synthetic test data.
FRAGMENTS = [
    *"a b.c @ x@example.org . - + +1 ( ) 7 25 255. 256. 000000000001. 555-0100 é 😀 _".split(),
    " ",
    "4111 1111 ",
    "1111",
]
PII_EXAMPLES = {
    "Write to Dr. Maria Schmidt today": ("name", "Maria Schmidt"),
    "I met John Smith there": ("name", "John Smith"),
    "call (202) 555-0143 now": ("telephone", "(202) 555-0143"),
    "her SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    "IBAN DE89 3704 0044 0532 0130 00 please": ("iban", "DE89 3704 0044 0532 0130 00"),
    "he lives at 12 Example Street now": ("street", "12 Example Street"),
    "card 4111 1111 1111 1112 was mistyped": ("account", "4111 1111 1111 1112"),
}
NON_PII_EXAMPLES = [
    "the General Public License applies",
    "we saw Great Barrier Reef in 1998 and 2004",
    "order number 8273645510 shipped",
    "a bare 4111111111111112 fails its check digit",
    "version 300.1.2.4 is out",
    "the digest ab83749201837465cd is wrong",
]


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def base_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_naive_scan_and_are_always_retained(
    spark, corpus, sample_texts
):
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_fragment_texts(FRAGMENTS, 4000),
            "a@b.c+d@e.f_g@h.i",
            *sample_texts,
        ]
    )
    result = sorted_tuples(run_personal_data_scan(spark, corpus(documents=rows)))
    for (_, text), (_, *counts, digest, spans) in zip(rows, result, strict=True):
        expected = base_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in BASE_DETECTORS
        ], text
        assert digest == sha256(",".join(expected).encode()).hexdigest(), text
        assert [
            span for span in spans.split(",") if span.split(":")[0] in BASE_DETECTORS
        ] == expected
    assert all(sum(row[column] for row in result) > 5 for column in range(1, 5))


def test_long_inputs_scan_in_linear_time_without_stack_overflow(spark, corpus):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "a@b.c " * 5000,
    ]
    result = run_personal_data_scan(spark, corpus(documents=with_ids(texts)))
    assert [
        num_emails for _, num_emails in sorted_tuples(result, "doc_id", "n_email")
    ] == [0, 0, 1, 0, 5000]


def test_classifier_adds_pii_spans_without_false_positives(spark, corpus, sample_texts):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    result = sorted_tuples(
        run_personal_data_scan(spark, corpus(documents=with_ids(texts + sample_texts))),
        "doc_id",
        "spans",
    )
    for text, (_, spans) in zip(texts, result):
        detected = [
            (kind, text[int(start) : int(end)])
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", spans)
        ]
        assert (
            PII_EXAMPLES[text] in detected if text in PII_EXAMPLES else not detected
        ), (text, detected)


def test_redaction_preserves_rows_and_schema(documents):
    docs = documents(
        [
            (1, "é a@example.org é"),
            (1, "é a@example.org é"),
            (None, "at 192.0.2.7"),
            (2, None),
            (3, ""),
        ]
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert sorted_tuples(redacted, "doc_id", "text") == [
        (None, "at [ip]"),
        *[(1, "é [email] é")] * 2,
        (2, None),
        (3, ""),
    ]


def test_scan_of_empty_table_returns_no_rows(spark, corpus):
    assert sorted_tuples(run_personal_data_scan(spark, corpus())) == []


def test_label_model_recovers_accuracies_and_classifier_covers_abstentions():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)
    is_correct = rng.random((20_000, 4)) < accuracies
    has_vote = rng.random((20_000, 4)) < 0.6
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(estimated, accuracies, atol=0.03)

    features = np.column_stack(
        [votes, true_labels * np.where(rng.random(20_000) < 0.9, 1, -1)]
    ).astype(float)
    weights = fit_classifier(
        features, compute_posteriors(votes, estimated), np.ones(20_000)
    )
    all_abstained = ~votes.any(axis=1)
    assert (
        np.mean(
            np.sign(features @ weights)[all_abstained] == true_labels[all_abstained]
        )
        > 0.85
    )
