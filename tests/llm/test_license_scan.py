import re

import pytest

from almoner.llm.license_scan import (
    find_licenses,
    run_license_scan,
    load_standard_templates,
)
from almoner.llm.token_automata import Automaton, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_fragment_texts,
    with_ids,
    generate_text,
)
from tests.support import sorted_tuples

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def expected_row(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    matches = [
        (n, label)
        for n in range(len(words))
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matches_template(template: str, text: str) -> bool:
    return any(Automaton(template).matches(split_words(text.encode())))


def render_template(markup: str) -> str:
    def render_variable(match):
        return "Example Org" if "." in match[1] else match[1].split("|")[0]

    return re.sub(
        r"<<\w+Optional>>",
        " ",
        re.sub(r'<<var;.*?match="(.*?)">>', render_variable, markup),
    )


def longest_markup(label: str) -> str:
    return max(
        (
            template.markup
            for template in load_standard_templates()
            if template.label == label
        ),
        key=len,
    )


def test_license_mentions_match_naive_search(spark, corpus, sample_texts):
    fragments = [
        "GNU General ",
        "public\n",
        "LICENSE",
        "mit",
        "MİT",
        "apache",
        "cc",
        "CC-BY",
        "by",
        " ",
        "_",
        "é",
        " ",
    ]
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_fragment_texts(fragments, 1500),
            generate_text(1, 100_000) + " MIT license",
            *sample_texts,
        ]
    )
    result = sorted_tuples(run_license_scan(spark, corpus(documents=rows)))
    assert [row[:6] for row in result] == [expected_row(*row) for row in rows]
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score < 1 and bool(score) == bool(labels)


def test_each_template_matches_only_its_own_license(spark, corpus):
    notices = [
        template for template in load_standard_templates() if not template.is_mention
    ]
    comment_blocks = [
        "intro\n * " + render_template(notice.markup).upper().replace("\n", "\n * ")
        for notice in notices
    ]
    result = sorted_tuples(
        run_license_scan(spark, corpus(documents=with_ids(comment_blocks))),
        "doc_id",
        "labels",
        "base_labels",
    )
    for notice, (_, labels, base_labels) in zip(notices, result, strict=True):
        assert set(labels.split(",")) == {notice.label, *base_labels.split(",")} - {""}


def test_changing_one_required_word_prevents_match():
    full_text = max(
        (
            template.markup
            for template in load_standard_templates()
            if template.label == "mit"
        ),
        key=len,
    )
    assert matches_template(full_text, render_template(full_text))
    assert not matches_template(
        full_text,
        render_template(full_text).replace("without restriction", "with restriction"),
    )
    assert not matches_template(
        full_text,
        render_template(full_text).replace(
            "is hereby granted", "is hereby not granted"
        ),
    )


def test_automaton_agrees_with_equivalent_regex():
    template = (
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>> <<var;name="x";match="a|c c">> '
        'b <<var;name="y";match=".+">> c <<var;name="z";match=".*">> a'
    )
    texts = random_fragment_texts(["a ", "b ", "c "], 3000)
    expected = [
        bool(re.search(r"a (b (c )?b )?(a |c c )b (\w )+c (\w )*a ", text))
        for text in texts
    ]
    automaton = Automaton(template)
    assert [
        any(automaton.matches(split_words(text.encode()))) for text in texts
    ] == expected and sum(expected) > 100


def test_template_variable_matches_one_or_more_words():
    template = 'from <<var;name="x";match=".+">> to'
    assert all(
        matches_template(template, f"from {'x ' * count} to")
        for count in (1, 30, 31, 5000)
    )
    assert not matches_template(template, "from to") and not matches_template(
        template, "to " + "from " * 100_000
    )


def test_detects_license_with_many_copyright_holders(spark, corpus):
    labels = ["bsd-2-clause", "bsd-3-clause", "isc", "mit"]
    # The copyright holders are synthetic test data.
    texts = [
        render_template(longest_markup(label)).replace(
            "Example Org", "Example Org, " * 100
        )
        for label in labels
    ]
    assert sorted_tuples(
        run_license_scan(spark, corpus(documents=with_ids(texts))), "doc_id", "labels"
    ) == with_ids(labels)


def test_template_variable_does_not_consume_adjacent_license():
    markup = longest_markup("mit")
    second = split_words(render_template(markup).encode())
    first = split_words(
        render_template(markup).replace("(including the next paragraph)", "").encode()
    )
    spans = [
        (match.first_word, match.length)
        for match in Automaton(markup).matches(first + second)
    ]
    assert spans == [(0, len(first)), (len(first), len(second))]


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_handles_nulls_duplicates_and_empty_tables(spark, corpus, documents):
    docs = documents([(None, "CC BY"), (1, "cc by"), (1, "cc by"), (1, None)])
    result = find_licenses(docs.withColumnRenamed("id", "n_words"))
    assert sorted_tuples(result.selectExpr("doc_id", "n_words", "size(licenses)")) == [
        (None, 2, 1),
        (1, 0, 0),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert sorted_tuples(run_license_scan(spark, corpus())) == []
