import pytest
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus
from almoner.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    run_language_id,
)
from almoner.llm.language_model import LanguageModel
from tests.llm.samples import SYLLABLES, generate_text
from tests.support import sorted_tuples

# This word is equally frequent in every language, so it carries no signal on its own.
LANGUAGE_NEUTRAL_WORD = "taxi"
LABELLED_DOCS = [
    (n, f"{generate_text(n, 60, lang)} {LANGUAGE_NEUTRAL_WORD}", lang)
    for n, lang in enumerate([*SYLLABLES] * 20)
]


def page(text: str, declared_lang: str | None = None) -> str:
    attributes = f' class="x" lang="{declared_lang}"' if declared_lang else ""
    hidden_markup = f"<script>'</p>'; {generate_text(0, 300)}</script><!-- {generate_text(1, 300)} -->"
    return f"<html{attributes}>{hidden_markup}<p>{text}&nbsp;</p></html>"


def test_identifies_held_out_documents_from_text_alone(spark, sample):
    docs = read_corpus(spark, sample)
    is_train = F.col("doc_id") % 3 > 0
    evidence = extract_document_evidence(
        docs.where(~is_train).select("text", F.col("lang").alias("truth")),
        F.col("truth"),
    )
    predictions = sorted_tuples(
        identify_languages(evidence, LanguageModel.fit(docs.where(is_train))),
        "key",
        "language",
        "kept",
    )
    assert (
        sum(label == language and kept for label, language, kept in predictions)
        >= 0.97 * len(predictions)
        > 300
    )


def test_markup_domain_suffix_and_host_resolve_ambiguous_text(spark, corpus, any_size):
    context_pages = [
        *(
            (f"https://site{n}.example.de/", page(generate_text(n, 40, "de")))
            for n in range(30)
        ),
        *(
            (f"https://paris.mixed.de/{n}", page(generate_text(n, 40, "fr")))
            for n in range(15)
        ),
        *(
            (f"https://site{n}.example.com/", page(generate_text(n, 40), "en"))
            for n in range(60)
        ),
    ]
    cases = [
        ("https://new.other.de/", page(LANGUAGE_NEUTRAL_WORD), "de"),
        ("https://PARIS.mixed.de/new", page(LANGUAGE_NEUTRAL_WORD), "fr"),
        ("https://lyon.mixed.de/", page(LANGUAGE_NEUTRAL_WORD), "fr"),
        ("https://new.other.com/", page(LANGUAGE_NEUTRAL_WORD), "en"),
        (None, page(LANGUAGE_NEUTRAL_WORD, "FR-ca"), "fr"),
        ("not an address", page(LANGUAGE_NEUTRAL_WORD, "de"), "de"),
        (
            "https://site1.example.com/long",
            page(generate_text(1, 80, "fr"), "en"),
            "fr",
        ),
        (
            "https://site2.example.com/foreign",
            page("完全不同的文字和语言" * 9, "zh"),
            "und",
        ),
        ("https://site3.example.com/blank", None, "und"),
    ]
    pages = [(n, url, html) for n, (url, html, *_) in enumerate(cases + context_pages)]
    result = run_language_id(spark, corpus(documents=LABELLED_DOCS, pages=pages))
    predictions = sorted_tuples(result, "page_id", "doc_id", "language", "kept")
    assert [language for _, _, language, _ in predictions[: len(LABELLED_DOCS)]] == [
        lang for *_, lang in LABELLED_DOCS
    ]
    assert [row[2:] for row in predictions[len(LABELLED_DOCS) :][: len(cases)]] == [
        (lang, lang != "und") for *_, lang in cases
    ]


@pytest.mark.parametrize(
    "languages, extra", [(None, [None, 100, 100, 101, 102]), (["fr"], [None, 100, 100])]
)
def test_language_filter_drops_rejected_rows_and_preserves_schema(
    documents, languages, extra
):
    french_rows = [
        (100, generate_text(1, 30, "fr"), None),
        (100, generate_text(1, 30, "fr"), None),
        (None, generate_text(2, 30, "fr"), "??"),
    ]
    other_rows = [
        (101, generate_text(3, 100_000), "en", "long"),
        (102, generate_text(4, 30), None),
        (102, None, "en"),
        (None, "12 34", "en"),
    ]
    docs = documents([*LABELLED_DOCS, *french_rows, *other_rows])
    filtered = filter_by_language(docs, LanguageModel.fit(docs), languages=languages)
    labelled_ids = [
        doc_id for doc_id, _, lang in LABELLED_DOCS if lang in (languages or SYLLABLES)
    ]
    assert filtered.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in sorted_tuples(filtered, "doc_id")] == [
        None,
        *labelled_ids,
        *extra[1:],
    ]


def test_language_is_undetermined_without_labels(spark, corpus):
    assert sorted_tuples(run_language_id(spark, corpus())) == []
    assert sorted_tuples(
        run_language_id(spark, corpus(documents=[(1, "words")])), "language", "kept"
    ) == [("und", False)]


def test_language_filter_keeps_unlabelled_corpus_by_default(documents):
    docs = documents([(n, generate_text(n, 30)) for n in range(3)])
    model = LanguageModel.fit(docs)
    assert sorted_tuples(filter_by_language(docs, model)) == sorted_tuples(docs)
    assert sorted_tuples(filter_by_language(docs, model, languages=["en"])) == []
