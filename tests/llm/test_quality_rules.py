import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from almoner.llm.corpus import read_corpus
from almoner.llm.isolation_forest import IsolationForest
from almoner.llm.quality_rules import evaluate_quality, run_quality_filter
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_fragment_texts,
    with_ids,
    generate_text,
)
from tests.support import sorted_tuples


def expected_row(doc_id, text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    duplicate_lines = sum(
        bool(word_pattern.search(line)) and line in lines[:n]
        for n, line in enumerate(lines)
    )
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_lines,
        repeated_words,
        failed,
    )


def test_statistics_match_reference_implementation(spark, corpus, sample_texts):
    repeated_phrase = generate_text(0, 9)
    boundary_texts = [
        f"{repeated_phrase} {generate_text(1, num_words)} {repeated_phrase}"
        for num_words in (41, 42)
    ]
    fragments = ["a ", "a a a a ", "b\n", "\n", " \n", "#<é> ", "\r\n", "\x0b", " "]
    texts = [
        *boundary_texts,
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(3, 100_000),
        *EDGE_CASE_TEXTS,
        *random_fragment_texts(fragments, 400, 30),
    ]
    rows = with_ids(texts + sample_texts)
    result = sorted_tuples(run_quality_filter(spark, corpus(documents=rows)))
    assert [row[:7] for row in result] == [expected_row(*row) for row in rows]
    assert [row[6] for row in result[:4]] == [True, False, True, False]
    assert not any(failed and kept for *_, failed, kept, _ in result)


def test_predictions_match_held_out_labels(spark, sample):
    labels = read_corpus(spark, sample, "labels")
    is_train = F.col("doc_id") % 2 == 0
    predictions = evaluate_quality(
        read_corpus(spark, sample), labels.where(is_train)
    ).where("not base_failed")
    confusion = Counter(
        sorted_tuples(
            predictions.join(labels.where(~is_train), "doc_id"), "quality", "kept"
        )
    )
    assert confusion[1, True] >= 30 * confusion[1, False] and confusion[
        0, False
    ] >= max(5, 4 * confusion[0, True])


def test_labels_determine_whether_outliers_are_rejected(spark, corpus, documents):
    texts = [generate_text(n, 80) for n in range(100)] + [
        generate_text(n, 80).upper().replace(" ", "## ") for n in range(4)
    ]
    docs = documents([*with_ids(texts), (0, texts[0]), (None, texts[1])])

    def get_rejected_ids(outlier_label):
        rows = [
            *((n, 1) for n in range(50)),
            (100, outlier_label),
            (101, outlier_label),
            (102, outlier_label),
        ]
        noisy_rows = [
            (103, outlier_label),
            (5, 0),
            (5, 1),
            (None, 0),
            (6, None),
            (999, 0),
        ]
        predictions = evaluate_quality(
            docs, read_corpus(spark, corpus(labels=rows + noisy_rows), "labels")
        )
        assert predictions.count() == 106
        return sorted_tuples(predictions.where("not kept"), "doc_id")

    assert (
        get_rejected_ids(0) == [(100,), (101,), (102,), (103,)]
        and get_rejected_ids(1) == []
    )


def test_handles_insufficient_training_data(spark, corpus):
    assert sorted_tuples(run_quality_filter(spark, corpus())) == []
    assert sorted_tuples(
        run_quality_filter(spark, corpus(documents=[(1, generate_text(1, 30))])), "kept"
    ) == [(True,)]


def test_isolation_forest_flags_outlier_but_not_identical_points():
    points = np.vstack([np.random.default_rng(0).normal(size=(250, 3)), [[9, 9, 9]]])
    scores = IsolationForest.grow(points, 50, 256, seed=0).scores(points)
    assert scores.argmax() == 250 and scores[250] > 0.75 > 0.5 > np.median(scores)
    assert np.allclose(
        IsolationForest.grow(np.ones((9, 2)), 5, 256, seed=0).scores(np.ones((1, 2))),
        0.5,
    )
