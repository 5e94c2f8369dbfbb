import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from almoner.llm import jaccard_join
from almoner.llm.adaptive_prefixes import select_adaptive_prefix
from almoner.llm.corpus import read_corpus
from almoner.llm.jaccard_join import (
    drop_near_duplicates,
    run_near_duplicates,
    find_similar_pairs,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_fragment_texts,
    with_ids,
    generate_text,
)
from tests.support import sorted_tuples


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def links(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(texts)), 2)
    )
    scored_pairs = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def brute_force_components(texts, width, threshold):
    labels = list(range(len(texts)))
    for a, b, _ in links(texts, width, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def edge_case_corpus():
    """Build a large cluster spanning the threshold, a chain of edits, nested texts, boilerplate and short texts."""
    original = generate_text(0, 150)
    boilerplate = generate_text(1, 60)
    edit_chain = [generate_text(2, 120)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        *(replace_random_words(original, seed, seed % 5) for seed in range(150)),
        *edit_chain,
        *(
            " ".join(generate_text(3, 60).split()[:length])
            for length in range(30, 60, 3)
        ),
        *(
            f"{boilerplate} {generate_text(seed, seed % 20, 'fr')}"
            for seed in range(60)
        ),
        *random_fragment_texts(["a ", "B ", "b\n"], 120, 9),
        *EDGE_CASE_TEXTS * 2,
        original.upper(),
        *(
            replace_random_words(generate_text(4, 20_000), seed, 50)
            for seed in range(2)
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


def assert_groups_equal_brute_force(spark, corpus, texts, width, threshold):
    result = run_near_duplicates(
        spark, corpus(documents=with_ids(texts)), width, threshold
    )
    labels = brute_force_components(texts, width, threshold)
    assert sorted_tuples(result) == [
        (n, len(shingles(text, width)), labels[n], labels.count(labels[n]))
        for n, text in with_ids(texts)
    ]


@pytest.mark.parametrize(
    "width, threshold", [(3, Fraction(9, 10)), (1, Fraction(1, 2))]
)
def test_components_match_brute_force(spark, corpus, sample_texts, width, threshold):
    assert_groups_equal_brute_force(
        spark, corpus, edge_case_corpus() + sample_texts, width, threshold
    )


def test_components_match_brute_force_when_all_keys_are_hot(spark, corpus, as_if_large):
    assert_groups_equal_brute_force(
        spark, corpus, edge_case_corpus(), 5, Fraction(4, 5)
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, corpus):
    nine_shingle_text = " ".join("abcdefghijk")
    ten_shingle_text = " ".join("abcdefghijkl")
    texts = [
        nine_shingle_text,
        ten_shingle_text,
        *{text or "" for text in edge_case_corpus()},
    ]
    pairs, members = find_similar_pairs(
        read_corpus(spark, corpus(documents=with_ids(texts))), 3, Fraction(9, 10)
    )
    text_to_doc_id = {text_id: doc_id for doc_id, text_id in sorted_tuples(members)}
    actual = sorted(
        (*sorted((text_to_doc_id[a], text_to_doc_id[b])), jaccard)
        for a, b, jaccard in sorted_tuples(pairs)
    )
    assert actual == [
        (a, b, float(jaccard)) for a, b, jaccard in links(texts, 3, Fraction(9, 10))
    ]
    assert actual[0] == (0, 1, 0.9)


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, corpus):
    folder = corpus(
        documents=with_ids(
            replace_random_words(generate_text(0, 300), seed, 1) for seed in range(1500)
        )
    )
    candidate_counts = []
    original_verify = jaccard_join._Join._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    with patch.object(jaccard_join._Join, "_verified", verify_spy):
        assert set(
            sorted_tuples(run_near_duplicates(spark, folder), "component_id")
        ) == {(0,)}
    assert sum(candidate_counts) < 3 * 1500


def test_deduplication_keeps_one_row_per_component(documents):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    third = generate_text(3, 200)
    duplicates = [
        (5, first),
        (3, replace_random_words(first, 0, 1)),
        (None, first),
        (4, second),
        (4, second),
        (9, second.upper()),
    ]
    docs = documents(
        [
            *duplicates,
            (None, third),
            (None, third),
            (5, "same id"),
            (6, None),
            (6, None),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, third),
        duplicates[1],
        (4, second),
        (5, "same id"),
        (6, None),
        (6, None),
    ]


def test_handles_tables_without_similar_pairs(spark, corpus):
    assert sorted_tuples(run_near_duplicates(spark, corpus())) == []
    assert sorted_tuples(
        run_near_duplicates(spark, corpus(documents=[(None, "alone")]))
    ) == [(None, 1, None, 1)]


def test_adaptive_prefix_extends_over_rare_tokens_only():
    tokens = np.arange(100, dtype=np.uint64)
    threshold = Fraction(9, 10)
    assert (
        len(select_adaptive_prefix(tokens, np.array([2] * 11 + [5000] * 89), threshold))
        == 11
    )
    assert (
        len(select_adaptive_prefix(tokens, np.array([2] * 15 + [5000] * 85), threshold))
        == 15
    )
    assert select_adaptive_prefix(
        tokens, np.array([5000] * 85 + [1] * 5 + [2] * 10), threshold
    ).tolist() == [*range(90, 100)]
