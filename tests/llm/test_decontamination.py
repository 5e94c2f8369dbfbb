import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almoner.llm import simhash
from almoner.llm.corpus import read_corpus
from almoner.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    run_benchmark_leaks,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    with_ids,
    generate_text,
)
from tests.support import sorted_tuples


def run_contamination_check(spark, folder, **options):
    leaks = find_leaks(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"), **options
    )
    return sorted_tuples(leaks, "row.doc_id", "item_id", "first_word", "similarity")


def brute_force_contamination(texts, items, min_similarity=0.8):
    def extract_shingles(text):
        words = text.split()
        return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]

    item_counts = Counter(
        shingle for item in items for shingle in set(extract_shingles(item))
    )
    weights = [
        {
            shingle: math.log1p(len(items) / item_counts[shingle])
            for shingle in extract_shingles(item)
        }
        for item in items
    ]
    for doc_id, doc_shingles in enumerate(map(extract_shingles, texts)):
        for item_id, item_weights in enumerate(weights):
            shared = item_weights.keys() & doc_shingles
            similarity = round(
                sum(item_weights[shingle] for shingle in shared)
                / sum(item_weights.values()),
                9,
            )
            if similarity >= min_similarity:
                starts = [
                    n
                    for n in range(len(doc_shingles))
                    if shared <= set(doc_shingles[n:])
                ]
                first_word = min(
                    starts,
                    key=lambda n: max(
                        doc_shingles.index(shingle, n) for shingle in shared
                    )
                    - n,
                )
                yield doc_id, item_id, first_word, pytest.approx(similarity)


@pytest.mark.parametrize("max_width", [1, 4, 7, 49])
def test_simhash_is_bitwise_majority_of_hashes(spark, max_width):
    rng = random.Random(max_width)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    windows = spark.range(1, max_width + 1).select(
        F.col("id").alias("width"), F.lit(3).alias("first")
    )
    fingerprints = simhash.with_simhash(
        windows.withColumn("hashes", F.lit(hashes)), max_width
    )
    for width, fingerprint in sorted_tuples(fingerprints, "width", "fingerprint"):
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[3 : 3 + width])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > width
        )


@pytest.mark.parametrize("radius", [3, 7])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    masks = [sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)]
    pairs = spark.range(1).select(
        F.explode(
            F.lit([(mask + 2**63) % 2**64 - 2**63 for mask in masks])
        ).alias("mask")
    )
    indexed = F.xxhash64("mask")
    query = F.xxhash64("mask").bitwiseXOR(F.col("mask"))
    key_diffs = F.zip_with(
        *(simhash.block_keys(side, F.lit(9)) for side in (indexed, query)),
        lambda a, b: a.bitwiseXOR(b),
    )
    assert pairs.where(
        ~F.arrays_overlap(key_diffs, F.lit(simhash.block_probe_masks(radius)))
    ).isEmpty()


def test_detects_exact_copies_of_any_length_at_any_offset(spark, corpus, any_size):
    items = {
        size: generate_text(size, size, "de")
        for size in (5, 7, 11, 15, 16, 23, 31, 47, 63, 64, 300)
    }
    cases = [(size, offset) for size in items for offset in range(18)]
    texts = [
        f"{generate_text(n, offset)} {items[size]} {generate_text(-n, n % 3)}"
        for n, (size, offset) in enumerate(cases)
    ]
    folder = corpus(
        documents=with_ids(
            texts + [generate_text(n, 200, "de")[::-1] for n in range(50)]
        ),
        benchmark=[*items.items()],
    )
    leaks = run_contamination_check(spark, folder)
    assert [
        (doc_id, item_id, similarity) for doc_id, item_id, _, similarity in leaks
    ] == [(n, size, 1.0) for n, (size, _) in enumerate(cases)]
    assert [first_word for _, _, first_word, _ in leaks] == [
        offset for _, offset in cases
    ]


def test_detects_reformatted_and_edited_copies_without_false_positives(spark, corpus):
    item = generate_text(1, 60, "de") + " straße"
    words = item.split()
    shuffled = " ".join(word for pair in zip(words[1::2], words[::2]) for word in pair)
    full_copies = [
        "!! ".join(words).upper(),
        " |\n".join(words),
        generate_text(2, 60_000) + " " + item,
    ]
    edited_copies = [
        f"{generate_text(n, 9)} {replace_random_words(item, n, 1)} {generate_text(-n, 9)}"
        for n in range(40)
    ]
    clean = [shuffled, " ".join(words[:30]), *EDGE_CASE_TEXTS]
    folder = corpus(
        documents=with_ids(full_copies + edited_copies + clean),
        benchmark=[(7, item), (7, item), (8, None), (9, "word")],
    )
    results = [row[1:] for row in sorted_tuples(run_benchmark_leaks(spark, folder))]
    assert results[:3] == [(True, 1, 7, 1.0)] * 3
    assert sum(contaminated for contaminated, *_ in results[3:43]) >= 36
    assert results[43:] == [
        (True, 1, 9, 1.0) if text == "word" else (False, 0, None, 0.0) for text in clean
    ]


def test_detects_all_edited_copies_meeting_similarity_threshold(
    spark, corpus, any_size
):
    # The benchmark items and their edited copies are synthetic test data.
    rng = random.Random(1)
    items = [generate_text(size, size, "de") for size in (15, 24, 33, 40, 47, 59, 90)]
    texts = []
    for words in map(str.split, items):
        for num_removed, num_added in [
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (3, 0),
            (0, 3),
            (0, 12),
            (0, 150),
        ] * 5:
            offset = rng.randrange(len(words) - num_removed + 1)
            edited = " ".join(
                [
                    *words[:offset],
                    generate_text(len(texts), num_added, "fr"),
                    *words[offset + num_removed :],
                ]
            )
            texts.append(
                f"{generate_text(len(texts), rng.randrange(20))} {edited} {generate_text(-len(texts), 9)}"
            )
    expected = list(brute_force_contamination(texts, items))
    assert len(texts) / 2 < len(expected) < len(texts)
    assert (
        run_contamination_check(
            spark, corpus(documents=with_ids(texts), benchmark=with_ids(items))
        )
        == expected
    )


def test_repeated_and_shared_shingles_match_brute_force(spark, corpus):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(60)]
    items = [" ".join(rng.choices("ab", k=rng.randint(5, 20))) for _ in range(12)]
    folder = corpus(documents=with_ids(texts), benchmark=with_ids(items))
    assert run_contamination_check(
        spark, folder, min_similarity=0.6, batch_entries=10
    ) == list(brute_force_contamination(texts, items, 0.6))


def test_items_shorter_than_a_shingle_require_full_match(spark, corpus):
    items = ["one", "a b", "c d e", "f g h i", "j k l m n o", "?!", None]
    contaminated = ["One", "x A, b", "c d e x", "x x x x x f g h i x", "j k l m n o"]
    clean = ["ones", "b a", "ab", "c d x e", "f g h", "j k l m", "?!", None]
    leaks = run_contamination_check(
        spark,
        corpus(documents=with_ids(contaminated + clean), benchmark=with_ids(items)),
    )
    assert leaks == [
        (n, n, first_word, 1.0) for n, first_word in enumerate([0, 1, 0, 5, 0])
    ]


def test_idf_downweights_shared_template_shingles(spark, corpus):
    template = generate_text(0, 50)
    questions = [generate_text(n, 8, "fr") for n in range(10)]
    folder = corpus(
        documents=[(0, f"{template} {generate_text(1, 8)}")],
        benchmark=with_ids(f"{template} {q}" for q in questions),
    )
    weighted_similarity = 46 * math.log(2) / (46 * math.log(2) + 8 * math.log(11))
    assert weighted_similarity < 0.8 < 46 / 54
    batched_leaks = run_contamination_check(
        spark, folder, min_similarity=0.5, batch_entries=20_000
    )
    assert [similarity for *_, similarity in batched_leaks] == pytest.approx(
        [weighted_similarity] * 10
    )


def test_drops_contaminated_rows_by_text_not_doc_id(spark, corpus, documents):
    item = generate_text(1, 20)
    docs = documents(
        [
            (1, item),
            (1, item),
            (1, "same id"),
            (None, item),
            (None, "no id"),
            (2, None),
            (2, None),
        ]
    )
    clean_docs = drop_contaminated(
        docs, read_corpus(spark, corpus(benchmark=[(None, item)]), "benchmark")
    )
    assert clean_docs.dtypes == docs.dtypes
    assert sorted_tuples(clean_docs, "doc_id", "text") == [
        (None, "no id"),
        (1, "same id"),
        (2, None),
        (2, None),
    ]


def test_empty_tables_produce_no_leaks(spark, corpus):
    assert (
        run_contamination_check(spark, corpus(documents=[(1, generate_text(1, 9))]))
        == []
    )
    assert (
        run_contamination_check(spark, corpus(benchmark=[(1, generate_text(1, 9))]))
        == []
    )
