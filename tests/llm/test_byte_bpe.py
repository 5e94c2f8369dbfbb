import heapq
import os
import random
import struct
from hashlib import sha256
from itertools import chain, product

import pyarrow as pa
import regex

from almoner.llm import word_cache
from almoner.llm.byte_bpe import decode, encode, run_bpe_round_trip
from almoner.llm.rank_queue import RankQueue, merge_pairs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SPLITTING_FRAGMENTS,
    random_fragment_texts,
    with_ids,
    generate_text,
)
from tests.support import sorted_tuples


def naive_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, n = min(pairs)
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    return [ranks[part] for part in parts]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, corpus, sample_texts, library_bpe
):
    low_code_point_text = "".join(
        f"a{chr(code_point)}1 {chr(code_point)} " for code_point in range(0x0800)
    )
    long_pre_tokens = [
        "a" * 20_000,
        generate_text(1, 3000).replace(" ", ""),
        " " * 9000 + "x",
        "😀" * 2000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_fragment_texts(SPLITTING_FRAGMENTS, 3000),
        low_code_point_text,
        *long_pre_tokens,
        *sample_texts,
    ]

    def expected_row(doc_id, text):
        ids = library_bpe.encode_ordinary(text or "")
        digests = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        return doc_id, len(ids), *digests

    rows = with_ids([*texts, generate_text(2, 400_000)])
    assert sorted_tuples(run_bpe_round_trip(spark, corpus(documents=rows))) == [
        expected_row(*row) for row in rows
    ]


def test_token_ids_round_trip_with_custom_vocabulary(documents):
    ranks_file = os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    docs = documents([(None, "中文 text"), (1, "twice"), (1, "twice"), (2, None)])
    decoded = decode(encode(docs, ranks_file), ranks_file)
    assert sorted_tuples(decoded) == [
        (None, "中文 text".encode()),
        (1, b"twice"),
        (1, b"twice"),
        (2, b""),
    ]


def test_decode_handles_null_and_unknown_ids(spark, corpus):
    tokens = spark.sql(
        "VALUES (1, array(64, -1, 999999, null)), (2, null) AS t(doc_id, token_ids)"
    )
    assert sorted_tuples(decode(tokens)) == [(1, "a���".encode()), (2, b"")]
    assert sorted_tuples(run_bpe_round_trip(spark, corpus())) == []


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(0)
    queue = RankQueue(300_000)
    heap = []
    for _ in range(20_000):
        if heap and rng.random() < 0.5:
            assert (queue.lowest, queue.pop()) == heapq.heappop(heap)
        else:
            entry = rng.choice(
                [0, 63, 64, 4096, 299_999, rng.randrange(300_000)]
            ), rng.randrange(50)
            queue.push(*entry)
            heapq.heappush(heap, entry)
        assert (queue.lowest is None) == (not heap)


def test_merge_pairs_handles_merges_that_create_lower_rank_pairs():
    rng = random.Random(0)
    pieces = [text.encode() for text in random_fragment_texts(["a", "b"], 60, 30)]
    multi_byte_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    for _ in range(40):
        tokens = [b"a", b"b", *rng.sample(multi_byte_tokens, 40)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        expected = [
            token for piece in pieces for token in naive_bpe_encode(piece, ranks)
        ]
        assert merge_pairs(pieces, ranks, list(map(len, tokens))) == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch, library_bpe):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2000)
    lengths = [
        len(library_bpe.decode_single_token_bytes(token))
        for token in range(library_bpe.n_vocab)
    ]
    cache = word_cache.WordCache(
        lambda texts: chain.from_iterable(map(library_bpe.encode_ordinary, texts)),
        lengths,
    )
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert cache.encode(pa.array([text]))[
            1
        ].tolist() == library_bpe.encode_ordinary(text)


def test_cache_preserves_pre_token_boundaries():
    """Give each pre-token a unique ID to detect boundary errors even where no real merge would cross the boundary."""
    texts = random_fragment_texts(SPLITTING_FRAGMENTS, 20_000, 6)
    split = regex.compile(word_cache.SPLIT_PATTERN).findall
    pre_tokens = sorted({match for text in texts for match in split(text)})
    ids = {match: token_id for token_id, match in enumerate(pre_tokens)}

    def tokenize(batch):
        return [ids[match] for text in batch for match in split(text)]

    for start in range(0, len(texts), 100):
        cache = word_cache.WordCache(
            tokenize, [len(match.encode()) for match in pre_tokens]
        )
        assert cache.encode(pa.array(texts[start : start + 100]))[
            1
        ].tolist() == tokenize(texts[start : start + 100])
