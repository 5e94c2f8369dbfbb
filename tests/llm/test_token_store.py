import os
import shutil
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from almoner.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from almoner.llm.token_store import (
    TOKENIZER_FILE,
    TokenStore,
    run_token_store,
    write_token_store,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SPLITTING_FRAGMENTS,
    random_fragment_texts,
    generate_text,
)
from tests.support import sorted_tuples


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, corpus, sample_texts, tmp_path, any_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_fragment_texts(SPLITTING_FRAGMENTS, 2000),
        generate_text(1, 50_000),
        *sample_texts,
    ]
    doc_ids = [n**3 * 1000 - 5 for n in range(len(texts))]
    tokens_per_doc = reference_token_ids(texts)
    offsets = accumulate(map(len, tokens_per_doc), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(tokens),
            zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
        )
        for doc_id, offset, tokens in zip(doc_ids, offsets, tokens_per_doc)
    ]

    folder = tmp_path / "token store"
    assert (
        sorted_tuples(
            run_token_store(
                spark, corpus(documents=list(zip(doc_ids, texts))[::-1]), str(folder)
            )
        )
        == expected
    )
    stored_tokens = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(folder.glob("tokens-*.bin"))]
    )
    assert stored_tokens.tolist() == [
        token for tokens in tokens_per_doc for token in tokens
    ]


def test_key_lookup_handles_duplicate_and_missing_ids(
    spark, documents, tmp_path, as_if_large
):
    rows = [
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        *((n, generate_text(n, 5)) for n in range(10, 60)),
    ]
    write_token_store(documents(rows), str(tmp_path / "written"))
    folder = shutil.copytree(tmp_path / "written", tmp_path / "copied")
    # Simulate a partial file left behind by a failed task.
    Path(folder, "tokens-000000-lost.bin").write_bytes(b"\xff" * 10)
    store = TokenStore.open(str(folder))

    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == reference_token_ids(
        text for _, text in rows
    )
    assert (
        store.get(7, copy=1).tolist() == store.get(7).tolist()
        and store.get(7, copy=2) is None
    )
    assert all(store.get(doc_id) is None for doc_id in range(100, 400))
    keys = spark.sql(
        "VALUES (null, 0), (7, 1), (7, 2), (8, 0), (30, 0), (30, 0), (59, 0) AS t(doc_id, copy)"
    )
    fetched = sorted_tuples(store.fetch(keys), "doc_id", "token_ids")
    assert fetched == [
        (doc_id, store.get(doc_id).astype("<u4").tobytes())
        for doc_id in (None, 7, 30, 30, 59)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(rows), str(folder))


def test_tokenizer_with_different_pretokenizer_encodes_unsplit_text(
    documents, tmp_path
):
    tokenizer_file = "word_bpe_49k.json"
    text = "It's  A test, isn't it? 42nd"
    store = write_token_store(
        documents([(1, text)]),
        str(tmp_path / "store"),
        f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}",
    )
    assert [store.get(1).tolist()] == reference_token_ids([text], tokenizer_file)


def test_empty_input_creates_empty_store(spark, corpus, tmp_path):
    assert (
        sorted_tuples(run_token_store(spark, corpus(), str(tmp_path / "store"))) == []
    )
    assert TokenStore.open(str(tmp_path / "store")).get(1) is None


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 100, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    assert sorted(
        compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
    ) == list(range(count))


def test_find_pilots_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        find_pilots(np.ones((2, 2), np.uint64))
