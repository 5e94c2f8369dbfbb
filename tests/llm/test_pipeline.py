from hashlib import sha256

import corpus_pipeline
from almoner.cli import build_parser
from almoner.sources.scratch import materialize
from tests.llm.samples import replace_random_words, generate_text
from tests.support import sorted_tuples


def test_each_stage_produces_expected_output(spark, corpus, documents, library_bpe):
    clean = [(n, generate_text(n, 120), "en", "web") for n in range(20)]
    item = generate_text(99, 30)
    original = clean[3][1]
    # The password is synthetic test data.
    row_with_secret = (
        60,
        f"{generate_text(60, 40)} password=madeup123 end",
        "en",
        None,
    )
    rejected = [
        (30, None, "en"),
        (31, "123 456", None),
        (32, "完全不同的文字和语言" * 9, None),
    ]
    duplicates = [
        (40, original, "en"),
        (41, replace_random_words(original, 0, 1), None),
        clean[5],
    ]
    rows = [
        *clean,
        *rejected,
        *duplicates,
        (50, f"{generate_text(50, 70)} {item.upper()}", "en"),
        row_with_secret,
    ]
    folder, docs = corpus(benchmark=[(0, item)]), documents(rows)

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        docs = stage_output
        ids_by_stage.append([doc_id for (doc_id,) in sorted_tuples(docs, "doc_id")])
    ids = list(range(20))
    assert ids_by_stage == [
        sorted([*ids, 5, 40, 41, 50, 60]),
        [*ids, 50, 60],
        [*ids, 60],
        [*ids, 60],
    ]

    texts = {
        doc_id: text.replace("password=madeup123", "[assign]")
        for doc_id, text, *_ in [*clean, row_with_secret]
    }
    assert sorted_tuples(
        corpus_pipeline.tokenize(spark, docs, folder),
        "doc_id",
        "token_ids",
        "decoded_sha256",
    ) == [
        (doc_id, library_bpe.encode_ordinary(text), sha256(text.encode()).hexdigest())
        for doc_id, text in texts.items()
    ]


def test_pipeline_deduplicates_sample_and_retains_most_documents(
    spark, small_sample, sample_texts
):
    digests = sorted_tuples(corpus_pipeline.run(spark, small_sample), "decoded_sha256")
    assert (
        0.8 * len(sample_texts)
        < len(set(digests))
        == len(digests)
        < len(set(sample_texts))
    )


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert sorted_tuples(corpus_pipeline.run(spark, corpus())) == []


def test_cli_registers_corpus_jobs():
    options = build_parser(["almoner.llm"]).parse_args(
        ["shard_documents", "--data-dir", "anywhere", "--shards", "8"]
    )
    assert options.shards == 8 and options.job.__name__ == "run_shard_documents"
