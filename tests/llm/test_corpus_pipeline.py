"""Stages that drop documents, on rows with repeated and missing identifiers made up for the test."""

import os
import random

from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def sentence(seed, words=40):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each(spark):
    a, b, c = map(sentence, range(3))
    docs = table(spark, [(None, a), (4, a), (4, a), (3, a), (None, b), (None, b), (3, c)])
    assert kept(corpus_pipeline.one_of_each(spark, docs, "")) == sorted([(3, a), (None, b), (3, c)], key=str)


def test_without_benchmark(spark, tmp_path):
    item, clean = sentence(5), sentence(6)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(None, item), (7, item), (7, clean), (None, clean)])
    got = kept(corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)))
    assert got == sorted([(7, clean), (None, clean)], key=str)


def test_good_documents(spark, tmp_path):
    good = ["The river had reached the lower fields by dawn, and " + sentence(i, 30) + "." for i in range(20)]
    poor = ["$$$ !!! 111 " * (20 + i) for i in range(20)]
    labels = [(i, int(i < 20)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    known = list(enumerate(good + poor))
    docs = table(spark, [*known, (None, poor[0]), (None, good[0]), (50, poor[1]), (50, good[1])])
    got = kept(corpus_pipeline.good_documents(spark, docs, str(tmp_path)))
    assert got == sorted([*known[:20], (None, good[0]), (50, good[1])], key=str)


def test_masked_documents_keep_their_columns(spark):
    secret = "password = hunter2hunter2"  # made up for the test
    plain = spark.createDataFrame([(1, f"so {secret} it is"), (2, None)], "doc_id long, text string")
    got = corpus_pipeline.without_secrets(spark, plain, "")
    assert got.columns == ["doc_id", "text"] and "hunter2" not in got.first().text
    measured = corpus_pipeline.without_secrets(spark, plain.selectExpr("*", "int(length(text)) as n_chars"), "")
    assert [len(r.text or "") == (r.n_chars or 0) for r in measured.collect()] == [True, True]
    assert measured.schema["n_chars"].dataType.simpleString() == "int"


def test_run_on_documents_with_only_identifier_and_text(spark, tmp_path):
    """One good text of several copies is left, without its secret; its tokens give the text again."""
    good = ["The river had reached the lower fields by dawn, and " + sentence(i, 60) + "." for i in range(20)]
    poor = ["$$$ !!! 111 " * (20 + i) for i in range(20)]
    secret = " My password = hunter2hunter2 is old."  # made up for the test
    documents = list(enumerate(good + poor)) + [(100, good[3]), (101, good[4] + secret), (102, good[5] + " " + sentence(99))]
    tables = {
        "documents": (documents, "doc_id long, text string"),
        "labels": ([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int"),
        "benchmark": ([(1, sentence(99))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(20)) - {4} <= set(got) <= set(range(20)) | {101}
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    data = {rank: token for token, rank in ranks.items()}
    assert b"".join(data[t] for t in got[3]).decode() == good[3]
