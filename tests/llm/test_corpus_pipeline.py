"""The corpus pipeline on the smallest tables, and its removing stages on odd rows made up for the test."""

import os

import corpus_pipeline
from estately.llm.byte_bpe import decode_text, default_ranks


def test_documents_become_token_ids(spark, small_dir):
    coded = corpus_pipeline.run(spark, small_dir)
    docs = {r["doc_id"]: r for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = decode_text(spark, coded, default_ranks()).collect()
    assert coded.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert len({r["doc_id"] for r in rows}) == len(rows) and 0.3 * len(docs) < len(rows) < len(docs)
    texts = [bytes(r["decoded"]).decode() for r in rows]
    assert len(set(texts)) == len(texts)  # one of each group of copies stays
    same = sum(text == docs[r["doc_id"]]["text"] for r, text in zip(rows, texts))
    assert same > 0.8 * len(rows)  # the others had a secret masked
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) for r in rows)


def test_rows_without_ids_or_words_stay(spark, small_dir):
    text = " ".join(f"word{i} of{i}" for i in range(40))
    rows = [(1, text, "a"), (2, text + " end", "b"), (None, "some other text", "c"), (3, None, "d"), (4, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    one = corpus_pipeline.keep_one_copy(spark, docs, small_dir)
    assert one.columns == docs.columns and sorted(r["component_id"] for r in one.collect()) == ["a", "c", "d", "e"]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir)
    assert clean.columns == docs.columns and clean.count() == len(rows)
