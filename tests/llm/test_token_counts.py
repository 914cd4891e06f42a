"""Token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from estately.llm.token_counts import TokenCounter, count_tokens, document_token_counts, read_merges


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path: str, texts: list[str | None]) -> list[int]:
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e.ids) for e in found]


def test_counts_equal_the_library(vocabulary):
    rnd = random.Random(5)
    letters = "aabbcdeth er\n\t \r\x1c\x85　 'sdäшж漢字١²🙂éABC12#_​﻿"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 80))) for _ in range(1500)]
    texts += ["a" * 5000, "ab" * 3000, "aab" * 2001, " " * 999, None, "", "".join(rnd.choices("etaoinshrdlu", k=60_000)),
              "<|endoftext|>", "x<|endoftext|><|endoftext|> y  <|endoftext|>\n", " <|endoftext|"]
    assert list(TokenCounter(read_merges(vocabulary)).count(texts)) == library_counts(vocabulary, texts)


def test_forgetting_changes_nothing(vocabulary, monkeypatch):
    monkeypatch.setattr("estately.llm.token_counts.REMEMBERED", 3)
    monkeypatch.setattr("estately.llm.token_counts.SPLIT_CHARS", 20)
    texts = ["some plain words here", "more of the plain words", "", None, "words again, and again"] * 3
    assert list(TokenCounter(read_merges(vocabulary)).count(texts)) == library_counts(vocabulary, texts)


def test_other_columns_stay(spark, vocabulary):
    rows = spark.createDataFrame([(1, "two words", 7), (1, "two words", 7), (None, None, None)], "id int, text string, n_tokens int")
    got = count_tokens(spark, rows, read_merges(vocabulary))
    assert sorted(got.select("id", "text", "n_tokens").collect(), key=str) == [(1, "two words", 2)] * 2 + [(None, None, 0)]
    assert count_tokens(spark, rows.limit(0), read_merges(vocabulary)).count() == 0


def test_documents(spark, odd_dir, vocabulary):
    got = {r["doc_id"]: r for r in document_token_counts(spark, odd_dir).collect()}
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc, n in zip(docs, library_counts(vocabulary, [d["text"] for d in docs])):
        assert got[doc["doc_id"]] == (doc["doc_id"], len((doc["text"] or "").encode()), n, n > 512)
