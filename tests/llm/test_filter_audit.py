"""The audit of filter orders against running every order on plain lists."""

import os
import re
from collections import Counter
from itertools import permutations

import numpy as np

from estately.llm.filter_audit import count_bits, filter_interactions, judge_documents


def failures(docs: list[tuple]) -> list[tuple]:
    """(id, part, failing filters) by the plain rules."""
    first: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        fails |= {"E"} if i is not None and i > first[text] else set()
        out.append((i, lang or "", fails))
    return out


def test_bits_are_counted():
    rnd = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 4, 5, 100, 4097):
        words = rnd.integers(0, 1 << 32, size, dtype=np.uint32)
        want = [int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]
        assert count_bits(words).tolist() == want


def test_odd_documents_are_judged(spark):
    plenty = " ".join(f"word{i}" for i in range(100))
    docs = [(1, None, None), (2, "", ""), (3, plenty, "en"), (4, plenty, "de"), (None, plenty, "en"), (3, plenty, "en"),
            (5, plenty + " " + plenty, "en"), (6, "ÄÖÜ ABC", "de"), (7, "a b\x0bc & d", "en"), (2, plenty, "en")]
    rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, lang string, fails int")
    got = [(r["id"], r["part"], {f for n, f in enumerate("ABCDE") if r["fails"] >> n & 1})
           for r in judge_documents(spark, rows).collect()]
    assert sorted(got, key=repr) == sorted(failures(docs), key=repr)
    assert judge_documents(spark, rows.limit(0)).count() == 0


def test_every_order_as_if_run(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "lang").collect()
    labels = {r["doc_id"]: r for r in spark.read.parquet(os.path.join(odd_dir, "labels.parquet")).collect()}
    judged = failures([tuple(d) for d in docs])
    want = {}
    for part in {j[1] for j in judged}:
        mine = [(i, fails) for i, lang, fails in judged if lang == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                total[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in mine) - len(gone), sum(f == {letter} for _, f in mine),
                    sum(i in labels and labels[i]["quality"] == 1 for i, _ in gone),
                    sum(i in labels and labels[i]["toxic"] == 1 for i, _ in gone), letter]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_interactions(spark, odd_dir).collect()}
    assert got == want
