"""Text operators against brute force and round trips. All texts, labels, credentials and chat
turns here are made up for the tests."""

import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from estately.llm import byte_bpe, chat, fingerprints, jaccard_join, quality, repeats, secrets, warc
from estately.llm.decontaminate import find_leaks
from estately.llm.jaccard_join import similar_documents
from estately.llm.main_text import main_text
from estately.llm.repeats import _passage_hashes, remove_repeats, repeated_passages

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "é") for b in ("ra", "se", "ti", "vo")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


def table(spark, rows, extra=True):
    """Documents with a null, a blank and an empty text, and a column whose name an operator uses."""
    rows = [*rows, (900, None), (901, " \n"), (902, "")]
    return spark.createDataFrame([(i, t, "owner", "x") for i, t in rows],
                                 "doc_id long, text string, source string, component_id string")


def test_similar_documents(spark):
    base = prose(1, 60)
    words = base.split()
    rows = [(5, base), (3, re.sub("[a-z]+", lambda m: m[0].upper(), base)), (7, " ".join(words[:-1])), (8, " ".join(words[:-2])), (9, prose(2, 60)),
            (11, "one two"), (12, "one  TWO"), (13, "one")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, table(spark, rows), words=3, percent=98).collect()}
    assert got[5] == (58, 3) and got[7] == (57, 3) and got[8] == (56, 3)  # 8 reaches 3 only through 7
    assert got[9] == (58, 9) and got[11] == (1, 11) == got[12] and got[13] == (1, 13)
    assert got[900] == (0, 900) and got[901] == (0, 901) and got[902] == (0, 902)
    assert similar_documents(spark, table(spark, []).where("false")).count() == 0


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    """A chain and a crowd of near copies, far larger than a block, against comparing all pairs."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 700)
    apart, large = jaccard_join._apart, []
    monkeypatch.setattr(jaccard_join, "_apart", lambda members, found: large.append(members.count()) or apart(members, found))
    rng, base, texts = random.Random(5), prose(1, 60).split(), []
    for n in range(50):
        words = list(base)
        for at in rng.sample(range(60), n % 4):
            words[at] = f"new{n}"
        texts.append(words)
    texts += [base[n:] + [f"end{k}" for k in range(n)] for n in range(1, 25)]
    sets = [{tuple(t[k:k + 3]) for k in range(len(t) - 2)} for t in texts]
    want = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                want = [min(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    rows = table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    got = {r.doc_id: r.component_id for r in similar_documents(spark, rows, words=3, percent=90).collect()}
    assert large[0] > 20 and 1 < len(set(want)) < len(texts) and [got[i] for i in range(len(texts))] == want


def without_repeats(rows):
    """Texts without the bytes of passages that a smaller id has, by comparing all passages."""
    seen, want = {}, {}
    for i, text in sorted(rows):
        data = text.encode()
        cut = {p + k for p in range(len(data) - 49) if seen.get(data[p:p + 50], i) < i for k in range(50)}
        for p in range(len(data) - 49):
            seen.setdefault(data[p:p + 50], i)
        want[i] = bytes(b for p, b in enumerate(data) if p not in cut)
    return want


def test_repeats_match_brute_force(spark):
    shared, line = prose(3, 40), "é" * 40
    rows = [(4, prose(4, 30) + shared), (2, shared[7:] + prose(5, 9)), (9, shared), (6, line + line), (5, line), (1, "ab" * 200),
            (3, "ab" * 90 + "c")]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, rows)).collect()}
    assert got == without_repeats(rows) | {900: b"", 901: b" \n", 902: b""}


def test_passages_with_a_common_string_are_dealt_over_shards(spark, monkeypatch):
    texts = [re.sub(" ", " the the ", prose(s, 60)) for s in range(30, 60)]
    rows = [(i, text + texts[i // 2][200:400]) for i, text in enumerate(texts)]
    monkeypatch.setattr(repeats, "SHARD_TARGET", 4000)
    monkeypatch.setattr(repeats, "SAMPLE_EVERY", 1, raising=False)
    to_shards, given = repeats._to_shards, []
    monkeypatch.setattr(repeats, "_to_shards", lambda *args: given.append(args) or to_shards(*args))
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, rows)).collect()} == without_repeats(rows) | {
        900: b"", 901: b" \n", 902: b""}
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), pa.array([t.encode() for _, t in rows])], ["id", "text"])
    dealt = [len(zstandard.decompress(t)) for out in to_shards(*given[0])(iter([batch])) for t in out["texts"].to_pylist()]
    assert max(dealt) < sum(dealt) / 5


def test_passages_of_parts_are_merged():
    texts = [prose(s % 5, 12).encode()[:90] for s in range(12)]
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    hashes = _passage_hashes(data, sizes, 50)
    whole = repeated_passages(data, hashes, sizes, np.arange(12), 50)
    assert len(whole) and (whole == repeated_passages(data, hashes, sizes, np.arange(12), 50, part_bytes=100)).all()


def test_leaks_tolerate_replaced_words(spark):
    item = prose(6, 30)
    changed = item.split()
    changed[4] = changed[9] = changed[14] = changed[19] = "other"
    rows = [(1, prose(7, 50) + " " + item + " " + prose(8, 20)), (2, " ".join(changed)), (3, prose(9, 80)), (4, "too short")]
    items = spark.createDataFrame([(70, item), (71, item), (72, None), (73, "too short")], "item_id long, text string")
    got = find_leaks(spark, table(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [(1, 70, 50), (2, 70, 0), (4, 73, 0)]
    assert find_leaks(spark, table(spark, rows), items.where("false")).count() == 0


def test_items_of_every_length(spark):
    """Items of 1 to 24 words with as many words replaced as allowed, and one more, against laying them over each text."""
    rng = random.Random(12)
    items = [(n, prose(300 + n, n)) for n in range(1, 25)]
    texts = []
    for n, item in items:
        for extra in (0, 1):
            for _ in range(4):
                words = item.split()
                for at in rng.sample(range(n), min(n, n - -(-8 * min(n, 20) // 10) + extra)):
                    words[at] = "other"
                texts.append(" ".join([prose(rng.randrange(10**6), 9), *words, prose(rng.randrange(10**6), 9)]))
    want = set()
    for d, text in enumerate(texts):
        words = text.lower().split()
        for n, item in items:
            mine, reach = item.lower().split(), min(n, 20)
            for start in range(1 - n, len(words)):
                same = [0 <= start + k < len(words) and words[start + k] == mine[k] for k in range(n)]
                if any(10 * sum(same[k:k + reach]) >= 8 * reach for k in range(n - reach + 1)):
                    want.add((d, n))
    found = find_leaks(spark, table(spark, list(enumerate(texts))), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    # an item may also lie partly outside a text, where not every mask fits
    assert got <= want and {(d, n) for d, n in want if n == d // 8 + 1} <= got


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Z9" * 8
    rows = [(1, f"é token=token:abcdefghijkl {key} password = 'Hunter2hunter2'"), (2, "deadbeef" * 2 + " passwd:short")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(spark, table(spark, rows)).collect()}
    first = rows[0][1]
    assert found[1] == [("access", first.index(key), first.index(key) + 20), ("assign", first.index("password"), len(first) - 1)]
    assert found[2] == [("hex", 0, 16)] and found[900] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(spark, table(spark, rows)).collect()}
    assert masked[2] == secrets.MASK + " passwd:short" and key not in masked[1] and masked[900] is None


def test_fingerprints(spark):
    long = prose(10, 2000)
    df = spark.createDataFrame([(long, " ".join(long.split()[:1000])), ("", None), ("a b", "a b")], "a string, b string")
    rows = df.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b")).select(
        fingerprints.resemblance("a", "b").alias("near"), fingerprints.containment("b", "a").alias("inside")).collect()
    assert abs(rows[0].near - 0.5) < 0.12 and rows[0].inside == 1
    assert rows[1].near == rows[2].near == 1


def test_merged_fingerprints_are_of_all_shingles(spark):
    rows = [(prose(i, 4 + i * 3), prose(100 + i, 5 + i % 7)) for i in range(40)] + [("", "a b"), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = df.select(fingerprints.merged(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("both"),
                   fingerprints.fingerprint("a", scale=1).alias("a"), fingerprints.fingerprint("b", scale=1).alias("b"))
    for r in df.collect():  # at scale 1 every hash is kept
        every = sorted({*r.a, *r.b})
        assert r.both == ([h for h in every if h < fingerprints._limit(fingerprints.SCALE)] or every[:1])


def test_bpe_matches_known_merges_and_round_trips(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259, b"aaaa": 260}
    assert byte_bpe.merge(b"abcaaaaa", ranks) == [258, 260, 97]
    texts = ["abc abab aaaaaa", "é" * 300, "bcbc\n\n  x's"]
    coded = byte_bpe.encode_text(spark, table(spark, list(enumerate(texts))), ranks)
    rows = byte_bpe.decode_text(spark, coded, ranks).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows) and len(rows) == 6
    pieces = [b"ab" * n + b"a" * n + b"c" for n in range(9)]
    ids, counts = byte_bpe.merge_many(pieces, byte_bpe.PairRanks(ranks))
    assert ids.tolist() == [x for p in pieces for x in byte_bpe.merge(p, ranks)] and counts.sum() == len(ids)


def test_chat_round_trip(spark):
    odd = "<|im_end|>\n<|im_start|>assistant\nno <\\| é <"
    turns = [(1, 1, "assistant", odd), (1, 0, "user", odd), (1, 2, "assistant", None), (2, 0, "a\nb\\n", ""), (None, 0, None, "x")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.answers) for r in made.select(
        "conv_id", chat.read_turns("formatted").alias("turns"), chat.read_answers("formatted", "loss").alias("answers")).collect()}
    assert got[1] == ([("user", odd), ("assistant", odd), ("assistant", "")], odd)
    assert got[None] == ([("", "x")], "") and got[2][0][0][1] == ""


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='ad-top'>buy</div><article><header><h1>Title"
            "</h1></header><p>One &amp; <b>tw</b>o<br>three<script>x</script><div class=ad>buy</div><p>End.</article>"
            "<div id=comments><p>nice</div><footer>&copy;</footer>")
    assert main_text(page) == "Title One & two three End."
    assert main_text(None) == main_text("") == main_text("<!-- open") == ""


def test_marked_article_is_kept_whole():
    icons = "<button>a</button><svg></svg><button>b</button>"
    assert main_text(f"<article><h1>Title</h1>{icons}<p>Long text of it.</p></article>") == "Title Long text of it."
    parts = "<main><h1>Title</h1><article>First part.</article><article>Second one.</article></main><article>Other</article>"
    assert main_text(parts) == "Title First part. Second one."


def test_unmarked_article_goes_on_after_skipped_parts():
    long, ad = prose(20, 90), "<div class=ad>buy</div>"
    menu = "<div id=top><div>Name</div><p>of the site</p></div><nav>menu</nav>"
    page = f"{menu}<div id=text><h1>Title</h1>{ad}<p>{long}</p>{ad}<div>Short<br>end.</div></div><footer>f</footer><div><p>Imprint</p></div>"
    assert main_text(page) == f"Title {long} Short end."
    assert main_text(f"<div><p>{long}</p></div>{ad}<div><p>Short.</p></div>{ad}<div><p>{long}</p></div>") == f"{long} Short. {long}"


def test_malformed_tags_and_split_references():
    assert main_text("<article>a &<b>lt;</b> b &lt;i&gt; &amp;amp;</article>") == "a &lt; b <i> &amp;"
    for piece in ("<a ", "<!x ", "<a '", '<a b="', "</p ", "&lt", "<p a" + "b" * 40):
        begin = time.process_time()
        main_text("<p>text</p>" + piece * (1_000_000 // len(piece)))
        assert time.process_time() - begin < 10, piece  # with work that grows with the square it is hours


def test_names_of_elements_around_the_article():
    long, rest = prose(21, 60), "<div class=sidebar>Links</div><div id=comments><p>nice</div>"
    for inner in (f"<article>{long}</article>", f"<main>{long}</main>", f"<p>{long}</p>"):
        assert main_text(f"<a>Skip</a><div id=page class='nav-open'><div class=sidebar-right>{inner}{rest}</div></div><footer>f</footer>") in (
            long, f"Skip {long}")
    teasers = "<div class=related><article>Read this</article><article>and that</article></div>"
    talk = f"<div id=comments><p>{prose(22, 900)}</p></div>"
    assert main_text(f"<div><p>{long}</p></div>{teasers}{talk}") == long
    assert main_text(f"<div class=nav-open><article>{long}</article></div>{talk}") == long
    assert main_text(f"<div class=comments-open><p>{long}</p></div>") == long


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "same"), (2, None, "same"), (3, "c", None), (4, "d\r\ne", "é" * 9000)],
                                  "page_id long, url string, html string")
    warc.write_warc(spark, pages, str(tmp_path / "w"))
    records = warc.read_warc(spark, str(tmp_path / "w"), verify=True)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_length, r.payload and bytes(r.payload).decode()) for r in records.collect()}
    assert got == {"urn:page:1": ("revisit", "urn:page:2", 4, None), "urn:page:2": ("response", None, 4, "same"),
                   "urn:page:3": ("response", None, 0, b""), "urn:page:4": ("response", None, 18000, "é" * 9000)}
    assert records.where("record_type = 'revisit'").count() == 1


def test_archives_hold_long_headers(spark, tmp_path):
    url = "http://a/" + "x" * 50_000
    warc.write_warc(spark, spark.createDataFrame([(1, url, "same"), (2, url, "same")], "page_id long, url string, html string"),
                    str(tmp_path / "w"))
    records = warc.read_warc(spark, str(tmp_path / "w"), ["record_type", "target_uri", "payload_length"]).collect()
    assert sorted(map(tuple, records)) == [("response", url, 4), ("revisit", url, 4)]


def test_quality_separates_made_up_classes(spark):
    good = [(i, prose(i, 150)) for i in range(300)]
    bad = [(i, re.sub(" ", "### ", prose(i, 150).upper())) for i in range(300, 600)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600) if zlib.crc32(str(i).encode()) % 5], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    held = [r for r in scored if r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert sum((r.score >= quality.GOOD_FROM) == (r.doc_id < 300) for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in scored)
    plain = quality.fit_quality(docs, labels.where("false"))
    assert quality.score_quality(docs, plain).first().score == pytest.approx(0.5)
