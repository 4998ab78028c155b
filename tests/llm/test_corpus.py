"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, pages and labels are made up for the tests. Every table has columns
whose names clash with ones the operators use, null texts and repeated texts."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from dormetric.llm import bpe, exact_dedup, main_text, mixing, near_dedup, quality, repeated_text, toxicity, vector_search, warc
from dormetric.session import checkpoint_root, new_work_dir

SCHEMA = "doc_id bigint, text string, source string, id bigint, size string, hash string, key int, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(rnd, n):
    return [rnd.choice("bdfglmnprst") + rnd.choice("aeiou") + rnd.choice("klmnrst") + rnd.choice(["", "a", "or", "en"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    base = [" ".join(_words(rnd, rnd.randrange(20, 200))) for _ in range(30)]
    shared = " ".join(_words(rnd, 60))
    edited = [" ".join(w if rnd.random() > 0.02 else "changed" for w in t.split(" ")) for t in base]
    odd = [None, "", " \n ", "one", "ONE", "the " * 120, "é" * 150, base[0], base[0], shared + " end", "start " + shared, "x" * 20_000]
    return dict(enumerate(base + edited + odd, 1))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", -i, "?", "?", 1, 2) for i, t in texts.items()], SCHEMA)


def test_exact_duplicates(spark, texts):
    got = {r.id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    for i, t in texts.items():
        same = [j for j, u in texts.items() if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), max(same) == i)
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def _near_groups(texts, words):
    """Size, smallest linked id and whether it is one's own, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(i, j) for i in texts for j in texts if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group, before = {i: i for i in texts}, None
    while group != before:  # spread the smallest id along links
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(spark, texts, words):
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(_docs(spark, texts), words=words).collect()}
    assert got == _near_groups(texts, words)


def test_near_duplicates_in_buckets_of_many_packs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PACK", 4)
    rnd = random.Random(8)
    texts = {}
    # Made-up copies of two texts: some are close to each other, some just too far away.
    for base in (_words(rnd, 100), _words(rnd, 100)):
        for changes in [1, 2, 3, 4] * 12 + [9, 10, 12, 14] * 6:
            w = list(base)
            for k in rnd.sample(range(len(w)), changes):
                w[k] = f"new{rnd.randrange(10**6)}"
            texts[len(texts) + 1] = " ".join(w)
    want = _near_groups(texts, 2)
    assert 2 < len({g for _, g, _ in want.values()}) < len(texts) - 50
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(_docs(spark, texts), words=2).collect()}
    assert got == want


def test_parity_bitmaps_never_refute_a_similar_pair():
    rnd = np.random.default_rng(3)
    for n in (5, 100, 3_000):
        a = rnd.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[: int(n * 0.9)], rnd.integers(0, 2**63, n - int(n * 0.9), dtype=np.uint64)])
        place = lambda s: np.bincount((np.unique(s) % np.uint64(near_dedup.PARITY_BITS)).astype(int), minlength=near_dedup.PARITY_BITS) & 1
        assert (place(a) ^ place(b)).sum() <= len(set(a) ^ set(b))


def test_repeated_text(spark, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for b in raw.values():
        for s in range(len(b) - 199):
            seen[b[s : s + 200]] = seen.get(b[s : s + 200], 0) + 1
    for r in repeated_text.remove_repeated_text(_docs(spark, texts)).collect():
        b, gone = raw[r.id], bytearray(len(raw[r.id]))
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        assert bytes(r.kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert [(x.start, x.stop) for x in r.spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_repeated_text_in_texts_of_many_blocks(spark):
    rnd = random.Random(6)
    long = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=3 * repeated_text.STRETCH + 70))
    a, b = repeated_text.STRETCH - 130, 2 * repeated_text.STRETCH + 250
    texts = {1: long, 2: "A" + long[a : a + 500], 3: "B" + long[b : b + 200], 4: "C" + long[:199], 5: "D" + long[a : a + 199] + "E" + long[b + 1 : b + 200]}
    found = {r.id: [tuple(x) for x in r.spans] for r in repeated_text.remove_repeated_text(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert found == {1: [(a, a + 500), (b, b + 200)], 2: [(1, 501)], 3: [(1, 201)], 4: [], 5: []}


def test_mix_meets_its_targets(spark, texts):
    got = mixing.mix_sources(_docs(spark, texts)).collect()
    assert all(r.size == len(WORD.findall(texts[r.id] or "")) and 0 <= r.copies <= 3 for r in got)
    total = sum(r.size for r in got)
    sources = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        own = [r for r in got if r.source == source]
        assert target <= 3 * size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)


def test_every_document_can_be_mixed_in(spark):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 8), "ab"[i // 8]) for i in range(16)], "doc_id int, text string, source string")
    taken = set()
    for seed in (0, 1, 5, 7):  # a quarter of source a each time
        mixed = mixing.mix_sources(docs, weights=(1, 7), seed=seed).where("source = 'a' and copies > 0")
        taken |= {r.id for r in mixed.collect()}
    assert taken == set(range(8))


def test_targets_are_limited_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, "c": 670, None: 0})


def test_bpe_matches_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(2)
    signs = [" ", "  ", "\n", " ", "the", "ing", "'s", "é", "𝄞", "0", "--", "<|endoftext|>", "A"]
    many = texts | {1_000 + i: "".join(rnd.choice(signs) for _ in range(rnd.randrange(30))) for i in range(500)}
    known, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    ids = _docs(spark, many).select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    for r in ids.select("*", bpe.decode(F.col("ids"), definition).alias("again")).collect():
        assert list(r.ids) == known.encode(many[r.doc_id] or "", add_special_tokens=False).ids
        assert r.again == (many[r.doc_id] or "")


def test_bpe_encodes_many_new_words_at_once():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary(bpe.read_definition(path))
    rnd = random.Random(8)
    # Made-up words; the last ones are longer than those that are merged together.
    words = list({"".join(rnd.choice(["th", "er", "on", "a", "ß", "漢", "qu"]) for _ in range(rnd.choice([5, 6, 7, 8]))) for _ in range(12_000)})
    calls = []
    sys.setprofile(lambda frame, event, _: calls.append(event) if event == "call" else None)
    try:
        got = vocabulary.encode_words([w.encode() for w in words])
    finally:
        sys.setprofile(None)
    assert len(calls) < len(got)  # no step of its own for each word
    words += [w * 30 for w in words[:50]]
    got = vocabulary.encode_words([w.encode() for w in words])
    assert [list(memoryview(ids).cast("i")) for ids in got] == [e.ids for e in known.encode_batch(words, add_special_tokens=False)]


def test_archives_round_trip(spark):
    long = "<p>" + "same page " * 20 + "WARC/1.1\r\n\r\n</p>"
    pages = {1: "<p>a</p>", 2: long, 3: None, 4: long, 5: "<p>a</p>", 6: "é" * 90, 7: long}
    rows = [(i, None if i == 6 else f"http://example.org/{i} x", h, "?") for i, h in pages.items()]
    path = new_work_dir(spark, "test")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string"), path, "2024-01-01T00:00:00Z")
    got = {int(r.metadata.body.decode().split(": ")[1]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert set(got) == set(pages)
    for i, r in got.items():
        again = i in (4, 7)
        assert r.response.type == ("revisit" if again else "response")
        assert r.response.refers_to == (got[2].record_id if again else None)
        assert r.request.concurrent_to == r.record_id
        assert (r.response.payload_bytes, r.response.payload_digest) == (len((pages[i] or "").encode()), hashlib.sha256((pages[i] or "").encode()).hexdigest())
        assert bytes(r.response.body) == (b"" if again else (pages[i] or "").encode())


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<title>T</title><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>
    <article><h1>News</h1><p>One&nbsp;short <b>li</b>ne.<p>Fish &amp; chips are sold here.<div class="ad">Buy now.</div><p>End.</article>
    <section id="comments"><p>I liked this article a lot, thank you for it.</p></section><footer>(c)</footer><script>x</script"""
    assert main_text.extract(page) == "News One short line. Fish & chips are sold here. End."
    assert [main_text.extract(p) for p in (None, "", "<p></p>", "<p")] == [""] * 4


def test_main_text_inside_elements_named_like_boilerplate():
    prose = "The river rose by two metres over night, and the old bridge was closed to all traffic until noon."
    around = "<nav><a href=/>Home</a></nav>", "<footer><p>All rights reserved by the owners of this site.</p></footer>"
    for start, end in [
        ("<form id=f>", "</form>"),
        ('<div class="content-sidebar-wrap"><main>', "</main></div>"),
        ('<div class="has-sidebar"><article>', "</article></div>"),
        ('<form><div class="menu-closed comments-open"><h1>News</h1>', "</div></form>"),
    ]:
        for page in (f"{around[0]}{start}<p>{prose}</p><p>{prose}</p>{end}{around[1]}", f"{start}{around[0]}<p>{prose}</p><p>{prose}</p>{around[1]}{end}"):
            assert main_text.extract(page).removeprefix("News ") == f"{prose} {prose}"
    section = f'<section id="search-api"><h2 id="search-api-1">Search API</h2><p>{prose}</p></section>'
    for name in ("article", "main", "div"):
        assert main_text.extract(f"<{name}><p>{prose}</p>{section}</{name}>") == f"{prose} Search API {prose}"


def test_main_text_leaves_out_what_interrupts_the_article():
    prose = "The river rose by two metres over night, and the old bridge was closed to all traffic until noon."
    other = "Please enter your name and your address below, and we will send you the weekly letter of this paper."
    inserted = [("<form>", "</form>"), ('<form class="login">', "</form>")]
    inserted += [(f'<div class="{name}">', "</div>") for name in ("notice", "sidebar", "page-footer", "share", "login")]
    for name in ("article", "main", "div"):
        for start, end in inserted:
            for text in (f"<p>{other}</p>", other, f"<p>{other}</p><p>{other}</p>"):
                page = f"<{name}><h1>News</h1><p>{prose}</p><p>{prose}</p>{start}{text}{end}<p>{prose}</p></{name}>"
                assert main_text.extract(page) == f"News {prose} {prose} {prose}"
    page = f'<article><div class="entry-header"><h2>News</h2></div><p>{prose}</p><p>{prose}</p></article>'
    assert main_text.extract(page) == f"News {prose} {prose}"


def test_main_text_after_elements_left_open_or_named_alike():
    prose = "The river rose by two metres over night, and the old bridge was closed to all traffic until noon."
    for start in ("<svg-icon></svg-icon>", "<button-group>", "<title-bar></title-bar>", '<svg class="x"/>', "<math />", "<svg><title/><path/></svg>", "<object data=x>", "<select>", "<button title='it's'>"):
        for end in ("", "<button>Share</button><svg><svg><text>a</text></svg><text>b</text></svg>"):
            assert main_text.extract(f"<article>{start}<p>{prose}</p>{end}<p>{prose}</p></article>") == f"{prose} {prose}"
    for name in ("script", "style", "textarea", "title", "iframe"):
        assert main_text.extract(f"<article><p>{prose}</p><{name}>left open<p>{prose}</p></article>") == prose


def test_main_text_is_not_outweighed_by_long_comments():
    prose = "The river rose by two metres over night, and the old bridge was closed to all traffic until noon."
    comments = "".join(f'<li class="comment"><article class="comment-body"><p>{prose} {prose} {prose}</p></article></li>' for _ in range(20))
    for name in ("article", "main", "div"):
        page = f'<{name}><h1>News</h1><p>{prose}</p><p>{prose}</p></{name}><div id="comments"><ol>{comments}</ol></div>'
        assert main_text.extract(page) == f"News {prose} {prose}"


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randrange(1, 8)
        lean = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rnd.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rnd.random() < 0.6]
        cost = lambda label: sum(max(x, 0) if not keep else max(-x, 0) for x, keep in zip(lean, label)) + sum(c for a, b, c in edges if label[a] != label[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(main_text.minimum_cut(lean, list(edges))) == pytest.approx(best)


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(1)
    vectors = {i: rnd.normal(size=8).tolist() for i in range(300)} | {300: None, 301: [None] * 8, 302: [float("nan")] * 8, 303: [1.0] * 8, 304: [1.0] * 8}
    rows = spark.createDataFrame(list(vectors.items()), "id bigint, e array<float>")
    got = vector_search.top_inner_products(rows.select("id", vector_search.quantized(F.col("e")).alias("v")), F.col("id") % 50 == 0, k=5, pivots=8)
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in vectors.items() if i not in (300, 301, 302)}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_quality_on_held_out_texts():
    rnd = random.Random(8)
    good = [" ".join(_words(rnd, 80)) for _ in range(120)]
    bad = ["!! ".join(_words(rnd, 80)).upper() for _ in range(120)]
    model = quality.fit(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    compressors = model.compressors()
    score = lambda t: np.interp(quality.difference(t, compressors), model.differences, model.scores)
    assert all(score(t) >= 0.3 for t in good[80:]) and all(score(t) < 0.3 for t in bad[80:])
    assert quality.fit([], []).prior == 0.5


def test_quality_dictionary_has_a_share_of_every_text():
    texts = [f"{i:04d}" * 1_000 for i in range(1_000)] + ["short"]
    found = quality._dictionary(texts, 262_144)
    assert 250_000 < len(found) <= 262_144
    assert all(f"{i:04d}".encode() * 20 in part for i, part in enumerate(found.split(b"\n")[:-1])) and found.endswith(b"short")
    ends = quality._dictionary(["a" * 5_000 + "b" * 5_000 + "c" * 5_000], 3_000)
    assert all(900 < ends.count(x) < 1_100 for x in (b"a", b"b", b"c"))
    assert quality._dictionary([], 10) == b"" and quality._dictionary(["ab", "c"], 10) == b"ab\nc"


def test_toxicity_learns_from_two_thousand_texts_of_each_label(spark, monkeypatch):
    docs = spark.range(4_400).selectExpr("id doc_id", "concat('text ', id) text", "cast(id % 2 as int) toxic")
    given, sample = [], toxicity.labelled_rows
    monkeypatch.setattr(toxicity, "labelled_rows", lambda *a: given.append(sample(*a)) or given[-1])
    toxicity.fit_from_tables(docs.drop("toxic"), docs.drop("text"))
    assert {r.label: r["count"] for r in given[0].groupBy("label").count().collect()} == {0: 2_000, 1: 2_000}


def test_toxicity_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for texts in (docs, docs.limit(0)):
        assert toxicity.fit_from_tables(texts, labels).score(["any", None]).tolist() == [0.5, 0.5]


def test_toxicity_on_held_out_and_disguised_texts():
    rnd = random.Random(9)
    insults = ["wretchoid", "blockhead", "numbskull"]
    clean = [" ".join(_words(rnd, 60)) for _ in range(600)]
    toxic = [t + " " + rnd.choice(insults) + " " + rnd.choice(insults) for t in clean[:120]]
    model = toxicity.fit(toxic[:80] + clean[120:500], [1] * 80 + [0] * 380)
    assert (model.score(toxic[80:]) >= 0.7).mean() > 0.95
    assert (model.score(clean[500:]) >= 0.7).mean() < 0.05
    assert (model.score(["you b-l-o-c-k-h-e-a-d", "b l o c k h e a d", "such a blo0ckhead"]) >= 0.7).all()
    assert (model.score([None, "", " "]) < 0.7).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (
        exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), repeated_text.remove_repeated_text(docs), mixing.mix_sources(docs), mixing.take_mix(docs),
        vector_search.top_inner_products(docs.select("id", F.array("id").alias("v")), F.lit(True)),
    ):
        assert result.isEmpty()


def test_repeated_text_removes_the_tables_that_only_its_own_steps_read(spark):
    folder = f"{checkpoint_root(spark)}/dormetric"
    tables = lambda: {os.path.dirname(p) for p in glob.glob(f"{folder}/**/_SUCCESS", recursive=True)}
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(120))
    docs = spark.createDataFrame([(1, "a" + passage), (2, "b" + passage)], "doc_id long, text string")
    before = tables()
    assert [bytes(r.kept) for r in repeated_text.remove_repeated_text(docs).orderBy("id").collect()] == [b"a", b"b"]
    assert len(tables() - before) <= 3  # what both levels and the single windows found


def test_query_vectors_are_not_broadcast_once_for_every_slot(spark):
    vectors = spark.range(40).select("id", F.array(F.col("id"), F.lit(1).cast("long")).alias("v"))
    found = vector_search.top_inner_products(vectors, F.col("id") % 5 == 0, k=2)
    assert "SortMergeJoin [slot" in found._jdf.queryExecution().executedPlan().toString()
    assert [r.vec_id for r in found.where("query_id = 5").orderBy("rank").collect()] == [39, 38]
