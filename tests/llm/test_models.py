import os
import random
import zlib

import numpy as np
import pytest

from snapcount.llm import cross_polytope, language_id, packing, page_wrappers, toxic_segments, url_trust, virtual_slots
from tests.llm.conftest import prose

DOC = "doc_id long, text string"


def test_packing_is_a_round_trip():
    rng = random.Random(1)
    lengths = [rng.choice([1, 5, 300, 700, 1024, 5000]) + rng.randrange(9) for _ in range(300)]
    pieces = packing.pack(lengths)
    covered, filled = {}, {}
    for doc, start, n, sequence, offset in sorted(pieces, key=lambda p: (p[0], p[1])):
        assert covered.get(doc, 0) == start and n > 0
        covered[doc] = start + n
        filled.setdefault(sequence, []).append((offset, n))
    assert [covered[i] for i in range(len(lengths))] == lengths
    for parts in filled.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 1024 and end & (end - 1) == 0


def test_packed_documents_keep_every_token(docs):
    rows = [(1, "a b c"), (2, None), (3, ""), (3, ""), (4, prose(2, 3000))]
    got = packing.pack_documents(docs(rows, DOC)).collect()
    assert sum(r.length for r in got) == sum({(r.doc_id, r.doc_tokens): r.doc_tokens for r in got}.values()) + 1
    assert {r.doc_tokens for r in got if r.doc_id in (2, 3)} == {1}


def test_spelled_out_tokens_get_their_own_ids(docs):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that hold the end-of-text marker.
    rows = [(1, "a <|endoftext|> b"), (2, "<|endoftext|><|endoftext|>"), (3, "a <|endoftext| > b"), (4, prose(2, 40))]
    ids = {doc: np.array([*whole.encode(text).ids, packing.END_OF_TEXT], "<u4") for doc, text in rows}
    for r in packing.pack_documents(docs(rows, DOC)).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())


def test_long_runs_of_blanks_are_packed(docs):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_100_000 + "a b", "x" + "\n" * 1_100_000]
    ids = [np.array([*whole.encode(text).ids, packing.END_OF_TEXT], "<u4") for text in texts]
    for r in packing.pack_documents(docs(list(enumerate(texts)), DOC)).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())


def test_slots_balance_and_grow(docs):
    rows = [(i, (i * 37) % 1000 + 1) for i in range(3000)]
    records = docs(rows, "doc_id long, size long")
    records = records.withColumn("virtual_slot", virtual_slots.slot_of(records["doc_id"], 256))
    loads = virtual_slots.slot_loads(records)
    first = virtual_slots.balanced_map(loads, 8, 256)
    placed = virtual_slots.assign(records, first, "doc_id").collect()
    totals, places = [0] * 8, [[] for _ in range(8)]
    for r in placed:
        totals[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(placed) == len(rows) and max(totals) < 1.01 * min(totals)
    assert all(sorted(p) == list(range(len(p))) for p in places)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    new = {r.virtual_slot: r.shard for r in virtual_slots.grown_map(first, loads, 8).collect()}
    assert {new[s] for s in old if new[s] != old[s]} == {8}


def test_languages_are_told_apart(docs):
    rows = [(i, prose(i, 60), "aa") for i in range(20)] + [(i, prose(i, 60)[::-1].translate(str.maketrans("aeiou", "uoaie")), "bb") for i in range(20, 40)]
    filters = language_id.learn_filters(docs(rows, "doc_id long, text string, lang string"))
    more = [(100, prose(77, 80)), (101, None), (102, ""), (103, "12 -- 9"), (104, "Ж")]
    got = {r.doc_id: r for r in language_id.identify(docs(more, DOC), filters).collect()}
    assert got[100].lang_pred == "aa" and all(got[i].lang_pred == "und" for i in (101, 102, 103))
    assert got[104].lang_pred != "und" and all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("languages", [3, 64, 65, 150])
def test_any_number_of_languages(languages):
    rng = np.random.default_rng(2)
    held = {f"l{i:03}": rng.integers(0, 1 << 32, 40) for i in range(languages)}
    filters = language_id.LanguageFilters.build(held, bits=16)
    for i, gram in enumerate(held.values()):
        share = filters.shares(filters.masks(gram), np.zeros(len(gram), int), 1)
        assert share.shape == (1, languages) and share.argmax() == i


def brute_segments(scores):
    """Maximal segments by definition: the best segment, then the same left and right of it."""
    if not any(s > 0 for s in scores):
        return []
    spans = [(a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    a, b = max(spans, key=lambda s: (round(sum(scores[s[0] : s[1] + 1]), 9), s[0] - s[1]))
    return brute_segments(scores[:a]) + [(a, b)] + [(x + b + 1, y + b + 1) for x, y in brute_segments(scores[b + 1 :])]


def test_segments_equal_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(60):
        score = np.where(rng.random(14) < 0.4, rng.random(14) * 3, -0.7)
        at = np.flatnonzero(score > 0)
        got = toxic_segments.segments(at, score[at], gap=0.7)
        assert [(a, b) for a, b, _ in got] == [tuple(map(int, s)) for s in brute_segments(score.tolist())]


def test_toxic_words_are_learned(docs):
    # "grumpf" and "zounds" are made-up insults for this test.
    rows = [(i, prose(i, 50) + (" grumpf and zounds" if i % 3 == 0 else "")) for i in range(150)]
    labels = docs([(i, int(i % 3 == 0)) for i in range(150)] + [(999, 1), (1, None)], "doc_id long, toxic int")
    model = toxic_segments.learn(docs(rows, DOC), labels)
    new = [(200, prose(333, 40) + " grumpf you zounds"), (201, prose(334, 40)), (202, None), (203, "")]
    got = {r.doc_id: r for r in toxic_segments.score_documents(docs(new, DOC), model).collect()}
    assert got[200].score > 0.3 > max(got[i].score for i in (201, 202, 203))
    assert "grumpf" in " ".join(got[200].spans)
    none = toxic_segments.learn(docs(rows, DOC), labels.where("toxic = 0"))
    assert toxic_segments.score_documents(docs(new, DOC), none).where("score > 0.3").count() == 0


def test_neighbours_are_found_with_odd_vectors(docs):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=12).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(9)]
    odd = [(400, None), (401, [0.0] * 12), (402, [None] + [1.0] * 11), (403, [float("nan")] * 12)]
    table = docs(rows + odd, "vec_id long, embedding array<float>")
    got = cross_polytope.nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 7")).collect()
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, found, wanted = np.array([i for i, _ in rows]), 0, 0
    for q in {r.query_id for r in got}:
        score = np.where(ids == q, -9, (x @ x[q if q < 300 else 7]).round(12))
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        own = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
        wanted, found = wanted + 5, found + len(set(best) & set(own))
    assert found >= 0.9 * wanted
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 7] == [300, 301, 302, 303, 304]


@pytest.mark.parametrize("n", [0, 1, 2, 4, 6, 9])
def test_small_tables_give_all_neighbours(docs, n):
    x = np.random.default_rng(n).normal(size=(n, 8)).round(3)
    x[1::2] = -x[: len(x[1::2]) * 2 : 2]  # opposite pairs share no axis
    table = docs([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(cross_polytope.nearest_neighbours(table, table).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert got == {i: sorted({*range(n)} - {i}, key=lambda j: (-unit[i] @ unit[j], j))[:5] for i in range(n) if n > 1}


def test_copies_are_cut_down_before_they_are_ranked_together(docs, monkeypatch):
    plans, stored = {}, cross_polytope.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(cross_polytope, "stored", watched)
    table = docs([(i, [1.0, 2.0]) for i in range(9)], "vec_id long, embedding array<float>")
    cross_polytope.nearest_neighbours(table, table, k=5)
    assert "<= 6)" in plans["surplus-copies"]


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><div class="cookie-bar">ok?</div><nav><a href=/>Home</a></nav>
<article><header><h1>Title {0}</h1></header><p>First &amp; <b>bo</b>ld {0}<p>Second<br>line</article><div id="comments"><p>me too {0}</p></div><p>All rights {1}</p></body>"""


def test_articles_without_side_matter(docs):
    rows = [(i, "https://a.example/x", PAGE.format(i, "kept")) for i in range(6)] + [(10, None, None), (11, "https://b.example/", ""), (12, "x", "plain <i>text</i>")]
    got = {r.page_id: r.text for r in page_wrappers.extract_main_text(docs(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 First & bold 3 Second line"
    assert got[10] == "" and got[11] == "" and got[12] == "plain text"


def page_texts(docs, rows):
    return {r.page_id: r.text for r in page_wrappers.extract_main_text(docs(rows, "page_id long, url string, html string")).collect()}


def test_articles_are_found_without_telling_names(docs):
    links = "".join(f"<li><a href=/{{0}}/{k}>Topic {k} {{0}}</a></li>" for k in range(4))
    page = f"<body><main><div>Welcome to our site</div><ul>{links}</ul><div><h1>Title {{0}}</h1><p>First {{0}}</p><p>Second</p></div></main></body>"
    for start, html in ((0, page), (50, page.replace("main>", "div>"))):
        got = page_texts(docs, [(i, "https://a.example/x", html.format(i)) for i in range(start, start + 12)])
        assert got == {i: f"Title {i} First {i} Second" for i in range(start, start + 12)}


def test_pages_of_other_templates_keep_their_articles(docs):
    rows = [(i, "https://a.example/x", f"<body><div><h1>Title {i}</h1><p>Text {i}</p></div></body>") for i in range(4)]
    rows += [(9, "https://a.example/y", "<body><article><p>Other text</p></article></body>")]
    assert page_texts(docs, rows) == {i: f"Title {i} Text {i}" for i in range(4)} | {9: "Other text"}


def test_copies_of_a_page_are_no_template(docs):
    rows = [(i, "https://a.example/x", f"<body><div class=ad>Buy {i}</div><h1>Title</h1><p>Text</p></body>") for i in range(5)]
    assert page_texts(docs, rows) == dict.fromkeys(range(5), "Title Text")


def test_shared_bylines_and_sources_stay_in_the_article(docs):
    sources = "".join(f"<li><a href=/s{k}>Source {k}</a></li>" for k in range(5))
    for tag, n in (("article", 14), ("div", 6)):
        page = (
            f"<body><div class=menu>Home</div><p>Welcome</p><{tag}><h1>Title {{0}}</h1><p class=by>By the editors</p><p>Text {{0}}</p>"
            f"<ul>{sources}</ul><div class=ad>Buy</div></{tag}><footer>End</footer></body>"
        )
        got = page_texts(docs, [(i, "https://a.example/x", page.format(i)) for i in range(n)])
        listed = " ".join(f"Source {k}" for k in range(5))
        assert got == {i: f"Title {i} By the editors Text {i} {listed}" for i in range(n)}


def test_trust_stops_at_public_suffixes(docs):
    rows = [(1, "http://bad.co.uk/x", ""), (2, "http://innocent.co.uk/", ""), (3, "http://shop.bad.co.uk/", ""), (4, "http://www.bad.com.au/", "")]
    got = url_trust.judge_urls(docs(rows, "page_id long, url string, html string"), [("block", "bad.co.uk/x")])
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_trust_reaches_distant_hosts(docs):
    link = '<a href="http://h{}.net/">next</a>'
    rows = [(i, f"http://h{i}.net/", link.format(i + 1)) for i in range(14)] + [(14, "http://h14.net/bad", None)]
    got = url_trust.judge_urls(docs(rows, "page_id long, url string, html string"), [("block", "h14.net/bad")])
    assert {r.verdict for r in got.collect()} == {"block"}


def test_rules_then_link_trust(docs):
    link = '<a class="x" href="https://{}/p">l</a>'
    rows = [
        (1, "http://Good.org/a", link.format("friend.net")), (2, "http://friend.net/a?x", None), (3, "http://fan.net/", link.format("evil.com")),
        (4, "http://evil.com/bad/1", ""), (5, None, None), (6, "no url", ""), (7, "http://sub.good.org#f", ""),
    ]
    got = url_trust.judge_urls(docs(rows, "page_id long, url string, html string"), [("allow", "org/"), ("block", "evil.com/bad")])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got[1] == ("good.org", "/a", "org/", "allow") and got[4] == ("evil.com", "/bad/1", "evil.com/bad", "block")
    assert got[2] == ("friend.net", "/a", None, "allow") and got[3] == ("fan.net", "/", None, "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][:3] == ("sub.good.org", "", None)


@pytest.mark.parametrize("operator", [language_id.learn_filters, lambda d: packing.pack_documents(d).collect()])
def test_empty_tables(docs, operator):
    operator(docs([], "doc_id long, text string, lang string"))
