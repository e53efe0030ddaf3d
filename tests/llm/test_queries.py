"""The corpus jobs and the pipeline over whole tables, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from snapcount.llm import queries
from snapcount.sources.tables import read_table
from tests.llm.conftest import WORDS


def held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def words(text) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_contamination_equals_a_search_of_every_window(spark, small):
    items = {}
    for r in read_table(spark, small, "benchmark").collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            items.setdefault(tuple(w[i : i + 10]), set()).add(str(r.item_id))
    sizes = sorted({len(window) for window in items})
    texts = {r.doc_id: r.text for r in read_table(spark, small, "documents").collect()}
    n_contaminated = 0
    for r in queries.benchmark_contamination(spark, small).collect():
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in items:
                    hit.update(range(i, i + size))
                    found |= items[tuple(w[i : i + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(found), digest, bool(hit))
        n_contaminated += r.contaminated
    assert n_contaminated


def test_shards_hold_nearly_equal_bytes_in_gapless_slots(spark, medium):
    rows = queries.shard_documents(spark, medium).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, medium, "documents").collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= 0.1 * sum(loads) / 8
    for s in range(8):
        places = sorted(r.slot for r in rows if r.shard == s)
        assert places == list(range(len(places)))


def test_languages_of_held_out_documents(spark, medium):
    langs = {r.doc_id: r.lang for r in read_table(spark, medium, "documents").collect()}
    rows = queries.identify_languages(spark, medium).collect()
    assert len(rows) == len(langs) and all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and langs[r.doc_id] is not None and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in judged) >= 0.95 * len(judged) > 0


def test_toxicity_scores_decide_predictions(spark, medium):
    rows = queries.score_toxicity(spark, medium).collect()
    assert all(r.held_out == held_out(r.doc_id) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    toxic = {r.doc_id: r.toxic for r in read_table(spark, medium, "labels").collect()}
    clean = [r for r in rows if r.held_out and toxic.get(r.doc_id) == 0]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def story(seed: int, n: int) -> str:
    """Made-up text of n words in lines of ten; every seed gives another text."""
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(min(10, n - i))) for i in range(0, n, 10))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: clean ones, near copies of one line's difference, insults, a benchmark passage, odd texts."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, story(i, 80)) for i in range(60)]
    rows += [(100 + i, story(i, 80) + " more") for i in range(5)]
    rows += [(200 + i, story(70 + i, 60) + " grumpf and zounds you") for i in range(20)]
    rows += [(300, story(95, 30) + " " + story(900, 20)), (400, None), (401, ""), (402, "one")]
    table = [(i, text, "xx", f"site{i % 7}", len(text or "")) for i, text in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 215)) for i, _ in rows if i < 215]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", story(900, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_own_documents(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, corpus)
        assert left.columns == docs.columns
        gone[name] = {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()}
    assert gone == {
        "toxicity": set(range(200, 220)), "line dedup": set(), "near copies": {100, 101, 102, 103, 104}, "benchmark decontamination": {300},
    }


def test_pipeline_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in pieces} == {*range(60), 400, 401, 402}


def test_pipeline_of_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
