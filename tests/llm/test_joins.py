import random
import re

import pytest

from snapcount.llm import components, line_spread, phrase_index, shingle_join
from tests.llm.conftest import prose

DOC = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {(d, len(s), group[d]) for d, s in sets.items()}


def test_groups_equal_brute_force(docs):
    base = prose(1, 120).split()
    rows = [(i, " ".join([*base[: 3 * i], f"edit{i}", *base[3 * i + 1 :]])) for i in range(1, 30)]
    rows += [(40, prose(3, 200)), (41, prose(3, 200)), (42, prose(3, 200).upper()), (43, prose(4, 6)), (44, prose(4, 6) + " x")]
    rows += [(50, None), (51, ""), (52, " \n\t"), (53, "one two"), (54, "One two"), (55, "É two"), (56, "é two"), (57, "long " * 30_000)]
    got = shingle_join.similarity_groups(docs(rows, DOC)).collect()
    assert {tuple(r) for r in got} == brute_groups(rows)


@pytest.mark.parametrize("shared", [6, 30, 90])
def test_common_passage_with_own_words(docs, shared):
    passage = prose(5, shared)
    rows = [(i, " ".join(f"own{i}w{k}" for k in range(i % 23)) + " " + passage) for i in range(44)]
    rows += [(100 + i, passage + " " + " ".join(f"tail{i % 4}w{k}" for k in range(i))) for i in range(0, 40, 3)]
    got = shingle_join.similarity_groups(docs(rows, DOC)).collect()
    assert {tuple(r) for r in got} == brute_groups(rows)


def test_groups_of_no_documents(docs):
    assert shingle_join.similarity_groups(docs([], DOC)).count() == 0


def test_new_links_merge_groups(docs):
    links = lambda pairs: docs(pairs, "a long, b long")
    groups = components.connected_components(links([(5, 6), (6, 7), (1, 2), (9, 10)]))
    merged = components.merge_components(groups, links([(7, 2), (20, 10), (31, 30), (5, 6)]))
    assert {tuple(r) for r in merged.collect()} == {(1, 1), (2, 1), (5, 1), (6, 1), (7, 1), (9, 9), (10, 9), (20, 9), (30, 30), (31, 30)}
    assert merged.count() == 10


def brute_hits(rows, items, window):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    tokens = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    result = set()
    for doc, text in rows:
        words, hit, ids = tokens(text), set(), set()
        for item, phrase in items:
            p = tokens(phrase)
            w = min(window, len(p))
            for s in range(len(p) - w + 1) if w else ():
                for at in range(len(words) - w + 1):
                    if words[at : at + w] == p[s : s + w]:
                        hit |= set(range(at, at + w))
                        ids.add(str(item))
        result.add((doc, len(words), len(hit), tuple(sorted(ids))))
    return result


def test_phrases_equal_brute_force(docs):
    items = [(1, prose(1, 25)), (2, "Short, one!"), (3, None), (4, "--"), (10, prose(5, 10)), (11, "aa " * 12)]
    rows = [
        (1, f"x; {prose(1, 25)} y"), (2, " ".join(prose(1, 25).split()[4:15])), (3, " ".join(prose(1, 25).split()[4:13])),
        (4, "...short ONE. short one"), (5, None), (6, ""), (7, "aa " * 40), (8, prose(5, 10).upper() + " " + prose(1, 12)), (9, prose(9, 300)),
    ]
    got = phrase_index.contamination(docs(rows, DOC), docs(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got} == brute_hits(rows, items, 10)


def test_proximity_finds_reordered_words(docs):
    items = docs([(1, "quartz violin harbor meadow")], "item_id long, text string")
    rows = [(1, "meadow of quartz by a harbor and a violin"), (2, "quartz " + "filler " * 40 + "violin harbor meadow"), (3, None)]
    got = phrase_index.proximity_matches(docs(rows, DOC), items, span=12).collect()
    assert [tuple(r) for r in got] == [(1, 1)]


@pytest.mark.parametrize("sites", [3, 6])
def test_widespread_lines_stay_once(docs, sites):
    rows = [(i, f"own {i}\n shared line \n\nlast {i}", f"s{i % sites}") for i in range(12)] + [(20, None, "s1"), (21, "", None), (22, "shared line", "s0")]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_spread.remove_widespread_lines(docs(rows), min_sites=5).collect()}
    assert len(got) == len(rows)
    assert got[0] == (rows[0][1], 0) and got[20] == (None, 0) and got[21] == ("", 0)
    common = sites >= 5
    assert got[5] == (("own 5\n\nlast 5", 1) if common else (rows[5][1], 0))
    assert got[22] == (("", 1) if common else ("shared line", 0))


def test_long_lines_need_two_sites(docs):
    long, short, same_site = prose(1, 51), prose(2, 50), prose(3, 60)
    rows = [(i, f"{long}\n{short}\nown {i}", f"s{i}") for i in range(3)] + [(i, f"{same_site}\nown {i}", "s1") for i in (5, 6)]
    got = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(docs(rows)).collect()}
    assert got == {0: rows[0][1], 1: f"{short}\nown 1", 2: f"{short}\nown 2", 5: rows[3][1], 6: rows[4][1]}


def test_widespread_lines_against_counting(docs):
    rng = random.Random(8)
    lines = [f"line {i}" for i in range(30)] + [prose(i, 60) for i in range(5)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12))), f"s{rng.randrange(9)}", "a", 1, 2) for i in range(60)]
    columns = "doc_id long, text string, source string, drop string, doc int, n_lines_removed int"
    sites, first = {}, {}
    for doc, text, site, *_ in rows:
        for line in filter(str.strip, text.split("\n")):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, doc)
    got = line_spread.remove_widespread_lines(docs(rows, columns), min_sites=7)
    assert got.columns == [c.split()[0] for c in columns.split(", ")]
    for r in got.collect():
        whole = rows[r.doc_id][1].split("\n")
        kept = [x for x in whole if x not in first or first[x] == r.doc_id or len(sites[x]) < (2 if len(x.split()) > 50 else 7)]
        assert (r.text, r.n_lines_removed, r.drop, r.doc) == ("\n".join(kept), len(whole) - len(kept), "a", 1)
    assert line_spread.remove_widespread_lines(docs([], columns)).collect() == []
