import random

from snapcount.llm import word_runs

DOC = "doc_id long, text string"


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs found by comparing all words at every lag."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                run = words[start : start + length]
                if not any(run[d:] == run[:-d] for d in range(1, period) if period % d == 0):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    """Made-up words in which groups of 1 to 40 words repeat a few times."""
    words = []
    while rng.random() < 0.8 and len(words) < 500:
        kinds = rng.choice([2, 3, 50])
        root = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 12, 16, 17, 31, 33, 40]))]
        loop = root * rng.choice([1, 1, 2, 4, 5, 7])
        words += loop[: len(loop) - rng.randrange(len(root))]
    return words


def test_blocks_hold_every_run_of_each_text():
    rng = random.Random(5)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randrange(1, 10))]
        got = word_runs.search_block([" ".join(words).encode() for words in texts])
        for words, (n, runs, kept) in zip(texts, got, strict=True):
            assert n == len(words) and runs == every_run(words)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert kept.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_documents_keep_one_period(docs):
    rng = random.Random(6)
    root = [str(rng.random()) for _ in range(3000)]
    rows = [(1, "a b c  " * 4), (2, None), (3, " \n\t"), (4, "x y"), (4, "x y"), (5, "né " * 9), (6, " ".join(["start", *root * 5, "end"]))]
    table = docs([(*r, 1, "x") for r in rows], DOC + ", runs int, n_words string")
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in word_runs.repeated_runs(table).collect())
    assert got == [
        (1, 8, [(0, 8, 2)], "a b c"), (2, 0, [], ""), (3, 0, [], ""), (4, 2, [], "x y"), (4, 2, [], "x y"), (5, 9, [(0, 9, 1)], "né"),
        (6, 15002, [(1, 15000, 3000)], " ".join(["start", *root, "end"])),
    ]
    assert word_runs.repeated_runs(docs([], DOC)).collect() == []
