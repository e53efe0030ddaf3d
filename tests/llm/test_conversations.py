import random

from pyspark.sql import functions as F

from snapcount.llm import chat_windows, turn_repair

TURN = "conv_id long, turn long, role string, text string"
# Made-up pieces of text that spell out control strings, whole or nearly.
PIECES = ["</s>", "[INST]", "\\", "<|user|>", "|>\n", "<\\/s>", "<<SYS>>", "<", "|", "a b c ", "\n", "é", "</s>\n", "[\\\\/INST]", "$1"]


def chats(rng: random.Random) -> list[tuple]:
    """Made-up conversations of 1 to 40 turns with nulls."""
    rows = []
    for conv in range(40):
        for turn in range(rng.choice([1, 2, 5, 40])):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = "".join(rng.choice(PIECES) for _ in range(rng.choice([0, 3, 20, 200])))
            rows.append((conv, turn if rng.random() > 0.02 else None, role if rng.random() > 0.02 else None, text if rng.random() > 0.05 else None))
    return rows


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """``(role, text)`` of each conversation's rows."""
    read = {}
    for conv, _, _, role, text in sorted((c, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows):
        read.setdefault(conv, []).append((role, text))
    return read


def test_windows_read_back_and_keep_to_their_budget(docs):
    rows = chats(random.Random(1))
    budget, history = 300, 80
    formatted = chat_windows.format_windows(docs([(*r, 0, 0) for r in rows], TURN + ", window int, place int"), budget, history)
    windows = {}
    for r in chat_windows.read_turns(formatted).orderBy("conv_id", "window").collect():
        windows.setdefault(r.conv_id, []).append(r)
    for conv, said in in_order(rows).items():
        size = [-(-len(text.encode()) // 4) + chat_windows.TURN_TOKENS for _, text in said]
        assert [(t.role, t.text) for w in windows[conv] for t in w.turns] == said
        assert [t for w in windows[conv] for t in w.targets] == [text for role, text in said if role == "assistant"]
        head, done = int(said[0][0] == "system"), 0
        for w in windows[conv]:
            assert w.text.count(chat_windows.END) == w.n_new + w.n_repeated and w.text.startswith("<|system|>") >= head
            repeated = w.n_repeated - (head if done else 0)
            shown = size[done - repeated : done + w.n_new]
            assert sum(shown[:repeated]) <= history
            # Every turn that fits into the history limit is repeated.
            before = done - repeated - 1
            assert not done or len(windows[conv]) == 1 or before < head or sum(size[before:done]) > history
            assert sum(shown) + (size[0] if head and done else 0) <= budget or w.n_new == 1
            done += w.n_new
    assert chat_windows.format_windows(docs([], TURN)).collect() == []


def test_escaping_is_reversible(docs):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["<", "/", "s", ">", "|", "\\", "[", "INST", "]", "<SYS>>"]) for _ in range(9)) for _ in range(4000)]
    once = docs([(0, t) for t in texts], "id int, text string").withColumn("safe", chat_windows.escaped(F.col("text")))
    for r in once.withColumn("back", chat_windows.unescaped(F.col("safe"))).collect():
        assert r.back == r.text
        assert not any(mark in r.safe for mark in ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def cheapest_by_table(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and text by relaxing every edit until nothing changes."""
    best = {(len(roles), last): (0, "") for last in turn_repair.ENDS}
    changed = True
    while changed:
        changed = False
        for row in range(len(roles), -1, -1):
            for last in turn_repair.FOLLOWS:
                for edit, cost, after in turn_repair.edits_from((row, last), roles, faults):
                    if after in best and (best[after][0] + cost, edit + best[after][1]) < best.get((row, last), (1 << 30,)):
                        best[row, last] = best[after][0] + cost, edit + best[after][1]
                        changed = True
    return best[0, ""]


def test_searches_meet_at_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(3000):
        n = rng.randrange(10)
        roles, faults = "".join(rng.choices("suaua-", k=n)), "".join(rng.choices("....bdt", k=n))
        assert turn_repair.cheapest_edits(roles, faults) == cheapest_by_table(roles, faults)


def test_conversations_are_repaired(docs):
    # Made-up conversations with one kind of damage each.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes! \n"),
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 6, "assistant", "cut"),
        (3, None, None, None), (3, 1, "assistant", " \t"),
        (4, 0, "system", "S."), (4, 1, "user", "A."), (4, 2, "user", "B."), (4, 3, "tool", "C."),
    ]
    table = docs([(*r, "x", "y") for r in rows], TURN + ", rows string, plan string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for c, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 2, 6, "KKIKR"),
    }
    assert [tuple(t) for t in got[4].turns] == [("system", "S."), ("user", "A."), ("assistant", ""), ("user", "B."), ("assistant", "C.")]
    assert got[3].turns == [] and turn_repair.repair_conversations(docs([], TURN)).collect() == []
