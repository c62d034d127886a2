"""Greedy string tiling against a plain search, and items that are too short for a tile."""

import random

import pytest

from laneway.llm.decontamination import drop_contaminated, find_contamination

DOC, ITEM = "doc_id long, text string", "item_id long, text string"


def _covered(document: list[str], item: list[str], tile: int) -> tuple[float, int, int]:
    """Mark the longest common run of unmarked words (the first of equals) until none has ``tile`` words."""
    used_p, used_q, found = set(), set(), []
    while True:
        best = (0, 0, 0)
        for p in range(len(document)):
            for q in range(len(item)):
                n = 0
                while p + n < len(document) and q + n < len(item) and document[p + n] == item[q + n] and p + n not in used_p and q + n not in used_q:
                    n += 1
                best = max(best, (n, -p, -q))
        size, p, q = best[0], -best[1], -best[2]
        if size < tile:
            return sum(found) / len(item), len(found), max(found, default=0)
        found.append(size)
        used_p.update(range(p, p + size))
        used_q.update(range(q, q + size))


def test_equals_a_plain_tiling(spark):
    chance = random.Random(3)
    items = [[chance.choice("abcdef") for _ in range(chance.randrange(5, 25))] for _ in range(8)]
    docs = []
    for _ in range(40):
        words = [chance.choice("abcdefgh") for _ in range(chance.randrange(25))]
        for _ in range(chance.randrange(3)):  # parts of items, in any order
            item = chance.choice(items)
            at, to = sorted(chance.sample(range(len(item) + 1), 2))
            place = chance.randrange(len(words) + 1)
            words[place:place] = item[at:to]
        docs.append(words)
    got = find_contamination(
        spark.createDataFrame([(n, chance.choice([" ", ", ", "\n"]).join(w).upper()) for n, w in enumerate(docs)], DOC).repartition(3),
        spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)], ITEM), tile=3, coverage=0.5)
    want = {(d, i): found for d, doc in enumerate(docs) for i, item in enumerate(items) if (found := _covered(doc, item, 3))[0] >= 0.5}
    assert {(r.doc_id, r.item_id): (r.coverage, r.n_tiles, r.longest_tile) for r in got.collect()} == {k: pytest.approx(v) for k, v in want.items()}
    assert len(want) > 10


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai = "收费站在下一个出口之前", "ด่านเก็บเงินอยู่ข้างหน้า"
    items = [(0, "Pay here"), (1, "exit"), (2, chinese), (3, thai), (4, "one two three\nfour"), (5, "..."), (6, None), (7, "出口"), (8, "exit")]
    docs = [(0, "pay here."), (1, "Drivers pay here and leave by the exit."), (2, "first\r\n EXIT!\nlast"), (3, "如果" + chinese + "，请准备好"), (4, "x" + thai), (5, "One two, three four"),
            (6, ""), (7, None), (8, "..."), (9, "下一个出口"), (10, "路\n出口\n"), (11, "收费"), (None, "exit")]
    corpus, benchmark = spark.createDataFrame(docs, DOC).coalesce(1), spark.createDataFrame(items, ITEM)
    found = {(r.doc_id, r.item_id) for r in find_contamination(corpus, benchmark).collect()}
    assert found == {(0, 0), (2, 1), (2, 8), (3, 2), (4, 3), (5, 4), (10, 7), (None, 1), (None, 8)}
    assert {r.doc_id for r in drop_contaminated(corpus, benchmark).collect()} == {1, 6, 7, 8, 9, 11}
