"""Conversation repair against a plain search over whole edit strings."""

import random

from carelake.llm import conversation_repair as repair
from carelake.llm.conversation_repair import DELETE, INSERT, LACKS, LEADS_TO, REROLE, Repair

# All turns in this file are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(rows):
    """Cost and initials of the best edits, with every candidate spelled out."""

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                after = LACKS[state][1]
                best[after] = min(best.get(after, (10**9, "")), (cost + INSERT, edits + "I"))
        return best

    best = with_inserts({0: (0, "")})
    for initial, fault in rows:
        offers = []
        for state, (cost, edits) in best.items():
            offers.append((state, (cost + DELETE, edits + "D")))
            if fault in (None, "truncated"):
                cut = fault == "truncated"
                offers.append((LACKS[state][1], (cost + REROLE + cut, edits + "R")))
                if initial in LEADS_TO[state]:
                    offers.append((LEADS_TO[state][initial], (cost + cut, edits + "K")))
        best = {}
        for state, offer in offers:
            best[state] = min(best.get(state, offer), offer)
        best = with_inserts(best)
    return min(best[state] for state in (0, 3) if state in best)


def edits_of(rows):
    found, out = Repair(), []
    for row in rows:
        found.add(*row)
        out += found.settled()
    out += found.finish()
    return (out[-1][2] if out else 0), "".join(edit for edit, *_ in out), [place for *_, place in out if place]


def test_edits_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(repair, "SETTLE_ROWS", 8)
    draw = random.Random(5)
    for _ in range(1500):
        rows = [(draw.choice("suuaat"), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 25))]
        cost, edits, places = edits_of(rows)
        assert (cost, edits) == cheapest(rows), rows
        assert places == list(range(1, len(rows) + 1))


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(repair, "HASH_PRIME", 3)
    draw = random.Random(6)
    for _ in range(300):
        rows = [(draw.choice("suat"), draw.choice([None, "truncated", "blank"])) for _ in range(20)]
        assert edits_of(rows)[:2] == cheapest(rows), rows


def test_long_conversations_hold_few_edits():
    found = Repair()
    for i in range(20_000):
        found.add("uat"[i % 3], None)
        found.settled()
        assert found.made <= 2 * repair.SETTLE_ROWS


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "What now?", "x"), (1, 2, "user", "What now?", "x"), (1, 5, "assistant", "Wait for", "x"),
        (2, None, None, None, "x"), (3, 1, "assistant", "Hello.", None), (3, 1, "assistant", "Hello.", None),
        (4, 1, "user", "word " * 50_000 + ".", "x"), (None, 7, "user", "Who?", "x"),
    ]
    faulty = repair.with_faults(spark.createDataFrame(turns, SCHEMA))
    counts = {r.conv_id: tuple(r)[1:] for r in repair.fault_counts(faulty).collect()}
    assert counts == {1: (2, 0, 1, 1, 1), 2: (0, 1, 0, 0, 0), 3: (0, 0, 1, 0, 1), 4: (0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    rows = repair.repaired_turns(faulty, repair.cheapest_edits(faulty)).orderBy("conv_id", "step").collect()
    sound = {c: [(r.edit, r.role, r.text and r.text[:9]) for r in rows if r.conv_id == c] for c in (1, 2, 3, 4, None)}
    assert sound[1] == [("K", "system", "Be brief."), ("K", "user", "What now?"), ("D", None, None), ("K", "assistant", "Wait for")]
    assert sound[2] == [("D", None, None)]
    assert sound[3] == [("I", "user", ""), ("K", "assistant", "Hello."), ("D", None, None)]
    assert sound[4] == [("K", "user", "word word"), ("I", "assistant", "")]
    assert sound[None] == [("K", "user", "Who?"), ("I", "assistant", "")]
    empty = repair.with_faults(spark.createDataFrame([], SCHEMA))
    assert repair.cheapest_edits(empty).count() == 0 and repair.fault_counts(empty).count() == 0
