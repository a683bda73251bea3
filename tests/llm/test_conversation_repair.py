"""Repairs of made-up conversations, against trying all edits."""

import hashlib
import random
from itertools import product

from workforce.llm.conversation_repair import cheapest_edits, repair_conversations, repair_summaries

SCHEMA = "conv_id long, turn long, role string, text string, fault int, edit int"


def plain(codes):
    """The least cost and edits, from the best ways to every role after every turn."""

    def with_inserts(best):
        for last in ("", "s", "a", "u", "a", "u"):
            if last in best:
                cost, edits = best[last]
                after = "a" if last == "u" else "u"
                best[after] = min(best.get(after, (99999, "")), (cost + 3, edits + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for code in codes:
        new = {}
        for last, (cost, edits) in best.items():
            ways = [(last, 4, "D")]
            if code != "-":
                extra = 3 * code.isupper()
                ways.append(("a" if last == "u" else "u", 3 + extra, "R"))
                if code.lower() in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    ways.append((code.lower(), extra, "K"))
            for after, step, edit in ways:
                new[after] = min(new.get(after, (99999, "")), (cost + step, edits + edit))
        best = with_inserts(new)
    return min(best[last] for last in ("", "a") if last in best)


def test_edits_are_the_cheapest_and_least():
    for size in range(5):
        for codes in product("-suaxSUAX", repeat=size):
            assert cheapest_edits("".join(codes)) == plain(codes), codes
    rng = random.Random(1)
    for size in (10, 30, 60):
        for _ in range(100):
            codes = "".join(rng.choices("ua-sxUASX", (9, 9, 1, 1, 1, 1, 1, 1, 1), k=size))
            assert cheapest_edits(codes) == plain(codes), codes
    assert cheapest_edits("ua" * 20_000 + "u") == (3, "K" * 40_001 + "I")


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 5, "user", "What"), (2, 5, "user", "What"), (2, 9, "bot", "So?"), (2, None, "user", " \t"),
        (3, None, None, None), (4, 0, "assistant", ""), (None, 3, "user", "x" * 100_000 + "."), (5, 1, "user", "é?"), (5, 1, "assistant", "漢字."),
    ]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + [(1, 1, "user", "Hi!")]], SCHEMA).repartition(4)
    edits = repair_conversations(table)
    found = {r.conv_id: tuple(r)[1:] for r in repair_summaries(edits).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1] == (0, 0, 1, 0, 1, 4, "KKDK", digest("system:Be brief.\nuser:Hi!\nassistant:Hello. \n"))
    assert found[2] == (3, 1, 1, 1, 3, 14, "DKDR", digest("user:What\nassistant:So?"))
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", digest("")) and found[4][6] == "D"
    assert found[None][:7] == (0, 0, 0, 0, 0, 3, "KI") and found[5][4] == 0
    kept = [(r.role, r.text) for r in edits.filter("conv_id = 2 and role is not null").orderBy("position").collect()]
    assert kept == [("user", "What"), ("assistant", "So?")]
    assert repair_summaries(repair_conversations(table.limit(0))).collect() == []
