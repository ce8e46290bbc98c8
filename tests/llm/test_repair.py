"""Conversation repairs against a search over all edits. All turns are made up for the test."""

import itertools
import re

import pytest

from kapflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits of (role, text) turns by trying them all."""
    seen, paths = set(), [(0, "", ())]
    for role, text in turns:
        blank, repeated = not text.strip(), (role, text) in seen
        seen.add((role, text))
        cut_off = 0 if text.strip()[-1:] in tuple(".!?") else 1
        longer = []
        for cost, audit, out in paths:
            for n in range(3):
                for extra in itertools.product(("user:", "assistant:"), repeat=n):
                    base = (cost + 2 * n, audit + "I" * n, out + extra)
                    longer.append((base[0] + 3, base[1] + "D", base[2]))
                    if not (blank or repeated):
                        longer.append((base[0] + cut_off, base[1] + "K", base[2] + (f"{role}:{text}",)))
                        longer += [(base[0] + 2 + cut_off, base[1] + "R", base[2] + (f"{r}:{text}",)) for r in ("user", "assistant")]
        paths = [p for p in longer if re.fullmatch("s?(ua)*u?", "".join(x[0] for x in p[2]))]
    ends = [(c + 2 * len(e), a + "I" * len(e), o + e) for c, a, o in paths for e in ((), ("user:",), ("assistant:",), ("user:", "assistant:"))]
    return min(e for e in ends if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in e[2])))


CONVERSATIONS = {
    1: [("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "")],
    2: [("system", "Be kind."), ("assistant", "So?"), ("assistant", "So?"), ("user", "Yes.")],
    3: [("assistant", "A."), ("user", "B."), ("system", "C."), ("assistant", "D.")],
    4: [("tool", "x"), (None, "y."), ("user", None)],
    5: [("user", "one."), ("user", "two."), ("user", "three"), ("user", "one.")],
    6: [("system", "Only me.")],
    7: [("user", " "), ("user", "\n")],
    None: [("user", "No id."), ("assistant", "None.")],
}


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(conv, turn, role, text, "old") for conv, turns in CONVERSATIONS.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    plans = repair.plan_repairs(turns)
    out = {conv: [] for conv in CONVERSATIONS}
    for row in repair.apply_repairs(turns, plans).orderBy("place").collect():
        out[row.conv_id].append(f"{row.role}:{row.text}")
    return {r.conv_id: r for r in plans.collect()}, out


def test_edits_are_the_first_of_the_cheapest(repaired):
    plans, out = repaired
    for conv, turns in CONVERSATIONS.items():
        cost, audit, left = search([(r or " ", t or " ") for r, t in turns])
        assert (plans[conv].cost, plans[conv].audit, out[conv]) == (cost, audit, list(left)), conv


def test_faults(repaired):
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for c, r in repaired[0].items()}
    assert faults == {1: (0, 1, 0, 1, 0), 2: (0, 0, 1, 0, 2), 3: (0, 0, 0, 0, 2), 4: (0, 1, 0, 1, 2), 5: (0, 0, 1, 1, 3),
                      6: (0, 0, 0, 0, 0), 7: (0, 2, 0, 0, 1), None: (0, 0, 0, 0, 0)}


def test_long_conversations_in_parts(spark, monkeypatch):
    roles = "suauuaaausuaauuua" * 12
    rows = [(1, 3 * i if i % 50 else None, {"s": "system", "u": "user", "a": "assistant"}[r], f"{i % 90}.", "") for i, r in enumerate(roles)]
    turns = spark.createDataFrame(rows, SCHEMA)

    def result():
        plans = repair.plan_repairs(turns)
        return plans.drop("parts").collect(), repair.apply_repairs(turns, plans).orderBy("place").collect()

    whole = result()
    monkeypatch.setattr(repair, "TURNS_A_PART", 7)
    assert result() == whole
    numbers = {r[1] for r in rows} - {None}
    assert whole[0][0].gaps == max(numbers) - min(numbers) + 1 - len(numbers)
    assert [r.place for r in whole[1]] == list(range(len(whole[1])))
    assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in whole[1]))


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = repair.plan_repairs(turns)
    assert plans.count() == 0 and repair.apply_repairs(turns, plans).count() == 0
