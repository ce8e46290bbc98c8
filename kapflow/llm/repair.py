"""Repair of broken conversations with the fewest edits.

A conversation is sound if its turns are an optional system turn and then pairs of a user's and an assistant's
turn. Turns can be kept (K), given another role (R), deleted (D), and empty ones inserted (I). What is left to
pay from a turn on depends only on the role before it. These costs are computed from the last turn
back, but stored only at every square root of the length. Walking forward, each stretch in between is
computed again, and of the cheapest edits the first in ASCII order are taken.
"""

from __future__ import annotations

from functools import cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kapflow.llm.words import SPACES

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SOUND_PAIRS = {"su", "ua", "au"}
# States: nothing yet, behind a system turn, behind a user's, behind an assistant's. The role that each of them expects.
EXPECTED = "uuau"
BEHIND = {"s": 1, "u": 2, "a": 3}
NAMES = {"u": "user", "a": "assistant"}
# Turns are dealt out by ranges of turn numbers, so a long conversation is spread over many tasks.
TURNS_A_PART = 4096


def _edits(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of all that can be done with a turn; blank (b) and repeated (d) ones must go."""
    found = [("D", DELETE, state)]
    if fault not in ("b", "d"):
        cut_off = CUT_OFF if fault == "t" else 0
        if role == EXPECTED[state] or state == 0 and role == "s":
            found.append(("K", cut_off, BEHIND[role]))
        found.append(("R", RELABEL + cut_off, BEHIND[EXPECTED[state]]))
    return found


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in EXPECTED:
        costs = [min(cost, INSERT + costs[BEHIND[role]]) for cost, role in zip(costs, EXPECTED)]
    return costs


LAST = tuple(_with_inserts([0, inf, inf, 0]))


@cache
def _costs(role: str, fault: str, after: tuple[float, ...]) -> list[float]:
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(state, role, fault)) for state in range(4)])


@cache
def _before(role: str, fault: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """The costs of all states before a turn from those after it, less the lowest, so that few vectors exist."""
    costs = _costs(role, fault, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def _step(state: int, role: str, fault: str, after: tuple[float, ...]) -> tuple[str, int, int]:
    """The first of the cheapest edits up to and including one turn, the state behind it, and their cost."""
    costs, done, paid = _costs(role, fault, after), "", 0
    while True:
        inserted = BEHIND[EXPECTED[state]]
        tight = [(edit, cost, to) for edit, cost, to in _edits(state, role, fault) if cost + after[to] == costs[state]]
        if INSERT + costs[inserted] == costs[state]:
            tight.append(("I", INSERT, inserted))
        edit, cost, state = min(tight)
        done, paid = done + edit, paid + cost
        if edit != "I":
            return done, state, paid


def cheapest_edits(roles: str, faults: str) -> tuple[list[str], int]:
    """The edits at every turn, inserted turns in front, and the cost. The last item holds what is inserted at the end."""
    count = len(roles)
    width = isqrt(count) + 1
    costs, marks = LAST, {count: LAST}
    for i in range(count - 1, -1, -1):
        costs = _before(roles[i], faults[i], costs)
        if i % width == 0:
            marks[i] = costs
    done, total, state = [], 0, 0
    for start in range(0, count, width):
        stop = min(start + width, count)
        after = [marks[stop]]
        for i in range(stop - 1, start, -1):
            after.append(_before(roles[i], faults[i], after[-1]))
        for i in range(start, stop):
            edits, state, cost = _step(state, roles[i], faults[i], after.pop())
            done.append(edits)
            total += cost
    end = "I" * int(LAST[state] // INSERT)
    return [*done, end], total + INSERT * len(end)


def _examine(parts: list[dict]) -> dict:
    """Faults and edits of one conversation, whose parts hold hashes, roles and faults of its turns in order."""
    roles, faults = "".join(p["roles"] for p in parts), [*"".join(p["faults"] for p in parts)]
    seen: set[int] = set()
    for i, key in enumerate(key for p in parts for key in p["keys"]):
        if key in seen and faults[i] != "b":
            faults[i] = "d"
        seen.add(key)
    edits, cost = cheapest_edits(roles, faults)
    system = next((e[-1] == "K" and r == "s" for e, r in zip(edits, roles) if e != "D"), False)
    out, at, place = [], 0, 0
    for part in parts:
        size = len(part["roles"])
        written = "".join(edits[at:at + size + (at + size == len(roles))])
        out.append({"part": part["part"], "edits": written, "place": place, "system": system})
        at, place = at + size, place + len(written) - written.count("D")
    return {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:])), "cost": cost,
            "audit": "".join(edits), "parts": out}


FOUND = ("struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
         "parts:array<struct<part:long,edits:string,place:long,system:boolean>>>")


def _in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with the key of their part, and an ``at`` that orders them within it."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"), text.alias("text"))
    return rows.select(
        F.struct("conv", F.floor(F.col("turn") / TURNS_A_PART).alias("part")).alias("key"), "role", "text",
        F.struct("turn", "role", F.substring("text", 1, 32).alias("begin"), F.xxhash64("role", "text").alias("hash")).alias("at"))


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cost of its repair, the edits in order (audit), and parts.

    * ``gaps``: turn numbers missing between the lowest and the highest.
    * ``blank``, ``duplicate``, ``truncated``: turns without a character other than white space, else with the
      role and text of an earlier turn, else that don't end in ``.``, ``!`` or ``?``.
    * ``illegal``: neighbours whose roles can't follow each other.

    Turns are taken by number, those without one first; ties by role and text. A null role or text counts as one space.
    Turns without a conversation form one of their own. Other columns aren't used. Texts stay where they are:
    per turn only a hash and two letters come together in a conversation's row, which holds its edits too.
    ``parts`` tells ``apply_repairs`` the edits for each range of turn numbers.
    """
    rows = _in_order(turns, conv_col, turn_col, role_col, text_col)
    body = F.btrim(F.col("text"), F.lit(SPACES))
    fault = F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(*".!?"), " ").otherwise("t")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    parts = rows.select("key", F.struct("at", initial.alias("role"), fault.alias("fault")).alias("x")).groupBy("key").agg(
        F.array_sort(F.collect_list("x")).alias("x"), F.min("x.at.turn").alias("low"), F.max("x.at.turn").alias("high"))
    part = F.struct(
        F.col("key.part"), F.transform("x", lambda t: t["at"]["hash"]).alias("keys"),
        *[F.array_join(F.transform("x", lambda t: t[c]), "").alias(f"{c}s") for c in ("role", "fault")])
    numbers = F.size(F.array_compact(F.array_distinct(F.transform("x", lambda t: t["at"]["turn"]))))
    whole = parts.select("key.conv", "low", "high", numbers.alias("n"), part.alias("part")).groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n"), F.lit(0)).cast("long").alias("gaps"),
        F.array_sort(F.collect_list("part")).alias("parts"))

    @F.arrow_udf(FOUND)
    def examine(conversations: pa.Array) -> pa.Array:
        return pa.array([_examine(c.as_py()) for c in conversations], _FOUND)

    found = whole.withColumn("found", examine("parts"))
    return found.select(F.col("conv").alias(conv_col), "gaps", "found.*")


_PART = pa.struct([("part", pa.int64()), ("edits", pa.string()), ("place", pa.int64()), ("system", pa.bool_())])
_FOUND = pa.struct([*[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()), ("parts", pa.list_(_PART))])


def _rewrite(turns: list[dict], edits: str, place: int, system: bool) -> list[dict]:
    left, done = iter(turns), []
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else NAMES["ua"[(place - system) % 2]]
        done.append({"place": place, "role": role, "text": turn["text"]})
        place += 1
    return done


def apply_repairs(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns (conversation, place from 0, role, text) by the ``plans`` made for the same ``turns``."""
    texts = (_in_order(turns, conv_col, turn_col, role_col, text_col).groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    steps = plans.select(F.col(conv_col).alias("conv"), F.inline("parts")).select(
        F.struct("conv", "part").alias("key"), "edits", "place", "system")

    @F.arrow_udf("array<struct<place:long,role:string,text:string>>")
    def rewrite(turns: pa.Array, edits: pa.Array, place: pa.Array, system: pa.Array) -> pa.Array:
        made = [_rewrite(*(x.as_py() for x in row)) for row in zip(turns, edits, place, system)]
        return pa.array(made, pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])))

    slim = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (texts.join(steps, "key").select(F.col("key.conv").alias(conv_col), rewrite(slim, "edits", "place", "system").alias("turns"))
            .select(conv_col, F.inline("turns")))
