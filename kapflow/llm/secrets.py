"""Secrets in texts: known forms of credentials, and strings that look random.

A string looks random where the Shannon entropy of the characters in a sliding window is high for
the kind of characters that the string has. The window's character counts are carried along, so each
step changes two of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.llm.words import let

# Known forms: a value assigned to a telling name, a cloud access key, a long hexadecimal number.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Least entropy of a window in bits by the characters of the string. Words and names stay below it, random strings reach it.
LIMITS = {"^[0-9a-fA-F]+$": 3.0, "^[A-Za-z]+$": 4.05, "[0-9]": 3.75}
OTHERWISE = 4.15
# Strings that are no secrets however they look: numbers, words and numbers joined to names or paths, UUIDs,
# checksums of packages, placeholders.
ALLOWED = (
    "^[0-9+/_=-]+$",
    "^(?:[/_=-]*+(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,8}+)(?![A-Za-z0-9+]))++[/_=-]*$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^sha(1|256|384|512)-",
    "(?i)example|placeholder|x{6}|abcdefgh|01234567",
)


def places(text: Column, pattern: str) -> Column:
    """(start, end, found) of every match from left to right, in characters; the end is exclusive."""
    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        steps = F.arrays_zip(found.alias("found"), F.transform(between, F.char_length).alias("gap"))
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")
        return F.aggregate(
            F.filter(steps, lambda s: s["found"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("out")),
            lambda done, s: let(done["at"] + s["gap"], lambda start: F.struct(
                (start + F.char_length(s["found"])).alias("at"),
                F.concat(done["out"], F.array(F.struct(
                    start.alias("start"), (start + F.char_length(s["found"])).alias("end"), s["found"].alias("found")))).alias("out"))),
            lambda done: done["out"])

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest entropy of ``window`` neighbouring characters of an ASCII string, in bits."""
    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.concat(F.slice(counts, 1, code), F.array(F.get(counts, code) + by), F.slice(counts, code + 2, 127 - code))

    def highest(codes: Column) -> Column:
        def moved(state: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - window)
            left = F.when(i < window, F.struct(state["counts"].alias("counts"), state["total"].alias("total"))).otherwise(F.struct(
                changed(state["counts"], old, -1).alias("counts"),
                (state["total"] - weight(F.get(state["counts"], old)) + weight(F.get(state["counts"], old) - 1)).alias("total")))
            entered = let(left, lambda s: F.struct(
                changed(s["counts"], new, 1).alias("counts"),
                (s["total"] - weight(F.get(s["counts"], new)) + weight(F.get(s["counts"], new) + 1)).alias("total")))
            # The entropy is log2(window) less the mean of log2(count) over the window's characters.
            return let(entered, lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(i >= window - 1, F.greatest(state["best"], math.log2(window) - s["total"] / window))
                .otherwise(state["best"]).alias("best")))

        begin = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, moved, lambda done: done["best"])

    return let(F.transform(F.split(string, ""), F.ascii), highest)


def random_strings(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """(start, end, found) of every string with a window that looks random, unless one of ``allowed`` matches it."""
    def limit(string: Column) -> Column:
        chosen = F.lit(OTHERWISE)
        for pattern, bits in reversed(LIMITS.items()):
            chosen = F.when(string.rlike(pattern), bits).otherwise(chosen)
        return chosen

    harmless = "|".join(f"(?:{p})" for p in allowed) or "(?!)"
    return F.filter(places(text, CANDIDATE), lambda s: ~s["found"].rlike(harmless)
                    & (highest_entropy(s["found"]) >= limit(s["found"]) - 1e-9))


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with secrets, an array of (start, kind, end) ordered by start, then kind.

    ``kind`` is the place of one of ``KINDS``. Places count characters and the end is exclusive. A string
    may be found as several kinds. ``allowed`` patterns only suppress random strings, never the known forms.
    Null and empty texts have no secrets. A column of ``docs`` named secrets is replaced.
    """
    text = F.col(text_col)
    assigned = F.filter(places(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGNED_CHARS)
    found = (assigned, places(text, ACCESS), places(text, HEX), random_strings(text, allowed))
    return docs.withColumn("secrets", F.array_sort(F.concat(*[_of_kind(kind, spans) for kind, spans in enumerate(found)])))


def _of_kind(kind: int, spans: Column) -> Column:
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.coalesce(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))), none)


def written(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
