"""Token counts of a byte-level BPE tokenizer, by merging whole batches at once.

A text is split into pre-tokens by the tokenizer's pattern. The pre-tokens of a
batch that were not seen before are laid out end to end in one array, and each
round joins the lowest-ranked pair of every one of them at the same time. How many
symbols are left of a pre-token is its number of tokens.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE tokenizers split a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int32).max
CHARS_AT_ONCE = 1 << 21
KNOWN_AT_MOST = 1 << 19


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a tokenizer file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeRules:
    """Ranked merges of a byte-level BPE tokenizer file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} does not hold a plain byte-level tokenizer")
        self.specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        symbols = {letter: b for b, letter in enumerate(byte_letters())}
        pairs = np.zeros(len(spec["model"]["merges"]), dtype=np.int64)
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pairs[rank] = symbols[left] << 32 | symbols[right]
            symbols.setdefault(left + right, 256 + rank)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NONE)

    def lengths(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty byte string after all merges."""
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        left = sizes.copy()
        owner = np.repeat(np.arange(len(tokens)), sizes)
        symbols = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
        rank = np.full(len(symbols), NONE, np.int32)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self.rank(symbols[:-1], symbols[1:]), NONE)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            spans = np.diff(np.r_[starts, len(owner)])
            left[owner[starts]] = spans
            open_ = np.repeat(lowest != NONE, spans)
            lowest = np.repeat(lowest, spans)[open_]
            symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
            chosen = np.flatnonzero(rank == lowest)
            if not len(chosen):
                break
            # In a run like "aaa" the pairs overlap: take every second one.
            begins = np.r_[True, np.diff(chosen) > 1]
            first = np.maximum.accumulate(np.where(begins, chosen, 0))
            chosen = chosen[(chosen - first) % 2 == 0]
            symbols[chosen] = 256 + rank[chosen]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            moved = (np.cumsum(stays) - 1)[chosen]
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            touched = np.unique(np.r_[moved, moved[moved > 0] - 1])
            after = np.minimum(touched + 1, len(symbols) - 1)
            same = (owner[touched] == owner[after]) & (after > touched)
            rank[touched] = np.where(same, self.rank(symbols[touched], symbols[after]), NONE)
        return left


def token_counter(rules: MergeRules):
    """A function from texts to their token counts; it remembers pre-tokens between calls."""
    pattern = regex.compile(PRE_TOKENS)
    special = regex.compile("|".join(map(regex.escape, rules.specials))) if rules.specials else None
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        split = []
        for i, text in enumerate(texts):
            if special and special.search(text):
                parts = special.split(text)
                counts[i] = len(parts) - 1
                split.append([x for part in parts for x in pattern.findall(part)])
            else:
                split.append(pattern.findall(text))
        if len(known) > KNOWN_AT_MOST:
            known.clear()
        new = list(set().union(*split) - known.keys())
        if new:
            known.update(zip(new, rules.lengths([x.encode() for x in new]).tolist()))
        return [n + sum(map(known.__getitem__, tokens)) for n, tokens in zip(counts, split)]

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer_path`` names a byte-level BPE file on the machine that plans the
    job; its rules travel with the tasks. No begin, end or padding tokens are
    counted. A special token's string inside a text counts as that one token.
    Null and empty texts have no bytes and no tokens. Columns of ``docs`` with
    the same names are replaced.
    """
    rules = docs.sparkSession.sparkContext.broadcast(MergeRules(tokenizer_path))
    counters: list = []

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(token_counter(rules.value))
        counts: list[int] = []
        part: list[str] = []
        chars = 0
        for text in texts:
            part.append(text.as_py() or "")
            chars += len(part[-1])
            if chars > CHARS_AT_ONCE:
                counts += counters[0](part)
                part, chars = [], 0
        return pa.array(counts + counters[0](part), pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": of_batch(text)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
