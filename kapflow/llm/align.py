"""How two tokenizers cut the same texts, and which of their tokens go together.

Two pointers run along the tokens of a text, one for each tokenizer, and the one that is behind
moves on. Where both tokens end at the same byte, they are linked and the text can be cut. The pointers of
all documents of a batch move at the same time, in one array.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kapflow.llm.joins import BROADCAST_ROWS
from kapflow.llm.tokens import byte_letters
from kapflow.session import shared_dir

# Both tokenizers always start a new token where a word ends and where white space begins. So a text is encoded in
# parts that begin there, and what was encoded once is kept. Only letters of these ranges end a part.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PART = re.compile(rf"(?!\Z)\s*+(?:[^\s{LETTERS}]++(?:\r\s*+)?+|[{LETTERS}]++(?=[^\x00-\x7F]))*+[{LETTERS}]*+")
WHOLE = re.compile("(?s).+")
SPACE = "▁"  # how the piece model writes a space
CHARS_AT_ONCE = 1 << 21
TOKENS_AT_MOST = 1 << 22
PARTS_A_LANE = 32


class Vocabulary:
    """The tokens of one tokenizer as bytes, and the parts of texts it has encoded so far."""

    def __init__(self, content: list[bytes], encode, part: re.Pattern = PART):
        self.content, self.encode, self.part = content, encode, part
        self.sizes = np.fromiter(map(len, content), np.int64, len(content))
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, parts: list[str]) -> np.ndarray:
        """Encode new parts; tells which of them their tokens spell out exactly."""
        found = self.encode(parts)
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.int64)]
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])]
        content = self.content.__getitem__
        return np.array([b"".join(map(content, ids)) == part.encode() for ids, part in zip(found, parts)], bool)

    def tokens(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of numbered parts end to end, and where each part's tokens end."""
        sizes = self.starts[parts + 1] - self.starts[parts]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[parts] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def byte_vocabulary(spec: str) -> Vocabulary:
    """A byte-level BPE tokenizer from the content of its file; special tokens count as plain text."""
    form = json.loads(spec)
    if form["pre_tokenizer"]["type"] != "ByteLevel" or form["normalizer"]:
        raise ValueError("not a plain byte-level tokenizer")
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    letters = {letter: code for code, letter in enumerate(byte_letters())}
    content = [b""] * tokenizer.get_vocab_size()
    for token, i in form["model"]["vocab"].items():
        content[i] = bytes(letters[c] for c in token)
    return Vocabulary(content, lambda parts: [x.ids for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A piece model, which puts a space before each text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    content, whole = [], False
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i).replace(SPACE, " ")
        content.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.encode())
        plain = not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))
        whole |= plain and ("\n" in piece or not PART.fullmatch(piece))

    def encode(parts: list[str]) -> list[list[int]]:
        if whole:
            return processor.encode([part[1:] for part in parts], num_threads=1)
        # No piece holds a line break, so one in front keeps the model's own space away from the part.
        return [ids[2:] for ids in processor.encode(["\n" + part for part in parts], num_threads=1)]

    return Vocabulary(content, encode, WHOLE if whole else PART)


@lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """The aligner of two tokenizer files; a Python worker keeps it, with what it has encoded, for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_vocabulary(spec), piece_vocabulary(model))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_at: np.ndarray, b_at: np.ndarray,
                a_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end at the same byte.

    Every lane has one pointer for each side, which start at ``a_at`` and ``b_at``, and is left out of the
    next steps when it has reached ``a_stop``. Both sides of a lane end at the same byte.
    """
    a_linked, b_linked = [a_at[:0]], [b_at[:0]]
    while len(a_at):
        a_end, b_end = a_ends[a_at], b_ends[b_at]
        together = a_end == b_end
        a_linked.append(a_at[together])
        b_linked.append(b_at[together])
        a_at, b_at = a_at + (a_end <= b_end), b_at + (b_end <= a_end)
        running = a_at < a_stop
        if not running.all():
            a_at, b_at, a_stop = a_at[running], b_at[running], a_stop[running]
    # Links never cross, so either side is in order by itself.
    return np.sort(np.concatenate(a_linked)), np.sort(np.concatenate(b_linked))


class Aligner:
    """Aligns texts; parts of texts that both tokenizers have encoded are kept between calls."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        ends = [(f"{i},", f"{i}|", f"{i};") for i in range(max(len(a.content), len(b.content)))]
        self.written = np.array(ends, dtype=object)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.a.clear()
        self.b.clear()

    def align(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per text: n_a, n_b, groups and the number of different links; then all links as ids of a, of b, and counts."""
        if len(self.a.ids) + len(self.b.ids) > TOKENS_AT_MOST:
            self.clear()
        split = [self.b.part.findall(" " + x) if x else [] for x in texts]
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.exact = np.r_[self.exact, self.a.add(new) & self.b.add(new)]
        numbers = [np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)) for x in split]
        numbers = [x if self.exact[x].all() else x[:0] for x in numbers]
        sizes = np.array([len(x) for x in numbers], np.int64)
        parts = np.concatenate([*numbers, np.zeros(0, np.int64)])
        a, a_parts = self.a.tokens(parts)
        b, b_parts = self.b.tokens(parts)

        # A long document takes several lanes, so that the others don't wait for it.
        lane_sizes = [np.minimum(PARTS_A_LANE, size - np.arange(0, size, PARTS_A_LANE)) for size in sizes]
        lanes = np.r_[0, np.cumsum(np.concatenate([*lane_sizes, np.zeros(0, np.int64)]))].astype(np.int64)
        a_edges, b_edges = np.r_[0, a_parts][lanes], np.r_[0, b_parts][lanes]
        a_linked, b_linked = common_ends(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]),
                                         a_edges[:-1], b_edges[:-1], a_edges[1:])

        stops = np.cumsum(sizes)
        a_stops, b_stops = np.r_[0, a_parts][stops], np.r_[0, b_parts][stops]
        groups = self.write_groups(a, b, a_linked, b_linked, a_stops + b_stops)
        owner = np.searchsorted(a_stops, a_linked, side="right")
        pairs, counts = np.unique((owner * len(self.a.content) + a[a_linked]) * len(self.b.content) + b[b_linked],
                                  return_counts=True)
        pairs, b_ids = np.divmod(pairs, len(self.b.content))
        owner, a_ids = np.divmod(pairs, len(self.a.content))
        return (np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0), groups,
                np.bincount(owner, minlength=len(texts)), a_ids, b_ids, counts)

    def write_groups(self, a, b, a_linked, b_linked, stops) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text; ``stops`` counts the tokens of both sides up to its end."""
        a_sizes, b_sizes = np.diff(a_linked, prepend=-1), np.diff(b_linked, prepend=-1)
        ids, mark = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int8)
        a_at = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
        b_at = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
        ids[a_at], ids[b_at] = a, b
        mark[a_at[a_linked]], mark[b_at[b_linked]] = 1, 2
        written = self.written[ids, mark].tolist()
        return ["".join(written[start:stop])[:-1] for start, stop in zip(np.r_[0, stops].tolist(), stops.tolist())]


ALIGNED = "struct<n_a:long,n_b:long,groups:string,links:array<struct<a:int,b:int,n:int>>>"


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with n_a, n_b, groups and links of each text's tokens.

    ``a_path`` names a byte-level BPE file and ``b_path`` a piece model, on the machine that plans the job.
    Both encode the text behind one space, without special tokens.

    * ``groups``: the smallest groups of tokens that cover the same bytes, as ids: ``a1,a2|b1;a3|b2,b3``.
    * ``links``: every pair of ids whose tokens end together, and how often (n) they do so in the text.

    Null and empty texts, and texts that either tokenizer changes, have no tokens. Columns of ``docs`` with
    these names are replaced.
    """
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        sent = docs.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))

    @F.arrow_udf(ALIGNED)
    def of_batch(texts: pa.Array) -> pa.Array:
        align = aligner(*sent.value).align
        done, part, chars = [], [], 0
        for n, text in enumerate(texts, 1):
            part.append(text.as_py() or "")
            chars += len(part[-1])
            if chars > CHARS_AT_ONCE or n == len(texts):
                done.append(_as_arrow(*align(part)))
                part, chars = [], 0
        return pa.concat_arrays(done) if done else _as_arrow(*align([]))

    aligned = docs.withColumn("_aligned", of_batch(F.col(text_col)))
    return aligned.withColumns({c: F.col(f"_aligned.{c}") for c in ("n_a", "n_b", "groups", "links")}).drop("_aligned")


def _as_arrow(n_a, n_b, groups, n_links, a_ids, b_ids, counts) -> pa.Array:
    links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a_ids, b_ids, counts)], ["a", "b", "n"])
    offsets = pa.array(np.r_[0, np.cumsum(n_links)], pa.int32())
    return pa.StructArray.from_arrays([pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                                       pa.ListArray.from_arrays(offsets, links)], ["n_a", "n_b", "groups", "links"])


def rate_links(aligned: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``aligned`` without its links, but with what all rows together say about them.

    A pair's count is how often it is linked in all rows. ``n_links`` is the row's number of links, ``n_best`` how
    many of them have the highest count of their b id, and ``count_sum`` the sum of their counts. Rows without links have zeros.

    Counts of up to ``limit`` pairs are sent to every executor. If there are more, that is done with those
    above a ``limit``-th of all links, of which there can't be more than ``limit``. The rest is rare and joined by a shuffle.
    """
    spark = aligned.sparkSession
    out = shared_dir(spark, "links", fresh=True)
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    links = rows.select("_row", F.inline("links"))
    counted = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counted.write.parquet(f"{out}/counts")
    counted = spark.read.parquet(f"{out}/counts")
    best = counted.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counted.join(F.broadcast(best), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    n_pairs, total = counted.agg(F.count("*"), F.sum("count")).first()
    if n_pairs <= limit:
        judged = links.join(F.broadcast(rated), ["a", "b"])
    else:
        often = F.broadcast(rated.where(F.col("count") > total / limit))
        judged = links.join(often, ["a", "b"], "left")
        rare = judged.where("count is null").select("_row", "a", "b", "n").join(rated.where(F.col("count") <= total / limit), ["a", "b"])
        judged = judged.where("count is not null").unionByName(rare)
    sums = judged.groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    names = ("n_links", "n_best", "count_sum")
    kept = rows.select("_row", *[c for c in aligned.columns if c not in ("links", *names)])
    return (kept.join(sums, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in names}))
