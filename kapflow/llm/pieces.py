"""Sampled SentencePiece segmentations that decode to exactly the input text.

All ways to cut a text into pieces form a lattice. A forward pass sums the
weights of all paths to every position, and a backward pass draws one path in
proportion to its weight (forward filtering, backward sampling). Pieces never
cross from a word into what follows it, so the lattice splits into short segments,
whose forward sums are kept and reused, while all segments of a batch are drawn together.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spaces with the letters or the other characters behind them; pieces don't mix the two.
SEGMENT = re.compile(r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +")
SPACE = "▁"  # how the model writes a space
CHARS_AT_ONCE = 1 << 20
EDGES_AT_MOST = 1 << 21


class Pieces:
    """The model's pieces as UTF-8 bytes, spaces written as spaces, and their log weights.

    The model orders its pieces by merge rank instead of giving probabilities;
    by Zipf's law the piece of rank r gets a weight of 1 / (r + 2).
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.content = [b""] * size
        self.ids: dict[bytes, int] = {}
        self.bytes = [0] * 256
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.content[i] = bytes([int(piece[3:5], 16)])
                self.bytes[self.content[i][0]] = i
            elif not processor.is_control(i) and not processor.is_unknown(i) and not processor.is_unused(i):
                self.content[i] = piece.replace(SPACE, " ").encode()
                self.ids[self.content[i]] = i
        self.weight = np.array([-math.log(2 - processor.get_score(i)) for i in range(size)])
        self.bytes = np.array(self.bytes)
        # A prefix tree: ``steps`` holds node * 256 + byte in order, ``leads`` the node that follows.
        nodes = {p: n for n, p in enumerate(sorted({p[:n] for p in self.ids for n in range(len(p) + 1)}))}
        steps = np.array([(nodes[p[:-1]] << 8 | p[-1], n) for p, n in nodes.items() if p])
        self.steps, self.leads = steps[np.argsort(steps[:, 0])].T.copy()
        self.ends = np.array([self.ids.get(p, -1) for p in nodes])

    def matches(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, stop, piece id) of every piece in ``data``; one that begins at i stops by ``stops[i]``."""
        found = []
        begin, node, length = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(begin):
            wanted = node << 8 | data[begin + length]
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[at] == wanted
            begin, node = begin[known], self.leads[at[known]]
            length += 1
            piece = self.ends[node]
            full = piece >= 0
            found.append((begin[full], begin[full] + length, piece[full]))
            inside = begin + length < stops[begin]
            begin, node = begin[inside], node[inside]
        # Characters without a piece of their own go byte by byte.
        firsts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(np.r_[firsts, len(data)])
        alone = np.zeros(len(data), bool)
        for b, e, _ in found:
            alone[b[sizes[np.searchsorted(firsts, b)] == e - b]] = True
        rest = np.flatnonzero(np.repeat(~alone[firsts], sizes))
        found.append((rest, rest + 1, self.bytes[data[rest]]))
        return tuple(np.concatenate(x) for x in zip(*found))


class Sampler:
    """Draws segmentations; ``alpha`` above 1 favours likely ones, 0 draws all alike.

    The lattice's edges are kept in the order of the node they lead to, each with the
    chance that a path into that node came by it or by an edge before it.
    """

    def __init__(self, pieces: Pieces, alpha: float):
        self.pieces, self.alpha = pieces, alpha
        self.clear()

    def clear(self) -> None:
        self.last: dict[str, int] = {}  # a segment's final node
        self.first = np.zeros(0, np.int64)  # a node's first edge
        self.reach, self.piece, self.back = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def filter_forward(self, segments: list[str]) -> None:
        """Add the lattices of new segments, all of them filtered at the same time."""
        encoded = [s.encode() for s in segments]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
        begin, stop, piece = self.pieces.matches(data, np.repeat(ends, sizes))
        # Node i stands for the end of byte i; a segment's start has no node of its own.
        starts = np.repeat(ends - sizes, sizes)
        node, depth = stop - 1, stop - starts[stop - 1]
        order = np.argsort(node, kind="stable")
        begin, node, piece, depth = begin[order], node[order], piece[order], depth[order]
        back = np.where(begin == starts[begin], -1, begin - 1)
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        weight = self.alpha * self.pieces.weight[piece]
        total, reach = np.full(len(data), -np.inf), np.zeros(len(node))
        for edges in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            into, came = node[edges], back[edges]
            paths = weight[edges] + np.where(came < 0, 0.0, total[came])
            groups = np.flatnonzero(np.r_[True, into[1:] != into[:-1]])
            spans = np.diff(np.r_[groups, len(edges)])
            top = np.maximum.reduceat(paths, groups)
            shares = np.exp(paths - np.repeat(top, spans))
            whole = np.add.reduceat(shares, groups)
            total[into[groups]] = top + np.log(whole)
            sums = np.cumsum(shares / np.repeat(whole, spans))
            sums -= np.repeat(np.r_[0, sums[groups[1:] - 1]], spans)
            sums[groups + spans - 1] = 1
            reach[edges] = sums
        nodes, edges = len(self.first), len(self.piece)
        self.first = np.r_[self.first, edges + np.searchsorted(node, np.arange(len(data)))]
        self.reach = np.r_[self.reach, reach]
        self.piece = np.r_[self.piece, piece]
        self.back = np.r_[self.back, np.where(back < 0, -1, back + nodes)]
        self.last.update(zip(segments, (nodes + ends - 1).tolist()))

    def sample(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and how many each text has.

        The draws depend on a text, its key and ``alpha`` only, not on its batch.
        """
        if len(self.piece) > EDGES_AT_MOST:
            self.clear()
        split = [SEGMENT.findall(" " + x) if x else [] for x in texts]
        new = list(set().union(*split) - self.last.keys())
        if new:
            self.filter_forward(new)
        node = np.fromiter((self.last[s] for x in split for s in x), np.int64)
        sizes = np.array([len(x) for x in split], np.int64)
        within = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = np.repeat(np.array([k & (1 << 64) - 1 for k in keys], np.uint64), sizes)
        seed = _mixed(_mixed(seed) + within.astype(np.uint64))

        drawn, active, step = [], np.arange(len(node)), 0
        count = np.zeros(len(node), np.int64)
        while len(active):
            uniform = (_mixed(seed[active] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
            edge = self.first[node[active]]
            later = np.flatnonzero(self.reach[edge] <= uniform)
            while len(later):
                edge[later] += 1
                later = later[self.reach[edge[later]] <= uniform[later]]
            drawn.append((active, self.piece[edge]))
            count[active] += 1
            node[active] = self.back[edge]
            active = active[node[active] >= 0]
            step += 1
        ends = np.cumsum(count)
        ids = np.zeros(ends[-1] if len(ends) else 0, np.int32)
        for step, (rows, found) in enumerate(drawn):
            ids[ends[rows] - 1 - step] = found
        totals = np.r_[0, np.cumsum(count)][np.r_[0, np.cumsum(sizes)]]
        return ids, np.diff(totals)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number of each 64-bit number (the splitmix64 generator)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _model(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  alpha: float = 1.0) -> DataFrame:
    """``docs`` with pieces, a sampled segmentation of the text as piece ids.

    The id seeds the draw, so a repeated run gives the same pieces. Characters the
    model doesn't know become byte pieces. A null text has null pieces, an empty one none.
    A null id draws like 0. ``model_path`` is read on the machine that plans the job.
    """
    model = _model(docs, model_path)
    made: list[Sampler] = []

    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not made:
            made.append(Sampler(Pieces(model.value), alpha))
        ids, counts, part, seeds, chars = [], [], [], [], 0
        for n, (text, key) in enumerate(zip(texts, keys), 1):
            part.append(text.as_py() or "")
            seeds.append(key.as_py())
            chars += len(part[-1])
            if chars > CHARS_AT_ONCE or n == len(texts):
                for got, out in zip(made[0].sample(part, seeds), (ids, counts)):
                    out.append(got)
                part, seeds, chars = [], [], 0
        offsets = np.r_[0, np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

    key = F.when(F.col(id_col).isNull(), F.lit(0)).otherwise(F.xxhash64(F.col(id_col)))
    return docs.withColumn("pieces", F.when(F.col(text_col).isNotNull(), of_batch(F.col(text_col), key)))


def decode_pieces(pieces: Column, model) -> Column:
    """The text of a column of piece ids; ``model`` is the broadcast content of the model file."""
    made: list[np.ndarray] = []

    @F.arrow_udf("string")
    def of_batch(lists: pa.Array) -> pa.Array:
        if not made:
            made.append(np.array(Pieces(model.value).content, dtype=object))
        content = made[0]
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        # Encoding puts one space before every text that isn't empty.
        return pa.array([b"".join(content[flat[a:b]])[1:].decode() for a, b in zip(ends, ends[1:])], pa.string())

    return F.when(pieces.isNotNull(), of_batch(F.coalesce(pieces, F.array().cast("array<int>"))))


def decode_texts(encoded: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with decoded, the text its pieces were made from (null for null pieces)."""
    return encoded.withColumn("decoded", decode_pieces(F.col(pieces_col), _model(encoded, model_path)))
