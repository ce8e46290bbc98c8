"""Toxicity scores from a factorization machine over hashed terms.

Besides one weight per term, every term has a short vector, and the product of
two terms' vectors is the weight of their meeting in one text. So an insult
can weigh more where a group is named, which a sum of single weights can't express.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.session import shared_dir

BUCKETS = 1 << 20
STEM = 4  # letters; longer words also count as their beginning
WORD = re.compile(r"\w+")
KNOWN_AT_MOST = 1 << 18


def hashed_terms(text: str | None, known: dict[str, tuple[int, ...]]) -> list[int]:
    """The distinct buckets of a text's words and word beginnings. ``known`` keeps hashes between calls."""
    found: set[int] = set()
    if len(known) > KNOWN_AT_MOST:
        known.clear()
    for word in set(WORD.findall((text or "").lower())):
        hashes = known.get(word)
        if hashes is None:
            terms = (word, word[:STEM] + "*") if len(word) > STEM else (word,)
            hashes = known[word] = tuple(crc32(t.encode()) % BUCKETS for t in terms)
        found.update(hashes)
    return sorted(found)


@dataclass
class FactorizationMachine:
    """A trained model; ``place`` maps a bucket to its row in the weights, unused buckets to the last."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probabilities of texts whose buckets lie in ``terms`` from each of ``starts`` on."""
        # One unused bucket behind each text keeps empty texts from borrowing their neighbour's terms.
        at = np.insert(self.place[terms], np.r_[starts[1:], len(terms)], len(self.weights) - 1)
        raw, _ = _raw(self.bias, self.weights, self.factors, at, starts + np.arange(len(starts)))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _raw(bias: float, weights: np.ndarray, factors: np.ndarray, at: np.ndarray, starts: np.ndarray):
    vectors = factors[at]
    sums = np.add.reduceat(vectors, starts)
    pairs = (sums ** 2 - np.add.reduceat(vectors ** 2, starts)).sum(axis=1) / 2
    return bias + np.add.reduceat(weights[at], starts) + pairs, sums


def train(texts: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 30, batch: int = 256,
          min_texts: int = 5, rate: float = 0.1, decay: float = 1e-4, weight_penalty: float = 1.0,
          vector_penalty: float = 0.05, sure_at: float = 4.0, seed: int = 7) -> FactorizationMachine:
    """Fit a machine to texts given as arrays of distinct buckets, by adaptive gradient descent.

    All terms are used that ``min_texts`` texts have. What a term shows alone only sets its penalty: it is
    full where the share of toxic texts is near the average, and fades from ``sure_at`` standard deviations
    off it on. Penalties pull weights and whole vectors to zero, so chance finds among many rare terms
    vanish. No vector starts at zero, so two terms that are both neutral alone can still be learned as a pair.
    Without texts every score is one half.
    """
    flat = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
    seen = np.bincount(flat, minlength=BUCKETS)
    toxic = np.bincount(flat, np.repeat(labels, [len(t) for t in texts]), BUCKETS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    surprise = (toxic - share * seen) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    used = np.flatnonzero(seen >= min_texts)
    place = np.full(BUCKETS, len(used), np.int32)
    place[used] = np.arange(len(used))
    random = np.random.default_rng(seed)
    doubt = np.append(1 / (1 + (np.abs(surprise[used]) / sure_at) ** 16), 1.0)
    w, v = np.zeros(len(used) + 1), random.normal(0, 0.1, (len(used) + 1, factors)) * np.maximum(1 - doubt[:, None], 0.1)
    v[-1] = 0  # unused terms say nothing
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    w2, v2 = np.full(len(w), 1e-2), np.full(v.shape, 1e-2)
    rows = [np.append(p[p < len(used)], len(used)) for p in (place[t] for t in texts)]
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for i in range(0, len(order), batch):
            part = order[i:i + batch]
            sizes = np.array([len(rows[k]) for k in part])
            at, starts = np.concatenate([rows[k] for k in part]), np.r_[0, np.cumsum(sizes)[:-1]]
            raw, sums = _raw(bias, w, v, at, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part) ** 0.5
            each = np.repeat(error, sizes)
            g = np.bincount(at, each, len(w)) + decay * w
            pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - v[at])
            gv = np.stack([np.bincount(at, pull[:, f], len(w)) for f in range(factors)], axis=1) + decay * v
            g[-1], gv[-1] = 0, 0
            w2 += g ** 2
            v2 += gv ** 2
            step, v_step = rate / np.sqrt(w2), 0.2 * rate / np.sqrt(v2.mean(axis=1))
            w -= step * g
            w = np.sign(w) * np.maximum(np.abs(w) - step * weight_penalty * doubt, 0)
            v -= v_step[:, None] * gv
            # Gradients of vectors grow with the vectors they meet, so their penalty does too.
            pull_back = v_step * vector_penalty * doubt * np.sqrt((sums ** 2).sum(axis=1).mean())
            v *= np.maximum(1 - pull_back / np.maximum(np.sqrt((v ** 2).sum(axis=1)), 1e-12), 0)[:, None]
            bias -= rate * 0.1 * float(error.mean())
    return FactorizationMachine(place, bias, w, v)


def _terms(text: Column) -> Column:
    known: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_terms(x.as_py(), known) for x in texts], pa.list_(pa.int32()))

    return of_batch(text)


def train_on(labelled: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", max_rows: int = 20_000) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, those with the smallest hashed ids.

    Only the numbers of their terms reach the driver. Rows without an id or label are not used. An id that is
    repeated counts once, with its highest label and its first text in code point order.
    """
    chosen = (labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("_label"))
              .orderBy(F.xxhash64("_id")).limit(max_rows))
    shared_dir(docs.sparkSession)
    rows = (docs.join(F.broadcast(chosen.checkpoint()), F.col(id_col) == F.col("_id"))
            .groupBy("_id", "_label").agg(F.min(text_col).alias("text"))
            .select("_id", "_label", _terms(F.col("text")).alias("terms")).toArrow())
    order = np.argsort(rows["_id"].to_numpy(), kind="stable")
    lists = rows["terms"].combine_chunks()
    flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return train([flat[ends[i]:ends[i + 1]] for i in order], rows["_label"].to_numpy()[order].astype(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on), from the whole text alone.

    Null and empty texts get the score of a text without any known term.
    Columns of ``docs`` with these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        lists = [hashed_terms(x.as_py(), known) for x in texts]
        starts = np.r_[0, np.cumsum([len(x) for x in lists])[:-1]].astype(np.int64)
        flat = np.fromiter((t for x in lists for t in x), np.int64)
        return pa.array(sent.value.scores(flat, starts) if lists else np.zeros(0))

    return (docs.withColumn("score", of_batch(F.col(text_col)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
