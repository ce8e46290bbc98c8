"""Language of web pages by Bayesian fusion of text, markup and address evidence.

The text gives a likelihood for each language. The page's host gives a prior:
the languages of the host's other pages, smoothed towards those of its address
suffix, which are smoothed towards those of all pages. The language declared in the
markup counts as much as it agrees with the text over all pages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.llm.html import main_texts
from kapflow.session import shared_dir

BUCKETS = 1 << 15
# Neighbouring trigrams share letters, so each counts as a third of independent evidence.
EVIDENCE = 1 / 3


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.int64)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 2654435761 >> 7) % BUCKETS


def learn_trigrams(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   max_rows: int = 5_000) -> dict[str, np.ndarray]:
    """Log probability of every trigram bucket by language.

    Learned from at most ``max_rows`` texts of a known language, those with the
    smallest hashed ids. Only the counts of the buckets reach the driver. An id that is repeated counts once.
    """
    labelled = texts.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    shared_dir(texts.sparkSession)
    chosen = (labelled.select(F.col(id_col).alias("_id")).distinct().orderBy(F.xxhash64("_id")).limit(max_rows)).checkpoint()
    sample = (labelled.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
              .groupBy("_id").agg(F.min(F.struct(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))).alias("first"))
              .select("first.lang", "first.text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.record_batch({"lang": [lang] * len(used), "bucket": used, "n": found[used]})

    rows = (sample.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    model = {}
    langs = np.array(rows["lang"].to_pylist(), dtype=object)
    for lang in sorted(set(langs)):
        counts = np.full(BUCKETS, 0.5)
        counts[rows["bucket"].to_numpy()[langs == lang]] += rows["n"].to_numpy()[langs == lang]
        model[lang] = np.log(counts / counts.sum())
    return model


def text_evidence(text: Column, model: dict[str, np.ndarray]) -> Column:
    """Log likelihoods of a text column, one for each language in the order of ``model``."""
    table = np.stack(list(model.values()), axis=1)

    @F.arrow_udf("array<double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([(EVIDENCE * table[trigrams(x.as_py())].sum(axis=0)).tolist() for x in texts],
                        pa.list_(pa.float64()))

    return of_batch(text)


def _shares(logs: Column) -> Column:
    """Log weights of the languages as probabilities."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, model: dict[str, np.ndarray], id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html", smoothing: float = 5.0) -> DataFrame:
    """(id, url, declared, lang, confidence) for every page.

    ``smoothing`` is the weight, in pages, of the level above in the priors. Null or
    empty pages, unreadable addresses and missing declarations give no evidence of
    their own, so the remaining evidence decides. Equal languages are settled by name.
    """
    shared_dir(pages.sparkSession)
    langs = list(model)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:\w+:)?//([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    seen = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.when(declared.isin(langs), declared).otherwise("").alias("declared"),
        text_evidence(main_texts(F.col(html_col)), model).alias("text"))
    seen = seen.withColumn("own", _shares(F.col("text"))).checkpoint()

    def tally(*keys: str) -> DataFrame:
        return seen.groupBy(*keys).agg(F.array(*[F.sum(F.col("own")[i]) for i in range(len(langs))]).alias("sums"))

    def smoothed(sums: Column, above: Column) -> Column:
        whole = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b) + smoothing
        return F.zip_with(sums, above, lambda s, p: (s + smoothing * p) / whole)

    totals = tally().first()["sums"]  # one number for each language, null for an empty table
    totals = [n or 0.0 for n in totals]
    everywhere = F.array(*[F.lit((n + smoothing / len(langs)) / (sum(totals) + smoothing)) for n in totals])
    suffixes = tally("suffix").select("suffix", smoothed(F.col("sums"), everywhere).alias("suffix_prior"))
    # What a declaration says of each language: how often its pages have it. One row for each known language at most.
    whole = F.array(*map(F.lit, totals))
    declarations = tally("declared").select("declared", F.zip_with(
        "sums", whole, lambda s, w: F.log((s + 1) / (w + len(langs) + 1))).alias("declaration"))
    hosts = tally("host", "suffix").join(suffixes, "suffix").select("host", "sums", "suffix_prior").checkpoint()

    # A page is no evidence for its own prior.
    others = F.zip_with("sums", "own", lambda s, o: F.greatest(s - o, F.lit(0.0)))
    fused = (seen.join(hosts, "host").join(F.broadcast(declarations), "declared")
             .withColumn("prior", smoothed(others, F.col("suffix_prior")))
             .withColumn("shares", F.zip_with(F.zip_with("text", "declaration", lambda a, b: a + b), "prior",
                                              lambda a, p: a + F.log(p)))
             .withColumn("shares", _shares(F.col("shares"))))
    best = F.array_max("shares")
    return fused.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "declared",
                        F.element_at(F.array(*map(F.lit, langs)), F.array_position("shares", best).cast("int")).alias("lang"),
                        best.alias("confidence"))
