"""Quality rules: repetition and symbols within a text, boilerplate lines across a host."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kapflow.llm.joins import broadcast_small
from kapflow.llm.words import SPACE_RUN, has_word, let, line_key, without_lines, words
from kapflow.session import shared_dir

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(word_list: Column, window: int = 5) -> Column:
    """How many words lie in a run of ``window`` words that the list holds at least twice."""
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = lambda s, x, i: F.coalesce(x["h"] == F.get(s, i)["h"], F.lit(False))
        repeats = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: equal(s, x, i - 1) | equal(s, x, i + 1)), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(repeats), start, lambda a, i: F.struct(
            (a["n"] + i + window - F.greatest(i, a["end"])).alias("n"), (i + window).alias("end")),
            lambda a: a["n"])

    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, window)])),
        1, F.greatest(F.size(h) - (window - 1), F.lit(0))))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def text_metrics(text: Column) -> dict[str, Column]:
    """Counts over a whole text as long columns; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    return {
        "_w": let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeats"))),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE_RUN, "")),
        "n_symbols": F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))}


def common_lines(docs: DataFrame, id_col: str, text_col: str, host: Column, failed: Callable, line_texts: int) -> DataFrame:
    """(_id, _lost, _removed): how many words every document loses to boilerplate, and the keys of those lines."""
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), has_word)
    # Fewer texts than documents have a line, so only lines of enough documents need their texts counted.
    spread = (docs.select(host.alias("host"), F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"))
              .groupBy("host", "line").count().where(F.col("count") > line_texts).select("host", "line").checkpoint())
    each = F.transform(lines, lambda x: F.struct(line_key(x).alias("line"), F.size(words(x)).alias("n")))
    found = (docs.select(F.col(id_col).alias("_id"), host.alias("host"), F.xxhash64(text_col).alias("text"),
                         text_metrics(F.col(text_col))["_w"].alias("w"), each.alias("lines"))
             .select("_id", "host", "text", failed(F.col("w.n"), F.col("w.repeats")).alias("failed"), F.inline("lines"))
             .join(broadcast_small(spread), ["host", "line"]).checkpoint())
    common = (found.groupBy("host", "line")
              .agg(F.countDistinct("text").alias("n_texts"), F.min(F.when(~F.col("failed"), F.col("_id"))).alias("keeper"))
              .where(F.col("n_texts") > line_texts).select("host", "line", "keeper").checkpoint())
    return (found.join(broadcast_small(common), ["host", "line"]).where("_id <> keeper").groupBy("_id")
            .agg(F.sum("n").alias("_lost"), F.collect_set("line").alias("_removed")))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        min_words: int = 10, max_repeat_share: float = 0.2, line_texts: int = 20) -> DataFrame:
    """``docs`` with its text metrics, base_failed, kept and cleaned.

    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_share`` of them in runs of five words that the text repeats.
    * A line is boilerplate where more than ``line_texts`` different texts of the host have it (lower
      case, trimmed), however large the host is. Copies of one text count once, so
      they don't turn its lines into boilerplate. The document with the smallest id among those
      that didn't fail keeps the line, so a group of near-copies leaves one whole document.
      ``cleaned`` is the text without the boilerplate that others keep.
    * ``kept``: not failed, and at least ``min_words`` words in ``cleaned``.

    Null texts count as empty and fail. Documents without a host form one
    of their own. Ids must be unique and not null for the line rule: rows that share an id lose the lines of
    each other's text, and rows with a null id lose none. Columns of ``docs`` with the new names are replaced.
    """
    shared_dir(docs.sparkSession)
    host = F.coalesce(F.col(host_col), F.lit(""))
    share = F.lit(round(100 * max_repeat_share))

    def failed(n_words: Column, n_repeat_words: Column) -> Column:
        return (n_words < min_words) | (100 * n_repeat_words > share * n_words)

    removed = common_lines(docs, id_col, text_col, host, failed, line_texts)
    names = {*METRICS, "base_failed", "kept", "cleaned"}
    measured = docs.select(*[c for c in docs.columns if c not in names or c in (id_col, text_col)],
                           *[v.alias(k) for k, v in text_metrics(F.col(text_col)).items()])
    return (measured.withColumns({"n_words": F.col("_w.n"), "n_repeat_words": F.col("_w.repeats")})
            .withColumns({m: F.col(m).cast("long") for m in METRICS})
            .withColumn("base_failed", failed(F.col("n_words"), F.col("n_repeat_words")))
            .join(removed, F.col(id_col) == F.col("_id"), "left")
            .withColumns({"kept": ~F.col("base_failed")
                          & (F.col("n_words") - F.coalesce("_lost", F.lit(0)) >= min_words),
                          "cleaned": without_lines(F.col(text_col), F.col("_removed"))})
            .drop("_w", "_id", "_lost", "_removed"))
