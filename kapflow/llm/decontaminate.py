"""Benchmark passages inside training documents, found through a positional inverted index.

The index holds the position of every benchmark word in every document. For each
window of benchmark words, the position lists of its rarest words are shifted by
their offsets in the item and intersected: where they agree, the passage may start.
Only these places are then compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kapflow.llm.joins import BROADCAST_ROWS, broadcast_small
from kapflow.llm.words import let
from kapflow.session import shared_dir

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and other non-ASCII characters, A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (id, pos, term) of the given terms, written to the shared folder and read back."""
    path = shared_dir(docs.sparkSession, "postings", fresh=True)
    (docs.select(F.col(id_col).alias("id"), F.posexplode(plain_words(F.col(text_col))).alias("pos", "term"))
     .join(terms, "term").select("id", "pos", "term").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def rarest_terms(items: DataFrame, counts: DataFrame, window: int, rarest: int) -> DataFrame:
    """(item, at, term) of the ``rarest`` least frequent words of every window that could occur.

    ``counts`` (term, n) tells how often each word stands in the documents.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("item_words") - window, F.lit(0))))
    terms = (items.select("item", "item_words", starts.alias("start"))
             .select("item", "start", F.posexplode(F.slice(F.col("item_words"), F.col("start") + 1, window))
                     .alias("offset", "term")))
    whole = Window.partitionBy("item", "start")
    return (terms.join(counts, "term", "left")
            .withColumns({"all": F.count("n").over(whole) == F.count("*").over(whole),
                          "rank": F.row_number().over(whole.orderBy("n", "offset"))})
            .where(F.col("all") & (F.col("rank") <= rarest))
            .select("item", (F.col("start") + F.col("offset")).alias("at"), "term").distinct())


def _exact_windows(words: Column, places: Column, window: int) -> Column:
    """Per place, the item ids and the positions of document words inside exactly matching windows."""
    def matched(p: Column) -> Column:
        size = F.least(F.size(p["item_words"]), F.lit(window))
        first = F.greatest(F.lit(0), -p["shift"])
        last = F.least(F.size(p["item_words"]), F.size(words) - p["shift"]) - size
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        equal = F.filter(starts, lambda s: F.slice(words, p["shift"] + s + 1, size) == F.slice(p["item_words"], s + 1, size))
        return F.struct(p["item_ids"].alias("item_ids"), F.flatten(F.transform(
            equal, lambda s: F.sequence(p["shift"] + s, p["shift"] + s + size - 1))).alias("hit"))

    return F.filter(F.transform(places, matched), lambda x: F.size(x["hit"]) > 0)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       rarest: int = 3, reach: int = 13, max_share: float = 0.05,
                       broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids, near_item_ids and contaminated.

    * ``n_hit``: document words inside an exact copy of ``window`` consecutive words of
      an item (of the whole item if it is shorter).
    * ``item_ids``: the items with such copies, as sorted strings.
    * ``near_item_ids``: items of which at least ``rarest`` rare words (all words of a shorter
      item) stand within about ``reach`` words of their places in the item; exact copies included.
    * ``contaminated``: at least ``max_share`` of the document's words are hit.

    Tables of benchmark words are broadcast up to ``broadcast_rows`` rows, which spares
    the shuffle of the index and changes no result.
    Null texts have no words, and items without words or id are ignored.
    Repeated items count once. Ids must not be null: a row without one is
    never matched. Columns of ``docs`` with the new names are replaced.
    """
    items = (benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), plain_words(F.col(item_text_col)).alias("item_words"))
             .where((F.size("item_words") > 0) & F.col("item_id").isNotNull())
             .groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
             .withColumn("item", F.xxhash64(F.array_join("item_words", " "))))
    shared_dir(docs.sparkSession)
    items = items.checkpoint()
    terms = items.select(F.explode("item_words").alias("term")).distinct().checkpoint()
    postings = build_index(docs, terms, id_col, text_col)
    counts = broadcast_small(postings.groupBy("term").agg(F.count("*").alias("n")).checkpoint(), broadcast_rows)
    anchors = broadcast_small(rarest_terms(items, counts, window, rarest).checkpoint(), broadcast_rows)
    needed = F.least(F.size("item_words"), F.lit(rarest))

    found = (postings.join(anchors, "term").select("id", "item", "at", (F.col("pos") - F.col("at")).alias("shift")))
    aligned = found.groupBy("id", "item", "shift").count()
    region = F.floor(F.col("shift") / reach)
    near = (found.select("id", "item", "at", F.explode(F.array(region, region + 1)).alias("region")).distinct()
            .groupBy("id", "item", "region").count()
            .join(items, "item").where(F.col("count") >= needed)
            .groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("near_item_ids")))
    places = (aligned.join(items, "item").where(F.col("count") >= needed)
              .groupBy("id").agg(F.collect_list(F.struct("item_ids", "item_words", "shift")).alias("_places")))
    matches = places.join(near, "id", "full").withColumnRenamed("id", "_id")

    measured = let(plain_words(F.col(text_col)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.when(F.col("_places").isNotNull(), _exact_windows(w, F.col("_places"), window)).alias("matches")))
    none = F.array().cast("array<string>")
    new = ("n_words", "n_hit", "item_ids", "near_item_ids", "contaminated")
    return (docs.drop(*[c for c in new if c not in (id_col, text_col)])
            .join(matches, F.col(id_col) == F.col("_id"), "left").withColumn("_m", measured)
            .withColumns({
                "n_words": F.col("_m.n_words"),
                "n_hit": F.coalesce(F.size(F.array_distinct(F.flatten("_m.matches.hit"))), F.lit(0)).cast("long"),
                "item_ids": F.coalesce(F.array_sort(F.array_distinct(F.flatten("_m.matches.item_ids"))), none),
                "near_item_ids": F.coalesce("near_item_ids", none)})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / max_share) >= F.col("n_words")))
            .drop("_id", "_places", "_m"))
