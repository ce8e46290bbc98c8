import re

from kapflow.llm import decontaminate, lines, quality, shards
from pyspark.sql import functions as F


def test_shards_are_even_and_gapless(spark, docs_of, odd_docs):
    docs = docs_of(["copy " * 20] * 1000 + [f"text {i} " * (i % 40) for i in range(2000)])
    rows = shards.assign_shards(docs, 7).collect()
    sizes = {}
    for s in range(7):
        own = [r for r in rows if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        sizes[s] = sum(r["size"] for r in own)
    assert len(rows) == 3000 and max(sizes.values()) - min(sizes.values()) < 1000
    assert shards.assign_shards(odd_docs).count() == 10
    assert shards.assign_shards(odd_docs.limit(0)).count() == 0


def slow_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    found = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(found) - len(set(found)), len(repeated)]


def test_quality_metrics(odd_docs, docs_of):
    texts = ["a b c d e f a b c d e g", "a " * 9, "x y\nx y\n\n x y", "# | <a> &", "a b c d e a b c d e a b c d e"]
    for docs in (odd_docs, docs_of(texts)):
        rows = quality.apply_quality_rules(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert [r[m] for m in quality.METRICS] == slow_metrics(r["text"] or "")
    assert quality.apply_quality_rules(odd_docs.limit(0)).count() == 0


def test_common_lines_of_a_host_deplete_documents(docs_of):
    own = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(30)]
    menu = "home news about contact all the usual words of a menu"
    docs = docs_of([(f"{menu}\n{x}", "a") for x in own] + [(menu, "a"), (menu, "b")])
    rows = {r["doc_id"]: r for r in quality.apply_quality_rules(docs).collect()}
    assert rows[0]["kept"] and rows[0]["cleaned"] == f"{menu}\n{own[0]}"
    assert all(rows[i]["kept"] and rows[i]["cleaned"] == own[i] for i in range(1, 30))
    assert not rows[30]["kept"] and not rows[30]["base_failed"]
    assert rows[31]["kept"] and rows[31]["cleaned"] == menu


def test_copies_are_not_boilerplate(docs_of):
    """Made-up texts: exact copies all stay, near-copies leave the first that is good, with all its lines."""
    article = "\n".join(" ".join(f"l{i}w{j}" for j in range(8)) for i in range(5))
    near = "\n".join(" ".join(f"n{i}w{j}" for j in range(8)) for i in range(5))
    docs = docs_of([(article, "a")] * 40 + [(near.split("\n")[0], "b")] + [(f"{near}\nseen {i}", "b") for i in range(40)])
    rows = {r["doc_id"]: r for r in quality.apply_quality_rules(docs).collect()}
    assert all(rows[i]["kept"] and rows[i]["cleaned"] == article for i in range(40))
    assert rows[41]["kept"] and rows[41]["cleaned"] == f"{near}\nseen 0"
    assert not any(rows[i]["kept"] for i in range(42, 81))


def test_boilerplate_of_a_large_host(docs_of):
    own = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(900)]
    docs = docs_of([(f"share this page\n{x}" if i < 30 else x, "a") for i, x in enumerate(own)])
    rows = {r["doc_id"]: r["cleaned"] for r in quality.apply_quality_rules(docs).collect()}
    assert rows[0] == f"share this page\n{own[0]}" and all(rows[i] == own[i] for i in range(1, 900))


def test_lines_on_many_sites(docs_of, odd_docs):
    texts = [(f"Shared line\nown {i}", f"site{i}") for i in range(5)] + [("rare\nown", "x"), ("rare", "x"), (None, "y")]
    rows = {r["doc_id"]: r for r in lines.remove_shared_lines(docs_of(texts), min_sites=5).collect()}
    assert rows[0]["text"] == "Shared line\nown 0" and rows[4]["text"] == "own 4"
    assert rows[4]["n_removed_lines"] == 1 and rows[5]["text"] == "rare\nown" and rows[7]["text"] is None
    kept = lines.remove_shared_lines(docs_of(texts), min_sites=6).collect()
    shuffled = lines.remove_shared_lines(docs_of(texts), min_sites=5, broadcast_rows=0).collect()
    assert {r["doc_id"]: r for r in shuffled} == rows
    assert all(r["n_removed_lines"] == 0 for r in kept)
    assert lines.remove_shared_lines(odd_docs).count() == 10
    assert lines.remove_shared_lines(odd_docs.limit(0)).count() == 0


def slow_hits(text, items, window):
    split = lambda t: re.findall("[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, other in items:
        own = split(other)
        n = min(window, len(own))
        for s in range(len(own) - n + 1):
            for i in range(len(words) - n + 1):
                if n and words[i:i + n] == own[s:s + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, docs_of, odd_docs):
    items = [(1, "The quick brown fox jumps over the lazy dog again"), (2, "two WORDS"), (3, None), (4, "..."),
             (10, "the the the the the the the"), (11, "The quick brown fox jumps over the lazy dog again")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["say: quick, brown fox jumps over! the", "two words two words", "fox jumps over the lazy", "the the the the the the",
             "jumps over the lazy dog again and the quick brown fox jumps over", "nothing", None,
             "quick brown and some fox also jumps"]
    for docs in (docs_of(texts), odd_docs.where("doc_id is not null")):
        rows = decontaminate.find_contamination(docs, benchmark, window=5).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r["n_words"], r["n_hit"], r["item_ids"]) == slow_hits(r["text"], items, 5)
            assert set(r["item_ids"]) <= set(r["near_item_ids"])
            assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])
        shuffled = decontaminate.find_contamination(docs, benchmark, window=5, broadcast_rows=0).collect()
        assert sorted(map(repr, shuffled)) == sorted(map(repr, rows))
    empty = decontaminate.find_contamination(docs_of(texts), benchmark.limit(0)).collect()
    assert len(empty) == 8 and all(r["n_hit"] == 0 for r in empty)
    assert decontaminate.find_contamination(odd_docs.limit(0), benchmark).count() == 0
