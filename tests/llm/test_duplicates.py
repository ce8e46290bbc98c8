import random
import re

import corpus_pipeline
from kapflow.llm import components, simhash
from xxhash import xxh64_intdigest


def slow_fingerprint(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(links, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints():
    for text in ["", "one", "One two", "a b c", "the cat sat on the mat\nand\tthe cat sat", "a b c a b c a b c d"]:
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (200, 200)]
    found = {r["vertex"]: r["component"] for r in components.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1
    assert len({found[i] for i in range(100, 120)}) == 1
    assert found[0] != found[100] and 200 not in found
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_all_close_fingerprints(spark):
    """Sparse numbers and a crowd around one number, for even and odd bounds."""
    draw = random.Random(1)
    crowd = {5 ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for _ in range(150)}
    prints = sorted(crowd | {draw.getrandbits(64) for _ in range(50)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in (0, 1, 2, 3):
        found = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "f long"), bits).collect()
        got = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in found]
        assert all((a ^ b).bit_count() <= bits for a, b in got)
        true = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits]
        assert slow_groups(got, prints) == slow_groups(true, prints)


def test_near_duplicates(docs_of, odd_docs):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = simhash.near_duplicates(docs_of(["other text here", base, base, base + " end", None, ""])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert prints[0] == f"{slow_fingerprint('other text here'):016x}"
    assert simhash.near_duplicates(odd_docs).count() == 10
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    """Made-up rows with null and repeated ids."""
    text = {x: " ".join(f"{x}{i}" for i in range(30)) for x in "abcdef"}
    rows = [(None, text["a"], "s"), (None, text["b"], "s"), (None, text["b"], "s"), (7, text["c"], "s"), (7, text["c"], "s"),
            (7, text["c"], "t"), (7, text["d"], "s"), (None, text["e"], "s"), (9, text["e"], "s"), (8, text["e"], "s"), (1, text["f"], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [
        ("a", None), ("b", None), ("c", 7), ("d", 7), ("e", 8), ("f", 1)]
