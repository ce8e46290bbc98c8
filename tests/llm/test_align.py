"""Alignment of two tokenizers against whole-text encodings by their own libraries."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kapflow.llm import align
from kapflow.llm.tokens import byte_letters

TEXTS = [
    None, "", " ", "\n", "a\n  b \n ", "Un été à l'école, 20 fois.\n\n  Tab\tund Straße  \n", "a▁b is changed", "don't  stop  now  x",
    "<|endoftext|> <s> </s> <0x41>", "x" * 5000, "word and words " * 3000, "the same text again", "the same text again", "\x1c a \x85 b 漢字 𝒳",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(text: str, a_tokenizer, b_model) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Tokens of both sides and their groups, each text encoded as a whole."""
    letters = {letter: code for code, letter in enumerate(byte_letters())}
    a = a_tokenizer.encode(" " + text, add_special_tokens=False)
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b = b_model.encode(text)
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
               else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
        return [], [], []
    groups = []
    a_end = b_end = i = j = 0
    while i < len(a_bytes):
        group = ([], [])
        while not group[0] or a_end != b_end:
            if a_end <= b_end:
                group[0].append(a.ids[i])
                a_end, i = a_end + len(a_bytes[i]), i + 1
            else:
                group[1].append(b[j])
                b_end, j = b_end + len(b_bytes[j]), j + 1
        groups.append(group)
    return a.ids, b, groups


def test_matches_whole_encodings(spark, paths):
    a_tokenizer, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True
    expected = [plain(t, a_tokenizer, b_model) if t else ([], [], []) for t in TEXTS]
    counts = Counter((g[0][-1], g[1][-1]) for _, _, groups in expected for g in groups)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}

    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    aligned = align.align_tokens(docs.repartition(3), *paths)
    for limit in (1_000_000, 5):
        rows = {r.doc_id: r for r in align.rate_links(aligned, limit).collect()}
        assert len(rows) == len(TEXTS)
        for i, (a, b, groups) in enumerate(expected):
            links = [(g[0][-1], g[1][-1]) for g in groups]
            written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
            assert (rows[i].n_a, rows[i].n_b, rows[i].groups) == (len(a), len(b), written), TEXTS[i]
            assert rows[i].n_links == len(links)
            assert rows[i].n_best == sum(counts[x] == best[x[1]] for x in links)
            assert rows[i].count_sum == sum(counts[x] for x in links)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align.rate_links(align.align_tokens(docs, *paths)).count() == 0
