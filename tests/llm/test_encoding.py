import os
from collections import Counter

import pytest
from kapflow.llm import pieces, tokens
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
BPE, MODEL = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def sampler():
    with open(MODEL, "rb") as file:
        return pieces.Sampler(pieces.Pieces(file.read()), 1.0)


def test_token_counts_equal_the_tokenizers(odd_docs):
    tokenizer = Tokenizer.from_file(BPE)
    for row in tokens.count_tokens(odd_docs, BPE, limit=2).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 2)


def test_token_counts_of_every_character():
    texts = [f"a{chr(i)}b {chr(i)}{chr(i)} x" for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    texts += ["aaaaaaaaa", "  \n\n a  b ", "<|endoftext|><|endoftext|> x"]
    expected = [len(e.ids) for e in Tokenizer.from_file(BPE).encode_batch(texts, add_special_tokens=False)]
    assert tokens.token_counter(tokens.MergeRules(BPE))(texts) == expected


def test_pieces_decode_to_the_same_text(odd_docs):
    encoded = pieces.encode_pieces(odd_docs, MODEL)
    rows = pieces.decode_texts(encoded, MODEL).collect()
    assert len(rows) == 10 and all(r["decoded"] == r["text"] for r in rows)
    again = pieces.encode_pieces(odd_docs.repartition(3), MODEL).collect()
    assert sorted(str((r["text"], r["pieces"])) for r in rows) == sorted(str((r["text"], r["pieces"])) for r in again)


def test_draws_follow_the_weights(sampler):
    """The shares of all segmentations of a short word, against their products of weights."""
    word = " the"
    ids, weight = sampler.pieces.ids, sampler.pieces.weight

    def paths(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                for tail, w in paths(rest[n:]):
                    yield (ids[rest[:n]], *tail), w + weight[ids[rest[:n]]]

    expected = {p: 2.718281828 ** w for p, w in paths(word.encode())}
    drawn, sizes = sampler.sample([word[1:]] * 20_000, list(range(20_000)))
    found, at = Counter(), 0
    for n in sizes:
        found[tuple(drawn[at:at + n].tolist())] += 1
        at += n
    assert set(found) <= set(expected)
    for path, w in expected.items():
        assert abs(found[path] / 20_000 - w / sum(expected.values())) < 0.02
