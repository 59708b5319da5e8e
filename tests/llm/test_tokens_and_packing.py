"""Token counts and packed pieces against the tokenizer library itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from legajo.llm import packing, tokens

# made-up fragments that sit badly together: special tokens, odd spaces, marks, contractions
FRAGMENTS = ["a", "b'", " ", "  ", "\n", "\t", " ", "'s", "é", "Σ", "́", "<|endoftext|>", "1", "!", ",", "\r\n",
             "\x0b", "\x1c", " ", "你", "😀", "\u0085", "re", "'ll", "|", "."]


def model(name):
    with open(tokens.tokenizer_path(name), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_text_s_tokens(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)] + ["", None, "long " * 30000]
    want = Tokenizer.from_str(model(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    encoder = tokens.PieceEncoder(model(name))
    found = list(encoder.encode(pa.array(texts, pa.string())))
    assert [x.tolist() for x in found] == [x.ids for x in want]
    assert encoder.counts(pa.array(texts, pa.string())).tolist() == [len(x.ids) for x in want]


def test_cache_encodes_only_new_contents(spark, texts, tmp_path):
    encoder = model("byte_bpe_50k.json")
    first = tokens.count_tokens(texts(["one two", "one two", None, "three"]), encoder, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in first) == [(0, 2), (1, 2), (2, 0), (3, 1)]
    stored = spark.read.parquet(str(next(tmp_path.iterdir())))
    assert stored.count() == 3
    again = tokens.count_tokens(texts(["three", "one two", "four five six"]), encoder, str(tmp_path))
    assert sorted((r.doc_id, r.n_tokens) for r in again.collect()) == [(0, 1), (1, 2), (2, 3)]
    assert spark.read.parquet(str(next(tmp_path.iterdir()))).count() == 4


def test_sequences_hold_every_token_once(texts):
    rng = random.Random(5)
    values = [" ".join(rng.choices(["red", "green", "blue,"], k=rng.choice([0, 3, 40, 900]))) for _ in range(60)] + [None]
    encoder = Tokenizer.from_str(model("word_bpe_49k.json"))
    rows = packing.pack(texts(values).repartition(3), model("word_bpe_49k.json"), sequence=256, block_tokens=4096).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(values):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for group in sequences.values():
        group.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in group])
        assert [r.offset for r in group] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).integers(20, 900, 3000).tolist()
    costs = [sum(packing.attention_cost(p[2], 2048) for p in s) for s in packing.assign(lengths, 2048)
             if sum(p[2] for p in s) == 2048]
    assert max(costs) < 1.35 * min(costs)


def test_empty_table(texts):
    assert packing.pack(texts([]), model("word_bpe_49k.json")).count() == 0
