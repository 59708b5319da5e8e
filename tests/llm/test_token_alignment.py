"""Aligned tokens against whole texts encoded by both libraries and all pairs of tokens compared."""

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from legajo.llm import token_alignment
from legajo.llm.tokens import tokenizer_path

# made-up fragments that sit badly together: special tokens, odd spaces, marks, byte pieces
FRAGMENTS = ["a", "b'", " ", "  ", "\n", "\t", "'s", "é", "Σ", "<|endoftext|>", "<s>", "<0x41>", "1", "!", "\r\n",
             "\x1c", " ", "　", "你", "😀", "▁", "\u0085", "ing", "the", " the", "'ll", "|", ".", "\x00"]


def models():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(tokenizer_path("piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


def spans(parts):
    at = 0
    for x in parts:
        yield at, at + len(x)
        at += len(x)


def reference(texts):
    """Per text: ids, groups as text and links, from whole texts and every pair of tokens."""
    a_model, b_model = models()
    a, b = Tokenizer.from_str(a_model), SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    out = []
    for text in texts:
        if not text:
            out.append(("", []))
            continue
        want = " " + text
        found = a.encode(want, add_special_tokens=False)
        assert ByteLevel().decode(found.tokens) == want
        # the offsets are characters; bytes come from tokens that are whole, or one byte each
        sizes = [len(t) for t in found.tokens]
        a_spans = list(spans([b"x" * n for n in sizes]))
        ids = b.encode(text)
        parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                 for i in ids]
        if b"".join(parts) != want.encode():
            out.append(("", []))
            continue
        b_spans = list(spans(parts))
        links = [(i, j) for i, (s, e) in zip(found.ids, a_spans, strict=True)
                 for j, (t, f) in zip(ids, b_spans, strict=True) if s < f and t < e]
        groups, x, y = [], [], []
        ends = {e for _, e in a_spans} & {e for _, e in b_spans}
        rest = list(zip(ids, b_spans, strict=True))
        for i, (_, e) in zip(found.ids, a_spans, strict=True):
            x.append(str(i))
            if e in ends:
                while rest and rest[0][1][1] <= e:
                    y.append(str(rest.pop(0)[0]))
                groups.append(",".join(x) + "|" + ",".join(y))
                x, y = [], []
        out.append((";".join(groups), links))
    return out


def check(spark, texts, values):
    want = reference(values)
    count = Counter(x for _, links in want for x in links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = token_alignment.rate_links(token_alignment.align_tokens(texts(values), *models())).collect()
    assert len(rows) == len(values)
    for r in rows:
        groups, links = want[r.doc_id]
        assert r.groups == groups, values[r.doc_id]
        assert (r.n_groups, r.n_links) == (groups.count(";") + bool(groups), len(links))
        assert r.n_best == sum(count[x] == highest[x[1]] for x in links)
        assert r.count_sum == sum(count[x] for x in links)
    return rows


def test_alignment_equals_all_pairs(spark, texts):
    rng = random.Random(3)
    values = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    rows = check(spark, texts, values + [None, "", " ", "one two", "one two", "long word " * 3000])
    assert sum(r.n_groups > 0 for r in rows) > 500


def test_rare_pairs_are_joined_alike(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 20)
    check(spark, texts, ["the the the ing", "thing the 你", "a b c d e f g", "unusual spelling"] * 3)


def test_empty_table(spark, texts):
    found = token_alignment.align_tokens(texts(["a"]).limit(0), *models())
    assert token_alignment.rate_links(found).count() == 0
