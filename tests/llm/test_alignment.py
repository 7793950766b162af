"""Token alignment against a direct version of its definition."""

import bisect
import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from candlelake.llm import alignment
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_text_operators import prose


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_TOKENIZER))


def groups(text, tokenizers):
    """Token ids of both sides between common ends, from whole-text encoding."""
    first, second = tokenizers
    if not text:
        return []
    alphabet = alignment.byte_alphabet()
    raw = f" {text}".encode()
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
        return []
    ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b)]
    common = sorted(set(ends[0]) & set(ends[1]))
    found = [([], []) for _ in common]
    for k, side in enumerate((a, b)):
        for (i, _), end in zip(side, ends[k]):
            found[bisect.bisect_left(common, end)][k].append(i)
    return found


def expected(texts, tokenizers):
    cut = [groups(t, tokenizers) for t in texts]
    links = [Counter((x, y) for a, b in one for x in a for y in b) for one in cut]
    n_docs = Counter(pair for one in links for pair in one)
    best = {}
    for (a, _), n in n_docs.items():
        best[a] = max(n, best.get(a, 0))
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in one) for one in cut]
    return n_docs, [(k, sum(len(a) for a, _ in one), sum(len(b) for _, b in one), len(one), sum(mine.values()),
                     sum(m for p, m in mine.items() if n_docs[p] == best[p[0]]), sum(m * n_docs[p] for p, m in mine.items()),
                     hashlib.sha256(text.encode()).hexdigest() if one else "")
                    for k, (one, mine, text) in enumerate(zip(cut, links, written))]


TEXTS = [*ODD_TEXTS, *[prose(k) for k in range(12)], prose(3), "a ▁ b", "<|endoftext|> </s> <s>", " x", "x ", "a  b   c", "\tq\r\nz "]


def test_documents_match_the_definition(make_docs, tokenizers):
    got = sorted(tuple(r) for r in alignment.aligned(make_docs(TEXTS)).collect())
    assert got == expected(TEXTS, tokenizers)[1]
    assert alignment.aligned(make_docs([])).count() == 0


def test_small_blocks_give_the_same(make_docs, tokenizers, monkeypatch):
    texts = [prose(k % 15, 60, 30) for k in range(60)]
    docs = make_docs(texts)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 500)
    monkeypatch.setattr(alignment, "BLOCK_POSTINGS", 300)
    index = alignment.index(docs)
    n_docs, rows = expected(texts, tokenizers)
    assert {(r["a"], r["b"]): r["n_docs"] for r in alignment.pair_counts(index).collect()} == n_docs
    assert sum(r["n_links"] for r in alignment.pair_counts(index).collect()) == sum(r[4] for r in rows)
    assert sorted(tuple(r) for r in alignment.aligned(docs).collect()) == rows


def test_units_equal_whole_texts(tokenizers):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_TOKENIZER), encoding="utf-8") as f, \
            open(os.path.join(folder, alignment.PIECE_TOKENIZER), "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read(), max_units=40)
    rng = random.Random(4)
    signs = [*"abcXYZéßµªİıς'’s ll\n\t\r\x1c\x85  ,.!?&$#12½²Ⅷ́中文\U0001F600\xad▁", "'s", "'re", " the", " ab", "<s>", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(400)]
    sizes = [tuple(map(int, row)) for k in range(0, 400, 20) for row in zip(*aligner.align(texts[k:k + 20])[0])]
    assert [s[:3] for s in sizes] == [r[1:4] for r in expected(texts, tokenizers)[1]]
