"""Whole documents packed into sequences: every token once, no gaps inside, few sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reading import data
from reelhouse.llm import best_fit
from reelhouse.llm.bpe import default_tokenizer

# Made-up texts: nulls, empty ones, repeats and some that are longer than a sequence.
TEXTS = [None, "", "one", "one", "word " * 9, "word " * 10, "word " * 47, "a b c", "x " * 3, *("z " * n for n in range(12))]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, share string, offset int")


@pytest.mark.parametrize("shares_of", [4, 1000])
def test_pieces_hold_all_tokens(spark, monkeypatch, shares_of):
    monkeypatch.setattr(best_fit, "_SHARE_PIECES", shares_of)
    path = default_tokenizer("word_bpe_49k.json")
    rows = best_fit.pack_best_fit(_frame(spark, TEXTS), path, end_id=0, length=10, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.ids) for r in own] == [(i, at, ids[at:at + 10]) for i, at in enumerate(range(0, len(ids), 10))]
        assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 10


def test_every_choice_is_the_smallest_sum():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 21, 300)
    sequence, offset = best_fit.place(sizes, 20)
    gaps = {}
    for piece in np.argsort(-sizes, kind="stable"):
        size, chosen = int(sizes[piece]), int(sequence[piece])

        def squares(after):
            kept = np.bincount([g for g in after.values() if g], minlength=21)
            return int((kept * kept).sum())

        options = {s: squares(gaps | {s: g - size}) for s, g in gaps.items() if g >= size}
        if options:
            assert options[chosen] == min(options.values())
        else:
            assert chosen not in gaps
        assert offset[piece] == 20 - gaps.get(chosen, 20)
        gaps[chosen] = gaps.get(chosen, 20) - size


def test_little_padding_on_a_corpus(spark):
    rows = best_fit.tightly_packed_documents(spark, data("sf0.01"))
    length, sequences = rows.selectExpr("sum(length)", "count(DISTINCT sequence_id)").first()
    assert sequences <= -(-length // 2048) + 2


def test_no_documents(spark):
    assert best_fit.pack_best_fit(_frame(spark, []), default_tokenizer("word_bpe_49k.json"), end_id=0).collect() == []
