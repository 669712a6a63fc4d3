"""Runs of repeating words against a plain version that tries every period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest

from reelhouse.llm import periodic_runs


def _plain_runs(words, least=24):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(least, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, q, length) for (start, length), q in found.items())


def _made_up_texts():
    rng = random.Random(11)
    texts = [None, "", "  \n", "a", "a " * 23, "a " * 24, "a b " * 12, "a b " * 11 + "a", "a b c d e f g h " * 3, "x\x1cy \x85 " * 20]
    for n in (30, 100, 500, 1500):
        for letters in (2, 3, 50):
            words = [str(rng.randrange(letters)) for _ in range(n)]
            for _ in range(3):
                at, period = rng.randrange(n), rng.randint(1, n // 4)
                for i in range(at + period, min(n, at + rng.randint(2, 6) * period)):
                    words[i] = words[i - period]
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


TEXTS = _made_up_texts()


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, low int, start int")


def _check(rows):
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row.doc_id] or "")
        runs = _plain_runs(words)
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        most = max(((Fraction(n, q), -s, -q, n) for s, q, n in runs), default=None)
        listed = "".join(f"{s},{n},{q}\n" for s, q, n in runs)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period, row.exponent_milli) == (
            (None,) * 4 if most is None else (-most[1], most[3], -most[2], int(1000 * most[0])))
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()


def test_runs_equal_those_of_all_periods(spark):
    _check(periodic_runs.run_digests(_frame(spark, TEXTS)).collect())


@pytest.mark.parametrize(("row_words", "long_text"), [(1, 0), (64, 500)])
def test_fragments_are_stitched(spark, monkeypatch, row_words, long_text):
    monkeypatch.setattr(periodic_runs, "_ROW_WORDS", row_words)
    monkeypatch.setattr(periodic_runs, "_LONG_TEXT", long_text)
    _check(periodic_runs.run_digests(_frame(spark, TEXTS)).collect())


@pytest.mark.parametrize("least", [3, 7, 40])
def test_other_lengths(spark, least):
    found = periodic_runs.find_runs(_frame(spark, TEXTS), min_length=least).collect()
    for doc, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert sorted((r.start, r.period, r.length) for r in found if r.doc_id == doc) == _plain_runs(words, least)


def test_repeated_rows_and_no_rows(spark):
    docs = _frame(spark, TEXTS[5:8])
    assert periodic_runs.run_digests(docs.unionByName(docs)).count() == 3
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
