"""Ranked search against a plain ranking of all texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.functions.text import STOP_WORDS
from reelhouse.operators import ranking
from reelhouse.plans.search import search_films
from tables import build, film

# Made-up texts: an empty one, only stop words, equal ones, accents and repeated words.
TEXTS = ["", "the of", "red fox", "Red FOX", "fox fox fox red hen", "éclair au café", "hen " * 30 + "fox", "a blue hen", None]
QUERIES = {1: "red fox", 2: "RED, red; fox!", 3: "the", 4: "hen café", 5: None, 6: "unknown"}


def _terms(text):
    return [w for w in re.findall(r"[^\W_]+", (text or "").lower()) if w not in STOP_WORDS]


def _plain(query, k):
    texts = [Counter(_terms(t)) for t in TEXTS]
    mean = sum(sum(t.values()) for t in texts) / len(texts)
    scores = {}
    for term in set(_terms(query)):
        n = sum(term in t for t in texts)
        for i, t in enumerate(texts):
            if term in t:
                score = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * t[term] / (t[term] + 1.2 * (0.25 + 0.75 * sum(t.values()) / mean))
                scores[i] = scores.get(i, 0) + score
    best = sorted((-round(s, 6), i) for i, s in scores.items())[:k]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_best_texts(spark, tmp_path):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "key int, text string")
    ranking.write_index(texts, str(tmp_path))
    found = ranking.search(spark, str(tmp_path), spark.createDataFrame(list(QUERIES.items()), "query_id int, text string"), k=3).collect()
    for number, query in QUERIES.items():
        assert sorted((r.rank, r.key, r.score) for r in found if r.query_id == number) == _plain(query, 3)


def test_stored_index_is_used_again(spark, tmp_path):
    queries = spark.createDataFrame([(1, "fox")], "query_id int, text string")
    films = build(spark, film=[film(7, "FOX"), film(8, "HEN")])
    index = str(tmp_path)
    # An index that was stopped before its totals were written.
    films["film"].select("title").write.parquet(f"{index}/postings-stopped")
    first = [tuple(r) for r in search_films(spark, films, queries, index).collect()]
    assert [r[:3] for r in first] == [(1, 1, 7)]
    assert [tuple(r) for r in search_films(spark, build(spark), queries, index).collect()] == first


def test_nothing_to_search(spark, tmp_path):
    queries = spark.createDataFrame([(1, "fox")], "query_id int, text string")
    assert search_films(spark, build(spark), queries, str(tmp_path)).where(F.col("rank") > 0).collect() == []
