"""Searching films by title and description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.text import STOP_WORDS, WORD_PATTERN, search_text
from reelhouse.operators import ranking
from reelhouse.session import new_run_dir
from reelhouse.sources.tables import Tables

# Queries that show what a search does: plain words, stop words, punctuation, and nothing to look for.
SAMPLE_QUERIES = ((1, "frozen harbor"), (2, "A ROBOT in the submarine"), (3, "poet, librarian; lighthouse"), (4, "the"))


def search_films(spark: SparkSession, source, queries: DataFrame | None = None, index: str | None = None, k: int = 10) -> DataFrame:
    """(query_id, rank, film_id, score): the ``k`` films that match each query (query_id, text) best.

    ``index`` names a folder that keeps the search index: it is built there if
    it does not exist, and used as it is if it does, without reading the films.
    """
    index = index or new_run_dir(spark, "film-index")
    if not ranking.has_index(spark, index):
        film = Tables.of(spark, source)["film"]
        ranking.write_index(film.select(film["film_id"].alias("key"), search_text(film["title"], film["description"]).alias("text")), index)
    if queries is None:
        queries = spark.createDataFrame(SAMPLE_QUERIES, "query_id int, text string")
    return ranking.search(spark, index, queries, k).withColumnRenamed("key", "film_id")


_SQL_STOP_WORDS = ", ".join(f"'{w}'" for w in STOP_WORDS)

SEARCH_FILMS_SQL = f"""
WITH words AS (
  SELECT film_id, unnest(regexp_extract_all(lower(title || coalesce(' ' || description, '')), '{WORD_PATTERN}')) AS term FROM film
), f AS (
  SELECT film_id, term, count(*) AS f FROM words WHERE term NOT IN ({_SQL_STOP_WORDS}) GROUP BY ALL
), l AS (SELECT film_id, sum(f) AS l FROM f GROUP BY film_id),
total AS (SELECT (SELECT count(*) FROM film) AS n_films, (SELECT sum(f) FROM f) / (SELECT count(*) FROM film) AS mean),
holders AS (SELECT term, count(*) AS n FROM f GROUP BY term),
queries(query_id, query) AS (VALUES {", ".join(f"({i}, '{q}')" for i, q in SAMPLE_QUERIES)}),
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '{WORD_PATTERN}')) AS term FROM queries),
scored AS (
  SELECT query_id, film_id, round(sum(ln(1 + (n_films - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM asked JOIN f USING (term) JOIN holders USING (term) JOIN l USING (film_id), total GROUP BY query_id, film_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, film_id)::INT AS rank, film_id, score
FROM scored QUALIFY rank <= 10
"""
