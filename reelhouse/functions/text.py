"""Search terms from film text, tokenised with Spark's regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words dropped from the search terms (after numbering, so positions keep gaps).
STOP_WORDS = ("a", "an", "and", "in", "of", "the", "to", "who", "must")

# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def search_text(title: Column, description: Column) -> Column:
    """Title, a space and the description (title alone when there is none), lower-cased."""
    return F.lower(F.concat(title, F.coalesce(F.concat(F.lit(" "), description), F.lit(""))))


def term_positions(df: DataFrame, key: str, text: Column, stop_words=STOP_WORDS) -> DataFrame:
    """(key, term, positions): each term's 1-based word positions, ascending.

    Words are numbered in the text before stop words are removed.  One film's
    words stay within one task until the final grouping by (key, term).
    """
    words = df.select(key, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("_w"))
    exploded = words.select(key, F.posexplode("_w").alias("_pos", "term"))
    kept = exploded.where(~F.col("term").isin(*stop_words))
    return kept.groupBy(key, "term").agg(
        F.array_sort(F.collect_list((F.col("_pos") + 1).cast("int"))).alias("positions"))


def plain_name(*parts: Column) -> Column:
    """The parts as one name: lower-cased, one space for each run of white space and none around it."""
    return F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", *parts)), r"\s+", " "))


def shortened(text: Column, most: int) -> Column:
    """Every text left after taking out up to ``most`` characters, itself included.

    Two texts that at most ``most`` insertions, deletions and replacements tell
    apart have one of these in common.  There are about length**most / most! of them.
    """
    def without_one(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.char_length(t)), lambda i: F.concat(
            F.substr(t, F.lit(1), i), F.substr(t, i + 2)))

    left = F.array(text)
    for _ in range(most):
        left = F.array_distinct(F.flatten(F.transform(left, without_one)))
    return left
