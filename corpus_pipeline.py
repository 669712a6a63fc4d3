"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept.  Its result is written to
the shared work folder and read back, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import jaccard, language, packing, repeats, secrets
from reelhouse.llm.bpe import default_tokenizer
from reelhouse.llm.tables import one_per_id, read_table
from reelhouse.sources.store import materialize


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``texts`` (doc_id, text) in place of their own; the columns keep their order."""
    kept = one_per_id(docs.drop("text", "n_chars")).join(texts, "doc_id").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are no clear case of any language; fill in the language where it is missing.

    A document without letters is dropped.  If no document has a language, nothing can be learnt and all stay.
    """
    dictionaries = language.fit_dictionaries(docs)
    if not dictionaries:
        return docs
    scored = materialize(language.score(docs, dictionaries), "scored")
    return language.reject(scored, language.margin(scored)).where(~F.col("rejected")).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies keep the document with the smallest id."""
    kept = jaccard.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return one_per_id(docs).join(kept, "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a document of which nothing is left goes."""
    kept = repeats.remove_repeats(docs.drop("n_chars"), whole_characters=True, with_others=True).where("n_removed < n_bytes")
    return kept.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text")).select(
        *(F.col(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    spans = secrets.find_secrets(docs).where(F.size("spans") > 0)
    texts = one_per_id(docs.select("doc_id", "text")).join(spans, "doc_id", "left")
    return _with_text(docs, texts.select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("text")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences that each hold the corpus's mixture of sources, one row per piece of a document."""
    return packing.pack(docs, default_tokenizer("word_bpe_49k.json"), end_id=2, with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("repeats", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
