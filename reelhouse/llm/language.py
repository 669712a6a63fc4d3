"""Language identification by compression.

Each language has a raw-content Zstandard dictionary made of sample texts.
A text is compressed with every dictionary, and the language whose dictionary
makes it smallest is chosen.  When the runner-up is almost as small, the text
is rejected: it is no clear case of any language.  How small a lead is too
small is learnt from labelled texts that are not in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.tables import few_rows, read_table
from reelhouse.sources.store import materialize

UNKNOWN = "und"

# The dictionaries are fitted on at most this many texts a language, this many characters from somewhere in each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 1000

# The margin rejects at most this share of clear texts.
CLEAR_LOSS = 0.002

# A text is compressed in blocks of this many bytes, so that long texts can't serve as their own dictionary.
_BLOCK = 1000

_between_words = regex.compile(r"\P{L}+").sub


def _words(text: str | None) -> bytes:
    """Lower-case letters only: numbers, punctuation and markup say nothing about the language."""
    return _between_words(" ", (text or "").lower()).strip().encode("utf-8", "replace")


def _sample(id_col: str) -> Column:
    """``SAMPLE_CHARS`` characters of a text, from a place that a hash of its id chooses."""
    places = F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))
    return F.substring("text", (F.pmod(F.xxhash64(F.lit(5), id_col), places) + 1).cast("int"), F.lit(SAMPLE_CHARS))


def fit_dictionaries(labelled: DataFrame, id_col: str = "doc_id") -> dict[str, bytes]:
    """Language -> dictionary content, the language with most texts first.

    The sample holds, for each of ``SAMPLE_TEXTS`` slices of the ids, the text
    with the smallest hash, so it is bounded, repeatable and drawn from all
    rows.  Rows without text or language are left out.
    """
    order = F.struct(F.xxhash64(F.lit(7), id_col), F.col(id_col), F.col("text"))
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).groupBy(
        "lang", F.pmod(F.xxhash64(id_col), F.lit(SAMPLE_TEXTS)).alias("slice")).agg(
        F.min_by(_sample(id_col), order).alias("text"), F.count(F.lit(1)).alias("n")).collect()
    texts: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.slice)):
        texts.setdefault(r.lang, []).append(r)
    return {lang: b" ".join(_words(r.text) for r in own)
            for lang, own in sorted(texts.items(), key=lambda x: (-sum(r.n for r in x[1]), x[0]))}


def _compressors(dictionaries: dict[str, bytes]) -> list[tuple[str, object]]:
    import zstandard as zstd

    out = []
    for lang, content in dictionaries.items():
        params = zstd.ZstdCompressionParameters.from_level(
            3, dict_size=len(content), source_size=_BLOCK, min_match=3, strategy=zstd.STRATEGY_GREEDY,
            write_content_size=False, write_dict_id=False, write_checksum=False)
        samples = zstd.ZstdCompressionDict(content.ljust(8), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        samples.precompute_compress(compression_params=params)
        out.append((lang, zstd.ZstdCompressor(dict_data=samples, compression_params=params).compress))
    return out


def score(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1: how much smaller than the runner-up) and in_dictionary.

    A text that is null or has no letter gets ``und`` and score 0.  Ties go to
    the language with more labelled texts.  Only the text is looked at; columns
    of ``docs`` with the names of the new ones are replaced.  Repeated rows
    give repeated results.  ``in_dictionary`` tells that the chosen language's
    dictionary holds a part of the text, which makes its score too high.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(dictionaries)
        for batch in few_rows(batches):
            *own, samples = batch.columns
            out = [_choose(_words(t), compressors) for t in batch.column("text").to_pylist()]
            held = [n > 0 and _words(s) in dictionaries[lang] for (lang, n), s in zip(out, samples.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.float64()), pa.array(held, pa.bool_())],
                names=[f.name for f in schema])

    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("in_dictionary", T.BooleanType())]
    rows = docs.drop(*(f.name for f in new)).withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([*rows.schema.fields, *new])
    return rows.select("*", _sample(id_col).alias("_sample")).mapInArrow(classify, schema)


def margin(scored: DataFrame) -> float:
    """The score below which at most ``CLEAR_LOSS`` of the texts lie whose language (``lang``) is recognised.

    All rows of ``scored`` (see :func:`score`) count, except texts in the
    dictionaries.  With too few of them to tell so small a share it is 0: then
    only ties are rejected.
    """
    clear = scored.where("lang = lang_pred AND score > 0 AND NOT in_dictionary").select("score", F.floor(F.col("score") * 10_000).alias("step"))
    steps = sorted(clear.groupBy("step").count().collect())
    below = int(CLEAR_LOSS * (sum(n for _, n in steps) + 1))
    if not below:
        return 0.0
    for step, n in steps:
        if below <= n:
            return clear.where(F.col("step") == step).orderBy("score").offset(below - 1).limit(1).first()["score"]
        below -= n


def fit_margin(labelled: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id") -> float:
    """The :func:`margin` of texts that are not scored yet."""
    return margin(materialize(score(labelled, dictionaries, id_col).select("lang", "lang_pred", "score", "in_dictionary"), "scores"))


def reject(scored: DataFrame, min_margin: float) -> DataFrame:
    """Scored texts with ``rejected``: true when the score is 0 or below ``min_margin`` (see :func:`margin`)."""
    return scored.drop("in_dictionary", "rejected").withColumn("rejected", (F.col("score") == 0) | (F.col("score") < min_margin))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with lang_pred, score and rejected: :func:`score` and :func:`reject` in one."""
    return reject(score(docs, dictionaries, id_col), min_margin)


def _blocks(words: bytes) -> list[bytes]:
    """What of a text is compressed: its blocks, or a shorter text repeated to fill some, starting at different places.

    Alone, a short text does not compress, and its size would be the same for every language.
    """
    if len(words) >= _BLOCK:
        return [words[i:i + _BLOCK] for i in range(0, len(words), _BLOCK)]
    words += b" "
    times = _BLOCK // len(words) + 1
    return [(words[i:] + words[:i]) * times for i in range(0, len(words), -(-len(words) // min(times, 8)))]


def _choose(words: bytes, compressors: list) -> tuple[str, float]:
    if not words or not compressors:
        return UNKNOWN, 0.0
    blocks = _blocks(words)
    sizes = [sum(len(compress(b)) for b in blocks) for _, compress in compressors]
    best = min(sizes)
    pick = sizes.index(best)
    second = min([s for i, s in enumerate(sizes) if i != pick], default=2 * best)
    return compressors[pick][0], (second - best) / second


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    scored = materialize(score(docs, fit_dictionaries(docs.where(~held_out()))).drop("text"), "scores")
    return reject(scored, margin(scored.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
