"""The training-data operators against plain versions of them, on odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reading import data
from reelhouse.llm import bpe, chat, embeddings, jaccard, language, packing, repeats, secrets, token_files, winnowing
from reelhouse.llm.tables import few_rows

_made = random.Random(5)


def _prose(words: int) -> str:
    return " ".join("".join(_made.choice("abdeilmnorstué") for _ in range(_made.randint(2, 9))) for _ in range(words))


_LONG, _PASSAGE = _prose(6000), _prose(40)
# Made-up secrets.
_SECRETS = 'it Password = "hunter22" and api_key: abcdefg, AKIA' + "Q7" * 9 + " " + "0af3" * 8 + " token=abc"
TEXTS = [
    None, "", " \n\t ", "one two", "One\ttwo", "12345 !!", "A b c d e", _LONG, _LONG + " tail", _LONG[:20000], _PASSAGE, _PASSAGE,
    _prose(50) + " " + _PASSAGE, _PASSAGE + _prose(30), "la " * 400, "la " * 300 + "le", "é" * 300, "x" + "é" * 300, _SECRETS, _SECRETS,
    "<|endoftext|> <s> [INST] \\ </s>", "a\u00a0b c\u2003d e f g", "\U0001f600 ok \u0130stanbul", *(_prose(n) for n in (5, 20, 80, 300)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls in every other column and extra columns named like those that the operators use."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i, t, None if i % 3 else "en", None if i % 4 else "web", None, "x", "y", 1, "z") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long,"
                                " spans string, block string, start int, root string").write.parquet(f"{path}/documents.parquet")
    return path


def _texts() -> dict[int, str]:
    return {3 * i: t or "" for i, t in enumerate(TEXTS)}


def _by_id(df, key: str = "doc_id") -> dict:
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def _groups(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_similar_documents(spark, folder):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    sets = {}
    for i, text in _texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    groups = _groups(list(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = _by_id(jaccard.near_copy_groups(spark, folder))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), groups[i]) for i, s in sets.items()}


def test_blocks_link_all_groups_over_parts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**63, 50).astype(np.uint64)) for _ in range(4)]
    sets += [s[:-2] for s in sets]
    points = np.concatenate([jaccard.group_counts(np.zeros(len(s), int), s, 1) for s in sets])
    links = jaccard.linked_in_block(sets, points, np.arange(8), np.arange(4), np.arange(4, 8))
    assert sorted(links) == [(i, i + 4) for i in range(4)]


def test_repeats_are_cut(spark, folder):
    seen, expected = set(), {}
    for i, text in _texts().items():
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {i: tuple(r)[1:] for i, r in _by_id(repeats.unrepeated_documents(spark, folder)).items()} == expected


def test_texts_stay_in_place_after_the_cut(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.without_repeats(spark, docs, folder)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInArrow")]
    own = _by_id(docs)
    cut = _by_id(repeats.remove_repeats(docs, whole_characters=True).where("n_removed < n_bytes"))
    assert {i: tuple(r) for i, r in _by_id(out).items()} == {
        i: tuple({**own[i].asDict(), "text": r.kept.decode(), "n_chars": len(r.kept.decode())}.values()) for i, r in cut.items()}


def test_equal_strings_are_not_held_together(monkeypatch):
    held, sort = [], repeats.repeated_in_block
    monkeypatch.setattr(repeats, "repeated_in_block", lambda doc, *rest: held.append(len(doc)) or sort(doc, *rest))
    names = ["filed", "doc_id", "start", "count", "content"]
    strings = [(key, doc, 7, 1, bytes([65 + key]) * 100) for key in (1, 2) for doc in range(5000)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in strings[i:i + 700]]) for i in range(0, 10000, 700)]
    found = [tuple(r.values()) for b in repeats.repeats_in_sorted(iter(batches), 100) for r in b.to_pylist()]
    assert sorted(found) == sorted((doc, 7, 1) for doc in range(1, 5000) for _ in (1, 2))
    assert sum(held) == 2


def test_hashing_texts_for_repeats_takes_little_memory():
    texts = np.frombuffer((_LONG * 20).encode(), np.uint8)[:1 << 19]
    tracemalloc.start()
    repeats.anchor_runs(texts, np.array([len(texts)]), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 * len(texts)


def test_few_rows_keeps_all_rows_in_order():
    batches = [pa.record_batch({"n": pa.array(range(a, b))}) for a, b in ((0, 1200), (1200, 1200), (1200, 1203))]
    smaller = list(few_rows(iter(batches)))
    assert max(b.num_rows for b in smaller) <= 500
    assert [n for b in smaller for n in b.column(0).to_pylist()] == list(range(1203))


def test_secrets_by_pattern(spark, folder):
    rules = [("assign", secrets.PATTERNS["assign"][0], 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for i, r in _by_id(secrets.secrets_in_documents(spark, folder)).items():
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, _texts()[i]) if len(m[group]) >= least)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(f[2] == kind for f in found) for kind, *_ in rules)
        assert set(listed.split(",")) <= set(r.spans.split(","))


def test_keys_stand_out_in_source_code(spark):
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    # Made-up keys beside the source files of the running Python.
    keys = [(kind, "".join(_made.choice(symbols) for _ in range(_made.choice((24, 32, 40, 64))))) for kind, symbols in {
        "upper-case hex": digits + "ABCDEF", "base36": digits + letters, "upper-case base36": digits + letters.upper(),
        "base32": letters.upper() + "234567", "lower-case base32": letters + "234567",
        "base64": letters + letters.upper() + digits + "+/", "base64 for addresses": letters + letters.upper() + digits + "-_",
    }.items() for _ in range(50)]
    files = sorted(pathlib.Path(os.__file__).parent.glob("*.py"))
    rows = [("file", f.read_text(errors="replace")) for f in files] + [(kind, f"see {key}.") for kind, key in keys]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, kind string, text string")
    found = {r.kind: r.n for r in secrets.find_secrets(docs).join(docs, "doc_id").groupBy("kind").agg(
        F.sum(F.size(F.filter("spans", lambda s: s["kind"] == "random"))).alias("n")).collect()}
    assert found.pop("file") <= 0.01 * sum(len(re.findall("[A-Za-z0-9+/_-]{20,}", text)) for kind, text in rows if kind == "file")
    assert len(found) == 7 and all(n >= 45 for n in found.values()), found


def test_many_secrets_in_one_text(spark):
    # Made-up keys and passwords.
    parts = [f"{_made.getrandbits(128):032x}" if i % 3 else f"token=é{i} token: abc{i:05}" for i in range(5000)]
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = secrets.find_secrets(docs).join(docs, "doc_id").select("spans", secrets.redact(F.col("text"), F.col("spans")).alias("text")).first()
    found = [m.span() for m in re.finditer(r"[0-9a-f]{24,}|token: abc\d+", text)]
    assert [(s.start, s.end) for s in row.spans] == found
    assert row.text == re.sub(r"[0-9a-f]{24,}|token: abc\d+", "[SECRET]", text)


def test_fingerprints(spark):
    size = winnowing.GRAM + winnowing.WINDOW - 1
    shared = _prose(size)[:size + 3].replace(" ", "")[:size].ljust(size, "q")
    texts = [None, "", "x " * size, f"{_prose(30)} {shared} {_prose(9)}", f"{_prose(7)}\n{shared}", "one two"]
    got = _by_id(winnowing.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert got[0].fingerprint == got[1].fingerprint == []
    # Eight equal hashes: the rightmost is kept.
    assert [e.position for e in got[2].fingerprint] == [7]
    assert {e.hash for e in got[3].fingerprint} & {e.hash for e in got[4].fingerprint}
    assert len(got[5].fingerprint) == 1


def test_fingerprints_without_white_space(spark):
    # Made-up texts: characters in no meaningful order, a long encoded string and a few words.
    texts = ["".join(chr(_made.randint(0x4E00, 0x9FA5)) for _ in range(60)), f"{_made.getrandbits(900):x}", "these seven words are a short text"]
    rows = [(t, t[:len(t) * 3 // 4] + "z" * (len(t) // 4), t[::-1]) for t in texts]
    got = spark.createDataFrame(rows, "text string, edited string, other string").select(
        *(winnowing.likeness(winnowing.fingerprint(F.col("text")), winnowing.fingerprint(F.col(c))).alias(c) for c in ("edited", "other"))).collect()
    assert all(r.edited > 0 and r.other == 0 for r in got)


def _library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(name: str, end: list[int]) -> dict[int, np.ndarray]:
    tokenizer = _library(name)
    return {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + end, "<u4") for i, t in _texts().items()}


def test_encoding_equals_the_tokenizer(spark, folder):
    tokenizer, ids = _library("byte_bpe_50k.json"), _ids("byte_bpe_50k.json", [])
    for i, r in _by_id(bpe.byte_bpe_documents(spark, folder)).items():
        text = tokenizer.decode(ids[i].tolist(), skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids[i]), hashlib.sha256(ids[i].tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing_places_every_token_once(spark, folder):
    ids, docs, sequences = _ids("word_bpe_49k.json", [2]), {}, {}
    for r in packing.packed_documents(spark, folder).collect():
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        docs.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, sizes in ((docs, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for key, own in pieces.items():
            at = 0
            for start, length in sorted(own):
                assert start == at
                at += length
            assert at == sizes[key] if sizes else at <= 4096
    assert set(docs) == set(ids) and len(sequences) == -(-sum(map(len, ids.values())) // 4096)


def test_every_weighted_source_has_its_share(spark):
    # Made-up sources: 2000 with two documents each, and one with a single long document.
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('word ', 9) AS text", "concat('s', id % 2000) AS source")
    long = spark.range(4000, 4001).selectExpr("id AS doc_id", "repeat('word ', 5000) AS text", "'wanted' AS source")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs.unionByName(long), path, end_id=2, length=8192, weights={"wanted": 0.5}).where("sequence_id = 0").collect()
    share = sum(r.length for r in rows if r.source == "wanted") / 8192
    # The others keep their shares of the corpus.
    assert abs(share - 0.5 / (0.5 + 40000 / 45001)) < 0.02


def test_small_sources_are_spread(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MAX_QUEUES", 1)
    docs = spark.range(1200).selectExpr("id AS doc_id", "repeat('word ', 9) AS text", "IF(id < 600, 'a', IF(id < 900, 'b', 'c')) AS source")
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, length=1200).collect()
    for sequence in range(10):
        own = [r for r in rows if r.sequence_id == sequence]
        assert all(60 < sum(r.length for r in own if r.source == s) < 540 for s in "bc")


def test_token_files_round_trip(spark, folder):
    at, got = 0, _by_id(token_files.stored_token_checksums(spark, folder))
    for i, ids in sorted(_ids("word_bpe_49k.json", [1]).items()):
        assert tuple(got[i]) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_languages_of_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{data('sf0.01')}/documents.parquet").select("doc_id", "lang")
    scored = language.document_languages(spark, data("sf0.01")).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id")
    assert scored.where("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = _by_id(language.document_languages(spark, folder))
    assert [odd[i].lang_pred for i in (0, 3, 6, 15)] == ["und"] * 4


def test_texts_without_letters_or_with_few(spark):
    labelled = spark.read.parquet(f"{data('sf0.01')}/documents.parquet")
    dictionaries = language.fit_dictionaries(labelled)
    texts = [None, "", "½ 12", "²", "Ⅷ", "①②", "!? 7", "\u0301"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), dictionaries, 0.0).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in found} == {("und", 0.0, True)}
    # Equal dictionaries make every text equally small.
    same = dict.fromkeys("ab", b"one two three")
    ties = language.identify(spark.createDataFrame([(1, "one"), (2, "one two " * 400)], "doc_id int, text string"), same, 0.0).collect()
    assert [(r.lang_pred, r.rejected) for r in ties] == [("a", True)] * 2
    short = labelled.where("length(text) < 60 AND lang IS NOT NULL")
    kept = language.identify(short, dictionaries, 0.0).where("NOT rejected AND lang = lang_pred").count()
    assert kept >= 0.8 * short.where(F.col("text").rlike(r"\p{L}")).count()


def test_samples_come_from_anywhere(spark):
    docs = spark.createDataFrame([(i, "a" * 5000 + "b" * 5000, "x") for i in range(400)], "doc_id int, text string, lang string")
    content = language.fit_dictionaries(docs)["x"]
    assert 0.2 < content.count(b"b") / len(content) < 0.8


def test_unknown_languages_are_rejected(spark):
    docs = spark.read.parquet(f"{data('sf0.1')}/documents.parquet").where("length(text) BETWEEN 400 AND 2000")
    learnt = docs.where("lang <> 'es'")
    dictionaries = language.fit_dictionaries(learnt)
    rejected = {r.lang: r.share for r in language.identify(docs, dictionaries, language.fit_margin(learnt, dictionaries)).groupBy("lang").agg(
        F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert rejected.pop("es") > 0.5 and max(rejected.values()) < 0.02


def test_every_labelled_text_counts_for_the_margin(spark):
    docs = spark.read.parquet(f"{data('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    dictionaries = language.fit_dictionaries(docs)
    least = language.fit_margin(docs, dictionaries)
    clear = language.identify(docs, dictionaries, 0.0).where("lang = lang_pred AND score > 0")
    # Up to 64 texts a language are in the dictionaries and don't count.
    below, n = clear.agg(F.count_if(F.col("score") <= least), F.count(F.lit(1))).first()
    assert 0 <= language.CLEAR_LOSS * n - below < 2 + language.CLEAR_LOSS * 64 * len(dictionaries)


def test_conversations_are_read_back(spark):
    # Made-up turns with the template's own control strings.
    said = [("system", "be kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok \\[/INST]"), ("user", None), ("assistant", "")]
    long = [("user" if i % 2 else "assistant", _prose(300)) for i in range(30)]
    rows = [(c, i, role, text) for c, own in ((1, said), (2, long), (None, said), (3, [("assistant", _LONG)])) for i, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = _by_id(chat.conversation_digests(turns, path), "conv_id")
    for conv, own in ((1, said), (2, long), (None, said), (3, [("assistant", _LONG)])):
        every = "".join(f"{role}\n{text or ''}\n" for role, text in own)
        learnt = "".join(text or "" for role, text in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(every.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    windows = chat.training_windows(turns.where("conv_id = 2"), path, budget=4096)
    assert windows.count() > 1 and windows.where("n_tokens > 4096").isEmpty()


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(12, 8))]
    vectors += [[x + 0.02 for x in v] for v in vectors[:6]] + [vectors[0], [0.0] * 8, None, [], [1.0, None], [float("nan")] * 8, [1e300] * 8, [1e-300] * 8]
    labels = [["a", "b", None][i % 3] if i < 18 else "a" for i in range(len(vectors))]
    rows = spark.createDataFrame([(i, x, v) for i, (x, v) in enumerate(zip(labels, vectors))], "vec_id long, label string, embedding array<double>")
    unit = {}
    for i, v in enumerate(vectors):
        if labels[i] and v and None not in v and np.isfinite(v).all() and np.any(v):
            unit[i] = np.array(v) / np.abs(v).max()
            unit[i] /= np.linalg.norm(unit[i])

    def linked(a, b):
        return a in unit and b in unit and labels[a] == labels[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98

    groups = _groups(range(len(vectors)), linked)
    for i, r in _by_id(embeddings.near_duplicates(rows), "vec_id").items():
        assert (r.n_links, r.component_id, r.kept) == (sum(linked(i, j) for j in groups if j != i), groups[i], groups[i] == i)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_takes_odd_rows(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Whole rows twice, one id with two texts, and a row of nulls.
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 30").withColumn("text", F.lit("other words"))).unionByName(
        docs.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema)))
    docs = docs if rows == "odd" else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        count = out.count()
        assert count > 0 if rows == "odd" else count == 0, name
        if name in ("near_copies", "repeats", "secrets"):
            assert out.columns == docs.columns and out.select("doc_id").distinct().count() == count
        if name == "secrets":
            assert out.where("text LIKE '%hunter22%'").isEmpty()
