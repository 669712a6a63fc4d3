"""Byte-pair encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged over,
so every such pair in a text marks a certain cut: the two sides are encoded
on their own and their ids concatenated.  Splitting patterns also look at
white space, so of these pairs only those are used where white space follows
other text; there every supported pattern ends a piece as well.

Fragments of plain Latin text, neighbours taken together, go through a rank
table built from the tokenizer's own merges; all others (other scripts,
combining marks, special tokens) through the tokenizer itself, which is
several times slower.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import read_table

# White space of ASCII, and what else Unicode calls white space, as character classes.
_ASCII_SPACE = "\t\n\v\f\r "
_OTHER_SPACE = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# How the two kinds of vocabulary split plain Latin text into pieces.
_BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^\sa-z\xdf-\xf6\xf8-\xff0-9]+").findall
_PLAIN = "!-~\xc0-\xd6\xd8-\xf6\xf8-\xff"
_plain = re.compile(f"[\n {_PLAIN}]+").fullmatch

# Word pieces that a task remembers at most.
_KEPT_WORDS = 200_000

# Stands for the end of a word in the rank table; plain text has no such character.
_END = "\x01"

_loaded: dict[tuple[int, bool], FragmentEncoder] = {}


def byte_alphabet() -> dict[str, int]:
    """Character -> byte, as byte-level vocabularies write their tokens.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; read once where the plan is built and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_table(model: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """Token bytes -> merge order, and merge order -> token id.

    A word-end suffix becomes the byte of ``_END``, joined before anything else.
    """
    alphabet, suffix = byte_alphabet(), model.get("end_of_word_suffix") or ""

    def as_bytes(token: str) -> bytes:
        ends = suffix and token.endswith(suffix)
        return bytes(alphabet[c] for c in (token[: -len(suffix)] if ends else token)) + _END.encode() * bool(ends)

    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    singles = [c for c in alphabet if c in model["vocab"]]
    ranks: dict[bytes, int] = {}
    ids = []
    for token in [*singles, *(c + suffix for c in singles if suffix), *merged]:
        if as_bytes(token) not in ranks:
            ranks[as_bytes(token)] = len(ids)
            ids.append(model["vocab"][token])
    return ranks, np.array(ids, "<u4")


class _Words(dict):
    """Word piece -> its ids.  The pieces met first are remembered: common ones come early."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < _KEPT_WORDS and len(piece) <= 32:
            self[piece] = ids
        return ids


class FragmentEncoder:
    """Encodes and decodes texts with one tokenizer definition.

    With ``plain``, special tokens' strings inside texts are plain text.
    """

    def __init__(self, definition: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        model = json.loads(definition)["model"]
        ranks, self.rank_ids = rank_table(model)
        self.whole_words = bool(model.get("end_of_word_suffix"))
        self.by_rank = tiktoken.Encoding(
            "ranks", pat_str=f"[^{_END}]*{_END}" if self.whole_words else _BYTE_PIECES, mergeable_ranks=ranks,
            special_tokens={}).encode_ordinary
        self.words = _Words(lambda piece: self.rank_ids[self.by_rank(piece + _END)].tobytes())
        alphabet = byte_alphabet()
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = {
            i: t.encode() if t in self.special else bytes(alphabet[c] for c in t if c in alphabet)
            for t, i in vocabulary.items()}
        if plain:
            self.special = set()
        joined = {pair for t in self.token_bytes.values() for pair in zip(t, t[1:], strict=False)}
        # White space that no token holds behind another kind of byte: there a cut is certain.
        spaces = set(_ASCII_SPACE.encode()) | {0xA0}
        self.certain = "".join(
            c for c in _ASCII_SPACE if not any(b == ord(c) and a not in spaces for a, b in joined))
        space = _ASCII_SPACE + _OTHER_SPACE
        uncertain = "".join(c for c in _ASCII_SPACE if c not in self.certain) + _OTHER_SPACE
        self.fragments = re.compile(
            f"(?:[\n ]*+[{_PLAIN}]++(?=[{self.certain}]|\\Z))++(?:[\n ]+\\Z)?"
            f"|[{space}]*[^{space}]+(?:[{uncertain}][{space}]*[^{space}]+)*|[{space}]+").findall

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text (none for null), as little-endian 32-bit integers."""
        return b"".join(map(self._encode_fragment, self.fragments(text))) if text else b""

    def _encode_fragment(self, fragment: str) -> bytes:
        if not _plain(fragment) or any(t in fragment for t in self.special):
            return np.array(self.tokenizer.encode(fragment, add_special_tokens=False).ids, "<u4").tobytes()
        if self.whole_words:
            return b"".join(map(self.words.__getitem__, _WORD_PIECES(fragment.lower())))
        return self.rank_ids[self.by_rank(fragment)].tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of byte-level ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encoder(definition: str, plain: bool = False) -> FragmentEncoder:
    """This process's encoder for a tokenizer definition, built once."""
    key = hash(definition), plain
    if key not in _loaded:
        _loaded[key] = FragmentEncoder(definition, plain)
    return _loaded[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = True) -> DataFrame:
    """(id, ids binary, decoded string): every text encoded, and decoded again from its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty
    text has no ids and decodes to the empty string.  Rows are independent:
    repeated rows give repeated results, other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition)
        for batch in batches:
            ids = [enc.encode(t) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([enc.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", "ids", *["decoded"] * decode]
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(encode, f"id {kind}, ids binary" + ", decoded string" * decode)
    return out.withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of the ids and of the decoded text."""
    return encode_texts(docs, tokenizer_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_bpe_documents(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    return encoding_digests(read_table(spark, source, "documents"),
                            default_tokenizer("byte_bpe_50k.json"))
