"""Formatting conversations as training windows with a token budget.

Prefix sums of the turns' tokens choose the windows: a window holds the whole
turns that start in one stretch of the conversation.  Every later window also
begins with the system turn and repeats the last turns before it, up to a
limit.  The loss mask covers assistant texts where they are new, never where
they are repeated.

Template: ``[INST]role\\ntext[/INST]`` for turns that are only read, and
``<s>text</s>`` for assistant turns.  A backslash is put into control strings
inside texts, and before backslashes, so that texts are read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.bpe import encoder, read_tokenizer
from reelhouse.llm.tables import join_small
from reelhouse.sources.store import materialize

TRAINED_ROLE = "assistant"

# Tokens that the marks of a turn are counted as.
_MARKS = 8

_control = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])|[<\[](?=\\)")
_escaped = re.compile(r"([\\<\[])\\")
_turn = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|<s>(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _control.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and where the escaped text starts and ends in it."""
    text = escape(text)
    head, tail = ("<s>", "</s>") if role == TRAINED_ROLE else (f"[INST]{escape(role)}\n", "[/INST]")
    return head + text + tail, len(head), len(head) + len(text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    return [(TRAINED_ROLE, unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2]))
            for m in _turn.finditer(formatted)]


def _counted(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, turn, role, text, start, end): turns with the tokens of their conversation before and with them.

    Tasks take ranges of the turns, so a conversation of any length is spread
    out; only one that crosses a border needs what the tasks before counted.
    """
    definition = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, shard, total, last = encoder(definition), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            starts, sizes = [], []
            for conv, text in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                total = total if conv == last else 0
                last = conv
                starts.append(total)
                sizes.append(len(enc.encode(text)) // 4 + _MARKS)
                total += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), shard, np.int32)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                names=[*batch.schema.names, "shard", "start", "size"])

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))).withColumn(
        "role", F.translate("role", "\n", " "))
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    counted = materialize(rows.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order).mapInArrow(
        count, f"conv_id {kind}, turn long, role string, text string, shard int, start long, size long"), "turns")
    # Conversations that cross a border: two for each border at most.
    crossing = counted.groupBy("conv_id").agg(F.min("shard").alias("a"), F.max("shard").alias("b")).where("a < b")
    before = Window.partitionBy("conv_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.join(crossing, "conv_id", "left_semi").groupBy("conv_id", "shard").agg(F.sum("size").alias("size")).select(
        "conv_id", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    start = F.col("start") + F.coalesce("before", F.lit(0))
    return join_small(counted, materialize(sums, "turn-starts"), ["conv_id", "shard"], "left").select(
        *order, start.alias("start"), (start + F.col("size")).alias("end"))


def training_windows(turns: DataFrame, tokenizer_path: str, budget: int = 4096, history: int = 512) -> DataFrame:
    """(conv_id, window, text, new_from, loss_spans, n_tokens): formatted windows of all conversations.

    ``turns`` needs conv_id, turn, role and text; null roles and texts are empty,
    a line break in a role becomes a space, and other columns are left out.  Turns with equal numbers stand in order of role and text.  ``new_from``
    is the character where the window's own turns begin, after the repeated
    ones; ``loss_spans`` are the (start, end) characters under the loss mask.

    A turn is never cut.  So a window keeps to the budget unless the system
    turn and one other turn are together longer than half of what the history leaves.
    """
    stretch = (budget - history) // 2
    counted = _counted(turns, tokenizer_path).withColumn("window", F.floor(F.col("start") / stretch))
    windows = materialize(counted.groupBy("conv_id", "window").agg(F.min("start").alias("new_from"), F.max("end").alias("upto")), "windows")
    # The next window starts where this one ends; after the last window there is none.
    following = windows.withColumn("next", F.floor(F.col("upto") / stretch)).join(
        windows.select("conv_id", F.col("new_from").alias("upto")), ["conv_id", "upto"], "left_semi")
    again = counted.join(following.select("conv_id", "window", "next", "upto"), ["conv_id", "window"]).where(
        (F.col("upto") - F.col("start") <= history) & ~((F.col("start") == 0) & (F.col("role") == "system")))
    system = counted.where("start = 0 AND role = 'system'").drop("window").join(
        windows.where("window > 0 AND new_from > 0").select("conv_id", "window"), "conv_id")
    columns = ["conv_id", "window", "start", "end", "role", "text"]
    rows = counted.select(*columns, F.lit(True).alias("new")).unionByName(
        again.withColumn("window", F.col("next")).select(*columns, F.lit(False).alias("new"))).unionByName(
        system.select(*columns, F.lit(False).alias("new")))
    # A window holds at most ``budget`` tokens and one turn, so its list is bounded.
    grouped = rows.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "role", "text", "new"))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own in batch.column(2).to_pylist():
                parts, length, new_from, spans = [], 0, None, []
                for t in own:
                    part, a, b = format_turn(t["role"], t["text"])
                    if t["new"]:
                        new_from = length if new_from is None else new_from
                        if t["role"] == TRAINED_ROLE:
                            spans.append({"start": length + a, "end": length + b})
                    parts.append(part)
                    length += len(part)
                out.append(("".join(parts), new_from, spans, sum(t["end"] - t["start"] for t in own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([r[i] for r in out], t) for i, t in enumerate(types))], names=names)

    names = ["conv_id", "window", "text", "new_from", "loss_spans", "n_tokens"]
    types = [pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.int64()]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(assemble, f"conv_id {kind}, window long, text string, new_from int,"
                                        " loss_spans array<struct<start: int, end: int>>, n_tokens long")


def conversation_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format conversations and read them back: per conversation, digests of its turns and of the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for conv, text, new_from, spans in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if state is None or state[0] != conv:
                    done += [state] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text[new_from:]):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in spans:
                    said = unescape(text[span["start"]:span["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode("utf-8", "replace"))
                state[5] += len(text)
            yield rows(done)
        yield rows([state] if state else [])

    def rows(done: list) -> pa.RecordBatch:
        values = [(c, n, h.hexdigest(), m, g.hexdigest(), f) for c, n, h, m, g, f in done]
        return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], t) for i, t in enumerate(types)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    windows = training_windows(turns.withColumn("conv_id", F.col("conv_id").cast("long")), tokenizer_path)
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
