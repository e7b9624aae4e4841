"""Conversations as training windows: text with turn marks, and the spans that count for the loss.

A window holds whole turns within a token budget. Sums of turn sizes up to each
turn decide where windows begin; the system turn and the last turns before a
window are repeated in it, and only turns that are new in a window count for
its loss.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET, HISTORY = 1024, 256
# Turns whose sizes are summed together before the sums of a conversation are run up.
BLOCK_TURNS = 256

# Places inside control strings of this and other chat templates, where a backslash breaks them.
_INSIDE_CONTROL = r"(?i)(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """Double backslashes, and break every control string with one."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _INSIDE_CONTROL, r"\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_head(role: Column) -> Column:
    """The marks and the role that stand before a turn's text."""
    return F.concat(F.lit(TURN), escape(role), F.lit(TEXT))


def most_tokens(text: Column) -> Column:
    """The most tokens that a byte-level tokenizer makes of a text in any script.

    No text has more tokens than bytes. Of these, one is saved for each pair of
    small letters a-z, and one for each blank that joins the word after it.
    """
    return F.octet_length(text) - F.regexp_count(text, F.lit(r"[a-z]{2}| (?=[^\s])"))


def turn_tokens(role: Column, text: Column) -> Column:
    """Size of a formatted turn, marks included."""
    return most_tokens(F.concat(turn_head(role), escape(text), F.lit(END)))


def _running(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation, and add the tokens before each (``before``) and of its system turn.

    Sorted rows are cut into blocks of turn numbers first, so that a very long
    conversation is summed in many tasks and only its blocks are run up in one.
    """
    block = F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS)
    turns = turns.withColumn("block", block)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    inside = W.partitionBy("conv_id", "block").orderBy(*order)
    upto = inside.rowsBetween(W.unboundedPreceding, -1)
    blocks = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    # Of equal first turns, the longest counts.
    opening = F.min(F.struct(F.col("turn").isNotNull(), "turn", "role", (-F.col("tokens")).alias("less"))).alias("o")
    opened = F.first("o").over(blocks.rowsBetween(W.unboundedPreceding, W.currentRow))
    system = F.when(opened["role"] == "system", -opened["less"]).otherwise(0)
    earlier = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("t"), F.count("*").alias("c"), opening).select(
        F.col("conv_id").alias("c_id"), F.col("block").alias("c_block"),
        F.coalesce(F.sum("t").over(blocks), F.lit(0)).alias("t"), F.coalesce(F.sum("c").over(blocks), F.lit(0)).alias("c"),
        system.alias("system"))
    return (turns.join(earlier, F.col("conv_id").eqNullSafe(F.col("c_id")) & (F.col("block") == F.col("c_block")))
            .withColumn("number", F.row_number().over(inside) - 1 + F.col("c"))
            .withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0)) + F.col("t"))
            .select("conv_id", "number", "role", "text", "tokens", "before", "system"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``n_repeated`` and ``loss`` (start, end) of every training window.

    A window has at most ``budget`` tokens, marks included, up to ``history`` of
    them in repeated turns. A system turn that opens a conversation stands in all
    of its windows, and leaves the others less room. A window passes the budget
    only where one turn and the system turn do so by themselves, or where the
    system turn takes over three quarters of it. Rows go by turn, equal turns by
    role and text; NULL roles and texts are empty ones.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = _running(turns.withColumn("tokens", turn_tokens(F.col("role"), F.col("text"))))
    free = F.greatest(budget - F.col("system"), F.lit(budget // 4))
    turns = (turns.withColumn("free", free).withColumn("history", F.floor(F.col("free") * history / budget))
             .withColumn("room", F.col("free") - F.col("history")))
    room = F.col("room")
    # Turns within one stretch of `room` tokens share a window; a turn across its border has its own.
    first, last = (F.floor(x / room) for x in (F.col("before"), F.col("before") + F.col("tokens") - 1))
    turns = turns.withColumn("window", 2 * first + F.when(first == last, 0).otherwise(1))
    begins = turns.groupBy("conv_id", "window").agg(F.min("before").alias("begin"), F.min("number").alias("first_new"),
                                                   F.sum("tokens").alias("new"))
    begins = begins.select(F.col("conv_id").alias("w_conv"), F.col("window").alias("w"), "begin", "first_new", "new")

    # A turn can be history only in windows that begin within `history` tokens of its start.
    reach = F.floor((F.col("before") + F.col("history")) / room) * 2 + 1
    copies = turns.withColumn("to", F.explode(F.sequence("window", F.greatest(F.col("window"), reach))))
    joined = copies.join(begins, F.col("conv_id").eqNullSafe(F.col("w_conv")) & (F.col("to") == F.col("w")))
    near = joined.filter((F.col("window") == F.col("w")) | (
        F.col("before") >= F.col("begin") - F.greatest(F.least("history", F.col("free") - F.col("new")), F.lit(0))))
    system = turns.filter((F.col("number") == 0) & (F.col("role") == "system")).join(
        begins, F.col("conv_id").eqNullSafe(F.col("w_conv")) & (F.col("window") != F.col("w")))
    columns = ["conv_id", "w", "first_new", "number", "role", "text"]
    placed = near.select(columns).unionByName(system.select(columns)).distinct()

    new = F.col("number") >= F.col("first_new")
    body = escape(F.col("text"))
    head = turn_head(F.col("role"))
    turn = F.struct("number", F.concat(head, body, F.lit(END)).alias("formatted"), F.length(head).alias("head"),
                    F.length(body).alias("size"), (new & (F.col("role") == "assistant")).alias("target"))
    gathered = placed.groupBy("conv_id", "w").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.count_if(~new).alias("n_repeated"))

    def add(acc: Column, t: Column) -> Column:
        start = acc["end"] + t["head"]
        span = F.array(F.struct(start.alias("start"), (start + t["size"]).alias("end")))
        return F.struct((acc["end"] + F.length(t["formatted"])).alias("end"),
                        F.when(t["target"], F.concat(acc["loss"], span)).otherwise(acc["loss"]).alias("loss")).cast(kind)

    kind = "struct<end: int, loss: array<struct<start: int, end: int>>>"
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("loss")).cast(kind)
    return gathered.select("conv_id", F.col("w").alias("window"),
                           F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("text"), "n_repeated",
                           F.aggregate("turns", nothing, add)["loss"].alias("loss"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digests of each conversation, whose windows follow each other in order.

    Only one batch of windows is held at a time, however long a conversation is.
    """
    def finished(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def totals() -> tuple:
        return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    current = kind = turns = None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, _, n, turns_text, loss_n, loss_text, size in zip(*(column.to_pylist() for column in batch.columns)):
            if turns is None or conv_id != current:
                if turns is not None:
                    done.append(totals())
                current, turns, loss = conv_id, hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
            turns.update(turns_text)
            loss.update(loss_text)
            n_turns, loss_chars, chars = n_turns + n, loss_chars + loss_n, chars + size
        if done:
            yield finished(done)
    if turns is not None:
        yield finished([totals()])


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and loss text of each conversation, parsed from its windows.

    Digests are of all text in order: role, line break, text and line break of
    each turn that is new in its window, and the text under the loss spans. They
    are computed window by window in Python, since Spark's own digests need all
    text of a conversation in one value.
    """
    parts = F.slice(F.split("text", F.lit(r"<\|turn\|>"), -1), F.col("n_repeated").cast("int") + 2, F.length("text") + 1)

    def parse(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>", 2)
        return F.concat(unescape(halves[0]), F.lit("\n"), unescape(F.left(halves[1], F.length(halves[1]) - len(END))), F.lit("\n"))

    under_loss = F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", "window", F.transform(parts, parse).alias("turns"), F.array_join(under_loss, "").alias("loss_text"),
                          F.length("text").alias("chars"))
    rows = read.select("conv_id", "window", F.size("turns").alias("n_turns"), F.array_join("turns", "").cast("binary").alias("turns"),
                       F.length("loss_text").alias("loss_chars"), F.col("loss_text").cast("binary").alias("loss_text"), "chars")
    conv_id = T.StructType([windows.schema["conv_id"]])
    totals = T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(_digest, T.StructType(conv_id.fields + totals.fields)))
