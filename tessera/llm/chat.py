"""Conversations as training examples: one example per assistant turn, with all turns before it as context and
only that reply trainable.

Turns are written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. A text that
holds such control strings itself gets one more bar after each of its ``<|``, so that the template's own marks stay
unambiguous and every text can be read back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escaped(text: Column) -> Column:
    """The text with one more bar in each ``<|``; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|+)", r"<|$1")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns(conv_id, turn, role, text)``: ``conv_id, example, text, loss_start,
    loss_end, last``.

    ``text`` is the conversation up to and including the reply; only its characters from ``loss_start`` up to
    ``loss_end`` are trainable. Turns after the last reply would be lost, so a conversation that does not end with
    one gets a closing example without a trainable part. ``last`` marks the example that holds all turns.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows are repeated turns. Null roles
    and texts count as empty. A conversation is written once and its examples are beginnings of it, so that what
    is shuffled grows with the turns and not with the examples' contexts.
    """
    role = F.replace(escaped(F.col("role").cast("string")), F.lit("\n"), F.lit(BREAK))
    piece = F.concat(F.lit(START), role, F.lit("\n"), escaped(F.col("text")), F.lit(END))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select(
        "conv_id", piece.alias("piece"), F.sum(F.length(piece)).over(so_far).alias("end"),
        F.length(escaped(F.col("text"))).alias("size"), F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("reply"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "piece", "size", "reply"))).alias("turns"))
    whole = whole.select("conv_id", F.array_join(F.col("turns.piece"), "").alias("all"),
                         F.transform("turns", lambda t: F.struct(t["end"], t["size"], t["reply"])).alias("turns"))
    marked = F.filter("turns", lambda t: t["reply"] | (t["end"] == F.length("all")))
    each = whole.select("conv_id", "all", F.posexplode(marked).alias("example", "t"))
    loss_end = F.when(F.col("t.reply"), F.col("t.end") - len(END)).otherwise(F.col("t.end"))
    loss_start = F.when(F.col("t.reply"), loss_end - F.col("t.size")).otherwise(F.col("t.end"))
    return each.select("conv_id", "example", F.substring("all", F.lit(1), F.col("t.end").cast("int")).alias("text"),
                       loss_start.alias("loss_start"), loss_end.alias("loss_end"),
                       (F.col("t.end") == F.length("all")).alias("last"))


def read_back(examples: DataFrame) -> DataFrame:
    """What a trainer would see of each conversation, read from its examples only: ``conv_id``, ``n_turns``, digest
    of all turns (role and text, each with a line feed), length and digest of all trainable text in order, and
    ``formatted_chars``, the characters of all examples."""
    loss = F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    parts = examples.select("conv_id", F.struct(
        "example", unescaped(loss).alias("loss"), F.length("text").cast("long").alias("chars"),
        F.when(F.col("last"), F.col("text")).alias("whole")).alias("e"))
    gathered = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("e")).alias("e"))
    turns = F.split(F.element_at("e.whole", -1), F.lit(r"<\|im_end\|>\n"))
    turns = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.concat(
        unescaped(F.replace(F.substring(t, F.lit(len(START) + 1), F.length(t)), F.lit(BREAK), F.lit("\n"))), F.lit("\n")))
    trained = F.array_join("e.loss", "")
    return gathered.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("e.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"))
