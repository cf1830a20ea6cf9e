"""Turn rows of conversations into training strings with a loss mask, and read them back.

A conversation becomes one string of blocks, one for each run of turns by the
same role; ``NEXT`` separates the turns within a block:

    <|im_start|>user
    first question<|im_next|>a second one<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Texts cannot forge a marker: ``<|`` in a text is written ``<\\|`` (and ``<\\|``
as ``<\\\\|``, and so on), which ``read_turns`` undoes.  Everything is built from
Spark expressions.  Turns stand in order of their number, rows with equal or
missing numbers by role and text, missing numbers last; repeated rows stay.  A
null text or role counts as empty.  Rows without a conversation id form one
conversation.  Its whole text is one value of one row, so a conversation has
to fit one executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .text import read_table

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at the line break, so one within a role is written as backslash and n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conv_id: ``formatted``, and ``segments`` with its pieces in order.

    ``segments`` is an array of (text, loss) whose texts join to ``formatted``;
    ``loss`` marks the assistant's texts, the part that a model learns to write.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                    F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = turns.select("conv_id", "turns", F.col("turns.role").alias("roles"))
    # Where each run of turns by one role begins, and one place past the end.
    places = F.sequence(F.lit(0), F.size("turns"))
    begins = F.filter(places, lambda i: (i == 0) | (i == F.size("turns")) |
                      (F.get("roles", i) != F.get("roles", i - F.lit(1))))
    turns = turns.withColumn("begins", begins)
    runs = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda begin, k: F.slice("turns", begin + 1, F.get("begins", k + F.lit(1)) - begin))
    turns = turns.select("conv_id", runs.alias("runs"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(run: Column) -> Column:
        role = F.get(run, F.lit(0))["role"]
        header = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
        texts = F.transform(run, lambda t, i: F.array(
            segment(F.when(i == 0, header).otherwise(F.lit(NEXT)), F.lit(False)),
            segment(escape(t["text"]), role == "assistant")))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    merged = turns.select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
    return merged.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string holds, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = block.substr(F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(
            unescape_role(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of what formatted conversations say, for comparing two copies of a corpus."""
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("chars").alias("formatted_chars"))


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every formatted conversation."""
    return digest_conversations(format_conversations(read_table(spark, folder, "conversations")))
