"""Chat training examples by prefix-target expansion, and a digest read back from them.

Every assistant turn becomes an example of its own: all turns up to it as
context, and only that reply's text under the loss mask.  The template marks
turns as ``<turn role>text</turn>``; ``&``, ``<`` and ``>`` inside roles and
texts are written as entities, so no text can imitate a marker and the original
comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for char, entity in ENTITIES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for char, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def format_turn(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(">"), turn["text"], F.lit(CLOSE))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of each conversation.

    Input: conv_id, turn, role, text; other columns are not read.  Turns are
    ordered by turn, then role and text; a null role or text counts as empty.
    Returns conv_id, example (from 1), formatted, loss_start and loss_length (code
    points of ``formatted``, start from 1) and ``complete``, true on the one example
    that holds the whole conversation.  Turns after the last reply, or a
    conversation without one, give a closing example with nothing under the mask
    (loss_length 0, loss_start null), so that no turn is lost.
    """
    turn = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    ends = F.filter(places, lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns", F.posexplode(ends).alias("place", "last"))
    target = F.element_at("turns", F.col("last"))
    learned = target["role"] == "assistant"
    formatted = F.array_join(F.transform(F.slice("turns", 1, F.col("last")), format_turn), "")
    length = F.when(learned, F.length(target["text"])).otherwise(F.lit(0))
    shaped = examples.select("conv_id", (F.col("place") + 1).alias("example"), formatted.alias("formatted"),
                             learned.alias("_learned"), length.alias("loss_length"),
                             (F.col("last") == F.size("turns")).alias("complete"))
    start = F.length("formatted") - len(CLOSE) - F.col("loss_length") + 1
    return shaped.select("conv_id", "example", "formatted", F.when(F.col("_learned"), start).alias("loss_start"),
                         "loss_length", "complete")


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted example."""
    parts = F.slice(F.split(formatted, OPEN), 2, F.greatest(F.size(F.split(formatted, OPEN)) - 1, F.lit(0)))

    def read(part: Column) -> Column:
        role = F.substring_index(part, ">", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, read)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Digest of each conversation, read back from its formatted examples.

    n_turns and turns_sha256 (role, newline, text, newline per turn) come from the
    complete example; loss_chars and loss_sha256 cover the masked replies of all
    examples in order; formatted_chars is the length of all examples together.
    """
    reply = unescape(F.substring("formatted", F.coalesce("loss_start", F.lit(1)), F.col("loss_length")))
    turns = F.when(F.col("complete"), parse_turns(F.col("formatted")))
    read = examples.select("conv_id", "example", F.length("formatted").alias("chars"), reply.alias("reply"),
                           turns.alias("turns"))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    slim = read.select("conv_id", "example", "chars", "reply", F.size("turns").alias("n"), F.sha2(line, 256).alias("sha"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))),
                                       lambda r: r["reply"]), "")
    grouped = slim.groupBy("conv_id").agg(F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"),
                                          replies.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                          F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return their digests."""
    return conversation_digests(training_examples(conversations))
