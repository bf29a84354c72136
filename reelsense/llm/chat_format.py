"""Chat formatting: every assistant turn becomes a training example of its own.

An example holds all turns before the reply as context and the reply, which
alone is trainable.  Turns are marked up as

    <|im_start|>ROLE
    TEXT<|im_end|>

and control strings inside a text are escaped reversibly: a ``<`` and a ``|``
with any number of backslashes between them get one backslash more, so ``<|``
never occurs in an escaped text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.llm.text import once, text_or_empty

START, END = "<|im_start|>", "<|im_end|>\n"
ROLE_BREAK = "<|nl|>"  # stands for a line break inside a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Explodes conversations (``conv_id, turn, role, text``) into examples.

    Returns ``conv_id, example, formatted, loss_start, loss_length, is_last``:
    the formatted text and the span of it (0-based, in code points) that is
    trained on.  A conversation that does not end in an assistant turn has one
    more example with all its turns and nothing to train on, so no turn is lost.
    Turns are ordered by number; repeated numbers by role and text.  A null role
    or text counts as empty, turns without a conversation id form one
    conversation, and an empty table gives no rows.

    A conversation's turns are gathered once; each prefix is built only in the
    row that needs it.
    """
    turn = F.struct("turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    marked = once(gathered, parts=F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), _header(t["role"]).alias("header"), escape(t["text"]).alias("body"))))
    n = F.size("parts")
    # Positions of the last turn of each example.
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.get("parts", i - 1)["reply"] | (i == n))
    examples = marked.select("conv_id", "parts", F.posexplode(ends).alias("example", "end"))
    last = F.get("parts", F.col("end") - 1)
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("end") - 1), lambda p: F.concat(
        p["header"], p["body"], F.lit(END))), "")
    built = once(examples.select("conv_id", "example", (F.col("end") == n).alias("is_last"), last.alias("last"),
                                 before.alias("before")),
                 context=F.concat("before", "last.header"))
    return built.select(
        "conv_id", F.col("example").cast("long").alias("example"),
        F.concat("context", "last.body", F.lit(END)).alias("formatted"),
        F.length("context").cast("long").alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).cast("long").alias("loss_length"), "is_last")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    blocks = F.slice(F.split(formatted, "<\\|im_start\\|>"), 2, F.length(formatted))
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
        unescape(b.substr(F.instr(b, "\n") + 1, F.length(b) - F.instr(b, "\n") - len(END))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from their formatted text.

    The turns come from the last example, which contains them all; the trained
    text is that under the loss spans, in order.
    """
    turns = read_turns(F.col("formatted"))
    trained = unescape(F.col("formatted").substr((F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int")))
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("n_chars"), trained.alias("trained"),
        F.when(F.col("is_last"), turns).alias("turns"))
    whole = read.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), F.sum("n_chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))),
                                 lambda e: e["trained"]), "").alias("trained"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
