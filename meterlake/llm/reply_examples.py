"""Chat training examples by prefix and target: each assistant turn becomes an example of its own.

An example holds all turns before its reply as context, and only the reply is trainable. Marks set turns apart;
where a text holds such a mark itself, or a control string that tokenizers know, a backslash is put inside it, so
that text can never pass for a mark. ``read_examples`` takes these backslashes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before a role, before its text and after it.
START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: What follows the first sign of a control string: marks like ``<|end|>``, and ``<s>``, ``</s>``, ``<unk>``, ``[INST]``, ``[/INST]``.
_REST = r"(?=\||/?s>|unk>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first sign of each control string, also where backslashes stand there already."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST, r"$1$2")


def reply_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each turn of ``trained_role``, with all turns before it as context.

    ``conversations`` has a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered by ``turn``, null
    first, then by role and text; a null role or text is empty, and rows without ``conv_id`` are one conversation. Returns
    ``conv_id``, ``example`` (from 0), ``text``, the trainable span ``loss_start`` to ``loss_end`` in characters of it, and
    ``last``. Turns after the last reply are kept by a last example with an empty span. An empty table gives an empty
    result; further columns are ignored.

    A conversation is gathered in one task, which makes its examples one after the other.
    """
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    body = escape(part("text"))
    turns = conversations.select("conv_id", F.struct(
        "turn", part("role").alias("role"), part("text").alias("text"), F.length(body).alias("size"),
        F.concat(F.lit(START), escape(part("role")), F.lit(TEXT), body, F.lit(END)).alias("marked")).alias("own"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("turns")).select(
        "conv_id", F.size("turns").alias("n"), F.col("turns.marked").alias("marked"), F.col("turns.size").alias("size"), F.col("turns.role").alias("role"))
    targets = F.filter(F.sequence(F.lit(1), F.col("n")), lambda k: (F.element_at("role", k) == trained_role) | (k == F.col("n")))
    one = gathered.select("*", F.posexplode(targets).alias("example", "k"))
    text = F.array_join(F.slice("marked", 1, F.col("k")), "")
    trained = F.element_at("role", F.col("k")) == trained_role
    end = F.length("example_text") - len(END)
    return one.select("conv_id", "example", text.alias("example_text"), (F.col("k") == F.col("n")).alias("last"),
                      F.when(trained, F.element_at("size", F.col("k"))).alias("size")).select(
        "conv_id", "example", F.col("example_text").alias("text"), F.coalesce(end - F.col("size"), end).alias("loss_start"), end.alias("loss_end"), "last")


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations as they stand in their examples: what is trainable, and what all turns say.

    Returns ``conv_id``, ``n_turns``, ``turns`` (of role and text, from the last example), ``trained`` (the texts of all trainable
    spans, in order) and ``formatted_chars`` (the length of all examples).
    """
    marked = F.slice(F.split("text", F.lit(END.replace("|", r"\|")), -1), 1, F.size(F.split("text", F.lit(END.replace("|", r"\|")), -1)) - 1)
    role = lambda t: unescape(F.substring(F.substring_index(t, TEXT, 1), len(START) + 1, 2**31 - 1))
    turn = lambda t: F.struct(role(t).alias("role"), unescape(F.substring_index(t, TEXT, -1)).alias("text"))
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", "example", F.length("text").alias("chars"), F.when(F.col("last"), F.transform(marked, turn)).alias("turns"),
                           F.when(F.col("loss_end") > F.col("loss_start"), trained).alias("trained"))
    return read.groupBy("conv_id").agg(
        F.max_by("turns", "example").alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained")))).alias("trained"),
    ).select("conv_id", F.size("turns").cast("long").alias("n_turns"), "turns", F.col("trained.trained").alias("trained"), "formatted_chars")


def example_digests(examples: DataFrame) -> DataFrame:
    """Counts and digests of each conversation as read back from its examples, to compare with what they were made from.

    ``turns_sha256`` covers each turn's role and text, a line feed after either; ``loss_chars`` and ``loss_sha256`` cover all
    trainable texts, joined.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_examples(examples).select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
