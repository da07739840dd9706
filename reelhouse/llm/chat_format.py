"""Training text from the event log of a chat service.

A chat client logs what happens, not what a conversation finally says: turns
start, text streams in pieces, users edit turns and ask for new answers.  The
log is replayed into final turns, and these are written with a template that
marks where each turn begins and ends and which characters a model learns
from.  Everything is built-in Spark functions.

A turn of role ``user`` saying ``Hi.`` reads::

    <turn user>
    Hi.
    </turn>

Inside texts, ``<turn`` and ``</turn`` get a backslash after the ``<``, and so
do texts that already have backslashes there, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "\n</turn>\n"
STARTS_ANEW = ("start", "edit", "regenerate")
LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _header(role: Column) -> Column:
    """First line of a turn; a line break in a role is written as %0A."""
    return F.concat(F.lit("<turn "), F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit(">\n"))


def replayed(events: DataFrame) -> DataFrame:
    """The final turns of each conversation: ``conv_id``, ``message``, ``role``
    and ``text``.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (number of the turn), ``kind``, ``role`` and ``text``:

    * ``start`` opens a turn of a role;
    * ``delta`` adds text to it;
    * ``edit`` puts a new text in its place and leaves later turns alone;
    * ``regenerate`` empties it and drops later turns that had started, as they
      follow from the old answer; they may start again.

    An event delivered twice counts once.  Events without ``seq`` come first, a
    missing text is empty, a missing kind is a delta, and a turn without a
    start has an empty role.  Other columns are not read.
    """
    seq = F.coalesce("seq", F.lit(-(2**63)))
    when = {kind: F.when(F.col("kind") == kind, seq) for kind in STARTS_ANEW}
    since = F.max(F.when(F.col("kind").isin(*STARTS_ANEW), seq))
    messages = (
        events.repartition("conv_id")  # serves every step up to the template
        .groupBy("conv_id", "message")
        .agg(
            since.alias("since"),
            F.coalesce(F.max(when["start"]), F.min(seq)).alias("started"),
            F.max(when["regenerate"]).alias("regenerated"),
            F.coalesce(F.max_by("role", when["start"]), F.lit("")).alias("role"),
            F.collect_set(F.struct(seq.alias("seq"), F.coalesce("text", F.lit("")).alias("text"))).alias("parts"),
        )
    )
    counted = F.filter(F.sort_array("parts"), lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("answered_anew", F.max("regenerated").over(earlier))
        .where("answered_anew is null or started > answered_anew")
        .select("conv_id", "message", "role", F.array_join(F.transform(counted, lambda p: p["text"]), "").alias("text"))
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation of the log (see :func:`replayed`): ``conv_id``,
    ``formatted`` and ``loss_mask``, the stretches of ``formatted`` to learn
    from as an array of ``start`` and ``end`` in code points, end exclusive.

    The mask covers the texts of assistant turns, without their marks.  An
    empty log gives an empty result.  A conversation is one text of the result
    and so has to fit in a task.
    """
    header, body = _header(F.col("role")), escaped(F.col("text"))
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    turns = (
        replayed(events)
        .select("conv_id", "message", "role", header.alias("header"), body.alias("body"))
        .withColumn("end", F.sum(F.length("header") + F.length("body") + len(END)).over(so_far) - len(END))
    )
    learnt = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    written = F.struct("message", F.concat("header", "body", F.lit(END)).alias("turn"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(written))["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNT_ROLE, learnt))).alias("loss_mask"),
    )


def turns_of(formatted: Column) -> Column:
    """The turns read back from a formatted conversation, as role and text."""
    blocks = F.split(formatted, END)

    def turn(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.substring(header, F.lit(len("<turn ") + 1), F.length(header) - len("<turn >"))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        text = F.substring(block, F.length(header) + 2, F.length(block))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def learnt_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, unescaped, nothing between the stretches."""
    pieces = F.transform(
        loss_mask,
        lambda m: unescaped(
            F.substring(formatted, (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int"))
        ),
    )
    return F.array_join(pieces, "")
