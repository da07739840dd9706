"""Conversation repair against a search over all edits; chat formatting against
a replay in Python and as an exact round trip.  All turns are made up for the
tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.chat_format import END, escaped, format_conversations, learnt_text, turns_of, unescaped
from reelhouse.llm.conversation_repair import cheapest_edits, repair_conversations
from reelhouse.llm.queries import conversation_repairs, formatted_conversations

TURNS = "conv_id long, turn long, role string, text string"
EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def _searched(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest edits, ties by ASCII, from trying all of them in order."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, read, roles = heapq.heappop(waiting)
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if read == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", read, roles + role))
        if read < len(initials):
            heapq.heappush(waiting, (cost + 3, audit + "D", read + 1, roles))
            if faults[read] in "-t":
                kept = cost + (faults[read] == "t")
                heapq.heappush(waiting, (kept, audit + "K", read + 1, roles + initials[read]))
                for role in "ua":
                    heapq.heappush(waiting, (kept + 2, audit + "R", read + 1, roles + role))


def test_every_short_conversation_gets_its_cheapest_edits():
    for n in range(5):
        for initials in itertools.product("sua ", repeat=n):
            faults = "-t-b"[:n] if len(set(initials)) > 2 else "t-d-"[:n]
            assert cheapest_edits("".join(initials), faults) == _searched("".join(initials), faults)


def test_repair_reports_faults_and_the_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello!"),
        (1, 1, "user", "Hello!"),  # delivered twice
        (1, 4, "assistant", "Hi there, how"),  # cut off; turns 2 and 3 are missing
        (2, None, None, " \n"),
        (3, 0, "assistant", "Yes."),
        (3, 1, "user", "Thanks. \t"),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumn("cost", F.lit("a column of the table"))
    named = spark.createDataFrame([(1,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, named).collect()}
    assert sorted(found) == [1, 2, 3, 9]
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert [tuple(t) for t in found[1].repaired] == [
        ("system", "Be brief."), ("user", "Hello!"), ("assistant", "Hi there, how")
    ]
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert (found[3].cost, found[3].audit) == (4, "IKKI")
    assert [tuple(t) for t in found[3].repaired] == [
        ("user", ""), ("assistant", "Yes."), ("user", "Thanks. \t"), ("assistant", "")
    ]
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_repair_digest_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "A.")], TURNS)
    row = conversation_repairs(turns, turns).first()
    assert row.repaired_sha256 == hashlib.sha256("user:\nassistant:A.".encode()).hexdigest()
    nothing = turns.limit(0)
    assert conversation_repairs(nothing, nothing).collect() == []
    assert formatted_conversations(spark.createDataFrame([], EVENTS)).collect() == []


def test_a_long_conversation_is_repaired_in_one_parse():
    initials = "ua" * 5000 + "u"
    cost, audit = cheapest_edits(initials, "-" * len(initials))
    assert (cost, len(audit)) == (2, len(initials) + 1)


@pytest.mark.parametrize(
    "text", ["", "<turn", "</turn>", "<\\/turn>", "<\\\\turn\\", "a < b </turns>", "\n</turn>\n<turn user>\n", "é\U0001f600\\"]
)
def test_any_text_reads_back(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(escaped(F.col("t")).alias("e"), "t")
    assert not re.search("</?turn", row.first().e)
    assert row.select(unescaped(F.col("e"))).first()[0] == text


def test_a_log_is_replayed_into_final_turns(spark):
    log = [
        (1, 1, 0, "start", "user", None),
        (1, 2, 0, "delta", None, "What is </turn>"),
        (1, 3, 1, "start", "assistant", None),
        (1, 4, 1, "delta", None, "A wrong answer."),
        (1, 5, 2, "start", "user", None),
        (1, 6, 2, "delta", None, "Are you sure?"),
        (1, 7, 1, "regenerate", None, None),  # drops the turn that followed
        (1, 9, 1, "delta", None, "mark."),
        (1, 8, 1, "delta", None, "An end "),
        (1, 8, 1, "delta", None, "An end "),  # delivered twice
        (1, 10, 0, "edit", None, "What is </turn>?"),  # leaves the answer alone
        (1, 11, 2, "start", "user", None),
        (1, 12, 2, "delta", None, "Thanks <\\turn"),
        (1, 13, 3, "start", "assistant", None),
        (2, None, None, None, None, None),  # nothing known: an empty turn without a role
        (3, 1, 0, "start", "a>\n%0A", "odd role"),
    ]
    events = spark.createDataFrame(log, EVENTS).withColumn("formatted", F.lit(0))
    formatted = format_conversations(events).select(
        "*", turns_of(F.col("formatted")).alias("turns"), learnt_text(F.col("formatted"), F.col("loss_mask")).alias("learnt")
    )
    found = {r.conv_id: r for r in formatted.collect()}
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "What is </turn>?"), ("assistant", "An end mark."), ("user", "Thanks <\\turn"), ("assistant", "")
    ]
    assert found[1].formatted.startswith("<turn user>\nWhat is <\\/turn>?" + END + "<turn assistant>\nAn end mark.")
    assert found[1].learnt == "An end mark."
    assert [found[1].formatted[m.start : m.end] for m in found[1].loss_mask] == ["An end mark.", ""]
    assert [tuple(t) for t in found[2].turns] == [("", "")]
    assert [tuple(t) for t in found[3].turns] == [("a>\n%0A", "odd role")]


def test_formatted_digests(spark):
    log = [(1, 1, 0, "start", "user", "Hé"), (1, 2, 1, "start", "assistant", "<turn é")]
    row = formatted_conversations(spark.createDataFrame(log, EVENTS)).first()
    turns = "user\nHé\nassistant\n<turn é\n"
    assert (row.n_turns, row.loss_chars) == (2, 7)
    assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256("<turn é".encode()).hexdigest()
    assert row.formatted_chars == len("<turn user>\nHé" + END + "<turn assistant>\n<\\turn é" + END)
