import random

import pytest

from playlake.llm import quotes
from playlake.llm.quotes import link_quotes

MESSAGES = "conv_id bigint, turn bigint, role string, text string, thread string"


def link(spark, rows):
    out = link_quotes(spark.createDataFrame([(*r, "x") for r in rows], MESSAGES)).collect()
    return [(r["conv_id"], r["turn"], r["text"], r["quote_levels"], r["reply_to"], r["thread"]) for r in out]


def test_threads_are_rebuilt(spark):
    """A made-up mail exchange with two threads."""
    rows = [(1, 1, "a", "Shall we meet?\nOn Monday?"), (1, 2, "b", "Other topic."),
            (1, 3, "b", "> shall  we MEET?\n> On Monday?\nYes."),
            (1, 4, "c", ">Other topic.\r\nTell me more."),
            (1, 5, "a", "> > Shall we meet?\n> > On Monday?\n> Yes.\n\nFine."),
            (1, 6, "c", "> On Monday?\nRather Tuesday."), (1, 7, "c", "> Never said.\nWhat?"),
            (2, 9, "a", "> Yes.\nNot this conversation.")]
    assert link(spark, rows) == [
        (1, 1, "Shall we meet?\nOn Monday?", 0, None, 1), (1, 3, "Yes.", 1, 1, 1), (1, 5, "Fine.", 2, 3, 1),
        (1, 6, "Rather Tuesday.", 1, 1, 1), (1, 2, "Other topic.", 0, None, 2), (1, 4, "Tell me more.", 1, 2, 2),
        (1, 7, "What?", 1, None, 7), (2, 9, "Not this conversation.", 1, None, 9)]


def test_deeper_quotes_link_where_outer_ones_match_nothing(spark):
    """Made-up mails; the message between is missing or was changed."""
    rows = [(1, 1, "a", "Shall we meet?"), (1, 2, "b", "Where is the key?"), (1, 4, "c", "> > Shall we meet?\nFine."),
            (1, 5, "c", ">>> Where is the key?\n>> Shall we meet?\n> Never said.\nHere."),
            (1, 6, "a", "> > Shall we meet?\n> Where is the key?\nNo idea.")]
    assert link(spark, rows) == [
        (1, 1, "Shall we meet?", 0, None, 1), (1, 4, "Fine.", 2, 1, 1), (1, 5, "Here.", 3, 1, 1),
        (1, 2, "Where is the key?", 0, None, 2), (1, 6, "No idea.", 2, 2, 2)]


@pytest.mark.parametrize("block", [3, 1000])
def test_repeated_answers_like_a_search(spark, monkeypatch, block):
    """Made-up talks of few different answers, each quoting one or two of them."""
    monkeypatch.setattr(quotes, "BLOCK", block)
    draw, rows = random.Random(block), []
    said = ["Yes.", "No.", "Maybe so.", "Why?"]
    for conv in range(12):
        for turn in range(draw.randint(1, 30)):
            asked = [(level, draw.choice(said)) for level in (2, 1) if draw.random() < 0.6]
            rows.append((conv, turn, "a", "\n".join([*(f"{'> ' * n}{t}" for n, t in asked), draw.choice(said)])))
    expected = {}
    for conv, turn, _, text in rows:
        expected[conv, turn] = None
        for marks in ("> ", "> > "):
            for t in [x[len(marks):] for x in text.split("\n") if x.startswith(marks) and x[len(marks)] != ">"]:
                before = [r[1] for r in rows if r[0] == conv and r[1] < turn and r[3].split("\n")[-1] == t]
                if before and expected[conv, turn] is None:
                    expected[conv, turn] = max(before)
    assert {(r[0], r[1]): r[4] for r in link(spark, rows)} == expected


def test_long_chains_and_odd_rows(spark):
    chain = [(1, i, None, f"> message {i - 1}\nmessage {i}") for i in range(40)]
    assert {r[-1] for r in link(spark, chain)} == {0}
    odd = [(None, None, None, None), (2, 1, None, ""), (2, 1, None, ""), (2, None, "a", "> x"), (2, 3, "a", ">>> \n>")]
    assert len(link(spark, odd)) == 5 and link(spark, []) == []
