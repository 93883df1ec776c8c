import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from playlake.llm import repair

TURNS = "conv_id bigint, turn bigint, role string, text string"


def by_search(symbols):
    """Cheapest edits by searching all of them in order of cost and letters."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(symbols) and state in (0, 3):
            return cost, audit
        add = lambda c, letter, step, s: heapq.heappush(heap, (cost + c, audit + letter, at + step, s))
        role = "a" if state == 2 else "u"
        after = {"a": 3, "u": 2}[role]
        add(5, "I", 0, after)
        if at < len(symbols):
            x = symbols[at]
            more = 5 * x.isupper()
            add(2, "D", 1, state)
            if x != "d":
                add(1 + more, "R", 1, after)
                if x.lower() == role or (x.lower() == "s" and state == 0):
                    add(more, "K", 1, 1 if x.lower() == "s" else after)


def test_cheapest_edits_like_a_search():
    """All short sequences, and long ones by way of a grammar."""
    short = ["".join(x) for n in range(5) for x in itertools.product("suaUxd", repeat=n)]
    draw = random.Random(3)
    long = ["".join(draw.choices("uuaasSUAxd", k=draw.randint(20, 200))) for _ in range(60)]
    forms, rules = repair.compress(short + long)
    assert rules
    known = dict(repair.MESSAGES)
    for rule, (a, b) in rules.items():
        known[rule] = repair.times(known[a], known[b])
    for s in short + long:
        assert repair.cheapest(repair.UNIT[:1], [known[x] for x in forms[s]]) == by_search(s), s


def one_by_one(rows):
    """Counts and repaired text of one conversation, row after row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(f"{r[1]}\0{r[2]}".encode()).hexdigest()))
    faults, seen, symbols = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        last = text.rstrip(repair.SPACES)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        x = role[:1] if role[:1] in ("s", "u", "a") else "x"
        symbols += "d" if fault in ("blank", "duplicate") else x.upper() if fault else x
        if fault:
            faults[fault] += 1
    cost, audit = by_search(symbols)
    out, at = [], 0
    for letter in audit:
        role = "assistant" if out and out[-1].startswith("user:") else "user"
        at += letter != "I"
        if letter != "D":
            own = rows[at - 1]
            out.append(f"{own[1] if letter == 'K' else role}:{'' if letter == 'I' else own[2]}")
    turns = {r[0] for r in rows} - {None}
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("batch", [7, 10_000])
def test_same_as_one_by_one(spark, batch):
    """Made-up conversations with faults, one far longer than a batch, repeated rows and nulls."""
    draw = random.Random(batch)
    talks = {}
    for conv in [None, *range(40), 1000]:
        n = 900 if conv == 7 else draw.randint(1, 14)
        talks[conv] = [(draw.choice([t, t, t + 1, None]) if draw.random() < 0.1 else t,
                        draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ["user", "assistant"][t % 2],
                        draw.choice(["Yes.", f"So {t}!", f"Is {t}?", f"and {t}", " \t", ""])) for t in range(n)]
        talks[conv] += draw.choices(talks[conv], k=n // 5)
        if conv is not None and conv % 3 == 0:
            talks[conv].append((-3, "system", "Be kind."))
    talks[9] += [(4, "tool", "Same.")] * 60
    rows = [(c, *r) for c, talk in talks.items() for r in talk]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found, messages = repair.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))
        digests = {r[0]: r[1] for r in repair.conversation_digests(messages).collect()}
        got = {r[0]: (*r[1:], digests.get(r[0], hashlib.sha256(b"").hexdigest())) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {c: one_by_one(talk) for c, talk in talks.items()}


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None, 3), (2, 5, None, "Hi.", 3), (2, 6, "assistant", "Yes.", 3)],
                                  f"{TURNS}, stretch int")
    found, messages = repair.repair_conversations(turns)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 1, 0, 0, 0, 2, "D"), (2, 0, 0, 0, 0, 1, 1, "RK")]
    assert [tuple(r) for r in messages.orderBy("place").select("role", "text").collect()] == [("user", "Hi."), ("assistant", "Yes.")]
    found, messages = repair.repair_conversations(turns.limit(0))
    assert found.count() == messages.count() == repair.conversation_digests(messages).count() == 0
