"""Repair conversations whose roles are out of order or whose messages are damaged.

Each message is one symbol for its role and fault.  What the cheapest edits of
a stretch of symbols cost depends only on which roles may come next before and
after it, so a stretch has a small matrix, and matrices of neighbours multiply
(adding costs, keeping the least).  Pairs of symbols that many conversations
share become rules of a grammar whose matrices are computed once.  A long
conversation is cut anywhere and its stretches' matrices are multiplied.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Collection, Iterator
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.session import saved

SPACES = " \t\n\x0b\f\r"
#: Which role leads where: 0 nothing said yet, 1 after the system's message,
#: 2 after the user, 3 after the assistant.  A conversation ends at 0 or 3.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: How often a pair of symbols must occur to become a rule.
LEAST_PAIRS = 4

#: Edits so far: a string or (length, first part, second part), so that parts are shared.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def join(a: Rope, b: Rope) -> Rope:
    return b if a == "" else a if b == "" else (
        (len(a) if isinstance(a, str) else a[0]) + (len(b) if isinstance(b, str) else b[0]), a, b)


def flat(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            stack += part[2], part[1]
    return "".join(out)


def before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes first in ASCII order.  Shared parts are skipped whole."""
    one, two = [a], [b]
    while one and two:
        x, y = one.pop(), two.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            one += [x[n:]] * (len(x) > n)
            two += [y[n:]] * (len(y) > n)
        elif isinstance(y, str) or (not isinstance(x, str) and x[0] >= y[0]):
            one += x[2], x[1]
            two.append(y)
        else:
            one.append(x)
            two += y[2], y[1]
    return bool(two)


def better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Edits of equal cost never begin with one another, so what wins in a
    stretch also wins in all that holds it."""
    return b is None or a[0] < b[0] or a[0] == b[0] and before(a[1], b[1])


def times(left: Matrix, right: Matrix) -> Matrix:
    out = []
    for row in left:
        best: list[tuple[int, Rope] | None] = [None] * 4
        for a, then in zip(row, right):
            if a:
                for k, b in enumerate(then):
                    if b and (best[k] is None or a[0] + b[0] <= best[k][0]):
                        found = a[0] + b[0], join(a[1], b[1])
                        if better(found, best[k]):
                            best[k] = found
        out.append(best)
    return out


def _matrix(steps: list[tuple[int, int, int, str]]) -> Matrix:
    out: Matrix = [[None] * 4 for _ in NEXT]
    for i, j, cost, letter in steps:
        if better((cost, letter), out[i][j]):
            out[i][j] = cost, letter
    return out


UNIT = _matrix([(i, i, 0, "") for i in range(4)])
_ONE = _matrix([(i, i, 0, "") for i in range(4)]
               + [(i, j, INSERT, "I") for i in range(4) for role, j in NEXT[i].items() if role in ROLES])
#: Nothing or up to two messages put in; more never help.
INSERTS = times(_ONE, _ONE)


def message_matrix(symbol: str) -> Matrix:
    """``d`` must go; others are the role's initial (``x``: unknown), upper case if unfinished."""
    steps = [(i, i, DELETE, "D") for i in range(4)]
    if symbol != "d":
        more = UNFINISHED * symbol.isupper()
        for i in range(4):
            steps += [(i, j, more, "K") for role, j in NEXT[i].items() if role == symbol.lower()]
            steps += [(i, j, more + RENAME, "R") for role, j in NEXT[i].items() if role in ROLES]
    return times(INSERTS, _matrix(steps))


MESSAGES = {symbol: message_matrix(symbol) for symbol in "sSuUaAxXd"}


def compress(sequences: Collection[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Replace the commonest pair of symbols by a new one until no pair is common.

    Returns the shortened form of every sequence, and each new symbol's pair."""
    order = sorted(set(sequences))
    text, rules = "\n".join(order), {}
    while True:
        pairs = Counter(map(add, text, text[1:]))
        count, pair = max(((n, p) for p, n in pairs.items() if "\n" not in p), default=(0, ""))
        if count < LEAST_PAIRS:
            return dict(zip(order, text.split("\n"))), rules
        rules[chr(0x10000 + len(rules))] = pair
        text = text.replace(pair, chr(0x10000 + len(rules) - 1))


def cheapest(start: Matrix, matrices: list[Matrix]) -> tuple[int, str]:
    """Least cost and edits from nothing said to a proper end."""
    for m in [*matrices, INSERTS]:
        start = times(start, m)
    best = None
    for found in (start[0][e] for e in ENDS):
        if found and better(found, best):
            best = found
    return best[0], flat(best[1])


def edited(symbols: str, rows: np.ndarray, audit: str, state: int) -> tuple[list[dict], int]:
    """Messages that remain: the row each is from (null: put in) and its new role (null: its own)."""
    out, at = [], 0
    for letter in audit:
        role = "a" if state == 2 else "u"
        if letter == "I":
            out.append({"row": None, "role": ROLES[role]})
        else:
            at += 1
            if letter == "D":
                continue
            role = symbols[at - 1].lower() if letter == "K" else role
            out.append({"row": int(rows[at - 1]), "role": None if letter == "K" else ROLES[role]})
        state = NEXT[state][role]
    return out, state


LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
FOUND = ("blank bigint, duplicate bigint, truncated bigint, illegal bigint, turns bigint, first_turn bigint, "
         "last_turn bigint, cost bigint, audit string, edits array<struct<row: bigint, role: string>>")
OPEN = ("symbols string, copies array<int>, sides array<string>, "
        "paths array<struct<start: int, end: int, cost: bigint, audit: string>>")


def _stretches(batch: pa.RecordBatch) -> Iterator[dict]:
    """Runs of one conversation in a batch.  All but the first and last are
    whole and have their edits; those two have their matrix."""
    conv, row, turn, copies, fault, initial, symbol = (
        batch[c].to_pylist() for c in ("conv_id", "row", "turn", "copies", "fault", "initial", "symbol"))
    cuts = [i for i in range(len(conv)) if i == 0 or conv[i] != conv[i - 1]] + [len(conv)]
    symbols = [s + "d" * (n - 1) for s, n in zip(symbol, copies)]
    runs = ["".join(symbols[a:b]) for a, b in zip(cuts, cuts[1:])]
    short, rules = compress(runs)
    known = dict(MESSAGES)
    for rule, (a, b) in rules.items():
        known[rule] = times(known[a], known[b])
    solved: dict[str, tuple[int, str]] = {}
    for k, (a, b, run) in enumerate(zip(cuts, cuts[1:], runs)):
        turns = [t for t in turn[a:b] if t is not None]
        out = {"conv_id": conv[a], "stretch": row[a], "turns": len(set(turns)),
               "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None}
        counts = dict.fromkeys(FAULTS, 0)
        for f, n in zip(fault[a:b], copies[a:b]):
            if f:
                counts[f] += n if f != "truncated" else 1
            if f not in ("blank", "duplicate"):
                counts["duplicate"] += n - 1
        illegal = sum(x + y not in LEGAL for x, y in zip(initial[a:b], initial[a + 1:b])) + sum(copies[a:b]) - (b - a)
        out |= {**counts, "illegal": illegal}
        matrices = [known[s] for s in short[run]]
        if 0 < k < len(runs) - 1:
            if run not in solved:
                solved[run] = cheapest(UNIT[:1], matrices)
            cost, audit = solved[run]
            out |= {"cost": cost, "audit": audit, "edits": edited(run, np.repeat(row[a:b], copies[a:b]), audit, 0)[0]}
        else:
            whole = UNIT
            for m in matrices:
                whole = times(whole, m)
            out |= {"symbols": run, "copies": copies[a:b], "sides": [initial[a], initial[b - 1]], "paths": [
                {"start": i, "end": j, "cost": x[0], "audit": flat(x[1])}
                for i, line in enumerate(whole) for j, x in enumerate(line) if x]}
        yield out


def _join_stretches(part: pd.DataFrame) -> pd.DataFrame:
    """One conversation's stretches with the edits that are cheapest for it as
    a whole.  The first has its counts, cost and audit."""
    part = part.sort_values("stretch")
    matrices = []
    for paths in part["paths"]:
        matrices.append([[None] * 4 for _ in NEXT])
        for x in paths:
            matrices[-1][x["start"]][x["end"]] = x["cost"], x["audit"]
    cost, audit = cheapest(UNIT[:1], matrices)
    rows = part.astype(object).where(part.notna(), None).to_dict("records")
    total = {c: sum(r[c] for r in rows) for c in (*FAULTS, "illegal", "turns")} | {"cost": cost, "audit": audit}
    total["illegal"] += sum(a["sides"][1] + b["sides"][0] not in LEGAL for a, b in zip(rows, rows[1:]))
    dated = [r for r in rows if r["turns"]]
    total["turns"] -= sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    total |= {"first_turn": dated[0]["first_turn"], "last_turn": dated[-1]["last_turn"]} if dated else {}
    at, state, out = 0, 0, []
    for i, r in enumerate(rows):
        to = at
        for _ in r["symbols"]:
            while audit[to] == "I":
                to += 1
            to += 1
        to = len(audit) if i == len(rows) - 1 else to
        source = np.repeat(np.arange(r["stretch"], r["stretch"] + len(r["copies"])), r["copies"])
        edits, state = edited(r["symbols"], source, audit[at:to], state)
        out.append({"conv_id": r["conv_id"], "stretch": r["stretch"], "edits": edits} | (total if i == 0 else {}))
        at = to
    names = ["conv_id", "stretch", *[c.split()[0] for c in FOUND.split(", ")[:9]], "edits"]
    return pd.DataFrame([[r.get(c) for c in names] for r in out], columns=names, dtype=object)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and mend faults of conversations: one row per conversation, and the mended messages.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; messages are read by turn
    (null first; rows of one turn by role and a hash of role and text).  Null
    roles and texts are empty, and rows without ``conv_id`` are one conversation.

    A message is at fault if it is blank, else if role and text were said
    before, else if it ends without ``.``, ``!`` or ``?``.  Proper roles are
    an optional system message, then user and assistant in turn, or nothing.
    Edits keep a message (K, free), give it the role user or assistant (R, 1),
    delete it (D, 2; blank and repeated ones always) or put in an empty
    one of user or assistant (I, 5); an unfinished message that stays costs 5
    more.  The cheapest edits are taken, of equally cheap ones the first in
    ASCII order.

    The first result has ``conv_id``, ``gaps`` (turns missing between first
    and last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles don't follow each other), ``cost`` and ``audit``
    (the edits' letters).  The second has ``conv_id``, ``stretch`` and
    ``place``, which order a conversation's messages, ``role`` and ``text``.
    Memory holds about 20 bytes a message of the longest conversation.
    """
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    digest = F.sha2(F.concat_ws("\0", role, text).cast("binary"), 256).alias("digest")
    # Repeated rows travel as one with their number.  Structs are equal where
    # both have nulls.
    rows = turns.select(F.struct("conv_id", "turn", digest).alias("key"), role, text).groupBy("key").agg(
        F.first("role").alias("role"), F.first("text").alias("text"), F.count("*").cast("int").alias("copies"))
    said = turns.select("conv_id", digest, "turn").groupBy("conv_id", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    first = said.select(F.struct("conv_id", "turn", "digest").alias("key"), F.lit(True).alias("new"))
    rows = rows.join(first, "key", "left").select("key.*", "role", "text", "copies", "new")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = F.when(last == "", "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]
    rows = rows.withColumn("fault", fault).select(
        "*", initial.alias("initial"), F.when(F.col("fault").isin("blank", "duplicate"), "d").when(
            F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("symbol"))
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()))

    kind = turns.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, stretch bigint, {FOUND}"
    schema = to_arrow_schema(StructType.fromDDL(f"{ddl}, {OPEN}"))

    def solve(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist(list(_stretches(batch)), schema=schema)

    solved = saved(rows.select("conv_id", "row", F.col("turn").cast("bigint"), "copies", "fault", "initial", "symbol")
                   .mapInArrow(solve, f"{ddl}, {OPEN}"))
    whole = solved.where("paths is null").drop("symbols", "copies", "sides", "paths")
    solved = saved(whole.unionAll(solved.where("paths is not null").groupBy("conv_id").applyInPandas(_join_stretches, ddl)))

    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0).cast("bigint")).alias("gaps")
    found = solved.where("audit is not null").select("conv_id", gaps, *FAULTS, "illegal", "cost", "audit")
    edits = solved.select("conv_id", "stretch", F.posexplode("edits").alias("place", "edit")).select(
        "conv_id", "stretch", "place", "edit.row", F.col("edit.role").alias("new_role"))
    kept = edits.where("row is not null").join(rows.select("row", "role", "text"), "row").select(
        "conv_id", "stretch", "place", F.coalesce("new_role", "role").alias("role"), "text")
    put_in = edits.where("row is null").select("conv_id", "stretch", "place", F.col("new_role").alias("role"),
                                               F.lit("").alias("text"))
    return found, kept.unionAll(put_in)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, ``conv_id`` and ``sha256``.

    Takes the messages of :func:`repair_conversations`; they stream past a
    running hash, so no conversation is held as a whole."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = object()
        conv, digest = nothing, None
        for batch in parts:
            done = []
            for c, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if conv is nothing or c != conv:
                    if conv is not nothing:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = c, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch["conv_id"].type),
                                              pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
        if conv is not nothing:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch["conv_id"].type), pa.array([digest.hexdigest()])],
                                             names=["conv_id", "sha256"])

    line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place").select(
        "conv_id", line).mapInArrow(run, f"conv_id {kind}, sha256 string")
