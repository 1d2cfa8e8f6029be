"""Repair of the turn structure of conversations: ``system`` at most first, then ``user`` and ``assistant`` in turn.

Turns are aligned to the role strings that the grammar ``(s?(ua)+)?`` allows. For each feasible length
of such a string a Wagner-Fischer table holds the cheapest edits, limited to an Ukkonen band: cells
from which no path can cost less than the best repair found so far are left out. The edits are traced back as
an audit, one letter an edit, and the least audit of the cheapest repairs wins.

Long conversations are aligned in segments. A segment is aligned from each state of the grammar in which it can
begin, and the segments are chained by their costs. That gives the same result as one table, because a
cheapest repair is made of cheapest parts, in a time that grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.memo import Memo

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free, and leaving a truncated one in costs extra
DETOUR = 9  # inserts that lead from any state to one that allows what any other state allows
SEGMENT = 16  # turns aligned in one table
SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
END = "$"
EMPTY, SYSTEM, USER, ASSISTANT, DONE = range(5)  # what has been written so far
_NEXT = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def role_strings(state: int, length: int, ends: bool) -> Iterator[tuple[str, int]]:
    """All role strings of a length that may follow a state, with the state that they lead to."""
    for first in ["", "s"] if state == EMPTY and length else [""]:
        at, roles = SYSTEM if first else state, first
        while len(roles) < length:
            roles += _NEXT[at]
            at = _STATES[roles[-1]]
        if not ends:
            yield roles, at
        elif at in (EMPTY, ASSISTANT):
            yield roles + END, DONE


def _meeting_cost(turn: str, role: str) -> float:
    """Cost of leaving a turn in as the given role. Turns are s, u, a or x, in capitals if truncated, or - if they must go."""
    if turn == "-" or END in (turn, role):
        return 0 if turn == role else inf
    cost = TRUNCATED if turn.isupper() else 0
    return cost if turn.lower() == role else inf if role == "s" else cost + REROLE


_meeting = {(turn, role): _meeting_cost(turn, role) for turn in "suaxSUAX-$" for role in "sua$"}


def align(turns: str, roles: str, limit: float) -> tuple[float, str] | None:
    """The cheapest edits of at most ``limit`` that turn ``turns`` into ``roles``, and their least audit.

    The last edit always uses up a turn; what is inserted behind it belongs to the next segment.
    """
    excess = len(roles) - len(turns)

    def shift_cost(shift: int) -> int:  # least cost of any path on which roles are ever ``shift`` ahead of turns
        return (INSERT * (max(shift, 0) + max(excess - shift, 0)) + DELETE * (max(-shift, 0) + max(shift - excess, 0)))

    band = [shift for shift in range(-len(turns), len(roles) + 1) if shift_cost(shift) <= limit]
    if not band:
        return None
    low, high = band[0], band[-1]
    width = len(roles) + 1
    below = [inf] * width + [inf]  # costs from the cells of one turn to the end; a last entry stands for what lies outside
    below[width - 1] = 0
    rest = [below]
    for i in range(len(turns) - 1, -1, -1):
        turn, line = turns[i], [inf] * (width + 1)
        delete = inf if turn == END else DELETE
        for j in range(min(len(roles), i + high), max(0, i + low) - 1, -1):
            cost = min(below[j] + delete, line[j + 1] + INSERT)
            if j < len(roles) and below[j + 1] < cost:
                cost = min(cost, below[j + 1] + _meeting[turn, roles[j]])
            if cost <= limit:
                line[j] = cost
        rest.append(line)
        below = line
    rest.reverse()
    if rest[0][0] == inf:
        return None
    i, j, audit = 0, 0, ""
    while i < len(turns):  # letters in ASCII order: delete, insert, keep or rerole
        cost = rest[i][j]
        if turns[i] != END and rest[i + 1][j] + DELETE == cost:
            i, audit = i + 1, audit + "D"
        elif rest[i][j + 1] + INSERT == cost:
            j, audit = j + 1, audit + "I"
        else:
            i, j, audit = i + 1, j + 1, audit + ("K" if turns[i].lower() == roles[j] else "R")
    return rest[0][0], audit


def _first_incumbent(turns: str, state: int) -> int:
    """Cost of a plain repair: turns are kept, reroled or deleted one by one, and what is missing at the end is inserted."""
    cost = 0
    for turn in turns.rstrip(END):
        role = "s" if state == EMPTY and turn in "sS" else _NEXT[state]
        if turn == "-":
            cost += DELETE
        else:
            cost, state = cost + int(_meeting[turn, role]), _STATES[role]
    return cost + (INSERT * {SYSTEM: 2, USER: 1}.get(state, 0) if turns.endswith(END) else 0)


def _align_segment(key: tuple[str, int]) -> dict[int, tuple[float, str]]:
    """For a segment begun in a state, the cheapest edits and least audit for each state it can end in.

    Whatever follows costs at most ``DETOUR`` more from one state than from another, so
    ends that cost more than that above the cheapest are left out.
    """
    turns, state = key
    ends = turns.endswith(END)
    size, best = len(turns) - ends, {}
    incumbent = _first_incumbent(turns, state)
    for length in sorted(range(2 * size + 4), key=lambda length: abs(length - size)):
        for roles, end in role_strings(state, length, ends):
            limit = min(best[end][0] if end in best else inf, incumbent + (0 if ends else DETOUR))
            if INSERT * (length - size) > limit or DELETE * (size - length) > limit:
                continue
            found = align(turns, roles, limit)
            if found:
                best[end] = min(found, best.get(end, (inf, "")))
                incumbent = min(incumbent, found[0])
    return best


_aligned = Memo(_align_segment, limit=100_000)


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, with one letter a turn as in ``_meeting_cost``.

    >>> repair("ua-u")
    (7, 'KKDKI')
    """
    turns += END
    segments = [turns[i:i + SEGMENT] for i in range(0, len(turns), SEGMENT)]
    rest = [{DONE: 0}]  # from the last segment to the first: the cost from each state to the end
    for i in range(len(segments) - 1, -1, -1):
        states = (EMPTY, SYSTEM, USER, ASSISTANT) if i else (EMPTY,)
        rest.append({state: min((cost + rest[-1].get(end, inf) for end, (cost, _) in _aligned[segments[i], state].items()), default=inf)
                     for state in states})
    rest.reverse()
    state, audit = EMPTY, []
    for segment, now, later in zip(segments, rest, rest[1:]):
        part, state = min((part, end) for end, (cost, part) in _aligned[segment, state].items() if cost + later.get(end, inf) == now[state])
        audit.append(part)
    return int(rest[0][EMPTY]), "".join(audit)[:-1]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _plans(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation; turns ``(conv_id, turn, initial, fault)`` come in order."""
    found = []
    for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
        initials, letters, faults, seen, first, last = [], [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None, None
        for _, turn, initial, fault in turns:
            initials.append(initial)
            letter = initial if initial in _STATES else "x"
            if fault:
                faults[fault] += 1
                letter = letter.upper() if fault == "truncated" else "-"
            letters.append(letter)
            if turn is not None and turn != last:
                first, last, seen = turn if first is None else first, turn, seen + 1
        cost, audit = repair("".join(letters))
        found.append({"conv_id": conversation, "gaps": last - first + 1 - seen if seen else 0, **faults,
                      "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit})
        if len(found) == 1000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def _ordered(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation of ``turns(conv_id, turn, role, text)`` and the cheapest edits that repair it.

    One row a conversation: ``gaps`` in the turn numbers; turns whose first fault is to be ``blank``, a
    ``duplicate`` of an earlier turn's role and text, or ``truncated``, without a mark that ends a sentence; ``illegal`` neighbours; and the
    ``cost`` and ``audit`` of the repair. An audit has one letter an edit: K keeps a turn, R makes it a
    user's or assistant's, D deletes it and I inserts an empty one.

    Turns come in the order of ``turn``, missing ones first; different rows with one turn number come by role,
    then by a digest of their text. A missing role or text counts as empty, a missing ``conv_id`` as a
    conversation of its own. Other columns are ignored, and an empty table gives an empty result.
    """
    ending = F.rtrim(F.col("text"), F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    known = _ordered(turns).select("conv_id", "turn", "role", "digest", (ending == "").alias("is_blank"),
                                   (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
    facts = known.repartition("conv_id").withColumn("again", again).sortWithinPartitions("conv_id", "turn", "role", "digest", "again").select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"),
        F.when(F.col("is_blank"), "blank").when(F.col("again") > 1, "duplicate").when(F.col("is_cut"), "truncated").alias("fault"))
    names = [field.split()[0] for field in PLAN.split(", ")]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.string() if name == "audit" else pa.int64()) for name in names)])
    return facts.mapInArrow(lambda batches: _plans(batches, schema), f"conv_id long, {PLAN}")


def _edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    state, turns = EMPTY, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "user" if _NEXT[state] == "u" else "assistant"
        state = _STATES[role[0]]
        yield role, text


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns in order, in one task."""
    plan = F.struct(*(name for name in plans.columns if name != "conv_id"))
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), plan.alias("plan"))
    rows = _ordered(turns).withColumn("is_turn", F.lit(True)).unionByName(heads, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest").select("conv_id", "plan", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, dict, Iterator[tuple[str, str]]]]:
    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        plan = next(rows)[1]
        yield conversation, plan, _edited((row[2:] for row in rows), plan["audit"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns of all conversations after the edits of ``plan_repairs``, counted from 0."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, _, edited in _conversations(batches):
            for place, (role, text) in enumerate(edited):
                found.append({"conv_id": conversation, "place": place, "role": role, "text": text})
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return _with_plans(turns, plans).mapInArrow(repaired, "conv_id long, place long, role string, text string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of ``plans`` with ``repaired_sha256``, a digest of each conversation after its edits.

    Digested are the lines ``role:text`` of ``repaired_turns``, joined by line feeds, as they are made: no conversation
    is held as a whole.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((f.name, pa.string() if f.name == "audit" else pa.int64()) for f in plans.schema if f.name != "conv_id"),
                        ("repaired_sha256", pa.string())])

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, plan, edited in _conversations(batches):
            digest, parted = hashlib.sha256(), ""
            for role, text in edited:
                digest.update(f"{parted}{role}:{text}".encode())
                parted = "\n"
            found.append({"conv_id": conversation, **plan, "repaired_sha256": digest.hexdigest()})
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return _with_plans(turns, plans).mapInArrow(digested, f"conv_id long, {PLAN}, repaired_sha256 string")
