"""Repair conversations with the fewest edits, so that user and assistant take turns.

A repair is a derivation: an item says how many turns have been settled and
who spoke last, and an edit leads from one item to the next.  Items are taken
from an agenda in order of cost, then of the edits' initials.  No edit makes
a derivation lighter, so an item taken for the first time is final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from casewise.llm.storage import stored

# Who may speak after whom; '' is the start.  A conversation may end at the start or after the assistant.
NEXT = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
ENDS = {"", "a"}
IN_ORDER = {"su", "ua", "au"}
PART = 64
WHITE = " \t\n\x0b\x0c\r"
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Item = tuple[int, str]


def lightest(start: Item, edits: Callable[[Item], Iterable[tuple[int, str, Item]]], last: int) -> dict[str, tuple[int, str]]:
    """The lightest derivation from ``start`` to ``last`` settled turns, for each who may have spoken last."""
    agenda, final = [(0, "", start)], {}
    while agenda:
        cost, audit, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit
        for more, initials, following in edits(item):
            if following not in final:
                heappush(agenda, (cost + more, audit + initials, following))
    return {speaker: weight for (done, speaker), weight in final.items() if done == last}


def edits_of(turns: str) -> Callable[[Item], Iterator[tuple[int, str, Item]]]:
    """Edits that lead on from an item.

    A turn is its role's initial, in capitals if its text is cut off, or 'x' if it has to go.
    """
    def edits(item: Item) -> Iterator[tuple[int, str, Item]]:
        done, speaker = item
        speakers = NEXT[speaker] - {"s"}
        for new in speakers:
            yield 2, "I", (done, new)
        if done < len(turns):
            turn = turns[done]
            yield 3, "D", (done + 1, speaker)
            if turn != "x":
                cut_off = int(turn.isupper())
                if turn.lower() in NEXT[speaker]:
                    yield cut_off, "K", (done + 1, turn.lower())
                for new in speakers:
                    yield 2 + cut_off, "R", (done + 1, new)
    return edits


def plan(turns: str, known: dict[tuple[str, str], dict]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation; ``known`` keeps parts that were derived before."""
    parts = [turns[i:i + PART] for i in range(0, len(turns), PART)] or [""]

    def derived(item: Item) -> Iterator[tuple[int, str, Item]]:
        done, speaker = item
        if done < len(parts):
            key = speaker, parts[done]
            if key not in known:
                if len(known) > 100_000:
                    known.clear()
                known[key] = lightest((0, speaker), edits_of(parts[done]), len(parts[done]))
            for new, (cost, audit) in known[key].items():
                yield cost, audit, (done + 1, new)
    return min(weight for speaker, weight in lightest((0, ""), derived, len(parts)).items() if speaker in ENDS)


def _rows(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text, which orders those of the same number."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  They are
    taken by ``turn``, nulls first, equal ones by role and text digest; rows without a
    ``conv_id`` are left out.  A turn's first fault counts: blank, duplicate
    (role and text occurred before) or truncated (it does not end in '.', '!' or '?').

    Keeping a turn is free, giving it the role of user or assistant costs 2,
    deleting it 3, inserting an empty one 2.  Blank and duplicate turns have
    to go; a truncated one that stays costs 1 more.  ``audit`` has the edits'
    initials in order (K, R, D, I), of the cheapest repairs the first in ASCII order.
    The roles then read as an optional system turn and pairs of user and assistant.
    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles do not follow.

    A conversation's edits depend on all its turns, so one task reads them in
    order; it holds one character of each.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", 1).when(F.row_number().over(same) > 1, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0))
    marked = _rows(turns).select("conv_id", "turn", "role", "digest", last.alias("last"), "text").withColumn("fault", fault).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "role", "digest", "fault")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, now, rows = {}, None, []

        def finished() -> dict:
            cost, audit = plan("".join(letters), known)
            return dict(conv_id=now, gaps=top - low + 1 - numbers if numbers else 0, blank=faults[1], duplicate=faults[2], truncated=faults[3],
                        illegal=illegal, cost=cost, audit=audit)
        for batch in batches:
            for conv, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
                if conv != now:
                    if now is not None:
                        rows.append(finished())
                    now, letters, faults, illegal, before, low, top, numbers = conv, [], [0] * 4, 0, None, None, None, 0
                if turn is not None and turn != top:
                    low, top, numbers = turn if low is None else low, turn, numbers + 1
                faults[fault] += 1
                illegal += before is not None and before + initial not in IN_ORDER
                before = initial
                letter = initial if initial in ("s", "u", "a") else "o"
                letters.append("x" if fault in (1, 2) else letter.upper() if fault == 3 else letter)
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([*rows, finished()], arrow)
    arrow = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in PLAN.split(", ")])
    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "fault")
            .select("conv_id", "turn", "initial", "fault").mapInArrow(work, PLAN))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str]]:
    """Conversation, position, role and text of every repaired turn; position -1 announces a conversation."""
    audit, conv = "", None
    names = {"s": "system", "u": "user", "a": "assistant", "": ""}

    def inserted():
        nonlocal at, position, speaker
        while at < len(audit) and audit[at] == "I":
            speaker = "a" if speaker == "u" else "u"
            yield conv, position, names[speaker], ""
            at, position = at + 1, position + 1
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if row[1] is not None:
                if conv is not None:
                    yield from inserted()
                conv, audit, at, position, speaker = row[0], row[1], 0, 0, ""
                yield conv, -1, "", ""
                continue
            yield from inserted()
            edit, role = audit[at], row[2]
            at += 1
            if edit != "D":
                speaker = role[0] if edit == "K" else "a" if speaker == "u" else "u"
                yield conv, position, role if edit == "K" else names[speaker], row[3]
                position += 1
    if conv is not None:
        yield from inserted()


def _in_order(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns, in one task."""
    rows = _rows(turns).withColumn("audit", F.lit(None).cast("string"))
    return (plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "audit", "role", "text"))


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan_repairs``: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _repaired(batches):
            if row[1] >= 0:
                rows.append(row)
            if len(rows) >= 1000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["conv_id", "position", "role", "text"])
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["conv_id", "position", "role", "text"])
    return _in_order(turns, plans).mapInArrow(work, "conv_id long, position long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as one 'role:text' per line."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest = {}, None
        for conv, position, role, text in _repaired(batches):
            if position < 0:
                if digest is not None:
                    rows[now] = digest.hexdigest()
                now, digest = conv, hashlib.sha256()
            else:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if digest is not None:
            rows[now] = digest.hexdigest()
        yield pa.record_batch({"conv_id": pa.array(rows.keys(), pa.int64()), "repaired_sha256": pa.array(rows.values(), pa.string())})
    return _in_order(turns, plans).mapInArrow(work, "conv_id long, repaired_sha256 string")


def repairs_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Plan and digest of the repair of every one of ``conversations`` (``conv_id``), also of those without turns."""
    plans = stored(plan_repairs(turns), "repairs")
    none = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(repaired_digests(turns, plans), "conv_id", "left")
            .select("conv_id", *[v.alias(c) for c, v in none.items()], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
