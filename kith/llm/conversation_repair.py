"""Repair damaged conversations at the least cost, and say which faults they had.

Roles follow a small grammar: an optional system turn, then pairs of a user's and an
assistant's turn. Turns are read one by one by a generalised LR parser. Its graph-structured
stack branches for each way to mend a turn (delete it, give it another role, insert an
empty turn before it) and merges branches with equal tops: the cheapest one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import ensure_checkpoint_dir

#: What may stand on top of the stack, and what each role's initial makes of it.
START, SYSTEM, USER, PAIR = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
ACCEPTED = (START, PAIR)
#: Roles that a turn can be given, or that an inserted turn can have.
MENDED = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
LEGAL = {"su", "ua", "au"}
#: Turns after which the audits of all branches are joined to one text each, so that memory grows by some bytes a turn.
_JOIN = 4096
_BLANK = r"\A[\x20\x09-\x0D]*\z"
_CUT = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"


class _Branch(NamedTuple):
    cost: int
    rank: int       # place among the branches by audit; no audit is the start of another's
    audit: tuple    # (earlier audit, last actions)
    digest: object  # of the repaired text so far
    bare: bool      # nothing was written yet


def _audit(link: tuple | None) -> str:
    parts = []
    while link:
        link, part = link
        parts.append(part)
    return "".join(reversed(parts))


def _write(branch: _Branch, turns: list[str]):
    digest = branch.digest.copy()
    for k, turn in enumerate(turns):
        digest.update((turn if branch.bare and k == 0 else f"\n{turn}").encode("utf-8", "surrogatepass"))
    return digest


class Parser:
    """The stack of one conversation: the cheapest branch for each top."""

    def __init__(self):
        self.tops = {START: _Branch(0, 0, (), hashlib.sha256(), True)}
        self.turns = 0

    def _with_inserts(self) -> list[tuple[int, str, int, list[str], _Branch]]:
        """Every branch as it is and after inserted turns: ``(cost, actions, top, turns, branch)``."""
        out = []
        for top, branch in self.tops.items():
            seen, step = {top}, (branch.cost, "", top, [], branch)
            ways = [step]
            while ways:
                cost, actions, at, turns, _ = step = ways.pop(0)
                out.append(step)
                for initial, role in MENDED.items():
                    to = SHIFT.get((at, initial))
                    if to is not None and to not in seen:
                        seen.add(to)
                        ways.append((cost + INSERT, actions + "I", to, [*turns, f"{role}:"], branch))
        return out

    def read(self, role: str, text: str, required: bool, truncated: bool) -> None:
        """Take one turn. ``required`` says that it must be deleted."""
        best: dict[int, tuple] = {}

        def offer(top: int | None, cost: int, actions: str, turns: list[str], branch: _Branch) -> None:
            key = (cost, branch.rank, actions)
            if top is not None and (top not in best or key < best[top][0]):
                best[top] = (key, turns, branch)

        stays = TRUNCATED if truncated else 0
        for cost, actions, top, turns, branch in self._with_inserts():
            offer(top, cost + DELETE, actions + "D", turns, branch)
            if required:
                continue
            offer(SHIFT.get((top, role[:1])), cost + stays, actions + "K", [*turns, f"{role}:{text}"], branch)
            for initial, other in MENDED.items():
                offer(SHIFT.get((top, initial)), cost + REROLE + stays, actions + "R", [*turns, f"{other}:{text}"], branch)
        order = sorted(best, key=lambda top: best[top][0][1:])
        self.turns += 1
        join = self.turns % _JOIN == 0
        self.tops = {}
        for rank, top in enumerate(order):
            (cost, _, actions), turns, branch = best[top]
            audit = (branch.audit, actions)
            self.tops[top] = _Branch(cost, rank, ((), _audit(audit)) if join else audit,
                                     _write(branch, turns) if turns else branch.digest, branch.bare and not turns)

    def result(self) -> tuple[int, str, str]:
        """``cost, audit`` and the SHA-256 of the repaired turns, once all are read."""
        ends = [(cost, branch.rank, actions, turns, branch) for cost, actions, top, turns, branch in self._with_inserts() if top in ACCEPTED]
        cost, _, actions, turns, branch = min(ends, key=lambda end: end[:3])
        return cost, _audit((branch.audit, actions)), _write(branch, turns).hexdigest()


class _Faults:
    """Counts over one conversation's turns, in their order."""

    def __init__(self):
        self.first = self.last = self.before = None
        self.places = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.places += turn != self.last
            self.last = turn
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.illegal += self.before is not None and self.before + role[:1] not in LEGAL
        self.before = role[:1]

    def counts(self) -> tuple[int, ...]:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.places
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; its turns follow one another, also over several batches."""
    found, ids, now, kind = [], [], None, None

    def rows() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *(pa.array(c, pa.int64()) for c in columns[:6]), *(pa.array(c, pa.string()) for c in columns[6:])],
            names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])

    def close() -> None:
        cost, audit, digest = now[2].result()
        ids.append(now[0])
        found.append((*now[1].counts(), cost, audit, digest))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, turn, role, text, fault, first_turn in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "role", "text", "fault", "first_turn")), strict=True):
            if now is None or now[0] != conv:
                if now:
                    close()
                now, before = (conv, _Faults(), Parser()), None
            # Equal turns at one place are neighbours; at later places the first place tells.
            if fault != "blank" and (turn != first_turn or before == (turn, role, text)):
                fault = "duplicate"
            before = (turn, role, text)
            now[1].read(turn, role, fault)
            now[2].read(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        if found:
            yield rows()
            found, ids = [], []
    if now:
        close()
        yield rows()


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their row-local ``fault`` and ``first_turn``, the earliest place of an equal turn in the conversation."""
    text = F.col("text")
    fault: Column = F.when(text.rlike(_BLANK), "blank").when(text.rlike(_CUT), "truncated")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"fault": fault, "same": F.xxhash64("role", F.md5("text"))})
    # Only repeated turns are joined. They are stored first, so that Spark can split the join where one turn is very frequent.
    repeated = (rows.groupBy("conv_id", "same").agg(F.count("*").alias("n"), F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
                .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), F.col("first.turn").alias("first_turn"), F.lit(True).alias("_again"))
                .checkpoint())
    return (rows.join(repeated, rows.conv_id.eqNullSafe(repeated._conv) & (rows.same == repeated._same), "left")
            .withColumn("first_turn", F.when(F.col("_again"), F.col("first_turn")).otherwise(F.col("turn")))
            .drop("_conv", "_same", "_again", "same"))


def repair(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, the counts ``gaps`` (missing turn numbers), ``blank``, ``duplicate``
    (role and text came before), ``truncated`` (no full stop at the end; the first of these
    faults counts for a turn) and ``illegal`` (neighbours that may not follow each other),
    ``cost`` and ``audit`` of the repair, and ``repaired_sha256`` of its turns as
    ``role:text`` lines. The audit has a letter for each turn: K kept, R given another role,
    D deleted, I inserted. Of equally cheap repairs, the one with the least audit is taken.

    Turns are read by number, nulls first, then by role and text. Null roles and texts count
    as one space, so a null text is blank; a null ``conv_id`` is a conversation of its own.
    Equal rows are duplicates. Other columns are ignored. An empty table gives no rows.

    A conversation's turns pass through one task in order, as its digest needs; the task holds
    a few branches and a batch of turns at a time, however long the conversation is.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = _in_order(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that :func:`repair` leaves: ``conv_id, place, role, text, action``.

    ``repairs`` is what it returned for the same ``turns``. Places count from 1 in each
    conversation. Inserted turns have an empty text.
    """
    order = ["turn", "role", "text"]
    read = _in_order(turns).select("conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).alias("step"), "role", "text")
    # Each turn's letter with the inserts before it; inserts at the end are a step without a turn.
    steps = repairs.select(
        F.col("conv_id").alias("_conv"), (F.length(F.translate("audit", "D", "")) % 2).alias("system"),
        F.posexplode(F.regexp_extract_all("audit", F.lit("I*[KRD]|I+"), F.lit(0))).alias("_step", "actions"))
    written = (steps.join(read, steps._conv.eqNullSafe(read.conv_id) & (steps._step + 1 == read.step), "left")
               .select("_conv", "_step", "system", "role", "text", F.posexplode(F.split("actions", "")).alias("part", "action"))
               .where("action in ('K', 'R', 'I')")
               .withColumn("place", F.row_number().over(Window.partitionBy("_conv").orderBy("_step", "part"))))
    role = F.when((F.col("place") - F.col("system")) % 2 == 1, MENDED["u"]).otherwise(MENDED["a"])
    return written.select(F.col("_conv").alias("conv_id"), "place", F.when(F.col("action") == "K", F.col("role")).otherwise(role).alias("role"),
                          F.when(F.col("action") == "I", "").otherwise(F.col("text")).alias("text"), "action")
