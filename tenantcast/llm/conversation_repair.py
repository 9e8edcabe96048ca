"""Repairing the order of roles in conversations by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, ending with the assistant. Turns can be kept, given another role,
deleted, or inserted without text. A backward pass finds what the rest of a
conversation costs from each state; only its vectors at checkpoints, a square
root of the turns apart, are stored, and the walk forward computes those between again.

Conversations are sorted by Spark. Each row comes twice: first all turns of a
conversation as a code of a few bytes, from which the edits follow, then their
texts, which are repaired one by one and never held together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which ties are decided
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# States by the last role written: none, system, user, assistant. Only none and assistant may end a conversation.
NEXT_SPEAKER = (2, 2, 3, 2)
SPEAKERS = {2: "user", 3: "assistant"}
ROLES = {"s": 1, "u": 2, "a": 3}
SOUND, UNUSABLE, TRUNCATED = 0, 4, 8  # added to the role in a turn's code
ROWS_AT_ONCE = 1000


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):
        for state, following in enumerate(NEXT_SPEAKER):
            costs[state] = min(costs[state], INSERT_COST + costs[following])
    return tuple(costs)


END = _with_inserts([0, math.inf, math.inf, 0])


def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state: name, cost and next state."""
    role, fault = code & 3, code & 12
    choices = [(DELETE, DELETE_COST, state)]
    if fault != UNUSABLE:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role and (role == NEXT_SPEAKER[state] or role == 1 and state == 0):
            choices.append((KEEP, extra, role))
        choices.append((REROLE, REROLE_COST + extra, NEXT_SPEAKER[state]))
    return choices


CHOICES = [[_choices(code, state) for state in range(4)] for code in range(12)]


def _before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs from each state before a turn, given those after it."""
    return _with_inserts([min(cost + after[following] for _, cost, following in choices) for choices in CHOICES[code]])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least total cost for turns given as codes, and of the cheapest edits the first in ASCII order."""
    size = math.isqrt(len(codes)) + 1
    stored, costs = {}, END
    for i in reversed(range(len(codes))):
        if (i + 1) % size == 0 or i + 1 == len(codes):
            stored[i + 1] = costs
        costs = _before(codes[i], costs)
    total, edits, state = costs[0], [], 0
    for start in range(0, len(codes), size):
        stop = min(start + size, len(codes))
        block = [stored[stop]]
        for i in reversed(range(start, stop)):
            block.append(_before(codes[i], block[-1]))
        for i in range(start, stop):
            after, here = block[stop - i - 1], block[stop - i]
            edit = None
            while edit is None:
                fitting = {name: following for name, cost, following in CHOICES[codes[i]][state]
                           if cost + after[following] == here[state]}
                if DELETE not in fitting and INSERT_COST + here[NEXT_SPEAKER[state]] == here[state]:
                    edits.append(INSERT)
                    state = NEXT_SPEAKER[state]
                else:
                    edit = min(fitting)
                    state = fitting[edit]
                    edits.append(edit)
    while END[state] > 0:
        edits.append(INSERT)
        state = NEXT_SPEAKER[state]
    return int(total), "".join(edits)


@dataclass
class Findings:
    """What is wrong with a conversation, and the edits that mend it."""
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    codes: bytearray = field(default_factory=bytearray)

    def read(self, turns: Iterable[tuple]) -> None:
        """Take a conversation's turns as (turn, code, digest), in order."""
        seen, numbers, first, last, role = set(), 0, None, None, None
        for turn, code, digest in turns:
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if code & 12 == UNUSABLE:
                self.blank += 1
            elif digest in seen:
                self.duplicate += 1
                code = code & 3 | UNUSABLE
            else:
                self.truncated += code & 12 == TRUNCATED
                seen.add(digest)
            self.illegal += role is not None and (role, code & 3) not in ((1, 2), (2, 3), (3, 2))
            role = code & 3
            self.codes.append(code)
        self.gaps = last - first + 1 - numbers if numbers else 0
        self.cost, self.audit = cheapest_edits(bytes(self.codes))

    def mend(self, turns: Iterable[tuple]) -> Iterator[tuple]:
        """Repaired turns as (edit, turn, role, text), from (turn, role, text) in the same order."""
        turns, state = iter(turns), 0
        for edit in self.audit:
            turn, role, text = (None, None, "") if edit == INSERT else next(turns)
            if edit != DELETE:
                state = ROLES[role[0]] if edit == KEEP else NEXT_SPEAKER[state]
                yield edit, turn, role if edit == KEEP else SPEAKERS[state], text


def _each_conversation(turns: DataFrame, results: str, report: Callable[[Findings, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Rows that ``report`` makes of each conversation's findings and repaired turns, after its ``conv_id``."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    role = F.coalesce(*[F.when(F.col("role").startswith(letter), code) for letter, code in ROLES.items()], F.lit(0))
    fault = F.when(end == "", UNUSABLE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    coded = plain.select("*", (role + fault).alias("code"), digest.alias("digest"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"))
    order = [F.col("conv_id"), F.col("pass"), F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]
    ordered = (coded.withColumn("text", F.when(F.col("pass") == 1, F.col("text")))
               .repartition("conv_id").sortWithinPartitions(*order)
               .select("conv_id", "pass", "turn", "code", "digest", "role", "text"))
    schema = turns.select("conv_id").schema
    for column in turns.sparkSession.createDataFrame([], results).schema:
        schema = schema.add(column)
    kinds = [{"bigint": pa.int64(), "string": pa.string()}[column.dataType.simpleString()] for column in schema[1:]]

    def run(batches):
        made, of_id = [], []

        def rows():
            for batch in batches:
                of_id[:] = [batch.schema.field(0).type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def passed_on():
            columns = [pa.array(column, kind) for column, kind in zip(zip(*made), of_id + kinds)]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for conversation, of_conversation in groupby(rows(), key=lambda row: row[0]):
            findings = Findings()
            for texts, of_pass in groupby(of_conversation, key=lambda row: row[1]):
                if not texts:
                    findings.read(row[2:5] for row in of_pass)
                    continue
                for row in report(findings, findings.mend((row[2], *row[5:]) for row in of_pass)):
                    made.append((conversation, *row))
                    if len(made) >= ROWS_AT_ONCE:
                        yield passed_on()
        if made:
            yield passed_on()

    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of every conversation, numbered from 0.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are in order of ``turn``, nulls first, equal ones by role and content.
    ``edit`` is K (kept), R (other role) or I (inserted without text). Turns that
    are blank or repeat an earlier one are deleted; null roles and texts count as
    empty, rows with a null ``conv_id`` as one conversation. One task reads a conversation, holding some bytes
    per turn but never its texts together.
    """
    def report(_, repaired):
        return ((place, turn, role, text, edit) for place, (edit, turn, role, text) in enumerate(repaired))

    return _each_conversation(turns, "place long, turn long, role string, text string, edit string", report)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text of every conversation.

    Reads turns as ``repair_conversations`` does. Counts ``gaps`` in the turn
    numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault,
    and ``illegal`` successions of roles. ``audit`` has a letter for each edit: D(elete),
    I(nsert), K(eep), R(erole). ``repaired_sha256`` is that of lines ``role:text``.
    """
    def report(found, repaired):
        digest = hashlib.sha256()
        for place, (_, _, role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit, digest.hexdigest())

    return _each_conversation(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string, repaired_sha256 string", report)
