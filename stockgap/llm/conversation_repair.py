"""Repair of chat transcripts: the cheapest edits that restore a proper order of turns.

A proper conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, ending with the assistant. Each turn may be kept (free),
given another role (``RENAME``), deleted (``DELETE``; the only choice for blank and
repeated turns), and empty turns may be inserted (``INSERT``). Keeping a turn whose text
breaks off costs ``TRUNCATED``. Among equally cheap repairs, the one whose edits spell the
smallest string wins (D < I < K < R).

Spark groups rows by conversation and sorts them by turn; each task then reads its
conversations as one stream over Arrow batches. What a dynamic programme must remember
between turns is small: the cost of having repaired the turns so far into each of four
endings. Few such cost profiles exist once those that can't win are dropped, so each turn
adds one two-byte number to the trail, naming the step from one profile to the next. At the end
of a conversation the trail is followed backwards to find the edits on some cheapest
path, then forwards to choose among them. Trail and texts of a very long conversation
spill to unnamed scratch files of the task, so memory stays bounded; a task that is
lost is run again from its shuffled rows.

Defined cases: rows of equal turn are ordered by role, then text, nulls first; a null turn comes first;
a null role or text counts as empty; a null conversation id is a conversation of its own;
repeated rows are repeated turns; extra columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import pickle
import struct
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockgap.llm.tables import BLANKS

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPILL_BYTES = 4 << 20

# Endings of the repaired part: nothing yet, a system, a user, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
# The ending after each role's initial, where that role may follow.
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The turn that may be inserted, or a turn turned into, after each ending.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}

SOUND, BLANK, DUPLICATE, BROKEN_OFF = range(4)


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs after any insertions, less the least of them; endings that can't win are infinite."""
    for _ in range(2):
        for ending, after in NEXT.items():
            costs[after] = min(costs[after], costs[ending] + INSERT)
    # An assistant turn may be followed by all that can follow a system turn, and by all
    # that can follow nothing once a system turn is deleted.
    if costs[SYSTEM] > costs[ASSISTANT]:
        costs[SYSTEM] = float("inf")
    if costs[NOTHING] > costs[ASSISTANT] + DELETE:
        costs[NOTHING] = float("inf")
    return tuple(costs)


def _edits(ending: int, initial: str, fault: int) -> Iterator[tuple[str, int, float]]:
    """(edit, next ending, cost) of every way to treat a turn after ``ending``."""
    yield "D", ending, DELETE
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == BROKEN_OFF else 0
        if ending in FOLLOWS.get(initial, ()):
            yield "K", FOLLOWS[initial][ending], extra
        yield "R", NEXT[ending], RENAME + extra


class Steps:
    """All steps met so far, numbered: profile before, profile after, cost added, cheapest edits."""

    def __init__(self):
        self.start = _with_inserts([0, float("inf"), float("inf"), float("inf")])
        self.number = {}
        self.steps = []

    def __call__(self, profile: tuple, initial: str, fault: int) -> int:
        """The number of the step from ``profile`` over a turn."""
        key = (profile, initial if initial in FOLLOWS else "", fault)
        if key not in self.number:
            reached = [float("inf")] * 4
            for ending in range(4):
                for _, after, cost in _edits(ending, key[1], fault):
                    reached[after] = min(reached[after], profile[ending] + cost)
            reached = _with_inserts(reached)
            least = min(reached)
            cheapest = [(edit, ending, after) for ending in range(4) for edit, after, cost in _edits(ending, key[1], fault)
                        if profile[ending] + cost == reached[after] < float("inf")]
            self.number[key] = len(self.steps)
            self.steps.append((profile, tuple(c - least for c in reached), least, cheapest))
        return self.number[key]


@lru_cache(maxsize=None)
def inserted(profile: tuple) -> tuple[tuple[int, int], ...]:
    """(ending, next ending) of the insertions on a cheapest way within a profile."""
    return tuple((e, n) for e, n in NEXT.items() if profile[e] + INSERT == profile[n] < float("inf"))


@lru_cache(maxsize=None)
def _leading_to(wanted: int, profile: tuple) -> int:
    """The endings (as bits) from which insertions lead to the wanted ones, these included."""
    for _ in range(4):
        for ending, after in inserted(profile):
            if wanted >> after & 1:
                wanted |= 1 << ending
    return wanted


def _scratch():
    return tempfile.SpooledTemporaryFile(max_size=SPILL_BYTES)


def _backwards(file, size: int, width: int, block: int = 1 << 16) -> Iterator[bytes]:
    """The items of a file of ``size`` items of ``width`` bytes, last first."""
    for end in range(size, 0, -block):
        start = max(end - block, 0)
        file.seek(start * width)
        part = file.read((end - start) * width)
        for at in range(len(part) - width, -1, -width):
            yield part[at:at + width]


class Conversation:
    """One conversation as it streams by: counts, the trail of steps, and the texts."""

    def __init__(self, key, steps: Steps):
        self.key, self.steps = key, steps
        self.profile, self.cost = steps.start, 0
        self.trail, self.turns = _scratch(), _scratch()
        self.n = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = self.before = None
        self.distinct_turns = 0

    def add(self, turn, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        if self.n and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        self.blank += fault == BLANK
        self.duplicate += fault == DUPLICATE
        self.truncated += fault == BROKEN_OFF
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        number = self.steps(self.profile, initial, fault)
        _, self.profile, added, _ = self.steps.steps[number]
        self.cost += added
        self.trail.write(struct.pack("<H", number))
        pickle.dump((role, text), self.turns)
        self.n += 1

    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def edited(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The cheapest edits in order, with the role and text each leaves (none when deleted)."""
        least = min(self.profile[e] for e in COMPLETE)
        self.cost += least
        final = sum(1 << e for e in COMPLETE if self.profile[e] == least)
        # Backwards: per turn, the endings after it that lie on a cheapest way to the end.
        live = _scratch()
        wanted = _leading_to(final, self.profile)
        for packed in _backwards(self.trail, self.n, 2):
            live.write(bytes([wanted]))
            before, _, _, cheapest = self.steps.steps[struct.unpack("<H", packed)[0]]
            wanted = _leading_to(sum({1 << e for _, e, after in cheapest if wanted >> after & 1}), before)
        # Forwards: the first edit in spelling order that stays on such a way.
        self.trail.seek(0)
        self.turns.seek(0)
        ending = NOTHING
        for ahead in _backwards(live, self.n, 1):
            number, = struct.unpack("<H", self.trail.read(2))
            role, text = pickle.load(self.turns)
            profile, _, _, cheapest = self.steps.steps[number]
            while True:
                ways = [(edit, after) for edit, e, after in cheapest if e == ending and ahead[0] >> after & 1]
                ways += [("I", after) for e, after in inserted(profile) if e == ending and wanted >> after & 1]
                edit, after = min(ways)
                ending = after
                if edit != "I":
                    break
                yield edit, ROLE[after], ""
            yield (edit, None, None) if edit == "D" else (edit, role if edit == "K" else ROLE[after], text)
            wanted = ahead[0]
        while not final >> ending & 1:
            ending = NEXT[ending]
            yield "I", ROLE[ending], ""

    def close(self) -> None:
        self.trail.close()
        self.turns.close()


def _by_turn(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, lost: Column | None) -> DataFrame:
    """Rows grouped by conversation and sorted by turn within each task, with the first fault of each.

    Repeats are numbered by a window whose partitions lie within a conversation, so
    rows are shuffled once, and Spark's sorts spill what doesn't fit in memory.
    """
    rows = turns.select(F.col(conv_id).cast("string").alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.coalesce(lost if lost is not None else F.lit(False), F.lit(False)).alias("lost"))
    copies = Window.partitionBy("key", "lost", "role", "text").orderBy("turn")
    words = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (F.when(words == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), BROKEN_OFF).otherwise(SOUND))
    return (rows.repartition("key").withColumn("copy", F.row_number().over(copies))
            .sortWithinPartitions("key", "turn", "role", "text", "copy")
            .select("key", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("placed"),
                    "lost", "role", "text", fault.alias("fault")))


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """The conversations of a task, each complete; the one before is closed when the next is asked for."""
    steps, current = Steps(), None
    for frame in frames:
        for key, turn, placed, lost, role, text, fault in frame.itertuples(index=False, name=None):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                    current.close()
                current = Conversation(key, steps)
            if not lost:
                current.add(turn if placed else None, role, text, fault)
    if current is not None:
        yield current
        current.close()


FRAME_ROWS = 2000


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == FRAME_ROWS:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", lost: Column | None = None) -> DataFrame:
    """The turns of every repaired conversation: id, ``position`` from 0, ``role``, ``text`` and the ``edit`` made.

    ``lost`` marks rows that only name their conversation and hold no turn.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conversation in _conversations(frames):
                left = (edit for edit in conversation.edited() if edit[0] != "D")
                for position, (edit, role, text) in enumerate(left):
                    yield conversation.key, position, role, text, edit
        yield from _frames(rows(), ["key", "position", "role", "text", "edit"])

    made = _by_turn(turns, conv_id, turn, role, text, lost).mapInPandas(
        run, "key string, position long, role string, text string, edit string")
    return made.select(F.col("key").cast(turns.schema[conv_id].dataType).alias(conv_id), "position", "role", "text", "edit")


REPORT = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text", lost: Column | None = None) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, its edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last; ``illegal``,
    neighbouring turns that may not follow each other; ``audit`` spells the edits.
    The digest covers ``role:text`` of the repaired turns, joined by line breaks.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for c in _conversations(frames):
                audit, digest, between = [], hashlib.sha256(), b""
                for edit, role, text in c.edited():
                    audit.append(edit)
                    if edit != "D":
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                yield (c.key, c.gaps(), c.blank, c.duplicate, c.truncated, c.illegal, int(c.cost), "".join(audit),
                       digest.hexdigest())
        yield from _frames(rows(), REPORT)

    made = _by_turn(turns, conv_id, turn, role, text, lost).mapInPandas(
        run, "key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired_sha256 string")
    return made.select(F.col("key").cast(turns.schema[conv_id].dataType).alias(conv_id), *REPORT[1:])
