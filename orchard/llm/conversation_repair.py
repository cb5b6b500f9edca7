"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each
turn is kept, given another role or deleted, and empty turns are inserted. Of the cheapest repairs the one whose edits,
spelled K, R, D and I, come first in ASCII order is taken.

The search is a depth-first branch and bound over (turn, role so far). Its lower bounds are the least costs of what
follows, so they have to be known from the end backwards. Conversations are therefore read twice as sorted streams:
first backwards, without their texts, which cuts them into short pieces and notes the bounds behind each; then
forwards, with their texts, which searches piece by piece. No conversation is ever held whole, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.common import map_rows

#: White space at the end of a text, which does not count when its last character is looked at.
BLANKS = " \t\n\x0b\f\r"

#: Costs of the edits; keeping or rerolling a text that breaks off costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: What the repaired turns so far end with. A state is an index of these names.
STATES = ("nothing", "system", "user", "assistant")
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: The only role that an inserted or rerolled turn can have after each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)

#: Where a kept turn leads from each state, by the initial of its role.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}

#: Least cost of ending a conversation in each state, and the insertions that do so.
ENDINGS = ("", "II", "I", "")
CLOSING = tuple(INSERT * len(e) for e in ENDINGS)


def moves(code: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done at a turn.

    A turn's code is b if it is blank, d if it repeats an earlier one, or else the initial of its role (x for roles
    outside the grammar), in upper case if its text breaks off.
    """
    found = [("D", DELETE, state), ("I", INSERT, FOLLOWING[state])]
    if code not in "bd":
        extra = TRUNCATED if code.isupper() else 0
        if state in KEPT[code.lower()]:
            found.append(("K", extra, KEPT[code.lower()][state]))
        found.append(("R", REROLE + extra, FOLLOWING[state]))
    return found


MOVES = {code: [moves(code, state) for state in range(4)] for code in "bdsuaxSUAX"}


@functools.lru_cache(20_000)
def suffix_bounds(codes: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Before each turn and after the last: the least cost of all that follows, by state. ``after`` is the last entry."""
    bounds = [after]
    for code in reversed(codes):
        least = [min(cost + bounds[-1][then] for edit, cost, then in options if edit != "I") for options in MOVES[code]]
        for _ in range(2):  # two insertions lead to every state that insertions can reach
            least = [min(cost, INSERT + least[FOLLOWING[state]]) for state, cost in enumerate(least)]
        bounds.append(tuple(least))
    return bounds[::-1]


@functools.lru_cache(20_000)
def search(codes: str, entry: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost, audit, state at the end) of the best edits of a piece entered in state ``entry``, given the costs behind it."""
    bounds = suffix_bounds(codes, after)
    best: tuple[int, str] | None = None
    result = (0, "", entry)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        total = cost + bounds[at][state]
        if best and (total, audit) > (best[0], best[1][:len(audit)]):
            continue  # it can't end cheaper than the best so far, nor as cheap and earlier in the order
        if (at, state) in reached and reached[at, state] <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(codes):
            if best is None or (total, audit) < best:
                best, result = (total, audit), (cost, audit, state)
            continue
        options = [(cost + price + bounds[at + (edit != "I")][then], edit, price, then)
                   for edit, price, then in MOVES[codes[at]][state]]
        for _, edit, price, then in sorted(options, reverse=True):  # the most promising one is taken first
            stack.append((at + (edit != "I"), then, cost + price, audit + edit))
    return result


def pieces(turns: Iterator[tuple], longest: int) -> Iterator[tuple]:
    """Cut conversations, which arrive with their last turn first, into pieces with the costs behind them."""
    for _, group in itertools.groupby(turns, key=itemgetter(0)):
        after, backwards, number = CLOSING, "", 0
        key: list = []

        def piece() -> tuple:
            """The piece that starts at the current turn. Numbers fall, so that earlier pieces sort first."""
            nonlocal after, backwards, number
            codes, behind, number = backwards[::-1], after, number - 1
            first = suffix_bounds(codes, behind)[0]
            after, backwards = tuple(cost - min(first) for cost in first), ""
            return *key, number, codes, behind

        for *key, copies, repeated, code in group:
            again = "b" if code == "b" else "d"
            left = copies if repeated else copies - 1
            while left:
                taken = min(left, longest - len(backwards))
                backwards, left = backwards + again * taken, left - taken
                if len(backwards) == longest:
                    yield piece()
            if not repeated:
                backwards += code
                if len(backwards) == longest:
                    yield piece()
        if backwards:
            yield piece()


#: What turns are sorted by: turns with one number by role, then by how their text begins. Equal keys are equal turns.
KEYS = ("conv_id", "turn", "opening", "digest")

#: One edit: (edit, code of the turn, its number, initial of its role, role and text after the edit).
Edit = tuple[str, str, int | None, str, str, str]


def edits(rows: Iterator[tuple]) -> Iterator[tuple[object, Edit | None]]:
    """(conversation, edit) of every edit in order, and (conversation, None) at the end of each, from pieces and turns."""
    for conversation, group in itertools.groupby(rows, key=itemgetter(0)):
        searched = written = NOTHING  # what the turns end with: those searched so far, and those edited so far
        plan: deque[tuple[str, str]] = deque()

        def insertions(audit: Iterable[str]) -> Iterator[tuple[object, Edit]]:
            nonlocal written
            for _ in audit:
                written = FOLLOWING[written]
                yield conversation, ("I", "", None, "", STATES[written], "")

        for _, turn, codes, after, role, text in group:
            if codes is not None:
                _, audit, searched = search(codes, searched, tuple(after))
                code = iter(codes)
                plan.extend((edit, "" if edit == "I" else next(code)) for edit in audit)
                continue
            while plan[0][0] == "I":
                yield from insertions(plan.popleft()[0])
            edit, code = plan.popleft()
            initial = role[:1]
            if edit == "K":
                written = KEPT[code.lower()][written]
            elif edit == "R":
                written = FOLLOWING[written]
                role = STATES[written]
            yield conversation, (edit, code, turn, initial, role, text)
        yield from insertions(ENDINGS[written])
        yield conversation, None


def ordered(turns: DataFrame, longest: int) -> DataFrame:
    """Turns and pieces of each conversation together in one task, sorted, each piece before its first turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*", F.concat("role", F.lit(":"), F.substring("text", 1, 24)).alias("opening"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"))
    stripped = F.rtrim(F.col("text"), F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(stripped == "", "b").when(F.right(stripped, F.lit(1)).isin(".", "!", "?"), letter).otherwise(F.upper(letter))

    # Equal turns become one row with their number before anything is shuffled. A turn repeats an earlier one unless it
    # is the first with its role and text; joining on the whole key keeps frequent texts apart.
    distinct = turns.select(*KEYS, code.alias("code")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("copies"), F.first("code").alias("code"))
    first = distinct.groupBy("conv_id", "opening", "digest").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("c"), F.col("first.turn").alias("t"), F.col("opening").alias("o"), F.col("digest").alias("d"))
    same = (F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t"))
            & (F.col("opening") == F.col("o")) & (F.col("digest") == F.col("d")))
    marked = distinct.join(first, same, "left").select(*KEYS, "copies", F.col("d").isNull().alias("repeated"), "code")

    backwards = marked.repartition("conv_id").sortWithinPartitions(*(F.col(c).desc() for c in KEYS))
    kinds = ", ".join(f"{c} {distinct.schema[c].dataType.simpleString()}" for c in KEYS)
    cut = map_rows(backwards, lambda rows: pieces(rows, longest), f"{kinds}, part long, codes string, after array<long>")
    return (cut.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions(*KEYS, F.col("codes").isNull(), "part")
            .select("conv_id", "turn", "codes", "after", "role", "text"))


def from_edits(turns: DataFrame, rows: Callable[[Iterator[tuple[object, Edit | None]]], Iterator[tuple]],
               columns: str, longest: int) -> DataFrame:
    """A table of conv_id and further columns, which ``rows`` makes from the edits of the conversations."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered(turns, longest), lambda found: rows(edits(found)), f"conv_id {kind}, {columns}")


def repair_conversations(turns: DataFrame, piece: int = 256) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit (K, R or I), role and text.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Null roles and texts are read as one space,
    null turns come first and null conversation ids form one conversation. Conversations of which nothing is kept are
    missing from the result, so an empty table gives an empty one. ``piece`` turns are searched at once, which doesn't
    change the result.
    """
    def rows(found: Iterator[tuple[object, Edit | None]]) -> Iterator[tuple]:
        place = 0
        for conversation, edit in found:
            if edit is None:
                place = 0
            elif edit[0] != "D":
                yield conversation, place, edit[0], edit[4], edit[5]
                place += 1

    return from_edits(turns, rows, "place long, edit string, role string, text string", piece)


def repair_report(turns: DataFrame, piece: int = 256) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of each conversation; rules as in ``repair_conversations``.

    ``gaps`` counts the missing turn numbers and ``illegal`` the neighbouring turns whose roles may not follow each
    other. A turn counts under its first fault only: blank, duplicate or truncated.
    """
    def rows(found: Iterator[tuple[object, Edit | None]]) -> Iterator[tuple]:
        for conversation, group in itertools.groupby(found, key=itemgetter(0)):
            blank = duplicate = truncated = illegal = cost = numbers = 0
            audit, digest, between = [], hashlib.sha256(), ""
            lowest = highest = before = None
            for _, change in group:
                if change is None:
                    break
                edit, code, turn, initial, role, text = change
                audit.append(edit)
                cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                cost += TRUNCATED * (code.isupper() and edit != "D")
                if edit != "I":
                    blank, duplicate, truncated = blank + (code == "b"), duplicate + (code == "d"), truncated + code.isupper()
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None and turn != highest:
                        lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                    between = "\n"
            gaps = highest - lowest + 1 - numbers if numbers else 0
            yield (conversation, gaps, blank, duplicate, truncated, illegal, cost, "".join(audit), digest.hexdigest())

    return from_edits(turns, rows, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                 "audit string, repaired_sha256 string", piece)
