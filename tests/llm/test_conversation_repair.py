"""Conversation repair against all possible edits of short, made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from orchard.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(codes):
    """(cost, audit, roles after the edits) by trying every string of edits."""
    found = []
    for length in range(len(codes), len(codes) + 4):
        for audit in itertools.product("DIKR", repeat=length):
            if len(audit) - audit.count("I") != len(codes):
                continue
            code, cost, kept = iter(codes), 0, []
            for edit in audit:
                c = "" if edit == "I" else next(code)
                if edit == "D":
                    cost += 3
                elif edit == "I":
                    cost, kept = cost + 2, [*kept, "?"]
                elif c in "bd":
                    break
                else:
                    cost, kept = cost + c.isupper() + 2 * (edit == "R"), [*kept, "?" if edit == "R" else c.lower()]
            else:
                for lead in ("", "s"):
                    wanted = lead + "ua" * ((len(kept) - len(lead)) // 2)
                    fits = len(wanted) == len(kept) and wanted != "s" and all(
                        k == w or k == "?" and w != "s" for k, w in zip(kept, wanted))
                    if fits:
                        found.append((cost, "".join(audit), wanted))
    return min(found)


def expected(turns):
    """The report of one conversation from its (turn, role, text) rows."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r))
    codes, seen = "", set()
    for _, role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        letter = role[0] if role[0] in "sua" else "x"
        codes += ("b" if not end else "d" if (role, text) in seen else letter if end[0] in ".!?" else letter.upper())
        seen.add((role, text))
    cost, audit, roles = cheapest(codes)
    rows, out, names = iter(turns), [], {"u": "user", "a": "assistant"}
    for edit in audit:
        row = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            new = roles[len(out)]
            out.append(f"{row[1] if edit == 'K' else names[new]}:{row[2]}")
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [r[0] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, codes.count("b"), codes.count("d"),
            sum(c.isupper() for c in codes), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations of up to four turns, with null, repeated, blank and unfinished turns."""
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No?", "and then", "", " \n", None, "Ünd!\n", "Yes."]
    return [(conv, rng.choice([None, *range(6)]), rng.choices(roles, (4, 4, 2, 1, 1))[0], rng.choice(texts), "clash")
            for conv in range(120) for _ in range(rng.randint(1, 4))]


@pytest.mark.parametrize("piece", [256, 2])
def test_report_equals_trying_all_edits(spark, rows, piece):
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA), piece).collect()}
    groups = itertools.groupby(rows, key=lambda r: r[0])
    assert got == {conv: expected([r[1:4] for r in group]) for conv, group in groups}


def test_long_conversations(spark):
    """Made-up conversations: one with thousands of copies of a turn, one of many turns, one with a very long text."""
    rows = [(1, 5, "user", "Again.", "")] * 3000 + [(1, 9, "assistant", "At last.", "")]
    rows += [(2, t, "user" if t % 2 else "assistant", f"Turn {t}.", "") for t in range(2001)]
    rows += [(3, 0, "user", "long " * 1_000_000 + ".", "")]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert (got[1].audit, got[1].duplicate, got[1].cost) == ("K" + "D" * 2999 + "K", 2999, 8997)
    assert (got[2].audit, got[2].cost, got[2].illegal) == ("I" + "K" * 2001, 2, 0)
    assert (got[3].audit, got[3].cost) == ("KI", 2)


def test_repaired_turns_are_well_formed(spark, rows):
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    for _, group in itertools.groupby(found, key=lambda r: r.conv_id):
        group = list(group)
        assert [r.place for r in group] == list(range(len(group)))
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
