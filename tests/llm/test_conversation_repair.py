"""Conversations here are made up for the tests, faults included."""

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from ferry.llm.conversation_repair import END, START, costs_before, repair_conversations, repaired_turns, walk

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def _least(turns):
    """Cost and edits by trying every way, two insertions in a row at most."""
    @lru_cache(maxsize=None)
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            cost, edits = rest(i, AFTER[last], inserted + 1)
            ways.append((cost + 5, "I" + edits))
        if i < len(turns):
            turn, late = turns[i].lower(), 5 * turns[i].isupper()
            cost, edits = rest(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits))
            if turn not in "bd":
                cost, edits = rest(i + 1, AFTER[last], 0)
                ways.append((cost + 1 + late, "R" + edits))
                if turn == AFTER[last] or (turn == "s" and not last):
                    cost, edits = rest(i + 1, turn, 0)
                    ways.append((cost + late, "K" + edits))
        return min(ways, default=(10 ** 6, ""))

    return rest(0, "", 0)


def test_search_finds_the_least_edits():
    rng = random.Random(5)
    for _ in range(400):
        turns = "".join(rng.choice("ssuuuaaaxbdUASX") for _ in range(rng.randrange(12)))
        assert walk(turns, END, START, True)[0] == _least(turns)[1], turns


def test_most_chunks_forget_where_they_started():
    turns = "uauauuaua" * 3
    assert costs_before(turns, END) == costs_before(turns, bytes([0, 9, 9, 9]))


def _turns(letters, conv):
    """Rows whose faults are those of the letters."""
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    for i, letter in enumerate(letters):
        text = "" if letter == "b" else f"turn {i}" + ("" if letter.isupper() else ".")
        yield conv, i, roles.get(letter.lower(), "user"), text, None


@pytest.mark.parametrize("chunk", [2, 7, 1000])
def test_long_conversations_in_chunks(spark, chunk):
    rng = random.Random(6)
    # The second one never forgets: every other turn needs another role, from the last turn to the first.
    letters = {1: "".join(rng.choice("uaUAsxb") for _ in range(90)), 2: "u" * 61, 3: "b" * 40 + "s", 4: "ua", 5: "s"}
    rows = spark.createDataFrame([r for conv, text in letters.items() for r in _turns(text, conv)], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(rows, rows, chunk).collect()}
    assert {c: (r.cost, r.audit) for c, r in found.items()} == {c: _least(text) for c, text in letters.items()}


def test_report_and_repaired_turns(spark):
    rows = [(7, 1, "user", "Hi.", None), (7, 2, "user", "Hi.", None), (7, 5, "user", "Well!", None),
            (8, None, None, None, None), (None, 3, "assistant", "No one asked.  ", None)]
    rows = spark.createDataFrame(rows, SCHEMA)
    all_of_them = rows.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(rows, all_of_them).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert found == {
        7: (2, 0, 1, 0, 2, 3, "KDR", digest("user:Hi.\nassistant:Well!")),
        8: (0, 1, 0, 0, 0, 2, "D", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }
    turns = [tuple(r)[1:] for r in repaired_turns(rows).where("conv = '=7'").collect()]
    assert turns == [(1, "user", "Hi.", "user", "K", None), (2, "user", "Hi.", None, "D", "duplicate"),
                     (5, "user", "Well!", "assistant", "R", None)]


def test_no_rows_and_very_long_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none, none).collect() == []
    rows = [(1, 0, "user", "long " * 100_000 + "?", None), (1, 1, "assistant", "yes." + " " * 50_000, None)]
    row = repair_conversations(*[spark.createDataFrame(rows, SCHEMA)] * 2).first()
    assert (row.cost, row.audit) == (0, "KK")


def test_edits_are_cut_by_turn():
    from ferry.llm.conversation_repair import _EDITS_OF_TURN
    assert [m.group() for m in re.finditer(_EDITS_OF_TURN, "KIKDIRII")] == ["K", "IK", "D", "IRII"]
