"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import heapq
import random
import re

import pytest

from salesward.llm.conversations import cheapest_edits, repair_conversations

SPACE = " \t\n\v\f\r"


def first_cheapest(marks: str) -> tuple[int, str]:
    """All edits in order of (cost, letters), until the roles are legal."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, roles = heapq.heappop(queue)
        if turn == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        # What follows depends on the last role alone; the first to come here is the cheapest and first.
        if not re.fullmatch("s?(ua)*u?", roles) or (turn, roles[-1:]) in seen:
            continue
        seen.add((turn, roles[-1:]))
        steps = [(3, "I", 0, "u"), (3, "I", 0, "a")]
        if turn < len(marks):
            mark, flaw = marks[turn], 3 * marks[turn].isupper()
            steps.append((4, "D", 1, ""))
            if mark != "x":
                steps += [(flaw, "K", 1, mark.lower()), (3 + flaw, "R", 1, "u"), (3 + flaw, "R", 1, "a")]
        for more, letter, passed, role in steps:
            heapq.heappush(queue, (cost + more, edits + letter, turn + passed, roles + role))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    for length in [*range(9)] * 60 + [63, 64, 65, 130, 400]:
        marks = "".join(rng.choice("xsuuuaaaoSUAO") for _ in range(length))
        assert cheapest_edits(marks) == first_cheapest(marks), marks


def test_a_long_conversation_needs_no_long_search():
    cost, edits = cheapest_edits("ua" * 50_000)
    assert (cost, edits) == (0, "K" * 100_000)


CASES = {
    1: ([(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], (0, 0, 0, 0, 0, 0, "KKK")),
    2: ([(0, "user", "Hi!"), (3, "assistant", "Hello")], (2, 0, 0, 1, 0, 3, "KK")),
    3: ([(0, "user", "Hi!"), (0, "user", "Hi!"), (1, "assistant", " \n")], (0, 1, 1, 0, 1, 11, "KDDI")),
    4: ([(None, None, None)], (0, 1, 0, 0, 0, 4, "D")),
    5: ([(None, "user", "Hi?"), (-5, "tool", "x.\t")], (0, 0, 0, 0, 1, 3, "KR")),
    6: ([(2, "user", "É 日本。"), (1, "assistant", "Ok.")], (0, 0, 0, 1, 0, 7, "IKD")),
    None: ([(0, "user", "a" * 200_000 + ".")], (0, 0, 0, 0, 0, 3, "KI")),
}


def test_faults_and_repairs(spark):
    rows = [(conv, *turn, "extra") for conv, (turns, _) in CASES.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mark string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert found.keys() == CASES.keys()
    for conv, (turns, expected) in CASES.items():
        row = found[conv]
        assert tuple(row)[1:7] == expected[:6], conv
        assert row.edits == expected[6]
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in row.repaired))
        given = {text for _, _, text in turns}
        assert all(t.text in given or t.text == "" for t in row.repaired)
    assert [tuple(t) for t in found[3].repaired] == [("user", "Hi!"), ("assistant", "")]
    assert [tuple(t) for t in found[5].repaired] == [("user", "Hi?"), ("assistant", "x.\t")]


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("text, fault", [("", "blank"), (SPACE, "blank"), ("a" + SPACE, "truncated"), ("a!" + SPACE, None), ("a. ", "truncated")])
def test_ends_of_turns(spark, text, fault):
    row = repair_conversations(spark.createDataFrame([(1, 1, "user", text)], "conv_id long, turn long, role string, text string")).first()
    assert [f for f in ("blank", "duplicate", "truncated") if row[f]] == [fault] * (fault is not None)
