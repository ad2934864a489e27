"""Spelling groups against a comparison of all pairs.  The words are made up for the tests."""

import random
from collections import Counter

from salesward.llm import spelling
from salesward.llm.spelling import group_spellings, letter_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words: list[str]) -> dict:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if one_edit(w, word)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        near[word] = len(close)
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None)
    return found


def made_up_words(seed: int) -> list[str]:
    rng, words = random.Random(seed), []
    for _ in range(300):
        word = "".join(rng.choice("abcdeéz") for _ in range(rng.randrange(4, 9)))
        for count in (rng.randrange(1, 60), rng.randrange(1, 20), rng.randrange(1, 9)):
            words += [word] * count
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "zz"[: rng.randrange(3)]]) + word[at + rng.randrange(2) :]
    words += ["a" * 30_000] * 9 + ["a" * 29_999 + "b"] * 3 + ["a" * 30_001] * 4
    return words


def grouped(spark, words: list) -> dict:
    table = spark.createDataFrame([(w, 1, "b") for w in words], "word string, n int, block string")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(table).collect()}


def test_groups_equal_all_pairs(spark):
    words = made_up_words(1)
    assert grouped(spark, [*words, None, None, None, "", ""]) == brute_force(words)


def test_large_blocks_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 7)
    words = made_up_words(2)
    assert grouped(spark, words) == brute_force(words)


def test_forms_lead_to_a_root(spark):
    words = sum([[w] * n for w, n in (("abcde", 3), ("abcdef", 6), ("abcdefg", 12), ("abcdefgh", 24), ("abcdefghi", 48), ("xbcde", 3))], [])
    found = grouped(spark, words)
    assert {w: f[1] for w, f in found.items()} == {w: "abcdefghi" for w in set(words)} | {"xbcde": "xbcde"}
    assert found["xbcde"][3] == 1 and found["abcde"][0] == "abcdef"


def test_letter_runs(spark):
    table = spark.createDataFrame([(1, "Été, ÉTÉ_x9y"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in letter_runs(table).collect()] == [(1, "Été"), (1, "ÉtÉ"), (1, "x"), (1, "y")]


def test_no_words(spark):
    assert grouped(spark, []) == {}
