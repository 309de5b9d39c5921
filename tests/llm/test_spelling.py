"""Spelling groups against all pairs of words."""

from __future__ import annotations

import random

from tessera.llm.spelling import count_words, decompose, grams_left, longest_gram, near_words, spelling_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def made_up_words(n: int) -> list[str]:
    pick = random.Random(5)
    stems = ["".join(pick.choices("abé", k=pick.randint(2, 9))) for _ in range(n // 2)] + ["aaaaaaaa", "aaaaaaaaa"]
    return sorted({*stems, *[s[:i] + pick.choice(["", "b", "ab"]) + s[i + 1:] for s in stems
                             for i in [pick.randrange(len(s))]]} - {""})


def test_near_words_equal_all_pairs(spark):
    words = made_up_words(600)
    got = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if len(a) > 1 and len(b) > 1 and one_edit(a, b)}


def test_an_edit_leaves_as_many_grams_as_promised():
    words, common = made_up_words(300), {"^a": 9, "ab": 9, "aba": 9, "ba": 9, "aa": 9, "aaa": 9, "bb": 9}
    for a in words:
        for b in words:
            if len(a) > 1 and len(b) > 1 and one_edit(a, b):
                longest = longest_gram(min(len(a), len(b)))
                grams = [decompose(w, common, longest) for w in (a, b)]
                shared = {g for g, _ in grams[0]} & {g for g, _ in grams[1]}
                assert len(shared) >= max(grams_left(g, len(w), longest) for g, w in zip(grams, (a, b))) >= 1


def test_forms_lead_to_the_most_usual_word(spark):
    counts = [("colour", 40), ("color", 19), ("colr", 3), ("colors", 30), ("single", 5), ("cat", 8), ("bat", 8), ("at", 4)]
    got = {r.word: tuple(r)[1:] for r in spelling_groups(
        spark.createDataFrame(counts, "word string, n long").selectExpr("*", "'x' as near", "1 as form")).collect()}
    assert got == {
        "colour": (None, "colour", 40, 1, None), "color": ("colour", "colour", 19, 3, 40),
        "colr": ("color", "colour", 3, 1, 19), "colors": (None, "colors", 30, 1, None),
        "single": (None, "single", 5, 0, None), "cat": (None, "cat", 8, 2, None), "bat": (None, "bat", 8, 2, None),
        "at": ("bat", "bat", 4, 2, 8)}


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN élan, garçon\tGARçON-garçon2garçon"), (1, None), (2, ""), (None, "x" * 100_000),
                                  (3, "short ДОМ short short")], "word long, text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("garçon", 4), ("short", 3)}
    assert spelling_groups(count_words(docs.limit(0))).collect() == []
