"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import pytest

from ridgeline.llm import spelling_variants
from ridgeline.llm.spelling_variants import count_words, variant_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    forms = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        least, form = min(near, default=(0, None))
        forms[word] = (form, -least, len(near)) if near and -least >= 5 * n else (None, None, len(near))
    rows = set()
    for word, (form, form_n, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, counts[word], n_near, form_n))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Random words with chains of variants, words of the same letters, and very long ones."""
    pick = random.Random(5)
    made = {"".join(pick.choices("abceé", k=pick.randint(6, 9))) for _ in range(500)}
    made |= {"".join(pick.sample("abcdefgh", 8)) for _ in range(200)}
    made |= {"a" * 700, "a" * 699, "a" * 698 + "b", "abcdefg", "abcdefgh", "abcdefghi", "abcdefghij"}
    return {word: pick.choice([5, 6, 25, 30, 125, 700]) for word in sorted(made)}


@pytest.mark.parametrize("leaf, block, sample", [(4000, 16000, 50000), (40, 16000, 300), (40, 15, 300)])
def test_forms_equal_those_of_all_pairs(spark, counts, monkeypatch, leaf, block, sample):
    monkeypatch.setattr(spelling_variants, "LEAF", leaf)
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    monkeypatch.setattr(spelling_variants, "SAMPLE", sample)
    monkeypatch.setattr(spelling_variants, "INNER", 8)
    words = spark.createDataFrame([("x", w, n) for w, n in counts.items()], "near string, word string, n long").repartition(3)
    found = [tuple(r) for r in variant_forms(words).collect()]
    assert len(found) == len(counts)
    assert set(found) == expected(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Colour, colour! COLOUR", "colour x2colour", None, "", "short words here", "Éclair éclair " * 3, "w" * 9000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    # Only A-Z is put in lower case, so É and é stay apart.
    assert {tuple(r) for r in count_words(docs, least=3).collect()} == {("colour", 5), ("Éclair", 3), ("éclair", 3)}
    assert dict(count_words(docs, least=1).collect()) == dict(
        Counter(["colour"] * 5 + ["Éclair"] * 3 + ["éclair"] * 3 + ["w" * 9000])
    )


def test_no_words(spark):
    assert variant_forms(spark.createDataFrame([], "word string, n long")).collect() == []
