"""Vector codes against plain whole-number arithmetic over all entries."""

import hashlib
import random

import numpy as np
import pytest

from ridgeline.llm.vector_codes import (
    build_tree,
    components,
    compressed_vectors,
    decode_vectors,
    encode_vectors,
    learn_codebooks,
    nearest_entries,
)


def nearest(entries, part):
    return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(entries))


def plain_codebooks(vectors, parts, size, rounds):
    cut = [[v[k * len(v) // parts : (k + 1) * len(v) // parts] for v in vectors] for k in range(parts)]
    books = [own[:size] for own in cut]
    for _ in range(rounds):
        for k, own in enumerate(cut):
            groups = {}
            for part in own:
                groups.setdefault(nearest(books[k], part)[1], []).append(part)
            books[k] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(books[k])]
    return books, cut


@pytest.mark.parametrize("spread", [3, 40, 1_000_000])
def test_tree_finds_the_first_nearest_entry(spread):
    pick = np.random.default_rng(spread)
    entries = pick.integers(-spread, spread, (200, 4))
    entries[50:120] = entries[0]
    vectors = np.concatenate([pick.integers(-spread, spread, (500, 4)), entries])
    number, error = nearest_entries(build_tree(entries), entries, vectors)
    assert [(int(e), int(n)) for e, n in zip(error, number)] == [nearest(entries.tolist(), v) for v in vectors.tolist()]


def test_whole_groups_are_ruled_out(monkeypatch):
    """With well separated groups of entries, most of them are never compared."""
    entries = np.repeat(np.arange(16)[:, None] * 10_000, 16, 0) + np.arange(256)[:, None] % 16
    compared = []
    monkeypatch.setattr(np, "lexsort", lambda keys, real=np.lexsort: compared.append(len(keys[0])) or real(keys))
    number, _ = nearest_entries(build_tree(entries), entries, entries[:16])
    assert number.tolist() == list(range(16))
    assert len(compared) <= 3


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    made = [(k, k % 3 if k % 7 else None, [pick.uniform(-0.02, 0.02) for _ in range(8)]) for k in range(400)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 8, [0.1] * 7 + [inf], [0.1] * 7 + [None]]
    return made + [(500 + k, 1, v) for k, v in enumerate(odd)] + [(600 + k, None, made[0][2]) for k in range(50)]


def test_codes_equal_plain_arithmetic(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = [(r.vec_id, r.label, r.v) for r in table.select("vec_id", "label", components("embedding").alias("v")).collect() if r.v]
    kept.sort(key=lambda row: row[0])
    assert len(kept) == 450
    books, cut = plain_codebooks([v for _, _, v in kept], 4, 256, 4)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[nearest(book, own[k]) for book, own in zip(books, cut)] for k in range(len(kept))]
    errors = [sum(error for error, _ in f) for f in found]
    together = {}
    for (_, label, _), error in zip(kept, errors):
        together[label] = together.get(label, 0) + error
    expected = {(i, "".join(f"{n:02x}" for _, n in f), e, together[label], digest) for (i, label, _), f, e in zip(kept, found, errors)}
    assert {tuple(r) for r in compressed_vectors(spark, str(tmp_path)).collect()} == expected


def test_few_vectors_come_back_whole(spark):
    vectors = spark.createDataFrame([(1, [5, -5], "x"), (1, [6, 7], "y"), (None, [5, -5], "z"), (2, None, "n")], "id int, v array<long>, error string")
    books = learn_codebooks(vectors, "id", "v", parts=2)
    back = decode_vectors(encode_vectors(vectors, books, "v"), books).collect()
    assert sorted((r.id or 0, r.error, r.decoded) for r in back) == [(0, 0, [5, -5]), (1, 0, [5, -5]), (1, 0, [6, 7])]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, 1, None)], "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert compressed_vectors(spark, str(tmp_path)).collect() == []
