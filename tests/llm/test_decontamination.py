"""Shared passages of benchmark items and documents, against a plain scan of all windows."""

import hashlib
import random
import re

import pytest

from ridgeline.llm import decontamination
from ridgeline.llm.decontamination import mark_contamination, remove_contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def scan(text, items):
    """Positions of hit words and ids of items, by comparing every window with every item."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == item[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return sorted(hit), sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def items():
    pick = random.Random(3)
    made = [(k, " ".join(pick.choices("abcdefgh", k=pick.randint(10, 30)))) for k in range(12)]
    # Made up: a repeated item, a short one, items without words, text or id, and one that shares a passage.
    return made + [made[0], (20, "Short item, née"), (21, " .,"), (22, None), (None, "no id here"), (23, "x " + made[1][1])]


@pytest.fixture(scope="module")
def texts(items):
    pick = random.Random(4)
    made = [" ".join(pick.choices("abcdefgh", k=pick.randint(0, 60))) for _ in range(20)]
    made += [f"{pick.choice('AB')}-{item}! {made[k]}" for k, (_, item) in enumerate(items[:12])]
    made += [items[2][1].upper().replace(" ", "\n--"), "a SHORT item née.", "a short item NÉE", "no id here", "short item"]
    return made + [None, "", " ", "é", "w" * 50_000, (items[1][1] + " z ") * 300]


@pytest.fixture(scope="module")
def tables(spark, items, texts):
    docs = [(k, "clash", text) for k, text in enumerate(texts)]
    return (spark.createDataFrame(docs, "doc_id long, items string, text string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("part_chars", [16_000_000, 100])
def test_hits_equal_a_plain_scan(tables, items, texts, monkeypatch, part_chars):
    monkeypatch.setattr(decontamination, "PART_CHARS", part_chars)
    found = {r.doc_id: r for r in mark_contamination(*tables).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        got = found[doc_id]
        assert (got.hit_words, got["items"]) == scan(text, items), text
        assert got.n_words == len(words(text))


def test_equal_hashes_of_different_windows_are_told_apart(tables, items, texts, monkeypatch):
    real = decontamination.span_hashes
    monkeypatch.setattr(decontamination, "span_hashes", lambda *a: real(*a) >> decontamination.np.uint64(61))
    import pyarrow as pa

    text, indexes = decontamination.index_items([t or "" for _, t in items])
    _, hits, found = decontamination._scan(pa.array(texts), text, indexes)
    for row, one in enumerate(texts):
        hit, ids = scan(one, list(enumerate(t for _, t in items)))
        assert (sorted(hits.get(row, [])), sorted(map(str, found.get(row, ())))) == (hit, ids)


def test_passages_or_documents_go(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {item.title()}; after."), (2, "clean text"), (3, None)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    cut = {r.doc_id: r.text for r in remove_contamination(docs, benchmark).collect()}
    assert cut == {1: "Before, ; after.", 2: "clean text", 3: None}
    assert {r.doc_id for r in remove_contamination(docs, benchmark, whole=True).collect()} == {2, 3}


def test_empty_tables(tables):
    docs, benchmark = tables
    assert mark_contamination(docs.limit(0), benchmark).count() == 0
    assert {tuple(r.hit_words) for r in mark_contamination(docs, benchmark.limit(0)).collect()} == {()}


def test_digest_over_a_tables_folder(tables, items, texts, tmp_path):
    for name, table in zip(("documents", "benchmark"), tables):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for row in decontamination.contaminated_documents(tables[0].sparkSession, str(tmp_path)).collect():
        hit, found = scan(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(row)[2:] == (len(hit), len(found), digest, bool(hit))
