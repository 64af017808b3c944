"""All stages of the corpus pipeline in a row, on small tables made up for the test."""

import random

import corpus_pipeline

# Names that operators give to results of their own.
EXTRA = ["score", "predicted", "key", "n_links", "component_id", "n_words", "kept_text", "spans"]


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    # "blorg" and "snarf" are made-up insults, and the address is made up too.
    texts = [" ".join(pick.choices(words, k=40)) + (" you blorg snarf" if k % 5 == 0 else "") for k in range(60)]
    passage = " ".join(f"p{k}" for k in range(30))
    first, second = (" ".join(f"{name}{k}" for k in range(40)) for name in "ab")
    texts += [texts[1] + " more", f"{first} {passage}", f"{second} {passage}", "write to jo@example.com today", None, ""]
    rows = [(k, text, len(text or ""), *[10 * k + n for n in range(len(EXTRA))]) for k, text in enumerate(texts)]
    columns = ["doc_id", "text", "n_chars", *EXTRA]
    types = ", ".join(f"{name} {'string' if name == 'text' else 'long'}" for name in columns)
    docs = spark.createDataFrame(rows, types).repartition(3)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(60)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpoint(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        left[name] = {row.doc_id: row for row in docs.collect()}
        for row in left[name].values():
            assert row[3:] == tuple(10 * row.doc_id + n for n in range(len(EXTRA)))
            assert row.text is None or row.n_chars == len(row.text)
    clean = {k for k in range(len(texts)) if k >= 60 or k % 5}
    assert set(left["toxicity"]) == clean
    assert set(left["near_copies"]) == clean - {60}
    assert set(left["repeated_passages"]) == clean - {60}
    assert [left["repeated_passages"][k].text for k in (61, 62)] == [f"{first} {passage}", second]
    assert left["personal_data"][63].text == "write to [EMAIL] today"

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == clean - {60}
