"""Operators on tables whose own columns have the names that results or steps use, and on shuffled input."""

from pyspark.sql import functions as F

from ridgeline.llm import ngram_join, personal_data, substring_dedup, warc

NAMES = ["end", "c", "all", "cuts", "single", "spans", "start", "kind", "name", "size"]
# Made up for the test: an address, and a passage that comes twice.
PASSAGE = " ".join(f"w{k}" for k in range(25))
TEXTS = [f"Write to jo@example.com today. {PASSAGE}", f"Again: {PASSAGE}", None]


def documents(spark, *without):
    names = [n for n in NAMES if n not in without]
    rows = [(k, text, *[100 * k + n for n in range(len(names))]) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{n} long" for n in names]]))


def test_input_columns_keep_their_values(spark):
    cases = [
        (personal_data.find_personal_data, ["spans"], ["text"]),
        (personal_data.redact, [], ["text"]),
        (substring_dedup.remove_repeats, [], []),
        (ngram_join.similar_groups, [], []),
    ]
    for operator, replaced, changed in cases:
        docs = documents(spark, *replaced)
        kept = [c for c in docs.columns if c not in changed]
        found = operator(docs).select(kept)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, docs.select(kept).collect())), operator.__name__
    assert personal_data.redact(documents(spark)).where("doc_id = 0").first().text.startswith("Write to [EMAIL] today.")


def test_archives_of_shuffled_pages_keep_every_payload(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("p"), F.col("id") % 200).alias("html"))
    warc.write_archives(pages.repartition(7), f"{tmp_path}/archive")
    kinds = [line.value for line in spark.read.text(f"{tmp_path}/archive").where("value like 'WARC-Type: re%'").collect()]
    assert {kind.strip(): kinds.count(kind) for kind in set(kinds)} == {"WARC-Type: response": 200, "WARC-Type: revisit": 200}
