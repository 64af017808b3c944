"""A corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, near copies are reduced to one document each, passages that occur
earlier are cut out, personal data is redacted, and what is left is packed.  Each
stage takes (spark, docs, sf_dir), where ``docs`` has the columns of ``documents`` and
``sf_dir`` is the folder of tables.  Stages hand their rows on as written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridgeline.llm import ngram_join, packing, personal_data, substring_dedup, toxicity
from ridgeline.plans.lineage import checkpoint


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text as ``columns``, where no operator takes them for its own results."""
    return docs.select("doc_id", "text", F.struct(*[name for name in docs.columns if name != "text"]).alias("columns"))


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*["text" if name == "text" else F.col("columns")[name].alias(name) for name in columns])


def _with_sizes(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject."""
    model = toxicity.train_on_tables(spark, docs, sf_dir)
    return _put_back(toxicity.score_toxicity(_set_aside(docs), model).where("predicted = 0"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows connected by similar word 5-grams, keep one: that with the smallest id, or any if none has an id.

    Repeated rows are connected as copies are.  Rows without words are connected with nothing, so they stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    # Written once, so that a row keeps its number.
    rows = checkpoint(_set_aside(docs).withColumn("key", key))
    return _put_back(ngram_join.similar_groups(rows, doc_id="key").where("component_id = key"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 20 words or more that occur earlier; a document of which nothing is left goes."""
    cut = substring_dedup.remove_repeats(_set_aside(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return _with_sizes(_put_back(left, docs.columns), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace all addresses, card numbers and phone numbers that are found by their kind."""
    return _with_sizes(personal_data.redact(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
