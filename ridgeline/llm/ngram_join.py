"""Groups of documents whose word n-grams overlap, found by an exact Jaccard join.

Only n-grams that several documents share can link them.  So a first pass counts a
fixed part of all n-grams, chosen by hash, and drops every document with too many
unshared ones.  The rest are indexed by the n-grams that a partner must share one of,
rare ones first, and fall into small candidate groups.  In a group, lists by n-gram
hold the sets in order of size.  Only the block of each list between the first and
the last set of a fitting size is read, the rest is skipped, and a set's overlaps are
derived from those of the most similar set done before, by the n-grams in which the
two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from ridgeline.llm.batches import sequence_hash, slices, texts_of
from ridgeline.llm.components import connected_components
from ridgeline.plans.lineage import checkpoint, checkpoint_by_key

#: N-gram hashes have 63 bits, so they sort the same way in Spark and numpy.
HASHES = 2**63
#: The part of all n-grams that the first pass counts.  It changes the work, not the result.
COUNTED = int(0.4 * HASHES)
#: Characters of text that a task works on at once.  A text becomes hundreds of rows, so this stays small.
SLICE_CHARS = 200_000
#: Places in a bitmap of rows for each of them, and in all: at most 8 MB of words with their numbers.
PLACES_PER_ROW, MOST_PLACES = 8, 2**25
#: Sets in a block; two blocks meet in one task.
BLOCK = 512
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-gram hashes of each text; a shorter text has one, of all its words."""
    words = [text.encode("utf-8").translate(LOWER).split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter((xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, int(counts.sum()))
    begins = counts.cumsum() - counts
    docs = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(docs[: len(docs) - n + 1] == docs[n - 1 :]) if len(docs) >= n else np.empty(0, np.int64)
    grams, owners = sequence_hash(hashes, starts, n), docs[starts]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        grams = np.concatenate([grams, sequence_hash(hashes, begins[short], length) + np.uint64(length)])
        owners = np.concatenate([owners, short])
    grams = (grams >> np.uint64(1)).astype(np.int64)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (np.diff(grams) != 0) | (np.diff(owners) != 0)
    grams, owners = grams[new], owners[new]
    return np.split(grams, np.searchsorted(owners, np.arange(1, len(texts))))


def needed(size, percent: int):
    """The shared n-grams that a set of ``size`` needs at least for a link: ``percent`` % of it, rounded up."""
    return -(-size * percent // 100)


def _count_rows(text: str, n: int):
    """A row (gram, row, 0) for each counted n-gram of a document, and one (0, row, size + 1) for itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_CHARS):
            rows = batch.column("_row").to_numpy()
            sets = shingle_sets(texts_of(batch, text), n)
            counted = [one[: np.searchsorted(one, COUNTED)] for one in sets]
            grams = np.concatenate([*counted, rows])
            owners = np.concatenate([np.repeat(rows, [len(one) for one in counted]), rows])
            sizes = np.concatenate([np.zeros(len(grams) - len(rows), np.int64), [len(one) + 1 for one in sets]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(owners), pa.array(sizes.astype(np.int64))], ["gram", "_row", "size"]
            )

    return run


def _set_rows(text: str, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_CHARS):
            sets = shingle_sets(texts_of(batch, text), n)
            keys = [xxh3_128_hexdigest(one.tobytes()) for one in sets]
            columns = [batch.column("_row"), pa.array(keys), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "same", "grams"])

    return run


class GramLists:
    """For each n-gram, the sets that have it, as positions in order of size."""

    def __init__(self, members: list[np.ndarray]):
        self.sets = len(members)
        owners = np.repeat(np.arange(self.sets), [len(own) for own in members])
        # All lists in one sorted array, so that a block of any list is found by two searches.
        self.entries = np.sort(np.concatenate(members) * self.sets + owners)

    def count(self, grams: np.ndarray, first: int, end: int) -> np.ndarray:
        """How many of ``grams`` each set from ``first`` to before ``end`` has; other parts of the lists are skipped."""
        begins, ends = (np.searchsorted(self.entries, grams * self.sets + edge) for edge in (first, end))
        lengths = ends - begins
        read = np.repeat(begins - lengths.cumsum() + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.entries[read] % self.sets - first, minlength=end - first)


def similar_pairs(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, sides: np.ndarray
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Compare sets, and return links between them and for each the number of documents with a similar other set.

    Similar sets have a Jaccard similarity of ``percent`` % or more.  The links connect just what all similar
    pairs connect, while the numbers cover all of them, weighted by ``copies``.  Two sets with the same one of
    ``sides`` aren't compared, unless it is negative.
    """
    order = np.argsort([len(one) for one in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    copies, sides = copies[order], sides[order]
    _, grams = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    members = np.split(grams, sizes.cumsum()[:-1])
    lists = GramLists(members)
    # Sets of a fitting size.
    firsts = np.searchsorted(100 * sizes, percent * sizes)
    ends = np.searchsorted(percent * sizes, 100 * sizes, "right")

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    groups, links, similar = np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    for k, own in enumerate(members):
        first, end = firsts[k], ends[k]
        differing = sizes[:k] + sizes[k] - 2 * overlaps[:k, k]
        twin = int(differing.argmin()) if k else 0
        known = first
        if k and differing[twin] < sizes[k]:
            # The twin is no larger, so it was compared with all that fit from the first on, but not with the largest.
            known = ends[twin]
            more, less = np.setdiff1d(own, members[twin], True), np.setdiff1d(members[twin], own, True)
            changes = lists.count(more, first, known) - lists.count(less, first, known)
            overlaps[k, first:known] = overlaps[twin, first:known] + changes
        overlaps[k, known:end] = lists.count(own, known, end)
        both = overlaps[k, first:k].astype(np.int64)
        linked = 100 * both >= percent * (sizes[first:k] + sizes[k] - both)
        others = first + np.flatnonzero(linked & ((sides[first:k] != sides[k]) | (sides[k] < 0)))
        similar[others] += copies[k]
        similar[k] += copies[others].sum()
        for other in others[groups[others] != groups[k]]:
            if groups[other] != groups[k]:
                links.append((int(order[k]), int(order[other])))
                groups[groups == groups[other]] = groups[k]
    result = np.empty_like(similar)
    result[order] = similar
    return links, result


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of each candidate group to pairs of blocks, so that all sets of compatible size meet.

    A size class spans a factor of 100 / percent, so partners are in the same class or the next one.
    Where two different blocks meet, ``side`` tells them apart; elsewhere it is -1.
    """
    level = F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9)
    sets = sets.withColumn("level", level)
    blocks = sets.groupBy("group", "level").agg(F.count("*").alias("sets"))
    total = blocks.groupBy("group").agg(F.sum("sets").alias("total"))
    count = F.ceil(F.col("sets") / BLOCK).cast("int")
    # A group of one block isn't split by size.
    near = blocks.join(total.where(f"total > {BLOCK}"), "group").select("group", "level", count.alias("blocks"))
    beside = near.select("group", F.explode(F.array(*[F.col("level") + k for k in (-1, 0, 1)])).alias("level"), F.struct((F.col("level")).alias("level"), "blocks").alias("other"))
    beside = beside.groupBy("group", "level").agg(F.collect_list("other").alias("others"))
    own = F.struct(F.col("level"), F.pmod(F.xxhash64("_row"), F.col("blocks")).cast("int").alias("part"))
    dealt = sets.join(near, ["group", "level"], "left").join(beside, ["group", "level"], "left")
    meets = F.flatten(
        F.transform(
            "others",
            lambda o: F.transform(
                F.sequence(F.lit(0), o["blocks"] - 1),
                lambda part: F.sort_array(F.array(own, F.struct(o["level"].alias("level"), part.alias("part")))),
            ),
        )
    )
    alone = F.array(F.array(F.struct(F.lit(0).cast("long").alias("level"), F.lit(0).alias("part"))))
    dealt = dealt.withColumn("meets", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(meets)))
    differ = (F.size("meets") == 2) & (F.get("meets", 0) != F.get("meets", 1))
    return dealt.withColumn("side", F.when(differ, (own == F.get("meets", 0)).cast("int")).otherwise(-1))


def likely_members(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Leave out most texts whose ``_row`` isn't among ``rows``, so that an exact join moves fewer of them.

    ``_row`` is a hash, and a bitmap has several places for each of ``rows``.  The bitmap is sent to all tasks, so
    its size is bounded; beyond that, more texts are left for the join.
    """
    places = min(MOST_PLACES, PLACES_PER_ROW * (rows.count() + 1))
    place = f"pmod(_row, {places}L)"
    words = rows.groupBy(F.expr(f"{place} div 64").alias("_word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int)))").alias("_bits")
    )
    marked = texts.withColumn("_word", F.expr(f"{place} div 64")).join(F.broadcast(words), "_word")
    return marked.where(f"getbit(_bits, cast({place} % 64 as int)) = 1").select(texts.columns)


def similar_groups(
    documents: DataFrame, n: int = 5, percent: int = 75, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Put documents into groups that are connected by pairs with a Jaccard similarity of ``percent`` % or more.

    A document's set holds its distinct ``n``-grams of words (what ASCII white space separates, A-Z lower-cased),
    or all its words as one if they are fewer than ``n``.  Returns all input columns, ``n_shingles`` (the size of
    the set), ``n_links`` (how many other rows are that similar) and ``component_id`` (the smallest id in the
    group); input columns of these names are replaced.
    Names that begin with an underscore are the operator's own.

    A null text, or one without words, is linked with nothing.  A document without an id takes part, and a
    group without any id has a null ``component_id``.  Repeated rows link with each other as copies do.
    """
    documents = documents.drop("n_shingles", "n_links", "component_id").withColumn("_row", F.xxhash64(doc_id, text))
    texts = documents.select("_row", F.col(text).alias("_text"))
    size = F.col("size")
    sizes = checkpoint(
        texts.mapInArrow(_count_rows("_text", n), "gram long, _row long, size long")
        # Rows of a document itself never meet those of n-grams, whose size is 0.
        .groupBy("gram", "size")
        .agg(F.count("*").alias("times"), F.min("_row").alias("_row"))
        .where("size > 0 or times = 1")
        .groupBy("_row")
        .agg(
            (F.max("size") - 1).alias("size"),
            F.count_if(size == 0).alias("unshared"),
            F.max(F.when(size > 0, F.col("times"))).alias("copies"),
        )
    )
    possible = sizes.where((size > 0) & (F.col("unshared") <= size - F.ceil(size * percent / 100)))
    # Copies go while they are texts, which are smaller than their sets.  The sets are dealt by row once, so that
    # the joins below move only the other side.
    sets = checkpoint_by_key(
        likely_members(texts, possible.select("_row"))
        .join(possible.select("_row"), "_row")
        .dropDuplicates(["_row"])
        .mapInArrow(_set_rows("_text", n), "_row long, same string, grams array<long>")
        .withColumn("size", F.size("grams").cast("long")),
        ["_row"],
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    copies = sets.select("_row", "same").join(sizes.select("_row", "copies"), "_row")
    # Documents with equal sets are one from here on.
    first = checkpoint(copies.groupBy("same").agg(F.min("_row").alias("first"), F.sum("copies").alias("copies")))
    unique = sets.join(first.select(F.col("first").alias("_row"), "copies"), "_row").drop("same")
    links = checkpoint(_links(unique, percent))
    similar = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("similar").alias("similar"))

    members = sets.select("_row", "same").join(first, "same").select("_row", F.col("first").alias("node"), "copies")
    joined = connected_components(links.where("b is not null").select("a", "b"))
    groups = members.join(joined, "node", "left").join(similar, "node", "left").select(
        "_row",
        F.coalesce("component", "node").alias("group"),
        (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("n_links"),
    )
    ids = documents.select("_row", F.col(doc_id).alias("_id"))
    low = groups.join(ids, "_row").groupBy("group").agg(F.min("_id").alias("component_id"))
    known = groups.join(low, "group").select("_row", "n_links", "component_id", F.lit(True).alias("_grouped"))
    result = documents.join(sizes.select("_row", size.alias("n_shingles")), "_row").join(known, "_row", "left")
    component = F.when(F.col("_grouped"), F.col("component_id")).otherwise(F.col(doc_id))
    result = result.withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "component_id": component})
    return result.drop("_row", "_grouped")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets (``_row``, ``size``, ``grams``, ``copies``) that connect what similar pairs connect.

    Rows without ``b`` hold parts of the number of documents that have a set similar to ``a``, as ``similar``.
    """
    kept = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    grams = sets.select("_row", kept.alias("kept"), F.posexplode("grams").alias("at", "gram")).where(
        (F.col("gram") < COUNTED) | (F.col("at") < F.col("kept"))
    )
    # One order for all sets: counted n-grams from rare to frequent, then the others.
    shared = grams.where(F.col("gram") < COUNTED).groupBy("gram").agg(F.count("*").alias("times"))
    rank = F.struct(F.col("times").isNull(), "times", "gram")
    index = checkpoint(
        grams.join(shared, "gram", "left")
        .groupBy("_row", "kept")
        .agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
        .select("_row", F.explode(F.slice("ranked", F.lit(1), F.col("kept").cast("int"))).alias("ranked"))
        .where("ranked.times is null or ranked.times > 1")
        .select("_row", "ranked.gram")
    )
    heads = index.groupBy("gram").agg(F.min("_row").alias("b"))
    candidates = connected_components(index.join(heads, "gram").select(F.col("_row").alias("a"), "b"))
    grouped = sets.select("_row", "size").join(
        candidates.select(F.col("node").alias("_row"), F.col("component").alias("group")), "_row"
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        names = frame["_row"].to_numpy()
        links, similar = similar_pairs(list(frame["grams"]), percent, frame["copies"].to_numpy(), frame["side"].to_numpy())
        counted = np.flatnonzero(similar)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        # Nullable from the start, as names don't fit into floating point.
        return pd.DataFrame({
            "a": names[np.concatenate([a, counted])],
            "b": pd.array([*names[b].tolist(), *[None] * len(counted)], "Int64"),
            "similar": np.concatenate([np.zeros(len(a), np.int64), similar[counted]]),
        })

    # The n-grams join last, as they are most of the bytes.
    dealt = _blocks(grouped, percent).select("group", "meets", "side", "_row").join(
        sets.select("_row", "grams", "copies"), "_row"
    )
    return dealt.groupBy("group", "meets").applyInPandas(compare, "a long, b long, similar long")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its 5-word shingles, of its links, and the smallest id it is connected with."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(documents).select("doc_id", "n_shingles", "n_links", "component_id")
