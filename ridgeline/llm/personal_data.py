"""Personal data in texts: candidate spans, judged by boosted trees over their form and context.

Patterns propose candidates of each kind: strict ones, whose valid matches always count,
and loose ones with high recall.  Features describe what both share: the grouping of
digits, the ending, the neighbours and words of contact before it, but not the sign that
makes a form strict.  Spark counts how often each combination of features belongs to
personal data among strict matches; boosted trees are fitted to these counts and a few
built-in examples, and a loose candidate counts if its probability passes a calibrated
threshold.

Everything over the texts is built from SQL functions.  The trees see only the
table of feature combinations, whose size is fixed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ridgeline.plans.lineage import checkpoint

KINDS = ("email", "ip", "card", "phone")
# Runs are possessive and begin where a run or the last match ends, so long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]++(?:(?: ?(?:\(dot\)|\[dot\]) ?| \. |\.)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]|(?<=\)))[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
CONTEXT_CHARS = 16
#: Part of the candidates above the threshold that must be valid in the counts it is chosen from.
PRECISION = 0.98


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    """Whether a strict match of a kind is real: address parts, check digit, or number of digits."""
    digits = _digits(match)
    if kind == "ip":
        # Leading zeros aside, a part has three digits at most.
        parts = F.split(match, r"\.")
        return F.forall(parts, lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return (F.length(match) >= 16) & F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


#: Features of a candidate by its text and the characters before and after it; each is true or false.
FEATURES = (
    lambda match, before, after: F.length(_digits(match)) >= 7,
    lambda match, before, after: F.length(_digits(match)) >= 13,
    lambda match, before, after: match.rlike("[0-9][^0-9]+[0-9]+[^0-9]+[0-9]"),
    lambda match, before, after: match.rlike("[0-9][.][0-9]"),
    lambda match, before, after: match.rlike("[0-9)][ -]+[0-9]"),
    lambda match, before, after: match.rlike("(?<![0-9])[0-9]{4}$"),
    lambda match, before, after: match.rlike("(?<![A-Za-z0-9-])[A-Za-z]{2,}$"),
    lambda match, before, after: before.rlike("(?:[A-Za-z0-9][.-]?|[0-9] )$"),
    lambda match, before, after: after.rlike("^(?:[.-]?[A-Za-z0-9]| [0-9]{3})"),
    lambda match, before, after: F.lower(before).rlike(r"(?:phone|tel|call|fax|mail|contact)[^a-z]*$"),
)
BITS = len(FEATURES)

#: Made-up examples of forms that the texts may lack: before, match, after, and whether it is personal data.
EXAMPLES = {
    "email": (
        ("write to ", "jo (at) example (dot) com", " or", True),
        ("mail: ", "jo.doe [at] mail.example.org", "", True),
        ("", "tool@1.20.3", " ", False),
        ("we ", "meet @ 5.30", " pm", False),
    ),
    "phone": (
        ("call ", "555-123-4567", ".", True),
        ("or ", "555 123 4567", " now", True),
        ("", "(030) 1234 5678", "", True),
        ("tel. ", "555.123.4567", "", True),
        ("version ", "12.345.678", " ", False),
        ("at ", "192.168.100", ".20", False),
        ("10.", "168.100.200", " ", False),
        ("card ", "4111 1111 1111", " 1112", False),
        ("1234-", "5678-1234-5678", "", False),
    ),
}
#: Strict matches that each example stands for.
EXAMPLE_WEIGHT = 20


def feature_code(match: Column, before: Column, after: Column) -> Column:
    """The features as the bits of a number; of an international phone number, those of its national part."""
    national = F.regexp_replace(match, r"^\+[0-9]{1,3}[ .-]?", "")
    bits = (F.when(feature(national, before, after), 1 << k).otherwise(0) for k, feature in enumerate(FEATURES))
    return reduce(lambda a, b: a + b, bits)


def _label(kind: str, match: Column, is_valid: Column) -> Column:
    """What a strict match teaches about loose ones of its family: personal data or not, or null for nothing."""
    if kind == "email":
        return match.rlike("[.][A-Za-z]{2,}$")
    if kind == "phone":
        return is_valid
    # Other numbers aren't phone numbers, but a failed card number may be one.
    return F.lit(False) if kind == "ip" else F.when(is_valid, False)


def fit_trees(codes: np.ndarray, good: np.ndarray, total: np.ndarray, trees: int = 40, rate: float = 0.3) -> np.ndarray:
    """Boost trees of two features each on counted feature codes; the probability of every possible code."""
    every = np.arange(1 << BITS)
    bits = (every[:, None] >> np.arange(BITS)) & 1
    score = np.zeros(len(every))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score[codes]))
        best = None
        for a, b in combinations(range(BITS), 2):
            leaf = bits[:, a] * 2 + bits[:, b]
            slope = np.bincount(leaf[codes], good - total * p, 4)
            curve = np.bincount(leaf[codes], total * p * (1 - p), 4) + 1
            gain = (slope**2 / curve).sum()
            if best is None or gain > best[0]:
                best = gain, leaf, slope / curve
        score += rate * best[2][best[1]]
    return 1 / (1 + np.exp(-score))


def _parts(text: Column, pattern: str) -> Column:
    """The matches of a pattern in a text: an array of (gap, match, after), where the gaps are the text between matches."""
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
    )

    def zipped(one: Column) -> Column:
        count = F.size(one["matches"])
        gaps = one["gaps"]
        return F.arrays_zip(F.slice(gaps, F.lit(1), count).alias("gap"), one["matches"].alias("match"), F.slice(gaps, F.lit(2), count).alias("after"))

    # As the only element of an array, what was found is bound once and not computed again for every use.
    return F.flatten(F.transform(F.array(found), zipped))


def _judged(part: Column, at: Column, order: int, kind: str, strict: bool) -> Column:
    """A match of a pattern with its lengths, its validity and what the trees need."""
    match = part["match"]
    is_valid = valid(kind, match) if strict else F.lit(False)
    code = feature_code(match, F.right(part["gap"], F.lit(CONTEXT_CHARS)), F.left(part["after"], F.lit(CONTEXT_CHARS)))
    return F.struct(
        F.lit(order).alias("pattern"),
        at.alias("at"),
        F.lit(kind).alias("kind"),
        F.lit(strict).alias("strict"),
        F.length(part["gap"]).alias("gap"),
        F.length(match).alias("length"),
        is_valid.alias("valid"),
        (_label(kind, match, is_valid) if strict else F.lit(None).cast("boolean")).alias("label"),
        # Most numbers are neither cards nor anything to learn from.
        (F.when(is_valid, code) if kind == "card" else code).alias("code"),
    )


def _candidates(text: Column) -> Column:
    """All candidates of a text by pattern, in order: the characters since the last one, the match, and its judgement."""
    patterns = [(kind, pattern, True) for kind, pattern in STRICT.items()]
    patterns += [(kind, pattern, False) for kind, pattern in LOOSE.items()]
    found = []
    for order, (kind, pattern, strict) in enumerate(patterns):
        found.append(F.transform(_parts(text, pattern), lambda part, at: _judged(part, at, order, kind, strict)))
    return F.concat(*found)


def _examples(spark: SparkSession) -> DataFrame:
    """The built-in examples as counts by family and feature code."""
    rows = [
        F.struct(F.lit(family).alias("family"), feature_code(*map(F.lit, (match, before, after))).alias("code"), F.lit(good).alias("good"))
        for family, examples in EXAMPLES.items()
        for before, match, after, good in examples
    ]
    weight = F.lit(EXAMPLE_WEIGHT).cast("long")
    one = spark.range(1).select(F.explode(F.array(*rows)).alias("e")).select("e.*")
    return one.select("family", "code", F.when(F.col("good"), weight).otherwise(0).alias("good"), weight.alias("total"), F.lit(0).cast("long").alias("loose"))


def accepted_codes(candidates: DataFrame) -> dict[str, list[int]]:
    """For each loose kind, the feature codes of its candidates that pass the threshold of trees fitted on the labels."""
    family = F.when(F.col("kind") == "email", "email").otherwise("phone").alias("family")
    counted = candidates.where("label is not null or not strict").groupBy(family, "code").agg(
        F.count_if("label").alias("good"), F.count("label").alias("total"), F.count_if(~F.col("strict")).alias("loose")
    )
    rows = counted.unionByName(_examples(candidates.sparkSession)).collect()
    accepted = {}
    for kind in LOOSE:
        table = np.array([tuple(row)[1:] for row in rows if row["family"] == kind], np.int64)
        known = table[table[:, 2] > 0]
        codes, good, total = known[:, 0], known[:, 1].astype(float), known[:, 2].astype(float)
        chances = fit_trees(codes, good, total)
        order = np.argsort(-chances[codes], kind="stable")
        right = good[order].cumsum() >= PRECISION * total[order].cumsum()
        least = max(0.5, chances[codes[order]][right].min()) if right.any() else 2.0
        seen = np.unique(table[table[:, 3] > 0, 0])
        accepted[kind] = seen[chances[seen] >= least].tolist()
    return accepted


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The ``spans`` of every document: an array of (kind, start, end, base), by kind as in ``KINDS``, then start.

    They come beside all input columns but the text, which isn't carried through the search.
    Positions count code points, and an end is exclusive.  ``base`` marks valid strict matches, which always
    count; the others are loose candidates that the model accepts and that no base span overlaps.  A null or
    empty text has an empty array.  An input column ``spans`` is replaced.  Names that begin with an underscore
    are the operator's own.
    """
    rows = documents.drop("spans").withColumn("_row", F.monotonically_increasing_id())
    kept = [c for c in documents.columns if c not in ("spans", text)]
    # One pass over the texts: what follows needs the candidates alone.
    found = checkpoint(rows.select(*kept, "_row", F.explode_outer(_candidates(F.coalesce(text, F.lit("")))).alias("_c")))
    codes = accepted_codes(found.select("_c.*").where("strict is not null"))

    by_pattern = Window.partitionBy("_row", "_c.pattern").orderBy("_c.at")
    end = F.sum(F.col("_c.gap") + F.col("_c.length")).over(by_pattern)
    accepted = reduce(lambda a, b: a | b, ((F.col("_c.kind") == kind) & F.col("_c.code").isin(some) for kind, some in codes.items()))
    span = F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("_c.kind")).alias("order"),
        (F.col("_end") - F.col("_c.length")).alias("start"),
        F.col("_end").alias("end"),
        F.col("_c.kind").alias("kind"),
        F.col("_c.strict").alias("base"),
    )
    counts = F.when(F.col("_c.valid") | (~F.col("_c.strict") & accepted), span)
    grouped = (
        found.repartition("_row")
        .withColumn("_end", end)
        .groupBy("_row")
        .agg(*[F.first(c).alias(c) for c in kept], F.sort_array(F.collect_list(counts)).alias("_all"))
    )
    base = F.filter("_all", lambda s: s["base"])
    more = F.filter(
        "_all",
        lambda s: ~s["base"]
        & ~F.exists("_all", lambda b: b["base"] & (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    both = F.when(F.size(more) > 0, F.sort_array(F.concat(base, more))).otherwise(base)
    spans = F.transform(both, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return grouped.select(*kept, spans.alias("spans"))


def _merged(spans: DataFrame) -> DataFrame:
    """One array ``_cuts`` of (start, end, kind) for each ``_row``: overlapping spans are one, of the widest one's kind."""
    earlier = Window.partitionBy("_row").orderBy("start", "end", "kind")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    return (
        begins.withColumn("part", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_row", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max_by("kind", F.struct(F.col("end") - F.col("start"), "kind")).alias("kind"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("_cuts"))
    )


def _replaced(text: Column, cuts: Column) -> Column:
    """A text with each of its ``cuts`` replaced by the kind in brackets."""
    # Four bytes a character, so that a piece is found without counting from the beginning.
    whole = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.arrays_zip(
            F.concat(F.array(F.lit(0).cast("long")), F.transform(cuts, lambda c: c["end"])).alias("start"),
            F.concat(F.transform(cuts, lambda c: c["start"]), F.array(F.length(text).cast("long"))).alias("end"),
            F.concat(F.transform(cuts, lambda c: F.concat(F.lit("["), F.upper(c["kind"]), F.lit("]"))), F.array(F.lit(""))).alias("mark"),
        ).alias("pieces"),
    )

    def joined(one: Column) -> Column:
        def piece(p: Column) -> Column:
            wide = F.substring(one["wide"], (p["start"] * 4 + 1).cast("int"), ((p["end"] - p["start"]) * 4).cast("int"))
            # The decoder takes one byte order mark away; this one, not the text's own.
            return F.concat(F.decode(F.concat(F.unhex(F.lit("0000FEFF")), wide), "UTF-32"), p["mark"])

        return F.array_join(F.transform(one["pieces"], piece), "")

    return F.transform(F.array(whole), joined)[0]


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data that ``find_personal_data`` finds by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans are replaced as one, by the kind of the widest.  All other text stays as it is; a null
    text stays null.
    """
    # Written once, so that a row keeps its number.
    rows = checkpoint(documents.withColumn("_number", F.monotonically_increasing_id()))
    found = find_personal_data(rows.select("_number", text), text)
    spans = found.select(F.col("_number").alias("_row"), F.explode("spans").alias("s")).select("_row", "s.*")
    cuts = _merged(spans).withColumnRenamed("_row", "_number")
    replaced = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(_replaced(F.col(text), F.col("_cuts")))
    return rows.join(cuts, "_number", "left").withColumn(text, replaced).select(documents.columns)


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of valid matches by kind, a digest of their places, and all spans, for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents)
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places("spans").alias("spans"))
