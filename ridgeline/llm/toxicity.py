"""Toxicity scores from a weighted grammar of clause patterns.

Small transducers read the words of a text: one follows an insult from the person
aimed at to what they are called, one a threat from its intent over a violent word to
its victim, one negation and one reported speech.  Their composition scores matched
clauses, so that "you are an idiot", "not an idiot" and "they said idiot" count
differently, and "we will hurt you" more than "it may hurt".  Which words are hostile,
and how much each pattern weighs, is learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridgeline.llm.batches import append_columns, slices, texts_of
from ridgeline.plans.lineage import checkpoint

# Closed word classes in English, German, French and Spanish.
TARGETS = """you your yourself he she they them him her people
du dich dir ihr euch sie ihn leute
tu toi te vous il elle ils elles gens
tú ti usted ustedes vosotros él ella ellos ellas gente""".split()
NEGATIONS = """not no never nobody isn aren wasn don doesn didn without
nicht kein keine keinen nie niemals ohne
ne pas jamais aucun aucune sans
nunca jamás ningún ninguna sin""".split()
REPORTS = """said says say told wrote writes quoted quotes called claims claimed reported
sagte sagt schrieb nannte berichtete
dit écrit appelé raconté
dijo dice escribió llamó""".split()
THREATS = """kill hurt destroy murder burn beat
töten umbringen verletzen schlagen
tuer blesser détruire frapper
matar herir destruir golpear""".split()

BEING = """are is re be been was were
bist seid ist sind
es est êtes sont
eres son""".split()
INTENTS = """will ll going gonna should must deserve deserves
werde werden wird sollte sollten muss
vais va vont devrait devraient mérite méritent
voy vas van debería deberían merece merecen""".split()

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
BREAKS = ".!?;\n"
#: Letters at the beginning of a word that make a stem of their own in the lexicon.
STEM = 4

# Each transducer maps (state, symbol) to its next state; other symbols leave the state as it is, and "." resets it.
# A negation reaches over three further marked, hostile or violent words at most.
NEGATED = {(state, "negation"): 3 for state in range(4)} | {
    (s, symbol): s - 1 for s in (1, 2, 3) for symbol in ("hostile", "violent")
}
REPORTED = {(0, "report"): 1}
# 1: someone is named; 2: and said to be something, "you are" or "are you"; 3: only the verb so far.
INSULTED = {(0, "target"): 1, (1, "being"): 2, (0, "being"): 3, (3, "target"): 2}
# 1: something is intended; 2: and it is violent, so the next person named is threatened.
THREATENED = {(0, "intent"): 1, (1, "violent"): 2, (2, "target"): 0, (2, "intent"): 1}
TRANSDUCERS = [NEGATED, REPORTED, INSULTED, THREATENED]
SYMBOLS = ["negation", "report", "target", "being", "intent", "hostile", "violent"]
PATTERNS = ["plain", "aimed", "negated", "reported", "insult", "threat"]


def clause(symbol: str, negated: int, reported: int, insulted: int, threatened: int) -> str | None:
    """The pattern that a word completes in these states of the transducers, if any."""
    if symbol == "target":
        return "threat" if threatened == 2 and not negated and not reported else None
    if symbol not in ("hostile", "violent"):
        return None
    if negated or reported:
        return "negated" if negated else "reported"
    if symbol == "violent" and threatened and insulted in (1, 2):
        return "threat"
    return {1: "aimed", 2: "insult"}.get(insulted, "plain")


def compose() -> dict[tuple[int, str], tuple[int, int | None]]:
    """One table for all transducers together: (state, symbol) to (next state, completed pattern or None)."""
    sizes = [1 + max(state for arc in one.items() for state in (arc[0][0], arc[1])) for one in TRANSDUCERS]
    states = {state: k for k, state in enumerate(product(*map(range, sizes)))}
    table = {}
    for state, k in states.items():
        for symbol in SYMBOLS:
            after = tuple(one.get((at, symbol), at) for one, at in zip(TRANSDUCERS, state))
            pattern = clause(symbol, *state)
            table[k, symbol] = states[after], pattern and PATTERNS.index(pattern)
        table[k, "."] = 0, None
    return table


GRAMMAR = compose()


@dataclass(frozen=True)
class ToxicityModel:
    """Learned weights: hostile words and stems, and for each pattern its part in the score."""

    words: dict[str, float]
    stems: dict[str, float]
    patterns: list[float]
    bias: float

    def arcs(self) -> dict[str, tuple[str, float]]:
        """The symbol and weight of each known word."""
        closed = {"being": BEING, "intent": INTENTS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS, ".": BREAKS}
        # Of closed classes, only a target completes a pattern.
        arcs = {word: (symbol, 1.0) for symbol, words in closed.items() for word in words}
        return arcs | {word: ("violent" if word in THREATS else "hostile", weight) for word, weight in self.words.items()}

    def features(self, texts: list[str]) -> np.ndarray:
        """The summed weight of completed clauses by pattern, damped by a logarithm, for each text."""
        arcs, stems = _Arcs(self.arcs(), self.stems), np.zeros((len(texts), len(PATTERNS)))
        for row, text in zip(stems, texts):
            state = 0
            for arc in filter(None, map(arcs.__getitem__, TOKEN.findall(text.lower()))):
                state, pattern = GRAMMAR[state, arc[0]]
                if pattern is not None:
                    row[pattern] += arc[1]
        return np.log1p(stems)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + self.features(texts) @ np.array(self.patterns))))


class _Arcs(dict):
    """Arcs by word; a word that isn't listed takes those of its stem, if any."""

    def __init__(self, arcs: dict, stems: dict[str, float]):
        super().__init__(arcs)
        self.stems = stems

    def __missing__(self, word: str):
        weight = self.stems.get(word[:STEM]) if len(word) > STEM else None
        arc = ("hostile", weight) if weight else None
        if len(self) < 500_000:
            self[word] = arc
        return arc


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and stem, the number of toxic and of other texts that hold it."""
    counts = {0: Counter(), 1: Counter()}
    for batch in slices(batches, "text"):
        for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist()):
            words = set(TOKEN.findall(text.lower())).difference(BREAKS)
            counts[toxic].update(words)
            counts[toxic].update({f"{w[:STEM]}*" for w in words if len(w) > STEM})
    words = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0))]
    yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "other"])


def train(
    labelled: DataFrame, max_documents: int = 20_000, evidence: float = 15.0, min_ratio: float = 30.0
) -> ToxicityModel:
    """Learn a model from ``labelled`` (``text``, ``toxic`` as 0 or 1).

    At most about ``max_documents`` rows are used, chosen by a hash of the text, so copies count together.
    A word counts as hostile if it is ``min_ratio`` times as common in toxic texts as in others, and the
    log-likelihood ratio for that is ``evidence`` at least.
    Rows with null labels are ignored.  Without any toxic or any other row, only the built-in threats count.
    """
    labelled = labelled.where("toxic in (0, 1)").select(
        F.col("toxic").cast("int").alias("toxic"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = labelled.count()
    share = min(1.0, max_documents / max(total, 1))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(dict.fromkeys(THREATS, 1.0), {}, [1.0, 1.5, 0.2, 0.5, 2.0, 2.0], -3.0)

    x, y = F.col("toxic"), F.col("other")
    rate = toxic / (toxic + other)
    ratio: Column = 2 * (x * F.log(x / ((x + y) * rate)) + F.when(y > 0, y * F.log(y / ((x + y) * (1 - rate)))).otherwise(0))
    hostile = (
        sample.mapInArrow(_count_words, "word string, toxic long, other long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("times", ((x + 0.5) / toxic) / ((y + 0.5) / other))
        .where((F.col("times") >= min_ratio) & (x > 0) & (ratio >= evidence))
        .select("word", F.log("times").alias("weight"))
        .collect()
    )
    weights = {row["word"]: row["weight"] for row in hostile}
    lexicon = ToxicityModel(
        {word: 1.0 for word in THREATS} | {w: v for w, v in weights.items() if not w.endswith("*")},
        {w[:-1]: v for w, v in weights.items() if w.endswith("*")},
        [0.0] * len(PATTERNS),
        0.0,
    )
    fields = ", ".join(f"{name} double" for name in PATTERNS)
    rows = append_columns(sample, "text", fields, lambda texts: lexicon.features(texts).T).drop("text")
    # Equal rows are counted together, most documents have no hostile word at all.
    table = np.array([tuple(row) for row in rows.groupBy(*rows.columns).count().collect()], float)
    patterns, bias = _logistic(table[:, 1:-1], table[:, 0], table[:, -1])
    return ToxicityModel(lexicon.words, lexicon.stems, patterns, bias)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[list[float], float]:
    """Ridge logistic regression by Newton's method; a pattern never lowers the score."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, ridge = np.zeros(x.shape[1]), np.diag([*[0.1] * (x.shape[1] - 1), 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ beta
        beta = beta + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge, slope)
    return np.maximum(beta[:-1], 0).tolist(), float(beta[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document, judged on its whole text.

    A null or empty text gets the score of a text without hostile words.
    """

    def judge(texts: list[str]):
        scores = model.score(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return append_columns(documents, text, "score double, predicted int", judge)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training; one without an id isn't trained on either."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))


def train_on_tables(spark: SparkSession, documents: DataFrame, tables_dir: str, max_documents: int = 20_000) -> ToxicityModel:
    """Train on those of ``documents`` that ``labels`` covers and that aren't held out.

    ``max_documents`` labels at most are used, chosen by a hash of their ids before any text is read.
    """
    labels = (
        spark.read.parquet(f"{tables_dir}/labels.parquet")
        .where(~held_out() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    # The chosen labels are few, whatever the size of the tables, so the texts needn't be shuffled.
    chosen = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    # Training reads the sample several times.
    return train(checkpoint(chosen), max_documents)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score; labels of held-out documents are never read."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, train_on_tables(spark, documents, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
