"""Toxicity scored by a weighted finite-state grammar over clauses.

Every word is read as one symbol: insult, threat, target, negation, reported
speech or other.  Small transducers over these symbols compose to the score of a
clause: an insult or threat counts more when a target stands in its clause, and
less behind a negation or inside reported speech.  Which words insult is learned
from labelled documents, by word stems, so that inflected forms count too.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.llm.samples import labelled_sample
from jsonstrata.llm.tables import read_table

# General-purpose word lists of the grammar, in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile dumbass bastard".split()
THREATS = "kill hurt destroy shoot stab strangle umbringen töten verletzen tuer frapper matar golpear".split()
TARGETS = "you your you're he she they them du dich dein sie ihr tu toi vous ton tú usted ustedes eres".split()
NEGATIONS = "not never no isn't aren't don't won't nicht kein keine nie pas jamais aucun nunca jamás".split()
REPORTS = "said says called claimed wrote quoted sagte nannte schrieb dit appelle écrit dijo llamó escribió".split()
OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
# Words for which a negation holds; factors of the transducers.
NEGATION_REACH = 3
NEGATED, REPORTED, TARGETED = 0.3, 0.4, 1.5
PER_LABEL = 4000
STEMS = (4, 5, 6)
STRIP = ".,;:!?\"'()[]{}*#%&$|…«»„“”"


@dataclass
class Grammar:
    """Weights of insulting words (``=word``) and stems, and the curve from clause scores to probability."""

    insults: dict[str, float]
    slope: float = 2.0
    offset: float = -3.0

    def __post_init__(self) -> None:
        self.read = functools.lru_cache(maxsize=1 << 16)(self._read)

    def __reduce__(self) -> tuple:
        return Grammar, (self.insults, self.slope, self.offset)

    def _read(self, raw: str) -> tuple[int, float, bool]:
        """Symbol and weight of a word as written, and whether it ends a clause."""
        word, ends = raw.strip(STRIP).lower(), raw[-1] in ".,;:!?"
        forms = [f"={word}", *(word[:n] for n in STEMS if len(word) >= n)]
        weight = max((self.insults.get(f, 0.0) for f in forms), default=0.0)
        if weight:
            return INSULT, weight, ends
        return _PLAIN.get(word, OTHER), 1.0, ends

    def evidence(self, text: str) -> float:
        """Sum of the clause scores of a whole text."""
        read = list(map(self.read, text.split()))
        if not any(symbol >= THREAT for symbol, _, _ in read):
            return 0.0
        total = clause = 0.0
        targeted = reported = threatened = False
        negated = 0
        for symbol, weight, ends in read:
            if symbol == NEGATION:
                negated = NEGATION_REACH + 1
            elif symbol == REPORT:
                reported = True
            elif symbol == TARGET:
                targeted = True
            elif symbol == INSULT:
                clause += weight * (NEGATED if negated else 1.0) * (REPORTED if reported else 1.0)
            elif symbol == THREAT and not negated:
                threatened = True
            negated = max(negated - 1, 0)
            if ends:
                total += self._clause(clause, targeted, threatened, reported)
                clause, negated, targeted, reported, threatened = 0.0, 0, False, False, False
        return total + self._clause(clause, targeted, threatened, reported)

    @staticmethod
    def _clause(insults: float, targeted: bool, threatened: bool, reported: bool) -> float:
        threat = (REPORTED if reported else 1.0) if threatened and targeted else 0.0
        return insults * (TARGETED if targeted else 1.0) + threat


_PLAIN = {w: k for k, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words}


def _forms(text: str) -> Iterator[tuple[str, str]]:
    """Each word's whole form and stems, with the word before it."""
    before = ""
    for raw in text.lower().split():
        word = raw.strip(STRIP)
        if word:
            yield f"={word}", before
            for n in STEMS:
                if len(word) >= n:
                    yield word[:n], before
        before = word


def _weigh_forms(sample: DataFrame) -> dict[str, float]:
    """Forms that mark toxic documents, with weights from 0 to 1.

    A form must be at least 30 times as frequent in toxic documents and occur in
    a hundredth of them, after many different words: what only repeats inside
    copies of one document always follows the same word.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found[label].update({form for form, _ in _forms(text or "")})
            forms = [*found[0], *found[1]]
            clean = [*found[0].values()] + [0] * len(found[1])
            toxic = [0] * len(found[0]) + [*found[1].values()]
            yield pa.RecordBatch.from_arrays([pa.array(forms, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], names=["form", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic:
        return {}
    sums = sample.mapInArrow(count, "form string, clean long, toxic long").groupBy("form").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    # At most a few hundred forms can occur in a hundredth of the toxic documents and hardly anywhere else.
    marks = {r["form"] for r in sums.where((F.col("toxic") >= max(3, n_toxic / 100)) & (lift >= 30)).select("form").collect()}

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = sorted({pair for text in batch.column("text").to_pylist() for pair in _forms(text or "") if pair[0] in marks})
            columns = [pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["form", "before"])

    toxic = sample.where("label = 1").mapInArrow(neighbours, "form string, before string")
    varied = toxic.groupBy("form").agg(F.countDistinct("before").alias("n")).where(f"n >= {max(3, n_toxic / 200)}")
    return {r["form"]: 1.0 for r in varied.collect()}


def _evidence(grammar: Grammar) -> Column:
    """The sum of clause scores of ``text``; only the texts go to Python and only sums come back."""

    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.evidence(t.as_py() or "") for t in texts], pa.float64())

    return measure(F.col("text").cast("string"))


def fit_grammar(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Grammar:
    """Learn insults and the score curve from at most ``per_label`` documents of each label.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).  Without labelled toxic
    documents the grammar knows its own word lists only.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)"), per_label)
    grammar = Grammar({f"={w}": 1.0 for w in INSULTS} | _weigh_forms(sample))
    seen = np.array([(r["evidence"], r["label"]) for r in sample.select("label", _evidence(grammar).alias("evidence")).collect()] or [(0.0, 0)])
    x, y = np.log1p(4 * seen[:, 0]), seen[:, 1]
    slope, offset = grammar.slope, grammar.offset
    for _ in range(50):  # Newton steps of ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-(offset + slope * x)))
        design, pull = np.stack([np.ones_like(x), x]), np.array([offset + 3.0, slope - 2.0])
        step = np.linalg.solve(design * (p * (1 - p)) @ design.T + 0.5 * np.eye(2), design @ (p - y) + 0.5 * pull)
        offset, slope = offset - np.clip(step[0], -1, 1), slope - np.clip(step[1], -1, 1)
    return Grammar(grammar.insults, float(max(slope, 0.1)), float(offset))


def score_toxicity(df: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on); NULL and empty texts score lowest.

    Columns named like the results are replaced.
    """
    found = df.withColumn("score", F.log1p(4 * _evidence(grammar)))
    found = found.withColumn("score", 1 / (1 + F.exp(-(F.lit(grammar.offset) + F.lit(grammar.slope) * F.col("score")))))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    grammar = fit_grammar(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), grammar).drop("text")
