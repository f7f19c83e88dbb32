"""Language identification with string kernels.

A text is the set of its character n-grams of several lengths (a blended
spectrum); the kernel of two texts is the cosine of those sets.  Kernel ridge
regression, one language versus the rest, is fitted on a bounded sample through
Nyström landmarks.  Scoring is a product of matrices for each batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.llm.samples import labelled_sample
from jsonstrata.llm.tables import read_table, schema_of

NGRAMS = (1, 2, 3)
# Buckets of the n-gram sets, landmarks of the kernel, and sampled documents for each language.
BUCKETS, LANDMARKS, PER_LANGUAGE = 1 << 13, 192, 400
RIDGE = 1e-3
BATCH = 256
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")


def ngram_set(text: str) -> np.ndarray:
    """Presence of each n-gram bucket in the lower-cased text; runs of other signs than letters count as one space."""
    points = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode("utf-32-le"), "<u4").astype(np.uint32)
    present, code = np.zeros(BUCKETS, np.float32), np.zeros(len(points), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        code = code[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(n)
        if n in NGRAMS:
            present[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)] = 1
    return present


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of every n-gram set in ``a`` with every one in ``b``."""
    norm = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return (a @ b.T) / norm


@dataclass
class LanguageModel:
    """Landmark n-gram sets and, for each language, their weights."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        return kernel(sets, self.landmarks.astype(np.float32)) @ self.weights


def fit(sets: np.ndarray, languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on Nyström features of the given n-gram sets."""
    names = sorted(set(languages))
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, 0.0)
    landmarks = sets[np.linspace(0, len(sets) - 1, min(LANDMARKS, len(sets))).astype(int)]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = kernel(sets, landmarks) @ root
    balance = 1 / (target.sum(axis=0)[target.argmax(axis=1)])[:, None]  # each language weighs the same
    normal = features.T @ (features * balance) + RIDGE * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(normal, features.T @ (target * balance))
    return LanguageModel(names, landmarks.astype(bool), weights.astype(np.float32))


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (``doc_id, text, lang``): at most ``per_language`` documents of each language.

    Without any labelled text the model knows no language.
    """

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(ngram_set(t or "") > 0).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "grams"])

    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    rows = sample.where("text is not null").mapInArrow(sets, "label string, grams binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((1, BUCKETS), bool), np.zeros((1, 1), np.float32))
    rows.sort()
    order = np.random.default_rng(7).permutation(len(rows))
    grams = np.stack([np.unpackbits(np.frombuffer(rows[i]["grams"], np.uint8)) for i in order]).astype(np.float32)
    return fit(grams, [rows[i]["label"] for i in order])


def identify_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole ``text``.

    A NULL text or one without letters is ``und`` with score 0, as is every text if the model knows no language.  The text itself is
    dropped, and columns named like the results are replaced.
    """
    names = np.array([*model.languages, UNDETERMINED])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                scores = np.clip(model.scores(np.stack([ngram_set(t) for t in texts])), 0, 1) + 1e-6
                best, share = scores.argmax(axis=1), scores.max(axis=1) / scores.sum(axis=1)
                blank = np.array([not model.languages or not _LETTER.search(t) for t in texts])
                best[blank], share[blank] = len(names) - 1, 0
                found = [pa.array(names[best].tolist(), pa.string()), pa.array(share.astype(np.float64))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=[*part.schema.names[:-1], "lang_pred", "score"])

    df = df.drop("lang_pred", "score")
    schema = schema_of(df, "lang_pred string, score double")
    others = [c for c in df.columns if c != "text"]
    return df.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
