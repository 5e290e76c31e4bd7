"""Quality of documents from statistics of their text.

Random Fourier features approximate a Gaussian kernel over the statistics.
Every task sums its part of the normal equations; the ridge solution's scores
are then calibrated to chances by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed
from consoflow.llm.text import LOWER, hashes, per_text, texts, words
from consoflow.sources.tables import read_table

FEATURES, KERNEL_WIDTH, RIDGE, SEED = 256, 3.0, 1e-4, 7
#: Steps of the calibration between scores -0.5 and 1.5.
_STEPS = 2000

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "stop": b".,;:", "call": b"!?", "mark": b"#*$%&|<>{}[]\\^~=+_@", "quote": b"\"'()-/",
}
_KIND = np.full(256, len(_KINDS) + 1, np.uint8)
_KIND[128:] = 0
for _number, _some in enumerate(_KINDS.values(), 1):
    _KIND[list(_some)] = _number


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: character kinds, word lengths, repetition. Null counts as empty."""
    out = []
    for run in texts(column):
        owner = np.repeat(np.arange(len(run)), np.diff(run.offsets))
        kinds = np.bincount(owner * 16 + _KIND[run.data], minlength=len(run) * 16).reshape(-1, 16)[:, : len(_KINDS) + 1]
        first, end, text_of = words(run)
        size, n = end - first, per_text(run, text_of)
        total = np.maximum(n, 1)
        token = hashes(LOWER[run.data], first, end)
        again = np.append(False, (token[1:] == token[:-1]) & (text_of[1:] == text_of[:-1])) if len(token) else np.zeros(0, bool)
        order = np.lexsort((token, text_of))
        fresh = np.append(True, (np.diff(text_of[order]) > 0) | (token[order][1:] != token[order][:-1])) if len(token) else np.zeros(0, bool)
        last = _KIND[run.data[end - 1]] if len(end) else np.zeros(0, np.uint8)
        out.append(
            np.column_stack(
                [
                    np.log1p(n),
                    np.sqrt(kinds / np.maximum(np.diff(run.offsets), 1)[:, None]),
                    per_text(run, text_of, size) / total / 10,
                    per_text(run, text_of, np.minimum(size, 100) ** 2) / total / 100,
                    per_text(run, text_of, again) / total,
                    per_text(run, text_of[order], fresh) / np.sqrt(total) / 10,
                    per_text(run, text_of, (last == 5) | (last == 6)) / total,
                    per_text(run, text_of, last == 4) / total,
                ]
            )
        )
    return np.concatenate(out)


class QualityModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def raw(self, numbers: np.ndarray) -> np.ndarray:
        return features((numbers - self.centre) / self.spread) @ self.weights

    def score(self, numbers: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(numbers), self.steps, self.chances)


def features(numbers: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    rng = np.random.default_rng(SEED)
    frequency = rng.normal(0, 1 / KERNEL_WIDTH, (numbers.shape[1], FEATURES))
    waves = np.cos(np.clip(numbers, -10, 10) @ frequency + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(numbers))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence (weighted least squares)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, length = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + value * weight) / (before[1] + weight)
            before[1] += weight
            before[2] += length
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(described: DataFrame) -> QualityModel | None:
    """Learn from rows ``numbers`` (see :func:`statistics`) and ``label`` (0 to 1); None without any row."""
    context = described.sparkSession.sparkContext
    rows = described.select("numbers", F.col("label").cast("double").alias("label")).where("label is not null")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch["numbers"])
            sums = np.concatenate([[len(numbers)], numbers.sum(axis=0), (numbers**2).sum(axis=0)])
            yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], ["cell", "value"])

    def summed(job) -> np.ndarray:
        cells = rows.mapInArrow(job, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(len(cells))
        out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return out

    sums = summed(moments)
    if not len(sums):
        return None
    width = len(sums) // 2
    centre = sums[1 : width + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[width + 1 :] / sums[0] - centre**2, 1e-8))
    upper = np.triu_indices(FEATURES + 2)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            known = np.column_stack([features((_matrix(batch["numbers"]) - centre) / spread), batch["label"].to_numpy()])
            total += known.T @ known
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    both = np.zeros((FEATURES + 2, FEATURES + 2))
    both[upper] = summed(equations)
    both += np.triu(both, 1).T
    products, target = both[:-1, :-1], both[:-1, -1]
    weights = np.linalg.solve(products + RIDGE * sums[0] * np.eye(FEATURES + 1), target)
    shared = context.broadcast(QualityModel(centre, spread, weights, np.zeros(1), np.zeros(1)))

    @F.arrow_udf("int")
    def step(column: pa.Array) -> pa.Array:
        return pa.array(np.clip((shared.value.raw(_matrix(column)) + 0.5) / 2 * _STEPS, 0, _STEPS).astype(np.int32))

    bins = rows.groupBy(step("numbers").alias("step")).agg(F.count("*").alias("n"), F.avg("label").alias("label")).toPandas().sort_values("step")
    chances = isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    return QualityModel(centre, spread, weights, (bins["step"].to_numpy() + 0.5) / _STEPS * 2 - 0.5, chances)


def _learn(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel | None]:
    @F.arrow_udf("array<double>")
    def numbers(column: pa.Array) -> pa.Array:
        rows = statistics(column)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))

    described = checkpointed(documents.select("doc_id", numbers("text").alias("numbers")))
    known = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    return described, fit(described.join(known, "doc_id"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (chance of label 1) and ``predicted`` of each document.

    Learns from the documents that ``labels`` (``doc_id``, ``quality``) names;
    repeated labels of a document count as their mean, null labels not at all.
    Null text counts as empty. Without any label every score is 0.5. Repeated
    rows stay.
    """
    described, model = _learn(documents, labels)
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(_matrix(column)))

    return described.select("doc_id", score("numbers").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of 0.5 or more (see :func:`score_documents`), with all their columns."""
    _, model = _learn(documents, labels)
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def good(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(statistics(column)) >= 0.5)

    return documents.where(good("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents from two thirds of the labels; ``held_out`` marks the documents whose labels are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = score_documents(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
