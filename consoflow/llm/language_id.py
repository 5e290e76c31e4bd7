"""Language of texts by language-bitmask filters over character n-grams.

A Bloom filter holds one bit per language in each slot, so one lookup returns
all languages that contain an n-gram. A text's hits are counted per language
and corrected for the filter's false positives; the language with most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.text import mix, spread, texts
from consoflow.sources.tables import read_table

GRAM_BYTES = 4
#: Slots of the filter, and slots set for each n-gram.
SLOTS, HASHES = 1 << 22, 3
#: A language contains an n-gram if it uses it at least half as often as the language that uses it most.
SHARE_OF_MOST = 0.5

UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """N-grams of lower-case letters with single spaces between words.

    Gives the first text and number of texts of a run, and its n-grams as integers with their texts.
    """
    for run in texts(pc.utf8_lower(column.cast(pa.large_string()))):
        data = spread(run, _LETTERS[run.data], 3, 32)
        owner = np.repeat(np.arange(len(run) + 1), np.append(np.diff(run.offsets) + 3, 3))
        # Before a text one space stays, after it two, so that one letter makes an n-gram.
        blank = data == 32
        keep = np.ones(len(data), bool)
        keep[1:] = ~(blank[1:] & blank[:-1])
        border = run.offsets[:-1] + 3 * np.arange(len(run))
        keep[border], keep[border + 1], keep[border + 2] = True, True, True
        ends = np.append(border[1:], len(data) - 3)
        keep[ends], keep[ends + 1], keep[ends + 2] = True, True, True
        owner[border], owner[border + 1] = owner[border] - 1, owner[border + 1] - 1
        data, owner = data[keep], owner[keep]
        size = len(data) - GRAM_BYTES + 1
        grams = np.zeros(size, np.uint32)
        for place in range(GRAM_BYTES):
            grams = grams << np.uint32(8) | data[place : place + size]
        inside = (owner[:size] == owner[GRAM_BYTES - 1 :]) & (owner[:size] >= 0) & (owner[:size] < len(run))
        inside &= (grams >> np.uint32(8) & np.uint32(0xFFFF)) != 0x2020
        yield run.first, len(run), grams[inside], owner[:size][inside]


def _slots(grams: np.ndarray) -> np.ndarray:
    """The slots of each n-gram, one row per hash."""
    value = mix(grams.astype(np.uint64) + np.uint64(1))
    return np.stack([value >> np.uint64(21 * i) & np.uint64(SLOTS - 1) for i in range(HASHES)]).astype(np.int64)


class LanguageFilter(NamedTuple):
    languages: list[str]
    """In order of their amount of text, most first."""
    bits: np.ndarray
    """``bits[word, slot]`` has a bit for each of 64 languages."""

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language has, without false positives."""
        count = np.zeros(len(column))
        found = np.zeros((len(column), len(self.languages)))
        chance = np.array([(self.bits[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() ** HASHES for i in range(len(self.languages))])
        for first, size, grams, owner in letter_grams(column):
            some, which = np.unique(grams, return_inverse=True)
            masks = np.bitwise_and.reduce(self.bits[:, _slots(some)], axis=1)
            count[first : first + size] = np.bincount(owner, minlength=size)
            for i in range(len(self.languages)):
                has = (masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(float)
                found[first : first + size, i] = np.bincount(owner, has[which], size)
        return count, np.maximum(found - count[:, None] * chance, 0) / np.maximum(1 - chance, 1e-9)


def fit(documents: DataFrame) -> LanguageFilter:
    """Learn from ``text`` and ``lang``; rows without a language are left out, null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            lang = names.indices.to_numpy()
            for first, size, grams, owner in letter_grams(batch["text"]):
                keys, n = np.unique(lang[first : first + size][owner].astype(np.int64) << 32 | grams, return_counts=True)
                yield pa.record_batch([names.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(n)], ["lang", "gram", "n"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, language = _slots(batch["gram"].to_numpy()), batch["language"].to_numpy()
            masks = (np.uint64(1) << (language % 64).astype(np.uint64)).view(np.int64)
            yield pa.record_batch([pa.array(slots.ravel()), pa.array(np.tile(language // 64, HASHES)), pa.array(np.tile(masks, HASHES))], ["slot", "word", "mask"])

    known = documents.select("text", "lang").where("lang is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    spark = documents.sparkSession
    languages = spark.createDataFrame([(row.lang, i, row.total) for i, row in enumerate(totals)], "lang string, language int, total long")
    rates = counts.join(F.broadcast(languages), "lang").withColumn("rate", F.col("n") / F.col("total"))
    each = F.collect_list(F.struct("language", "rate"))  # one entry per language at most
    grams = rates.groupBy("gram").agg(F.max("rate").alias("most"), each.alias("each")).select("gram", "most", F.inline("each"))
    held = grams.where(F.col("rate") >= SHARE_OF_MOST * F.col("most")).select("gram", "language")
    filled = held.mapInArrow(mark, "slot long, word int, mask long").groupBy("word", "slot").agg(F.expr("bit_or(mask)").alias("mask")).toArrow()
    counts.unpersist()
    bits = np.zeros((max(1, -(-len(totals) // 64)), SLOTS), np.uint64)
    bits[filled["word"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter([row.lang for row in totals], bits)


def predict(documents: DataFrame, languages: LanguageFilter, text: str | Column = "text") -> DataFrame:
    """Adds ``lang_pred`` and its ``score``, the language's share of all languages' hits, from 0 to 1.

    Text that is null or has no letter, and any text if no language was
    learned, is ``und`` with score 0. Text without any known n-gram gets the
    most common language with score 0. Columns of those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def best(column: pa.Array) -> pa.Array:
        names = shared.value.languages
        if not names:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))], ["lang_pred", "score"])
        _, hits = shared.value.hits(column)
        first = hits.argmax(axis=1)
        share = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(first)), pa.array(share)], ["lang_pred", "score"])

    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("lang_pred", "score")]
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}") if isinstance(text, str) else text.rlike(r"\p{L}"), F.lit(False))
    found = documents.select(*kept, lettered.alias("__lettered"), best(text).alias("__best"))
    return found.select(
        *kept,
        F.when(F.col("__lettered"), F.col("__best.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("__lettered"), F.col("__best.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of all documents from four fifths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    languages = fit(documents.where(~F.col("held_out")))
    return predict(documents.drop("lang"), languages).drop("text")
