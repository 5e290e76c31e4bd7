"""Quality rules as a ledger of failure bits.

Each rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule; policies are sets of rules, so a changed policy or a
study of what each rule removes needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.sources.tables import read_table

_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"


def _share(part: str, whole: str, most: float) -> Column:
    """Whether ``part`` is more than a share of ``whole``."""
    return F.col(part) > F.lit(most) * F.col(whole)


def rules() -> dict[str, Column]:
    """Rules by name, in the order of their bits; true where a document fails. New rules go to the end."""
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": _share("n_symbols", "n_words", 0.1),
        "exclamations": _share("n_exclamations", "n_words", 0.2),
        "capitals": _share("n_capitals", "word_chars", 0.4),
        "repeated_lines": _share("n_dup_lines", "n_lines", 0.5),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
    }


BASE = ("few_words", "repeated_words")
#: Versions of the policy: a document is kept if it fails none of the named rules.
POLICIES = {1: BASE, 2: (*BASE, "symbols", "exclamations", "capitals", "repeated_lines", "word_length")}
CURRENT = 2


def policy_mask(version: int) -> int:
    return sum(1 << bit for bit, name in enumerate(rules()) if name in POLICIES[version])


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use; null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more in the text. Repeated rows stay.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    removed = lambda characters: F.length("text") - F.length(F.regexp_replace("text", characters, ""))
    split = documents.select(
        "doc_id",
        F.array_remove(F.split(text, _GAP), "").alias("words"),
        text.alias("text"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _GAP, "")).cast("long").alias("word_chars"),
        removed(f"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
        removed("!+").cast("long").alias("n_exclamations"),
        removed(r"[A-ZÀ-Þ]+").cast("long").alias("n_capitals"),
        has_word.alias("lines"),
        F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))).alias("triples"),
    )
    windows = F.when(F.col("n_words") > 2, F.slice("triples", F.lit(1), (F.col("n_words") - 2).cast("int"))).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.withColumn("windows", windows)
    # Sorted windows with their places: equal ones stand side by side.
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(some, placed))
    twice = F.filter(
        "ordered",
        lambda here, i: (here["window"] == F.get("ordered", i - 1)["window"]) | (here["window"] == F.get("ordered", i + 1)["window"]),
    )
    covered = F.flatten(F.transform(twice, lambda here: F.array(here["at"], here["at"] + 1, here["at"] + 2)))
    return ordered.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements of each document and ``failures``, a bit for each failed rule."""
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(rules().values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents).withColumn("failures", failures)


def passes(version: int = CURRENT) -> Column:
    """Whether a document of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(held: DataFrame, version: int = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it removes."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(version)))
    by_bits = held.groupBy(failed.alias("failed")).count()
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, name in enumerate(rules()) if name in POLICIES[version]]))
    count = lambda where: F.coalesce(F.sum(F.when(where, F.col("count"))), F.lit(0))
    return (
        by_bits.select("failed", "count", named.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("fails"), count(F.col("failed") == F.col("r.bit")).alias("removes_alone"))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    base = sum(1 << bit for bit, name in enumerate(rules()) if name in BASE)
    return ledger(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), passes().alias("kept"), "failures",
    )
