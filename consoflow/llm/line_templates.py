"""Lines that recur across documents, also with other values in some places.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by
their leading tokens. Tokens with digits are variable. So are those tokens of a
line that fewer documents of its leaf have at their place than have the others,
however many these are: lines that differ in such fields share a template at any
size of the corpus. A template's first line stays; its later ones in other
documents are dropped. Lines made mostly of numbers, such as table rows, say
something new with each value: they recur only as the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed
from consoflow.sources.tables import read_table

#: Leading tokens that lead to a leaf.
DEPTH = 4
#: Documents that make a template recurrent; two are enough for long lines and passages, which don't recur by chance.
LEAST_DOCUMENTS, LONG_TOKENS = 3, 50
#: Share of a template's tokens that must be fixed.
LEAST_FIXED = 0.8

#: Bits that mark documents by hash, so that the texts of most others needn't move. The marks
#: take 4 MB at any size; with very many documents marked, more texts move than need be.
_MARKS = 1 << 24

_GAP = r"[\x20\x09-\x0D]+"
_VARIABLE = "<*>"
#: From a token's first digit to its end.
_WITH_DIGIT = r"[0-9][^\x20\x09-\x0D]*"


def _tokens(line: Column) -> Column:
    """Tokens of a line, with numbers made variable."""
    return F.array_remove(F.split(F.regexp_replace(line, "[0-9]+", _VARIABLE), _GAP), "")


def _lines(documents: DataFrame) -> DataFrame:
    """Each line: document, place, number of tokens (0 if blank), leaf of the tree and hash of the whole line.

    A line with too few tokens without digits is hashed as it is, and is a leaf of its own.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    tokens = lines.select("*", _tokens(F.col("text")).alias("tokens"))
    size = F.size("tokens")
    worded = size - F.regexp_count("text", F.lit(_WITH_DIGIT)) >= LEAST_FIXED * size
    tokens = tokens.select("doc_id", "at", size.alias("size"), "tokens", F.when(~worded, F.xxhash64("text")).alias("exact"))
    leaf = F.xxhash64("size", F.slice("tokens", 1, DEPTH))
    return tokens.select("doc_id", "at", "size", F.coalesce("exact", leaf).alias("leaf"), F.coalesce("exact", F.xxhash64("tokens")).alias("line"))


def _marked(documents: DataFrame, some: DataFrame) -> DataFrame:
    """Adds ``__marked``: true for all documents whose ``doc_id`` is in ``some``, and for few others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS))
    word, bit = F.floor(slot / 64).alias("__word"), F.expr("shiftleft(1L, cast(__slot % 64 as int))")
    marks = some.select(slot.alias("__slot")).select(F.floor(F.col("__slot") / 64).alias("__word"), bit.alias("bit")).groupBy("__word").agg(F.expr("bit_or(bit)").alias("__bits"))
    placed = documents.select("*", slot.alias("__slot"), word).join(F.broadcast(marks), "__word", "left")
    return placed.withColumn("__marked", F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))).drop("__word", "__slot", "__bits")


def _recurring(documents: Column | str, size: Column | str) -> Column:
    documents, size = (F.col(c) if isinstance(c, str) else c for c in (documents, size))
    return (documents >= LEAST_DOCUMENTS) | (documents >= 2) & (size >= LONG_TOKENS)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``places``, the numbers (from 0) of the lines to drop there.

    A line of three or more documents (two, from 50 tokens on) stays in the one
    with the smallest ``doc_id``. So do neighbouring lines of 50 tokens together
    that two documents have in the same order. Null and blank lines are never dropped, nor
    are those of documents without an id. Rows that share a ``doc_id`` count as
    one document.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null")
    parsed = checkpointed(_lines(named))
    lines = parsed.where("size > 0")
    # Lines alike but for numbers: one row each, with the documents that have them.
    in_document = lines.groupBy("leaf", "line", "size", "doc_id").agg(F.min("at").alias("at"))
    alike = in_document.groupBy("leaf", "line", "size").agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "at")).alias("first"))
    alike = checkpointed(alike)
    general = _general_templates(named, alike)
    templates = general.groupBy("leaf", "template").agg(F.sum("documents").alias("documents"), F.min("first_id").alias("first_id"), F.max("size").alias("size"))
    wide = general.select("leaf", "line", "template").join(templates.where(_recurring("documents", "size")), ["leaf", "template"])
    narrow = alike.where(_recurring("documents", "size")).select("line", F.col("first.doc_id").alias("first_id"))
    drop = narrow.union(wide.select("line", "first_id")).groupBy("line").agg(F.min("first_id").alias("first_id"))
    found = lines.select("doc_id", "at", "line").join(drop, "line").where("doc_id <> first_id")
    found = found.select("doc_id", "at").union(_repeated_passages(parsed, alike))
    return found.groupBy("doc_id").agg(F.collect_set("at").alias("places"))


def _repeated_passages(parsed: DataFrame, alike: DataFrame) -> DataFrame:
    """Lines (``doc_id``, ``at``) in passages that a document with a smaller id has too.

    Each line begins and ends a shortest run of neighbours with ``LONG_TOKENS``
    tokens; together these runs cover every longer passage. Blank lines between
    neighbours don't count.
    """
    shared = parsed.where("size > 0").join(alike.where("documents > 1").select("line"), "line", "left_semi")
    rows = shared.select("doc_id", "at", "line", "size").union(parsed.where("size = 0").select("doc_id", "at", "line", "size"))
    document = Window.partitionBy("doc_id").orderBy("at", "line")
    # Rows that share a doc_id can hold the same lines.
    rows = rows.repartition("doc_id").distinct().withColumn("nth", F.col("at") - F.count_if(F.col("size") == 0).over(document)).where("size > 0")
    rows = rows.withColumn("stretch", F.col("nth") - F.row_number().over(document)).withColumn("end", F.sum("size").over(document))
    rows = rows.withColumn("begin", F.col("end") - F.col("size"))
    neighbours = Window.partitionBy("doc_id", "stretch")
    frames = neighbours.orderBy("begin").rangeBetween(0, LONG_TOKENS - 1), neighbours.orderBy("end").rangeBetween(1 - LONG_TOKENS, 0)
    run = [F.struct(F.sum("size").over(frame).alias("size"), F.collect_list("line").over(frame).alias("lines"), F.collect_list("at").over(frame).alias("places")) for frame in frames]
    runs = rows.select("doc_id", run[0].alias("from"), run[1].alias("to")).select("doc_id", F.explode(F.array("from", "to")).alias("run"))
    runs = checkpointed(runs.where(F.col("run.size") >= LONG_TOKENS).select("doc_id", F.xxhash64("run.lines").alias("run"), "run.places"))
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id <> last_id")
    return runs.join(repeated, "run").where("doc_id <> first_id").select("doc_id", F.explode("places").alias("at"))


def _general_templates(documents: DataFrame, alike: DataFrame) -> DataFrame:
    """Lines (``leaf``, ``line``) with the ``template`` that they share with others of their leaf."""
    # Only leaves with different lines in enough documents can hold a wider template.
    leaves = alike.groupBy("leaf").agg(F.count("*").alias("lines"), F.sum("documents").alias("documents"), F.max("size").alias("size"))
    mixed = leaves.where((F.col("lines") > 1) & _recurring("documents", "size") & (F.col("size") > DEPTH)).select("leaf")
    # The text of each such line is read once, in the first document that has it.
    wanted = alike.join(mixed, "leaf", "left_semi").select("first.doc_id", F.struct("first.at", "leaf", "line", "documents").alias("wanted"))
    wanted = checkpointed(wanted.groupBy("doc_id").agg(F.collect_list("wanted").alias("wanted")))
    texts = _marked(documents, wanted).where("__marked").join(wanted, "doc_id")
    texts = texts.select(F.col("doc_id").alias("first_id"), F.split("text", "\n").alias("lines"), F.explode("wanted").alias("wanted"))
    tokens = texts.select("first_id", "wanted.leaf", "wanted.line", "wanted.documents", _tokens(F.get("lines", F.col("wanted.at"))).alias("tokens"))
    line = ["leaf", "line", "size", "documents", "first_id"]
    tokens = checkpointed(tokens.select("*", F.size("tokens").alias("size"), F.transform("tokens", lambda token: F.when(~token.contains(_VARIABLE), F.xxhash64(token))).alias("hashes")).drop("tokens"))
    placed = tokens.select("leaf", "line", "size", "documents", F.posexplode("hashes").alias("place", "token")).where("token is not null")
    shared = placed.groupBy("leaf", "place", "token").agg(F.sum("documents").alias("having"), F.max("size").alias("size"))
    # A token that does not recur can't be fixed.
    known = shared.where(_recurring("having", "size")).select("leaf", "place", "token", "having")
    parts = placed.select("leaf", "line", "size", "place", "token").join(known, ["leaf", "place", "token"])
    parts = parts.groupBy("leaf", "line", "size").agg(F.sort_array(F.collect_list(F.struct("having", F.xxhash64("place", "token").alias("part"))), asc=False).alias("parts"))
    # The template is the share of tokens that most documents have, with those that as many have.
    least = F.ceil(LEAST_FIXED * F.col("size")).cast("int")
    parts = parts.where(F.size("parts") >= least).withColumn("having", F.element_at("parts", least)["having"])
    fixed = F.filter("parts", lambda part: part["having"] >= F.col("having"))
    templates = parts.select("leaf", "line", F.xxhash64(F.array_sort(F.transform(fixed, lambda part: part["part"]))).alias("template"))
    return tokens.select(*line).join(templates, ["leaf", "line"])


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without lines that recur across them; ``n_dropped`` counts those lines.

    See :func:`repeated_lines`. Null and empty texts, other columns and repeated
    rows stay as they are; a column named ``n_dropped`` is replaced.
    """
    lines, places = F.split("text", "\n"), F.col("__places")
    dropped = checkpointed(repeated_lines(documents).withColumnRenamed("places", "__places"))
    marked = _marked(documents.drop("n_dropped"), dropped)
    touched = marked.where("__marked").join(dropped, "doc_id", "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda at: F.get(lines, at))
    text = F.when(places.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    names = [name for name in documents.columns if name != "n_dropped"]
    changed = touched.select(*[text.alias(name) if name == "text" else F.col(f"`{name}`") for name in names], F.when(places.isNull(), 0).otherwise(F.size(places)).alias("n_dropped"))
    return changed.unionByName(marked.where("not __marked").select(*names, F.lit(0).alias("n_dropped")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without recurring lines, and how many each lost."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
