"""Benchmark questions in documents, also with other numbers, names or units.

Words become template tokens: numbers, names and units turn into typed
placeholders. Windows of template tokens are joined by hash, and the values in
the placeholders are compared: a re-used question replaces a value by the same
new value wherever it stands. Windows of the words themselves are joined as
well: they find word-for-word copies of short questions, and those whose capitals,
full stops or line breaks differ, which the placeholders of names depend on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.text import LOWER, Texts, as_long, hashes, mix, per_text, texts, words
from consoflow.sources.tables import read_table

#: Words of a window, how many of them must be plain words, and how many windows in a row make a match
#: (thirteen words; all windows of a shorter question).
WINDOW, LEAST_PLAIN, LEAST_WINDOWS = 8, 5, 6
#: Questions of up to so many words are found only where they are a whole sentence or line.
ALONE = 3

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres mile miles foot feet inch inches kilometer "
    "kilometers gram grams kilogram kilograms liter liters litre litres dollar dollars cent cents euro euros usd eur "
    "gbp percent degrees kwh kw w v a hz mph kmh"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(kind) for kind in (1, 2, 3))
#: Bits of a filter of the benchmark's windows, the same for any benchmark.
_FILTER_BITS = 1 << 24

_CORE = np.zeros(256, bool)
_CORE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def _in_words(data: np.ndarray) -> np.ndarray:
    """Marks letters and digits; of other alphabets, all but the signs U+0080 to U+00BF and U+2000 to U+203F."""
    core = _CORE[data]
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    core[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = False
    return core


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    first, end, _ = words(Texts(0, data, np.array([0, len(data)])))
    return np.sort(hashes(data, first, end))


class Tokens(NamedTuple):
    """Kind (0: a plain word), value and text of each word, and whether a sentence or line starts with it."""

    kind: np.ndarray
    value: np.ndarray
    text_of: np.ndarray
    starts: np.ndarray


def template_tokens(run: Texts) -> Tokens:
    """The words of some texts that have letters or digits.

    Signs around a word and the case of A-Z don't matter for its value. A number has digits
    and no letters; a unit follows a number; a name starts with a capital,
    goes on in lower case and doesn't start a sentence or line. Case, full
    stops and line breaks thus decide which words are names.
    """
    first, end, text_of = words(run)
    none = Tokens(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))
    if not len(first):
        return none
    place = np.arange(len(run.data))
    core = _in_words(run.data)
    begin = np.minimum.reduceat(np.where(core, place, len(place)), first)
    stop = np.maximum.reduceat(np.where(core, place, -1), first) + 1
    real = stop > begin
    ends_sentence = np.isin(run.data[end - 1], np.frombuffer(b".!?:", np.uint8))
    line = np.cumsum(run.data == 10)[first]
    opens = np.ones(len(first), bool)
    opens[1:] = ends_sentence[:-1] | (np.diff(line) > 0) | (np.diff(text_of) > 0)
    starts = np.diff(np.cumsum(opens)[real], prepend=0) > 0  # signs before the first word don't matter
    begin, stop, opens, text_of = begin[real], stop[real], opens[real], text_of[real]
    if not len(begin):
        return none
    value = hashes(LOWER[run.data], begin, stop)
    digits, letters = (np.append(0, np.cumsum(some)) for some in (_DIGIT[run.data], core & ~_DIGIT[run.data]))
    number = (digits[stop] > digits[begin]) & (letters[stop] == letters[begin])
    unit = np.isin(value, _unit_hashes())
    unit[0] = False
    unit[1:] &= number[:-1] & (np.diff(text_of) == 0)
    capitals = np.append(0, np.cumsum(_UPPER[run.data]))
    name = _UPPER[run.data[begin]] & (capitals[stop] - capitals[begin] == 1) & (stop - begin > 1) & ~opens
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    return Tokens(kind, value, text_of, starts)


def _joined_names(tokens: Tokens) -> Tokens:
    """The tokens with neighbouring names as one, so that a name may have any number of words."""
    again = np.zeros(len(tokens.kind), bool)
    again[1:] = (tokens.kind[1:] == _NAME) & (tokens.kind[:-1] == _NAME) & (np.diff(tokens.text_of) == 0)
    first, place = np.flatnonzero(~again), np.arange(len(again))
    if len(first) == len(again):
        return tokens
    nth = (place - np.maximum.accumulate(np.where(again, 0, place))).astype(np.uint64)
    value = np.add.reduceat(np.where(nth > 0, mix(tokens.value + nth), tokens.value), first)
    return Tokens(tokens.kind[first], value, tokens.text_of[first], tokens.starts[first])


def _windows(words: Tokens, joined: Tokens, short: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and form of each window.

    Form 0 has placeholders and enough plain words, out of ``joined``. Any other
    form is the number of ``words``, all as they are: ``WINDOW`` or one of
    ``short``. Up to ``ALONE`` words are a window only as a whole sentence or line.
    """
    plain = np.append(0, np.cumsum(joined.kind == 0))
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
    for form in (0, WINDOW, *short):
        length, tokens = form or WINDOW, words if form else joined
        size, text_of = len(tokens.kind) - length + 1, tokens.text_of
        if size < 1:
            continue
        each = tokens.value if form else np.where(tokens.kind == 0, tokens.value, mix(tokens.kind))
        window = np.full(size, form, np.uint64)
        for i in range(length):
            window = window * np.uint64(0x9E3779B97F4A7C15) + each[i : i + size]
        inside = text_of[:size] == text_of[length - 1 :]
        if not form:
            inside &= plain[length:] - plain[:size] >= LEAST_PLAIN
        elif form <= ALONE:
            inside &= tokens.starts[:size] & np.append(tokens.starts, True)[length:]
        at = np.flatnonzero(inside)
        found.append((mix(window[at]), at, np.full(len(at), form, np.int32)))
    window, at, form = map(np.concatenate, zip(*found, strict=True))
    return window, at, form


def _bit(window: np.ndarray) -> np.ndarray:
    return (window >> np.uint64(40)).astype(np.int64) & (_FILTER_BITS - 1)


_ROWS = "id long, at int, window long, form int, slots array<long>"


def _window_rows(rows: DataFrame, only: np.ndarray | None = None, short: Iterable[int] = range(1, WINDOW)) -> DataFrame:
    """Windows of ``text`` by ``id``, with the placeholders' values (0 at plain words) for form 0.

    With ``only``, those whose bit is set in that filter; without, windows of
    fewer than ``WINDOW`` words are whole texts.
    """
    shared = None if only is None else rows.sparkSession.sparkContext.broadcast(only)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in texts(batch["text"]):
                tokens = template_tokens(run)
                joined = _joined_names(tokens)
                window, at, form = _windows(tokens, joined, short)
                if shared is None:
                    whole = per_text(run, tokens.text_of)
                    some = (form == 0) | (form == WINDOW)
                    some[~some] = whole[tokens.text_of[at[~some]]] == form[~some]
                else:
                    bit = _bit(window)
                    some = (shared.value[bit >> 3] >> (bit & 7) & 1).astype(bool)
                window, at, form = window[some], at[some], form[some]
                text, place = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
                for some, own in ((form == 0, joined), (form > 0, tokens)):
                    text[some] = own.text_of[at[some]]
                    place[some] = at[some] - np.searchsorted(own.text_of, text[some])
                filled = np.where(joined.kind == 0, np.uint64(0), joined.value)[at[form == 0][:, None] + np.arange(WINDOW)]
                ends = np.append(0, np.cumsum(np.where(form == 0, WINDOW, 0)))
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), as_long(filled.ravel()))
                ids = batch["id"].take(pa.array(text + run.first))
                yield pa.record_batch([ids, pa.array(place.astype(np.int32)), as_long(window), pa.array(form, pa.int32()), values], ["id", "at", "window", "form", "slots"])

    return rows.mapInArrow(find, _ROWS)


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each benchmark window's hash."""
    bits = np.zeros(_FILTER_BITS, np.uint8)
    slot = F.shiftrightunsigned("window", 40).bitwiseAND(F.lit(_FILTER_BITS - 1)).alias("slot")
    bits[windows.select(slot).distinct().toArrow()["slot"].to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def find_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark questions (``item_id``, ``text``) that documents (``doc_id``, ``text``) hold.

    A row per document, question and place: ``doc_id``, ``item_id``, ``words``
    (words in matching windows), and ``changed`` (numbers, names and units that
    differ from the question's). Questions of fewer than eight words, or with
    too few plain words, are found where all their words stand in a row; those of
    up to three words only as a sentence or line of their own. Null
    text counts as empty; rows with a null id can't be named and are left out.
    Repeated documents give one row.
    """
    asked = _window_rows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null"))
    asked = asked.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "window", "form", F.col("slots").alias("item_slots")).persist()
    places = lambda forms: F.size(F.collect_set(F.when(forms, F.col("item_at"))))
    with_values, as_is = F.col("form") == 0, F.col("form") > 0
    sizes = asked.groupBy("item_id").agg(places(with_values).alias("windows"), places(as_is).alias("plain_windows"), F.max("form").alias("length"))
    short = [row.form for row in asked.where(as_is & (F.col("form") < WINDOW)).select("form").distinct().collect()]
    held = _window_rows(documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null"), _filter(asked), short)
    # The same distance between places marks one copy of the question.
    shift = F.col("at") - F.col("item_at")
    pairs = held.join(asked, ["window", "form"]).select(F.col("id").alias("doc_id"), "item_id", shift.alias("shift"), "item_at", "form", "slots", "item_slots")
    copies = pairs.groupBy("doc_id", "item_id", "shift").agg(
        places(with_values).alias("found"),
        places(as_is).alias("plain_found"),
        # A question has few placeholders, and so has its copy.
        F.array_distinct(F.flatten(F.collect_set(F.zip_with("item_slots", "slots", lambda was, now: F.struct(was.alias("was"), now.alias("now")))))).alias("values"),
    )
    values = F.filter("values", lambda pair: pair["was"] != 0)
    consistent = F.size(F.array_distinct(F.transform(values, lambda pair: pair["was"]))) == F.size(values)
    by_template = (F.col("found") > 0) & (F.col("found") >= F.least(F.lit(LEAST_WINDOWS), "windows")) & consistent
    by_words = F.col("plain_found") >= F.when(F.col("windows") == 0, F.col("plain_windows")).otherwise(F.least(F.lit(LEAST_WINDOWS), "plain_windows"))
    changed = F.when(by_template, F.size(F.filter(values, lambda pair: pair["was"] != pair["now"]))).otherwise(0)
    covered = F.greatest(F.when(by_template, F.col("found") + WINDOW - 1), F.when(by_words, F.col("plain_found") + F.col("length") - 1))
    return copies.join(sizes, "item_id").where(by_template | by_words).select("doc_id", "item_id", covered.alias("words"), changed.alias("changed"))


def without_questions(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question; all columns and repeated rows stay."""
    return documents.join(find_questions(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions found in the documents."""
    return find_questions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
