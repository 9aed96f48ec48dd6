"""Benchmark decontamination by winnowing.

Of the hashes of all short word groups in a window, the smallest is the window's
fingerprint, so equal windows always have equal fingerprints and every shared
span of a window's length is found.  Fingerprints of both sides are joined, and
the hits are extended to whole windows, which are matched exactly.

Everything is a DataFrame expression; the texts stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tables import settled, sized

#: Words in a window, and in the groups whose smallest hash stands for it.
WINDOW, GROUP = 10, 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word_hashes(text: Column) -> Column:
    folded = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.transform(F.regexp_extract_all(folded, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _runs(items: Column, size: int, of: Callable[[Column], Column], kind: str) -> Column:
    """``of(start)`` for each run of ``size`` items, in order."""
    return F.when(F.size(items) >= size, F.transform(F.sequence(F.lit(0), F.size(items) - size), of)).otherwise(
        F.array().cast(f"array<{kind}>"))


def _groups(words: Column, size: int) -> Column:
    return _runs(words, size, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]), "bigint")


def _fingerprints(words: Column, window: int) -> Column:
    """Distinct fingerprints of all windows; a short window is its own."""
    group = GROUP if window == WINDOW else window
    width = window - group + 1
    if width == 1:
        return F.array_distinct(_groups(words, group))
    return F.array_distinct(_let(_groups(words, group), lambda g: _runs(
        g, width, lambda i: F.least(*[F.get(g, i + j) for j in range(width)]), "bigint")))


def _windows(words: Column, window: int) -> Column:
    """Length, place and two independent hashes of each window."""
    def at(i: Column) -> Column:
        run = [F.get(words, i + j) for j in range(window)]
        return F.struct(F.lit(window).alias("length"), i.alias("start"), F.xxhash64(*run).alias("h1"),
                        F.xxhash64(F.lit(window), *run[::-1]).alias("h2"))
    return _runs(words, window, at, "struct<length:int,start:int,h1:bigint,h2:bigint>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document inside a window that a benchmark item also holds.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside
    shared windows), ``n_items``, ``items`` (sorted ids as strings) and
    ``contaminated``.  An item of fewer words than a window is one window.  Null
    and wordless texts and items have no windows; items without an id count as
    hits but not as items.  Repeated rows get the same result each.
    """
    items = settled(benchmark.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)).alias("words"))
                    .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0"))
    # One to ten lengths: those of the short items, and the window's own.
    lengths = [r["length"] for r in items.select("length").distinct().orderBy("length").collect()] or [WINDOW]
    of_length = [items.where(F.col("length") == n) for n in lengths]
    marks = settled(reduce(DataFrame.unionByName, [
        rows.select(F.explode(_fingerprints(F.col("words"), n)).alias("mark")) for rows, n in zip(of_length, lengths, strict=True)]).distinct())
    windows = settled(reduce(DataFrame.unionByName, [
        rows.select("item", F.inline(_windows(F.col("words"), n))) for rows, n in zip(of_length, lengths, strict=True)])
        .drop("start").distinct())

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = texts.select("id", "text_hash", F.explode(_let(_word_hashes(F.col("text")), lambda w: F.concat(
        *[_fingerprints(w, n) for n in lengths]))).alias("mark"))
    suspects = settled(found.join(sized(marks), "mark").select(
        F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct())
    same_text = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    runs = texts.join(sized(suspects), same_text).select("hit_id", "hit_hash", F.explode(_let(
        _word_hashes(F.col("text")), lambda w: F.concat(*[_windows(w, n) for n in lengths]))).alias("w"))
    shared = runs.select("hit_id", "hit_hash", "w.*").join(sized(windows), ["length", "h1", "h2"])

    words = (shared.select("hit_id", "hit_hash", "start", "length").distinct()
             .select("hit_id", "hit_hash", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct()
             .groupBy("hit_id", "hit_hash").agg(F.count("*").alias("n_hit")))
    named = shared.groupBy("hit_id", "hit_hash").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = words.withColumnsRenamed({"hit_id": "id", "hit_hash": "text_hash"}).join(
        named, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))).select("hit_id", "hit_hash", "n_hit", "items")
    counted = texts.select("id", "text_hash", F.coalesce(F.regexp_count(F.translate(
        "text", ascii_uppercase, ascii_lowercase), F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    return counted.join(hits, same_text, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
