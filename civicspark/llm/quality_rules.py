"""Quality rules: lengths, symbols, repetition and cross-document line frequency.

Lines are normalised and hashed, and the distinct documents that hold each line
are counted per host.  Lines above the limit are boilerplate: they can be taken
out of the texts, and a document that has little else is rejected.

Copies of one document are not boilerplate, however many and however lightly
edited: a group of near copies counts as one document against a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.near_dedup import near_duplicates
from civicspark.llm.tables import settled, sized
from civicspark.llm.text import FOLDED_CASE, SPACE, as_bytes, hash_spans, mix, shingles, spans
from civicspark.session import ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate if more documents of one host hold it, near copies counted once.
MAX_DOCUMENTS_PER_LINE = 30
#: A document is depleted if fewer of its words remain without boilerplate.
MIN_REMAINING_PERCENT = 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    if len(words) < window:
        return 0
    _, which, counts = np.unique(shingles(words, window), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[again + i] = True
    return int(covered.sum())


def worded_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, hash and words of each line that has a word, given where words start and end.

    Lines with equal words are equal whatever their white space and case of A-Z.
    """
    line_of = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    size = np.diff(first, append=len(starts))
    place = np.arange(len(starts)) - np.repeat(first, size)
    words = mix(hash_spans(data, starts, ends, FOLDED_CASE) + place.astype(np.uint64))
    return line_of[first], np.add.reduceat(words, first).view(np.int64), size


def without_lines(text: str, lines: np.ndarray) -> str:
    """The text without the lines that have one of these hashes."""
    data = as_bytes(text.encode())
    numbers, hashes, _ = worded_lines(data, *spans(~SPACE[data]))
    gone = set(numbers[np.isin(hashes, lines)].tolist())
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def measure(text: bytes | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Counts of a text, and hash and words of each distinct line.

    ``n_dup_lines`` takes lines as they are, with their white space and case.
    """
    data = as_bytes(text)
    inside = ~SPACE[data]
    starts, ends = spans(inside)
    letters = np.count_nonzero(inside & ((data & 0xC0) != 0x80))
    words = hash_spans(data, starts, ends)
    written = [line for line in (text or b"").split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    counts = [len(starts), letters, int(_SYMBOLS[data].sum()), len(written) - len(set(written)), repeated_words(words)]
    if not len(starts):
        none = np.zeros(0, np.int64)
        return counts, none, none
    _, lines, size = worded_lines(data, starts, ends)
    lines, which = np.unique(lines, return_inverse=True)
    return counts, lines, np.bincount(which, weights=size).astype(np.int64)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
    for batch in batches:
        found = [measure(x.as_py()) for x in batch.column("text").cast(pa.binary())]
        columns = [pa.array([counts[i] for counts, *_ in found], pa.int64()) for i in range(len(_COUNTS))]
        sizes = [len(lines) for _, lines, _ in found]
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)])) for i in (1, 2)]
        lines = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                         pa.StructArray.from_arrays(flat, fields=list(kind.value_type)))
        yield pa.record_batch([batch.column("row"), batch.column("host"), *columns, lines], ["row", "host", *_COUNTS, "lines"])


def _host(host_col: str) -> Column:
    return F.coalesce(F.col(host_col).cast("string"), F.lit(""))


def _keyed(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Each row's host and text; a row is known by its id and a hash of both."""
    rows = docs.select(F.col(id_col).alias("id"), _host(host_col).alias("host"), F.col(text_col).alias("text"))
    return rows.select(F.struct("id", F.xxhash64("text", "host").alias("of")).alias("row"), "host", "text")


def _measure_rows(keyed: DataFrame) -> DataFrame:
    """Counts and lines of each row."""
    ship_package(keyed.sparkSession)
    return settled(keyed.mapInArrow(_measured, (
        f"row {keyed.schema['row'].dataType.simpleString()}, host string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
        + ", lines array<struct<line:bigint,words:bigint>>")))


def _boilerplate(keyed: DataFrame, measured: DataFrame, max_documents: int) -> DataFrame:
    """Lines (row, line, words) of each row that are above the limit of their host.

    Only rows with a line that enough rows hold are searched for near copies.
    """
    lines = measured.select("row", F.xxhash64("host").alias("host"), F.inline("lines"))
    counted = lambda found: settled(found.groupBy("host", "line").count().where(F.col("count") > max_documents).select("host", "line"))
    common = settled(lines.join(sized(counted(lines)), ["host", "line"]).distinct())
    if common.isEmpty():
        return common.select("row", "line", "words")
    holders = sized(settled(common.select("row").distinct()))
    groups = near_duplicates(keyed.join(holders, "row", "left_semi"), id_col="row").select("row", "component_id").distinct()
    held = common.join(groups, "row").select("host", "line", "component_id").distinct()
    return common.join(sized(counted(held)), ["host", "line"]).select("row", "line", "words")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                       max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """Take the lines above the limit of their host out of each text.

    All rows and other columns stay.  Texts without such lines stay as they are,
    null and empty ones too; a text of nothing else becomes empty.
    """
    rows = _keyed(docs, id_col, text_col, host_col)
    lost = (_boilerplate(rows, _measure_rows(rows), max_documents)
            .groupBy(F.col("row.of").alias("__of")).agg(F.collect_set("line").alias("__lost")))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([text if gone is None else without_lines(text, gone)
                          for text, gone in zip(texts, lines, strict=True)], dtype=object)

    keyed = docs.withColumn("__key", F.xxhash64(F.col(text_col), _host(host_col)))
    return (keyed.join(lost, F.col("__key") == F.col("__of"), "left")
            .withColumn(text_col, cleaned(F.col(text_col), F.col("__lost"))).select(*[f"`{c}`" for c in docs.columns]))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  max_documents: int = MAX_DOCUMENTS_PER_LINE,
                  min_remaining: int = MIN_REMAINING_PERCENT) -> DataFrame:
    """Counts and verdict for each document, one row per distinct input row.

    Returns the id, the counts, ``base_failed`` (too short or too repetitive),
    ``boilerplate_words`` (words in lines above the limit of their host) and
    ``kept``.  Null texts count as empty and fail; documents without a host form
    one host.  Rows without an id and repeated ids are judged each by their text;
    rows equal in id, text and host give one row each with the same verdict.
    """
    rows = _keyed(docs, id_col, text_col, host_col)
    measured = _measure_rows(rows)
    lost = _boilerplate(rows, measured, max_documents).groupBy(F.col("row").alias("lost_row")).agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (measured.drop("lines", "host").join(lost, F.col("row").eqNullSafe(F.col("lost_row")), "left")
            .select(F.col("row.id").alias(id_col), *_COUNTS, failed.alias("base_failed"),
                    F.coalesce("lost", F.lit(0).cast("bigint")).alias("boilerplate_words"),
                    (~failed & (100 * left >= min_remaining * F.col("n_words"))).alias("kept")))
