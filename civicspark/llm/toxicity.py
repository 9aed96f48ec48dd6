"""Toxicity by a factorization machine over hashed terms.

Terms are a text's words and the letter groups inside them, so that inflected and
compounded insults share evidence.  The model adds a weight for each term present
and an interaction for each pair, through a few factors for each term, so it can
learn that two terms are worse together than apart.

Term counts come from all training rows of a bounded sample; only the terms that
tell the labels apart most enter the model.  Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.tables import sized
from civicspark.llm.text import FOLDED_CASE, SPACE, as_bytes, hash_spans, letter_grams, spans
from civicspark.session import ship_package

TERM_BITS = 18
#: Labelled documents to learn from, terms in the model, and factors per term.
TRAIN_ROWS, TERMS, FACTORS = 20_000, 1024, 4
THRESHOLD = 0.3


def terms(text: bytes | None) -> np.ndarray:
    """Distinct buckets of a text's words and of their groups of five and six bytes."""
    data = as_bytes(text)
    starts, ends = spans(~SPACE[data])
    words = (hash_spans(data, starts, ends, FOLDED_CASE) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    present = np.zeros(1 << TERM_BITS, bool)
    for found in (words, letter_grams(data, 5, TERM_BITS), letter_grams(data, 6, TERM_BITS)):
        present[found] = True
    return np.flatnonzero(present)


@dataclass
class FactorizationMachine:
    """Sum of term weights plus the inner products of all pairs of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    #: Place of each term bucket in the model, or -1.
    place: np.ndarray

    def score(self, text: bytes | None) -> float:
        found = self.place[terms(text)]
        found = found[found >= 0]
        v = self.factors[found]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum() + pairs, -30, 30))))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.05,
        decay: float = 2e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by Adam on the logistic loss of all rows."""
    rng = np.random.default_rng(3)
    bias, w, v = np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], FACTORS))
    bias[0] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (bias, w, v)]
    for step in range(1, steps + 1):
        summed = x @ v.astype(np.float32)
        margin = bias + x @ w.astype(np.float32) + 0.5 * ((summed ** 2).sum(1) - x @ (v ** 2).sum(1).astype(np.float32))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y).astype(np.float32) / len(y)
        per_term = x.T @ error
        slopes = (np.array([error.sum()]), per_term + decay * w,
                  x.T @ (error[:, None] * summed) - per_term[:, None] * v + decay * v)
        for p, slope, (m, s) in zip((bias, w, v), slopes, state, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return float(bias[0]), w, v


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, by label, of all rows of a task."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text").cast(pa.binary()), batch.column("label").to_pylist(), strict=True):
            counts[label][terms(text.as_py())] += 1
    some = np.flatnonzero(counts.sum(axis=0))
    yield pa.record_batch([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], ["term", "clean", "toxic"])


def _placed(batches: Iterator[pa.RecordBatch], place: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [place[terms(text.as_py())] for text in batch.column("text").cast(pa.binary())]
        yield pa.record_batch([batch.column("label"), pa.array([x[x >= 0] for x in found], pa.list_(pa.int64()))], ["label", "places"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Fit the machine on labelled documents.

    At most about ``max_rows`` of them are taken, by a hash of their id.  Null ids
    and labels are left out; of repeated labels the toxic one counts.  Without
    both kinds of label the model scores every text alike.
    """
    ship_package(docs.sparkSession)
    marked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    labelled = marked.count()
    share = min(1.0, max_rows / max(1, labelled))
    marked = marked.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(
        sized(marked, int(share * labelled)), "__id").select("text", "label")
    chosen = (rows.mapInArrow(_counted, "term bigint, clean bigint, toxic bigint").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    n, bad = sum(totals.values()), totals.get(1, 0)
    place = np.full(1 << TERM_BITS, -1, np.int64)
    if not bad or bad == n:
        return FactorizationMachine(-3.0 if not bad else 3.0, np.zeros(0), np.zeros((0, FACTORS)), place)
    seen, expected = F.col("clean") + F.col("toxic"), (F.col("clean") + F.col("toxic")) * (bad / n)
    telling = (F.col("toxic") - expected) ** 2 / (expected * (1 - seen / (n + 1)))
    best = chosen.where(seen > 2).orderBy(telling.desc(), "term").limit(TERMS).toPandas()["term"].to_numpy()
    place[best] = np.arange(len(best))
    sample = rows.mapInArrow(partial(_placed, place=place), "label int, places array<bigint>").toPandas()
    x = np.zeros((len(sample), len(best)), np.float32)
    for row, places in zip(x, sample["places"], strict=True):
        row[places] = 1
    return FactorizationMachine(*fit(x, sample["label"].to_numpy(np.float32)), place)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each text, higher for toxic ones.

    Null and empty texts get the score of a text without known terms.  All rows and
    other columns stay; a column of the new name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scored = shared.value.score
        return pd.Series([scored(None if x is None else x.encode()) for x in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
