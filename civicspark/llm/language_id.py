"""Language identification by multilingual mixture inference.

Each document is taken as a mixture of languages.  Letter groups give every word
a likelihood in each language; expectation-maximisation estimates the proportions,
and the set of languages is the one with the best likelihood after a charge for
each language in it.  The answer is the largest language of that set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.text import as_bytes, letter_grams
from civicspark.session import ship_package

GRAM_BYTES, GRAM_BITS = 4, 16
#: Labelled documents to learn from, over all languages.
TRAIN_ROWS = 40_000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def word_grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Letter-group buckets of a text, and the stretch of words that each is from.

    Stretches are runs of groups of about a word's length, so that a language
    has to explain whole words and not single groups.
    """
    grams = letter_grams(as_bytes(text), GRAM_BYTES, GRAM_BITS)
    return grams, np.arange(0, len(grams), 6)


def mixture(likelihood: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the columns that explain the rows best, and the log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        weighted = likelihood * share
        new = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
        done, share = np.abs(new - share).max() < 1e-3, new
        if done:
            break
    return share, float(np.log(likelihood @ share).sum())


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-probability of each letter-group bucket (rows) in each language.
    grams: np.ndarray

    def proportions(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their shares, largest first; empty if none can be told."""
        if not text or not self.languages or not _LETTER.search(text):
            return {}
        grams, stretches = word_grams(text.encode())
        if not len(grams):
            grams, stretches = np.zeros(1, np.int64), np.zeros(1, np.int64)
        log = np.add.reduceat(self.grams[grams], stretches, axis=0)
        likelihood = np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -30))
        share, _ = mixture(likelihood)
        order, charge = np.argsort(-share, kind="stable"), 0.5 * np.log(len(log) + 1) + 1
        chosen, best, kept = order[:1], float(np.log(likelihood[:, order[0]]).sum()) - charge, np.ones(1)
        for n in range(2, len(order) + 1):
            part, fit = mixture(likelihood[:, order[:n]])
            if fit - n * charge <= best:
                break
            chosen, best, kept = order[:n], fit - n * charge, part
        return {self.languages[chosen[i]]: float(kept[i]) for i in np.argsort(-kept, kind="stable")}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups by language, of all rows of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch.column("text").cast(pa.binary()), batch.column("language").to_pylist(), strict=True):
            grams, _ = word_grams(text.as_py())
            counts.setdefault(language, np.zeros(1 << GRAM_BITS, np.int64))[:] += np.bincount(grams, minlength=1 << GRAM_BITS)
    for language, found in counts.items():
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array([language] * len(some), pa.string()), pa.array(some), pa.array(found[some])], ["language", "gram", "n"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Letter-group frequencies of each language from labelled documents.

    At most about ``max_rows`` documents are taken, by a hash of their id; null
    texts and languages are left out.  All languages count as equally likely.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    rows = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("language"))
    counts = (rows.mapInArrow(_counted, "language string, gram bigint, n bigint")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    grams = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    grams[counts["gram"], np.searchsorted(languages, counts["language"])] += counts["n"]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32) if languages else grams)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and ``lang_mix`` (all languages with shares).

    Texts that are null or have no letter get ``und`` with a score of 0, and so
    does every text if the model knows no language.  All rows and other columns
    stay; columns of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def mixed(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": k, "share": v} for k, v in shared.value.proportions(x).items()] for x in texts])

    return (docs.withColumn("lang_mix", mixed(F.col(text_col).cast("string")))
            .withColumn("lang_pred", F.coalesce(F.get("lang_mix", F.lit(0))["lang"], F.lit(UNKNOWN)))
            .withColumn("score", F.coalesce(F.get("lang_mix", F.lit(0))["share"], F.lit(0.0))))
