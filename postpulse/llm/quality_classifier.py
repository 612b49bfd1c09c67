"""Text quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeats import mixed, word_symbols
from postpulse.llm.storage import read_documents

SYMBOLS = b"#*$%&|<>{}[]\\^~=_+@"
N_STATISTICS = 9


def _counts(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[np.append(0, ends)])


def statistics(body: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Statistics of each document, one row each, on scales where they spread evenly."""
    words, stops = word_symbols(body, ends)
    begins = np.append(0, stops[:-1])
    n_words, n_bytes = stops - begins, np.diff(np.append(0, ends))
    kinds = np.zeros(256, np.uint8)
    kinds[list(SYMBOLS)], kinds[65:91], kinds[97:123], kinds[48:58], kinds[ord("!")] = 1, 2, 3, 4, 5
    kind = kinds[body]
    symbols, upper, lower, digits, shouts = (_counts(kind == k, ends) for k in range(1, 6))
    owner = np.repeat(np.arange(len(ends)), n_words)
    follows = np.zeros(len(words), bool)
    follows[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(owner[np.unique(mixed(words + owner.astype(np.uint64)), return_index=True)[1]],
                           minlength=len(ends))
    share = lambda n, of: np.log((n + 0.5) / (of + 50))
    return np.column_stack([
        np.log1p(n_words), np.log((n_bytes + 6) / (n_words + 1)), share(symbols, n_words),
        share(upper, upper + lower), share(digits, n_words), share(shouts, n_words),
        share(_counts(follows, stops), n_words), (distinct + 10) / (n_words + 10),
        share(_counts(body == 10, ends), n_words)])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Statistics of whole texts; null texts count as empty."""
    raw = texts.fill_null("").cast(pa.binary()).to_pylist()
    sizes, rows, at = np.array([len(r) for r in raw], np.int64), [np.zeros((0, N_STATISTICS))], 0
    while at < len(raw):
        stop = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), 1 << 20)) + at)
        rows.append(statistics(np.frombuffer(b"".join(raw[at:stop]), np.uint8), np.cumsum(sizes[at:stop])))
        at = stop
    return np.concatenate(rows)


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance and log weight."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray
    temperature: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [o - 0.5 * np.square((rows - m) @ w.T).sum(axis=1)
                   for m, w, o in zip(self.means, self.whitening, self.offsets)]
        gap = np.clip((density[1] - density[0]) / self.temperature, -500, 500)
        return 1 / (1 + np.exp(-gap))


def fit(rows: np.ndarray, labels: np.ndarray, shrinkage: float) -> Discriminant | None:
    """Estimate both classes; covariances shrink towards the common one and its diagonal.

    The temperature makes scores honest: it is the scale that suits the labels best. Returns
    None unless each class has at least two rows.
    """
    parts = [rows[labels == k] for k in (0, 1)]
    if min(map(len, parts)) < 2:
        return None
    covariances = [np.cov(p.T) for p in parts]
    common = sum(c * len(p) for c, p in zip(covariances, parts)) / len(rows)
    floor = np.diag(np.diag(common) + 1e-6)
    means, whitening, offsets = [], [], []
    for part, own in zip(parts, covariances):
        weight = shrinkage + (1 - shrinkage) * rows.shape[1] / (rows.shape[1] + len(part))
        factor = np.linalg.cholesky((1 - weight) * own + weight * (common + floor) / 2)
        means.append(part.mean(axis=0))
        whitening.append(np.linalg.inv(factor))
        offsets.append(np.log(len(part) / len(rows)) - np.log(np.diag(factor)).sum())
    found = Discriminant(np.array(means), np.array(whitening), np.array(offsets), 1.0)

    def loss(temperature: float) -> float:
        found.temperature = temperature
        p = np.clip(found.score(rows), 1e-9, 1 - 1e-9)
        return -np.log(np.where(labels == 1, p, 1 - p)).mean()

    found.temperature = min(2.0 ** np.arange(-2, 6.5, 0.5), key=loss)
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, learnable: Column | None = None,
                  max_labelled: int = 50_000, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit the classifier to labelled documents.

    At most ``max_labelled`` labels for which ``learnable``, a condition on ``doc_id``, holds are
    used, chosen by a hash of their id. That bounds both what is sent to every task and the
    statistics that come back. Labels other than 0 and 1 are ignored.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    if learnable is not None:
        known = known.where(learnable)
    known = known.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        flat = text_statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * N_STATISTICS, flat.ravel())

    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .select(measure("text").alias("statistics"), "quality").toPandas())
    return fit(np.array(sample["statistics"].tolist()).reshape(-1, N_STATISTICS),
               sample["quality"].to_numpy(), shrinkage)


def quality_score(model: Discriminant | None, text: str = "text") -> Column:
    """Score of a text column, 0 to 1; 0.5 without a model."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)) if model else np.full(len(texts), 0.5))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column | None = None,
                  cutoff: float = 0.3) -> DataFrame:
    """Score every document for quality as ``labels.quality`` (0 or 1) marks it.

    Statistics of whole texts are the only inputs of a score. Returns ``doc_id``, ``score`` (0 to
    1, higher: better) and ``predicted`` (1 from ``cutoff`` on), one row per input row. Null texts
    count as empty. Without labels of both classes every score is 0.5.
    """
    model = learn_quality(docs, labels, learnable)
    return (docs.select("doc_id", quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= cutoff).cast("int")))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out fifth."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(read_documents(spark, base_dir), labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
