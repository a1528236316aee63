"""A byte-level convolutional network that tells good documents from poor ones.

Bytes are looked up in a small table of learned vectors.  Filters of eight bytes
move over the text in steps of four, and each keeps its strongest answer within
chunks of 128 bytes, which overlap by half and together cover the whole text.  A
second layer judges every chunk.  The strongest and the mean judgements of all
chunks give one probability.  Training and scoring are plain numpy, one text at
a time.  Scoring takes a long text in blocks of chunks and keeps only their
maxima and sums, so it needs little memory beyond the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values per byte, filters, and judgements per chunk.
WIDTH, FILTERS, UNITS = 6, 24, 16
#: Bytes per filter step and steps per half chunk.
STEP, HALF = 4, 16
#: Chunks scored at once.
BLOCK = 4096
#: Training documents taken of each label at most, and texts seen in training.
SAMPLE, PASSES = 1500, 16_000
THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


def new_weights(seed: int) -> Weights:
    draw = np.random.default_rng(seed)

    def normal(scale: float, *shape: int) -> np.ndarray:
        return (scale * draw.standard_normal(shape)).astype(np.float32)

    return {"table": normal(0.5, 256, WIDTH), "near": normal(0.2, STEP * WIDTH, FILTERS), "next": normal(0.2, STEP * WIDTH, FILTERS),
            "filter_bias": normal(0, FILTERS), "judge": normal(0.2, FILTERS, UNITS), "judge_bias": normal(0, UNITS),
            "strongest": normal(0.1, UNITS), "mean": normal(0.1, UNITS), "bias": normal(0, 1)}


def _codes(text: str | None) -> np.ndarray:
    """The bytes of a text, padded with zeros to whole half chunks, two at least."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    room = max(2, -(-len(raw) // (STEP * HALF))) * STEP * HALF
    return np.frombuffer(raw.ljust(room, b"\0"), dtype=np.uint8)


def _forward(weights: Weights, codes: np.ndarray) -> tuple:
    steps = weights["table"][codes].reshape(-1, STEP * WIDTH)
    answers = steps @ weights["near"] + weights["filter_bias"]
    answers[:-1] += steps[1:] @ weights["next"]
    halves = answers.reshape(-1, HALF, FILTERS)
    top = halves.max(axis=1)
    chunks = np.maximum(np.maximum(top[:-1], top[1:]), 0)
    judged = np.maximum(chunks @ weights["judge"] + weights["judge_bias"], 0)
    return steps, halves, top, chunks, judged


def _combined(weights: Weights, strongest: np.ndarray, mean: np.ndarray) -> float:
    odds = float(strongest @ weights["strongest"] + mean @ weights["mean"] + weights["bias"][0])
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def probability(weights: Weights, text: str | None) -> float:
    """The probability that a text is good; every byte of it counts."""
    codes, width = _codes(text), STEP * HALF
    count = len(codes) // width - 1
    strongest, total = np.zeros(UNITS, dtype=np.float32), np.zeros(UNITS)
    for start in range(0, count, BLOCK):
        # A chunk has two halves, and the last filter step of a half looks into the next one.
        judged = _forward(weights, codes[start * width:(start + BLOCK + 2) * width])[-1][:BLOCK]
        strongest = np.maximum(strongest, judged.max(axis=0))
        total += judged.sum(axis=0, dtype=np.float64)
    return _combined(weights, strongest, total / count)


def _gradient(weights: Weights, codes: np.ndarray, label: float, importance: float) -> Weights:
    steps, halves, top, chunks, judged = _forward(weights, codes)
    error = np.float32(importance * (_combined(weights, judged.max(axis=0), judged.mean(axis=0)) - label))
    grad = {"strongest": error * judged.max(axis=0), "mean": error * judged.mean(axis=0), "bias": np.array([error], dtype=np.float32)}
    to_judged = np.tile(error * weights["mean"] / len(judged), (len(judged), 1))
    to_judged[judged.argmax(axis=0), np.arange(UNITS)] += error * weights["strongest"]
    to_judged *= judged > 0
    grad["judge"], grad["judge_bias"] = chunks.T @ to_judged, to_judged.sum(axis=0)
    to_chunks = (to_judged @ weights["judge"].T) * (chunks > 0)
    earlier = top[:-1] >= top[1:]
    to_top = np.zeros_like(top)
    to_top[:-1] += to_chunks * earlier
    to_top[1:] += to_chunks * ~earlier
    to_answers = np.zeros_like(halves)
    np.put_along_axis(to_answers, halves.argmax(axis=1)[:, None, :], to_top[:, None, :], axis=1)
    to_answers = to_answers.reshape(-1, FILTERS)
    grad["near"], grad["next"], grad["filter_bias"] = steps.T @ to_answers, steps[1:].T @ to_answers[:-1], to_answers.sum(axis=0)
    to_steps = to_answers @ weights["near"].T
    to_steps[1:] += to_answers[:-1] @ weights["next"].T
    to_bytes = to_steps.reshape(-1, WIDTH)
    grad["table"] = np.stack([np.bincount(codes, to_bytes[:, k], minlength=256) for k in range(WIDTH)], axis=1).astype(np.float32)
    return grad


def train(texts: list[str | None], labels: list[int], importances: list[float], seed: int = 0, passes: int = PASSES, batch: int = 16) -> Weights:
    """Fit the network with Adam on ``passes`` texts drawn in a seeded order."""
    weights = new_weights(seed)
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    draw = np.random.default_rng(seed)
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(passes // len(texts) + 1)])[:passes]
    for turn, start in enumerate(range(0, passes, batch), 1):
        total = {name: np.zeros_like(value) for name, value in weights.items()}
        for at in order[start:start + batch]:
            for name, value in _gradient(weights, _codes(texts[at]), labels[at], importances[at]).items():
                total[name] += value / batch
        rate = 0.01 * min(1, 2 * (1 - start / passes))
        for name, value in total.items():
            first[name] += 0.1 * (value - first[name])
            second[name] += 0.01 * (value * value - second[name])
            weights[name] -= (rate * first[name] / (1 - 0.9 ** turn) / (np.sqrt(second[name] / (1 - 0.99 ** turn)) + 1e-7)).astype(np.float32)
    return weights


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame) -> Weights | None:
    """Train on labelled documents that are not held out; None if there are none.

    Takes at most ``SAMPLE`` documents of each label, by a hash of their ids, and
    weighs them so that the labels count as often as in all labelled rows.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    totals = {row["quality"]: row["n"] for row in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = [row for quality in totals for row in known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect()]
    if not sample:
        return None
    chosen = documents.sparkSession.createDataFrame(sample, known.schema)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .orderBy("doc_id").collect())
    if not rows:
        return None
    taken = {quality: sum(row["quality"] == quality for row in rows) for quality in totals}
    share = {quality: totals[quality] / sum(totals.values()) * len(rows) / max(taken[quality], 1) for quality in totals}
    return train([row["text"] for row in rows], [row["quality"] for row in rows], [share[row["quality"]] for row in rows])


def score_quality(documents: DataFrame, weights: Weights | None) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted), one per row of ``documents``.

    score is the probability of label 1, from the text alone; NULL counts as an
    empty text.  Without a trained network every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [0.5 if weights is None else probability(weights, text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and score all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(documents, fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
