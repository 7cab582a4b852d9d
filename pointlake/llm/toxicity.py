"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learned from toxic texts and one from ordinary ones. As Kneser-Ney smoothing asks, a
word weighs by the number of different contexts it stands in, a context being the words on both its
sides. So a text copied a thousand times counts once, while an insult that always follows the same
word still counts as often as different words come after it. Every count is discounted, in proportion to the number of examples, and the discounted mass
goes to the counts of both classes together: a word too rare to tell the classes apart is equally
likely in both.

A text is judged by the difference of its two log-likelihoods per word: over the whole text, and
where it is highest over runs of one and of four words. A mean over a fixed length lets one insult
weigh the same in a tweet and in a novel. A logistic curve, fitted on texts scored by a model that
has not seen them, turns the three differences into a score between 0 and 1.

Null and empty texts have no word and count as texts without any difference. Rows
labelled null are not learned from. If a class has no example at all, every text gets the share of
toxic examples (0 when there are no examples).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm import tokens

RUNS = (1, 4)
DISCOUNT = 0.002  # contexts per example that a word must exceed to tell the classes apart
LEAST_DISCOUNT = 2.0


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different (neighbours, word) of a batch, per class and half of the examples."""
    for batch in batches:
        group = batch["part"].to_numpy()
        for first, part in tokens.slices(tokens.utf8(batch["text"]), 1 << 22):
            found = tokens.words(part)
            if not len(found.hash):
                continue
            before, after = np.roll(found.hash, 1), np.roll(found.hash, -1)
            begins = np.flatnonzero(np.diff(found.text, prepend=-1))
            before[begins] = after[begins - 1] = 0
            before = tokens.mix(before * np.uint64(3) + after)
            own = group[found.text + first]
            pair = tokens.mix(before * np.uint64(3) + found.hash) + own.astype(np.uint64)
            _, kept = np.unique(pair, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hash[kept].view(np.int64)), pa.array(before[kept].view(np.int64)),
                 pa.array(own[kept])], ["word", "neighbours", "part"])


class WordEvidence:
    """How much likelier each word is in toxic text: log P(word | toxic) - log P(word | ordinary)."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, times: np.ndarray, discount: float):
        """``words``: hashes, 0 for a summary row; ``counts``: (rows, [ordinary, toxic]) numbers of
        contexts; ``times``: how many words a row stands for; ``discount``: taken off each count."""
        total = np.maximum((counts * times[:, None]).sum(0), 1)
        discounted = (np.minimum(counts, discount) * times[:, None]).sum(0)
        shared = counts.sum(1) / total.sum()
        likely = (np.maximum(counts - discount, 0) + discounted * shared[:, None]) / total
        kept = (counts.max(1) > discount) & (words != 0)
        order = np.argsort(words[kept])
        rare = np.log(np.maximum(discounted, 1e-9) / total)
        with np.errstate(divide="ignore"):
            ratio = np.log(np.maximum(likely[kept], 1e-300))
        self.words = words[kept][order]
        self.evidence = ((ratio[:, 1] - ratio[:, 0]) - (rare[1] - rare[0]))[order].astype(np.float32)

    def peaks(self, column: pa.Array) -> np.ndarray:
        """Per text the mean evidence of its words, and the highest mean over runs of each length in ``RUNS``."""
        texts = tokens.utf8(column)
        peaks = np.zeros((len(texts.offsets) - 1, 1 + len(RUNS)))
        for first, part in tokens.slices(texts):
            found = tokens.words(part)
            if not len(found.hash) or not len(self.words):
                continue
            at = np.minimum(np.searchsorted(self.words, found.hash), len(self.words) - 1)
            value = np.where(self.words[at] == found.hash, self.evidence[at], 0.0)
            sums = np.concatenate(([0.0], np.cumsum(value)))
            begins = np.flatnonzero(np.diff(found.text, prepend=-1))
            lowest = np.repeat(begins, np.diff(begins, append=len(value)))
            peaks[found.text[begins] + first, 0] = np.add.reduceat(value, begins) / np.diff(begins, append=len(value))
            for k, run in enumerate(RUNS, 1):
                start = np.maximum(np.arange(len(value)) - run + 1, lowest)
                mean = (sums[1:] - sums[start]) / run
                peaks[found.text[begins] + first, k] = np.maximum.reduceat(mean, begins)
        peaks[:, 1:] = np.maximum(peaks[:, 1:], 0.0)
        return peaks


class ToxicityModel:
    """Scores texts; at most a few MB, bounded by the number of examples it was fitted on."""

    def __init__(self, evidence: WordEvidence | None, weights: np.ndarray, share: float):
        self.evidence, self.weights, self.share = evidence, weights, share

    def score(self, text: Column) -> Column:
        """The toxicity of a text column, 0 to 1."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            return pa.array(shared.value.scores(column))

        return toxicity(text)

    def scores(self, column: pa.Array) -> np.ndarray:
        if self.evidence is None:
            return np.full(len(column), self.share)
        return _curve(self.evidence.peaks(column), self.weights)


def _curve(peaks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + peaks @ weights[1:], -30, 30)))


def _logistic(peaks: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic curve, by Newton steps that never raise the loss."""
    x = np.column_stack((np.ones(len(peaks)), peaks))
    weights, penalty = np.zeros(x.shape[1]), np.array([1e-6, *[0.05] * peaks.shape[1]])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ w)).sum() + (penalty * w**2).sum() / 2

    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (toxic - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        while np.abs(step).max() > 1e-9 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 max_texts: int = 12_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (key, toxic 0/1) marks.

    About ``max_texts`` labels of each class are used, chosen by a hash of the key. That bounds the
    model, the labels sent to the executors and what reaches the driver, however many there are.
    """
    labels = labels.where("toxic in (0, 1)").select(
        F.col(key).alias("labelled"), F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(None, np.zeros(0), float(1 in sizes))
    place = F.pmod(F.xxhash64("labelled"), F.lit(1_000_000))
    wanted = {c: max_texts / n * 1_000_000 for c, n in sizes.items()}
    chosen = labels.where(place < F.when(F.col("toxic") == 1, wanted[1]).otherwise(wanted[0]))
    half = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(2)).cast("int")
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), F.col("key") == F.col("labelled"))
              .select("text", (F.col("toxic") + 2 * half).alias("part")))

    contexts = sample.mapInArrow(_contexts, "word long, neighbours long, part int").distinct()
    per_word = contexts.groupBy("word").agg(*(F.count_if(F.col("part") == p).alias(f"n{p}") for p in range(4)))
    counts = [f"n{p}" for p in range(4)]
    discount = DISCOUNT * min(max_texts, *sizes.values())
    telling = F.greatest(*counts) > max(LEAST_DISCOUNT, discount) / 2
    table = (per_word.select(F.when(telling, F.col("word")).otherwise(F.lit(0)).alias("word"), *counts)
             .groupBy("word", *counts).count().toArrow())
    words = table["word"].to_numpy().view(np.uint64)
    by_part = np.column_stack([table[c].to_numpy() for c in counts]).astype(float)
    times = table["count"].to_numpy().astype(float)
    halves = [WordEvidence(words, by_part[:, 2 * h:2 * h + 2], times, max(LEAST_DISCOUNT, discount / 2)) for h in (0, 1)]
    evidence = WordEvidence(words, by_part[:, :2] + by_part[:, 2:], times, max(LEAST_DISCOUNT, discount))

    unseen = sample.sparkSession.sparkContext.broadcast(halves)

    def held_out(batches):
        for batch in batches:
            part = batch["part"].to_numpy()
            peaks = np.where((part >= 2)[:, None], *(unseen.value[h].peaks(batch["text"]) for h in (0, 1)))
            yield pa.RecordBatch.from_arrays([pa.array(part % 2), *map(pa.array, peaks.T.copy())],
                                             ["toxic", "all", "one", "four"])

    seen = sample.mapInArrow(held_out, "toxic int, all double, one double, four double").toArrow()
    peaks = np.column_stack([seen[name].to_numpy() for name in ("all", "one", "four")])
    return ToxicityModel(evidence, _logistic(peaks, seen["toxic"].to_numpy()), 0.5)
