"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter serves all languages: each slot holds a bitmask with a bit per language, so the
intersection of an n-gram's few slots returns every language that contains the n-gram at once. A
text's n-grams are looked up, the bits of each language are counted, and the count is corrected for
the share of hits that the filter's fill produces by accident. The language with the largest
corrected count wins.

A language contains an n-gram when the n-gram is at least half as frequent there as in the language
where it is most frequent, so stray foreign words in the examples do no harm. N-grams are runs of
letters and spaces in UTF-8 bytes, A-Z as a-z, over the whole text.

A null text and a text without any letter are ``und`` with score 0. Ties go to the language that
comes first by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointlake.llm import tokens

SIZES = (3, 5)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def grams(texts: tokens.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of every byte n-gram with a letter; other signs count as a space."""
    data, offsets = texts
    codes = _FOLD[data]
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    numbers, values = [], []
    for n in SIZES:
        count = len(codes) - n + 1
        if count <= 0:
            continue
        value = np.full(count, n, np.uint64)
        letters = np.zeros(count, bool)
        for k in range(n):
            value = (value << np.uint64(8)) | codes[k:k + count]
            letters |= codes[k:k + count] != 32
        whole = letters & (own[:count] == own[n - 1:])
        numbers.append(own[:count][whole])
        values.append(value[whole])
    if not values:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(numbers), np.concatenate(values)


class LanguageFilter:
    """The filled filter: 2^bits slots of 64-bit language masks, as many planes as languages need."""

    def __init__(self, languages: list[str], slot_bits: int, probes: int = 3):
        self.languages, self.slot_bits, self.probes = languages, slot_bits, probes
        self.planes = np.zeros((max(1, -(-len(languages) // 64)), 1 << slot_bits), np.uint64)

    def _slots(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        h = tokens.mix(codes)
        step = (h >> np.uint64(32)) | np.uint64(1)
        for k in range(self.probes):
            yield (h + np.uint64(k) * step) & np.uint64((1 << self.slot_bits) - 1)

    def add(self, language: int, codes: np.ndarray) -> None:
        for slot in self._slots(codes):
            self.planes[language // 64][slot] |= np.uint64(1 << language % 64)

    def finish(self) -> None:
        """Note how often each language is hit by accident."""
        bits = [(self.planes[k // 64] >> np.uint64(k % 64)) & np.uint64(1) for k in range(len(self.languages))]
        self.accident = np.array([float(b.mean()) ** self.probes for b in bits])

    def counts(self, column: pa.Array) -> np.ndarray:
        """Per text and language, the n-grams found there beyond those expected by accident."""
        texts = tokens.utf8(column)
        total = np.zeros((len(texts.offsets) - 1, len(self.languages)))
        for first, part in tokens.slices(texts):
            own, codes = grams(part)
            if not len(codes):
                continue
            begins = np.flatnonzero(np.diff(own, prepend=-1))
            # n-gram sizes follow each other, so a text has one run per size
            length = np.diff(begins, append=len(own))
            slots = list(self._slots(codes))
            for k in range(len(self.languages)):
                if k % 64 == 0:
                    masks = self.planes[k // 64][slots[0]]
                    for slot in slots[1:]:
                        masks &= self.planes[k // 64][slot]
                hits = np.add.reduceat((masks >> np.uint64(k % 64)) & np.uint64(1), begins).astype(float)
                real = (hits - length * self.accident[k]) / max(1 - self.accident[k], 1e-9)
                np.add.at(total[:, k], own[begins] + first, real)
        return np.maximum(total, 0.0)

    def identify(self, text: Column) -> Column:
        """A struct of the predicted language and its share of all corrected counts."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double")
        def language(column: pa.Array) -> pa.Array:
            counts = shared.value.counts(column)
            best = counts.argmax(1)
            sums = counts.sum(1)
            share = np.divide(counts[np.arange(len(best)), best], sums, out=np.zeros(len(best)), where=sums > 0)
            names = pc.take(pa.array(shared.value.languages, pa.string()), pa.array(best))
            return pa.StructArray.from_arrays([names, pa.array(share)], ["lang", "score"])

        nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return nothing
        return F.when(text.rlike(r"\p{L}"), language(text)).otherwise(nothing)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each n-gram per language within a batch."""
    for batch in batches:
        names = batch["lang"].dictionary_encode()
        number = names.indices.to_numpy()
        for first, part in tokens.slices(tokens.utf8(batch["text"]), 1 << 22):
            own, codes = grams(part)
            for k, name in enumerate(names.dictionary.to_pylist()):
                values, times = np.unique(codes[number[own + first] == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)),
                     pa.array(times)], ["lang", "gram", "times"])


def fit_languages(examples: DataFrame, max_texts: int = 2_000) -> LanguageFilter:
    """Learn the filter from ``examples`` (text, lang).

    About ``max_texts`` examples of each language are used, chosen by a hash of the text. That bounds
    the filter's size.
    """
    examples = examples.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter([], 1)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, max_texts / n)))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = examples.where(place < share[F.col("lang")])
    counts = sample.mapInArrow(_counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times"))
    totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    rates = counts.join(totals, "lang").select("lang", "gram", "times", (F.col("times") / F.col("total")).alias("rate"))
    top = Window.partitionBy("gram")
    kept = (rates.withColumn("most", F.max("rate").over(top)).where("times > 1 and rate >= 0.5 * most")
            .select("lang", "gram").toArrow())
    languages = sorted(sizes)
    slot_bits = max(12, int(np.ceil(np.log2(max(len(kept), 1) * 4))))
    filled = LanguageFilter(languages, slot_bits)
    names = kept["lang"].to_numpy()
    codes = kept["gram"].to_numpy().view(np.uint64)
    for k, name in enumerate(languages):
        filled.add(k, codes[names == name])
    filled.finish()
    return filled
