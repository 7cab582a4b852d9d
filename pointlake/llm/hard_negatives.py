"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are its best rows of the same label. A hard negative is a row of another label
that scores nearly as high as a positive, but not higher. A score is an inner product of whole numbers,
so it is exact and ties are real ties; they go to the smaller key.

Candidates lie in tiles. A tile keeps one list per dimension, sorted by value. For an anchor, each list
is read from its largest value if the anchor's component is positive and from its smallest if it is
negative, so every row not yet seen scores at most what the values just read would give together: the
threshold. Rows met on any list are scored at once. Reading stops when the threshold lies strictly below
the k-th best score found in every window, or below a window that no unseen row can reach any more.
The tiles' results are merged at the end, so the outcome is that of comparing every pair.

Blocks of anchors meet tiles as distributed rows; nothing passes through the driver. Rows that repeat
key, label and vector are packed into one with a count, since no list needs more than k of them; repeated
anchors get their results as often as they occur. Rows with a null label or a null, empty or non-finite
vector take no part, a row is never paired with its own key, and vectors only meet others of their length.
A row without a key may be found, sorts last and is no anchor. Scaled components must fit 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.llm.vector_blocks import distinct_rows, finite, search_blocks, unpacked
from pointlake.session import cut_lineage

FIRST_DEPTH = 32  # entries read from every list before the threshold is first tested; then doubled
NO_KEY = np.iinfo(np.int64).max
LEAST, MOST = -(1 << 62), 1 << 62
FOUND = "anchor long, window int, found long, score long"


class Tile:
    """Candidates of one tile and, for every dimension, their order by value."""

    def __init__(self, rows: pa.StructArray):
        self.keys = rows.field("key").fill_null(NO_KEY).to_numpy(zero_copy_only=False)
        self.labels = np.asarray(rows.field("label").to_pylist(), object)
        self.copies = rows.field("copies").to_numpy()
        self.values = rows.field("vector").flatten().to_numpy().astype(np.int64).reshape(len(self.keys), -1)
        self.order = np.argsort(self.values, axis=0, kind="stable")

    def read_lists(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Rows on the anchor's lists, some entries deeper each time, and the threshold after them."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        size, begin, depth = len(self.keys), 0, FIRST_DEPTH
        if not len(up) and not len(down):
            yield np.arange(size), LEAST
        while begin < size and len(up) + len(down):
            end = min(size, begin + depth)
            high, low = self.order[size - end:size - begin, up], self.order[begin:end, down]
            last = self.values[high[0], up] @ anchor[up] + self.values[low[-1], down] @ anchor[down]
            yield np.concatenate((high.ravel(), low.ravel())), int(last) if end < size else LEAST
            begin, depth = end, depth * 2

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int):
        """The ``k`` best allowed rows with a score in each window: their places and scores."""
        seen = np.zeros(len(self.keys), bool)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        for met, threshold in self.read_lists(anchor):
            fresh = np.zeros(len(self.keys), bool)
            fresh[met] = True
            places = np.flatnonzero(fresh & ~seen & allowed)
            seen |= fresh
            scores = self.values[places] @ anchor
            going_on = False
            for number, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                copies = np.minimum(self.copies[places[inside]], k)
                place = np.concatenate((best[number][0], np.repeat(places[inside], copies)))
                score = np.concatenate((best[number][1], np.repeat(scores[inside], copies)))
                first = np.lexsort((self.keys[place], -score))[:k]
                best[number] = place[first], score[first]
                going_on |= threshold >= (score[first[-1]] if len(first) == k else low)
            if not going_on:
                break
        return best


def _search_tile(k: int, same_label: bool):
    def search(anchors: pa.Table, tiles: pa.Table) -> pa.Table:
        out = {name: [np.zeros(0, np.int64)] for name in ("anchor", "window", "found", "score")}
        if len(anchors) and len(tiles):
            tile, asked = Tile(unpacked(tiles)), unpacked(anchors)
            vectors = asked.field("vector").flatten().to_numpy().astype(np.int64).reshape(len(asked), -1)
            columns = (asked.field(name).to_pylist() for name in ("at", "key", "label", "windows"))
            for vector, at, key, label, windows in zip(vectors, *columns):
                allowed = ((tile.labels == label) == same_label) & (tile.keys != key)
                limits = [(w["low"], w["high"]) for w in windows]
                for number, (place, score) in enumerate(tile.search(vector, allowed, limits, k)):
                    for name, value in (("anchor", at), ("window", number)):
                        out[name].append(np.full(len(place), value))
                    out["found"].append(tile.keys[place])
                    out["score"].append(score)
        found = {name: np.concatenate(parts) for name, parts in out.items()}
        keys = pa.array(found["found"], mask=found["found"] == NO_KEY)
        return pa.table([pa.array(found["anchor"]), pa.array(found["window"].astype(np.int32)), keys,
                         pa.array(found["score"])], names=list(found))

    return search


def _best(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool, block: int, tile: int) -> DataFrame:
    """(anchor, window, found, score, rank) of the ``k`` best candidates in every window of every anchor."""
    found = search_blocks(anchors, candidates, _search_tile(k, same_label), FOUND, block, tile)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), F.asc_nulls_last("found"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100, scale: float = 256, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", block: int = 1_024, tile: int = 8_192) -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels that score between ``least``
    and ``most`` percent of the positive: anchor, positive, rank, negative, positive_score, negative_score.

    Components are multiplied by ``scale`` and rounded down before scoring. ``positives`` and ``negatives``
    say how many rows are wanted of each. ``block`` anchors meet ``tile`` candidates in one task at a time.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("int"))
    rows = distinct_rows(vectors.where(F.col(label).isNotNull() & finite(vector)).select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor & F.col(key).isNotNull(), F.lit(False)).alias("asks")))
    candidates, anchors = rows.drop("asks"), rows.where("asks").drop("asks")
    any_score = F.array(F.struct(F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    near = cut_lineage(_best(anchors.withColumn("windows", any_score), candidates, positives, True, block, tile)
                       .select("anchor", F.col("rank").alias("place"), F.col("found").alias("positive"),
                               F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    window = F.struct((-F.floor(-score * least / 100)).alias("low"), F.floor(score * most / 100).alias("high"))
    windows = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", window.alias("w")))),
                                                     lambda p: p["w"]).alias("windows"))
    asked = anchors.join(windows, F.col("at") == F.col("anchor")).drop("anchor")
    far = _best(asked, candidates, negatives, False, block, tile)
    pairs = near.join(far.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("found").alias("negative"),
                                 F.col("score").alias("negative_score")), ["anchor", "place"])
    named = anchors.select(F.col("at").alias("anchor"), F.col("key").alias("own"),
                           F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return pairs.join(named, "anchor").select(F.col("own").alias("anchor"), "positive", "rank", "negative",
                                              "positive_score", "negative_score")
