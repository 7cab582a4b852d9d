"""Scores texts with a smoothed model of up to three words, run as a weighted backoff automaton.

A state is what the next word is read from: two words, one word or nothing. A state has an arc for every
word that followed it in training, and a failure arc to the state without its first word. A text is read
once, from left to right: each word follows its arc, after as many failure arcs as it takes to find one. A
run of words takes these steps together, since no state remembers more than two words.
Weights are log10 probabilities, and the text's score is the sum along its path, its end included.

With c for counts in training, N words and V different ones, a word has

    P(w)       = (c(w) - d) / N            and d V / N for any word never seen,
    P(w | v)   = (c(v, w) + m P(w)) / (c(v) + m),
    P(w | u v) = (c(u, v, w) + k P(w | v)) / (c(u, v) + k).

So the failure arc of v weighs m / (c(v) + m), and that of u v weighs k / (c(u, v) + k).

Counts cover every training text. They are never gathered on one machine: each block of documents
asks for the counts of the n-grams it holds, and so gets just the part of the automaton that its texts
can walk through. It asks about three words only if other blocks hold both pairs in them too; otherwise
its own count is already the total. Null and empty texts have a single token, the end. With
nothing to learn from, every token is unseen and costs nothing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.llm import blocks, tokens

END = np.uint64(1)
DISCOUNT = 0.75
BACKOFF = (500.0, 5.0)
RUN = 1 << 13


class Grams(NamedTuple):
    """Different n-grams of a block by sorted key. ``own`` is the n-gram that ends at each token (-1: none),
    ``context`` the number of an n-gram without its last word and ``suffix`` without its first."""

    keys: np.ndarray
    own: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def _longer(shorter: Grams, words: Grams, ends: np.ndarray) -> Grams:
    """The n-grams of one word more that end at the tokens ``ends``."""
    before, last = shorter.own[ends - 1], words.own[ends]
    keys, own = np.unique(tokens.mix(shorter.keys[before] * np.uint64(3) + words.keys[last]), return_inverse=True)
    at = np.full(len(words.own), -1)
    at[ends] = own
    context, suffix = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    context[own], suffix[own] = before, shorter.own[ends]
    return Grams(keys, at, context, suffix)


class Stream:
    """The tokens of a block's texts one after the other, each text closed by an end."""

    def __init__(self, docs: pa.Table):
        found = tokens.words(tokens.utf8(docs["text"]))
        sizes = np.bincount(found.text, minlength=docs.num_rows)
        self.text = np.repeat(np.arange(docs.num_rows), sizes + 1)
        self.learned = docs["learn"].to_numpy().astype(float)[self.text]
        stream = np.full(len(self.text), END)
        stream[np.arange(len(found.hash)) + found.text] = found.hash
        keys, own = np.unique(stream, return_inverse=True)
        nothing = np.zeros(len(keys), np.int64)
        self.is_end = stream == END
        self.words = Grams(keys, own, nothing, nothing)
        self.pairs = _longer(self.words, self.words, np.arange(len(stream)))

    def triples(self) -> Grams:
        """Three tokens each; none reaches back over the end of the text before."""
        return _longer(self.pairs, self.words, np.flatnonzero(~np.roll(self.is_end, 1)))

    def counts(self, grams: Grams) -> np.ndarray:
        """How often this block's training texts hold each n-gram."""
        held = grams.own >= 0
        return np.bincount(grams.own[held], self.learned[held], len(grams.keys)).astype(np.int64)


QUESTION = "part int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWER = "block int, part int, tokens long, different long, words binary, pairs binary, pair_blocks binary"
TRIPLE_QUESTION = "part int, block int, triples binary, triple_counts binary"
TRIPLE_ANSWER = "block int, part int, triples binary"


def _question(docs: pa.Table, parts: int, **grams: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """One row per part of the key range, with the block's keys in it and their counts."""
    rows = {"part": pa.array(range(parts), pa.int32()), "block": pa.array([docs["block"][0].as_py()] * parts, pa.int32())}
    for name, (keys, counts) in grams.items():
        at = blocks.cut(keys, parts)
        rows[f"{name}s"] = [blocks.pack_keys(keys[a:b]) for a, b in zip(at, at[1:])]
        rows[f"{name}_counts"] = [blocks.pack(counts[a:b]) for a, b in zip(at, at[1:])]
    return pa.table(rows)


def _ask(parts: int):
    def ask(docs: pa.Table) -> pa.Table:
        stream = Stream(docs)
        return _question(docs, parts, word=(stream.words.keys, stream.counts(stream.words)),
                         pair=(stream.pairs.keys, stream.counts(stream.pairs)))

    return ask


def _ask_triples(parts: int):
    def ask(docs: pa.Table, answers: pa.Table) -> pa.Table:
        stream = Stream(docs)
        triples = stream.triples()
        shared = _shared(stream, triples, answers, parts)
        return _question(docs, parts, triple=(triples.keys[shared], stream.counts(triples)[shared]))

    return ask


def _keys(table: pa.Table, name: str) -> list[np.ndarray]:
    return [blocks.unpack_keys(keys) for keys in table[name].to_pylist()]


def _packed(lists: list[np.ndarray]) -> list[bytes]:
    return [blocks.pack(values) for values in lists]


def _answer(table: pa.Table) -> pa.Table:
    """The totals over all blocks, in the order in which each block asked, and which pairs several blocks hold."""
    totals, words = blocks.add_up(_keys(table, "words"), table["word_counts"].to_pylist())
    keys = _keys(table, "pairs")
    _, pairs = blocks.add_up(keys, table["pair_counts"].to_pylist())
    _, held = blocks.add_up(keys, _packed([np.ones(len(k), np.int64) for k in keys]))
    count = table.num_rows
    return pa.table({"block": table["block"], "part": table["part"],
                     "tokens": pa.array([int(totals.sum())] * count, pa.int64()),
                     "different": pa.array([int((totals > 0).sum())] * count, pa.int64()),
                     "words": _packed(words), "pairs": _packed(pairs),
                     "pair_blocks": [np.packbits(h > 1).tobytes() for h in held]})


def _answer_triples(table: pa.Table) -> pa.Table:
    _, triples = blocks.add_up(_keys(table, "triples"), table["triple_counts"].to_pylist())
    return pa.table({"block": table["block"], "part": table["part"], "triples": _packed(triples)})


def _joined(answers: pa.Table, name: str) -> np.ndarray:
    """All parts' answers about one kind of n-gram, in the order of the block's keys."""
    given = [blocks.unpack(a) for a in answers.sort_by("part")[name].to_pylist() if a is not None]
    return np.concatenate(given).astype(np.int64)


def _shared(stream: Stream, triples: Grams, answers: pa.Table, parts: int) -> np.ndarray:
    """Which triples other blocks may hold too."""
    answers = answers.filter(pc.is_valid(answers["pair_blocks"])).sort_by("part")
    sizes = np.diff(blocks.cut(stream.pairs.keys, parts)).tolist()
    elsewhere = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                                for bits, size in zip(answers["pair_blocks"].to_pylist(), sizes)])
    return elsewhere[triples.context] & elsewhere[triples.suffix]


class Automaton:
    """The states and arcs that a block's texts can reach.

    State 0 is the start, then come the words and then the pairs. Arcs are numbered likewise: words (read at
    the start), pairs (a word read after another) and triples (a word read after two).
    """

    def __init__(self, stream: Stream, triples: Grams, start: np.ndarray, seen: list[np.ndarray],
                 backoff: tuple[float, float]):
        self.words, self.pairs, self.triples = stream.words, stream.pairs, triples
        self.seen = seen
        words, pairs, threes = seen
        after_word, after_pair = words + backoff[0], pairs + backoff[1]
        second = (pairs + backoff[0] * start[self.pairs.suffix]) / after_word[self.pairs.context]
        third = (threes + backoff[1] * second[triples.suffix]) / after_pair[triples.context]
        self.weight = np.log10(np.concatenate([start, second, third]))

        word_state = np.where(words > 0, 1 + np.arange(len(words)), 0)
        pair_state = 1 + len(words) + np.arange(len(pairs))
        # nothing is carried over the end of a text but the end itself
        ends = np.zeros(len(words), bool)
        ends[stream.words.own[stream.is_end]] = True
        pair_state = np.where(ends[self.pairs.suffix], word_state[self.pairs.suffix], pair_state)
        self.target = np.concatenate([word_state, pair_state, pair_state[triples.suffix]])
        self.failure = np.concatenate([[0], np.zeros(len(words), np.int64), word_state[self.pairs.suffix]])
        self.failure_weight = np.log10(np.concatenate([[1], backoff[0] / after_word, backoff[1] / after_pair]))
        self.first = int(word_state[stream.words.own[-1]]) if len(stream.text) else 0

    def arcs(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The arc that each token from ``low`` to ``high`` ends up following, and whether its pair and its triple have one."""
        word, pair, triple = (grams.own[low:high] for grams in (self.words, self.pairs, self.triples))
        by_pair, by_triple = self.seen[1][pair] > 0, triple >= 0
        by_triple[by_triple] = self.seen[2][triple[by_triple]] > 0
        numbers = len(self.words.keys), len(self.words.keys) + len(self.pairs.keys)
        return np.where(by_triple, numbers[1] + triple, np.where(by_pair, numbers[0] + pair, word)), by_pair, by_triple

    def read(self) -> np.ndarray:
        """Log10 probability of every token.

        A sequence seen in training has its shorter ones seen too, so a token always ends up following the arc of
        the longest one that ends at it. That gives all states of a run of tokens at once, and they take their
        failure arcs together. Runs bound the memory however long a text is; the state is carried on.
        """
        state, out = self.first, np.zeros(len(self.words.own))
        for low in range(0, len(out), RUN):
            arc, by_pair, by_triple = self.arcs(low, low + RUN)
            after = self.target[arc]
            states, state = np.append(state, after[:-1]), after[-1]
            cost = np.zeros(len(arc))
            for failing in ((states > len(self.words.keys)) & ~by_triple, ~by_pair):
                cost[failing] += self.failure_weight[states[failing]]
                states[failing] = self.failure[states[failing]]
            out[low:low + RUN] = cost + self.weight[arc]
        return out


def _walk(parts: int, backoff: tuple[float, float]):
    def walk(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Send every text of the block through its part of the automaton."""
        stream = Stream(docs)
        triples = stream.triples()
        seen, together = _joined(answers, "words"), _joined(answers, "pairs")
        threes, shared = stream.counts(triples), _shared(stream, triples, answers, parts)
        threes[shared] = _joined(answers, "triples")
        total, different = (sum(filter(None, answers[name].to_pylist())) for name in ("tokens", "different"))
        start = np.where(seen > 0, seen - DISCOUNT, DISCOUNT * different) / total if total else np.ones(len(seen))
        path = Automaton(stream, triples, start, [seen, together, threes], backoff).read()

        base = np.log10((seen + 0.1) / (total + 0.1 * (different + 1)))
        count, word = docs.num_rows, stream.words.own
        return pa.table({
            "key": docs["key"], "learn": docs["learn"],
            "tokens": np.bincount(stream.text, minlength=count),
            "known": np.bincount(stream.text, seen[word] > 0, count).astype(np.int64),
            "learned_tokens": pa.array([total] * count, pa.int64()),
            "word_score": np.bincount(stream.text, base[word], count),
            "score": np.bincount(stream.text, path, count)})

    return walk


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                backoff: tuple[float, float] = BACKOFF, block_bytes: int = 8 << 20) -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows where ``learn`` is true (not null).

    ``backoff`` holds m and k. Returns the key, ``learn``, tokens, known (tokens seen in training),
    learned_tokens (N), word_score (log10 probability by word counts alone, 0.1 added to each) and score.
    """
    rows, parts = blocks.in_blocks(docs, key, text, block_bytes, learn=F.coalesce(learn, F.lit(False)))
    texts = rows.groupBy("block")
    answers = texts.applyInArrow(_ask(parts), QUESTION).groupBy("part").applyInArrow(_answer, ANSWER)
    held = answers.select("block", "part", "pair_blocks")  # the counts travel once, to the walk
    triples = (texts.cogroup(held.groupBy("block")).applyInArrow(_ask_triples(parts), TRIPLE_QUESTION)
               .groupBy("part").applyInArrow(_answer_triples, TRIPLE_ANSWER))
    everything = answers.unionByName(triples, allowMissingColumns=True)
    kind = docs.schema[key].dataType.simpleString()
    return texts.cogroup(everything.groupBy("block")).applyInArrow(
        _walk(parts, backoff), f"key {kind}, learn boolean, tokens long, known long, learned_tokens long, "
                        "word_score double, score double").withColumnRenamed("key", key)
