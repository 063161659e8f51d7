"""Language-model scores from class-based n-grams (Brown et al.).

Exchange clustering assigns words to classes; a text's probability is then the product of
class transitions and of each word's probability within its class. The corpus is counted
whole. Since its vocabulary grows with it, only words above a fixed share of all tokens are
copied to the tasks (at most the inverse of that share); every other word's count reaches
the texts that hold it through a join on the word.

Units of the clustering are the frequent words and, for all others, groups by spelling (the
last two bytes), so every word has a class, one never seen in training as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, encoded_texts, fold, read_documents, stored
from wattgrid.llm.words import FOLDED, NOT_SPACE, find_words

#: Words with at least this share of all tokens are held by every task, at most 2**20 of them.
HELD_SHARE = 2.0 ** -20
#: Words with at least this share are clustered on their own, at most 2**12 of them.
OWN_UNIT_SHARE = 2.0 ** -12
SPELLINGS = 256
CLASSES = 64
UNSEEN = 0.5
COUNTED_AT_ONCE = 2_000_000
TRANSITION_SMOOTHING = 10.0


class BrownModel(NamedTuple):
    """Held words (sorted hashes, counts, units); class of every unit; logs of transitions and class sizes."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray
    end_unit: int
    end_count: int
    n_tokens: int
    n_types: int


def spelled_words(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and spelling group of every word, with A-Z lower-cased."""
    words = find_words(text, NOT_SPACE)
    if not len(words.hashes):
        return words.hashes, np.empty(0, np.int64)
    raw = np.frombuffer(text, dtype=np.uint8)
    last = FOLDED[raw[words.ends - 1]] >> np.uint64(7)
    before = FOLDED[raw[np.maximum(words.ends - 2, words.starts)]]
    return words.hashes, ((last + before) % np.uint64(SPELLINGS)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Tokens of every word of all texts: ``word`` (hash), ``spelling`` and ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def counted() -> pa.RecordBatch:
            words, at, n = np.unique(np.concatenate([w for w, _ in held]), return_index=True, return_counts=True)
            spelling = np.concatenate([s for _, s in held])[at]
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(spelling), pa.array(n)],
                                              names=["word", "spelling", "n"])

        for batch in batches:
            for text in encoded_texts(batch.column("text")):
                held.append(spelled_words(text))
                size += len(held[-1][0])
                if size > COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (docs.select("text").mapInArrow(run, "word long, spelling long, n long")
            .groupBy("word", "spelling").agg(F.sum("n").alias("n")))


def text_units(hashes: np.ndarray, spelling: np.ndarray, words: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unit of every word, with the word's place among the held ones (-1 if it isn't held)."""
    place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    place = np.where(words[place] == hashes, place, -1) if len(words) else np.full(len(hashes), -1)
    own = np.where(place >= 0, units[place], -1) if len(words) else place
    return np.where(own >= 0, own, spelling), place


def count_pairs(docs: DataFrame, words: np.ndarray, units: np.ndarray, n_units: int) -> np.ndarray:
    """How often each unit follows another in all texts; each text starts and stops with the last unit."""
    shared = docs.sparkSession.sparkContext.broadcast((words, units))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, units = shared.value
        pairs = np.zeros(n_units * n_units, dtype=np.int32)
        for batch in batches:
            for text in encoded_texts(batch.column("text")):
                unit, _ = text_units(*spelled_words(text), words, units)
                path = np.concatenate([[n_units - 1], unit, [n_units - 1]])
                np.add.at(pairs, path[:-1] * n_units + path[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen].astype(np.int64))], names=["pair", "n"])

    found = (docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .toArrow())
    counts = np.zeros(n_units * n_units)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(n_units, n_units)


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = 10) -> np.ndarray:
    """Class of every unit, by moving one unit at a time to the class that makes the pairs likeliest."""
    total = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-total, kind="stable")
    classes = np.empty(len(pairs), dtype=np.int64)
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    table = member.T @ pairs @ member
    every = np.arange(n_classes)
    for _ in range(sweeps):
        moved = 0
        for unit in order[total[order] > 0].tolist():
            old, own = classes[unit], pairs[unit, unit]
            after = np.bincount(classes, pairs[unit], n_classes)
            before = np.bincount(classes, pairs[:, unit], n_classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table + after, table.T + before
            gain = (_information(rows) - _information(table) + _information(columns) - _information(table.T))
            gain[every, every] = (_information(table[every, every] + after + before + own)
                                  - _information(table[every, every]))
            left, right = table.sum(1), table.sum(0)
            gain = gain.sum(1) - (_information(left + after.sum() + own) - _information(left)
                                  + _information(right + before.sum() + own) - _information(right))
            new = int(np.argmax(gain))
            new = old if gain[new] <= gain[old] + 1e-9 else new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
            classes[unit] = new
        if not moved:
            break
    return classes


def train_brown(docs: DataFrame, counts: DataFrame) -> BrownModel:
    """Cluster the words of ``docs``, given their ``counts``, and estimate the class model."""
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_docs = docs.count()
    n_tokens, n_types = n_words + n_docs, n_types + (n_docs > 0)
    held = counts.where(F.col("n") >= HELD_SHARE * n_tokens).select("word", "spelling", "n").toArrow()
    words = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n, spelling = words[order], held["n"].to_numpy()[order], held["spelling"].to_numpy()[order]
    own = n >= OWN_UNIT_SHARE * n_tokens
    units = np.where(own, SPELLINGS + np.cumsum(own) - 1, -1)
    n_units = SPELLINGS + int(own.sum()) + 1
    pairs = count_pairs(docs, words[own], units[own], n_units)
    classes = exchange_classes(pairs)

    tokens, types = np.zeros(n_units), np.zeros(n_units)
    for row in counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        tokens[row["spelling"]], types[row["spelling"]] = row["n"], row["types"]
    np.subtract.at(tokens, spelling[own], n[own])
    np.subtract.at(types, spelling[own], 1)
    tokens[units[own]], types[units[own]] = n[own], 1
    tokens[-1], types[-1] = n_docs, n_docs > 0
    sizes = np.bincount(classes, tokens, CLASSES) + UNSEEN * (np.bincount(classes, types, CLASSES) + 1)

    member = np.eye(CLASSES)[classes]
    table = member.T @ pairs @ member
    overall = (table.sum(0) + UNSEEN) / (table.sum() + UNSEEN * CLASSES)
    smooth = (table + TRANSITION_SMOOTHING * overall) / (table.sum(1, keepdims=True) + TRANSITION_SMOOTHING)
    return BrownModel(words, n, units, classes, np.log10(smooth), np.log10(sizes), n_units - 1, n_docs,
                      n_tokens, n_types)


def score_texts(docs: DataFrame, model: BrownModel, counts: DataFrame) -> DataFrame:
    """Log probabilities of every text under the class model and under single word counts.

    Takes ``text``, passes the other columns of ``docs`` on and returns a row for every row,
    with ``n_tokens`` (words and one end), ``n_known``, ``base_score`` (single words) and
    ``score`` (classes). A null or empty text is just an end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: Iterable[bytes | None]) -> dict[str, list]:
        m = shared.value
        logs = np.log10(m.counts + UNSEEN)
        columns: dict[str, list] = {name: [] for name in
                                    ("n_tokens", "known_held", "words_held", "by_class", "rare", "times")}
        for text in texts:
            hashes, spelling = spelled_words(text)
            unit, place = text_units(hashes, spelling, m.words, m.units)
            path = m.classes[np.concatenate([[m.end_unit], unit, [m.end_unit]])]
            rare, times = np.unique(hashes[place < 0], return_counts=True)
            columns["n_tokens"].append(len(hashes) + 1)
            columns["known_held"].append(int((place >= 0).sum()) + (m.end_count > 0))
            columns["words_held"].append(float(logs[place[place >= 0]].sum() + np.log10(m.end_count + UNSEEN)))
            columns["by_class"].append(float(m.transitions[path[:-1], path[1:]].sum() - m.class_sizes[path[1:]].sum()))
            columns["rare"].append(rare.view(np.int64))
            columns["times"].append(times)
        return columns

    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = stored(add_text_columns(numbered, compute, "n_tokens long, known_held long, words_held double, "
                                                      "by_class double, rare array<long>, times array<long>"),
                  "text-scores")
    rare = rows.select("_row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    seen = counts.where(F.col("n") < HELD_SHARE * model.n_tokens).select("word", "n")
    n = F.coalesce(F.col("n"), F.lit(0))
    sums = (rare.join(seen, "word", "left").groupBy("_row")
            .agg(F.sum(F.col("times") * F.log10(n + UNSEEN)).alias("_words"),
                 F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("_known")))
    words = F.col("words_held") + F.coalesce(F.col("_words"), F.lit(0.0))
    size = float(np.log10(model.n_tokens + UNSEEN * (model.n_types + 1)))
    return (rows.drop("rare", "times").join(sums, "_row", "left")
            .withColumn("n_known", F.col("known_held") + F.coalesce(F.col("_known"), F.lit(0)))
            .withColumn("base_score", words - F.col("n_tokens") * size)
            .withColumn("score", words + F.col("by_class"))
            .drop("_row", "_words", "_known", "known_held", "words_held", "by_class"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every landed document; the model learns from four fifths of them, chosen by identifier."""
    docs = read_documents(spark, sf_dir)
    training = docs.where(fold("doc_id", 5) != 1)
    counts = stored(count_words(training), "word-counts")
    model = train_brown(training, counts)
    return score_texts(docs, model, counts).select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(model.n_tokens)).cast("long").alias("train_tokens"), "base_score", "score")
