"""Language identification with interpolated Kneser-Ney character models, one per language.

Four characters are packed into 64 bits, which is a hash without collisions, and each
order of n-grams is one sorted array of such values beside a matrix with the log
probability in every language. A text gets the language with the lowest cross-entropy per
character. Texts whose cross-entropy is higher than nearly all training texts of that
language reach are marked as rejected; that bound is calibrated on texts kept out of the
counts.

The models learn from at most ``SAMPLE_ROWS`` labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, fold, read_documents

SAMPLE_ROWS = 10_000
ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
ACCEPTED_SHARE = 0.999


class Level(NamedTuple):
    """N-grams of one order with their log probabilities; contexts with their log back-off weights."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class LanguageModels(NamedTuple):
    languages: list[str]
    levels: list[Level]
    floor: float
    sharpness: float
    limits: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter in 16 bits, or 0 if it is no letter."""
    return np.array([min(ord(c.lower()[0]), 0xFFFF) if (c := chr(i)).isalpha() else 0
                     for i in range(0x110000)], dtype=np.uint16)


def text_grams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct packed n-grams of a text and their counts; anything between two words is one gap."""
    points = np.frombuffer((text or b"").decode(errors="replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _letters()[points].astype(np.uint64)
    if not letters.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gap = letters == 0
    letters = np.concatenate([np.zeros(ORDER - 1, np.uint64), letters[~(gap & np.append(True, gap[:-1]))]])
    packed = np.zeros(len(letters) - ORDER + 1, dtype=np.uint64)
    for k in range(ORDER):
        packed = (packed << np.uint64(16)) | letters[k:k + len(packed)]
    return np.unique(packed, return_counts=True)


def find_places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of every key in the sorted table, -1 for those it doesn't hold."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def gram_logs(levels: list[Level], floor: float, grams: np.ndarray, order: int) -> np.ndarray:
    """Log probability of the last character of each n-gram given the others, in every language."""
    if order == 0:
        return np.full((len(grams), levels[0].logs.shape[1]), floor)
    level = levels[order - 1]
    at = find_places(level.grams, grams)
    logs = level.logs[at]
    missing = np.flatnonzero(at < 0)
    if len(missing):
        context = find_places(level.contexts, grams[missing] >> np.uint64(16))
        weight = np.where(context[:, None] >= 0, level.weights[context], 0.0)
        shorter = grams[missing] & np.uint64((1 << 16 * (order - 1)) - 1)
        logs[missing] = weight + gram_logs(levels, floor, shorter, order - 1)
    return logs


def build_levels(grams: np.ndarray, counts: np.ndarray) -> tuple[list[Level], float]:
    """Kneser-Ney models from full n-grams and their counts, one column for each language."""
    per_order = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):  # shorter ones count the distinct characters before them
        shorter = per_order[0][0] & np.uint64((1 << 16 * order) - 1)
        keys, group = np.unique(shorter, return_inverse=True)
        distinct = np.zeros((len(keys), counts.shape[1]))
        np.add.at(distinct, group, per_order[0][1] > 0)
        per_order.insert(0, (keys, distinct))
    floor = -float(np.log(len(per_order[0][0]) + 1))
    levels: list[Level] = []
    for order, (keys, seen) in enumerate(per_order, start=1):
        contexts, group = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), seen.shape[1]))
        np.add.at(total, group, seen)
        np.add.at(kinds, group, seen > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        below = (np.exp(gram_logs(levels, floor, keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
                 if levels else np.full(seen.shape, np.exp(floor)))
        share = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[group]
        levels.append(Level(keys, np.log(share + weight[group] * below), contexts, np.log(weight)))
    return levels, floor


def cross_entropies(levels: list[Level], floor: float, text: bytes | None) -> np.ndarray | None:
    """Nats per character in every language, or nothing for a text without letters."""
    grams, counts = text_grams(text)
    if not len(grams):
        return None
    return -(counts @ gram_logs(levels, floor, grams, ORDER)) / counts.sum()


def train_languages(docs: DataFrame) -> LanguageModels:
    """Fit the models to ``text`` and ``lang``; rows whose ``lang`` is null are left out."""
    labelled = docs.where(F.col("lang").isNotNull())
    sample = (labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0

    def grams(batch: Iterable[bytes | None]) -> dict[str, list]:
        found = [text_grams(text) for text in batch]
        return {"gram": [g.view(np.int64) for g, _ in found], "n": [n for _, n in found]}

    counted = (add_text_columns(texts.where(~calibrates).select("lang", "text"), grams, "gram array<long>, n array<long>")
               .select("lang", F.inline(F.arrays_zip("gram", "n"))).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .toArrow())
    names = counted["lang"].to_numpy(zero_copy_only=False).astype(str)
    languages, column = np.unique(names, return_inverse=True)
    if not len(languages):
        return LanguageModels([], [], 0.0, 1.0, np.zeros(0))
    keys, row = np.unique(counted["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[row, column] = counted["n"].to_numpy()
    levels, floor = build_levels(keys, counts)

    def entropies(batch: Iterable[bytes | None]) -> dict[str, list]:
        return {"nats": [cross_entropies(levels, floor, text) for text in batch]}

    checked = (add_text_columns(texts.where(calibrates).select("lang", "text"), entropies, "nats array<double>")
               .where("nats is not null").collect())
    checked = [r for r in checked if r["lang"] in languages]
    limits = np.full(len(languages), np.inf)
    sharpness = 10.0
    if checked:
        nats = np.array([r["nats"] for r in checked])
        truth = np.searchsorted(languages, [r["lang"] for r in checked])
        own = nats[np.arange(len(nats)), truth]
        for k in np.unique(truth):
            limits[k] = 1.1 * np.quantile(own[truth == k], ACCEPTED_SHARE)
        choices = 2.0 ** np.arange(0, 8)
        sharpness = float(min(choices, key=lambda s: np.mean(
            np.log(np.exp(-s * (nats - own[:, None])).sum(1)))))
    return LanguageModels(languages.tolist(), levels, floor, sharpness, limits)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row:
    ``lang_pred``, ``score`` (its probability among the known languages) and ``rejected``
    (the text is unlike all of them). A text without letters, null included, is ``und``
    with score 0 and rejected; so is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(texts: Iterable[bytes | None]) -> dict[str, list]:
        m, rows = shared.value, []
        for text in texts:
            nats = cross_entropies(m.levels, m.floor, text) if m.languages else None
            if nats is None:
                rows.append((UNDETERMINED, 0.0, True))
                continue
            best = int(np.argmin(nats))
            rows.append((m.languages[best], float(1 / np.exp(-m.sharpness * (nats - nats[best])).sum()),
                         bool(nats[best] > m.limits[best])))
        return dict(zip(("lang_pred", "score", "rejected"), map(list, zip(*rows, strict=True)), strict=True))

    return add_text_columns(docs.select("doc_id", "text"), compute, "lang_pred string, score double, rejected boolean")


def language_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every landed document; a fifth of them, chosen by identifier, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    models = train_languages(docs.where(fold("doc_id", 5) != 0))
    return identify_languages(docs, models).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
