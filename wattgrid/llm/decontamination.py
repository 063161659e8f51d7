"""Benchmark decontamination with spaced seeds.

A seed is the hash of the words that a fixed mask picks from a window, so words at the
mask's ignored places may differ. Seeds that a document shares with a benchmark item line
the two up, and the words around the hit are then compared one by one: the document is
contaminated if it repeats at least ``MIN_OVERLAP`` of the item's words in place. Parts of
an item that stand at different distances, as after an inserted word, count together.

Documents' seeds are first held against a bitmap of all benchmark seeds. Its size is fixed
(4 MB), so every task can have it for a benchmark of any size, and nearly nothing but true
hits is shuffled. Items with fewer words than the shortest mask are too short to tell from
ordinary wording and are never reported.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, read_documents, stored
from wattgrid.llm.words import LETTER_OR_DIGIT, find_words, mix

#: Places of a window whose words count (1) and whose words may differ (0).
MASKS = ("111011011", "11011010111", "1100111010011")
MIN_OVERLAP = 0.5
BITMAP_BITS = 1 << 25

_STEP = np.uint64(0x9E3779B97F4A7C15)


def spaced_seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of every mask at every place, with the places."""
    seeds, places = [], []
    for number, mask in enumerate(MASKS):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, number, dtype=np.uint64)
        for k, counts in enumerate(mask):
            if counts == "1":
                total = total * _STEP + hashes[k:k + n]
        seeds.append(mix(total))
        places.append(np.arange(n))
    if not seeds:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(seeds), np.concatenate(places)


def _slots(seed: Column) -> Column:
    """The two bits of the bitmap that stand for a seed."""
    return F.array(seed.bitwiseAND(BITMAP_BITS - 1), F.shiftrightunsigned(seed, 32).bitwiseAND(BITMAP_BITS - 1))


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Bitmap with the bits of every ``seed`` set, of the same size for any number of seeds."""
    slots = seeds.select(F.explode(_slots(F.col("seed"))).alias("slot"))
    parts = (slots.groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros((BITMAP_BITS // 32768 + 2, 4096), dtype=np.uint8)
    for row in parts:
        bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set, counting slots the way Spark's bitmap functions do."""
    before = slots.astype(np.int64) - 1
    part, bit = np.where(slots > 0, before // 32768 + 1, 0), np.where(slots > 0, before % 32768, 0)
    return (bitmap[part, bit >> 3] >> (bit & 7)) & 1 > 0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat benchmark items.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Returns a row for every document row and item
    with a sufficient overlap: ``doc_id``, ``item_id``, ``n_matched`` words and ``overlap``,
    their share of the item. Null and empty texts match nothing.
    """
    def item_seeds(texts: Iterable[bytes | None]) -> dict[str, list]:
        words = [find_words(text, LETTER_OR_DIGIT).hashes for text in texts]
        seeds = [spaced_seeds(w) for w in words]
        return {"item_words": [w.view(np.int64) for w in words], "seeds": [s.view(np.int64) for s, _ in seeds],
                "places": [p for _, p in seeds]}

    items = stored(add_text_columns(
        benchmark.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()), item_seeds,
        "item_words array<long>, seeds array<long>, places array<long>"), "benchmark-seeds")
    known = items.select("_item", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("item_place"))))
    bitmap = docs.sparkSession.sparkContext.broadcast(seed_bitmap(known))

    def shared_seeds(texts: Iterable[bytes | None]) -> dict[str, list]:
        found: dict[str, list] = {"words": [], "seeds": [], "places": []}
        last = np.uint64(BITMAP_BITS - 1)
        for text in texts:
            words = find_words(text, LETTER_OR_DIGIT).hashes
            seeds, places = spaced_seeds(words)
            hits = np.flatnonzero(in_bitmap(bitmap.value, seeds & last))
            hits = hits[in_bitmap(bitmap.value, (seeds[hits] >> np.uint64(32)) & last)]
            found["words"].append(words.view(np.int64) if len(hits) else None)
            found["seeds"].append(seeds[hits].view(np.int64))
            found["places"].append(places[hits])
        return found

    numbered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    near = stored(add_text_columns(numbered, shared_seeds, "words array<long>, seeds array<long>, places array<long>")
                  .where("words is not null"), "shared-seeds")
    aligned = (near.select("_row", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("places").alias("place"))))
               .join(known, "seed").select("_row", "_item", (F.col("place") - F.col("item_place")).alias("shift"))
               .distinct())
    matched = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1),
                       lambda k: F.get("item_words", k) == F.get("words", (k + F.col("shift")).cast("int")))
    return (aligned.join(items.select("_item", "item_id", "item_words"), "_item")
            .join(near.select("_row", "doc_id", "words"), "_row")
            .select("_row", "_item", "doc_id", "item_id", F.size("item_words").alias("n"), matched.alias("matched"))
            .groupBy("_row", "_item", "doc_id", "item_id", "n")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("n_matched"))
            .where(F.col("n_matched") >= MIN_OVERLAP * F.col("n"))
            .select("doc_id", "item_id", "n_matched", (F.col("n_matched") / F.col("n")).alias("overlap")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed documents that repeat items of the benchmark table."""
    return find_leaks(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
