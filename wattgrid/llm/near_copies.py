"""Near-duplicate documents by BagMinHash signatures over word shingles.

A document is a bag of five-word shingles with their counts, and two documents are near
copies if their weighted Jaccard similarity is at least ``SIMILARITY``. Every shingle has a
random process of points in time over its possible counts, cut into the ranges 0-1, 1-2,
2-4, 4-8 and so on; a range's process is as much faster as the range is wide, and a point
counts for a document if it falls below the shingle's count there. Each point belongs to
one place of the signature, which keeps its earliest point. Two signatures then agree in a
place with a chance equal to the similarity, and only the few early points are ever drawn.

Signatures are cut into bands; texts that agree in a band are compared by their bags.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattgrid.llm.groups import group_by_keys
from wattgrid.llm.texts import add_text_columns, read_documents, stored
from wattgrid.llm.words import LETTER_OR_DIGIT, find_words, mix, shingle_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
PLACES = BANDS * BAND_ROWS
#: Shingles whose points are drawn together; a longer text is worked on alone.
ITEMS_AT_ONCE = 20_000

_POINT_STEP, _RANGE_STEP = np.uint64(0xA24BAED4963EE407), np.uint64(0xD1342543DE82EF95)
_COPY_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_signatures(items: np.ndarray, counts: np.ndarray, bag: np.ndarray) -> np.ndarray:
    """Signatures of non-empty bags: for every place the earliest point that counts for it.

    ``bag`` numbers the bag of every item, from 0 in order. All bags are worked on together.
    """
    n_bags = int(bag[-1]) + 1
    ranges = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(items)), ranges)
    number = np.arange(len(item)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(number > 0, 2.0 ** (number - 1), 0.0)
    width = np.maximum(low, 1.0)
    state = mix(items[item] + number.astype(np.uint64) * _RANGE_STEP)
    below = (counts[item] - low) / width
    owner = bag[item]

    def wait(state: np.ndarray, width: np.ndarray) -> np.ndarray:
        return -np.log(((state >> np.uint64(11)) + 0.5) * 2.0 ** -53) / (width * PLACES)

    times = wait(state, width)
    signature, filled = np.zeros(n_bags * PLACES, dtype=np.uint64), np.zeros((n_bags, PLACES), dtype=bool)
    limit = (np.log(PLACES) + 1) / np.bincount(bag, weights=counts)
    drawn: list[tuple[np.ndarray, ...]] = []
    while not filled.all():
        live = np.flatnonzero(times <= limit[owner])
        while len(live):
            point = mix(state[live] + _POINT_STEP)
            place = ((point >> np.uint64(32)) * np.uint64(PLACES)) >> np.uint64(32)
            level = ((point & np.uint64(0xFFFFFFFF)) + 0.5) * 2.0 ** -32
            level = np.ceil(level * width[live]) / width[live]
            counted = level <= below[live]
            place = (owner[live] * PLACES + place.astype(np.int64))[counted]
            drawn.append((times[live][counted], place, point[counted]))
            filled.reshape(-1)[place] = True
            state[live] = mix(point)
            times[live] += wait(state[live], width[live])
            live = live[times[live] <= limit[owner[live]]]
        limit[~filled.all(axis=1)] *= 2
    time, place, point = map(np.concatenate, zip(*drawn, strict=True))
    latest_first = np.argsort(-time, kind="stable")
    signature[place[latest_first]] = point[latest_first]
    return signature.reshape(n_bags, PLACES)


def text_bag(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a text and how often each occurs; a text of fewer words is one shingle."""
    return np.unique(shingle_hashes(find_words(text, LETTER_OR_DIGIT).hashes, SHINGLE_WORDS), return_counts=True)


def bag_elements(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bag as a set in which the second, third and further copies of an item are elements of their own."""
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(items, counts) + copy.astype(np.uint64) * _COPY_STEP)


def _band_keys(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Key of every band of every bag's signature."""
    items, counts = map(np.concatenate, zip(*bags, strict=True))
    bag = np.repeat(np.arange(len(bags)), [len(i) for i, _ in bags])
    rows = bag_signatures(items, counts, bag).reshape(len(bags), BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key + rows[:, :, k])
    return key.view(np.int64)


def _sketch(texts: Iterable[bytes | None]) -> dict[str, list]:
    bands, elements, waiting = [], [], []
    for text in texts:
        items, counts = text_bag(text)
        elements.append((bag_elements(items, counts) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        bands.append([])
        if len(items):
            waiting.append((len(bands) - 1, items, counts))
        if sum(len(i) for _, i, _ in waiting) > ITEMS_AT_ONCE:
            _fill(bands, waiting)
    _fill(bands, waiting)
    return {"bands": bands, "elements": elements}


def _fill(bands: list, waiting: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Put the band keys of the waiting bags in their places, and forget the bags."""
    if waiting:
        for (at, _, _), keys in zip(waiting, _band_keys([(i, c) for _, i, c in waiting]), strict=True):
            bands[at] = keys
        waiting.clear()


def near_copy_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id`` with the ``node`` of its text, and the ``root`` of all nodes with near copies.

    Equal texts share a node, so copies are never compared. The comparison holds 32 bits of
    each shingle's hash, which can shift a similarity by less than one in 10,000.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("node")).withColumn(
        "_row", F.monotonically_increasing_id())
    sketches = stored(add_text_columns(keyed, _sketch, "bands array<long>, elements array<int>"), "sketches")
    members = sketches.select("node", F.explode("bands").alias("key")).distinct()

    def bags(nodes: DataFrame) -> DataFrame:
        rows = sketches.groupBy("node").agg(F.min("_row").alias("_row")).join(nodes, "node").select("_row")
        return sketches.select("_row", "node", F.col("elements").alias("content")).join(rows, "_row").drop("_row")

    x, y = F.size("x"), F.size("y")
    both = F.size(F.array_intersect("x", "y"))
    similar = (F.least(x, y) >= SIMILARITY * F.greatest(x, y)) & (both >= SIMILARITY * (x + y - both))
    return sketches.select("doc_id", "node"), group_by_keys(members, bags, similar, SIMILARITY)


def find_near_copies(docs: DataFrame) -> DataFrame:
    """The class of near copies that every document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row:
    ``class_id`` is the smallest ``doc_id`` among all documents connected by near-copy links,
    ``class_size`` their number. Texts without words, null included, are near copies of
    equal texts only.
    """
    rows, groups = near_copy_groups(docs)
    texts = rows.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    texts = texts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = texts.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    return (rows.join(texts.select("node", "root").join(classes, "root").drop("root"), "node")
            .select("doc_id", "class_id", "class_size"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class of near copies, the one with the smallest ``doc_id``."""
    rows, groups = near_copy_groups(docs)
    kept = (rows.distinct().join(groups, "node", "left")
            .groupBy(F.coalesce("root", "node").alias("root")).agg(F.min(F.struct("doc_id", "node")).alias("kept"))
            .select(F.xxhash64("kept.doc_id", "kept.node").alias("_copy")))
    # one key for the join and the window, so texts are dealt out once
    keyed = docs.withColumn("_copy", F.xxhash64("doc_id", F.xxhash64("text")))
    repeats = Window.partitionBy("_copy").orderBy(F.lit(0))
    return (keyed.join(kept, "_copy", "left_semi").withColumn("_repeat", F.row_number().over(repeats))
            .where("_repeat = 1").select(*docs.columns))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies of every landed document."""
    return find_near_copies(read_documents(spark, sf_dir))
