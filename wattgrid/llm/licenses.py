"""License scans: an exact set-similarity join of text blocks with license notices.

A block is a window of consecutive words, a little wider than the notice it is held
against, and meets a notice if it contains at least ``CONTAINMENT`` of its distinct words.
The notice's words are ordered by how often they occur in all documents, rarest first.
A block that meets it must hold one of the first few (the prefix filter), must have enough
distinct words (length), and must have enough of the notice left to find after its rarest
hit (position). Only windows that pass are compared in full, so no match is missed and
hardly any text is compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, read_documents
from wattgrid.llm.words import LETTER_OR_DIGIT, find_words

CONTAINMENT = 0.9
SLACK = 1.25

#: Wording that names a license wherever its words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Common license notices, by the label they give a document.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3",
    "mit-notice": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                      "software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


class Notice(NamedTuple):
    """A notice's distinct words, rarest first; how many must be met; and the width of its blocks."""

    label: str
    words: np.ndarray
    needed: int
    width: int


def word_hashes(text: str) -> np.ndarray:
    return find_words(text.encode(), LETTER_OR_DIGIT).hashes


def order_notices(notices: dict[str, str], frequency: dict[int, int]) -> list[Notice]:
    """The notices with their words in ascending order of frequency (ties by hash)."""
    found = []
    for label, text in notices.items():
        words = word_hashes(text)
        distinct = sorted(set(words.tolist()), key=lambda w: (frequency.get(w, 0), w))
        found.append(Notice(label, np.array(distinct, dtype=np.uint64), ceil(CONTAINMENT * len(distinct) - 1e-9),
                            ceil(SLACK * len(words))))
    return found


def best_containment(notice: Notice, hashes: np.ndarray) -> float:
    """The largest share of the notice's words in one block of the text, or 0 if it is below the threshold."""
    size = len(notice.words)
    if len(hashes) < notice.needed:
        return 0.0
    anchors = np.flatnonzero(np.isin(hashes, notice.words[:size - notice.needed + 1]))
    best, checked = 0, -1
    for anchor in anchors.tolist():
        first = max(anchor - notice.width + 1, checked + 1, 0)
        last = min(anchor, max(len(hashes) - notice.width, 0))
        near = hashes[first:last + notice.width]
        ranks = [np.flatnonzero(notice.words == h) for h in near]
        rank = [int(r[0]) if len(r) else -1 for r in ranks]
        for start in range(last - first + 1):
            met = {r for r in rank[start:start + notice.width] if r >= 0}
            if met and size - min(met) >= notice.needed:
                best = max(best, len(met))
        checked = max(checked, last)
    return best / size if best >= notice.needed else 0.0


def phrase_places(phrase: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the words at which the phrase starts."""
    starts = np.flatnonzero(hashes[:max(len(hashes) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        starts = starts[hashes[starts + k] == phrase[k]]
    return starts


def scan_text(text: bytes | None, phrases: list[tuple[str, np.ndarray]], notices: list[Notice],
              rare: np.ndarray) -> tuple:
    hashes = find_words(text, LETTER_OR_DIGIT).hashes
    places = {label: found for label, phrase in phrases if len(found := phrase_places(phrase, hashes))}
    every = np.concatenate([*places.values(), np.empty(0, np.int64)]).astype(np.int64)
    met = {}
    if np.isin(hashes, rare).any():
        met = {n.label: share for n in notices if (share := best_containment(n, hashes))}
    return (len(hashes), len(every), int(every.min()) if len(every) else None,
            int(every.max()) if len(every) else None, ",".join(sorted(places)),
            ",".join(sorted({*places, *met})), 1.0 if places else max(met.values(), default=0.0))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """License labels of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row:
    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of phrases, counted in
    words from 0); ``base_labels`` from phrases; ``labels`` with those of notices as well;
    ``score``, 1 for a phrase, else the best containment found. A text without words, null
    included, has no places, empty labels and score 0.
    """
    docs = docs.select("doc_id", "text")
    wanted = np.unique(np.concatenate([word_hashes(text) for text in notices.values()]))

    def count(texts: Iterable[bytes | None]) -> dict[str, list]:
        totals: Counter = Counter()
        rows = 0
        for text in texts:
            hashes = find_words(text, LETTER_OR_DIGIT).hashes
            totals.update(hashes[np.isin(hashes, wanted)].tolist())
            rows += 1
        found = [(int(np.uint64(w).astype(np.int64)), n) for w, n in totals.items()]
        return {"counts": [found] + [[]] * (rows - 1)} if rows else {"counts": []}

    counts = add_text_columns(docs.select("text"), count, "counts array<struct<word: long, n: long>>")
    totals = counts.select(F.inline("counts")).groupBy("word").agg(F.sum("n").alias("n")).collect()
    ordered = order_notices(notices, {r["word"] % (1 << 64): r["n"] for r in totals})
    rare = np.unique(np.concatenate([n.words[:len(n.words) - n.needed + 1] for n in ordered]))
    hashed = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")

    def scan(texts: Iterable[bytes | None]) -> dict[str, list]:
        rows = [scan_text(text, hashed, ordered, rare) for text in texts]
        return dict(zip(names, zip(*rows, strict=True), strict=True))

    return add_text_columns(docs, scan, "n_words long, n_base long, first_word long, last_word long, "
                                        "base_labels string, labels string, score double")


def license_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every landed document."""
    return scan_licenses(read_documents(spark, sf_dir), PHRASES, NOTICES)
