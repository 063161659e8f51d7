"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A text's possible segmentations form a lattice: places between bytes, joined by the pieces
that fit. Forward filtering sums the probability of all ways to reach each place; backward
sampling then draws one segmentation from the end, piece by piece, in proportion to those
sums. The draws come from a hash of the row's key, so the same row gets the same pieces on
any cluster and after any retry. Pieces hold spaces only in front, so the lattice falls
apart into words with their leading spaces; it is built once for equal words of a batch.

Vocabularies of merges rank their pieces but give them no probabilities. Pieces are taken
to follow Zipf's law over that rank. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, read_documents
from wattgrid.llm.words import EXACT, hash_spans, mix, running_sums

#: Bytes of texts whose lattice is built at once. It takes some 250 times as much memory at most.
BATCH_BYTES = 400_000
BATCH_ROWS = 1_000
_SPACE = 0x20
_FILTER_SHIFT = np.uint64(44)
_WORD_STEP, _DRAW_STEP = np.uint64(0xD1342543DE82EF95), np.uint64(0xA24BAED4963EE407)


class Vocabulary(NamedTuple):
    """Text pieces by sorted hash with ids and log probabilities; byte pieces; every piece's bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    logs: np.ndarray
    lengths: list[int]
    byte_ids: np.ndarray
    byte_log: float
    flat: np.ndarray
    offsets: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has a piece for every byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    contents, plain, byte_ids = [], [], np.full(256, -1)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            contents.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            contents.append(piece.replace("▁", " ").encode())
            if b" " not in contents[-1].lstrip(b" "):
                plain.append(i)
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no pieces for single bytes, so it can't encode every text")
    lengths = np.array([len(c) for c in contents])
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    flat = np.frombuffer(b"".join(contents), dtype=np.uint8)
    ids = np.array(sorted(plain, key=lambda i: (-model.get_score(i), i)))
    logs = -np.log(np.arange(1, len(ids) + 1) + 1.0) - np.log(np.log(len(ids) + 2.0))
    hashes = hash_spans(running_sums(flat, EXACT), offsets[ids], offsets[ids + 1])
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], ids[order], logs[order], np.unique(lengths[ids]).tolist(),
                      byte_ids, float(logs.min()), flat, offsets)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Lattice(NamedTuple):
    """Pieces sorted by the byte they end at: first piece of each byte, and each piece's summed chance."""

    first: np.ndarray
    chance: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


def build_lattice(raw: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Forward-filtered lattice of words that lie one after the other in ``raw``."""
    v, n = vocabulary, len(raw)
    word_ends = np.cumsum(lengths)
    word_starts = word_ends - lengths
    starts_at, ends_at = np.repeat(word_starts, lengths), np.repeat(word_ends, lengths)
    known = np.zeros(1 << 20, dtype=bool)
    known[v.hashes >> _FILTER_SHIFT] = True

    sums, places = running_sums(raw, EXACT), np.arange(n)
    opens = (raw & 0xC0) != 0x80
    character = np.cumsum(opens) - 1
    character_sizes = np.bincount(character, minlength=1) if n else np.zeros(0, np.int64)
    whole = np.zeros(len(character_sizes), dtype=bool)
    found = []
    for size in v.lengths:
        start = places[opens & (places + size <= ends_at)]
        hashes = hash_spans(sums, start, start + size)
        near = known[hashes >> _FILTER_SHIFT]
        start, hashes = start[near], hashes[near]
        at = np.minimum(np.searchsorted(v.hashes, hashes), len(v.hashes) - 1)
        right = v.hashes[at] == hashes
        start, at = start[right], at[right]
        found.append((start, start + size - 1, v.ids[at], v.logs[at]))
        whole[character[start[character_sizes[character[start]] == size]]] = True
    single = places[~whole[character]] if n else places
    found.append((single, single, v.byte_ids[raw[single]], np.full(len(single), v.byte_log)))
    starts, ends, ids, logs = map(np.concatenate, zip(*found, strict=True))

    depth = ends - starts_at[ends]
    order = np.lexsort((ends, depth))
    starts, ends, ids, logs, depth = starts[order], ends[order], ids[order], logs[order], depth[order]
    reached, chance = np.zeros(n + 1), np.empty(len(ends))
    inner = starts > starts_at[starts]
    bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1)) if len(depth) else np.zeros(1, np.int64)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        weight = logs[low:high] + np.where(inner[low:high], reached[starts[low:high] - 1], 0.0)
        heads = np.flatnonzero(np.diff(ends[low:high], prepend=-1))
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, high - low)))
        top = np.maximum.reduceat(weight, heads)
        share = np.exp(weight - top[group])
        total = np.add.reduceat(share, heads)
        reached[ends[low + heads]] = top + np.log(total)
        summed = np.cumsum(share / total[group])
        chance[low:high] = summed - np.concatenate([[0.0], summed[heads[1:] - 1]])[group]
    heads = np.flatnonzero(np.diff(ends, prepend=-1))
    chance[np.append(heads[1:], len(ends))[:len(heads)] - 1] = 2.0  # a byte's last piece takes what is left
    first = np.zeros(n, dtype=np.int64)
    first[ends[heads]] = heads
    return Lattice(first, chance, starts, ids)


def sample_pieces(texts: list[bytes], keys: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """A sampled segmentation of every text, each led by a space, as ids of its pieces."""
    raw = np.frombuffer(b"".join(b" " + text for text in texts), dtype=np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    text_starts = np.cumsum(sizes) - sizes
    opens = (raw == _SPACE) & np.append(True, raw[:-1] != _SPACE)
    opens[text_starts] = True
    starts = np.flatnonzero(opens)
    lengths = np.diff(np.append(starts, len(raw)))
    text = np.searchsorted(text_starts, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, text_starts)[text]

    _, example, word = np.unique(hash_spans(running_sums(raw, EXACT), starts, starts + lengths),
                                 return_index=True, return_inverse=True)
    distinct = lengths[example]
    lattice = build_lattice(raw[spread(starts[example], distinct)], distinct, vocabulary)
    word_ends = np.cumsum(distinct)

    seeds = mix(keys.astype(np.int64).view(np.uint64))[text] + number.astype(np.uint64) * _WORD_STEP
    left, place = np.arange(len(starts)), word_ends[word] - 1
    begins = (word_ends - distinct)[word]
    drawn, owners = [], []
    while len(left):
        draw = (mix(seeds[left] + np.array([len(drawn)], np.uint64) * _DRAW_STEP) >> np.uint64(11)) * 2.0 ** -53
        piece = lattice.first[place]
        above = np.flatnonzero(lattice.chance[piece] <= draw)
        while len(above):
            piece[above] += 1
            above = above[lattice.chance[piece[above]] <= draw[above]]
        drawn.append(lattice.ids[piece])
        owners.append(left)
        place = lattice.starts[piece] - 1
        more = place >= begins
        left, place, begins = left[more], place[more], begins[more]

    counts = np.bincount(np.concatenate(owners), minlength=len(starts))
    last = np.cumsum(counts) - 1
    pieces = np.empty(counts.sum(), dtype=np.int32)
    for step, (ids, owner) in enumerate(zip(drawn, owners, strict=True)):
        pieces[last[owner] - step] = ids
    return np.split(pieces, np.cumsum(np.bincount(text, counts, len(texts)).astype(np.int64))[:-1])


def join_pieces(pieces: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The text that the pieces spell, without the space that leads every encoded text."""
    starts = vocabulary.offsets[pieces]
    return vocabulary.flat[spread(starts, vocabulary.offsets[pieces + 1] - starts)][1:].tobytes()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sampled pieces of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row
    with ``pieces`` (ids), ``n_pieces`` and ``lossless``: whether they spell the text again.
    A null text has null pieces; an empty one has the leading space only. Repeated rows get
    the same pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: Iterable[bytes | None], keys: np.ndarray) -> dict[str, list]:
        v = shared.value
        pieces: list[np.ndarray | None] = []
        lossless: list[bool | None] = []
        held: list[tuple[int, bytes]] = []

        def encode() -> None:
            if held:
                found = sample_pieces([text for _, text in held], keys[[row for row, _ in held]], v)
                for (row, text), ids in zip(held, found, strict=True):
                    pieces[row], lossless[row] = ids, join_pieces(ids, v) == text
                held.clear()

        size = 0
        for row, text in enumerate(texts):
            pieces.append(None)
            lossless.append(None)
            if text is not None:
                held.append((row, text))
                size += len(text)
            if size >= BATCH_BYTES:
                encode()
                size = 0
        encode()
        return {"pieces": pieces, "n_pieces": [None if p is None else len(p) for p in pieces], "lossless": lossless}

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("_key"))
    return add_text_columns(keyed, compute, "pieces array<int>, n_pieces int, lossless boolean", "_key", BATCH_ROWS)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``text`` of documents from their ``pieces``; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.as_py() is None else join_pieces(np.array(ids.as_py(), dtype=np.int64), shared.value)
                     for ids in batch.column("pieces")]
            text = pa.array(texts, type=pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text], names=["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled pieces of every landed document, checked to decode to its text."""
    return encode_documents(read_documents(spark, sf_dir), load_vocabulary(model_file or default_model()))
