"""URL filters: allow and block entries in a trie over reversed host labels and path segments.

An entry covers its host with all subdomains, and every path that begins with the entry's
path. When several entries cover a URL, the one with the longest host wins, then the one
with the longest path, so an exception is written by naming a deeper host or path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALLOW, BLOCK = "allow", "block"
#: A trie larger than this is refused: every task gets a copy.
MAX_ENTRIES = 1_000_000

#: Verdicts by host and path that hold for the landed pages.
PAGE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Sites known for advertising and spam, consulted where no page rule covers a URL.
SPAM_SITES = {"ads-track.example.org/": BLOCK, "cheap-pills.example.com/": BLOCK,
              "free-bets.example.com/": BLOCK, "spam-farm.example.org/": BLOCK}

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_HOST_END, _PATH_END = re.compile("[/?#]"), re.compile("[?#]")
_PATHS = object()


class Entry(NamedTuple):
    rule: str
    verdict: str


def build_trie(entries: dict[str, str]) -> dict:
    """Nested steps: host labels from the last to the first, then the path's segments.

    Entries read ``host/path/`` and end with a slash, so that a path covers whole segments.
    """
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"{len(entries)} entries; at most {MAX_ENTRIES} fit a trie that every task holds")
    root: dict = {}
    for rule, verdict in entries.items():
        if not rule.endswith("/") or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not an entry: {rule!r}: {verdict!r}")
        host, *segments = rule[:-1].split("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        for segment in segments:
            node = node.setdefault(segment, {})
        node[_PATHS] = Entry(rule, verdict)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both are empty for null and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(_LOWER), _PATH_END.split(rest[at:], maxsplit=1)[0]


def longest_match(trie: dict, host: str, path: str) -> Entry | None:
    """The entry with the longest host, then the longest path, that covers the URL."""
    by_host, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            by_host.append(node[_PATHS])
    segments = path.split("/")[1:-1]  # the last one isn't closed by a slash
    for node in reversed(by_host) if path.startswith("/") else ():
        best = node.get(_PATHS)
        for segment in segments:
            node = node.get(segment)
            if node is None:
                break
            best = node.get(_PATHS, best)
        if best:
            return best
    return None


def filter_urls(pages: DataFrame, rules: dict[str, str], otherwise: dict[str, str] | None = None) -> DataFrame:
    """Verdict on every page's URL.

    Takes ``page_id`` and ``url``; other columns are ignored. Returns a row for every row
    with ``host``, ``path``, the ``rule`` that covers the URL (or null) and the ``verdict``:
    the rule's, else that of the entries in ``otherwise``, else allow. A null or malformed
    URL has an empty host, which no entry covers.
    """
    tries = pages.sparkSession.sparkContext.broadcast((rules, otherwise or {}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = map(build_trie, tries.value)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                entry = longest_match(first, host, path)
                last = entry or longest_match(second, host, path)
                rows.append((host, path, entry and entry.rule, last.verdict if last else ALLOW))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, type=pa.string()) for c in columns)],
                names=["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        run, f"page_id {kind}, host string, path string, rule string, verdict string")


def url_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every landed page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), PAGE_RULES, SPAM_SITES)
