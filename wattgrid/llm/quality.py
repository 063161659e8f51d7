"""Quality rules as weak supervision: rules vote or abstain, and a label model weighs the votes.

Every rule looks at counts of one text and votes good (1), bad (-1) or abstains (0). How
far each rule can be trusted is not set by hand: expectation-maximisation estimates how
reliable every rule is and the share of good documents from how the rules agree. A
document's quality is its posterior probability of being good under that model.

The model is fitted on the number of documents with each combination of votes, at most
3 to the number of rules, so what reaches Spark's driver is bounded for any input.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.texts import add_text_columns, read_documents, stored
from wattgrid.llm.words import EXACT, NOT_SPACE, find_words, shingle_hashes, span_hashes

MIN_WORDS = 50
MAX_REPEATED = 0.5
KEEP_FROM = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_LETTER = _UPPER | np.isin(np.arange(256), range(0x61, 0x7B)) | (np.arange(256) >= 0xC0)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_letters long, n_upper long")


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts that the rules look at, in the order of ``COUNTS``; no text has none of anything."""
    text = text or b""
    raw = np.frombuffer(text, dtype=np.uint8)
    words = find_words(text, NOT_SPACE, EXACT)
    n = len(words.hashes)
    in_words = int(np.count_nonzero(_STARTS_CHARACTER[raw] & NOT_SPACE[raw]))

    repeated = np.zeros(n, dtype=bool)
    if n >= 3:
        windows = shingle_hashes(words.hashes, 3)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            repeated[again + k] = True

    ends = np.append(np.flatnonzero(raw == 0x0A), len(raw))
    starts = np.concatenate([[0], ends[:-1] + 1])
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    lines = span_hashes(raw, starts, ends, EXACT)
    return (n, in_words, int(np.count_nonzero(_SYMBOLS[raw])), len(lines) - len(np.unique(lines)),
            int(np.count_nonzero(repeated)), len(lines), int(np.count_nonzero(_LETTER[raw])),
            int(np.count_nonzero(_UPPER[raw])))


def _counts(texts: Iterable[bytes | None]) -> dict[str, list]:
    names = [part.split()[0] for part in COUNTS.split(", ")]
    return dict(zip(names, zip(*map(count_text, texts), strict=True), strict=True))


def _vote(bad: F.Column, good: F.Column) -> F.Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, F.Column]:
    """Each rule's vote over the columns of ``COUNTS``; texts without words get only the first one's."""
    words, chars = F.col("n_words"), F.col("word_chars")

    def share(part: str, of: F.Column) -> F.Column:
        return F.try_divide(F.col(part), of)

    length, symbols = share("word_chars", words), share("n_symbols", words)
    lines, repeats = share("n_dup_lines", F.col("n_lines")), share("n_repeat_words", words)
    letters, upper = share("n_letters", chars), share("n_upper", F.col("n_letters"))
    return {
        "enough_words": _vote(words < MIN_WORDS, words >= 2 * MIN_WORDS),
        "word_length": _vote((length < 2.5) | (length > 15), length.between(3, 10)),
        "few_symbols": _vote(symbols > 0.1, symbols < 0.02),
        "new_lines": _vote(lines > 0.3, lines < 0.05),
        "new_words": _vote(repeats > 0.3, repeats < 0.1),
        "mostly_letters": _vote(letters < 0.85, letters > 0.92),
        "normal_case": _vote(upper > 0.4, upper < 0.15),
    }


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, float]:
    """Reliability of every rule and the share of good documents, by expectation-maximisation.

    ``votes`` has a row for each combination of votes and ``counts`` the documents with it.
    The first result holds, for each class (bad, good) and rule, the probabilities of the
    votes -1, 0 and 1, so a rule may be sharp on one class and say little on the other.
    Rules start out mostly right, which fixes which class is the good one, and a bad vote
    never counts in a document's favour. Without documents the start values stay.
    """
    start = np.array([[0.5, 0.1, 0.4], [0.05, 0.1, 0.85]])
    chance, good = np.repeat(start[:, None, :], votes.shape[1], axis=1), 0.8
    if not len(votes):
        return chance, good
    cast = votes[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        p = posterior(votes, chance, good)
        classes = np.stack([1 - p, p]) * counts
        seen = np.einsum("cn,nrv->crv", classes, cast) + start[:, None, :]
        updated = seen / seen.sum(2, keepdims=True)
        updated[1, :, 0] = np.minimum(updated[1, :, 0], updated[0, :, 0])
        updated /= updated.sum(2, keepdims=True)
        good = float(np.clip(classes[1].sum() / counts.sum(), 0.01, 0.99))
        done = np.abs(updated - chance).max() < 1e-7
        chance = updated
        if done:
            break
    return chance, good


def vote_weights(chance: np.ndarray) -> np.ndarray:
    """What the votes -1, 0 and 1 of each rule add to the log odds of being good; abstaining adds nothing."""
    weights = np.log(chance[1] / chance[0])
    weights[:, 1] = 0
    return weights


def posterior(votes: np.ndarray, chance: np.ndarray, good: float) -> np.ndarray:
    """Probability of being good for every combination of votes."""
    weights = vote_weights(chance)
    odds = np.log(good / (1 - good)) + (votes == -1) @ weights[:, 0] + (votes == 1) @ weights[:, 2]
    return 1 / (1 + np.exp(-odds))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, votes and quality of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row,
    with the counts, ``base_failed`` (too short, or mostly repeated wording), ``votes``,
    ``quality`` (posterior probability of being good) and ``kept``. A null or empty text
    counts as no words and so fails; repeated rows are judged alike; no rows give no rows.
    """
    rules = rule_votes()
    judged = stored(add_text_columns(docs.select("doc_id", "text"), _counts, COUNTS), "text-counts")
    judged = judged.withColumn("votes", F.array(*rules.values()))
    patterns = judged.groupBy("votes").count().collect()
    votes = np.array([r["votes"] for r in patterns], dtype=float).reshape(-1, len(rules))
    chance, good = fit_label_model(votes, np.array([r["count"] for r in patterns], dtype=float))

    odds = F.lit(float(np.log(good / (1 - good))))
    for k, (bad_vote, _, good_vote) in enumerate(vote_weights(chance).tolist()):
        odds = odds + F.when(F.col("votes")[k] == -1, bad_vote).when(F.col("votes")[k] == 1, good_vote).otherwise(0)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict of every landed document, with the counts behind it."""
    return judge_quality(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality", "votes")
