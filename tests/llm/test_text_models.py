"""Words, quality rules, toxicity, language models, languages, licenses and URLs on small texts made up here."""

import re

import numpy as np
import pytest

from wattgrid.llm import brown, languages, licenses, quality, toxicity, urls
from wattgrid.llm import words as w

TEXTS = ["", " ", "One", "a b c a b c\n\nA b\na b\nA b\n", "éé  x\t#$ y\v z", "ab " * 30, None]
ODD = [(1, None, "x"), (1, "", "x"), (2, "!!", "x"), (None, "The cat sat. You idiot! Fine day.", "x"),
       (3, "The cat sat. You idiot! Fine day.", "x"), (3, "The cat sat. You idiot! Fine day.", "x"), (4, "ß " * 70_000, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a long one, repeated rows, and a column that results use as well."""
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def test_words_match_a_regular_expression_across_blocks(monkeypatch):
    monkeypatch.setattr(w, "BLOCK_BYTES", 7)
    for text in filter(None, [*TEXTS, "a" * 40 + " b", "x yyy zzzzzzzzzz yyy x"]):
        data = text.encode()
        found = w.find_words(data)
        expected = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert [data[a:b].decode() for a, b in zip(found.starts, found.ends)] == expected
        assert len(set(found.hashes.tolist())) == len({x.lower() for x in expected})


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", TEXTS)
def test_quality_counts_match_a_plain_reading(text):
    assert quality.count_text(text and text.encode())[:5] == _counts(text)


def test_label_model_finds_the_reliable_rules():
    rng = np.random.default_rng(5)
    good = rng.random(4000) < 0.8
    right = rng.random((4000, 4)) < np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where(right, np.where(good, 1, -1)[:, None], np.where(good, -1, 1)[:, None])
    chance, share = quality.fit_label_model(votes, np.ones(len(votes)))
    assert abs(share - 0.8) < 0.05
    assert np.mean((quality.posterior(votes, chance, share) >= 0.5) == good) > 0.93
    assert chance[0, 0, 0] > chance[0, 3, 0]


def test_quality_of_odd_rows(odd):
    rows = quality.judge_quality(odd).collect()
    assert len(rows) == len(ODD) and all(r.base_failed and not r.kept for r in rows)
    assert quality.judge_quality(odd.limit(0)).isEmpty()


def test_toxicity_learns_from_documents_and_finds_the_sentence(spark, odd):
    # made-up texts; "idiot" and "scum" stand for toxic words
    texts = [(i, f"Calm words {i} here. " + ("You idiot scum! " if i % 4 == 0 else "") + "More calm words.") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 150"))
    held_out = toxicity.score_toxicity(docs.where("doc_id >= 150"), model).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held_out)
    assert {s for r in held_out for s in r.offending} == {"You idiot scum!"}
    rows = toxicity.score_toxicity(odd, model).collect()
    assert [r.predicted for r in rows] == [0, 0, 0, 1, 1, 1, 0]
    assert toxicity.keep_clean(odd, model).columns == odd.columns
    assert toxicity.keep_clean(odd, model).count() == 4
    untrained = toxicity.train_toxicity(docs, labels.where("toxic is null"))
    assert toxicity.score_toxicity(docs, untrained).where("predicted = 1").isEmpty()


def test_word_scores_match_counts_and_classes_help(spark, monkeypatch):
    monkeypatch.setattr(brown, "HELD_SHARE", 0.02)  # so that some counts come through the join
    texts = [(i, "der die und " * 3 + f"w{i % 7}" if i % 2 else "the of and " * 3 + f"v{i % 7}") for i in range(60)]
    docs = spark.createDataFrame([*texts, (60, None), (61, "unseen"), (61, "unseen")], "doc_id long, text string")
    training = docs.where("doc_id < 50")
    counts = brown.count_words(training)
    scores = brown.score_texts(docs, brown.train_brown(training, counts), counts).collect()
    tokens = [t for i, x in texts if i < 50 for t in [*x.split(), None]]
    n, v = len(tokens), len(set(tokens))
    assert len(scores) == 63
    for r in scores:
        text = dict(texts).get(r.doc_id, "unseen" if r.doc_id == 61 else "")
        own = [*text.split(), None]
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in tokens for t in own))
        expected = sum(np.log10((tokens.count(t) + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert r.base_score == pytest.approx(expected)
    held_out = [r for r in scores if 50 <= r.doc_id < 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_character_models_are_probabilities():
    grams, counts = languages.text_grams("the cat and the hat and that".encode())
    levels, floor = languages.build_levels(grams, counts[:, None].astype(float))
    context = grams[3] >> np.uint64(16) << np.uint64(16)
    letters = np.unique(grams & np.uint64(0xFFFF))
    logs = languages.gram_logs(levels, floor, context | letters, languages.ORDER)
    assert np.exp(logs).sum() == pytest.approx(1 - np.exp(logs.min()) * 0, abs=0.15)
    assert np.exp(logs).sum() <= 1 + 1e-9


def test_languages_of_held_out_and_odd_texts(spark, odd):
    words = {"xx": ["kala", "maku", "tilo"], "yy": ["strong", "thrift", "branch"]}
    rows = [(i, " ".join(words[x][(i + k) % 3] for k in range(9)), x) for i in range(80) for x in words]
    docs = spark.createDataFrame([*rows, (99, "kala", None)], "doc_id long, text string, lang string")
    models = languages.train_languages(docs.where("doc_id < 60"))
    found = languages.identify_languages(docs.where("doc_id between 60 and 79"), models)
    assert {r.lang_pred for r in found.collect()} == {"xx", "yy"}
    assert found.where("score < 0.5").isEmpty()
    assert [r.lang_pred == "und" for r in languages.identify_languages(odd, models).collect()] == [True] * 3 + [False] * 4


def test_license_windows_match_every_window_compared(spark):
    notices = licenses.order_notices(licenses.NOTICES, {})
    rng = np.random.default_rng(3)
    pool = np.concatenate([licenses.word_hashes(t) for t in licenses.NOTICES.values()])
    for _ in range(200):
        text = rng.choice(pool, rng.integers(0, 40))
        notice = notices[rng.integers(len(notices))]
        at = rng.integers(len(text) + 1)
        text = np.concatenate([text[:at], rng.permutation(notice.words)[:notice.needed + rng.integers(-1, 2)], text[at:]])
        windows = [text[i:i + notice.width] for i in range(max(len(text) - notice.width, 0) + 1)]
        best = max(len(np.intersect1d(x, notice.words)) for x in windows)
        expected = best / len(notice.words) if best >= notice.needed else 0
        assert licenses.best_containment(notice, text) == expected


def test_licenses_of_small_and_odd_texts(spark, odd):
    docs = spark.createDataFrame([(1, "x Released under the MIT License. mit license"), (2, "licensed under CC BY-NC 4.0")],
                                 "doc_id long, text string")
    one, two = licenses.scan_licenses(docs, licenses.PHRASES, licenses.NOTICES).collect()
    assert (one.n_base, one.first_word, one.last_word, one.base_labels, one.labels) == (2, 4, 6, "mit", "mit,mit-notice")
    assert two.labels == "cc-by,cc-by-nc-4.0"
    rows = licenses.scan_licenses(odd, licenses.PHRASES, licenses.NOTICES).collect()
    assert {(r.n_base, r.first_word, r.labels, r.score) for r in rows} == {(0, None, "", 0.0)}


def test_longest_url_rule_wins(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "a.net/en/x/": "block", "org/fr/": "allow"}
    cases = {"http://A.net/en/1": ("a.net/en/", "allow"), "http://b.A.net/en/x/y?q=/": ("a.net/en/x/", "block"),
             "http://a.net/en": ("net/", "block"), "http://a.net": (None, "allow"), "https://ba.net/en/": ("net/", "block"),
             "s://x.org/fr/": ("org/fr/", "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://": (None, "allow")}
    pages = spark.createDataFrame([(u, i, "x") for i, u in enumerate(cases)], "url string, page_id long, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    with pytest.raises(ValueError):
        urls.build_trie({"a.net/en": "allow"})
