"""Near copies, repeated lines, benchmark leaks, groups and pieces on small texts made up here."""

import itertools
import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattgrid.llm import decontamination, groups, lines, near_copies, pieces

RNG = np.random.default_rng(11)
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "ble", "dra", "fo"]


def _words(n):
    return ["".join(RNG.choice(SYLLABLES, 3)) for _ in range(n)]


def _bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def test_signatures_agree_as_often_as_bags_are_similar():
    items = RNG.integers(0, 2**63, 80).astype(np.uint64)
    differences = []
    for _ in range(200):
        a = RNG.integers(0, 7, 80)
        b = np.where(RNG.random(80) < 0.7, a, RNG.integers(0, 7, 80))
        both = near_copies.bag_signatures(np.concatenate([items[a > 0], items[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]),
                                          np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()]))
        differences.append((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(differences)) < 0.012


def test_near_copies_match_all_pairs_compared(spark):
    texts = []
    for _ in range(12):
        base = _words(120)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 9):
            changed = list(base)
            for at in RNG.integers(0, 120, edits):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    texts += ["", None, "", "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = _bag(texts[i] or ""), _bag(texts[j] or "")
        if texts[i] == texts[j] or (a and b and (a & b).total() >= 0.8 * (a | b).total()):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    found = {r.doc_id: r.class_id for r in near_copies.find_near_copies(docs).collect()}
    assert [found[i] for i in range(len(texts))] == root
    kept = near_copies.drop_near_copies(docs.union(docs.limit(3)).withColumn("node", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == ["doc_id", "text", "node"]


def test_texts_are_dealt_out_once_to_drop_near_copies(spark):
    docs = spark.createDataFrame([(i, " ".join(_words(9))) for i in range(4)], "doc_id long, text string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = near_copies.drop_near_copies(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    after_join = plan[plan.index("Window"):plan.index("SortMergeJoin")]
    assert "Exchange" not in after_join


def test_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in groups.connected_groups(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    assert groups.connected_groups(links.limit(0)).isEmpty()


def test_keys_of_the_same_nodes_are_compared_once(spark, monkeypatch):
    tables, store = [], groups.stored

    def recorded(df, name):
        tables.append((name, store(df, name)))
        return tables[-1][1]

    monkeypatch.setattr(groups, "stored", recorded)
    members = spark.createDataFrame([(n, k) for k in range(9) for n in (1, 2, 3)] + [(3, 9), (4, 9)], "node long, key long")
    found = groups.group_by_keys(members, lambda nodes: nodes.withColumn("content", F.col("node") % 2), F.expr("x = y"))
    assert {(r.node, r.root) for r in found.collect()} == {(1, 1), (3, 1)}
    assert next(t for name, t in tables if name == "candidates").count() == 5


def test_marks_tell_odd_numbers_of_elements(spark):
    rows = [(1, 5), (1, 5), (1, 70), (2, 5), (2, 5), (2, 5)]
    marks = groups.odd_marks(spark.createDataFrame(rows, "node long, element long"), 2).collect()
    assert {r.node: r.marks for r in marks} == {1: [0, 1 << 6], 2: [1 << 5, 0]}


def test_repeated_and_similar_lines_stay_once(spark):
    first, other, short = " ".join(_words(150)), " ".join(_words(20)), "so it is"
    similar = first.replace(first.split()[70], "changed", 1)
    rows = [(1, f"{first}\n\nyes\n{other}"), (2, f"{other.upper()}\nyes\n{similar}"), (3, first), (4, None), (5, ""),
            (6, f"{short}\n{short}"), (None, other)]
    docs = spark.createDataFrame([(i, "x", t) for i, t in rows], "doc_id long, line string, text string")
    got = lines.drop_repeated_lines(docs)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.columns == docs.columns and len(texts) == 7
    kept = "\n".join(t for t in texts.values() if t).split("\n")
    assert sum(x in (first, similar) for x in kept) == 1 and sum(x.lower() == other for x in kept) == 1
    assert texts[4] is None and texts[5] == "" and texts[6] == short and kept.count("yes") == 2
    assert lines.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_lines_of_any_length_are_found_with_a_tenth_of_their_words_changed(spark):
    pairs = []
    for n in (4, 10, 20, 30, 45, 60):
        for _ in range(40):
            line = _words(n)
            changed = list(line)
            for at in RNG.choice(n, max(n // 10, 1), replace=False):
                changed[at] = changed[at][:2] + "x" + changed[at][3:]
            pairs.append((" ".join(line), " ".join(changed)))
    limit = [max(len(a), len(b)) // 10 for a, b in pairs]
    assert all(sum(x != y for x, y in zip(a, b, strict=True)) <= most for (a, b), most in zip(pairs, limit, strict=True))
    docs = spark.createDataFrame([(i, t) for k in (0, 1) for i, t in enumerate((p[k] for p in pairs), k * len(pairs))],
                                 "doc_id long, text string")
    texts = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert all(texts[i] == a for i, (a, _) in enumerate(pairs))
    assert sum(texts[i + len(pairs)] == "" for i in range(len(pairs))) >= 0.99 * len(pairs)


def test_lines_with_other_punctuation_are_equal(spark):
    words = _words(12)
    # symbols between the words are made up for the test
    forms = [" ".join(words), ", ".join(words) + ".", " ".join(f"{x}#" for x in words), "\t".join(words), "  ".join(words)]
    docs = spark.createDataFrame([*enumerate(forms), (5, "* * * *"), (6, "- - - -"), (7, "* * * *")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert [texts[i] for i in range(8)] == [forms[0], "", "", "", "", "* * * *", "- - - -", ""]


def test_long_lines_without_spaces_stay_once(spark):
    line = "".join(chr(0x4E00 + k) for k in RNG.integers(0, 3000, 60))  # made up, in no language
    rows = [(1, line), (2, line), (3, line[:30] + "\u4e00" + line[31:]), (4, line[:5]), (5, line[:5])]
    texts = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts == {1: line, 2: "", 3: "", 4: line[:5], 5: line[:5]}


def test_clean_documents_stay_beside_leaks_with_their_identifier(spark, tmp_path):
    item, clean = " ".join(_words(30)), " ".join(_words(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item), (None, clean), (7, clean), (7, item), (8, None)], "doc_id long, text string")
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, clean), (7, clean), (8, None)}


def test_leaks_are_found_with_changed_and_added_words(spark):
    item, item2 = _words(40), _words(15)
    swapped = [x if k % 11 else "other" for k, x in enumerate(item)]
    rows = [(1, _words(30) + item + _words(9)), (2, _words(5) + swapped), (3, item[:20] + ["added"] + item[20:]),
            (4, _words(80)), (5, item[:12] + _words(40)), (6, item2), (6, item2)]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in rows] + [(7, None, "x"), (8, "", "x")],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(10, " ".join(item)), (20, " ".join(item2)), (30, None), (40, "too short")],
                                  "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()]
    assert sorted(found) == [(1, 10), (2, 10), (3, 10), (6, 20), (6, 20)]
    assert decontamination.find_leaks(docs, bench.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vocabulary():
    try:
        return pieces.load_vocabulary(pieces.default_model())
    except KeyError:
        pytest.skip("TOKENIZER_DIR is not set")


def test_pieces_decode_to_the_text_and_repeat(spark, vocabulary):
    texts = ["", " two  spaces ", "漢字 ▁ \U0001f600\n\n\tend", "x" * 3000, None, "plain words", "plain words"]
    docs = spark.createDataFrame([(min(i, 5), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    encoded = pieces.encode_documents(docs, vocabulary)
    rows = encoded.collect()
    assert [r.text for r in pieces.decode_documents(encoded, vocabulary).collect()] == texts
    assert all(r.lossless or r.pieces is None for r in rows) and rows[5].pieces == rows[6].pieces
    assert rows == pieces.encode_documents(docs, vocabulary).collect()


def test_segmentations_are_drawn_in_proportion(vocabulary):
    v = vocabulary
    logs = dict(zip(v.ids.tolist(), v.logs.tolist()))
    spelled = {v.flat[v.offsets[i]:v.offsets[i + 1]].tobytes(): i for i in logs}

    def ways(rest):
        if not rest:
            return {(): 0.0}
        return {(spelled[rest[:k]], *more): logs[spelled[rest[:k]]] + log for k in range(1, len(rest) + 1)
                if rest[:k] in spelled for more, log in ways(rest[k:]).items()}

    chances = {k: math.exp(x) for k, x in ways(b" then").items()}
    n = 20_000
    drawn = Counter(tuple(p.tolist()) for p in pieces.sample_pieces([b"then"] * n, np.arange(n), v))
    assert set(drawn) <= set(chances)
    for way, chance in chances.items():
        expected = chance / sum(chances.values())
        assert abs(drawn[way] / n - expected) < 5 * math.sqrt(expected / n) + 1e-3


def test_copies_of_a_line_carry_their_keys_once(spark):
    text = "\n".join([" ".join(_words(12))] * 3 + [" ".join(_words(12))])
    rows = lines.document_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)).collect()
    assert len(rows) == 8 and len({r.line for r in rows}) == 2
    assert sorted(len(r["keys"]) > 0 for r in rows) == [False] * 6 + [True] * 2


def test_lines_are_cut_and_compared_without_python_workers(spark, monkeypatch):
    monkeypatch.setattr(lines, "stored", lambda df, name: df)
    docs = spark.createDataFrame([(1, " ".join(_words(12)))], "doc_id long, text string")
    plan = lines.document_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Arrow" not in plan and "Python" not in plan


def test_simhash_has_the_bits_that_most_signs_have(spark):
    parts = ["".join(RNG.choice(list("abcdefgh"), n)) for n in (5, 7) for _ in range(20)]
    hashes = {r.c: r.h for r in spark.createDataFrame([(c,) for c in "abcdefgh"], "c string").select("c", F.xxhash64("c").alias("h")).collect()}
    found = spark.createDataFrame([(p,) for p in parts], "p string").select("p", lines.simhash(F.col("p")).alias("h")).collect()
    for part, value in found:
        votes = [sum(hashes[c] >> k & 1 for c in part) for k in range(64)]
        assert value % 2**64 == sum(1 << k for k in range(64) if 2 * votes[k] > len(part))


def test_encoding_a_batch_takes_little_memory():
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    words = (np.base_repr(k * 7919, 36).lower() for k in range(10**5, 10**5 + pieces.BATCH_BYTES // 6))  # no word recurs
    text = " ".join(words).encode()[:pieces.BATCH_BYTES]
    tracemalloc.start()
    pieces.sample_pieces([text], np.array([1]), vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
