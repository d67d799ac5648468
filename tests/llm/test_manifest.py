"""The manifest, the filter audit and the quality score on made-up documents, against plain Python."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkfunnel.llm import filter_audit, manifest, quality

SCHEMA = "doc_id long, text string, lang string, rank long, digest string, failed string"
LABELS = "doc_id long, quality int, toxic int, part string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes):
    """All levels of a tree, from the leaves up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def others(levels, at):
    """Before and after digests on the way up from leaf ``at``."""
    path = []
    for level in levels[:-1]:
        low = at // 8 * 8
        path.append(("".join(level[low:at]), "".join(level[at + 1 : low + 8])))
        at //= 8
    return path


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: parts of 1, 8, 9 and 150 rows, nulls, a null language, empty and long texts, a repeated row."""
    rng = random.Random(5)
    langs = ["aa"] * 150 + ["b"] * 9 + ["é"] * 8 + ["z"] + [None] * 3
    rows = [(i, " ".join(rng.choices(["Ab", "cd", "$", "EF"], k=rng.randint(0, 30))), lang) for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "x " * 50_000, "b"), (1002, "x " * 50_000, "b"), (None, "no id", "b")]
    return [(*row, 7, "clash", "clash") for row in rows]


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_proofs_match_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    tree = manifest.build(docs.select("doc_id", "lang", leaf.alias("leaf")), "lang", ["doc_id"], "leaf")
    found = manifest.proofs(tree, tree.leaves, ["doc_id"]).withColumn("up", manifest.siblings(F.col("path")))
    found = found.withColumn("same", manifest.folded(F.col("path"), F.col("digest")) == F.col("root"))
    found = found.withColumn("other", manifest.folded(F.col("path"), F.lit(sha("changed"))) == F.col("root"))
    parts = {}
    for doc_id, text, lang, *_ in rows:
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(framed(doc_id) + framed(text))))
    names = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [grown([leaf for *_, leaf in sorted(parts[name])]) for name in names]
    top = grown([levels[-1][0] for levels in trees])
    expected = []
    for k, name in enumerate(names):
        for at, (has_id, doc_id, leaf) in enumerate(sorted(parts[name])):
            up = "".join(before + after for before, after in others(trees[k], at) + others(top, k))
            expected.append((doc_id if has_id else None, leaf, trees[k][-1][0], top[-1][0], up, True, False))
    got = [tuple(r) for r in found.select("doc_id", "digest", "subroot", "root", "up", "same", "other").collect()]
    key = lambda row: (row[0] or -1, *row[1:])
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_single_requests_and_small_trees(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    digests = docs.select("doc_id", "lang", F.sha2("text", 256).alias("leaf"))
    tree = manifest.build(digests.na.fill({"leaf": sha("")}), "lang", ["doc_id"], "leaf")
    asked = tree.leaves.where("doc_id in (3, 140, 167)")
    found = manifest.proofs(tree, asked, ["doc_id"]).withColumn("same", manifest.folded(F.col("path"), F.col("digest")) == F.col("root"))
    assert {(r.doc_id, r.same) for r in found.collect()} == {(3, True), (140, True), (167, True)}
    for n in (0, 1):
        tree = manifest.build(digests.where("doc_id = 3").limit(n), "lang", ["doc_id"], "leaf")
        got = manifest.proofs(tree, tree.leaves, ["doc_id"]).collect()
        assert [(r.digest == r.root == r.subroot, r.path) for r in got] == [(True, [])] * n


def plain_failures(docs):
    first, failed = {}, {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for number, (doc_id, text, *_) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[number] = {
            name
            for name, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": doc_id is not None and doc_id > first[text],
            }.items()
            if fails
        }
    return failed


def test_filter_steps_match_applying_every_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["É", "日本"]
    texts = [" ".join(rng.sample(words, rng.randint(80, 130)) + rng.choice([[], ["#"], ["BIG"] * 40])) for _ in range(40)]
    texts += [None, "", " \n", "a b " * 3000] + rng.choices(texts, k=30)
    docs = [(i, text, rng.choice(["en", "de", "", None]), 1, "clash", "clash") for i, text in enumerate(texts)]
    docs += [docs[3], (None, texts[3], "en", 1, "clash", "clash")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in range(0, 60)] + [(5, 1, 1, "clash")]
    good = {i for i, q, _, _ in labels if q == 1}
    toxic = {i for i, _, t, _ in labels if t == 1}
    counts = filter_audit.combinations(
        filter_audit.failures(spark.createDataFrame(docs, SCHEMA).repartition(3)), spark.createDataFrame(labels, LABELS)
    )
    failed = plain_failures(docs)
    expected = set()
    for part in {doc[2] or "" for doc in docs}:
        members = [i for i, doc in enumerate(docs) if (doc[2] or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                total[name] += len(gone)
                fails = [i for i in members if name in failed[i]]
                lost = [sum(docs[i][0] in kind for i in gone) for kind in (good, toxic)]
                steps.append((part, "".join(order), step, len(left), len(gone), len(fails) - len(gone), sum(len(failed[i]) == 1 for i in fails), *lost))
        expected |= {(*step, total[step[1][step[2] - 1]]) for step in steps}
    assert {tuple(row) for row in filter_audit.interactions(counts).collect()} == expected
    none = filter_audit.combinations(filter_audit.failures(spark.createDataFrame([], SCHEMA)), spark.createDataFrame([], LABELS))
    assert filter_audit.interactions(none).count() == 0


def test_shares_are_exact():
    # Two filters that remove 3 and 5 of 7: shares 2.5 and 4.5.
    assert filter_audit.shapley([0, 3, 5, 7]) == [Fraction(5, 2), Fraction(9, 2)]
    assert filter_audit.shapley([0, 4]) == [4]


@pytest.fixture(scope="module")
def judged():
    """Made-up texts, good prose and three kinds of junk, with their labels."""
    rng = random.Random(2)
    stem = lambda: "".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 8)))
    rows = []
    for i in range(600):
        text = [stem() for _ in range(rng.randint(5, 200))]
        kind = i % 4
        if kind == 1:
            text = [word.upper() + "!!" for word in text]
        elif kind == 2:
            text = [word + rng.choice(["###", "$$$"]) for word in text]
        elif kind == 3:
            text = [word for word in text[:20] for _ in range(6)]
        rows.append((i, " ".join(text) + ".", int(kind == 0)))
    return rows


def test_quality_is_right_on_texts_it_never_saw(spark, judged):
    odd = [(9001, None), (9002, ""), (9003, "\n \t"), (9004, "word " * 300_000), (9005, "日本語"), (9006, "$"), (9006, "$")]
    docs = [(i, text, "xx", 1, "clash", "clash") for i, text, _ in judged] + [(i, text, None, 1, "clash", "clash") for i, text in odd]
    docs = spark.createDataFrame(docs, SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, label, 0, "clash") for i, _, label in judged] + [(9001, None, None, "clash")], LABELS)
    scores = quality.score(docs, labels, F.col("doc_id") % 5 != 0).collect()
    assert sorted(r.doc_id for r in scores) == sorted([*range(600), *(i for i, _ in odd)])
    assert all(0 <= r.score <= 1 for r in scores)
    truth = {i: label for i, _, label in judged if i % 5 == 0}
    right = np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scores if r.doc_id in truth])
    assert right > 0.97
    again = quality.score(docs.repartition(7), labels, F.col("doc_id") % 5 != 0)
    assert sorted((r.doc_id, r.score) for r in again.collect()) == sorted((r.doc_id, r.score) for r in scores)
    assert {r.score for r in quality.score(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert quality.score(docs.limit(0), labels, F.lit(True)).count() == 0


def test_features_don_t_depend_on_the_batch(judged):
    import pyarrow as pa

    texts = [text for _, text, _ in judged[:40]] + [None, "", "a"]
    together = quality.features(pa.array(texts))
    alone = np.vstack([quality.features(pa.array([text], pa.string())) for text in texts])
    assert np.allclose(together, alone)
    assert not together[40:42].any()
