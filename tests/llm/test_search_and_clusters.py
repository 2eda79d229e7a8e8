"""Lexical search, centroid clusters and exact duplicates against plain versions in Python."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bondlens.llm import exact_dedup, lexical_search, vector_clusters


def plain_ranking(docs, items, most):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    want = []
    for name, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        want += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return want


@pytest.mark.parametrize("block_bytes, leaves", [(lexical_search.BLOCK_BYTES, lexical_search.LEAVES), (300, 5)])
def test_search_finds_the_best_documents(spark, docs, made, no_docs, monkeypatch, block_bytes, leaves):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "LEAVES", leaves)
    source, chance = dict(made), random.Random(3)
    items = [(f"q{k}", " ".join(chance.choices(source[51].split(), k=chance.randint(1, 30)))) for k in range(30)]
    items += [("a", "ONE, two! one"), ("b", "日本語"), ("c", None), ("d", "..."), ("e", "notinanydocument"), (None, "o'clock"), ("f", source[24])]
    queries = spark.createDataFrame([*items, items[0]], "item_id string, text string").withColumn("rank", F.lit("x"))
    got = lexical_search.best_documents(docs, queries, most=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_ranking(made, items, 4), key=repr)
    assert lexical_search.best_documents(no_docs, queries).count() == 0
    assert lexical_search.best_documents(docs, queries.limit(0)).count() == 0


def test_most_documents_are_skipped_in_batches(monkeypatch):
    """Once good documents are known, nodes without a query's rare terms are never opened."""
    np = lexical_search.np
    opened, add = [], lexical_search.Best.add
    monkeypatch.setattr(lexical_search.Best, "add", lambda self, q, scores, ids: opened.append(len(ids)) or add(self, q, scores, ids))
    tree = lexical_search.query_tree([(np.array([k]), np.array([10])) for k in range(16)])
    best = lexical_search.Best(16, 1)
    owner = np.arange(512)
    for shares in (np.full(512, 9), np.full(512, 3)):
        lexical_search.search(tree, owner, owner % 64, shares, owner, best)
    assert best.scores[:, 0].tolist() == [90] * 16 and best.ids[:, 0].tolist() == list(range(16))
    assert sum(opened) == 16 * 8  # of 2 * 16 * 512 pairs


def plain_clusters(vectors, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]
    centres = [v for _, v in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (far(v, centres[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v), []).append(v)
        centres = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else old for n, old in enumerate(centres)]
    rows = [(i, nearest(v), v) for i, v in kept]
    rows = [(i, c, far(v, centres[c])) for i, c, v in rows]
    inertia = Counter()
    for _, c, d in rows:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in rows]


def test_clusters_equal_plain_ones(spark):
    chance = random.Random(4)
    spots = [[chance.gauss(0, 0.5) for _ in range(64)] for _ in range(6)]
    vectors = [(i, [x + chance.gauss(0, 0.1) for x in chance.choice(spots)]) for i in range(300)]
    same = vectors[7][1]
    vectors += [(300 + k, same) for k in range(20)] + [vectors[3], (None, same), (400, None), (401, []), (402, same[:63]), (403, [None, *same[1:]])]
    vectors += [(404, [math.nan, *same[1:]]), (405, [math.inf, *same[1:]]), (406, [9000.0] * 64), (407, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster string").repartition(3)
    for source, given in ((table, vectors), (table.where("vec_id < 5"), [r for r in vectors if r[0] is not None and r[0] < 5])):
        got = vector_clusters.cluster_vectors(source)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_clusters(given, 16, 3), key=repr)
    assert vector_clusters.cluster_vectors(table.limit(0)).count() == 0


def plain_copies(rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i))
    return [(i, min(groups[bare(t)])[2], len(groups[bare(t)]), hashlib.sha256(bare(t).encode()).hexdigest()) for i, t in rows]


@pytest.mark.parametrize("hot", [exact_dedup.HOT, 2])
def test_copies_are_found_over_several_runs(spark, docs, made, no_docs, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(exact_dedup, "HOT", hot)
    folder, memory = f"{tmp_path}/documents.parquet", f"{tmp_path}/memory"
    weak = lambda text: F.pmod(F.length(text), F.lit(7)).cast("string")  # many texts for one digest
    no_docs.write.parquet(folder)
    assert exact_dedup.exact_duplicates(spark, folder, memory).count() == 0
    for part in (F.col("doc_id") < 30, (F.col("doc_id") >= 30) | F.col("doc_id").isNull()):
        docs.where(part).write.mode("append").parquet(folder)
        rows = [tuple(r) for r in spark.read.parquet(folder).select("doc_id", "text").collect()]
        for digest, place in ((exact_dedup.sha256, memory), (weak, f"{memory}-weak")):
            got = exact_dedup.exact_duplicates(spark, folder, place, digest=digest).collect()
            assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == sorted(plain_copies(rows), key=repr)
            assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
            assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert len(rows) == len(made)
