"""Similarity joins against comparing all pairs of small made-up tables."""

import random

import numpy as np

from tidewire.llm import components, ngram_join, vector_join


def _groups(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    out = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in out:
                out[x] = start
                stack += [y for y in nodes if y not in out and linked(x, y)]
    return out


def test_components(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(90)]
    near = {frozenset(p) for p in pairs}
    want = _groups({x for p in pairs for x in p if p[0] != p[1]}, lambda a, b: frozenset((a, b)) in near)
    got = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def test_ngram_groups(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(4)]
    texts = []
    for i in range(60):  # copies with up to three words changed
        words = list(base[i % 4])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"n{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), "one two", "One  TWO", "", None, "x"]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for i, t in enumerate(texts)}
    want = _groups(set(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part in (4000, 7):  # whole clusters, and clusters cut into parts
        monkeypatch.setattr(ngram_join, "CLUSTER_PART", part)
        got = ngram_join.group_similar(docs).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
            i: (len(sets[i]), want[i]) for i in sets}
    assert ngram_join.group_similar(odd_docs).count() == odd_docs.count()
    assert ngram_join.group_similar(no_docs).count() == 0


def test_only_repeated_ngrams_are_kept(spark):
    """However many n-grams there are, those of one document only are told from the others."""
    unlike = [(i, " ".join(f"w{i}x{k}" for k in range(3000))) for i in range(100)]
    docs = spark.createDataFrame(unlike + [(200, unlike[7][1] + " end")], "doc_id long, text string")
    got = ngram_join.repeated_grams(docs, 4, 85).collect()
    assert {(r["doc_id"], r["times"]) for r in got} == {(7, 2), (200, 2)}
    assert 700 < len({r["gram"] for r in got}) < 1100 and len(got) == 2 * len({r["gram"] for r in got})


def test_sets_are_filtered_before_they_move(spark):
    sets, wanted = spark.range(-500, 20_000).toDF("node"), spark.range(-500, 20_000, 100).toDF("node")
    kept = {r["node"] for r in ngram_join.may_be_in(sets, "node", wanted).where("maybe").collect()}
    assert set(range(-500, 20_000, 100)) <= kept and len(kept) < 300


def test_vector_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(6, 12))
    rows = [(i, (centre[i % 6] + rng.normal(size=12) * 0.25).tolist()) for i in range(90)]
    rows += [(90, rows[0][1]), (91, None), (92, [0.0] * 12), (93, [float("nan")] * 12), (94, [None] + [1.0] * 11), (95, [1.0]),
             (96, [2.0])]
    valid = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 91 or i > 94}
    linked = lambda a, b: (a != b and a in valid and b in valid and len(valid[a]) == len(valid[b])
                           and valid[a] @ valid[b] >= 0.9)
    ids = {i for i, _ in rows}
    group = _groups(ids, linked)
    want = {i: (sum(linked(i, j) for j in ids), group[i], group[i] == i) for i in ids}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for part in (12_000, 20):
        monkeypatch.setattr(vector_join, "PART", part)
        got = vector_join.link_vectors(vectors).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    assert vector_join.link_vectors(vectors.where("vec_id < 0")).count() == 0
