import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fxloom.llm import block_names, components, shingle_join, vector_join
from fxloom.llm.words import WordHasher

from .rows import documents, odd_documents, text


def folded(value):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")


@pytest.mark.parametrize("block_bytes", [7, 16384])
def test_exact_duplicates_match_grouping_by_text(spark, block_bytes):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[folded(row.text)].append(row.doc_id)
    want = sorted((i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    found = block_names.exact_duplicates(docs, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def groups_of(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def shingles(value):
    words = (value or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} - {()}
    return {tuple(words[k: k + 5]) for k in range(len(words) - 4)}


def test_sets_with_many_common_shingles_meet_once(spark):
    # 12 sets of different groups; each holds 30 common shingles but for every seventh or so, after one of its own.
    rows = []
    for node in range(12):
        held = [100 + node] + [1000 + g for g in range(30) if (g + node) % 7]
        rows += [(gram, 5, pos, node, 400, node) for pos, gram in enumerate(held)]
    table = spark.createDataFrame(rows, "gram long, band int, pos int, node long, size long, group long")
    met = [tuple(r) for r in shingle_join._meetings(shingle_join._with_earlier(table), 75).collect()]
    assert sorted(met) == [(b, a) for b in range(12) for a in range(b)]


def test_near_duplicates_match_comparing_all_pairs(spark):
    rows = [(r.doc_id, r.text) for r in odd_documents(spark).collect()][:-1]
    for k in range(40):  # chains of edits around the similarity limit, and copies that share one passage
        words = text(100 + k // 8, 80).split()
        for at in range(0, 3 * (k % 8), 3):
            words[at * 3 % 80] = f"edit{k}"
        rows.append((100 + k, " ".join(words) + " " + text(7, 20)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = groups_of(sets, links)
    found = shingle_join.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), groups[i]) for i in sets}
    assert len(links) > 20 and len(set(groups.values())) > 10


def test_regular_long_words_stay_apart():
    # Made-up words in which every pattern of a power of two bytes is mirrored: plain polynomial sums mix them up.
    pattern = ["ab"[bin(i).count("1") % 2] for i in range(2048)]
    column = pa.array(["".join(pattern), "".join(pattern).translate(str.maketrans("ab", "ba"))])
    values, _ = WordHasher().column(column)
    assert values[0] != values[1]


def test_families_of_edited_copies_match_comparing_all_pairs(spark):
    # Copies with more and more edits: the most edited are similar to the least edited only, or to none.
    rng = random.Random(9)
    base = text(50, 150).split()
    rows = [(0, text(51, 150)), (1, " ".join(base))]
    for k in range(2, 90):
        words = list(base)
        for _ in range(k % 9):
            words[rng.randrange(150)] = f"edit{k}x{rng.random()}"
        rows.append((k, " ".join(words[: 150 - k % 4 * 10])))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = shingle_join.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(sets, links)
    assert len(links) > 400 and len(set(groups_of(sets, links).values())) > 5


def test_bitmaps_of_any_lengths_are_compared_on_the_same_bits(spark):
    # Each short bitmap is the long one with all its parts laid over each other.
    rng = np.random.default_rng(1)
    rows = []
    for longer in (2, 4, 8):
        long = rng.integers(-2**62, 2**62, 4 * longer)
        short = np.bitwise_xor.reduce(long.reshape(longer, 4), axis=0)
        rows += [(long.tolist(), short.tolist()), (short.tolist(), long.tolist())]
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>")
    found = pairs.select(shingle_join._folded("a", "b").alias("a"), shingle_join._folded("b", "a").alias("b")).collect()
    assert all(r.a == r.b for r in found)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 130)}
    assert {r.node: r.component for r in found} == want


def test_near_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + rng.normal(size=16) * 0.09).tolist(), i % 2) for i in range(90)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0),
             (205, rows[0][1], None), (206, [1.0, None], 0), (207, [1.0, 2.0], 0), (208, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: (np.array(v), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(good, 2) if good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0])
             and good[a][0] @ good[b][0] / np.linalg.norm(good[a][0]) / np.linalg.norm(good[b][0]) >= 0.98]
    groups = groups_of([r[0] for r in rows], links)
    want = {i: (sum(i in link for link in links), groups[i], groups[i] == i) for i in groups}
    found = vector_join.near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == want
    assert len(links) > 50
