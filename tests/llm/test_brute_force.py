"""Operators beside the plainest way to work out the same result."""

import itertools
import random
import re
import zlib

import numpy as np

from fxloom.llm import jobs, toxicity, url_rules


def test_url_automaton_matches_regular_expressions():
    rng = random.Random(11)

    def some(letters, most):
        return "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))

    sites = [some("ab.*?", 6) + rng.choice(["", "/" + some("ab/*?", 5)]) for _ in range(120)]
    hosts, paths = [some("ab.", 9) for _ in range(400)], ["/" + some("ab/.", 9) for _ in range(400)]
    found = url_rules.Automaton(sites).matches([h.encode() for h in hosts], [p.encode() for p in paths])
    wild = {"*": ".*", "?": "[^\n]"}
    for k, site in enumerate(sites):
        host, slash, path = site.partition("/")
        before, after = ("".join(wild.get(c, re.escape(c)) for c in part) for part in (host, slash + path))
        # A line break stands between host and path.
        rule = re.compile(rf"\.{before}\n{after}")
        assert found[:, k].tolist() == [bool(rule.search(f".{h}\n{p}")) for h, p in zip(hosts, paths)], site
    assert 0.02 < found.mean() < 0.98


def test_word_values_match_listed_subsequences():
    rng = np.random.default_rng(12)
    table = rng.normal(size=1 << 4 * toxicity.BITS).astype(np.float32)
    model = toxicity.ToxicityModel(table, 0.25, np.zeros(2))
    # Made-up words; symbols and letters of other scripts count as characters.
    for word in ("a", "ab", "abc", "Grumblewort", "g-r.u_m", "blé" * 5):
        codes = [0, *toxicity.symbols()[np.frombuffer(word.encode(), np.uint8)]]
        total, square = 0.0, 0.5
        for places in itertools.combinations(range(len(codes)), 4):
            span = places[3] - places[0]
            if span <= toxicity.SPAN:
                index = 0
                for p in places:
                    index = index << toxicity.BITS | int(codes[p])
                total += table[index] * toxicity.DECAY ** (span - 3)
                square += toxicity.DECAY ** (2 * (span - 3))
        assert np.isclose(model.worst([word])[0], total / square ** 0.5 + 0.25, atol=1e-4), word


def test_folds_follow_the_checksum_of_the_id(spark):
    ids = [0, 7, -3, 10 ** 12, None]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", jobs.fold("doc_id", 5).alias("fold"))
    assert {r.doc_id: r.fold for r in rows.collect()} == {i: zlib.crc32(b"" if i is None else str(i).encode()) % 5 for i in ids}
