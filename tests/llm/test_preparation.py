import itertools
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxloom.llm import chat, hidden_markov, line_quality, mixing, packing, toxicity, url_rules

from .rows import documents, odd_documents, text


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_packing_keeps_every_token_and_wastes_little(spark, vocabulary):
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(vocabulary)
    rows = [(i, text(i, 1 + i * 37 % 150)) for i in range(150)] + [(900, None), (901, " " * 60_000), (902, text(5, 900))]
    found = packing.packed(documents(spark, rows), vocabulary, capacity=256).toPandas()
    ids = {i: np.array(slow.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}
    for r in found.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start: r.start + r.length]) == r.ids_crc32
    assert found.length.sum() == sum(map(len, ids.values()))
    assert (found.groupby("doc_id").size() == [-(-len(ids[i]) // 256) for i in sorted(ids)]).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256
    assert found.sequence_id.nunique() <= 1.03 * found.length.sum() / 256 + 1


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, text(i, i % 90)) for i in range(400)] + [(i, text(i, 300)) for i in range(1000, 1400, 5)] + [(7, None)]
    docs = documents(spark, rows)
    found = mixing.mixed_sources(docs, shard_words=5000).toPandas()
    again = mixing.mixed_sources(docs.repartition(3), shard_words=5000).toPandas()
    order = ["doc_id", "text_key", "taken"]
    assert found[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    sources = found.fillna({"source": "~"}).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((sources.taken - sources.target).abs() <= 32).all() and (found.taken <= 2 * found["size"]).all()
    # By hand: caps are twice each size; what a capped source leaves goes to the others at 5 : 2 : 1 : 5.
    weights, caps = np.array([5, 2, 1, 5]), 2 * sources["size"].to_numpy()
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if np.minimum(caps, level * weights).sum() < 1.5 * caps.sum() / 2 else (low, level)
    assert np.allclose(sources.target, np.minimum(caps, high * weights))


def test_first_words_keep_white_space(spark):
    row = spark.createDataFrame([("  a\n b\tc ",)], "t string").select(mixing.first_words(F.col("t"), F.lit(2))).first()
    assert row[0] == "  a\n b"


RULES = [url_rules.Rule("org/", "allow"), url_rules.Rule("example.org/es/", "block"), url_rules.Rule("n?t/a*z", "block")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://www.Example.ORG/es/1?x=/y", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://org", "org", "", None, "allow"), ("http://xorg/", "xorg", "/", None, "allow"),
    ("https://a.com/x.org/y", "a.com", "/x.org/y", None, "allow"), ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"), ("x://a.net/abz#f", "a.net", "/abz", "n?t/a*z", "block"),
    ("x://b.org/" + "q" * 5000, "b.org", "/" + "q" * 5000, "org/", "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert tuple(url_rules.judged_urls(pages, RULES).first()) == (1, host, path, rule, verdict)


def test_chat_log_folds_and_reads_back(spark):
    # Made-up turns, some of which imitate the template's control strings.
    tricky = "\\### Assistant: </turn>\n<\\/turn> #"
    events = [(1, "m1", 1, "delta", "user", "Hel"), (1, "m1", 2, "delta", None, "lo"), (1, "m1", 2, "delta", None, "lo"),
              (1, "m2", 3, "delta", "assistant", "draft"), (1, "m2", 5, "regenerate", None, tricky),
              (1, "m2", 6, "delta", None, " end"), (1, "m3", 4, "delta", "a:b", None), (2, "m1", 9, "edit", "assistant", "é")]
    log = spark.createDataFrame(events, "conv_id long, message string, seq long, kind string, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.rendered(log)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "Hello"), ("assistant", tricky + " end"), ("a:b", "")]
    assert found[1].trained == [tricky + " end"] and found[2].trained == ["é"]


def labelled(spark, bad, n=240):
    rows = [(i, text(i, 30) + ".\n" + (bad(i) if i % 3 == 0 else text(i + 999, 30) + ".")) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)], "doc_id long, marked int")
    return documents(spark, rows), labels


def held_out_errors(scored, threshold=0.5):
    return [r.doc_id for r in scored.where("doc_id % 4 = 1 or doc_id % 4 = 2").collect()
            if (r.score >= threshold) != (r.doc_id % 3 == 0)]


def test_quality_model_on_held_out_documents(spark):
    docs, labels = labelled(spark, lambda i: " | ".join(text(i, 12).upper().split()))
    model = line_quality.fit_quality(docs, labels, F.col("doc_id") % 4 == 0, label="marked")
    assert len(held_out_errors(line_quality.scored_quality(docs, model))) <= 2
    odd = line_quality.scored_quality(odd_documents(spark), model)
    assert odd.count() == 16 and odd.where("score between 0 and 1").count() == 16 and "key" in odd.columns


def test_chain_marginals_match_all_labelings():
    bias, pull, first = np.array([0.3, -1.0, 0.8, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]]), np.array([0, 3, 4])
    good, _ = line_quality.chain_marginals(bias, pull, first)
    weights = {}
    for code in range(8):
        y = [code >> k & 1 for k in range(3)]
        weights[code] = math.exp(sum(b for b, v in zip(bias, y) if v) + pull[y[0], y[1]] + pull[y[1], y[2]])
    want = [sum(w for c, w in weights.items() if c >> k & 1) / sum(weights.values()) for k in range(3)]
    assert np.allclose(good, [*want, 1 / (1 + math.exp(-2.0))])


def test_chains_of_any_lengths_match_a_plain_recursion():
    rng = np.random.default_rng(8)
    first = np.r_[0, np.cumsum([1, 7, 300, 2, 1, 64, 65])]
    bias, pull = rng.normal(0, 8, first[-1]), np.array([[0.9, -0.7], [-0.4, 1.2]])
    good, pairs = line_quality.chain_marginals(bias, pull, first)
    own, moves, want_pairs = np.exp(np.stack([0 * bias, bias], axis=1)), np.exp(pull), np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        ahead, behind = [own[a] / own[a].sum()], [np.ones(2)]
        for t in range(a + 1, b):
            ahead.append(ahead[-1] @ moves * own[t])
            ahead[-1] /= ahead[-1].sum()
        for t in range(b - 1, a, -1):
            behind.append(moves @ (own[t] * behind[-1]))
            behind[-1] /= behind[-1].sum()
        both = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose(good[a:b], both[:, 1] / both.sum(axis=1))
        for t in range(a + 1, b):
            pair = ahead[t - a - 1][:, None] * moves * (own[t] * behind[::-1][t - a])
            want_pairs += pair / pair.sum()
    assert np.allclose(pairs, want_pairs)


def test_a_million_short_lines_fit_in_memory():
    rng = np.random.default_rng(9)
    model = line_quality.LineModel(rng.random(30), np.ones(30), rng.normal(size=31), np.eye(2), np.array([0.0, 1.0]))
    tracemalloc.start()
    score = model.scores(*line_quality.LineReader().read(pa.array(["a\n" * 1_000_000, "", None])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(score) == 3 and ((score > 0) & (score < 1)).all() and peak < 1e9


def test_toxicity_model_finds_gapped_insults(spark):
    # "grumblewort" is a made-up insult.
    docs, labels = labelled(spark, lambda i: text(i, 9) + " grumblewort " + text(i + 5, 9) + ".")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 4 == 0, label="marked")
    assert not held_out_errors(toxicity.scored_toxicity(docs, model))
    clean, gapped = model.worst([text(5000, 200), text(5001, 50) + " grum-blew.ort " + text(5002, 50)])
    assert gapped > clean
    assert toxicity.scored_toxicity(odd_documents(spark), model).where("score between 0 and 1").count() == 16


def test_language_model_counts_and_probabilities(spark):
    rows = [(i, text(i, 1 + i % 60)) for i in range(200)] + [(300, None), (301, "unseen Words"), (302, text(4, 4000))]
    found = hidden_markov.text_probabilities(documents(spark, rows), F.col("doc_id") % 3 != 0, common=20).collect()
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for r in found:
        base = sum(math.log10((counts[t] + 1) / room) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_language_model_learns_from_whole_texts(spark):
    # Only after 2,500 characters do the texts change between two made-up vocabularies.
    rng = random.Random(5)
    rows = [(i, "same " * 500 + " ".join(f"{rng.choice('klmnprst')}{'ao'[part % 2]}" for part in range(8) for _ in range(100)))
            for i in range(60)]
    found = hidden_markov.text_probabilities(documents(spark, rows), F.col("doc_id") % 3 != 0).where("doc_id % 3 = 0")
    gains = [(r.score - r.base_score) / 800 for r in found.collect()]
    # Each of the 800 words is one of 8 instead of one of 16 beside the common word.
    assert min(gains) > 0.5, gains


def test_forward_recursion_matches_all_state_paths():
    rng = np.random.default_rng(0)
    start, moves, emits = rng.random(2), rng.random((2, 2)), rng.random((hidden_markov.END + 1, 2))
    model = hidden_markov.Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    seen = np.array([5, 9, 5, hidden_markov.END])
    want = 0.0
    for code in range(16):
        path = [code >> k & 1 for k in range(4)]
        p = model.start[path[0]] * math.prod(model.emits[c, s] for c, s in zip(seen, path))
        want += p * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
    assert math.isclose(model.forward(seen, np.array([0, 4]))[0], math.log(want))


def test_empty_tables_give_no_rows(spark, vocabulary):
    from fxloom.llm import block_names, shingle_join

    docs = documents(spark, [(1, "x")]).where("doc_id < 0")
    assert block_names.exact_duplicates(docs).count() == 0
    assert shingle_join.near_duplicates(docs).count() == 0
    assert packing.packed(docs, vocabulary).count() == 0
    assert mixing.mixed_sources(docs).count() == 0
    assert hidden_markov.text_probabilities(docs, F.lit(True)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_quality.scored_quality(docs, line_quality.fit_quality(docs, labels, F.lit(True))).count() == 0
    assert toxicity.scored_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))).count() == 0


def test_expected_counts_match_all_state_paths():
    rng = np.random.default_rng(4)
    start, moves, emits = rng.random(2), rng.random((2, 2)), rng.random((hidden_markov.END + 1, 2))
    model = hidden_markov.Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    texts = [[5, 9, 5, 7, hidden_markov.END], [hidden_markov.END], [9, 9, hidden_markov.END]]
    want, likelihood = np.zeros((1 + 2 + hidden_markov.END + 1, 2)), 0.0
    for seen in texts:
        paths = {}
        for path in itertools.product(range(2), repeat=len(seen)):
            p = model.start[path[0]] * np.prod([model.emits[c, s] for c, s in zip(seen, path)])
            paths[path] = p * np.prod([model.moves[a, b] for a, b in itertools.pairwise(path)])
        likelihood += math.log(sum(paths.values()))
        for path, p in paths.items():
            p /= sum(paths.values())
            want[0, path[0]] += p
            for a, b in itertools.pairwise(path):
                want[1 + a, b] += p
            for c, s in zip(seen, path):
                want[3 + c, s] += p
    found, reached = model.expected(np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])])
    assert np.allclose(found, want) and math.isclose(reached, likelihood)


def test_long_texts_keep_their_probability():
    model = hidden_markov.Model.random(np.full(hidden_markov.END + 1, 1 / (hidden_markov.END + 1)), 3)
    seen = np.r_[np.random.default_rng(6).integers(0, hidden_markov.END, 5000), hidden_markov.END]
    ahead, want = model.start * model.emits[seen[0]], 0.0
    for c in seen[1:]:
        want += math.log(ahead.sum())
        ahead = ahead / ahead.sum() @ model.moves * model.emits[c]
    want += math.log(ahead.sum())
    assert math.isclose(model.forward(seen, np.array([0, len(seen)]))[0], want)
