import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fxloom.llm import numbering, resampling, sharding, token_alignment

from .rows import documents, odd_documents, text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(value):
    words = re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in value or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling_matches_its_definition(spark):
    docs = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    docs += [(100 + k, text(k, 15 + k) + " É4x, straße\n" + "long" * (k % 9 * 4)) for k in range(60)]
    target = [(k, text(k, 200)) for k in range(5)] + [(9, None)]
    found, wanted = (Counter(zlib.crc32(f.encode()) % 500 for _, t in rows for f in features(t)[1]) for rows in (docs, target))
    total, aim = sum(found.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 500) / ((found[b] + 1) * (aim + 500)))) for b in range(500)]
    want = []
    for i, t in docs:
        words, runs = features(t)
        weight = sum(gain[zlib.crc32(f.encode()) % 500] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append((len(words) >= 20, -weight - math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(runs), weight))
    want.sort(key=lambda w: (not w[0], *w[1:]))
    drawn = sum(w[0] for w in want) // 4
    result = resampling.resampled(documents(spark, docs), documents(spark, target), buckets=500).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank or 0) for r in result) == sorted(
        (i, n, weight, -behind, k + 1 if k < drawn else 0) for k, (_, behind, i, n, weight) in enumerate(want))
    assert drawn > 10


def test_resampling_of_odd_tables(spark):
    empty = documents(spark, []).limit(0)
    assert resampling.resampled(empty, empty).count() == 0
    rows = [(None, text(1, 30)), (None, text(1, 30))] + [(5, text(2, 30))] * 10
    result = resampling.resampled(documents(spark, rows), empty, percent=50).collect()
    assert sorted(r.rank for r in result if r.rank) == [1, 2, 3, 4, 5, 6]
    assert len(result) == 12


@pytest.mark.parametrize("k", [1, 2, 777, 1500, 2999, 3000])
def test_selection_finds_every_place(spark, k):
    rows = [(i % 37, (i * 7919) % 3001) for i in range(2000)] + [(5, 5)] * 1000
    keys = spark.createDataFrame(rows, "a long, b long")
    assert resampling.kth_key(keys, k) == sorted(rows)[k - 1]


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(1000).selectExpr("(id * 617) % 1000 as v").repartition(7)
    assert {r.v: r.n for r in numbering.numbered(rows, ["v"], "n").collect()} == {i: i for i in range(1000)}


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation_hits_every_place_once(spark, n):
    rows = spark.range(n)
    found = sharding.shuffled(rows, ["id"]).collect()
    assert sorted(r.position for r in found) == list(range(n))
    again = sharding.shuffled(rows.repartition(5), ["id"]).collect()
    assert {r.id: r.position for r in found} == {r.id: r.position for r in again}
    if n > 90:
        other = {r.id: r.position for r in sharding.shuffled(rows, ["id"], seed=12).collect()}
        assert sum(r.position == r.id for r in found) < n / 10 and sum(other[r.id] == r.position for r in found) < n / 10


def test_shards_hold_whole_rows_in_slots_without_gaps(spark, tmp_path):
    docs = odd_documents(spark).withColumnRenamed("key", "shard")
    sharding.write_shards(docs, str(tmp_path / "shards"), ["doc_id", "text"], shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    slots = defaultdict(list)
    for r in back.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    kept = ["doc_id", "text", "source"]
    assert sorted(map(str, back.select(kept).collect())) == sorted(map(str, docs.select(kept).collect()))
    assert sharding.sharded(docs.limit(0), ["doc_id"]).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def aligned_directly(vocabularies, texts):
    """Groups and links by plain loops over the tokens of the public libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(vocabularies[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    out, count = [], Counter()
    for t in texts:
        whole = f" {t}".encode() if t else b""
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {t}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(t or ""))]
        if not whole or {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {whole}:
            out.append(None)
            continue
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for (i, _), e in zip(a, ends[0]) if low < e <= high], [i for (i, _), e in zip(b, ends[1]) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        count.update(links.keys())
        out.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    rows = []
    for found in out:
        if found is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = found
        spelled = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        rows.append((n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if count[p] == highest[p[0]]),
                     sum(n * count[p] for p, n in links.items()), hashlib.sha256(spelled.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("frequent", [1, 50, 1 << 17])
def test_alignment_matches_plain_loops(spark, vocabularies, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = [None, "", " ", "a", "Unbelievable tokenisation!", "naïve café – 日本語のテキスト 🙂🙂", "x<|endoftext|>y <s></s>",
             "a▁b", "tabs\t\tand\n\nlines  \r\n", "1234567890 3.14159", "=-=-" * 300, "ab" * 700, "w" * 3000, " " * 200 + "end",
             "\x00\x01 control", text(4, 1500), text(4, 1500), text(5, 30) + "É" * 50, "ba" * 1025 + " " + text(6, 400)]
    docs = documents(spark, list(enumerate(texts)))
    found = sorted(token_alignment.aligned_tokens(docs, *vocabularies).collect())
    assert [tuple(r)[1:] for r in found] == aligned_directly(vocabularies, texts)
    assert token_alignment.aligned_tokens(docs.limit(0), *vocabularies).count() == 0


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_merging_side_by_side_finds_all_overlaps_and_cuts(stretch):
    rng = np.random.default_rng(3)
    text_ends = np.cumsum([0, 40, 1, 0, 500, 90])
    sides = [np.unique(np.r_[rng.integers(1, text_ends[-1], 200), text_ends[text_ends > 0]]) for _ in range(2)]
    i, j, cut = token_alignment.common_ends(*sides, text_ends, stretch)
    spans = [list(zip(np.r_[0, s[:-1]], s)) for s in sides]
    want = {(x, y) for x, (a, b) in enumerate(spans[0]) for y, (c, d) in enumerate(spans[1]) if max(a, c) < min(b, d)}
    assert sorted(zip(i.tolist(), j.tolist())) == sorted(want)
    assert set(sides[0][i[cut]]) == set(sides[0]) & set(sides[1])
