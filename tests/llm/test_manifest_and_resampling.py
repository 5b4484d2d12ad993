"""Merkle proofs and importance resampling against plain Python on rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobloom.llm import merkle, resampling

CHANCE = random.Random(11)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def plain_proof(digests, at):
    siblings = []
    while len(digests) > 1:
        run = at // 16 * 16
        siblings += [d for i, d in enumerate(digests[run : run + 16], run) if i != at]
        digests, at = [sha("".join(digests[i : i + 16])) for i in range(0, len(digests), 16)], at // 16
    return siblings


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 16**levels)
    sizes = {None: 3, "": 1, "a": 17, "b": 16, "hot": 700, "é": 257, **{f"s{i:02}": 1 for i in range(12)}}
    rows = [(source, i, sha(f"{source}{i}"), "extra") for source, n in sizes.items() for i in range(n)] + [("a", 3, sha("again"), "extra")]
    CHANCE.shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string, `first.one` string"))
    found = found.withColumn("folded", merkle.proven_root(F.col("leaf"), F.col("proof"))).collect()

    leaves = {}
    for source, i, leaf, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        leaves.setdefault(source, []).append(leaf)
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [plain_root(leaves[s]) for s in order]
    root = plain_root(subroots)
    assert len(found) == len(rows)
    for r in found:
        siblings = plain_proof(leaves[r.source], leaves[r.source].index(r.leaf)) + plain_proof(subroots, order.index(r.source))
        assert (r.subroot, r.root, r.folded) == (subroots[order.index(r.source)], root, root)
        assert "".join(s["before"] + s["after"] for s in r.proof) == "".join(siblings)


def test_changed_row_gives_another_root(spark):
    rows = spark.createDataFrame([("s", i, sha(str(i))) for i in range(40)], "source string, doc_id long, leaf string")
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    found = merkle.manifest(rows).select("doc_id", (merkle.proven_root(changed, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert [r.doc_id for r in found if not r.same] == [7]
    assert merkle.manifest(rows.limit(0)).count() == 0
    one = merkle.manifest(rows.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling(spark):
    word = lambda: CHANCE.choice(["Alpha", "béta", "GAMMA", "d4", "日本", "x", "É"]) + str(CHANCE.randrange(30))
    texts = [" - ".join(word() for _ in range(CHANCE.randrange(60))) for _ in range(300)]
    texts += [None, "", "?!", "a\x00b", "one", texts[0], " ".join(word() for _ in range(300_000))]
    benchmark = [" ".join(word() for _ in range(50)) for _ in range(5)] + [None]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for t in texts for f in features(t)[1])
    t = Counter(bucket(f) for x in benchmark for f in features(x)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    want = {}
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(sha(f"7:{i}")[:8], 16)
        want[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(order[: 25 * len(order) // 100], 1):
        want[i][4] = rank
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(x,) for x in benchmark], "text string")
    found = resampling.resampled(docs, target).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == want and len(found) == len(texts)
    odd = resampling.resampled(spark.createDataFrame([(None, texts[0]), (1, texts[0]), (1, texts[0])], "doc_id long, text string"), target.limit(0))
    assert odd.count() == 3 and resampling.resampled(docs.limit(0), target).count() == 0
