"""Near duplicates by shingle similarity against all pairs, on texts made up here."""

import random
import re

import pytest

from jobloom.llm import minhash, pigeonhole

CHANCE = random.Random(3)
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def changed(text, edits):
    words = text.split()
    for _ in range(edits):
        words[CHANCE.randrange(len(words))] = f"new{CHANCE.randrange(10**6)}"
    return " ".join(words)


def texts_with_copies():
    fresh = lambda n: " ".join(f"w{CHANCE.randrange(400)}" for _ in range(n))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "a b c d e", "a b c d e f", fresh(30_000)]
    for _ in range(40):
        base = fresh(CHANCE.choice([6, 12, 40, 150]))
        texts += [base, base.upper(), *(changed(base, CHANCE.randrange(1 + len(base.split()) // 6)) for _ in range(6))]
    # A chain: each text is near the next, the ends are far apart.
    link = fresh(60)
    for _ in range(12):
        texts.append(link)
        link = changed(link, 2)
    return texts


@pytest.mark.parametrize("size, group_rows", [(2, 1000), (5, 16)])
def test_equal_to_all_pairs(spark, monkeypatch, size, group_rows):
    monkeypatch.setattr(pigeonhole, "GROUP_ROWS", group_rows)
    texts = texts_with_copies()
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(5)
    found = minhash.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert len(found) == len(texts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "A b  c"), (3, None)], "doc_id long, text string")
    found = minhash.near_duplicates(docs, 2).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
