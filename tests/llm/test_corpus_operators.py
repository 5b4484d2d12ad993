"""Corpus operators against brute force and exact round trips, on rows made up here: nulls, repeats, clashing names."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobloom.llm import context_tree, cotraining, decontaminate, language, line_dedup, mixing, pigeonhole, quality_rules, secrets, simhash, warc
from jobloom.llm.xxh64 import xxh64

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SPACED_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CHANCE = random.Random(5)
VOCABULARY = ["alpha", "Béta", "gamma,", "delta", "EPS", "zeta.", "eta", "theta", "日本", "x1"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(n):
    return " ".join(CHANCE.choice(VOCABULARY) + str(CHANCE.randrange(40)) for _ in range(n))


BASE = made_up(300)
TEXTS = [
    BASE, BASE, BASE.replace("alpha", "Alpha"), BASE + " end", None, "", " \n\t ", "one two", "one  two\n\nOne two", made_up(40) * 9,
    made_up(30), "\n".join([made_up(12)] * 3 + [made_up(9)]), made_up(5000), "word " * 60, "a b\x00c ###",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns gone, size and component_id are named like results of the operators."""
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 3}", "en", len(t or ""), "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, gone string, size int")


def test_xxh64():
    data = np.frombuffer(CHANCE.randbytes(4000), np.uint8)
    start = np.array([CHANCE.randrange(3000) for _ in range(400)])
    end = start + np.array([CHANCE.randrange(200) for _ in range(400)])
    assert xxh64(data, start, end, 42).tolist() == [xxhash.xxh64_intdigest(bytes(data[a:b]), 42) for a, b in zip(start, end)]


def components_of(n, linked):
    label = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_near_duplicates(docs):
    prints = []
    for text in TEXTS:
        words = SPACED.findall(lowered(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = components_of(len(TEXTS), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_crowded_fingerprints_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(pigeonhole, "GROUP_ROWS", 32)
    values = [CHANCE.getrandbits(20) | 7 << 40 for _ in range(400)]
    links = pigeonhole.close_links(spark.createDataFrame([(v,) for v in set(values)], "fingerprint long"), 4, 7)
    pairs = {frozenset((r.a, r.b)) for r in links.collect()}
    values = sorted(set(values))
    truth = components_of(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    assert components_of(len(values), lambda a, b: frozenset((values[a], values[b])) in pairs) == truth


def test_benchmark_hits(spark, docs):
    items = [(1, " ".join(BASE.split()[20:45]).upper()), (2, "one two"), (3, "delta nothing like this"), (4, None), (5, "..."), (1, "one")]
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(lowered(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    want = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = ALPHANUMERIC.findall(lowered(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= ids
        want[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(docs, benchmark).collect()} == want
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[1]}


def test_quality_measures(docs):
    for row in quality_rules.judged(docs).select("doc.doc_id", "measures.*", "base_failed").collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)})
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        assert tuple(row)[1:6] == want and row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_host_boilerplate_is_removed(spark):
    rows = [(i, f"All rights reserved\n{made_up(30)}", "host") for i in range(30)] + [(99, "All rights reserved\n" * 8, "host")]
    kept = quality_rules.passing_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in kept} == set(range(30)) and not any("rights" in r.text for r in kept)


def test_verdicts_without_texts(spark, docs):
    """Boilerplate that fills texts, repeats in them, or is all there is; copies of a text count once."""
    shared = made_up(30)
    texts = [f"{shared}\n{made_up(n)}\n{shared}" for n in range(1, 60, 3)] + [shared, f"{shared}\n"] * 6 + ["\n\n" + made_up(25)] * 12
    rows = [(i, t, "host" if i % 9 else None) for i, t in enumerate(texts)] + [(r.doc_id, r.text, r.source) for r in docs.collect()]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_rules.verdicts(rows).select("doc_id", "measures", "base_failed", "kept").collect()
    assert sorted(map(str, found)) == sorted(map(str, quality_rules.judged(rows).select("doc.doc_id", "measures", "base_failed", "kept").collect()))
    assert len({r.kept for r in found if not r.base_failed}) == 2


def test_boilerplate_of_large_hosts_is_removed(spark):
    rows = [(i, ("All rights reserved\n" if i < 12 else "") + made_up(30), host) for host in ("host", None) for i in range(600)]
    kept = quality_rules.passing_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(kept) == 1200 and not any("rights" in r.text for r in kept)


def test_repeated_lines(spark):
    line = made_up(60)
    changed = line.replace(line.split()[30], "changed")
    texts = {1: f"first words\n{line}", 2: re.sub("[a-z]", lambda m: m[0].upper(), line) + "!\nother words", 3: changed, 4: None, 5: "", 6: "own words\n\nmore own"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert left[1] == texts[1] and left[2] == "other words" and left[4] is None and left[5] == "" and left[6] == texts[6]
    assert 3 not in left
    assert line_dedup.alike([1, 2, 3, 4, 5], [1, 2, 9, 4, 5]) and not line_dedup.alike([1, 2, 3, 4], [1, 2, 9, 4])


def test_lines_with_changed_words_are_repeated_lines(spark):
    """Every length up to 60 words, with as many words replaced, left out or added as still counts as alike, or one more."""
    word = lambda: "".join(CHANCE.choices("bcdfghklmnprst", k=7))
    texts, gone = {}, set()
    for n in range(4, 61):
        for kind in range(4):
            line = [word() for _ in range(n)]
            edits = n // 5 + (kind == 3)
            places = [(i + 1) * n // (edits + 1) for i in range(edits)]
            changed = [w for i, w in enumerate(line) for w in ([w] if i not in places else [[word()], [], [w, word()], [word()]][kind])]
            texts |= {len(texts): " ".join(line), len(texts) + 1: " ".join(changed)}
            if edits <= max(n, len(changed)) // 5:
                gone.add(len(texts) - 1)
    left = line_dedup.without_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id for r in left.collect()} == set(texts) - gone


def test_only_lines_that_share_word_runs_are_compared(spark):
    """400 made-up lines with words of their own, and changed copies of the first ten in other tasks' rows."""
    word = lambda: "".join(CHANCE.choices("bcdfghklmnprst", k=7))
    lines = [[word() for _ in range(30)] for _ in range(400)]
    rows = [(i, i, " ".join(line)) for i, line in enumerate(lines)] + [(400 + i, 400 + i, " ".join([*line[:12], word(), *line[13:]])) for i, line in enumerate(lines[:10])]
    hashed = [(key, line, np.array([zlib.crc32(w.encode()) & 0xFFFF for w in text.split()], np.uint16).tobytes()) for key, line, text in rows]
    table = spark.createDataFrame(hashed, "key long, line int, words binary").repartition(5)
    for n_words in (12_300, 3_000_000):
        assert {r.key for r in line_dedup.comparable_lines(table, n_words).collect()} == {*range(10), *range(400, 410)}


def test_exact_copies_alone_make_no_line_comparable(spark):
    """60 made-up lines with words of their own, each of them three times, and a changed copy of the first."""
    word = lambda: CHANCE.randrange(1 << 16)
    lines = [[word() for _ in range(30)] for _ in range(60)]
    rows = [(i, np.array(line, np.uint16).tobytes()) for i, line in enumerate(lines)] * 3 + [(60, np.array([*lines[0][:12], word(), *lines[0][13:]], np.uint16).tobytes())]
    different = line_dedup.different_lines(spark.createDataFrame(rows, "key long, words binary").repartition(5))
    assert sorted(r.key for r in different.collect()) == [*range(61)]
    assert {r.key for r in line_dedup.comparable_lines(different, 5_500).collect()} == {0, 60}


def test_pairs_of_lines_are_compared_as_one_by_one():
    lines = [[], [1], list(range(600)), [7, *range(599)], [*range(250)], [*range(120), *range(900, 920), *range(125, 250), *range(950, 960)]]
    for n in range(1, 90):
        line = CHANCE.choices(range(30), k=n)
        changed = [w for w in line if CHANCE.random() > 0.07] + CHANCE.choices(range(30), k=n // 12)
        lines += [line, changed]
    sizes = np.array([len(x) for x in lines])
    words = np.array([w for x in lines for w in x], np.uint16)
    a, b = np.triu_indices(len(lines), 1)
    near = np.abs(sizes[a] - sizes[b]) <= np.maximum(sizes[a], sizes[b]) // 5
    a, b = a[near], b[near]
    found = line_dedup.alike_pairs(words, np.cumsum(sizes) - sizes, sizes, a, b)
    assert found.tolist() == [line_dedup.alike(lines[i], lines[j]) for i, j in zip(a, b)] and 20 < found.sum() < len(found)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 90), f"s{i % 4}" if i % 9 else None) for i in range(3000)]
    mixed = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 3000 and all(r.size == r.doc_id % 90 and r.taken <= 2 * r.size for r in mixed)
    taken, targets = Counter(), {}
    for r in mixed:
        source = rows[r.doc_id][2]
        taken[source] += r.taken
        targets[source] = r.target
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))


def test_mix_meets_the_targets_of_small_sources(spark):
    """60 sources of 65 words and a large one; targets are found here by halving the range of the rate instead."""
    rows = [(i, "w " * 13, f"s{i % 60:02}") for i in range(300)] + [(i, "w " * 500, "t") for i in range(300, 320)]
    mixed = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = {f"s{i:02}": 65 for i in range(60)} | {"t": 10_000}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    low, high = 0.0, 1e6
    for _ in range(100):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(rate * weights[s], 2 * sizes[s]) for s in sizes) < 1.5 * sum(sizes.values()) else (low, rate)
    taken = Counter()
    for r in mixed:
        taken[rows[r.doc_id][2]] += r.taken
        assert r.target == pytest.approx(min(rate * weights[rows[r.doc_id][2]], 2 * r.source_size)) and r.taken <= 2 * r.size
    assert all(abs(taken[s] - min(rate * weights[s], 2 * n)) <= 0.06 * n for s, n in sizes.items())


def test_labels_and_columns_of_unusual_names(spark):
    """Labels that differ in case, and columns with a dot in their name."""
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("the house of the man", "EN"), ("der hund und die katze", "de")], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>the dog and the man"), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.language for r in language.page_languages(pages, labelled).collect()}[1] == "en"
    docs = spark.createDataFrame([(1, made_up(30), "x"), (2, made_up(30), "y")], "doc_id long, text string, `meta.lang` string")
    benchmark = docs.where("doc_id = 2").selectExpr("'b' AS item_id", "text")
    assert [tuple(r)[::2] for r in decontaminate.without_benchmark(docs, benchmark).collect()] == [(1, "x")]
    assert simhash.one_per_group(docs).columns == docs.columns


def test_archive_round_trip(spark):
    large = "é" * 70_000
    pages = [(1, "http://a.example/ x", large), (2, None, large), (3, "u", None), (4, "u", "WARC/1.1\r\n\r\n"), (5, "u", "s"), (6, "u", "s"), (7, "u", large)]
    found = {r[0]: tuple(r)[1:] for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        revisit = page in (1, 2)
        assert found[page] == (len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)
    with pytest.raises(ValueError):
        warc.dechunked(warc.chunked(b"x" * 5000)[:3000])


def test_archive_of_repeated_pages(spark):
    pages = [(1, "u", "a" * 90_000), (1, "u", "a" * 90_000), (1, "u", "b" * 90_000), (2, "u", "b" * 90_000), (2, "v", "c")]
    found = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    want = [(page, len(text), digest(text), *(("revisit", 2) if (page, text[0]) == (1, "b") else ("response", None))) for page, _, text in pages]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_byte_model(docs):
    scores = {r.doc_id: r for r in context_tree.document_scores(docs).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in scores}
    tokens = {i: [*SPACED.findall(lowered(t)), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    for i, row in scores.items():
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i]))
        assert row.score < 0


def tree_scores(training, scored):
    """Log10 probabilities of texts by a context tree kept as a dictionary from (context, leading bits) to the bits that followed."""
    def events(text):
        data = b" ".join(SPACED_BYTES.findall(lowered(text).encode())) + b"\0"
        padded = bytes(context_tree.DEPTH) + data
        for i in range(len(data)):
            yield padded[i : i + context_tree.DEPTH], f"{data[i]:08b}"

    nodes = {}
    for text in training:
        for context, bits in events(text):
            for depth in range(context_tree.DEPTH + 1):
                for k in range(8):
                    nodes.setdefault((context[len(context) - depth :], bits[:k]), [0, 0])[int(bits[k])] += 1
    longer = {}
    for context, bits in nodes:
        if context:
            longer.setdefault((context[1:], bits), []).append((context, bits))
    own = {k: lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi) for k, (a, b) in nodes.items()}
    weighted = {}
    for node in sorted(nodes, key=lambda k: -len(k[0])):
        split = sum(weighted[k] for k in longer.get(node, ()))
        weighted[node] = own[node] if len(node[0]) == context_tree.DEPTH else log(0.5) + np.logaddexp(own[node], split)

    def chance(context, bits, depth=0):
        """That the next bit is 1."""
        node = (context[len(context) - depth :], bits)
        if node not in nodes:
            return None if depth else 0.5
        a, b = nodes[node]
        here, deeper = (b + 0.5) / (a + b + 1), chance(context, bits, depth + 1) if depth < context_tree.DEPTH else None
        stop = exp(log(0.5) + own[node] - weighted[node])
        return here if deeper is None else stop * here + (1 - stop) * deeper

    def score(text):
        ones = ((chance(context, bits[:k]), bits[k]) for context, bits in events(text) for k in range(8))
        return sum(log10(p if bit == "1" else 1 - p) for p, bit in ones)

    return [score(text) for text in scored]


@pytest.mark.parametrize("sent", [0, 40, 1 << 22])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, sent):
    """Also if some or all grams are too rare to be sent to tasks."""
    monkeypatch.setattr(context_tree, "SENT_GRAMS", sent)
    texts = [made_up(15) for _ in range(12)] + [None, "", "Ünseen  words", "a", made_up(15) + " qqq"]
    rows = context_tree.document_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert any(r.held_out for r in rows)
    want = tree_scores([t for t, r in zip(texts, rows) if not r.held_out], texts)
    assert [r.score for r in rows] == pytest.approx(want)


def test_context_tree_probabilities_add_up():
    grams = np.array([int.from_bytes(bytes(CHANCE.choice(b"abc") for _ in range(6)), "big") for _ in range(200)], np.uint64)
    levels = context_tree.weighted_levels(context_tree.deepest_nodes(grams, np.full(200, 3)), context_tree.DEPTH, 0)[0]
    after = int.from_bytes(b"abcab", "big") << 8
    chances = 10 ** context_tree.gram_scores(levels, np.arange(after, after + 256).astype(np.uint64))
    assert chances.sum() == pytest.approx(1) and chances[[97, 98, 99]].sum() > 0.9


# Invented sentences; each language has words of its own.
SENTENCES = {"en": "the weather of this town with their houses ", "de": "und nicht schlecht über die straßen zwischen "}


def test_page_languages(spark):
    known = spark.createDataFrame([(s * 20, lang) for lang, s in SENTENCES.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://{lang}.example.org/{i}", f'<html lang="{lang}"><p>{SENTENCES[lang] * 3}') for i, lang in enumerate(["en", "de"] * 10)]
    pages += [(100, "http://de.example.org/", '<html lang="de"><p>12'), (101, None, None)]
    found = {r.page_id: r.language for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()}
    assert all(found[i] == lang for i, lang in enumerate(["en", "de"] * 10)) and found[100] == "de" and len(found) == 22


def test_quality_on_held_out_labels(spark):
    texts = [(i, made_up(50) if i % 2 else "### buy$$ " * 30, f"s{i % 3}", "en") for i in range(400)] + [(400, None, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in cotraining.document_quality(docs, labels).collect()}
    assert len(kept) == 401 and sum(kept[i] == bool(i % 2) for i in range(200, 400)) >= 195


def test_all_unlabelled_documents_teach(spark, monkeypatch):
    fitted, sizes = cotraining._fitted, []
    monkeypatch.setattr(cotraining, "ROUNDS", 1)
    monkeypatch.setattr(cotraining, "_fitted", lambda rows, view: (sizes.append(rows.count()), fitted(rows, view))[1])
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'buy $$ ###', 'a calm and plain line') AS text", "IF(id % 2 = 0, 's', 't') AS source", "'en' AS lang")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    cotraining.document_quality(docs, labels)
    assert max(sizes) > 11_800


def test_short_passwords_are_candidates(spark):
    """All passwords here are made up for the test."""
    texts = ['password="Tr0ub4dor&3"', "then db_password: hunter#two, and", "secret = 'pa$$word!'", "the password is long", "total = 1234567"]
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "id int, path string, text string")
    assert {(r.id, r.candidate) for r in secrets.candidates(rows).collect()} == {(0, "Tr0ub4dor&3"), (1, "hunter#two"), (2, "pa$$word!")}


def test_secrets_and_look_alikes(spark):
    """All keys here are hashes of small numbers, made up for the test."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    findings = [("app.yml", f'set token = "{key(i)}" here', True) if i % 2 else ("log", f"see commit {key(i)} there", False) for i in range(200)]
    docs = [(1, f'then token = "{key(900)}" follows', None), (2, f"the commit {key(901)} broke it", "s"), (3, None, "s"), (4, "nothing", "s")]
    found = secrets.find_secrets(
        spark.createDataFrame(docs, "doc_id long, text string, source string"), spark.createDataFrame(findings, "path string, text string, is_secret boolean"),
        spark.createDataFrame([("commit",)], "word string"),
    )
    assert {r.doc_id: r.is_secret for r in found.collect()} == {1: True, 2: False}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (simhash.near_duplicates(none), line_dedup.without_repeated_lines(none), mixing.documents_in_mix(none), quality_rules.passing_documents(none), context_tree.document_scores(none)):
        assert result.count() == 0
