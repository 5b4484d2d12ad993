"""A language model over bytes by context-tree weighting, trained and applied on Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from jobloom.llm.storage import saved
from jobloom.llm.words import SPACED, Words, find_words, lowered_bytes, spaced_words, text_blocks, word_hashes

# Bytes of context. A gram is a context and the byte that follows it, oldest byte first.
DEPTH = 5
# Nodes with up to this many bytes of context are sent to tasks, at most 255 for each of 256 ** SHORT contexts. Those with
# longer contexts stay with the grams that pass them, which tasks take together by their last SHORT + 1 bytes of context.
SHORT = 2
# The scores of the most frequent grams, up to this number, are sent to tasks; the others' are joined.
SENT_GRAMS = 1 << 22
# So are the counts of words that make up at least this share of all words, which at most 1 / MIN_WORD_SHARE do.
MIN_WORD_SHARE = 2.0**-21
# Distinct grams and words that a task adds up before it passes them on.
HELD_ROWS = 2_000_000

GRAM, WORD, HELD_OUT_GRAM = 0, 1, 2
CACHE_BITS = 21
HALF = math.log(0.5)


def byte_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The gram at each byte of each text's words, single spaces between them and an end byte of 0; and each text's first.

    Before its first byte a text has end bytes only.
    """
    counts = words.counts
    sizes = np.ones(len(counts), np.int64)
    full = np.flatnonzero(counts)
    sizes[full] = words.end[words.first[1:][full] - 1] + 1 - words.start[words.first[:-1][full]]
    first = np.concatenate([[0], np.cumsum(sizes)])
    text_of = np.repeat(np.arange(len(counts)), sizes)
    place = np.arange(first[-1]) + DEPTH * (text_of + 1)
    stream = np.zeros(first[-1] + DEPTH * len(counts), np.uint64)
    stream[place[np.repeat(counts > 0, sizes)]] = words.data
    stream[place[first[1:] - 1]] = 0
    grams = np.zeros(len(place), np.uint64)
    for back in range(DEPTH, -1, -1):
        grams = grams << np.uint64(8) | stream[place - back]
    return grams, first


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram and each word occurs in a task's texts, in parts of bounded size; of held-out texts, grams only."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {GRAM: [], WORD: [], HELD_OUT_GRAM: []}

    def summed(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in held[kind]])).astype(np.int64)

    def flushed() -> Iterator[pa.RecordBatch]:
        for kind in held:
            if held[kind]:
                keys, n = summed(kind)
                held[kind] = []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"]
                )

    for block in text_blocks(batches):
        for part, kinds in ((block.filter(pc.invert(block["held_out"])), (GRAM, WORD)), (block.filter(block["held_out"]), (HELD_OUT_GRAM,))):
            if not len(part):
                continue
            words = spaced_words(find_words(*lowered_bytes(part["text"]), SPACED))
            for kind in kinds:
                held[kind].append(np.unique(word_hashes(words) if kind == WORD else byte_grams(words)[0], return_counts=True))
                if len(held[kind]) >= 16:
                    held[kind] = [summed(kind)]
        if sum(len(k) for parts in held.values() for k, _ in parts) > HELD_ROWS * 2:
            yield from flushed()
    yield from flushed()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The log of the gamma function for ``x > 0``: Stirling's series at ``x + 8``, taken back by eight steps."""
    x = x.astype(float)
    y = x + 8
    steps = np.prod([x + i for i in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(steps)


def node_ids(grams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The tree node in which ``depth`` bytes of context and ``bit`` leading bits of the last byte put each gram."""
    context = grams >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)
    return context << np.uint64(8) | np.uint64(1 << bit) | (grams & np.uint64(255)) >> np.uint64(8 - bit)


@dataclass
class Nodes:
    """Nodes of one depth by id: how often the next bit was 0 or 1, and the log probability of all that under longer contexts."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray


@dataclass
class Level:
    """Nodes of one depth by id, with one more at the end that no gram has.

    ``one`` is the node's estimate that the next bit is 1, and ``stop`` the probability, given all the counts, that
    longer contexts don't matter here.
    """

    ids: np.ndarray
    one: np.ndarray
    stop: np.ndarray


def added_up(ids: np.ndarray, *columns: np.ndarray) -> Nodes:
    distinct, at = np.unique(ids, return_inverse=True)
    return Nodes(distinct, *(np.bincount(at, c, len(distinct)) for c in columns))


def deepest_nodes(grams: np.ndarray, n: np.ndarray) -> Nodes:
    """The nodes with whole contexts of grams that occur ``n`` times each."""
    ones = np.concatenate([n * (grams >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64) for bit in range(8)])
    every = np.tile(n, 8)
    return added_up(np.concatenate([node_ids(grams, DEPTH, bit) for bit in range(8)]), every - ones, ones, np.zeros(len(every)))


def weighted_levels(nodes: Nodes, depth: int, shortest: int) -> tuple[list[Level], Nodes]:
    """The levels from ``shortest`` to ``depth``, and the sums of the shortest level's nodes over one byte of context less.

    The weighted probability of a node is half its own Krichevsky-Trofimov estimate's and half the product of those of its
    longer contexts, from the deepest up.
    """
    levels = []
    while depth >= shortest:
        zeros, ones = nodes.zeros, nodes.ones
        own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
        weighted = own if depth == DEPTH else HALF + np.logaddexp(own, nodes.longer)
        stop = np.ones(len(own)) if depth == DEPTH else np.exp(HALF + own - weighted)
        levels.append(Level(np.append(nodes.ids, np.uint64((1 << 64) - 1)), np.append((ones + 0.5) / (zeros + ones + 1), 0.5), np.append(stop, 1.0)))
        depth -= 1
        kept = np.uint64((1 << 8 * max(depth, 0) + 8) - 1)
        nodes = added_up(nodes.ids & kept, zeros, ones, weighted)
    return levels[::-1], nodes


def gram_scores(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's last byte after the bytes before it, mixed over all depths that are known."""
    total = np.zeros(len(grams))
    for bit in range(8):
        p, mixed, rest = np.full(len(grams), 0.5), np.zeros(len(grams)), np.ones(len(grams))
        for depth, level in enumerate(levels):
            ids = node_ids(grams, depth, bit)
            at = np.searchsorted(level.ids, ids)
            known, one, stop = level.ids[at] == ids, level.one[at], level.stop[at]
            p = np.where(known, mixed + rest * one, p)
            mixed += rest * stop * one
            rest *= 1 - stop
        total += np.log10(np.where(grams >> np.uint64(7 - bit) & np.uint64(1) > 0, p, 1 - p))
    return total


def _whole_contexts(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns ``context``, ``key``, ``n`` and ``seen`` in parts of about ``rows`` rows that don't divide a context; they come sorted by it."""
    held, size, enough = [], 0, rows
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= enough:
            part = [np.concatenate(c) for c in zip(*held)]
            cut = int(np.searchsorted(part[0], part[0][-1]))
            if cut:
                yield tuple(c[:cut] for c in part)
            held, size = [[c[cut:] for c in part]], size - cut
            enough = max(rows, 2 * size)
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _long_levels(keys: np.ndarray, n: np.ndarray) -> tuple[list[Level], Nodes]:
    trained = n > 0
    return weighted_levels(deepest_nodes(keys.view(np.uint64)[trained], n[trained]), DEPTH, SHORT + 1)


def _short_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, keys, n, _ in _whole_contexts(batches):
        nodes = _long_levels(keys, n)[1]
        columns = nodes.ids.view(np.int64), nodes.zeros.astype(np.int64), nodes.ones.astype(np.int64), nodes.longer
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "zeros", "ones", "longer"])


def scored_grams(grams: DataFrame) -> DataFrame:
    """``(key, seen, score)`` for each row of ``grams (key, n, seen)``: its log10 probability in the context tree of all grams.

    ``n`` is how often the tree learns the gram, 0 for those that are only scored. Every context counts, however rare.
    """
    context = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    together = grams.select(context.alias("context"), "key", "n", "seen").repartition("context").sortWithinPartitions("context")
    sums = together.mapInArrow(_short_nodes, "id long, zeros long, ones long, longer double").groupBy("id")
    short = sums.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("id").toArrow()
    ids, *columns = (short[c].to_numpy() for c in ("id", "zeros", "ones", "longer"))
    levels = grams.sparkSession.sparkContext.broadcast(weighted_levels(Nodes(ids.view(np.uint64), *columns), SHORT, 0)[0])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, n, seen in _whole_contexts(batches):
            scores = gram_scores(levels.value + _long_levels(keys, n)[0], keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen), pa.array(scores)], ["key", "seen", "score"])

    return together.mapInArrow(scored, "key long, seen long, score double")


@dataclass
class Model:
    """What tasks need to score texts: the scores of frequent grams and the counts of frequent words, each sorted by key."""

    grams: np.ndarray
    scores: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The value of each ``wanted`` key, or ``default`` where ``keys``, which are sorted, don't have it."""
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _scored(batches: Iterator[pa.RecordBatch], shared, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Per text, the sums over its frequent grams and words; and a row for each of its rare words and distinct rare grams."""
    model = shared.value
    keys = np.full(1 << CACHE_BITS, np.uint64((1 << 64) - 1))
    scores = np.zeros(1 << CACHE_BITS)

    def rows(block: pa.RecordBatch, text: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        known = {c: block[c].take(pa.array(text)) for c in ("row", "doc_id", "held_out")} | {c: pa.array(v) for c, v in columns.items()}
        return pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(len(text), f.type)).cast(f.type) for f in schema], schema=schema)

    for block in text_blocks(batches):
        words = spaced_words(find_words(*lowered_bytes(block["text"]), SPACED))
        grams, first = byte_grams(words)
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)
        missing = np.flatnonzero(keys[slots] != grams)
        each = scores[slots]
        if len(missing):
            new, at = np.unique(grams[missing], return_inverse=True)
            found = looked_up(model.grams, model.scores, new, np.nan)
            each[missing] = found[at]
            keys[slots[missing]], scores[slots[missing]] = grams[missing], found[at]
        rare = np.flatnonzero(np.isnan(each))
        each[rare] = 0
        score = np.add.reduceat(each, first[:-1])
        if len(rare):
            text = np.searchsorted(first, rare, side="right") - 1
            order = np.lexsort((grams[rare], text))
            text, gram = text[order], grams[rare][order]
            starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])])
            yield rows(block, text[starts], gram=gram[starts].view(np.int64), times=np.diff(np.append(starts, len(text))))

        hashes, text_of = word_hashes(words), words.text_of
        distinct, at = np.unique(hashes, return_inverse=True)
        counts = looked_up(model.words, model.word_counts, distinct, 0)
        n = len(words.counts)
        yield rows(
            block, np.arange(n), n_tokens=words.counts + 1, n_known=np.bincount(text_of, (counts > 0)[at], n).astype(np.int64),
            log_counts=np.bincount(text_of, np.log10(counts + 1)[at], n), score=score,
        )
        rare = np.flatnonzero((counts == 0)[at])
        yield rows(block, text_of[rare], word=hashes[rare].view(np.int64))


def held_out(doc_id: Column) -> Column:
    """One document in seven, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(docs: DataFrame) -> DataFrame:
    """Score every document by a context tree and by single word counts, both learned from those not held out.

    Both see the lower-cased words (A-Z only) of the whole text and its end. ``score`` is the log10 probability of
    their bytes, with one space between words, so ``-score * log2(10)`` over the number of bytes is the code
    length per byte. ``base_score`` adds log10((c + 1) / (N + V + 1)) over words and end, where c is the word's count
    among the N training tokens of V kinds. Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)`` per row.

    A null text is empty: its end alone is scored. Rows without a ``doc_id`` are trained on; repeated rows count as
    often as they occur. Without training documents every byte has probability 1/256. Other columns are not read.
    """
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = texts.select("held_out", "text").mapInArrow(_counts, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = saved(counts, "corpus_counts")
    words = counts.where(F.col("kind") == WORD)
    # Every text has one end.
    n_texts = texts.where(~F.col("held_out")).count()
    n_words, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, kinds = n_words + n_texts, kinds + (n_texts > 0)

    learned = F.sum(F.when(F.col("kind") == GRAM, F.col("n")).otherwise(0))
    grams = counts.where(F.col("kind") != WORD).groupBy("key").agg(learned.alias("n"), F.sum("n").alias("seen"))
    grams = saved(scored_grams(saved(grams, "grams")), "gram_scores")
    n_grams = grams.count()
    least = 0
    if n_grams > SENT_GRAMS:
        least = 1 + grams.agg(F.percentile_approx("seen", 1 - SENT_GRAMS / n_grams, F.lit(10_000))).first()[0]
    sent = grams.where(F.col("seen") >= least).select("key", "score").toArrow()
    frequent = words.where(F.col("n") >= n_words * MIN_WORD_SHARE).select("key", "n").toArrow()
    keys, word_keys = (t["key"].to_numpy().view(np.uint64) for t in (sent, frequent))
    order, word_order = np.argsort(keys), np.argsort(word_keys)
    model = Model(keys[order], sent["score"].to_numpy()[order], word_keys[word_order], frequent["n"].to_numpy()[word_order])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    columns = "word long, gram long, times long, n_tokens long, n_known long, log_counts double, score double"
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    found = saved(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda b: _scored(b, shared, arrow), schema), "scores")
    rare_grams = found.where("gram IS NOT NULL").select("row", F.col("gram").alias("key"), "times").join(grams, "key")
    rare_grams = rare_grams.groupBy("row").agg(F.sum(F.col("times") * F.col("score")).alias("rare_score"))
    # A rare word has few rows, so its rows can be counted side by side.
    n = F.sum((~F.col("held_out")).cast("long")).over(Window.partitionBy("word"))
    rare = (
        found.where("word IS NOT NULL").select("row", "word", n.alias("n"))
        .groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"))
    )
    zero = F.lit(0)
    base = F.col("log_counts") + F.coalesce("rare_log_counts", zero) + math.log10(n_texts + 1) - F.col("n_tokens") * math.log10(n_tokens + kinds + 1)
    return found.where("n_tokens IS NOT NULL").join(rare, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero) + int(n_texts > 0)).cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
