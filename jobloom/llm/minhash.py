"""Near-duplicate documents by the Jaccard similarity of their word shingles, found through MinHash signatures.

A document's signature holds, for each of ``COORDINATES`` random orders of all shingles, the first of its own. Two sets
with a similarity of 0.8 agree in each coordinate with that chance, and in under ``MATCHES`` of 24 with one of
about 1e-7. Documents are posted under their coordinate-value pairs, and those that meet there count how many they
have in common. Two short cuts lose no pair with ``MATCHES`` collisions: as such a pair agrees in one of its rarest
``PREFIX`` values, no others are posted; and pairs that are already known to be connected are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm import pigeonhole
from jobloom.llm.bitmap import value_filter
from jobloom.llm.graph import components
from jobloom.llm.storage import saved
from jobloom.llm.words import SPACED, find_words, gram_hashes, lowered_bytes, mixed, text_blocks, word_hashes

COORDINATES = 24
MATCHES = 8
PREFIX = COORDINATES - MATCHES + 1
# A set's parity sketch has a bit for each remainder of a shingle's hash, set if an odd number of shingles has it. Two
# sketches differ in no more bits than their sets in shingles.
PARITY_BITS = 256
# Values are ranked by how often their slot of a table of this size was seen.
SLOTS = 1 << 16
# The search for single partners ends once at most one in this many tried is similar.
FEW = 4

ROW = ["node", "label", "size", "place"]

MULTIPLIERS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH_BYTES = 4 * COORDINATES + PARITY_BITS // 8
# What is posted of a sketch, in 64-bit words: the lowest bytes of all coordinates, then the next ones, and the parity bits.
VALUE_BYTES = 3
VALUE_WORDS = COORDINATES // 8
POSTED = [f"part{i}" for i in range(VALUE_BYTES * VALUE_WORDS + PARITY_BITS // 64)]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words, and where each text's begin.

    A text of fewer words, but not none, is one shingle.
    """
    words = find_words(*lowered_bytes(texts), SPACED)
    hashes, text_of, counts = word_hashes(words), words.text_of, words.counts
    grams = gram_hashes(hashes, size)
    inside = text_of[: len(grams)] == text_of[size - 1 :]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [gram_hashes(hashes[words.first[t] : words.first[t + 1]], counts[t])[0] for t in short]
    found = np.concatenate([grams[inside], np.array(whole, np.uint64)])
    owner = np.concatenate([text_of[: len(grams)][inside], short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][: len(found)]
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_BYTES`` bytes for each set: its signature and its parity bits. An empty set has zeros."""
    full = np.flatnonzero(np.diff(first))
    signature = np.zeros((len(first) - 1, COORDINATES), np.uint32)
    parity = np.zeros((len(first) - 1, PARITY_BITS), np.uint8)
    if len(full):
        for i, multiplier in enumerate(MULTIPLIERS):
            least = np.minimum.reduceat(mixed(hashes * multiplier), first[full])
            signature[full, i] = mixed(least).astype(np.uint32)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        bits = np.bincount(owner * PARITY_BITS + (hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=parity.size)
        parity = (bits & 1).astype(np.uint8).reshape(parity.shape)
    return np.concatenate([signature.view(np.uint8), np.packbits(parity, axis=1)], axis=1)


def _mapped(docs: DataFrame, shingle_words: int, schema: str, row: Callable) -> DataFrame:
    """Per document its id and what ``row(hashes, first, marks)`` gives for its set; a mark is a hash of the whole set."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, first = shingle_sets(block["text"], shingle_words)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)))])
            columns = row(hashes, first, (sums[first[1:]] - sums[first[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], ["doc_id", *(c.split()[0] for c in schema.split(", "))])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id long, {schema}")


def _sliced(data: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary value for each run ``data[first[i]:first[i + 1]]``."""
    at = pa.py_buffer((first * data.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _sketched(hashes: np.ndarray, first: np.ndarray, marks: np.ndarray) -> list[pa.Array]:
    rows = sketches(hashes, first)
    return [pa.array(np.diff(first)), pa.array(marks), _sliced(rows.ravel(), np.arange(len(rows) + 1) * SKETCH_BYTES)]


def _read(sketch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sketches as ``(keys, posted)``: a 64-bit key for each coordinate-value pair, and the words of ``POSTED``."""
    rows = np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES)
    signature = np.ascontiguousarray(rows[:, : 4 * COORDINATES]).view(np.uint32).astype(np.uint64)
    keys = mixed(signature | np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32))
    values = [(signature >> np.uint64(8 * i)).astype(np.uint8) for i in range(VALUE_BYTES)]
    posted = np.concatenate([*values, rows[:, 4 * COORDINATES :]], axis=1)
    return keys, np.ascontiguousarray(posted).view(np.int64)


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How often the values of each slot occur in the signatures of ``sets``; a table of fixed size."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            counts += np.bincount((_read(batch["sketch"])[0].ravel() % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    rows = sets.select("sketch").mapInArrow(each, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _posted(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """A row ``(key, node, label, size, place, *POSTED)`` for each of the ``PREFIX`` rarest values of each set.

    ``place`` holds the coordinate of the row above bit 32, and below it a bit for each coordinate that the set is posted under.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = _read(batch["sketch"])
            order = np.lexsort((keys, counts[(keys % np.uint64(SLOTS)).astype(np.int64)]), axis=-1)[:, :PREFIX]
            rows = np.repeat(np.arange(len(keys)), order.shape[1])
            kept = np.take_along_axis(keys, order, axis=1).ravel().view(np.int64)
            same = [batch[c].take(pa.array(rows)) for c in ("node", "label", "size")]
            place = ((1 << order).sum(axis=1)[:, None] | order << 32).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(kept), *same, pa.array(place), *(pa.array(p) for p in parts[rows].T)], ["key", *ROW, *POSTED])

    columns = "key long, node long, label long, size long, place long, " + ", ".join(f"{p} long" for p in POSTED)
    return sets.select("node", "label", "size", "sketch").mapInArrow(each, columns)


def _may_link(rows: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int, once: bool) -> np.ndarray:
    """Which pairs of posted rows have enough collisions, and sizes and parity bits that allow the similarity.

    With ``once``, a pair counts only under the first coordinate in which both are posted with the same value.
    """
    smaller, larger = np.minimum(rows[3, a], rows[3, b]), np.maximum(rows[3, a], rows[3, b])
    able = (rows[2, a] != rows[2, b]) & (100 * smaller >= percent * larger)
    a, b = a[able], b[able]
    differing = [rows[i, a] ^ rows[i, b] for i in range(5, len(rows))]
    values, parity = differing[: VALUE_BYTES * VALUE_WORDS], differing[VALUE_BYTES * VALUE_WORDS :]
    # One byte for each coordinate, zero where all bytes of the value agree.
    merged = np.stack([np.bitwise_or.reduce(values[i::VALUE_WORDS]) for i in range(VALUE_WORDS)], axis=1)
    equal = merged.view(np.uint8) == 0
    apart = sum(np.bitwise_count(p.view(np.uint64)).astype(np.int64) for p in parity)
    near = (equal.sum(axis=1) >= MATCHES) & (apart * (100 + percent) <= (100 - percent) * (rows[3, a] + rows[3, b]))
    if once:
        shared = equal @ (1 << np.arange(COORDINATES)) & rows[4, a] & rows[4, b]
        near &= (shared & -shared) == 1 << (rows[4, a] >> 32)
    able[able] = near
    return able


def _met(batches: Iterator[pa.RecordBatch], percent: int, first_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs that share a key and may link. ``first_only`` keeps each node's partner with the smallest id.

    Batches come sorted by key; the last group of a batch is carried over to the next.
    """

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[False, rows[0, 1:] != rows[0, :-1]])
        left, found = np.arange(len(group)), []
        for step in range(1, len(group)):
            left = left[: np.searchsorted(left, len(group) - step)]
            left = left[group[left] == group[left + step]]
            if not len(left):
                break
            near = left[_may_link(rows, left, left + step, percent, not first_only)]
            found.append((rows[1, near], rows[1, near + step]))
        a, b = (np.concatenate([f[i] for f in found] or [rows[1, :0]]) for i in range(2))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        kept = np.r_[True, a[1:] != a[:-1]][: len(a)] if first_only else a > b
        return pa.RecordBatch.from_arrays([pa.array(a[kept]), pa.array(b[kept])], ["a", "b"])

    held = np.zeros((1 + len(ROW) + len(POSTED), 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(held))])], axis=1)
        cut = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
        if cut:
            yield pairs(held[:, :cut])
            held = held[:, cut:]
    if held.shape[1]:
        yield pairs(held)


def _parted(posted: DataFrame) -> DataFrame:
    """Cut long lists into parts, one for each row. Other lists cut the same documents in other ways."""
    sampled = posted.where(F.pmod(F.xxhash64("node", F.lit("sample")), F.lit(pigeonhole.SAMPLE)) == 0).groupBy("key").count()
    parts = F.ceil(F.col("count") * pigeonhole.SAMPLE / pigeonhole.GROUP_ROWS)
    long = saved(sampled.select("key", parts.alias("parts")).where("parts > 1"), "long_lists")
    part = F.xxhash64("key", F.pmod(F.xxhash64("key", "node"), F.col("parts")))
    return posted.join(long, "key", "left").withColumn("key", F.when(F.col("parts").isNull(), F.col("key")).otherwise(part))


def _candidates(sets: DataFrame, counts: np.ndarray, percent: int, first_only: bool) -> DataFrame:
    """Pairs with different labels that may link: all of them, or one for each document that has any in its part of a list."""
    posted = _posted(sets, counts)
    posted = (_parted(posted) if first_only else pigeonhole.dealt(posted, "key", "node")).select("key", *ROW, *POSTED)
    met = posted.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _met(b, percent, first_only), "a long, b long")
    return met.groupBy("a").agg(F.min("b").alias("b")) if first_only else met.distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full sets are as similar as asked."""
    pairs = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    needed = saved(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets, "node").select("node", "mark"), "needed"
    )
    wanted = value_filter(needed, "mark")

    def whole(hashes: np.ndarray, first: np.ndarray, marks: np.ndarray) -> list[pa.Array]:
        # Only sets that are asked for are sent on.
        sizes = np.where(wanted(marks), np.diff(first), 0)
        kept = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(first[:-1] - kept[:-1], sizes) + np.arange(kept[-1])
        return [pa.array(marks), _sliced(hashes[at], kept)]

    full = _mapped(docs, shingle_words, "mark long, hashes binary", whole).where(F.octet_length("hashes") > 0)
    full = saved(
        full.withColumnRenamed("doc_id", "node").join(needed, ["node", "mark"]).dropDuplicates(["node", "mark"]).select("node", "hashes"), "sets"
    )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for ours, theirs in zip(batch["ours"], batch["theirs"]):
                both = np.concatenate([np.frombuffer(ours.as_buffer(), np.uint64), np.frombuffer(theirs.as_buffer(), np.uint64)])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    with_b = pairs.join(full.select(F.col("node").alias("b"), F.col("hashes").alias("theirs")), "b")
    with_both = with_b.join(full.select(F.col("node").alias("a"), F.col("hashes").alias("ours")), "a")
    return saved(with_both.select("a", "b", "ours", "theirs").mapInArrow(similar, "a long, b long").distinct(), "confirmed")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles and the smallest id among the documents it is linked to.

    Documents link when their shingle sets share ``percent`` of their union or more, and links chain. Returns
    ``(doc_id, n_shingles, component_id)``, one row per input row. Words are separated by ASCII white space,
    and A-Z are lower-cased. Every link is confirmed on the full sets.

    At first each document is tried with one partner at a time, which soon joins most of every large group. Then all
    pairs are tried that are still apart.

    Null and blank texts have no shingles and link with nothing; a text of fewer words than a shingle has its whole
    sequence as one. Rows without a ``doc_id`` are left out; rows that repeat one each get the group of their own
    text. An empty table gives an empty result. Other columns are not read.
    """
    found = saved(_mapped(docs, shingle_words, "size long, mark long, sketch binary", _sketched), "sketches")
    # One document stands for all with the same set.
    sets = found.where("size > 0").groupBy("mark", "size").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    sets = saved(sets.withColumn("label", F.col("node")), "distinct_sets")
    # Smaller sets can't differ and still share 80 percent.
    large = sets.where(F.col("size") * (100 - percent) >= percent)
    counts = _slot_counts(large)
    confirm = lambda pairs: _confirmed(pairs, sets, docs, shingle_words, percent)

    def labelled(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        joined = nodes.drop("label").join(groups.withColumnRenamed("id", "node"), "node", "left")
        return joined.withColumn("label", F.coalesce("component", "node")).drop("component")

    apart, links = large, None
    while True:
        partners = saved(_candidates(apart, counts, percent, first_only=True), "partners")
        new = confirm(partners)
        links = new if links is None else saved(links.unionByName(new), "links")
        groups = saved(components(links), "groups")
        if new.count() * FEW <= partners.count():
            break
        apart = labelled(large.join(partners.select(F.col("a").alias("node")), "node"), groups)
    rest = confirm(_candidates(labelled(large, groups), counts, percent, first_only=False))
    groups = components(links.unionByName(rest))

    named = sets.join(groups, F.col("node") == F.col("id"), "left").select("mark", "size", F.coalesce("component", "node").alias("component"))
    return found.join(saved(named, "components"), ["mark", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
