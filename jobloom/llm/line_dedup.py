"""Fuzzy removal of repeated lines: of each group of nearly equal lines, one occurrence stays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.bitmap import value_filter
from jobloom.llm.graph import components
from jobloom.llm.pigeonhole import dealt
from jobloom.llm.storage import saved
from jobloom.llm.words import ALPHANUMERIC, BASE, INVERSE, Words, find_words, lowered_bytes, mixed, powers, text_blocks, word_hashes

# Lines are alike if at most one word in this many of the longer line is inserted, deleted or replaced.
WORDS_PER_EDIT = 5
# Distinct lines, about, in which frequent word runs are counted. The counts only decide by which runs lines meet.
COUNTED_LINES = 100_000
# Word runs are looked for in other lines a block of lines at a time. A line's number in its block takes two bytes.
BLOCK_WORDS = 1 << 20
NO_LINE = (1 << 16) - 1
# Each part of the word runs has about so many, told apart by 24 bits. Runs taken for equal only cost work.
PART_RUNS = 1 << 19
# Lines of so many words or more are compared one pair at a time.
LONG_LINE = 300
# Cells beside the diagonal that are tried first.
NARROW_BAND = 5
# Pairs of lines are compared word by word about so many words at a time.
PAIR_WORDS = 1 << 19
# Words are told apart by so many parities per line.
PARITIES = 1024

# words holds two bytes of each word's hash, enough to compare lines that share a run of words.
LINES = "doc_id long, line long, key long, words binary"


def _lines(block: pa.RecordBatch) -> pa.RecordBatch:
    """The lines with words of a block of texts. The case of A-Z, punctuation, spacing and the values of digits don't count."""
    data, texts_at = lowered_bytes(block["text"])
    breaks = np.flatnonzero(data == 10) + 1
    data[(data >= 48) & (data <= 57)] = 48
    lines_at = np.union1d(texts_at[:-1], breaks[breaks < len(data)]) if len(data) else texts_at[:1]
    words = find_words(data, np.append(lines_at, len(data)), ALPHANUMERIC)
    hashes = word_hashes(words)
    n = len(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, n))])
    full = np.flatnonzero(words.counts)
    begin, stop = words.first[full], words.first[full + 1]
    keys = mixed((sums[stop] - sums[begin]) * powers(INVERSE, n)[begin] if n else sums[:0])
    # The last of several texts that begin at one place is the one that has the line; those before it are empty.
    text = np.searchsorted(texts_at[:-1], lines_at[full], side="right") - 1
    number = np.searchsorted(breaks, lines_at[full], side="right") - np.searchsorted(breaks, texts_at[text], side="right")
    short = hashes.astype(np.uint16).tobytes()
    offsets = pa.array(np.append(begin, n).astype(np.int32) * 2).buffers()[1]
    return pa.RecordBatch.from_arrays(
        [
            block["doc_id"].take(pa.array(text)), pa.array(number), pa.array(keys.view(np.int64)),
            pa.Array.from_buffers(pa.binary(), len(full), [None, offsets, pa.py_buffer(short)]),
        ],
        ["doc_id", "line", "key", "words"],
    )


def edit_distance(a: list[int], b: list[int]) -> int:
    """Insertions, deletions and replacements of words that turn ``a`` into ``b``, a whole column of the table at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    last = 1 << len(a) >> 1
    up, down, distance = full, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        level = ((equal & up) + up ^ up) | equal | down
        rise = down | full & ~(level | up)
        fall = up & level
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | 1, fall << 1
        up = full & (fall | ~(equal | down | rise))
        down = full & rise & (equal | down)
    return distance if a else len(b)


def alike(a: list[int], b: list[int]) -> bool:
    longest = max(len(a), len(b))
    allowed = longest // WORDS_PER_EDIT
    return abs(len(a) - len(b)) <= allowed and edit_distance(a, b) <= allowed


def runs_to_share(n: int) -> int:
    """How many runs of three words a line of ``n`` words has in common with any line that is alike, at least.

    A line of L words has L - 2 runs, and each edit changes three at most. This is 1 or more from L = 6 on.
    """
    longer = range(max(n, 6), max(n, 6) + n // (WORDS_PER_EDIT - 1) + 1)
    return min(size - 2 - 3 * (size // WORDS_PER_EDIT) for size in longer if size - n <= size // WORDS_PER_EDIT or size == longer[0])


def word_runs(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of three words of ``lines``, the line it is in, and the number of words per line."""
    sizes = np.array([len(w) // 2 for w in lines["words"].to_pylist()], np.int64)
    words = np.frombuffer(b"".join(lines["words"].to_pylist()), np.uint16).astype(np.int64)
    line = np.repeat(np.arange(len(sizes)), sizes)
    runs = words[:-2] | words[1:-1] << 16 | words[2:] << 32
    inside = line[:-2] == line[2:]
    return runs[inside], line[:-2][inside], sizes


def _line_blocks(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather lines into blocks of about ``BLOCK_WORDS`` words and at most ``NO_LINE`` lines."""
    held: list[pa.RecordBatch] = []
    for batch in lines:
        for part in (batch.slice(i, 10_000) for i in range(0, len(batch), 10_000)):
            if held and (sum(map(len, held)) + len(part) > NO_LINE or sum(b["words"].nbytes for b in held) > 2 * BLOCK_WORDS):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


ASKED = "part long, block long, runs binary, lines binary, keys binary, missing binary"
ANSWERED = "block long, lines binary, keys binary, missing binary"


def _asked(lines: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per block of lines and part of the word runs: the block's runs there, each once, and the line that has it.

    Runs that the block has several times are shared already and name no line. One more row per block holds its
    lines' keys and how many of the runs that name the line must be found in other blocks.
    """
    schema = pa.schema([(c, pa.int64() if t == "long" else pa.binary()) for c, t in (f.split() for f in ASKED.split(", "))])
    for number, block in enumerate(_line_blocks(lines)):
        name = TaskContext.get().partitionId() << 32 | number
        runs, line, sizes = word_runs(block)
        hashes = mixed(runs.view(np.uint64))
        places = ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(24) | hashes & np.uint64((1 << 24) - 1)).view(np.int64)
        order = np.argsort(places)
        places, line = places[order], line[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        single = np.diff(first, append=len(places)) == 1
        alone = np.bincount(line[first[single]], minlength=len(sizes))
        lengths, at = np.unique(sizes, return_inverse=True)
        needed = np.array([runs_to_share(int(n)) for n in lengths], np.int64)[at]
        # Lines of four and five words can be alike without a common run; shorter ones are alike only if they are equal.
        missing = np.where(sizes > 5, needed - (sizes - 2 - alone), 0)[sizes > 3]
        keys = block["key"].to_numpy()[sizes > 3]
        numbers = np.where(sizes > 3, np.cumsum(sizes > 3) - 1, NO_LINE)
        names = np.where(single, numbers[line[first]], NO_LINE).astype(np.uint16)
        places = places[first]
        cuts = np.searchsorted(places, np.arange(parts + 1) << 24)
        low, high = places.astype(np.uint16), (places >> 16).astype(np.uint8)
        rows = [
            {"part": part, "block": name, "runs": low[a:b].tobytes() + high[a:b].tobytes(), "lines": names[a:b].tobytes()}
            for part, (a, b) in enumerate(pairwise(cuts.tolist())) if b > a
        ]
        rows.append({"part": -1 - name, "block": name, "keys": keys.tobytes(), "missing": missing.astype(np.int32).tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _answered(asked: pa.Table) -> pa.Table:
    """For one part of the word runs, the lines of each block that have a run found in another block too, once per run."""
    if asked["part"][0].as_py() < 0:
        return asked.select(["block", "lines", "keys", "missing"])
    runs = []
    for packed in asked["runs"].to_pylist():
        n = len(packed) // 3
        runs.append(np.frombuffer(packed, np.uint16, n).astype(np.int32) | np.frombuffer(packed, np.uint8, n, 2 * n).astype(np.int32) << 16)
    seen, shared = np.zeros(1 << 24, bool), np.zeros(1 << 24, bool)
    for found in runs:
        shared[found[seen[found]]] = True
        seen[found] = True
    lines = [np.frombuffer(names, np.uint16)[shared[found]] for names, found in zip(asked["lines"].to_pylist(), runs)]
    none = pa.nulls(len(asked), pa.binary())
    return pa.table({"block": asked["block"], "lines": pa.array([x[x != NO_LINE].tobytes() for x in lines], pa.binary()), "keys": none, "missing": none})


def _enough_shared(answers: pa.Table) -> pa.Table:
    """The keys of one block's lines that share as many runs with other lines as a line that is alike would."""
    keys, missing = (np.frombuffer(b"".join(answers[c].drop_null().to_pylist()), t) for c, t in (("keys", np.int64), ("missing", np.int32)))
    lines = np.frombuffer(b"".join(answers["lines"].drop_null().to_pylist()), np.uint16)
    return pa.table({"key": keys[np.bincount(lines, minlength=len(keys)) >= missing]})


def _filtered(lines: DataFrame, passes: Callable[[np.ndarray], np.ndarray], passing: bool = True) -> DataFrame:
    """The rows of ``lines (key, words)`` whose keys pass the filter, or else those whose keys don't."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch["key"].to_numpy()) == passing))

    return lines.select("key", "words").mapInArrow(each, "key long, words binary")


def different_lines(lines: DataFrame) -> DataFrame:
    """``(key, words)`` of each different line of ``lines`` once. Only lines that occur again, and few others, are moved for it."""
    repeated = saved(lines.groupBy("key").count().where("count > 1").select("key"), "repeated_keys")
    passes = value_filter(repeated, "key")
    once = saved(_filtered(lines, passes).groupBy("key").agg(F.first("words").alias("words")), "lines_once")
    return _filtered(lines, passes, passing=False).unionAll(once)


def comparable_lines(lines: DataFrame, n_words: int) -> DataFrame:
    """``(key, words)`` of those of the different lines ``lines`` that can be alike to another one.

    Most lines of a corpus have so many word runs of their own that no other line can be alike. To find them, only
    the runs' hashes are moved, packed by block; the words follow for the lines that are left.
    """
    parts = n_words // PART_RUNS + 1
    asked = lines.select("key", "words").mapInArrow(lambda batches: _asked(batches, parts), ASKED)
    answers = asked.groupBy("part").applyInArrow(_answered, ANSWERED)
    left = saved(answers.groupBy("block").applyInArrow(_enough_shared, "key long").distinct(), "comparable_keys")
    return saved(_filtered(lines, value_filter(left, "key")).join(left, "key", "left_semi"), "comparable_lines")


def _meeting_runs(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """``(run, key, size)``: word runs of each line, rare ones first, so many that lines that are alike have one in common.

    If two lines must share s runs, and all runs have one order, then the first of each line's runs, up to all but
    s - 1, have one in common. Lines of four and five words can be alike without a common run of three, so they
    also meet by their runs of two.
    """
    known, counts = frequent.value
    for batch in batches:
        for part in (batch.slice(i, 20_000) for i in range(0, len(batch), 20_000)):
            runs, line, sizes = word_runs(part)
            near = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            count = np.where(known[near] == runs, counts[near], 0)
            order = np.lexsort((runs, count, line))
            place = np.arange(len(line)) - np.searchsorted(line, line)
            lengths, at = np.unique(sizes, return_inverse=True)
            shared = np.array([runs_to_share(int(n)) for n in lengths], np.int64)[at]
            chosen = place < (sizes - 2 - shared + 1)[line]
            keys = part["key"].to_numpy()
            found = {(int(a) | int(b) << 16 | 1 << 48, keys[i], sizes[i]) for i in np.flatnonzero((sizes == 4) | (sizes == 5)) for a, b in pairwise(np.frombuffer(part["words"][i].as_py(), np.uint16))}
            pairs = np.array([*found], np.int64).reshape(-1, 3)
            pairs = np.concatenate([pairs, np.stack([runs[order][chosen], keys[line[chosen]], sizes[line[chosen]]], axis=1)])
            # A run that a line repeats comes several times in a row.
            new = np.ones(len(pairs), bool)
            new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[new, 0]), pa.array(pairs[new, 1]), pa.array(pairs[new, 2].astype(np.int32))], ["run", "key", "size"])


def _distances_within(words: np.ndarray, start: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, allowed: np.ndarray, band: int) -> np.ndarray:
    """Which pairs of lines have an edit distance of at most ``allowed``, seen by a table filled only ``band`` cells around its diagonal.

    No pair is taken wrongly; with a band as wide as the most edits allowed, none is missed either.
    """
    result = np.zeros(len(a), bool)
    pairs = np.arange(len(a))
    place = np.arange(max(sizes[a].max(), sizes[b].max()))[:, None]
    left = words[np.minimum(start[a] + place, len(words) - 1)]
    right = np.pad(words[np.minimum(start[b] + place, len(words) - 1)], ((band, band + 1), (0, 0)))
    step = np.arange(-band, band + 1, dtype=np.int16)[:, None]
    # Row d holds the distance between the first i words of a and the first i + d of b.
    distance = np.where(step < 0, np.int16(10_000), step) + np.zeros(len(a), np.int16)
    strides = [1 << i for i in range((2 * band).bit_length())]
    last, shift = sizes[a], sizes[b] - sizes[a] + band
    for i in range(int(last.max())):
        new = distance + (right[i : i + 2 * band + 1] != left[i])
        np.minimum(new[:-1], distance[1:] + np.int16(1), out=new[:-1])
        # Running minimum over the rows, in strides that double.
        new -= step
        for stride in strides:
            np.minimum(new[stride:], new[:-stride], out=new[stride:])
        distance = new + step
        ended = np.flatnonzero(last == i + 1)
        result[pairs[ended]] = distance[shift[ended], ended] <= allowed[ended]
        if i % 8 == 7:
            # Distances never fall from one word to the next, so pairs beyond their limit are settled.
            going = (last > i + 1) & (distance.min(axis=0) <= allowed)
            if going.sum() < 0.8 * len(going):
                pairs, last, shift, allowed = pairs[going], last[going], shift[going], allowed[going]
                left, right, distance = left[:, going], right[:, going], distance[:, going]
                if not len(pairs):
                    break
    return result


def alike_pairs(words: np.ndarray, start: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which lines ``a[i]`` and ``b[i]`` are alike; line x is ``words[start[x]:start[x] + sizes[x]]``.

    The table of edit distances is filled for many pairs at once, but only near its diagonal, as far as edits are allowed.
    """
    longest, shortest = np.maximum(sizes[a], sizes[b]), np.minimum(sizes[a], sizes[b])
    allowed = longest // WORDS_PER_EDIT
    result = (longest == 0) | (shortest == 0) & (longest <= allowed)
    filled = np.flatnonzero(shortest)
    # Two lines differ at most as much as word by word, from the first word up to some place and from the last one down to it.
    for some in np.split(filled, np.flatnonzero(np.diff(np.cumsum(shortest[filled]) // PAIR_WORDS)) + 1):
        n = shortest[some]
        first = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(first, n)
        forward, backward = (
            words[np.repeat(x, n) + place] != words[np.repeat(y, n) + place]
            for x, y in ((start[a[some]], start[b[some]]), ((start + sizes)[a[some]] - n, (start + sizes)[b[some]] - n))
        )
        ahead = np.concatenate([[0], np.cumsum(forward.astype(np.int64) - backward)])
        behind = np.concatenate([[0], np.cumsum(backward)])
        if len(some):
            least = np.minimum(np.minimum.reduceat(ahead, first), ahead[first + n]) - ahead[first] + behind[first + n] - behind[first]
            result[some] = least + longest[some] - n <= allowed[some]
    order = filled[~result[filled]]
    order = order[np.argsort(longest[order])]
    long = np.searchsorted(longest[order], LONG_LINE)
    for i in order[long:]:
        result[i] = alike(*(words[start[x] : start[x] + sizes[x]].tolist() for x in (a[i], b[i])))
    order = order[:long]
    # Most lines that are alike differ in a few words only, which a narrow band shows.
    for narrow, pairs in ((NARROW_BAND, 1024), (LONG_LINE, 256)):
        for chunk in (order[i : i + pairs] for i in range(0, len(order), pairs)):
            band = min(narrow, int(allowed[chunk].max()))
            near = chunk[np.abs(sizes[a[chunk]] - sizes[b[chunk]]) <= np.minimum(band, allowed[chunk])]
            if len(near):
                result[near] = _distances_within(words, start, sizes, a[near], b[near], allowed[near], band)
        order = order[~result[order]]
    return result


def _group_links(group: np.ndarray, key: np.ndarray, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Links between lines of the same groups that are alike; pairs already connected are skipped.

    An edit changes for at most two words whether they occur an odd number of times, so lines that differ in more
    of these parities than twice the allowed edits needn't be compared word by word.
    """
    sizes = np.array([len(w) // 2 for w in lines], np.int64)
    start = np.cumsum(sizes) - sizes
    words = np.frombuffer(b"".join(lines), np.uint16)
    _, sample, node = np.unique(key, return_index=True, return_inverse=True)
    odd = np.stack([np.packbits(np.bincount(words[start[i] : start[i] + sizes[i]] % PARITIES, minlength=PARITIES) & 1 > 0).view(np.uint64) for i in sample])
    label = np.arange(len(key))
    links = []
    compared = np.zeros(0, np.int64)

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal compared
        new = np.flatnonzero(label[node[a]] != label[node[b]])
        pairs, at = np.unique(np.minimum(node[a], node[b])[new] * len(key) + np.maximum(node[a], node[b])[new], return_index=True)
        fresh = ~np.isin(pairs, compared)
        compared = np.concatenate([compared, pairs[fresh]])
        a, b = a[new[at[fresh]]], b[new[at[fresh]]]
        good = alike_pairs(words, start, sizes, a, b)
        for i, j in zip(a[good], b[good]):
            one, other = label[node[i]], label[node[j]]
            if one != other:
                label[label == other] = one
                links.append((i, j))

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    rows = np.arange(len(group))
    for step in range(1, len(group)):
        rows = rows[: np.searchsorted(rows, len(group) - step)]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        allowed = np.maximum(sizes[rows], sizes[rows + step]) // WORDS_PER_EDIT
        maybe = (np.abs(sizes[rows] - sizes[rows + step]) <= allowed) & (label[node[rows]] != label[node[rows + step]])
        near, most = rows[maybe], 2 * allowed[maybe]
        near = near[np.bitwise_count(odd[node[near]] ^ odd[node[near + step]]).sum(axis=1, dtype=np.int64) <= most]
        waiting.append((near, near + step))
        # Neighbours come first, since they connect most groups; the other pairs are compared many at a time.
        if step == 1 or sum(len(a) for a, _ in waiting) > 4_000:
            compare(*map(np.concatenate, zip(*waiting)))
            waiting = []
    if waiting:
        compare(*map(np.concatenate, zip(*waiting)))
    ends = np.array(links, np.int64).reshape(-1, 2)
    return key[ends[:, 0]], key[ends[:, 1]]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between lines that are alike. Rows come sorted by group; the last group of a batch is carried over to the next."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        a, b = _group_links(rows["group"].to_numpy(), rows["key"].to_numpy(), rows["words"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        groups = batch["group"].to_numpy()
        cut = int(np.flatnonzero(groups == groups[-1])[0])
        if cut or held and held[-1]["group"][-1].as_py() != groups[0]:
            yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield links(pa.Table.from_batches(held))


def alike_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)`` links between the keys of ``distinct (key, words)``, enough to connect every two lines that are alike."""

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(word_runs(batch)[0])], ["run"])

    lines = distinct.select("key", "words")
    chance = F.shiftrightunsigned(F.xxhash64("key"), 33) / float(1 << 31)
    counted = lines.where(chance < COUNTED_LINES / max(1, lines.count())).mapInArrow(all_runs, "run long")
    counted = counted.groupBy("run").count().where("count > 2").toArrow().sort_by("run")
    known, counts = (np.append(counted[c].to_numpy(), last) for c, last in (("run", np.iinfo(np.int64).max), ("count", 0)))
    frequent = distinct.sparkSession.sparkContext.broadcast((known, counts))

    runs = lines.mapInArrow(lambda batches: _meeting_runs(batches, frequent), "run long, key long, size int")
    # Lines whose sizes differ too much can't be alike, so the lines of a run are parted at such gaps.
    by_size = Window.partitionBy("run").orderBy("size")
    gap = F.col("size") - F.lag("size", 1, 0).over(by_size) > F.floor(F.col("size") / WORDS_PER_EDIT)
    parted = dealt(runs, "run", "key").select("run", "key", "size", gap.cast("int").alias("gap"))
    parted = parted.select("run", "key", F.sum("gap").over(by_size).alias("part"))
    # Lines that have many runs in common meet once: runs with the same lines make one group.
    same_run = Window.partitionBy("run", "part")
    met = parted.select(
        F.min("key").over(same_run).alias("least"), F.bit_xor(F.xxhash64("key")).over(same_run).alias("group"), "key", F.count("*").over(same_run).alias("n")
    )
    groups = saved(met.where("n > 1").select("least", "group", "key").distinct(), "meeting_lines")
    # Groups with the same smallest key have most lines in common. Side by side, they needn't compare the same pairs again.
    dealt_out = groups.join(lines, "key").select("least", "group", "key", "words").repartition("least").sortWithinPartitions("least", "group")
    return dealt_out.select("group", "key", "words").mapInArrow(_verified, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, gone)``: per document with repeated lines, the numbers, from 0, of the lines to remove.

    Lines are compared by their words. Two lines are linked if the edit distance of their words is at most a fifth
    of the longer line. Links chain; of each group the occurrence in the smallest ``doc_id``, and there the first, stays.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield _lines(block)

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = saved(texts.mapInArrow(each, LINES), "lines")
    n_words = (lines.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // 2
    linked = saved(components(alike_links(comparable_lines(different_lines(lines), n_words))).withColumnRenamed("id", "key"), "linked_lines")

    distinct = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n"))
    repeated = distinct.join(linked, "key", "left").where("n > 1 OR component IS NOT NULL").select("key", F.coalesce("component", "key").alias("group"), "kept")
    keepers = repeated.groupBy("group").agg(F.min("kept").alias("kept"))
    keepers = saved(repeated.select("key", "group").join(keepers, "group").select("key", "kept"), "kept_lines")
    gone = lines.select("doc_id", "line", "key").join(keepers, "key").where(F.struct("doc_id", "line") != F.col("kept"))
    return saved(gone.groupBy("doc_id").agg(F.collect_set("line").alias("gone")), "repeated_lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; ``n_chars`` follows the text, and documents that lose all their words are left out.

    Lines without words are never removed, and documents without words pass as they are, as do null texts and
    rows without a ``doc_id``. Rows that repeat a ``doc_id`` count as one document and lose the same lines. An
    empty table stays empty. Other columns, whatever their names, only pass through.
    """
    gone = repeated_lines(docs)
    passes = value_filter(gone, "doc_id")

    @F.arrow_udf("boolean")
    def may_lose_lines(ids: pa.Array) -> pa.Array:
        return pa.array(passes(ids.fill_null(0).to_numpy(zero_copy_only=False)))

    # Documents that keep all their lines stay where they are.
    loses = F.col("doc_id").isNotNull() & may_lose_lines(F.col("doc_id").cast("long"))
    whole = docs.where(~loses)
    rows = docs.where(loses).select("doc_id", F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    text = F.col("doc.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i.cast("long"))), "\n")
    cut = rows.join(gone, "doc_id", "left").select("doc", "gone", F.when(F.col("gone").isNull(), text).otherwise(left).alias("text"))
    cut = cut.where(F.col("gone").isNull() | F.col("text").rlike("[0-9A-Za-z\\u0080-\\x{10FFFF}]"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    return whole.unionAll(cut.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns)))
