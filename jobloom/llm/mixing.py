"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.storage import saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
# Words in a block. Sources that would have fewer than MIN_BLOCKS such blocks are cut into smaller ones, so that a slot more
# or less doesn't take them far from their target.
BLOCK_WORDS = 64
MIN_BLOCKS = 64
# Slots of the schedule, and documents of a source, that are numbered together in one group.
GROUP_ROWS = 10_000

# The fractional parts of n times the golden ratio fill the unit interval evenly at every n. Points are whole numbers
# below 2^31, and the odd step visits each once before it repeats.
POINTS = 1 << 31
GOLDEN_STEP = 1327217885
# Equal cells of the interval by which points find the source whose part they fall into.
CELLS = 1 << 10


def n_words(text: Column) -> Column:
    """The number of runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, source_size)``, one row per source.

    Sources in the order of their names, null last, get ``weights`` in turn and share ``TOTAL_SHARE`` of all
    words by weight. No target exceeds ``MAX_PASSES`` times its source; what is cut off goes to the others by
    weight. The sources that are cut are those with the least size per weight, so one ordered pass finds them.
    The table of sources is as long as the list of weights that a mix is given, so its order is made in one task.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(named) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    fullness = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    up_to = fullness.rowsBetween(Window.unboundedPreceding, -1)
    after = fullness.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = MAX_PASSES * F.col("source_size")
    budget = TOTAL_SHARE * F.sum("source_size").over(everything) - MAX_PASSES * F.coalesce(F.sum("source_size").over(up_to), F.lit(0))
    # With all sources of lower fullness at their caps, the words per unit of weight that are left for this one.
    rate = budget / F.sum("weight").over(after)
    shares = weighted.withColumn("rate", rate).withColumn("full", F.col("rate") * F.col("weight") >= cap)
    level = F.max(F.when(~F.col("full"), F.col("rate"))).over(everything)
    return shares.select(
        "source", "source_size", F.when(F.col("full"), cap).otherwise(F.col("weight") * level).cast("double").alias("target")
    )


def numbered(rows: DataFrame, keys: list[str], group: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys`` that come earlier.

    ``group`` rises with the order. Sums are taken within each group and, over group totals, between them, so a
    key with most of the rows is spread over many tasks.
    """
    rows = rows.withColumn("_group", group).withColumn("_amount", amount.cast("long"))
    totals = rows.groupBy(*keys, "_group").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_group", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    return (
        summed.join(offsets, [*keys, "_group"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_group", "_amount", "_inside", "_offset")
    )


def schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """``(slot, source_no, turn)``: the source of each slot of the mix and how many slots it had before.

    ``targets (source_no, slots)`` has the number of slots that each source should get. Slot n takes the source into whose
    part of the cumulative numbers the n-th golden-ratio point falls.
    """
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    upper = F.floor(F.sum("slots").over(so_far) / F.sum("slots").over(Window.partitionBy()) * POINTS)
    parts = targets.where("slots > 0").select("source_no", upper.alias("upper"))
    parts = parts.withColumn("lower", F.lag("upper", 1, 0).over(Window.orderBy("source_no"))).where("upper > lower")
    width = POINTS // CELLS
    cells = parts.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") / width), F.floor((F.col("upper") - 1) / width))))
    points = targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), (F.col("id") % POINTS * GOLDEN_STEP % POINTS).alias("point"))
    slots = (
        points.withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where("point >= lower AND point < upper")
        .select("slot", "source_no")
    )
    return numbered(slots, ["source_no"], F.floor(F.col("slot") / GROUP_ROWS), [F.col("slot")], F.lit(1), "turn")


def mixed_corpus(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` as ``(rows, pieces)``.

    ``rows (row, doc_id, size, source_size, target)`` has one row per row of ``docs``. ``pieces (slot, row, from_word,
    n_words)`` is the mix itself: in the order of slots, which words of which row to read. Each source's
    documents are shuffled by a hash of their ids and cut into blocks of equal size, ``BLOCK_WORDS`` words unless the source is small; each slot of the
    schedule takes its source's next block, from the start again after the last, ``MAX_PASSES`` times at most.

    A null text has no words and is never taken. A null source is a source of its own, the last. Repeated rows are
    mixed as separate documents. An empty table gives no rows. The same table gives the same mix again.
    """
    rows = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
            n_words(F.col("text").cast("string")).alias("size"),
        ),
        "sizes",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    n_blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    targets = saved(
        targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
        .withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / MIN_BLOCKS))))
        .withColumn("n_blocks", n_blocks)
        .withColumn("slots", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("n_blocks")).otherwise(0.0)),
        "targets",
    )
    rows = rows.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("row", "doc_id", "size", "source_no", "source_size", "target", "block_words")

    n_rows = rows.count()
    n_slots = round(targets.agg(F.sum("slots")).first()[0] or 0)
    shuffled = F.shiftrightunsigned(F.xxhash64("doc_id"), 33)
    group = F.floor(shuffled * F.lit(max(1, n_rows // GROUP_ROWS)) / POINTS)
    placed = numbered(
        rows.where("size > 0").select("row", "doc_id", "size", "source_no", "block_words"), ["source_no"], group,
        [shuffled, F.col("doc_id"), F.col("size"), F.col("row")], F.col("size"), "offset",
    )
    words = F.col("block_words")
    first, last = (F.floor(x / words) for x in (F.col("offset"), F.col("offset") + F.col("size") - 1))
    start = F.greatest(F.col("offset"), F.col("block") * words)
    stop = F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * words)
    blocks = placed.withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no", "block", "row", (start - F.col("offset")).alias("from_word"), (stop - start).alias("n_words")
    )
    turns = (
        schedule(targets, n_slots).join(targets.select("source_no", "n_blocks"), "source_no")
        .where(F.col("turn") < MAX_PASSES * F.col("n_blocks"))
        .select("slot", "source_no", (F.col("turn") % F.col("n_blocks")).alias("block"))
    )
    return rows.drop("source_no", "block_words"), turns.join(blocks, ["source_no", "block"]).select("slot", "row", "from_word", "n_words")


def taken_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(row, doc_id, size, source_size, target, taken)`` per row of ``docs``: the words the mix takes of it, repeats counted."""
    rows, pieces = mixed_corpus(docs, weights)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def documents_in_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` that the mix takes words of, with all their columns and a struct ``mix (size, target, taken)``.

    Rows that repeat a ``doc_id`` carry the sums of all of them; rows without one are left out.
    """
    taken = saved(
        taken_words(docs, weights).groupBy("doc_id").agg(
            F.struct(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).alias("mix")
        ).where("mix.taken > 0"),
        "taken",
    )
    return docs.drop("mix").join(taken, "doc_id")
