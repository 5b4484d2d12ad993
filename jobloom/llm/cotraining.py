"""Document quality by co-training: a classifier of words and one of metadata teach each other."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved
from jobloom.operators.sizing import broadcast_if_small

# Labelled documents that the classifiers are fitted on: a sample by a hash of the id with about this many rows at most.
# Everything else is done for all documents.
LABELLED_ROWS = 12_000
ROUNDS = 3
CONFIDENT = 0.97
WORD_FEATURES = 1 << 13
# Share of the labelled sample that isn't trained on but sets how the two views are weighed.
CALIBRATION_PERCENT = 25

VIEWS = ("words", "metadata")


def _chance(key: str) -> Column:
    """A number from 0 up to 1 that depends on the id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), 33) / float(1 << 31)


def with_views(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, metadata)``: a vector of the text's words and symbols, and one of the facts about the document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.length(text) + 1.0
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[^\p{L}\s]{1,4}"), F.lit(0))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    facts = docs.select(
        "doc_id", tokens.alias("tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("none")).alias("source"), F.coalesce(F.col("lang").cast("string"), F.lit("none")).alias("lang"),
        F.log(size).alias("size"), share(r"\n").alias("lines"), share(r"\p{Lu}").alias("capitals"), share(r"[^\p{L}\s.,]").alias("symbols"),
        share(r"\s").alias("spaces"), share(r"\b(\w+)\W+\1\b").alias("repeats"),
    )
    counted = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=WORD_FEATURES).transform(facts)
    words = Normalizer(inputCol="counts", outputCol="words").transform(counted)
    columns = ["source", "lang", "size", "lines", "capitals", "symbols", "spaces", "repeats"]
    return FeatureHasher(inputCols=columns, outputCol="metadata", numFeatures=1 << 10).transform(words).select("doc_id", *VIEWS)


def _fitted(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=view, labelCol="label", maxIter=25, regParam=1e-3, probabilityCol=f"p_{view}", rawPredictionCol=f"raw_{view}", predictionCol=f"is_{view}"
    ).fit(rows)


def _good(view: str) -> Column:
    return vector_to_array(F.col(f"p_{view}"))[1]


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, words_score, metadata_score, quality, kept)`` per row of ``docs``.

    A labelled document is good if its ``quality`` is 1 and it isn't ``toxic``. In each round both classifiers label
    all unlabelled documents, and what one is sure of joins the other's training rows. ``quality`` combines both, weighed
    on labelled documents that neither was trained on; documents of 0.5 or more are kept.

    Missing texts and metadata are values like any other, repeated rows are scored alike, and other columns aren't
    read. If the labels are missing or all the same, nothing can be learned: the scores are null and all documents kept.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        ((F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0)).cast("double").alias("label")
    )
    n_labels = max(1, marked.count())
    sample = saved(marked.where(_chance("doc_id") < LABELLED_ROWS / n_labels), "labelled_ids")
    known = saved(with_views(docs.join(broadcast_if_small(sample.select("doc_id")), "doc_id", "left_semi")).join(sample, "doc_id"), "labelled")
    if known.select("label").distinct().count() < 2:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("words_score"), none.alias("metadata_score"), none.alias("quality"), F.lit(True).alias("kept"))

    pool = saved(with_views(docs.join(broadcast_if_small(marked.select("doc_id")), "doc_id", "left_anti")), "unlabelled")
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(100)) < CALIBRATION_PERCENT
    train = known.where(~calibrating)
    rows = {view: train for view in VIEWS}
    for _ in range(ROUNDS):
        models = {view: _fitted(rows[view], view) for view in VIEWS}
        guessed = pool
        for view in VIEWS:
            guessed = models[view].transform(guessed)
        for view, other in zip(VIEWS, reversed(VIEWS)):
            sure = guessed.where((_good(other) > CONFIDENT) | (_good(other) < 1 - CONFIDENT))
            rows[view] = train.select(view, "label").unionByName(sure.select(view, F.round(_good(other)).alias("label")))
    models = {view: _fitted(rows[view], view) for view in VIEWS}

    def scored(frame: DataFrame) -> DataFrame:
        for view in VIEWS:
            frame = models[view].transform(frame).withColumn(f"{view}_logit", vector_to_array(F.col(f"raw_{view}"))[1])
        return VectorAssembler(inputCols=[f"{view}_logit" for view in VIEWS], outputCol="both").transform(frame)

    held = scored(known.where(calibrating))
    if held.select("label").distinct().count() < 2:
        held = scored(known)
    combined = _fitted(held, "both")
    return combined.transform(scored(with_views(docs))).select(
        "doc_id", _good("words").alias("words_score"), _good("metadata").alias("metadata_score"), _good("both").alias("quality"), (_good("both") >= 0.5).alias("kept")
    )
