"""Pay forecasting: two random forests predict a title's band midpoint and half range.

Features are how far the title's and the job category's pay usually lies from that of its year, and the year. Forests do not
extrapolate, so every year after the training range gets the same band per
title. This is expected of the model, not a defect.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.pay import format_salary_band, parse_salary_band
from jobloom.session import shared_dir

# Last year whose bands are known; later years are forecast.
CUTOFF_YEAR = 2020
TEST_FRACTION = 0.1
HISTORY_COLUMNS = ["job_type", "job_name", "year", "salary"]
# What the forests predict, and the columns of their predictions.
TARGETS = {"mid": "mid_pred", "half_range": "half_pred"}


def parse_pay_history(history: DataFrame) -> DataFrame:
    """Add ``low``, ``high``, ``mid`` and ``half_range`` (thousands a month) from each band."""
    band = parse_salary_band(F.col("salary"))
    return history.select(
        *HISTORY_COLUMNS,
        band["low"].alias("low"),
        band["high"].alias("high"),
        band["mid"].alias("mid"),
        band["half_range"].alias("half_range"),
    )


def split_pay_history(history: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Tag rows ``known`` (year up to the cutoff) or ``forecast``; a null year is in neither."""
    return history.where(F.col("year").isNotNull()).select(
        *HISTORY_COLUMNS,
        F.when(F.col("year") <= cutoff, F.lit("known")).otherwise(F.lit("forecast")).alias("period"),
    )


def holdout_split(rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 42) -> DataFrame:
    """Assign each row to ``train`` or ``test`` independently, reproducibly.

    A row's draw is a hash of the seed, its values and its occurrence number
    among equal rows, so equal rows are decided separately and the split does
    not depend on partitioning.
    """
    cols = list(rows.columns)
    occurrence = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    numbered = rows.withColumn("_n", occurrence)
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_n")).bitwiseAND(F.lit((1 << 53) - 1))
    draw = bits.cast("double") / float(1 << 53)
    return numbered.withColumn("split", F.when(draw < test_fraction, "test").otherwise("train")).drop("_n")


def training_rows(history: DataFrame, cutoff: int = CUTOFF_YEAR, seed: int = 42) -> DataFrame:
    """Known, parsable rows with their ``split`` and targets."""
    known = split_pay_history(history, cutoff).where(F.col("period") == "known").drop("period")
    parsed = parse_pay_history(known).where(F.col("mid").isNotNull())
    return holdout_split(parsed, seed=seed)


# A title's or category's pay counts as if this many rows of average pay came with it.
PRIOR_ROWS = 1
# Training rows are split into this many folds, and each row's means come from the other folds.
FOLDS = 5


def target_sums(train: DataFrame, column: str) -> DataFrame:
    """Per value of ``column`` and fold, the number of rows and by how much their targets exceed their years' means, in all."""
    sums = [F.sum(F.col(t) - F.col(f"year_{t}")).alias(t) for t in TARGETS]
    return train.where(F.col(column).isNotNull()).groupBy(column, "fold").agg(F.count(F.lit(1)).alias("rows"), *sums).checkpoint()


def mean_targets(sums: DataFrame, column: str) -> DataFrame:
    """Per value of ``column``, the mean distance of midpoint and half range from those of the year, drawn towards 0."""
    means = [(F.sum(t) / (F.sum("rows") + PRIOR_ROWS)).alias(f"{column}_{t}") for t in TARGETS]
    return sums.groupBy(column).agg(*means).checkpoint()


def mean_targets_elsewhere(sums: DataFrame, column: str) -> DataFrame:
    """Per value of ``column`` and fold, the same means over the rows of the other folds."""
    every = sums.groupBy(column).agg(*(F.sum(c).alias(f"all_{c}") for c in ("rows", *TARGETS)))
    other = lambda c: F.col(f"all_{c}") - F.col(c)
    means = [(other(t) / (other("rows") + PRIOR_ROWS)).alias(f"{column}_{t}") for t in TARGETS]
    return sums.join(every, column).select(column, "fold", *means)


@dataclass
class SalaryModel:
    """Two forests over numbers: how the title and the category pay beside others in the same year, and the year."""

    model: PipelineModel
    titles: DataFrame
    kinds: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``mid_pred`` and ``half_pred``; unseen titles and categories count as average ones."""
        known = rows.join(self.titles, "job_name", "left").join(self.kinds, "job_type", "left")
        return self.model.transform(known.fillna(0.0, FEATURES))


FEATURES = [f"{c}_{t}" for c in ("job_name", "job_type") for t in TARGETS]


def fit_salary_model(train: DataFrame, seed: int = 42, num_trees: int = 20, max_depth: int = 5) -> SalaryModel:
    """Fit two independent forests (midpoint, half range) on ``train``.

    Titles and categories enter by their mean pay, so the size of the forests doesn't follow the number of titles.
    The forests learn from means over other folds, so that no row's own pay tells them what to predict for it. Equal
    rows are in one fold.
    """
    shared_dir(train.sparkSession)
    years = train.groupBy("year").agg(*(F.avg(t).alias(f"year_{t}") for t in TARGETS))
    train = train.join(years, "year").withColumn("fold", F.pmod(F.xxhash64("job_name", "job_type", "year", *TARGETS), F.lit(FOLDS)))
    sums = {c: target_sums(train, c) for c in ("job_name", "job_type")}
    for c in sums:
        train = train.join(mean_targets_elsewhere(sums[c], c), [c, "fold"], "left")
    # Forests draw rows by partition and position, so the seed fixes the result only if the rows alone decide both.
    order = ["job_name", "job_type", "year", *TARGETS]
    train = train.repartition(*order).sortWithinPartitions(*order)
    assembler = VectorAssembler(inputCols=[*FEATURES, "year"], outputCol="features", handleInvalid="keep")
    forests = [
        RandomForestRegressor(
            featuresCol="features", labelCol=target, predictionCol=prediction,
            numTrees=num_trees, maxDepth=max_depth, seed=seed + i,
        )
        for i, (target, prediction) in enumerate(TARGETS.items())
    ]
    model = Pipeline(stages=[assembler, *forests]).fit(train.fillna(0.0, FEATURES))
    return SalaryModel(model, *(mean_targets(sums[c], c) for c in sums))


def salary_model_rmse(model: SalaryModel, rows: DataFrame) -> DataFrame:
    """RMSE of midpoint and half range on the train and test rows (four rows); null for a split without rows."""
    predicted = model.transform(rows)
    error = lambda target, split: F.sqrt(F.avg(F.when(F.col("split") == split, F.pow(F.col(TARGETS[target]) - F.col(target), 2))))
    cells = [F.struct(F.lit(t).alias("target"), F.lit(s).alias("split"), error(t, s).alias("rmse")) for t in TARGETS for s in ("train", "test")]
    return predicted.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def forecast_rows(model: SalaryModel, history: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """The predicted band ``'<a>k-<b>k'`` of every input row after the cutoff (repeats kept)."""
    future = history.where(F.col("year") > cutoff).select("job_type", "job_name", "year")
    predicted = model.transform(future)
    return predicted.select(
        "job_type",
        "job_name",
        F.col("year").cast("int"),
        format_salary_band(F.col("mid_pred"), F.col("half_pred")).alias("salary"),
    )


def forecast_backtest(history: DataFrame, first: int = 2016, last: int = CUTOFF_YEAR, seed: int = 42) -> DataFrame:
    """Per year, the midpoint error of a model that only knows earlier years, and of repeating each title's last pay.

    Rows of titles without an earlier year are left out, and so are years without any other rows.
    """
    shared_dir(history.sparkSession)
    rows = parse_pay_history(history).where("year IS NOT NULL AND mid IS NOT NULL").distinct()
    rows = rows.withColumn("title", F.to_json(F.struct("job_type", "job_name"), {"ignoreNullFields": "false"})).checkpoint()
    results = []
    for year in range(first, last + 1):
        earlier, now = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        last_pay = (
            earlier.groupBy("title", F.col("year").alias("before")).agg(F.avg("mid").alias("mid"))
            .groupBy("title").agg(F.max_by("mid", "before").alias("last_mid"))
        )
        now = now.join(last_pay, "title")
        if now.isEmpty():
            continue
        predicted = fit_salary_model(earlier, seed=seed).transform(now)

        def error(guess: str) -> Column:
            return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("mid"), 2)))

        results.append(
            predicted.agg(
                F.lit(year).alias("year"), F.count(F.lit(1)).alias("rows"),
                error("mid_pred").alias("model_rmse"), error("last_mid").alias("last_rmse"),
            )
        )
    empty = history.sparkSession.createDataFrame([], "year int, rows long, model_rmse double, last_rmse double")
    return reduce(DataFrame.unionByName, results, empty)
