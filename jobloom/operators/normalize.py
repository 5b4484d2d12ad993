"""Normalization of raw postings: places, monthly pay band and work nature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.numbers import parse_int_strict
from jobloom.functions.pay import normalize_salary
from jobloom.functions.places import place_piece, place_rule_fallback
from jobloom.operators.sizing import broadcast_if_small, has_at_most
from jobloom.schema import RAW_POSTING_COLUMNS

PLACE_COLUMNS = ("company_location", "job_position")


def city_lookup(cities_text: DataFrame) -> DataFrame:
    """One province per exact city name: ``(city, province, city_id)``.

    Rows with a null name or province are dropped. For a name listed under
    several provinces, the row with the highest integer id wins; rows whose id is
    not an integer lose to any that is, and among those the greatest id text
    wins. Joining on ``city`` therefore never multiplies rows.
    """
    rows = (
        cities_text.select(
            F.col("name").cast("string").alias("city"),
            F.col("parentname").cast("string").alias("province"),
            F.col("id").cast("string").alias("id_text"),
        )
        .where(F.col("city").isNotNull() & F.col("province").isNotNull())
        .withColumn("city_id", parse_int_strict(F.col("id_text")))
    )
    order = F.struct(F.col("city_id").isNotNull(), F.col("city_id"), F.col("id_text"))
    best = F.max_by(F.struct("province", "city_id"), order)
    return rows.groupBy("city").agg(best.alias("best")).select(
        "city", F.col("best.province").alias("province"), F.col("best.city_id").alias("city_id")
    )


# Largest city lookup inlined into the plan as a map literal.
INLINE_LOOKUP_MAX_ROWS = 5_000


def normalize_places(df: DataFrame, columns, lookup: DataFrame) -> DataFrame:
    """Rewrite each place column as ``province/city`` (rules in ``jobloom.functions.places``).

    The city lookup is small: up to ``INLINE_LOOKUP_MAX_ROWS`` cities it is
    inlined as a map literal (no join at all, which also spares a stream one
    broadcast per micro-batch); above that it is joined by broadcast after a
    size check. Either way the postings are never shuffled.
    """
    pairs = lookup.select("city", "province")
    if has_at_most(pairs, INLINE_LOOKUP_MAX_ROWS):
        entries = [F.lit(v) for r in pairs.collect() for v in (r["city"], r["province"])]
        table = F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")
        out = df
        for c in columns:
            piece = place_piece(F.col(c))
            out = out.withColumn(c, place_rule_fallback(piece, F.try_element_at(table, piece)))
        return out
    cities = broadcast_if_small(pairs)
    out = df
    for c in columns:
        piece, prov, city = f"_{c}_piece", f"_{c}_province", f"_{c}_city"
        side = cities.select(F.col("city").alias(city), F.col("province").alias(prov))
        out = out.withColumn(piece, place_piece(F.col(c)))
        out = out.join(side, out[piece] == side[city], "left")
        out = out.withColumn(c, place_rule_fallback(F.col(piece), F.col(prov))).drop(piece, prov, city)
    return out


def work_nature(channel):
    """0 for exactly ``intern``, 1 for anything else (``Intern``, ``''`` and null included)."""
    return F.when(channel == "intern", F.lit(0)).otherwise(F.lit(1))


def normalize_postings(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every posting row with normalized places, a monthly pay band and work nature.

    ``postings`` is the loaded raw table (nulls already ``''``). The result has
    the 22 input columns, with ``company_location`` and ``job_position``
    rewritten, plus ``salary`` and ``work_nature``. Repeated rows are kept.
    """
    out = normalize_places(postings, PLACE_COLUMNS, lookup)
    out = out.withColumn("salary", normalize_salary(F.col("job_money")))
    out = out.withColumn("work_nature", work_nature(F.col("job_type")).cast("int"))
    return out.select(*RAW_POSTING_COLUMNS, "salary", "work_nature")


def place_normalization(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct free-text place of the postings with its ``province/city``."""
    places = (
        postings.select(F.coalesce(F.col("company_location"), F.lit("")).alias("place"))
        .union(postings.select(F.coalesce(F.col("job_position"), F.lit("")).alias("place")))
        .distinct()
    )
    return normalize_places(places.withColumn("location", F.col("place")), ["location"], lookup)


def pay_normalization(postings: DataFrame) -> DataFrame:
    """Each distinct free-text pay of the postings with its monthly band."""
    pays = postings.select(F.coalesce(F.col("job_money"), F.lit("")).alias("job_money")).distinct()
    return pays.withColumn("salary", normalize_salary(F.col("job_money")))
