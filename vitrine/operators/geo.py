"""Geolocation: exact deduplication of the keyless point feed, and one centroid per zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exact import mean_of
from vitrine.operators.dedupe import drop_exact_duplicates


def geolocation_distinct(geolocation: DataFrame) -> DataFrame:
    """One row per distinct combination of all five columns; text compares exactly, NULLs equal NULLs."""
    return drop_exact_duplicates(geolocation)


def zip_centroids(points: DataFrame) -> DataFrame:
    """Per zip prefix: distinct points and the mean latitude and longitude over points with both coordinates.

    Coordinates are decimals, so the sums are exact and divided once.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    both = lat.isNotNull() & lng.isNotNull()
    sums = (
        points.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum(F.when(both, lat)).alias("_lat"),
            F.sum(F.when(both, lng)).alias("_lng"),
            F.count_if(both).alias("_located"),
        )
    )
    return sums.select(
        "zip_code_prefix",
        "points",
        mean_of(F.col("_lat"), F.col("_located")).alias("lat"),
        mean_of(F.col("_lng"), F.col("_located")).alias("lng"),
    )


# Bounding box of Brazil in degrees: southernmost and northernmost latitude, westernmost and easternmost longitude,
# its islands in the Atlantic included.
COUNTRY_LAT = (-33.75, 5.27)
COUNTRY_LNG = (-73.99, -28.84)


def geolocation_outliers(points: DataFrame) -> DataFrame:
    """Distinct points whose coordinates fall outside the country's bounding box, for cleaning zip centroids."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(F.lit(COUNTRY_LAT[0]), F.lit(COUNTRY_LAT[1])) & lng.between(
        F.lit(COUNTRY_LNG[0]), F.lit(COUNTRY_LNG[1])
    )
    return points.where(lat.isNotNull() & lng.isNotNull() & ~inside)


# Accented letters of Portuguese and their plain forms, in matching order (composed forms only; decomposed accents
# are combining marks, removed separately).
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"
COMBINING_MARKS = "[\\u0300-\\u036f]"


def normalised_place(col: str) -> Column:
    """A place name folded for comparison: lower case, accents removed (composed or decomposed), outer spaces cut."""
    lowered = F.lower(F.regexp_replace(F.col(col), COMBINING_MARKS, ""))
    return F.trim(F.translate(lowered, ACCENTED, PLAIN))


def city_spelling_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Cities written in more than one way across customer and seller records.

    Per (state, normalised city) with at least two distinct spellings: the number of spellings, the records using
    them, and the most used spelling (ties by binary order). Spellings are counted per value first, so a common
    city is combined on the map side.
    """
    places = customers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).unionByName(
        sellers.select(F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))
    )
    per_spelling = (
        places.where(F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("_records"))
        .withColumn("normalised_city", normalised_place("city"))
    )
    best = F.min(F.struct((-F.col("_records")).alias("_n"), F.col("city").alias("_city")))
    return (
        per_spelling.groupBy("state", "normalised_city")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("_records").cast("long").alias("records"),
            best.alias("_best"),
        )
        .where(F.col("spellings") >= 2)
        .select("state", "normalised_city", "spellings", "records", F.col("_best._city").alias("most_used_spelling"))
    )
