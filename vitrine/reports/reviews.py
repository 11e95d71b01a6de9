"""Review text reports: which words go with good and bad scores."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.exact import mean_of, ratio_pct


def words_of(text: str) -> set[str]:
    """The distinct runs of letters in `text`, in lower case and without accents."""
    plain = (c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return set("".join(c if c.isalpha() else " " for c in plain).split())


@F.pandas_udf(T.ArrayType(T.StringType()))
def _distinct_words(title: pd.Series, message: pd.Series) -> pd.Series:
    pairs = zip(title.fillna(""), message.fillna(""), strict=True)
    return pd.Series([sorted(words_of(f"{a} {b}")) for a, b in pairs], dtype=object)


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Per word: scored reviews that contain it, their mean score and the percentage with a score of 1 or 2.

    A word counts once per review. Words are summed before the shuffle, so one that most reviews contain is no hot key.
    """
    written = F.col("review_comment_title").isNotNull() | F.col("review_comment_message").isNotNull()
    scored = reviews.where(F.col("review_score").isNotNull() & written)
    words = scored.select("review_score", F.explode(_distinct_words("review_comment_title", "review_comment_message")).alias("word"))
    sums = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("_scores"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    return sums.select(
        "word",
        "reviews",
        mean_of(F.col("_scores"), F.col("reviews")).alias("avg_score"),
        ratio_pct(F.col("_low"), F.col("reviews")).alias("detractor_pct"),
    )
