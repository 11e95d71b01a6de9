"""Finds personal data in texts, and words that give it away, with DataFrame functions only.

E-mail addresses, IP addresses, card and phone numbers are found by patterns. A word in the same text can reveal it as
surely as the value itself, for instance the name that always stands before one phone number. How strongly a word reveals
a value is estimated from the corpus: the information that the word gives about the value (their pointwise mutual
information over documents), as a share of all the information in the value. Words above a threshold are removed
everywhere in the documents that hold the value, and the values themselves are generalised to their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import fresh_folder, stored_keys

# Each pattern finds the same matches as its plain form in the comment. A match can only begin where the last one ended
# or where no part of it stands before, and repetitions give nothing back: long runs of letters or digits take linear
# time and no stack.
_PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*_PATTERNS, "term"]
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the Luhn algorithm."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of `pattern` in `text` with their places, counted in code points.

    Spark's functions return the matches or the parts between them, not their places, so the lengths are summed up.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda between, value: F.struct(F.length(between).alias("before"), value.alias("value")),
    )

    def add(done: Column, part: Column) -> Column:
        start = done.at + part.before
        end = start + F.coalesce(F.length(part.value), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part.value.alias("value")
        )
        return F.struct(end.alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done.spans)
    return F.filter(found, lambda span: span.value.isNotNull() & _is_valid(kind, span.value))


def personal_values(text: Column) -> Column:
    """The e-mail addresses, IP addresses, card and phone numbers of a text, as an array of structs in text order.

    Fields: start and end (code points, end exclusive), kind (its place in `KINDS`) and value. Matches are found from left
    to right without overlap for each kind; those that fail the kind's test are left out, not tried again in part.
    A null text has none.
    """
    none = F.array().cast(f"array<{_SPAN}>")
    has = {"email": text.contains("@"), "phone": text.contains("+"), "card": text.rlike("[0-9]"), "ip": text.rlike(r"[0-9]\.[0-9]")}
    found = [F.when(has[kind], _matches(text, F.lit(pattern), kind)).otherwise(none) for kind, pattern in _PATTERNS.items()]
    return F.array_sort(F.concat(*found))


def revealing_words(docs: DataFrame, row: Column, text: str, min_documents: int, min_disclosure: float) -> DataFrame:
    """Words that reveal a personal value of the same text: `row` and `words`, in lower case, for rows that have any."""
    spark = docs.sparkSession
    words = F.array_distinct(F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}]+"), lambda word: F.length(word) >= 4))
    entities = F.transform(personal_values(F.col(text)), lambda v: F.concat_ws(":", v.kind, F.lower(v.value)))
    values = docs.select(row.alias("row"), F.explode(F.array_distinct(entities)).alias("entity"))
    folder = fresh_folder(spark, "personal-values")  # small beside the texts, and read several times
    values.write.parquet(folder)
    values = spark.read.schema(values.schema).parquet(folder)

    # A value in fewer documents cannot stand with any word in enough of them.
    known = values.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= min_documents)
    held = values.distinct().join(known.select("entity"), "entity").groupBy("row").agg(F.collect_list("entity").alias("entities"))
    holders, _ = stored_keys(held.select("row"))  # only their texts are shuffled
    texts = docs.select(row.alias("row"), F.col(text)).join(holders, "row", "left_semi").select("row", words.alias("terms"))
    texts = texts.join(held, "row").dropDuplicates(["row"])
    near = texts.select("row", "terms", F.explode("entities").alias("entity")).select("row", "entity", F.explode("terms").alias("term"))
    together = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_documents)
    terms = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    rows = F.lit(float(max(docs.count(), 1)))

    counted = together.join(known, "entity").join(terms, "term")
    shared = F.log2(F.col("both") * rows / (F.col("with_entity") * F.col("with_term")))
    revealing = counted.where(shared >= min_disclosure * F.log2(rows / F.col("with_entity")))
    revealing = revealing.where(F.col("with_entity") < rows).select("entity", "term")
    return near.join(revealing, ["entity", "term"]).groupBy("row").agg(F.collect_set("term").alias("words"))


def _places(text: Column, words: Column, values: Column) -> Column:
    """Where any of `words` stands in `text` as a whole word, outside `values`."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    return F.filter(_matches(text, pattern, "term"), lambda w: ~F.exists(values, lambda v: (v.start < w.end) & (w.start < v.end)))


def _generalised(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in brackets; of overlapping spans, only the first is replaced."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def add(done: Column, span: Column) -> Column:
        between = F.substr(text, done.at + 1, span.start - done.at)
        replaced = F.concat(done.text, between, F.element_at(names, span.kind + 1))
        free = span.start >= done.at
        return F.struct(
            F.when(free, span.end).otherwise(done.at).alias("at"), F.when(free, replaced).otherwise(done.text).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, add, lambda done: F.concat(done.text, F.substr(text, done.at + 1, F.length(text))))


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    min_documents: int = 3,
    min_disclosure: float = 0.9,
) -> DataFrame:
    """`docs` with the column `personal`: a struct of `spans`, in text order, and `text`, generalised.

    Spans are those of `personal_values` and, with kind "term", all words of four or more letters that give away
    `min_disclosure` of the information in a value of their text and share at least `min_documents` rows with it, wherever they
    stand. A null text counts as empty. Rows that are equal in `key` and `text` get equal results. A column of `docs` named `personal` is replaced.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    words = revealing_words(docs, row, text, min_documents, min_disclosure)
    words = words.select(F.col("row").alias("personal_row"), F.col("words").alias("personal_words"))
    folder = fresh_folder(docs.sparkSession, "revealing-words")
    words.write.parquet(folder)
    words = docs.sparkSession.read.schema(words.schema).parquet(folder)
    # Texts without such words, which are most, stay where they are.
    telling, _ = stored_keys(words.select("personal_row"))
    same_row = row == F.col("personal_row")
    plain = docs.join(telling, same_row, "left_anti").withColumn("personal_words", F.lit(None).cast("array<string>"))
    joined = docs.join(telling, same_row, "left_semi").join(words, same_row).drop("personal_row").union(plain)
    value = F.coalesce(F.col(text), F.lit(""))
    joined = joined.withColumn("personal", personal_values(value))
    none = F.array().cast(f"array<{_SPAN}>")
    places = F.when(F.col("personal_words").isNotNull(), _places(value, F.col("personal_words"), F.col("personal"))).otherwise(none)
    spans = F.array_sort(F.concat("personal", places))
    joined = joined.withColumn("personal", spans).drop("personal_words")
    result = F.struct(F.col("personal").alias("spans"), _generalised(value, F.col("personal")).alias("text"))
    return joined.withColumn("personal", result)
