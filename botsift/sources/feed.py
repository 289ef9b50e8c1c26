"""The landed JSON post feed: declared field types, strict validation, typed rows.

Each payload is parsed once into a VARIANT (``try_parse_json``); every known
key is then checked against its declared JSON type with ``schema_of_variant``
and extracted with ``try_variant_get``.  Everything stays in the JVM.

Validity (strict): the payload is a JSON object, ``user`` is absent, null or
an object, every known key that is present and not null has its declared JSON
type, and both timestamps are ``Www Mmm dd HH:mm:ss +0000 yyyy`` strings that
name a real time.  The lenient reading keeps any JSON object and turns a
wrongly typed or unreadable field into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.sources.posts import PROFILE_FIELDS


@dataclass(frozen=True)
class FeedField:
    column: str
    path: str
    kind: str  # string | integer | boolean | time


# Known keys of a feed record, their JSON paths and declared JSON types.
FEED_FIELDS = (
    FeedField("id", "$.id", "string"),
    FeedField("author_id", "$.user.id", "integer"),
    FeedField("created_at", "$.created_at", "time"),
    FeedField("lang", "$.lang", "string"),
    FeedField("text", "$.text", "string"),
    FeedField("user_screen_name", "$.user.screen_name", "string"),
    FeedField("user_name", "$.user.name", "string"),
    FeedField("user_followers_count", "$.user.followers_count", "integer"),
    FeedField("user_friends_count", "$.user.friends_count", "integer"),
    FeedField("user_statuses_count", "$.user.statuses_count", "integer"),
    FeedField("user_favourites_count", "$.user.favourites_count", "integer"),
    FeedField("user_listed_count", "$.user.listed_count", "integer"),
    FeedField("user_verified", "$.user.verified", "boolean"),
    FeedField("user_default_profile", "$.user.default_profile", "boolean"),
    FeedField("user_default_profile_image", "$.user.default_profile_image", "boolean"),
    FeedField("user_description", "$.user.description", "string"),
    FeedField("user_created_at", "$.user.created_at", "time"),
)

# Output columns of a typed feed row.
FEED_COLUMNS = ("line_id", "source_file") + tuple(f.column for f in FEED_FIELDS)

_SPARK_TYPES = {"string": "string", "integer": "bigint", "boolean": "boolean"}
# VARIANT type names that count as a JSON integer.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Timestamp text: weekday, month name, day, time, UTC offset, year.
TIME_PATTERN = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) (\d{2}) (\d{2}):(\d{2}):([0-5]\d) \+0000 (\d{4})\z"
# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Declared schema of a landed feed line.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def parse_time(text: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ from the feed's time text; NULL when it names no real time."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1))
    ok = text.rlike(TIME_PATTERN) & (month > 0)
    ts = F.try_make_timestamp_ntz(
        part(6).try_cast("int"), month.cast("int"), part(2).try_cast("int"),
        part(3).try_cast("int"), part(4).try_cast("int"), part(5).try_cast("decimal(16,6)"),
    )
    return F.when(ok, ts)


def parse_single_value(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value; NULL otherwise.

    The parser stops after the first value and ignores what follows.  Any such rest
    breaks the text when it stands inside a list or inside an object.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def _type_name(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _type_ok(kind: str, name: Column) -> Column:
    if kind in ("string", "time"):
        return name == "STRING"
    if kind == "integer":
        return name.isin(*_INTEGER_TYPES)
    return name == "BOOLEAN"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Distinct feed lines with typed fields, ``is_object``, ``valid`` and ``reason``.

    Lines sharing a line_id are copies and are parsed once.  Typed fields are
    lenient (NULL when the value has the wrong type); ``valid`` and ``reason``
    apply the strict rules.
    """
    distinct = lines.dropDuplicates(["line_id"])
    v = parse_single_value(F.col("payload"))
    df = distinct.withColumn("_v", v).withColumn("_top", F.schema_of_variant(F.col("_v")))
    is_object = F.coalesce(F.col("_top").startswith("OBJECT"), F.lit(False))
    user_type = _type_name(F.col("_v"), "$.user")
    user_ok = user_type.isNull() | (user_type == "VOID") | user_type.startswith("OBJECT")
    user_obj = F.coalesce(user_type.startswith("OBJECT"), F.lit(False))

    typed: dict[str, Column] = {}
    checks: list[tuple[str, Column]] = [
        ("not_json", F.col("_v").isNull()),
        ("not_object", ~is_object),
        ("bad_type:user", ~user_ok),
    ]
    for f in FEED_FIELDS:
        name = _type_name(F.col("_v"), f.path)
        present = name.isNotNull() & (name != "VOID")
        right = _type_ok(f.kind, name)
        in_user = f.path.startswith("$.user.")
        if f.kind == "time":
            raw = F.try_variant_get(F.col("_v"), f.path, "string")
            value = F.when(right, parse_time(raw))
            checks.append((f"bad_type:{f.column}", present & ~right))
            checks.append((f"bad_time:{f.column}", present & right & value.isNull()))
        else:
            value = F.when(right, F.try_variant_get(F.col("_v"), f.path, _SPARK_TYPES[f.kind]))
            checks.append((f"bad_type:{f.column}", present & ~F.coalesce(right, F.lit(False))))
        if in_user:
            value = F.when(user_obj, value)
        typed[f.column] = F.when(is_object, value)

    reason = F.lit(None).cast("string")
    for label, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(label)).otherwise(reason)
    return df.select(
        "line_id", "source_file", "payload",
        *[c.alias(n) for n, c in typed.items()],
        is_object.alias("is_object"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines."""
    return parsed.filter("valid").select(*FEED_COLUMNS)


def lenient_posts(parsed: DataFrame) -> DataFrame:
    """Typed rows of every line that is a JSON object; unreadable fields are NULL."""
    return parsed.filter("is_object").select(*FEED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid distinct lines with their payload and the first failed check."""
    return parsed.filter(~F.col("valid")).select("line_id", "source_file", "payload", "reason")


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct lines, lines landed twice, valid and invalid lines."""
    per_line = lines.groupBy("source_file", "line_id").agg(F.count(F.lit(1)).alias("_copies"))
    validity = parse_feed_lines(lines).select("line_id", "valid")
    joined = per_line.join(validity, "line_id", "left")
    return joined.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if("valid").alias("valid_lines"),
    ).select(
        "source_file", "lines", "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "valid_lines",
        (F.col("distinct_lines") - F.col("valid_lines")).alias("invalid_lines"),
    )


def as_post_struct(df: DataFrame) -> DataFrame:
    """Typed feed rows reshaped to the post layout (profile packed into ``user``)."""
    user = F.struct(*[F.col(f"user_{f}").alias(f) for f in PROFILE_FIELDS])
    has_user = F.lit(False)
    for f in PROFILE_FIELDS:
        has_user = has_user | F.col(f"user_{f}").isNotNull()
    return df.select(
        F.col("line_id").alias("row_id"), "id", "author_id", "created_at",
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"), "lang", "text",
        F.when(has_user, user).alias("user"),
    )
