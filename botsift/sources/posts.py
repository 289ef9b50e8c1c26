"""Post tables: the declared schema, schema conformance, and profile flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Author profile fields in their stored order.
PROFILE_SCHEMA = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("default_profile", T.BooleanType()),
    T.StructField("default_profile_image", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
PROFILE_FIELDS = tuple(f.name for f in PROFILE_SCHEMA.fields)

# A post delivery with its embedded author profile.
POST_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", PROFILE_SCHEMA),
])
POST_COLUMNS = tuple(f.name for f in POST_SCHEMA.fields)

# Columns of a post with the profile flattened into user_<field> columns.
FLAT_POST_COLUMNS = tuple(c for c in POST_COLUMNS if c != "user") + tuple(
    f"user_{f}" for f in PROFILE_FIELDS
)


def conform_posts(df: DataFrame) -> DataFrame:
    """Add any post column or profile field the frame lacks, as a typed NULL.

    Missing columns must be added explicitly: an unresolved ``user`` would
    otherwise bind to the SQL function ``current_user()``.  Extra columns pass
    through unchanged.
    """
    cols = set(df.columns)
    for field in POST_SCHEMA.fields:
        if field.name not in cols:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    user_type = df.schema["user"].dataType
    present = {f.name for f in user_type.fields} if isinstance(user_type, T.StructType) else set()
    if present != set(PROFILE_FIELDS) or not isinstance(user_type, T.StructType):
        fields = [
            (F.col("user").getField(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in PROFILE_SCHEMA.fields
        ]
        df = df.withColumn("user", F.when(F.col("user").isNull(), F.lit(None)).otherwise(F.struct(*fields)))
    return df


def profile_columns(user: str = "user", prefix: str = "user_") -> list[Column]:
    """One column per profile field; a NULL profile makes every one NULL."""
    return [F.col(user).getField(f).alias(prefix + f) for f in PROFILE_FIELDS]


def flatten_posts(df: DataFrame, *extra: str) -> DataFrame:
    """Post columns with the profile struct replaced by twelve user_ columns, then ``extra``."""
    base = [F.col(c) for c in POST_COLUMNS if c != "user"]
    return df.select(*base, *profile_columns(), *extra)


def read_post_records(spark, path: str, fmt: str = "json") -> DataFrame:
    """Nested post records (JSON lines by default) read with the declared post schema.

    Absent keys and absent profile fields become typed NULLs; unknown keys are
    ignored.  Timestamps are read as UTC wall-clock ``timestamp_ntz``.
    """
    reader = spark.read.schema(POST_SCHEMA)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return conform_posts(reader.format(fmt).load(path))
