"""Text normalization operators: each adds one column and keeps every other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsift.functions import text as tx


def mask_urls(df: DataFrame, text: str = "text", out: str = "masked_text") -> DataFrame:
    """Add ``out``: the text with every http(s) URL replaced by the placeholder."""
    return df.withColumn(out, tx.mask_urls(text))


def mask_mentions(df: DataFrame, text: str = "text", out: str = "masked_text") -> DataFrame:
    """Add ``out``: the text with every @mention replaced by '@user'."""
    return df.withColumn(out, tx.mask_mentions(text))


def collapse_whitespace(df: DataFrame, text: str = "text", out: str = "collapsed_text") -> DataFrame:
    """Add ``out``: whitespace runs collapsed to one space, both ends stripped."""
    return df.withColumn(out, tx.collapse_whitespace(text))


def normalize_posts(df: DataFrame, text: str = "text", out: str = "processed_text") -> DataFrame:
    """Add the normalized text a sentiment model reads; a frame without text is returned as is."""
    if text not in df.columns:
        return df
    return df.withColumn(out, tx.normalize_text(text))
