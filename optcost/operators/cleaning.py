"""Row cleaning: vehicle ids, prices and model codes of sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optcost import schema as S
from optcost.functions import INVALID_ID, MODEL_CODE_PATTERN, model_code, normalize_id


def valid_id(col: str = S.VIN) -> F.Column:
    """True when the id is present and not the placeholder ``'unknown'``."""
    c = F.col(col)
    return c.isNotNull() & (c != F.lit(INVALID_ID))


def filter_valid_ids(df: DataFrame, col: str = S.VIN) -> DataFrame:
    """Keep rows whose id is not null and not exactly ``'unknown'`` as stored.

    No trimming or case folding happens here, so ``' Unknown '`` and ``''`` stay.
    """
    return df.filter(valid_id(col))


def clean_vin(df: DataFrame, col: str = S.VIN) -> DataFrame:
    """Normalize the vehicle id in place, then drop rows without a usable one.

    The id loses surrounding white space and is lower-cased; rows whose
    normalized id is null or ``'unknown'`` go, while ``''`` and other
    placeholders stay.  Column order is unchanged.  Idempotent.
    """
    return filter_valid_ids(df.withColumn(col, normalize_id(col)), col)


def filter_positive_price(df: DataFrame, col: str = S.SALES_PRICE) -> DataFrame:
    """Keep rows with a strictly positive price; zero, negative, null and NaN go.

    Written as plain comparisons so the ``> 0`` part reaches the Parquet
    reader as a pushed filter (NaN compares greater than any number in
    Spark, hence the separate NaN test).
    """
    c = F.col(col)
    return df.filter((c > 0) & ~F.isnan(c))


def drop_null_price(df: DataFrame, col: str = S.SALES_PRICE) -> DataFrame:
    """Drop only rows whose price is null or NaN; free and refunded lines stay."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c))


def extract_model_code(
    df: DataFrame,
    text_col: str = S.MODEL_TEXT,
    out: str = S.MODEL_CODE,
    pattern: str = MODEL_CODE_PATTERN,
) -> DataFrame:
    """Add ``Model_Code``: the first model code found in the text, else the text itself."""
    return df.withColumn(out, model_code(text_col, pattern))
