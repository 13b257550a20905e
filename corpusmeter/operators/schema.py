"""Output schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("unique_word", T.LongType()),
    T.StructField("today_date", T.DateType()),
])
DIGEST_SCHEMA = T.StructType([T.StructField("sha256_hexdigest", T.StringType())])


def project_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick, order and type the columns of ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
