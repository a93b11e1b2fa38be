"""CSV export and import with explicit missing-value handling.

Spark's CSV reader knows one null token and trims nothing only when told; these helpers pin
the options so text round-trips exactly (leading/trailing spaces, quotes, commas, "|", "/"),
nulls are written as empty fields and missing-value tokens are applied after the read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from goldenlake.functions.text import MISSING_TOKENS, apply_missing_tokens

TIMES = (TimestampNTZType, TimestampType)
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write ``df`` as CSV under ``path`` (replacing it) and return the rows written.

    ``single_file`` gathers the rows into one part file, as a master-data export expects;
    the upstream work stays parallel and only the final write is one task, so use it for
    bounded outputs such as master tables."""
    obs = Observation("csv_export")
    # As text, a timestamp keeps its fraction of a second and has none where there is none.
    df = df.withColumns({f.name: F.col(f.name).cast("string") for f in df.schema.fields
                         if isinstance(f.dataType, TIMES)})
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.repartition(1)
    counted.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType,
             tokens: Iterable[str] | None = MISSING_TOKENS) -> DataFrame:
    """Read CSV with a fixed ``schema``; in string columns, values equal to one of
    ``tokens`` (quoted or not) become null. Everything else is kept as written.

    Files are split among tasks unless a quoted value holds a line break, which leaves a line
    with an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    line_breaks = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    plain = StructType([StructField(f.name, StringType()) if isinstance(f.dataType, TIMES) else f
                        for f in schema.fields])
    df = (spark.read.schema(plain).options(**CSV_OPTIONS)
          .options(mode="FAILFAST", multiLine=str(line_breaks).lower()).csv(path))
    df = df.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in schema.fields
                         if isinstance(f.dataType, TIMES)})
    if tokens is None:
        return df
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return apply_missing_tokens(df, text, tokens)
