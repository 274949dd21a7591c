"""CSV dialects.

* inferred: a header row and types inferred from the data, with declared text
  columns kept as text so a ticket like 0123 or 3101.0 is never re-typed;
* raw: headerless, every column text (`_c0`, `_c1`, ...);
* prediction files: a header row, single quotes with backslash escapes, line
  breaks written as \\n and \\r, '?' for null (and \\? for a text '?'), white
  space kept, timestamps with microseconds;
* delivered records: double quotes, line breaks inside fields, and the text of
  each record kept, so that broken ones can be sent back.

Spark's writer trims white space by default and its default timestamp format
drops microseconds; both are switched off here so every value round-trips.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sextant.functions.text import escaped_text, unescaped_text

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LOCAL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

PREDICTION_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": "'",
    "escape": "\\",
    "nullValue": "?",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Writers spell out microseconds (readers parse ISO-8601 with any fraction) and write an
# empty string as a quoted empty value, which reads back as empty rather than null.
WRITE_ONLY = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": LOCAL_TIMESTAMP_FORMAT, "emptyValue": "''"}


def read_inferred_csv(spark: SparkSession, path: str, text_columns: Sequence[str] = (),
                      sampling_ratio: float = 1.0, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV with a header and inferred types; `text_columns` (any case) stay strings.

    Column names resolve case-insensitively, so callers may say "survived"
    for a header "Survived". Inference is one pass; the read with the
    patched schema is another.
    """
    opts = {"header": "true", "inferSchema": "true", "samplingRatio": str(sampling_ratio),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "false", **dict(options or {})}
    inferred = spark.read.options(**opts).csv(path).schema
    want_text = {c.lower() for c in text_columns}
    fields = [T.StructField(f.name, T.StringType() if f.name.lower() in want_text else f.dataType)
              for f in inferred.fields]
    plain = {k: v for k, v in opts.items() if k not in ("inferSchema", "samplingRatio")}
    return spark.read.options(**plain).schema(T.StructType(fields)).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV read as text columns _c0, _c1, ..."""
    return spark.read.csv(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headerless CSV folder at `path`, one part file per task."""
    df.write.mode("overwrite").csv(path, header=False)


def write_prediction_csv(df: DataFrame, path: str) -> None:
    """Write all columns in the prediction dialect, replacing earlier output. A record stays on one line: see escaped_text."""
    text = {f.name: escaped_text(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(text).write.mode("overwrite").options(**PREDICTION_DIALECT, **WRITE_ONLY).csv(path)


def read_prediction_csv(spark: SparkSession, path: str, schema: T.StructType,
                        nominal: Sequence[str] = (), domains: Mapping[str, Sequence[str]] | None = None
                        ) -> DataFrame:
    """Read a prediction-dialect folder with declared column types.

    `nominal` columns get a `domain` in their metadata: the given one, or else
    the sorted distinct non-null values found in the file (one small aggregate).
    """
    df = spark.read.options(**PREDICTION_DIALECT).schema(schema).csv(path)
    df = df.withColumns({f.name: unescaped_text(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, T.StringType)})
    domains = dict(domains or {})
    missing = [c for c in nominal if c not in domains]
    if missing:
        row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in missing]).first()
        domains.update({c: list(row[c]) for c in missing})
    for c in nominal:
        df = df.withMetadata(c, {**df.schema[c].metadata, "kind": "nominal", "domain": list(domains[c])})
    for f in schema.fields:
        if f.name not in nominal and isinstance(f.dataType, T.StringType):
            df = df.withMetadata(f.name, {**df.schema[f.name].metadata, "kind": "string"})
    return df


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Comma-separated files with a header, as text columns, with each record's number of fields and its text as delivered.

    Fields may stand in double quotes, inner quotes doubled, and then hold commas and
    line breaks. So a file can't be cut into parts: each is read by one task. An empty
    field or '?' is null.
    """
    # Spark keeps the text of records that don't fit the declared columns. So more are declared than records have;
    # one with exactly that many fields fits, and is spelled anew.
    beyond = [f"_beyond_{i}" for i in range(4)]
    declared = ", ".join(f"`{c}` string" for c in (*columns, *beyond, "_record"))
    rows = spark.read.schema(declared).csv(
        path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE", columnNameOfCorruptRecord="_record")
    spelled = F.concat_ws(",", *[F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for c in (*columns, *beyond)])
    rows = rows.withColumn("_record", F.coalesce("_record", spelled))
    unquoted = F.regexp_replace("_record", '"[^"]*+"', "")
    return rows.select(*[F.when(~F.col(c).isin("", "?"), F.col(c)).alias(c) for c in columns],
                       (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).alias("n_fields"),
                       F.col("_record").alias("record"))
