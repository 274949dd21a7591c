"""Manifest ingestion and upsert.

`ingest_manifest` splits delivered records into clean rows and a quarantine
with the columns at fault. `upsert_manifest` merges deliveries into a stored
current-passenger table: versions are written as new folders, and a ledger of
applied deliveries is written last, as the commit. A run that stops before its
ledger entry leaves an uncommitted version that the next run ignores, and a
delivery already in the ledger is never applied again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.latest import current_passengers
from sextant.schema import DOMAINS, PASSENGER_SCHEMA


def _whole_non_negative(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c == F.floor(c))


def _in_domain(c: Column, values) -> Column:
    return c.isNotNull() & c.isin(list(values))


def broken_rules() -> dict[str, Column]:
    """Per column with a declared rule, in table order, whether a row breaks it. Case and white space count."""
    return {
        "survived": ~_in_domain(F.col("survived"), DOMAINS["survived"]),
        "pclass": ~_in_domain(F.col("pclass"), [1.0, 2.0, 3.0]),
        "sex": ~_in_domain(F.col("sex"), DOMAINS["sex"]),
        "age": F.col("age").isNotNull() & (F.isnan("age") | (F.col("age") < 0) | (F.col("age") > 80)),
        "sibsp": ~_whole_non_negative(F.col("sibsp")),
        "parch": ~_whole_non_negative(F.col("parch")),
        "fare": F.col("fare").isNotNull() & (F.isnan("fare") | (F.col("fare") < 0) | (F.col("fare") > 1000)),
        "embarked": F.col("embarked").isNotNull() & ~F.col("embarked").isin(list(DOMAINS["embarked"])),
    }


def check_records(records: DataFrame) -> DataFrame:
    """Delivered records with their values as declared, and `problems`, the columns at fault in table order.

    A column is at fault if its text can't be read as its type or its value breaks the
    column's rule. A record with too few or too many fields has the one problem `record`.
    """
    given = [f"given_{f.name}" for f in PASSENGER_SCHEMA.fields]
    typed = (records.withColumnsRenamed({f.name: f"given_{f.name}" for f in PASSENGER_SCHEMA.fields})
             .withColumns({f.name: F.col(f"given_{f.name}").try_cast(f.dataType) for f in PASSENGER_SCHEMA.fields}))
    rules = broken_rules()
    at_fault = [F.when((F.col(f"given_{c}").isNotNull() & F.col(c).isNull()) | rules.get(c, F.lit(False)), F.lit(c)) for c in PASSENGER_SCHEMA.names]
    problems = (F.when(F.col("n_fields") != len(given), F.array(F.lit("record")))
                .otherwise(F.filter(F.array(*at_fault), lambda c: c.isNotNull())))
    return typed.withColumn("problems", problems).drop("n_fields", *given)


def ingest_manifest(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load delivered records: write the clean manifest and the quarantine under `out_dir`, and return both as written.

    The manifest has each distinct row once. The quarantine has each distinct rejected
    record once: passenger_id, where it can be read, problems, and the record's text. The
    files are parsed once, into the table of all records that both are made from.
    """
    spark = records.sparkSession
    (check_records(records).withColumn("rejected", F.size("problems") > 0)
     .write.mode("overwrite").partitionBy("rejected").parquet(f"{out_dir}/delivered"))
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in PASSENGER_SCHEMA.fields]
    delivered = spark.read.schema(", ".join([*columns, "record string", "problems array<string>", "rejected boolean"])).parquet(f"{out_dir}/delivered")
    parts = {"manifest": delivered.filter("not rejected").select(PASSENGER_SCHEMA.names),
             "quarantine": delivered.filter("rejected").select("passenger_id", "problems", "record")}
    for name, part in parts.items():
        part.distinct().write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return tuple(spark.read.schema(part.schema).parquet(f"{out_dir}/{name}") for name, part in parts.items())


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_version(spark: SparkSession, table_dir: str) -> int:
    """Latest version whose ledger entry exists; 0 when nothing was committed."""
    ledger = _read_or_none(spark, f"{table_dir}/_ledger")
    if ledger is None:
        return 0
    top = ledger.agg(F.max("v")).first()[0]
    return int(top or 0)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The committed current-passenger table, or None before the first merge."""
    v = committed_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/versions/v={v}") if v else None


def upsert_manifest(deliveries: DataFrame, table_dir: str) -> DataFrame:
    """Merge delivered manifest rows into the table stored at `table_dir`.

    A row replaces the stored row of its passenger only when it is newer
    (later loaded_at, then greater source_file), so rows may come in any split
    and any order. The ledger entry is written last: a run that stopped before
    it counts as not done, and merging the same rows again changes nothing.
    Returns the committed current table.
    """
    spark = deliveries.sparkSession
    v = committed_version(spark, table_dir)
    newest = current_passengers(deliveries)
    if v:
        stored = read_current(spark, table_dir)
        age = lambda side: F.struct(F.col(f"{side}.loaded_at"), F.col(f"{side}.source_file"))
        newest = (newest.alias("new").join(stored.alias("old"), "passenger_id", "left")
                  .where(F.col("old.loaded_at").isNull() | (age("new") > age("old")))
                  .select("passenger_id", *[f"new.{c}" for c in deliveries.columns if c != "passenger_id"])
                  .select(deliveries.columns))
        if newest.isEmpty():
            return stored
        newest = current_passengers(stored.unionByName(newest))
    nxt = v + 1
    newest.write.mode("overwrite").parquet(f"{table_dir}/versions/v={nxt}")
    deliveries.select("source_file").distinct().write.mode("overwrite").parquet(f"{table_dir}/_ledger/v={nxt}")
    return read_current(spark, table_dir)
