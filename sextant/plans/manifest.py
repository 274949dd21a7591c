"""Jobs over the passenger manifest: cleaning, merging and the first feature steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant import schema
from sextant.functions.buckets import AGE_SPLITS, FARE_SPLITS, bucket
from sextant.functions.text import deck, strip_double_quotes
from sextant.operators import filling
from sextant.operators import manifest as mf
from sextant.operators.latest import current_passengers, latest_scores
from sextant.session import materialize, shared_dir
from sextant.sources.csv import read_records
from sextant.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_passengers(read_table(spark, data_dir, "passengers"), list(columns) or None)


def manifest_ingest(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Read the manifest files in a folder, quarantine broken records, and write and return the distinct clean rows."""
    return mf.ingest_manifest(read_records(spark, files, schema.PASSENGER_SCHEMA.names), out_dir or shared_dir(spark, "manifest-ingest"))[0]


def manifest_rejects(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Load the manifest files in a folder and return the quarantine: records that can't be loaded, and why, for the sender to mend."""
    return mf.ingest_manifest(read_records(spark, files, schema.PASSENGER_SCHEMA.names), out_dir or shared_dir(spark, "manifest-ingest"))[1]


def manifest_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all deliveries and corrections into the stored current-passenger table."""
    table_dir = table_dir or shared_dir(spark, "manifest-table")
    return mf.upsert_manifest(read_table(spark, data_dir, "passengers"), table_dir)


def cabin_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current passenger's deck letter: the first character of the cabin field."""
    return _current(spark, data_dir, "cabin").select("passenger_id", "cabin", deck("cabin").alias("deck"))


def drop_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passengers without free-text columns or load bookkeeping: what tree learners take."""
    cur = schema.declare(_current(spark, data_dir, *[n for n, k, _ in schema.PASSENGER_COLUMNS if k != schema.STRING]))
    drop = set(schema.text_columns(cur)) | {"loaded_at", "source_file"}
    return cur.select(*[c for c in cur.columns if c not in drop])


def label_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """survived coded by its position in the declared domain ('0' -> 0.0, '1' -> 1.0)."""
    cur = _current(spark, data_dir, "survived")
    return cur.select("passenger_id", "survived",
                      schema.domain_position("survived", schema.DOMAINS["survived"]).cast("double").alias("label"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passengers whose bucketed features (age, fare) are present."""
    return _current(spark, data_dir, "age", "fare").na.drop(subset=["age", "fare"]).select("passenger_id", "age", "fare")


def column_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble's per-column weights, attached to the manifest schema as metadata and read back."""
    tagged = schema.weight_columns(schema.declare(read_table(spark, data_dir, "passengers")))
    rows = [(f.name, float(f.metadata["weight"])) for f in tagged.schema.fields
            if "weight" in f.metadata]
    return spark.createDataFrame(rows, "column string, weight double")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes for sex, embarked and deck by falling frequency, ties in string order.

    embarked and deck get one more slot, value null, for null and unseen values;
    sex gets none, so encoding a null or unseen sex is an error.
    """
    cur = _current(spark, data_dir, "sex", "embarked", "cabin").select("sex", "embarked", deck("cabin").alias("deck"))
    long = cur.select(F.inline(F.array(
        F.struct(F.lit("sex").alias("column"), F.col("sex").alias("value")),
        F.struct(F.lit("embarked").alias("column"), F.col("embarked").alias("value")),
        F.struct(F.lit("deck").alias("column"), F.col("deck").alias("value")))))
    counts = materialize(long.groupBy("column", "value").agg(F.count("*").alias("n")))
    # Vocabularies are small (one row per distinct category), so one window per column is cheap.
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    known = counts.where(F.col("value").isNotNull()).withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    sizes = known.groupBy("column").agg(F.count("*").cast("int").alias("size"))
    nulls = (counts.where(F.col("value").isNull() & (F.col("column") != "sex"))
             .select("column", "n").unionByName(
                 sizes.where(F.col("column") != "sex").select("column", F.lit(0).cast("bigint").alias("n")))
             .groupBy("column").agg(F.sum("n").cast("bigint").alias("n")))
    keep = nulls.join(sizes, "column", "left").select(
        "column", F.lit(None).cast("string").alias("value"), "n",
        F.coalesce(F.col("size"), F.lit(0)).cast("int").alias("index"))
    return known.select("column", "value", F.col("n").cast("bigint"), "index").unionByName(keep)


def age_fare_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare bucket indexes at the survival model's fixed splits; out-of-range values fail."""
    cur = _current(spark, data_dir, "age", "fare")
    return cur.select("passenger_id", "age", bucket("age", AGE_SPLITS).alias("age_bucket"),
                      "fare", bucket("fare", FARE_SPLITS).alias("fare_bucket"))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest and boarding list with missing age, fare and port filled by what the manifest's similar passengers have."""
    columns = ["passenger_id", "sex", "pclass", "age", "fare", "embarked"]
    manifest = materialize(current_passengers(read_table(spark, data_dir, "passengers"), columns[1:]).select(columns))
    both = manifest.select(F.lit("manifest").alias("list"), "*").unionByName(
        read_table(spark, data_dir, "boarding_list").select(F.lit("boarding").alias("list"), *columns))
    return filling.fill_missing(both, filling.learn_replacements(manifest)).drop("sex", "pclass")


def manifest_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n current passengers by passenger_id, with their rank.

    orderBy + limit runs as a per-partition top-n merged once, so only n rows
    per input partition move.
    """
    top = _current(spark, data_dir).orderBy("passenger_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("passenger_id")).cast("int"))
    return ranked.select("rank", *[c for c in top.columns])


def quote_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger names with nested double quotes removed, every other character kept."""
    cur = _current(spark, data_dir, "name").select("passenger_id", "name")
    clean = strip_double_quotes("name")
    return cur.select("passenger_id", "name", clean.alias("clean_name"), (clean != F.col("name")).alias("changed"))


def conform_scoring_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boarding list shaped like the training table: empty label, declared nominal codes."""
    bl = read_table(spark, data_dir, "boarding_list")
    sex_code = schema.domain_position("sex", schema.DOMAINS["sex"])
    port_code = schema.domain_position("embarked", schema.DOMAINS["embarked"])
    unseen = (sex_code.isNull() | (F.col("embarked").isNotNull() & port_code.isNull()))
    out = bl.select("passenger_id", F.lit(None).cast("string").alias("survived"), "pclass", "name", "sex", "age",
                    "sibsp", "parch", "ticket", "fare", "cabin", "embarked",
                    sex_code.alias("sex_code"), port_code.alias("port_code"), unseen.alias("unseen"))
    return schema.declare(out)


def attach_predictions(spark: SparkSession, data_dir: str, model: str = "forest") -> DataFrame:
    """The boarding list written back with the label replaced by one model's reported prediction."""
    bl = read_table(spark, data_dir, "boarding_list")
    s = latest_scores(read_table(spark, data_dir, "model_scores").where(F.col("model") == model)
                      .select("model", "passenger_id", "score", "predicted", "scored_at"))
    joined = bl.join(s.select("passenger_id", "score", "predicted"), "passenger_id", "left")
    return joined.select(
        "passenger_id", F.col("predicted").cast("string").alias("survived"), F.col("score").alias("probability"),
        "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked", "listed_at")


_CURRENT_SQL = """
WITH cur AS (SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id
                                                               ORDER BY loaded_at DESC, source_file DESC) = 1)
"""

FILL_MISSING_VALUES_SQL = _CURRENT_SQL + """,
     g AS (SELECT sex, pclass, median(age) AS ga, median(fare) AS gf FROM cur GROUP BY ALL),
     p AS (SELECT sex, pclass, embarked AS gp FROM cur WHERE embarked IS NOT NULL GROUP BY sex, pclass, embarked
           QUALIFY row_number() OVER (PARTITION BY sex, pclass ORDER BY count(*) DESC, embarked) = 1),
     a AS (SELECT median(age) AS aa, median(fare) AS af,
                  (SELECT embarked FROM cur WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ap FROM cur),
     r AS (SELECT 'manifest' AS list, passenger_id, sex, pclass, age, fare, embarked FROM cur
           UNION ALL SELECT 'boarding', passenger_id, sex, pclass, age, fare, embarked FROM boarding_list)
SELECT list, passenger_id, coalesce(age, ga, aa) AS age, coalesce(fare, gf, af) AS fare, coalesce(embarked, gp, ap) AS embarked,
       list_filter([CASE WHEN age IS NULL AND coalesce(ga, aa) IS NOT NULL THEN 'age' END,
                    CASE WHEN fare IS NULL AND coalesce(gf, af) IS NOT NULL THEN 'fare' END,
                    CASE WHEN embarked IS NULL AND coalesce(gp, ap) IS NOT NULL THEN 'embarked' END], lambda x: x IS NOT NULL) AS filled
FROM r LEFT JOIN g USING (sex, pclass) LEFT JOIN p USING (sex, pclass), a"""

CABIN_DECK_SQL = _CURRENT_SQL + """
SELECT passenger_id, cabin, CASE WHEN length(cabin) > 0 THEN substring(cabin, 1, 1) END AS deck FROM cur"""

DROP_TEXT_COLUMNS_SQL = _CURRENT_SQL + """
SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM cur"""

LABEL_POSITION_SQL = _CURRENT_SQL + """
SELECT passenger_id, survived, CASE survived WHEN '0' THEN 0.0 WHEN '1' THEN 1.0 END AS label FROM cur"""

DROP_INCOMPLETE_ROWS_SQL = _CURRENT_SQL + """
SELECT passenger_id, age, fare FROM cur WHERE age IS NOT NULL AND fare IS NOT NULL"""

COLUMN_WEIGHTS_SQL = """
SELECT * FROM (VALUES ('survived', 1.0), ('pclass', 1.5), ('sex', 2.0), ('age', 1.0), ('sibsp', 1.0),
                      ('parch', 1.0), ('fare', 1.5), ('embarked', 1.0)) t("column", weight)"""

CATEGORY_VOCABULARY_SQL = _CURRENT_SQL + """,
     l AS (SELECT 'sex' AS "column", sex AS value FROM cur
           UNION ALL SELECT 'embarked', embarked FROM cur
           UNION ALL SELECT 'deck', CASE WHEN length(cabin) > 0 THEN substring(cabin, 1, 1) END FROM cur),
     c AS (SELECT "column", value, count(*) AS n FROM l GROUP BY ALL),
     k AS (SELECT "column", value, n, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::INT AS index
           FROM c WHERE value IS NOT NULL)
SELECT * FROM k
UNION ALL
SELECT col AS "column", NULL AS value, coalesce((SELECT n FROM c WHERE c."column" = col AND value IS NULL), 0) AS n,
       (SELECT count(*) FROM k WHERE k."column" = col)::INT AS index
FROM (VALUES ('embarked'), ('deck')) v(col)"""

AGE_FARE_BUCKETS_SQL = _CURRENT_SQL + """
SELECT passenger_id, age, CASE WHEN age IS NULL THEN NULL ELSE least(floor(age / 10), 7)::INT END AS age_bucket,
       fare, CASE WHEN fare IS NULL THEN NULL WHEN fare < 100 THEN floor(fare / 10)::INT WHEN fare < 200 THEN 10
                  WHEN fare < 300 THEN 11 WHEN fare < 500 THEN 12 ELSE 13 END AS fare_bucket
FROM cur"""

MANIFEST_PREVIEW_SQL = _CURRENT_SQL + """
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS rank, * FROM cur ORDER BY passenger_id LIMIT 20"""

QUOTE_CLEANUP_SQL = _CURRENT_SQL + """
SELECT passenger_id, name, replace(name, '"', '') AS clean_name, replace(name, '"', '') <> name AS changed FROM cur"""

CONFORM_SCORING_SCHEMA_SQL = """
SELECT passenger_id, NULL::VARCHAR AS survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code,
       CASE embarked WHEN 'Q' THEN 0 WHEN 'S' THEN 1 WHEN 'C' THEN 2 END AS port_code,
       (sex IS NULL OR sex NOT IN ('male', 'female')) OR (embarked IS NOT NULL AND embarked NOT IN ('Q', 'S', 'C'))
           AS unseen
FROM boarding_list"""

ATTACH_PREDICTIONS_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM model_scores) WHERE model = 'forest'
           QUALIFY row_number() OVER (PARTITION BY passenger_id
                                      ORDER BY scored_at DESC, score DESC NULLS LAST, predicted DESC NULLS LAST) = 1)
SELECT b.passenger_id, s.predicted::VARCHAR AS survived, s.score AS probability, b.pclass, b.name, b.sex, b.age,
       b.sibsp, b.parch, b.ticket, b.fare, b.cabin, b.embarked, b.listed_at
FROM boarding_list b LEFT JOIN s USING (passenger_id)"""

MANIFEST_UPSERT_SQL = _CURRENT_SQL + "SELECT * FROM cur"


def prediction_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored boarding list in the prediction CSV dialect and read it back, losing no value.

    Text columns are declared as text and survived, sex and embarked as nominal,
    their domains being the distinct values found in the file.
    """
    from sextant.plans.models import PREDICTION_SCHEMA
    from sextant.sources.csv import read_prediction_csv, write_prediction_csv
    out_dir = out_dir or shared_dir(spark, "prediction-csv")
    write_prediction_csv(attach_predictions(spark, data_dir), out_dir)
    return read_prediction_csv(spark, out_dir, PREDICTION_SCHEMA, ("survived", "sex", "embarked"))


PREDICTION_CSV_ROUNDTRIP_SQL = ATTACH_PREDICTIONS_SQL


def arff_attributes():
    from sextant.sources.arff import Attribute
    return [Attribute(n, k, d) for n, k, d in schema.PASSENGER_COLUMNS]


def export_manifest_arff(spark: SparkSession, data_dir: str, folder: str, files: int | None = None) -> dict:
    """Write the current labelled manifest's declared columns as ARFF files under `folder`."""
    from sextant.sources.arff import write_arff
    cur = _current(spark, data_dir).select(*[n for n, _, _ in schema.PASSENGER_COLUMNS])
    return write_arff(cur, folder, arff_attributes(), relation="passengers", files=files)


def arff_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Convert the current manifest to ARFF files; describe each attribute as the written header declares it."""
    from sextant.sources.arff import read_header
    folder = folder or shared_dir(spark, "manifest-arff")
    written = export_manifest_arff(spark, data_dir, folder)
    attrs = read_header(folder)
    rows = [(i, a.name, a.kind, list(a.domain) if a.domain else None, int(written["data_rows"]))
            for i, a in enumerate(attrs)]
    return spark.createDataFrame(rows, "position int, name string, kind string, domain array<string>, "
                                       "data_rows bigint")


def arff_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ARFF files into a table typed by their header."""
    from sextant.sources.arff import read_arff
    return read_arff(spark, folder)


ARFF_EXPORT_SQL = _CURRENT_SQL + """
SELECT * FROM (VALUES (0, 'survived', 'nominal', ['0', '1']), (1, 'pclass', 'numeric', NULL),
                      (2, 'name', 'string', NULL), (3, 'sex', 'nominal', ['male', 'female']),
                      (4, 'age', 'numeric', NULL), (5, 'sibsp', 'numeric', NULL), (6, 'parch', 'numeric', NULL),
                      (7, 'ticket', 'string', NULL), (8, 'fare', 'numeric', NULL), (9, 'cabin', 'string', NULL),
                      (10, 'embarked', 'nominal', ['Q', 'S', 'C'])) t(position, name, kind, domain),
     (SELECT count(*) AS data_rows FROM cur)"""

ARFF_SCAN_SQL = _CURRENT_SQL + """
SELECT survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM cur"""


# Standard CSV: double quotes, a quote inside a field written twice, empty field for null.
STANDARD_CSV = {"quote": '"', "escape": '"'}


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a passenger CSV with a header and inferred types, naming columns in any case, and derive deck.

    name, ticket and cabin are declared text so inference never re-types them.
    """
    from sextant.sources.csv import read_inferred_csv
    raw = read_inferred_csv(spark, path, text_columns=("name", "ticket", "cabin", "sex", "embarked"),
                            options=STANDARD_CSV)
    c = F.col
    return raw.select(
        c("passengerid").cast("bigint").alias("passenger_id"), c("survived").cast("int").alias("survived"),
        c("pclass").cast("double").alias("pclass"), c("name").alias("name"), c("sex").alias("sex"),
        c("age").cast("double").alias("age"), c("sibsp").cast("double").alias("sibsp"),
        c("parch").cast("double").alias("parch"), c("ticket").alias("ticket"), c("fare").cast("double").alias("fare"),
        c("cabin").alias("cabin"), c("embarked").alias("embarked"),
        c("loadedat").cast("timestamp").alias("loaded_at"), deck(c("cabin")).alias("deck"))


CSV_SCAN_INFERRED_SQL = _CURRENT_SQL + """
SELECT passenger_id, survived::INT AS survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       loaded_at, CASE WHEN length(cabin) > 0 THEN substring(cabin, 1, 1) END AS deck FROM cur"""
