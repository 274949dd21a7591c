"""Jobs that watch the manifest and the deployed models: who survived, what changed, what drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant import schema
from sextant.functions.buckets import AGE_SPLITS, FARE_SPLITS, bucket, open_bucket
from sextant.operators import comparison
from sextant.operators.latest import current_passengers, latest_outcomes, latest_scores
from sextant.plans.models import training_table
from sextant.session import shared_dir
from sextant.sources.tables import read_table


def survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers and survival rate for every combination of sex, class, age bucket and port, with all subtotals.

    grouped_by names the attributes of a row, '' for the grand total. Passengers
    are counted once per full combination; subtotals add up those few rows.
    """
    by = ["sex", "pclass", "age_bucket", "embarked"]
    current = current_passengers(read_table(spark, data_dir, "passengers"), ["survived", "sex", "pclass", "age", "embarked"])
    counts = (current.where("survived is not null")
              .select("sex", F.col("pclass").cast("int"), bucket("age", AGE_SPLITS).alias("age_bucket"), "embarked", "survived")
              .groupBy(*by).agg(F.count("*").alias("n"), F.count_if(F.col("survived") == "1").alias("n_survived")))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by])
    totals = counts.cube(*by).agg(named.alias("grouped_by"), F.sum("n").alias("passengers"), F.sum("n_survived").alias("survivors"))
    return totals.select("grouped_by", *by, "passengers", "survivors",
                         (F.col("survivors") / F.col("passengers")).alias("survival_rate"))


def manifest_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each passenger's manifest row with its period of validity and the fields it changed.

    Exact repeats count once. The last version has no valid_to and is the row that
    `current_passengers` picks, ties included.
    """
    rows = read_table(spark, data_dir, "passengers").distinct()
    fields = [n for n, _, _ in schema.PASSENGER_COLUMNS]
    rest = [c for c in rows.columns if c not in ("passenger_id", "loaded_at", "source_file")]
    versions = Window.partitionBy("passenger_id").orderBy("loaded_at", "source_file", *rest)
    before = F.lag(F.struct(*fields)).over(versions)
    history = (rows.withColumns({"version": F.row_number().over(versions), "valid_to": F.lead("loaded_at").over(versions),
                                 "_before": before})
               .withColumn("changed", F.array_compact(F.array(*[
                   F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in fields])))
               .select("passenger_id", "version", *fields, "source_file", F.col("loaded_at").alias("valid_from"),
                       "valid_to", "changed"))
    out_dir = out_dir or shared_dir(spark, "manifest-history")
    history.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(history.schema).parquet(out_dir)


def model_weekly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and week: volume, failed scorings, predicted survival rate, and accuracy with its weekly change."""
    day = F.to_date("scored_at")
    truth = latest_outcomes(read_table(spark, data_dir, "outcomes")).select("passenger_id", "survived")
    scores = latest_scores(read_table(spark, data_dir, "model_scores")).withColumn("week_start", F.date_sub(day, F.weekday(day)))
    right = F.col("predicted") == F.col("survived")
    weeks = scores.join(truth, "passenger_id", "left").groupBy("model", "week_start").agg(
        F.count("*").alias("scored"), F.count_if(F.col("predicted").isNull()).alias("failed"),
        F.avg("predicted").alias("positive_rate"), F.count(right).alias("evaluated"),
        F.avg(right.cast("int")).alias("accuracy"))
    week_before = Window.partitionBy("model").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weeks.withColumn("accuracy_change", F.col("accuracy") - F.max("accuracy").over(week_before))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two deployed models: how often they agree, how often only one is right, and whether that is more than chance."""
    return comparison.compare_pairs(latest_scores(read_table(spark, data_dir, "model_scores")),
                                    latest_outcomes(read_table(spark, data_dir, "outcomes")))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's scores as probabilities that match observed survival."""
    return comparison.recalibrate(latest_scores(read_table(spark, data_dir, "model_scores")).select("model", "passenger_id", "score"),
                                  latest_outcomes(read_table(spark, data_dir, "outcomes")))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boarding list with the forest's training rows, feature by feature.

    Ages and fares are compared by bucket, other features by value; null is a group
    of its own. `unseen` counts values that no training row has, `shift` is the
    total variation distance between the two distributions.
    """
    groups = {c: F.col(c).cast("string") for c in schema.FEATURES}
    groups |= {"age": open_bucket("age", AGE_SPLITS).cast("string"), "fare": open_bucket("fare", FARE_SPLITS).cast("string")}

    def counted(rows: DataFrame, train: int) -> DataFrame:
        long = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), g.alias("value")) for c, g in groups.items()])))
        return long.groupBy("feature", "value").agg((F.count("*") * train).alias("t"), (F.count("*") * (1 - train)).alias("s"))

    both = (counted(training_table(spark, data_dir), 1).unionByName(counted(read_table(spark, data_dir, "boarding_list"), 0))
            .groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("s").alias("s")))
    feature = Window.partitionBy("feature")  # one row per distinct value or bucket
    share = lambda n: F.coalesce(F.try_divide(F.col(n), F.sum(n).over(feature)), F.lit(0.0))
    null = F.col("value").isNull()
    count = lambda n, when: F.sum(F.when(when, F.col(n)).otherwise(0))
    return both.withColumn("apart", F.abs(share("t") - share("s"))).groupBy("feature").agg(
        F.sum("t").alias("train_rows"), F.sum("s").alias("scoring_rows"), count("t", null).alias("train_nulls"),
        count("s", null).alias("scoring_nulls"), count("s", ~null & (F.col("t") == 0)).alias("unseen"),
        (F.sum("apart") / 2).alias("shift"))


_CURRENT_SQL = """
WITH cur AS (SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id
                                                               ORDER BY loaded_at DESC, source_file DESC) = 1)"""

SURVIVAL_BY_GROUP_SQL = _CURRENT_SQL + """,
     g AS (SELECT sex, pclass::INT AS pclass, CASE WHEN age < 70 THEN floor(age / 10) WHEN age <= 80 THEN 7 END::INT AS age_bucket,
                  embarked, survived
           FROM cur WHERE survived IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(pclass) = 0 THEN 'pclass' END,
                 CASE WHEN grouping(age_bucket) = 0 THEN 'age_bucket' END,
                 CASE WHEN grouping(embarked) = 0 THEN 'embarked' END) AS grouped_by,
       sex, pclass, age_bucket, embarked, count(*) AS passengers, count(*) FILTER (survived = '1') AS survivors,
       count(*) FILTER (survived = '1') / count(*) AS survival_rate
FROM g GROUP BY CUBE (sex, pclass, age_bucket, embarked)"""

MANIFEST_HISTORY_SQL = """
WITH v AS (SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
                  lag({'survived': survived, 'pclass': pclass, 'name': name, 'sex': sex, 'age': age, 'sibsp': sibsp,
                       'parch': parch, 'ticket': ticket, 'fare': fare, 'cabin': cabin, 'embarked': embarked}) OVER w AS b
           FROM (SELECT DISTINCT * FROM passengers)
           WINDOW w AS (PARTITION BY passenger_id ORDER BY loaded_at, source_file, survived NULLS FIRST, pclass NULLS FIRST,
                        name NULLS FIRST, sex NULLS FIRST, age NULLS FIRST, sibsp NULLS FIRST, parch NULLS FIRST,
                        ticket NULLS FIRST, fare NULLS FIRST, cabin NULLS FIRST, embarked NULLS FIRST))
SELECT passenger_id, version::INT AS version, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
       source_file, loaded_at AS valid_from, valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter([
           CASE WHEN survived IS DISTINCT FROM b.survived THEN 'survived' END,
           CASE WHEN pclass IS DISTINCT FROM b.pclass THEN 'pclass' END,
           CASE WHEN name IS DISTINCT FROM b.name THEN 'name' END,
           CASE WHEN sex IS DISTINCT FROM b.sex THEN 'sex' END,
           CASE WHEN age IS DISTINCT FROM b.age THEN 'age' END,
           CASE WHEN sibsp IS DISTINCT FROM b.sibsp THEN 'sibsp' END,
           CASE WHEN parch IS DISTINCT FROM b.parch THEN 'parch' END,
           CASE WHEN ticket IS DISTINCT FROM b.ticket THEN 'ticket' END,
           CASE WHEN fare IS DISTINCT FROM b.fare THEN 'fare' END,
           CASE WHEN cabin IS DISTINCT FROM b.cabin THEN 'cabin' END,
           CASE WHEN embarked IS DISTINCT FROM b.embarked THEN 'embarked' END], lambda x: x IS NOT NULL) END AS changed
FROM v"""

_SCORES_SQL = """
WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY model, passenger_id
               ORDER BY scored_at DESC, score DESC NULLS LAST, predicted DESC NULLS LAST) = 1),
     o AS (SELECT * FROM outcomes QUALIFY row_number() OVER (PARTITION BY passenger_id
               ORDER BY recorded_at DESC, survived DESC NULLS LAST) = 1)"""

MODEL_WEEKLY_MONITOR_SQL = _SCORES_SQL + """,
     w AS (SELECT model, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS scored,
                  count(*) FILTER (predicted IS NULL) AS failed, avg(predicted) AS positive_rate,
                  count(predicted = survived) AS evaluated, avg((predicted = survived)::INT) AS accuracy
           FROM s LEFT JOIN o USING (passenger_id) GROUP BY ALL)
SELECT w.*, w.accuracy - b.accuracy AS accuracy_change
FROM w LEFT JOIN w b ON b.model = w.model AND b.week_start = w.week_start - 7"""

SCORING_DRIFT_SQL = _CURRENT_SQL + """,
     r AS (SELECT 1 AS t, pclass, sex, age, sibsp, parch, fare, embarked FROM cur WHERE survived IS NOT NULL
           UNION ALL SELECT 0, pclass, sex, age, sibsp, parch, fare, embarked FROM boarding_list),
     l AS (SELECT t, 'pclass' AS feature, pclass::VARCHAR AS value FROM r UNION ALL SELECT t, 'sex', sex FROM r
           UNION ALL SELECT t, 'age', CASE WHEN age < 0 THEN -1 WHEN age < 70 THEN floor(age / 10) WHEN age <= 80 THEN 7 WHEN age > 80 THEN 8 END::VARCHAR FROM r
           UNION ALL SELECT t, 'sibsp', sibsp::VARCHAR FROM r UNION ALL SELECT t, 'parch', parch::VARCHAR FROM r
           UNION ALL SELECT t, 'fare', CASE WHEN fare < 0 THEN -1 WHEN fare < 100 THEN floor(fare / 10) WHEN fare < 200 THEN 10
                                            WHEN fare < 300 THEN 11 WHEN fare < 500 THEN 12 WHEN fare <= 1000 THEN 13
                                            WHEN fare > 1000 THEN 14 END::VARCHAR FROM r
           UNION ALL SELECT t, 'embarked', embarked FROM r),
     n AS (SELECT feature, value, sum(t) AS t, sum(1 - t) AS s FROM l GROUP BY ALL),
     a AS (SELECT *, abs(t / sum(t) OVER f - s / sum(s) OVER f) AS apart FROM n WINDOW f AS (PARTITION BY feature))
SELECT feature, sum(t)::BIGINT AS train_rows, sum(s)::BIGINT AS scoring_rows,
       coalesce(sum(t) FILTER (value IS NULL), 0)::BIGINT AS train_nulls,
       coalesce(sum(s) FILTER (value IS NULL), 0)::BIGINT AS scoring_nulls,
       coalesce(sum(s) FILTER (value IS NOT NULL AND t = 0), 0)::BIGINT AS unseen, sum(apart) / 2 AS shift
FROM a GROUP BY feature"""


MODEL_COMPARISON_SQL = _SCORES_SQL + """,
     c AS (SELECT model, passenger_id, predicted, survived FROM s JOIN o USING (passenger_id)
           WHERE predicted IS NOT NULL AND survived IS NOT NULL),
     n AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, count(*) FILTER (a.predicted = b.predicted) AS agree,
                  count(*) FILTER (a.predicted = a.survived AND b.predicted <> a.survived) AS only_a,
                  count(*) FILTER (b.predicted = a.survived AND a.predicted <> a.survived) AS only_b
           FROM c a JOIN c b ON a.passenger_id = b.passenger_id AND a.model < b.model GROUP BY ALL),
     t AS (SELECT *, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) ** 2 / (only_a + only_b) END AS statistic FROM n)
SELECT *, CASE WHEN statistic > 3.841 THEN CASE WHEN only_a > only_b THEN model_a ELSE model_b END END AS better FROM t"""

# The isotonic fit at a score is the greatest, over stretches that start at or below it, of the least mean up to an end at or above it.
SCORE_RECALIBRATION_SQL = _SCORES_SQL + """,
     d AS (SELECT model, score, sum(survived) AS y, count(*) AS n FROM s JOIN o USING (passenger_id)
           WHERE score IS NOT NULL AND survived IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, sum(y) OVER w AS ys, sum(n) OVER w AS ns FROM d WINDOW w AS (PARTITION BY model ORDER BY score)),
     m AS (SELECT b.model, a.score AS low, b.score, min((b.ys - a.ys + a.y) / (b.ns - a.ns + a.n)) OVER (
               PARTITION BY a.model, a.score ORDER BY b.score DESC) AS least
           FROM r a JOIN r b ON a.model = b.model AND a.score <= b.score),
     f AS (SELECT model, score AS x, max(least) AS p FROM m GROUP BY ALL),
     k AS (SELECT s.model, passenger_id, s.score, f.x AS x0, f.p AS p0
           FROM s ASOF LEFT JOIN f ON s.model = f.model AND s.score >= f.x WHERE s.score IS NOT NULL)
SELECT k.model, passenger_id, score,
       CASE WHEN x0 IS NULL THEN f.p WHEN f.x IS NULL OR f.x = x0 THEN p0 ELSE p0 + (f.p - p0) * (score - x0) / (f.x - x0) END AS probability
FROM k ASOF LEFT JOIN f ON k.model = f.model AND k.score <= f.x"""
