"""Fill missing ages, fares and ports with what is usual among similar passengers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("sex", "pclass")
FILLED = ("age", "fare", "embarked")


class Replacements(NamedTuple):
    """Usual values per group of passengers, and those of all passengers for groups without any."""

    by_group: DataFrame
    overall: dict


def learn_replacements(passengers: DataFrame) -> Replacements:
    """Median age and fare and the commonest port, alphabetically first on a tie, per sex and class and overall.

    Medians are exact. Spark computes them from counts per distinct value, so a
    group's rows never meet in one task.
    """
    usual = [F.median("age").alias("usual_age"), F.median("fare").alias("usual_fare"), F.mode("embarked", True).alias("usual_embarked")]
    return Replacements(passengers.groupBy(*GROUP).agg(*usual), passengers.agg(*usual).first().asDict())


def fill_missing(rows: DataFrame, learned: Replacements) -> DataFrame:
    """Replace nulls by the learned values and add `filled`, the names of the replaced columns. No row is lost.

    The groups are few, one per sex and class, so they are broadcast.
    """
    kinds = dict(rows.dtypes)
    usual = {c: F.coalesce(f"usual_{c}", F.lit(learned.overall[f"usual_{c}"]).cast(kinds[c])) for c in FILLED}
    replaced = F.array_compact(F.array(*[F.when(F.col(c).isNull() & usual[c].isNotNull(), F.lit(c)) for c in FILLED]))
    return (rows.join(F.broadcast(learned.by_group), list(GROUP), "left").withColumn("filled", replaced)
            .withColumns({c: F.coalesce(c, usual[c]) for c in FILLED}).select(*rows.columns, "filled"))
