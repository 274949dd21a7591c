"""Keep the newest row per key.

Deliveries repeat rows and later loads correct earlier ones. Every job that
reads passengers, scores or outcomes first reduces them to one current row per
key. This is an aggregate with `max_by`, which Spark combines map-side
before the shuffle: a key holding a third of all rows is collapsed inside each
input task and never lands whole in one reducer, unlike a window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`: the row whose `order` columns are greatest.

    Exact repeats collapse on their own. Rows that tie on `order` are split by
    the remaining columns, so the choice does not depend on input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    tie = [c for c in rest if c not in order]
    ranking = F.struct(*[F.col(c) for c in list(order) + tie])
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), ranking).alias("_row")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def current_passengers(passengers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current manifest: per passenger_id the latest loaded_at, then greatest source_file.

    With `columns`, only those (plus the key and load order) are carried, so
    the scan reads no other column: the aggregate packs carried columns into
    one struct, which Spark cannot prune afterwards.
    """
    if columns is not None:
        keep = ["passenger_id", "loaded_at", "source_file"]
        passengers = passengers.select(*keep, *[c for c in columns if c not in keep])
    return latest_per_key(passengers, ["passenger_id"], ["loaded_at", "source_file"])


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """Per (model, passenger_id) the latest scored_at."""
    return latest_per_key(model_scores, ["model", "passenger_id"], ["scored_at"])


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per passenger_id the latest reported outcome."""
    return latest_per_key(outcomes, ["passenger_id"], ["recorded_at"])
