"""Manifest ingest and upsert laws on the shared tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sextant.operators import manifest as mf
from sextant.operators.latest import current_passengers
from sextant.sources.csv import read_records
from sextant.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_splits_every_distinct_row_once(spark, data_root, scratch):
    rows = read_table(spark, os.path.join(data_root, "odd"), "passengers")
    rows.withColumn("loaded_at", F.col("loaded_at").cast("string")).write.csv(
        f"{scratch}/files", header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    clean, quarantine = mf.ingest_manifest(read_records(spark, f"{scratch}/files", rows.columns), f"{scratch}/out")
    assert clean.count() + quarantine.count() == rows.distinct().count()
    assert quarantine.where(F.size("problems") == 0).count() == 0 < clean.count()
    assert clean.schema.simpleString() == rows.schema.simpleString() and clean.exceptAll(rows.distinct()).isEmpty()


HEADER = "passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked,loaded_at,source_file"
RECORDS = {  # made-up manifest records, with the problems to find in them
    '1,1,1.0,"Doe, Mrs. ""Jane"" ",female,29.0,0.0,0.0,PC 1,71.28,C85,C,2026-01-01T00:00:00.123456,m-1.csv': [],
    '2,0,3.0,"Roe,\nMr. Ed ",male,?,1.0,0.0,A/5 2,,,S,2026-01-01 00:00:00,m-1.csv': [],
    "3,0,3.0,Poe,male,30.0,0.0,0.0,349,8.05,,X,2026-01-01T00:00:00,m-1.csv": ["embarked"],
    '4,2,4,"Foe, ""B""\n",Male,abc,0.5,-1,349,1001,,,soon,m-1.csv': ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "loaded_at"],
    "5,0,3.0,Short": ["record"],
    '6,0,3.0,"One ""more",male,30.0,0.0,0.0,349,8.05,,S,2026-01-01T00:00:00,m-1.csv,left over': ["record"],
    '"8","0","3.0","Many","male",,,,,,,,,,"a ""b""",,,"c"': ["record"],
    "x7,0,3.0,No,male,NaN,0.0,0.0,349,8.05,,S,2026-01-01T00:00:00,m-1.csv": ["passenger_id", "age"],
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_broken_records_are_quarantined_with_their_text(spark, scratch, line_end):
    for name in ("a", "b"):  # the same file delivered twice
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(line_end.join([HEADER, *(r.replace("\n", line_end) for r in RECORDS)]))
    clean, quarantine = mf.ingest_manifest(read_records(spark, scratch, HEADER.split(",")), f"{scratch}/out")
    found = {r.record.replace("\r\n", "\n"): r.problems for r in quarantine.collect()}
    assert found == {record: problems for record, problems in RECORDS.items() if problems}
    names = {r.passenger_id: (r.name.replace("\r\n", "\n"), r.age, r.source_file) for r in clean.collect()}
    assert names == {1: ('Doe, Mrs. "Jane" ', 29.0, "m-1.csv"), 2: ("Roe,\nMr. Ed ", None, "m-1.csv")} and clean.count() == 2


def test_upsert_batches_order_and_replays_agree(spark, sf_dir, scratch):
    rows = read_table(spark, sf_dir, "passengers")
    one_go = _rows(current_passengers(rows))
    corrections = rows.where(F.col("source_file").startswith("correction-"))
    originals = rows.where(~F.col("source_file").startswith("correction-"))
    # Corrections first, then the original deliveries, then a replay of everything.
    mf.upsert_manifest(corrections, f"{scratch}/t")
    mf.upsert_manifest(originals, f"{scratch}/t")
    after = mf.upsert_manifest(rows, f"{scratch}/t")
    assert _rows(after) == one_go
    assert after.count() == rows.select("passenger_id").distinct().count()
    assert mf.committed_version(spark, f"{scratch}/t") == 2


def test_upsert_keeps_rows_of_deliveries_that_come_in_parts(spark, sf_dir, scratch):
    rows = read_table(spark, sf_dir, "passengers")
    part = F.pmod(F.xxhash64("passenger_id"), F.lit(3))
    for i in (2, 0, 1):
        after = mf.upsert_manifest(rows.where(part == i), f"{scratch}/parts")
    assert _rows(after) == _rows(current_passengers(rows))
