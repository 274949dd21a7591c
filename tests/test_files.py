"""File round trips with awkward text: prediction CSV dialect, ARFF and inferred CSV."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from sextant.sources import arff
from sextant.sources.csv import read_inferred_csv, read_prediction_csv, write_prediction_csv

# Made-up passenger names and tickets chosen to break naive CSV handling.
AWKWARD = [
    (1, "O'Brien, Mr. Seán \"Jack\"  ", "A/5 21171", None),
    (2, "Smith, Mrs. Ann, \\ back", "0123", "C85 C87"),
    (3, "Ödön, Master. Zoë", "3101298.0", ""),
    (4, "'quoted' start", "?x", "F G73"),
    (5, "trailing space ", "PC 17599", None),
    (6, "?", "two\nlines\r\n", ""),
    (7, "", "\\n \\", "\\?"),
]
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("ticket", T.StringType()), T.StructField("cabin", T.StringType())])


def test_prediction_csv_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_prediction_csv(df, scratch)
    back = read_prediction_csv(spark, scratch, SCHEMA, nominal=("cabin",))
    assert sorted(map(tuple, back.collect())) == sorted(AWKWARD)
    assert set(back.schema["cabin"].metadata["domain"]) == {"", "C85 C87", "F G73", "\\?"}


def test_arff_round_trip_and_domain_check(spark, scratch):
    attrs = [arff.Attribute("id", "numeric"), arff.Attribute("name", "string"),
             arff.Attribute("ticket", "string"), arff.Attribute("port", "nominal", ("Q", "S", "C"))]
    rows = [(float(i), n, t, p) for (i, n, t, _), p in zip(AWKWARD, ["Q", "S", None, "C", "S", "S", "C"])]
    df = spark.createDataFrame(rows, "id double, name string, ticket string, port string")
    info = arff.write_arff(df, scratch, attrs, relation="awkward rows", files=2)
    assert info["data_rows"] == len(rows)
    back = arff.read_arff(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert back.schema["port"].metadata["domain"] == ["Q", "S", "C"]
    bad = os.path.join(scratch, "part-99999.arff")
    with open(bad, "w", encoding="utf-8") as f:
        f.write(arff.header_text("x", attrs) + "9,'n','t',X\n")
    with pytest.raises(Exception):
        arff.read_arff(spark, scratch).collect()


def test_header_parser_reads_quoted_names_and_domains():
    text = "% c\n@RELATION r\n@attribute 'my col' {'a b','c\\'d',e}\n@attribute x REAL\n@data\n1,2\n"
    attrs = arff.parse_header(text)
    assert attrs[0] == arff.Attribute("my col", "nominal", ("a b", "c'd", "e"))
    assert attrs[1].kind == "numeric"


def test_inferred_csv_keeps_text_columns(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("PassengerId,Ticket,Fare,Name\n1,0123,7.25,\"A, B \"\"C\"\" \"\n2,3101298.0,,Zoë\n")
    df = read_inferred_csv(spark, path, text_columns=("ticket", "name"), options={"quote": '"', "escape": '"'})
    picked = df.select(*[df[c].alias(c) for c in ("passengerid", "ticket", "name", "fare")])
    rows = {r["passengerid"]: r for r in picked.collect()}
    assert rows[1]["ticket"] == "0123" and rows[2]["ticket"] == "3101298.0"
    assert rows[1]["name"] == 'A, B "C" ' and rows[2]["fare"] is None
    assert isinstance(df.schema["Fare"].dataType, T.DoubleType)


def test_arff_keeps_text_that_looks_like_syntax(spark, scratch):
    texts = ["% no comment", "@data", "?", "two\nlines", "\\n", "\\", "it's", " ?", "a\\\\n", None, "x,'y'", "\\%", "cr\r"]
    df = spark.createDataFrame([(t, float(i)) for i, t in enumerate(texts)], "word string, n double")
    arff.write_arff(df, f"{scratch}/syntax", [arff.Attribute("word", "string"), arff.Attribute("n", "numeric")])
    got = {r["n"]: r["word"] for r in arff.read_arff(spark, f"{scratch}/syntax").collect()}
    assert got == {float(i): t for i, t in enumerate(texts)}
