"""Raw file readers: JSON arrays of records, JSON Lines and CSV exports, round-tripped through files."""

import csv
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelforge.operators import tables
from reelforge.sources import files
from reelforge.sources.tables import METADATA_SCHEMA
from tests.compare import multiset


def test_json_array_round_trip(spark, sf001, workdir):
    rows = pq.read_table(f"{sf001}/wiki_film_records.parquet").to_pylist()
    rows.sort(key=lambda r: r["ordinal"])
    path = os.path.join(workdir, "records.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("[" + ",\n".join(r["record"] for r in rows) + "]")
    out = files.read_json_array_records(spark, path).collect()
    assert [r["ordinal"] for r in out] == list(range(len(rows))) or sorted(r["ordinal"] for r in out) == list(range(len(rows)))
    got = {r["ordinal"]: json.loads(r["record"]) for r in out}
    assert [got[i] for i in range(len(rows))] == [json.loads(r["record"]) for r in rows]


def test_json_lines_records(spark, workdir):
    path = os.path.join(workdir, "records.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"a": 1}\n\n{"b": ["x"]}\n')
    out = files.read_json_lines_records(spark, path).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["record"]) for r in out] == [(0, '{"a": 1}'), (2, '{"b": ["x"]}')]


def test_csv_round_trip_with_free_text(spark, sf001, workdir):
    rows = pq.read_table(f"{sf001}/film_metadata.parquet").to_pylist()
    path = os.path.join(workdir, "metadata.csv")
    cols = [f.name for f in METADATA_SCHEMA.fields]
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(cols)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in cols])
    df = files.read_csv(spark, path, METADATA_SCHEMA, multi_line=True)
    assert df.count() == len(rows)
    expected = [tuple(None if r[c] in (None, "") else r[c] for c in cols) for r in rows]
    got = [tuple(None if v in (None, "") else v for v in r) for r in df.collect()]
    assert multiset(got) == multiset(expected)


def test_csv_na_values(spark, workdir):
    path = os.path.join(workdir, "t.csv")
    with open(path, "w") as fh:
        fh.write("a,b\nNA,1\nx,2\n")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    out = files.read_csv(spark, path, schema, na_values=["NA"]).collect()
    assert [tuple(r) for r in out] == [(None, 1), ("x", 2)]


def test_small_table_operators(spark):
    # Column names with spaces and different case, made up for the test.
    df = spark.createDataFrame([(1, None, 5.0), (2, "b", None)], "`Budget` long, `Box office` string, budget double")
    assert tables.drop_nulls(df, "Box office").count() == 1
    assert tables.drop_columns(df, ["Budget"]).columns == ["Box office", "budget"]
    typed = tables.drop_columns(df, ["Budget"])
    assert tables.filter_compare(typed, "budget", "<", 10.0).count() == 1
    assert tables.filter_compare(typed, "budget", "!=", 5.0).count() == 1
    renamed = tables.rename_columns(df, {"Box office": "box_office"}, prefix="x_", prefix_cols=["budget"])
    assert renamed.columns == ["Budget", "box_office", "x_budget"]
    assert tables.select_columns(df, ["Box office", "Budget"]).columns == ["Box office", "Budget"]
    assert df.select(F.col("`Box office`")).count() == 2


def test_arrival_positions_of_a_split_csv(spark, sf0001, workdir):
    from reelforge.sources.tables import RATINGS_SCHEMA

    rows = pq.read_table(f"{sf0001}/user_ratings.parquet").to_pylist()
    folder = os.path.join(workdir, "ratings_csv")
    os.makedirs(folder)
    step = 5000
    for i in range(0, len(rows), step):
        with open(os.path.join(folder, f"part-{i // step:03d}.csv"), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["userId", "movieId", "rating", "timestamp"])
            for r in rows[i:i + step]:
                w.writerow(["" if r["userId"] is None else r["userId"], r["movieId"], r["rating"], r["timestamp"]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = files.read_csv(spark, folder, RATINGS_SCHEMA)
        out = files.arrival_positions(df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["position"] for r in out) == list(range(len(rows)))
    by_pos = {r["position"]: (r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in out}
    assert [by_pos[i] for i in range(len(rows))] == [(r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in rows]
