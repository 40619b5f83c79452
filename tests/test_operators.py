"""Generic operators on small tables built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelforge.functions import casts as C
from reelforge.functions import normalize as N
from reelforge.operators import profile, reconcile, tables
from tests.compare import multiset


def test_money_examples(spark):
    cases = {
        "$21.4 million": 21.4e6, "$1.2 billion": 1.2e9, "$2 Millon": 2e6, "US$ 5 million": 5e6,
        "$1,234,567": 1234567.0, "$10–15 million": 15e6, "$10-$15 million": 15e6,
        "$20 million (re-release)": 20e6, "$5 million (1994-95)": None, "$1,234 million": None,
        "$1,234,567 million": 1234.0, "$1.234": 1.234, "$1.234.567": None, "$999": None, "£3 million": None,
        "$4.1 million": 4.1 * 10**6, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", N.parse_money(N.prepare_box_office(F.col("t"))).alias("v")).collect()}
    assert got == cases


def test_budget_strips_citations(spark):
    df = spark.createDataFrame([("$20 [3] million",), ("$12.5 million[4]",)], "t string")
    got = [r[0] for r in df.select(N.parse_money(N.prepare_budget(F.col("t")))).collect()]
    assert got == [20e6, 12.5e6]


def test_date_examples(spark):
    cases = {
        "July 14, 1995": dt.date(1995, 7, 14), "1995/07/14": dt.date(1995, 7, 14), "14 July 1995": dt.date(1995, 7, 1),
        "1995": dt.date(1995, 1, 1), "July 4, 1995": dt.date(1995, 1, 1), "1995-07-04": dt.date(1995, 1, 1),
        "july 14, 1995": dt.date(1995, 1, 1), "1994 (festival) July 14, 1995": dt.date(1994, 1, 1),
        "February 31, 1995": None, "TBA": None, "May 12, 1951": dt.date(1951, 5, 12), "0000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", N.parse_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_single_digit_days_option(spark):
    df = spark.createDataFrame([("July 4, 1995",)], "t string")
    assert df.select(N.parse_date(F.col("t"), single_digit_days=True)).collect()[0][0] == dt.date(1995, 7, 4)


def test_duration_examples(spark):
    cases = {"102 minutes": 102.0, "1 hour 42 minutes": 102.0, "1h 42m": 102.0, "2 hours": 120.0,
             "1 hour, 42 minutes": 60.0, "1.5 hours": 300.0, "90–100 minutes": 100.0, "90 Minutes": 0.0,
             "unknown": 0.0, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["m"] for r in df.select("t", N.parse_duration_minutes(F.col("t")).alias("m")).collect()}
    assert got == cases


def test_strict_conversions(spark):
    df = spark.createDataFrame([(x,) for x in ["1", " 2 ", "+3", "1d", "NaN", "", None, "99999999999999999999",
                                               "1.5e3", "2020-02-30", "2020-1-1", "2020-01-01"]], "t string")
    out = df.select("t", C.convert(F.col("t"), "bigint").alias("i"), C.convert(F.col("t"), "double").alias("d"),
                    C.convert(F.col("t"), "date").alias("dt"), C.fails_conversion(F.col("t"), "bigint").alias("bad")).collect()
    got = {r["t"]: (r["i"], r["d"], r["dt"], r["bad"]) for r in out}
    assert got["1"] == (1, 1.0, None, False)
    assert got[" 2 "] == (2, 2.0, None, False)
    assert got["+3"][0] == 3
    assert got["1d"] == (None, None, None, True)
    assert got["NaN"][1] is None
    assert got[""] == (None, None, None, False)
    assert got[None] == (None, None, None, False)
    assert got["99999999999999999999"][0] is None and got["99999999999999999999"][3]
    assert got["1.5e3"][1] == 1500.0
    assert got["2020-02-30"][2] is None and got["2020-1-1"][2] is None
    assert got["2020-01-01"][2] == dt.date(2020, 1, 1)


def test_strict_cast_fails_naming_the_column(spark):
    df = spark.createDataFrame([("1",), ("x",)], "budget string")
    with pytest.raises(Exception, match="column budget"):
        df.select(C.convert_or_fail(F.col("budget"), "bigint", "budget")).collect()


def test_epoch_conversion_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(0,), (1700000000,), (1700000000000,), (None,)], "s long")
        out = [r[0] for r in df.select(C.epoch_seconds_to_timestamp(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [dt.datetime(1970, 1, 1), dt.datetime(2023, 11, 14, 22, 13, 20), None, None]


def test_dedup_keeps_smallest_ordinal_and_one_null_group(spark):
    df = spark.createDataFrame([(3, "a"), (7, "a"), (5, None), (2, None), (9, "b")], "ordinal long, k string")
    out = tables.dedup_keep_first(df, ["k"], "ordinal")
    assert multiset(out.collect()) == multiset([(3, "a"), (2, None), (9, "b")])


def test_sparse_rule_drops_exactly_ninety_percent_null(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    assert tables.drop_sparse_columns(df).columns == ["id", "a"]
    assert tables.drop_sparse_columns(df, protect=["b"]).columns == ["id", "a", "b"]


def test_fill_from_fallback(spark):
    df = spark.createDataFrame([(0.0, 5.0), (0.0, None), (None, 5.0), (7.0, 5.0)], "p double, f double")
    got = [r[0] for r in df.select(reconcile.fill_from_fallback(F.col("p"), F.col("f"))).collect()]
    assert got == [5.0, None, None, 7.0]


def test_date_conflicts_keep_null_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2006, 1, 1), dt.date(1953, 1, 1)), (dt.date(1996, 1, 1), dt.date(1953, 1, 1)), (None, dt.date(1953, 1, 1))],
        "a date, b date",
    )
    assert reconcile.date_conflicts(df, "a", "1996-01-01", "b", "1965-01-01").count() == 1
    assert reconcile.date_conflicts(df, "a", "1996-01-01", "b", "1965-01-01", drop=True).count() == 2


def test_join_with_suffixes_multiplies_repeated_keys_and_skips_null_keys(spark):
    left = spark.createDataFrame([("k1", "T"), (None, "N")], "imdb_id string, title string")
    right = spark.createDataFrame([("k1", "A", 1), ("k1", "B", 2), (None, "C", 3)], "imdb_id string, Title string, id long")
    out = reconcile.join_with_suffixes(left, right, "imdb_id")
    assert out.columns == ["imdb_id", "title_wiki", "Title_kaggle", "id"]
    assert out.count() == 2
    assert reconcile.join_with_suffixes(left, right, "imdb_id", null_safe=True).count() == 3


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(x,) for x in [0.5, 0.95, 1.0, 5.0, 5.0]], "r double")
    bins = {r["bin"]: r["rows"] for r in profile.histogram(df, "r").collect()}
    assert sum(bins.values()) == 5 and bins[10] == 2 and len(bins) == 10
    same = spark.createDataFrame([(2.0,), (2.0,)], "r double")
    bins = {r["bin"]: r["rows"] for r in profile.histogram(same, "r").collect()}
    assert bins[1] == 2 and sum(bins.values()) == 2


def test_double_text_is_shortest_round_trip(spark):
    import random

    rng = random.Random(5)
    values = [0.0, -0.0, 1.0, 1e7, 1e16, 1.5e16, 1e-4, 1.5e-05, 123.456, -2.5e-7, 1e22, 5e-324, 0.1, 12345678.9]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 15) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [(r["x"], r["t"]) for r in C.with_double_text(df, "x", "t").collect()]
    assert all(t == repr(x) for x, t in out), [(x, t) for x, t in out if t != repr(x)][:5]


def test_constant_columns_render_doubles_like_literals(spark):
    df = spark.createDataFrame([(1e7, 2.5), (1e7, 2.5)], "a double, b double")
    got = {r["column_name"]: r["value"] for r in profile.constant_columns(df).collect()}
    assert got == {"a": "10000000.0", "b": "2.5"}


def test_constant_columns_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None, "x", None), (1, None, "y", 2)], "a long, b long, c string, d long")
    got = {r["column_name"]: r["value"] for r in profile.constant_columns(df).collect()}
    assert got == {"a": "1", "b": None}
    assert profile.constant_columns(df.limit(0)).count() == 0


def test_sample_rows_is_exact_and_repeatable(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    a = tables.sample_rows(df, 5, seed=3).collect()
    assert len(a) == 5 and len({r["id"] for r in a}) == 5
    assert tables.sample_rows(spark.range(3), 5).count() == 3


def test_positions_do_not_need_one_partition(spark):
    # More rows than range partitioning samples, and a column that pruning can drop from one use only.
    df = spark.range(0, 360_000, 3).withColumn("text", F.concat(F.lit("row "), F.col("id"))).repartition(7)
    out = tables.with_positions(df, "id", buckets=23)
    right = (F.col("position") == F.floor(F.col("id") / 3)) & (F.col("text") == F.concat(F.lit("row "), F.col("id")))
    assert tuple(out.agg(F.count_if(right), F.count_distinct("position"), F.count(F.lit(1))).first()) == (120_000,) * 3


def test_pivot_counts_count_known_raters_only(spark):
    df = spark.createDataFrame([(1, 0.5, 10), (1, 0.5, None), (1, 5.0, 11), (2, 5.0, None)], "m long, r double, u long")
    out = {row["m"]: row.asDict() for row in tables.pivot_counts(df, "m", "r", "u", prefix="rating_").collect()}
    assert out[1]["rating_0.5"] == 1 and out[1]["rating_5.0"] == 1
    assert out[2]["rating_0.5"] == 0 and out[2]["rating_5.0"] == 0


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    a = [0.0] * 400 + [float(x) for x in rng.normal(50, 10, 800)]
    b = [float(x) for x in rng.integers(0, 5, 37)]
    rows = [(x, b[i] if i < len(b) else None) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double")
    out = {r["column_name"]: r for r in profile.exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]).collect()}
    for name, values in (("a", a), ("b", b)):
        assert out[name]["n"] == len(values)
        for i, p in enumerate((0.25, 0.5, 0.75)):
            assert abs(out[name][f"q{i}"] - float(np.quantile(values, p))) < 1e-9


def test_cast_if_clean_keeps_text_for_a_bad_column(spark):
    from reelforge.plans.metadata import cast_if_clean

    df = spark.createDataFrame([("1", "1.5"), ("2", "x"), (None, "")], "a string, b string")
    with pytest.warns(UserWarning, match="column b"):
        out, kept_text = cast_if_clean(df, {"a": "bigint", "b": "double"})
    assert kept_text == ["b"]
    assert dict(out.dtypes) == {"a": "bigint", "b": "string"}


def test_filter_by_keys_counts_presence(spark):
    from reelforge.operators.records import filter_by_keys, parse_records

    # Small records made up for the test.
    df = spark.createDataFrame(
        [(1, '{"Director": null, "imdb_link": "x"}'), (2, '{"Directed by": "a"}'), (3, '{"Director": "b", "imdb_link": "y", "No. of episodes": 3}')],
        "ordinal long, record string",
    )
    kept = filter_by_keys(parse_records(df), any_of=["Director", "Directed by"], all_of=["imdb_link"], none_of=["No. of episodes"])
    assert [r["ordinal"] for r in kept.collect()] == [1]


def test_slice_rows_with_negative_bounds(spark):
    df = spark.range(0, 50, 5).withColumnRenamed("id", "o")
    assert [r["o"] for r in tables.slice_rows(df, "o", 2, 4).orderBy("o").collect()] == [10, 15]
    assert [r["o"] for r in tables.slice_rows(df, "o", -2, 10).orderBy("o").collect()] == [40, 45]


def test_non_string_values_and_extract_first(spark):
    df = spark.createDataFrame([('"a"',), ("[1]",), ("null",), ("2",), ('{"k": 1}',)], "j string")
    out = profile.non_string_values(df.select(F.parse_json("j").alias("v")), "v")
    assert sorted(r["value_type"] for r in out.collect()) == ["array", "number", "object"]
    links = spark.createDataFrame([("https://x/title/tt12345678/",), ("none",)], "t string")
    got = [r[0] for r in links.select(N.extract_first(F.col("t"), r"tt[0-9]{7}")).collect()]
    assert got == ["tt1234567", None]


def test_rmse(spark):
    from reelforge.operators.predict import rmse

    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "y double, p double")
    assert abs(rmse(df, "y", "p") - (0.5 ** 0.5)) < 1e-12


def test_stage_counts(spark):
    a = spark.range(5)
    out = {r["stage"]: r["rows"] for r in profile.stage_counts([("all", a), ("even", a.filter("id % 2 = 0"))]).collect()}
    assert out == {"all": 5, "even": 3}
