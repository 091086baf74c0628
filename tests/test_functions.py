"""Column functions on built rows: missing tokens, codes, phones, labels, names, mails, dates and paths."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from recinto.functions import dates, text


def one_col(spark, values, name="v", type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def test_missing_tokens_are_exact_and_idempotent(spark):
    kept = [" NA", "NA ", "s/d", "-", "sin dato", "sin mail", "s/n", "na", "Null"]
    df = one_col(spark, [*text.MISSING_TOKENS, *kept, None])
    once = df.select(text.null_if_missing("v").alias("v"))
    twice = once.select(text.null_if_missing("v").alias("v"))
    got = [r.v for r in once.collect()]
    assert got == [None] * len(text.MISSING_TOKENS) + kept + [None]
    assert [r.v for r in twice.collect()] == got


def test_int_code_rounds_half_away_and_rejects_bad_values(spark):
    cases = {
        "12": 12, "12.0": 12, "2.5": 3, "-2.5": -3, "2.49": 2, "-0.5": -1, "02": 2, " 2007010 ": 2007010,
        "2007010.0": 2007010, "+7": 7, "12.": 12, "abc": None, "3000000000": None, "2147483647": 2147483647,
        "2147483648": None, "-2147483648": -2147483648, "2147483647.5": None, "1e3": None, "": None, "NA": None,
        "0000000000000000000000000042": 42, "1.2.3": None, "- 5": None,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.c for r in df.select("v", text.int_code("v").alias("c")).collect()}
    assert got == cases
    bad = df.select("v", text.code_is_bad("v", text.int_code("v")).alias("b")).collect()
    assert {r.v for r in bad if r.b} == {k for k, v in cases.items() if v is None and k not in ("", "NA")}


def test_decimal_amounts_and_rounding(spark):
    df = one_col(spark, ["3", "3.0", " 4 ", "s/d", "NA", None, "2.5"])
    got = [r.a for r in df.select(text.decimal_amount("v").alias("a")).collect()]
    assert [None if g is None else float(g) for g in got] == [3.0, 3.0, 4.0, None, None, None, 2.5]
    r = df.agg(text.round_half_away(F.sum(text.decimal_amount("v"))).alias("s")).collect()[0].s
    assert r == 13  # 12.5 rounds away from zero


def test_join_phone_keeps_text_and_nulls(spark):
    df = spark.createDataFrame([("0387", "4370592"), (None, "4370000"), ("0299", "s/d"), ("011", None)], "a string, n string")
    got = [r.p for r in df.select(text.join_phone("a", "n").alias("p")).collect()]
    assert got == ["0387-4370592", None, "0299-s/d", None]


def test_labels_and_stripped_characters(spark):
    df = spark.createDataFrame(
        [("Museos (arte)", None), ("Museos", "Tierra de O'Ryan"), ("Bibliotecas", "Isla Mayor (Islas)")], "c string, p string"
    )
    got = [r.l for r in df.select(text.strip_chars(text.key_label("c", "p")).alias("l")).collect()]
    assert got == ["Museos arte", "Museos, Tierra de ORyan", "Bibliotecas, Isla Mayor Islas"]
    twice = df.select(text.strip_chars(text.strip_chars("p")).alias("a"), text.strip_chars("p").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_comparable_text_unifies_unicode_form_case_and_spaces(spark):
    nfc = "Museo de Río Cañadón"
    nfd = unicodedata.normalize("NFD", nfc)
    df = one_col(spark, [nfc, nfd, "  MUSEO\tde  río\ncañadón ", None])
    keys = [r.k for r in df.select(text.comparable_text("v").alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] == "museo de río cañadón"
    assert keys[3] is None
    again = spark.createDataFrame([(k,) for k in keys], "v string").select(text.comparable_text("v").alias("k")).collect()
    assert [r.k for r in again] == keys


def test_mail_validity(spark):
    cases = {
        "a@b.org": True, "A@B.ORG": True, " a@b.org ": True, "a@b": False, "a@@b.org": False, "@b.org": False,
        "a b@c.org": False, "a@b..org": False, "a@.org": False, "a@b.org.": False, "contacto@museo.example.org": True,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.ok for r in df.select("v", text.mail_is_valid("v").alias("ok")).collect()}
    assert got == cases


def test_dates_in_both_folder_layouts(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 9), "cines")], "d date, s string")
    r = df.select(
        dates.spanish_period("d").alias("p"),
        dates.day_stamp("d").alias("st"),
        dates.snapshot_path_script("s", "d").alias("a"),
        dates.snapshot_path_dag("s", "d").alias("b"),
    ).collect()[0]
    assert (r.p, r.st) == ("Abril-2024", "09-04-2024")
    assert r.a == "cines/Abril-2024/cines-09-04-2024.csv"
    assert r.b == "cines/2024-4/cines-9-4-2024.csv"
    months = spark.createDataFrame([(dt.date(2024, m, 1),) for m in range(1, 13)], "d date")
    got = [r.p for r in months.select(dates.spanish_period("d").alias("p")).collect()]
    assert got == [f"{m}-2024" for m in dates.SPANISH_MONTHS]


def test_epoch_round_trip_is_exact_to_the_microsecond(spark):
    stamps = [dt.datetime(2024, 4, 9, 12, 0, 0, 123456), dt.datetime(1970, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(s.isoformat(sep=" "),) for s in stamps], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    back = df.select(dates.epoch_to_timestamp(dates.timestamp_to_epoch("t")).alias("b"), "t").collect()
    assert all(r.b == r.t for r in back)
    half = spark.createDataFrame([(1.0000005,)], "e double").select(dates.epoch_to_timestamp("e").alias("t")).collect()[0].t
    assert half == dt.datetime(1970, 1, 1, 0, 0, 1, 1)


def test_path_parts(spark):
    df = one_col(spark, ["/data/landing/cines/2024-4/cines-9-4-2024.csv", "/elsewhere/x.csv", "/data/landing/top.csv"])
    got = [(r.s, r.f) for r in df.select(dates.path_source("v").alias("s"), dates.path_file_name("v").alias("f")).collect()]
    assert got == [("cines", "cines-9-4-2024.csv"), (None, "x.csv"), (None, "top.csv")]


def test_landing_glob_names_the_day_in_the_month_layout():
    assert dates.script_layout_glob(dt.date(2024, 4, 9)) == "*/Abril-2024/*-09-04-2024.csv"
