"""Scalar expressions on hand-made values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from centerline.functions import (clean_text, compact_number, export_file_name, percent_label, sum_money,
                                  to_count, to_number, to_time, whole_days_between)
from centerline.operators.roles import duplicate_key_column, find_column, unique_headers


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    (None, ""), ("  a b  ", "a b"), (" LS1　", "LS1"), ("\t\n x \x1c", "x"), ("", ""),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("630", 630.0), ("630.5", 630.5), (" 631 ", 631.0), ("1e3", 1000.0), ("10:31", 0.0),
    ("1,000", 0.0), ("700d", 0.0), ("NaN", 0.0), ("inf", 0.0), (None, 0.0), ("-5", -5.0),
    ("$10", 0.0), (".5", 0.5), ("5.", 5.0), ("", 0.0),
])
def test_to_number(spark, raw, expected):
    assert one(spark, to_number, raw) == expected


@pytest.mark.parametrize("raw,expected", [("12.0", 12), ("-3.7", -3), ("1,204", 0), ("n/a", 0)])
def test_to_count_truncates(spark, raw, expected):
    assert one(spark, to_count, raw) == expected


@pytest.mark.parametrize("value,expected", [
    (700.0, "700"), (630.5, "630.5"), (1000.0, "1000"), (0.0, "0"), (-5.0, "-5"),
    (1234567.0, "1.23457e+06"), (0.0001, "0.0001"), (123456.0, "123456"),
    (1.0, "1"), (999999.0, "999999"), (1000000.0, "1e+06"), (-0.0, "-0"),
])
def test_compact_number_matches_general_format(spark, value, expected):
    assert one(spark, compact_number, value, "v double") == expected
    assert format(value, "g") == expected


@pytest.mark.parametrize("part,total,expected", [(1, 16, "6.2%"), (1, 2, "50.0%"), (0, 0, "0.0%"),
                                                  (2, 3, "66.7%"), (12345, 12345, "100.0%")])
def test_percent_label(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    assert df.select(percent_label("p", "t")).first()[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("2025-03-20 19:56:50", "2025-03-20 19:56:50"), ("2025-03-20T19:56:50", "2025-03-20 19:56:50"),
    ("2025-03-20", "2025-03-20 00:00:00"), ("02/10/2025 00:52", "2025-02-10 00:52:00"),
    (" 2025-03-20 19:56:50 ", "2025-03-20 19:56:50"), ("pending", None), ("#REF!", None),
    ("", None), (None, None), ("2025-13-45 10:00:00", None), ("2025-03-20 19:56", None),
])
def test_to_time(spark, raw, expected):
    got = one(spark, to_time, raw)
    assert (None if got is None else str(got)) == expected


def test_whole_days_are_elapsed_periods(spark):
    df = spark.createDataFrame([("2025-05-31 01:00:00", "2025-07-01 00:00:00"),
                                ("2025-05-31 00:00:00", "2025-07-01 00:00:00")], "a string, b string")
    got = df.select(whole_days_between(F.col("a").cast("timestamp_ntz"),
                                       F.col("b").cast("timestamp_ntz"))).collect()
    assert [r[0] for r in got] == [30, 31]


@pytest.mark.parametrize("name,ident,expected", [
    ("Beta/Two", "B2", "Beta_Two__B2.xlsx"), ("", "Z9", "UnknownCenter__Z9.xlsx"),
    ("Acme (US)", "", "Acme__US___Unknown.xlsx"), (" Renée ", "A B", "Renée__A_B.xlsx"),
])
def test_export_file_name(spark, name, ident, expected):
    df = spark.createDataFrame([(name, ident)], "n string, i string")
    assert df.select(export_file_name("n", "i")).first()[0] == expected


def test_find_column_passes():
    assert find_column(["Non Payable Reason", "PAYABLE"], ["Payable"]) == "PAYABLE"
    assert find_column(["Non Payable Reason", "Is Payable"], ["Payable"]) == "Non Payable Reason"
    assert find_column(["payable ", "Payable"], ["Payable"]) == "Payable"
    assert find_column(["a", "b"], ["Payable"]) is None
    assert find_column(["Paid Amount", " paidamount "], ["PaidAmount", "Paid Amount"]) == " paidamount "
    assert find_column(["x sub id", "SubId"], ["Sub Id", "SubId"]) == "SubId"


def test_repeated_headers_get_names_of_their_own():
    assert unique_headers(["a", "a ", "a_1"]) == ["a", "a_2", "a_1"]
    assert unique_headers(["Name", "name", "NAME", ""]) == ["Name", "name_1", "NAME_2", ""]


def test_huge_amounts_and_second_sixty_do_no_harm(spark):
    df = spark.createDataFrame([("1e40", "2025-01-06 10:00:60"), ("0.1", "2025-01-06 10:00:59"), ("0.2", None)],
                               "amount string, at string")
    assert df.agg(sum_money("amount")).first()[0] == 1e40
    assert df.where("amount <> '1e40'").agg(sum_money("amount")).first()[0] == 0.3
    assert [r[0] is None for r in df.select(to_time("at")).collect()] == [True, False, True]
    assert duplicate_key_column(["Phone", "Old CallId"]) == "Old CallId"
    assert duplicate_key_column(["x"]) is None
