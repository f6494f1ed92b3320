"""Amount, bits and script-hex conversions, including Spark's lenient corners."""

import math

from pyspark.sql import functions as F

from utxoflow.functions.conversions import bits_are_valid, hex_is_valid, parse_bits, to_satoshis


def test_amounts_round_half_away_from_zero(spark):
    values = [1.0, 0.00000001, 0.29, 1.5, 0.0, 20999999.9769, -0.1, math.inf, math.nan, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(to_satoshis("v")).collect()]
    assert got == [100000000, 1, 29000000, 150000000, 0, 2099999997690000, None, None, None, 0]


def test_odd_amounts_above_half_the_exact_range(spark):
    amounts = [2 ** 52 + 1, 2 ** 52 + 12345, 2 ** 53 - 1]
    coins = [n / 100_000_000 for n in amounts]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in coins], "v double").select(to_satoshis("v")).collect()]
    assert got == [int(c * 100_000_000.0) for c in coins]


def test_bits_parse_and_reject(spark):
    cases = ["1d00ffff", "1D00FFFF", "00001d00ffff", "zzzz", "1z", "", "1ffffffff",
             "1d00 ffff", "1d00ffff\n", None, "ffffffff"]
    df = spark.createDataFrame([(c,) for c in cases], "b string")
    got = [(r[0], r[1]) for r in df.select(bits_are_valid("b"), parse_bits("b")).collect()]
    assert got == [(True, 486604799), (True, 486604799), (True, 486604799), (False, None),
                   (False, None), (False, None), (False, None), (False, None), (False, None),
                   (False, None), (True, 4294967295)]


def test_script_hex_validity(spark):
    cases = ["", "76a9", "abc", "zz", "0A0b", None]
    df = spark.createDataFrame([(c,) for c in cases], "h string")
    got = [r[0] for r in df.select(hex_is_valid("h")).collect()]
    assert got == [True, True, False, False, True, True]


def test_uint32_extremes_round_trip(spark):
    df = spark.createDataFrame([(4294967295, 4294967295)], "sequence long, nonce long")
    assert df.select(F.col("sequence"), F.col("nonce")).first() == (4294967295, 4294967295)
