"""Scalar rules on hand-made values."""

import pytest
from pyspark.sql import functions as F

from noticekit.functions import text as T
from noticekit.functions.marc import marc_title_author


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_phone(spark):
    values = ['"+1 (203) 555-0100"', "203.555.0100", "1035550100", "555-0100", "22035550100", "n/a", None,
              "12035550100", "２035550100"]
    assert _apply(spark, T.normalize_phone, values) == [
        "2035550100", "2035550100", "1035550100", "5550100", "22035550100", "", None, "2035550100",
        "035550100"]


def test_normalize_phone_is_idempotent(spark):
    values = ['"+1 (203) 555-0100"', "112345678901", "1", "11234567890"]
    once = _apply(spark, T.normalize_phone, values)
    assert _apply(spark, T.normalize_phone, once) == once


def test_sanitize_sms_number(spark):
    values = ['"+1 (203) 555-0100"', '"429‑555‑0178"', '"203 555 0100"', "203-555.0100",
              '"\\u0032035550100"', '"x']
    assert _apply(spark, T.sanitize_sms_number, values) == [
        "+12035550100", "429‑555‑0178", "2035550100", "203555.0100", "2035550100", '"x']


def test_json_text(spark):
    values = ['"abc"', "123", "true", "abc", "", '"a\\"b"', None, ' "pad"']
    assert _apply(spark, T.json_text, values) == ["abc", "123", "true", "abc", "", 'a"b', None, "pad"]


def test_sanitize_field(spark):
    values = ["a\r\nb", "2024-01-01 A Diary", "2024-01-01T10:00", "x|y", None, "2024-01-01", "say \"hi\"",
              "a\n\n\rb", "12024-01-01 x"]
    assert _apply(spark, T.sanitize_field, values) == [
        "a b", "2024-01-01", "2024-01-01", "x\\|y", "", "2024-01-01", 'say "hi"', "a b", "12024-01-01 x"]


def test_quote_field(spark):
    values = ['say "hi"', "x|y", "plain text", "café | bar"]
    assert _apply(spark, lambda c: T.quote_field(T.sanitize_field(c)), values) == [
        '"say ""hi"""', '"x\\|y"', "plain text", '"café \\| bar"']


def test_scope_key(spark):
    df = spark.createDataFrame([([2, 10, 1, 2],), ([],), ([None, 3],)], "ids array<bigint>")
    assert [r[0] for r in df.select(T.scope_key(F.col("ids"))).collect()] == ["1,10,2", "", "3"]


def test_split_address_list(spark):
    got = _apply(spark, T.split_address_list, ["ops@example.org,  circ@example.org ,ops@example.org", " , a"])
    assert got == [["ops@example.org", "circ@example.org"], ["a"]]


def test_hms(spark):
    assert _apply(spark, T.hms, [3661, 360000, 0, 59], "long") == ["01:01:01", "100:00:00", "00:00:00", "00:00:59"]


NS = 'xmlns="http://www.loc.gov/MARC21/slim"'


@pytest.mark.parametrize("marc,title,author", [
    (f'<record {NS}><datafield tag="245"><subfield code="a">A :</subfield><subfield code="b">B</subfield>'
     f'</datafield></record>', "A :B", None),
    (f'<record {NS}><datafield tag="100"><subfield code="a">Auth, A.</subfield><subfield code="a">Other</subfield>'
     f'</datafield><datafield tag="245"><subfield code="b">b first </subfield><subfield code="c">skip</subfield>'
     f'<subfield code="a">&amp;a</subfield></datafield><datafield tag="245"><subfield code="a">Z</subfield>'
     f'</datafield></record>', "b first &a", "Auth, A."),
    (f'<record {NS}><datafield tag="245"><subfield code="a">Trunc', None, None),
    (None, None, None),
    (f'<record {NS}><datafield tag="245"><subfield code="a">TV<!-- made up --> </subfield><subfield code="b"> </subfield>'
     f'<subfield code="b">W</subfield></datafield><datafield tag="100"><subfield code="a"/></datafield></record>', "TV  W", ""),
    (f'<record {NS}><datafield tag="245"><subfield code="a">A</subfield></datafield></record> more', None, None),
    (f'<record {NS}><datafield tag="650"><subfield code="a">x</subfield></datafield></record>', None, None),
])
def test_marc_fields(spark, marc, title, author):
    row = spark.createDataFrame([(marc,)], "m string").select(marc_title_author("m").alias("f")).select("f.*").first()
    assert tuple(row) == (title, author)
