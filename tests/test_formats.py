"""Format checks on hand-picked values."""

import pytest

from filingspark.functions.formats import check, email, url_http, uuid_hex, uuid_int


def _run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.ok for r in df.select(fn("v").alias("ok")).collect()]


def test_uuid_hex(spark):
    values = ["0123456789abcdef0123456789ABCDEF", "{01234567-89ab-cdef-0123-456789abcdef}",
              "urn:uuid:01234567-89ab-cdef-0123-456789abcdef", "0123456789abcdef0123456789abcde",
              "0123456789abcdef0123456789abcdeg", None]
    assert _run(spark, uuid_hex, values) == [True, True, True, False, False, None]


def test_uuid_int(spark):
    values = [str(2 ** 128 - 1), str(2 ** 128), "-1", "0", "00012"]
    assert _run(spark, uuid_int, values) == [True, False, False, True, True]


def test_url_http(spark):
    values = ["https://example.com:80/a", "http://999.1.1.1", "ftp://example.com", "http://nodot",
              "HTTP://LOCALHOST/", "http://[::1]:8080/x?y", "http://example.com/a b"]
    assert _run(spark, url_http, values) == [True, True, False, False, True, True, False]


def test_email(spark):
    # Made-up addresses for the test.
    values = ["a.b@example.com", "a@[1.2.3.4]", "a..b@example.com", "junk[1.2.3.4]",
              '"quoted.name"@example.org', '"quoted name"@example.org', "x@[256.1.1.1]", "UPPER@EXAMPLE.COM"]
    assert _run(spark, email, values) == [True, True, False, False, True, False, False, True]


def test_unknown_format_fails_before_reading():
    with pytest.raises(ValueError):
        check("uuid_base64")
