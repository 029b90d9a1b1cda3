"""Dotted-path access to nested records."""

import pytest

from filingspark.operators import records as R

SCHEMA = "id int, r struct<status:int,headers:struct<content_type:string,content_length:bigint>,elapsed_ms:bigint>"


def _df(spark):
    return spark.createDataFrame([(1, (200, ("text/html", 5), 7)), (2, (404, None, 3)), (3, None)], SCHEMA)


def test_get_set_drop(spark):
    df = _df(spark)
    assert [r.v for r in df.select(R.get_path(df, "r", "headers.content_length").alias("v")).collect()] == [5, None, None]
    rows = df.select(R.set_path(df, "r", "headers.content_type", "x").alias("r")).collect()
    assert rows[0].r.headers.content_type == "x" and rows[1].r.headers is None and rows[2].r is None
    dropped = df.select(R.drop_path(df, "r", "headers.content_length").alias("r"))
    assert dropped.schema["r"].dataType.simpleString() == \
        "struct<status:int,headers:struct<content_type:string>,elapsed_ms:bigint>"


def test_missing_path_fails_at_plan_time(spark):
    df = _df(spark)
    with pytest.raises(ValueError):
        R.get_path(df, "r", "headers.etag")


def test_remap_gives_each_row_its_own_template(spark):
    df = _df(spark)
    out = df.select(R.remap(df, "r", {"status": "http.status"},
                            {"http.status": 0, "http.type": "unknown", "source": "s"}).alias("x")).collect()
    assert [(r.x.http.status, r.x.http.type, r.x.source) for r in out] == \
        [(200, "unknown", "s"), (404, "unknown", "s"), (None, "unknown", "s")]
