"""Column expressions: payload parsing, typed readers, keys and fingerprints."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from keelson.functions import payload as P
from keelson.functions.fingerprint import canonical_text
from keelson.functions.keys import business_key
from keelson.sources.paths import landing_path_metadata


def _one(spark, values, expr, schema="p string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("p"))).collect()]


def test_json_object_rejects_trailing_text_and_non_objects(spark):
    values = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}', "[1]", '"s"', '{"a":', '{"a":1,"a":2}', "{}"]
    got = _one(spark, values, lambda c: P.json_object(c).isNotNull())
    assert got == [True, False, False, False, False, False, False, False, True, True]


def test_strip_removes_unicode_white_space(spark):
    # made-up line padded with tab, CR, no-break space and ideographic space
    got = _one(spark, ["\t\r x y  　"], P.strip_ws)
    assert got == ["x y"]


def test_decimal_reader_rounds_half_away_from_zero_and_rejects_junk(spark):
    rows = [
        '{"v": 1.00005}', '{"v": "1.00005"}', '{"v": "-0.00005"}', '{"v": "1.5e2"}', '{"v": "1,250.00"}',
        '{"v": "n/a"}', '{"v": ""}', '{"v": null}', '{}', '{"v": 1e400}', '{"v": "99999999999999.99995"}', '{"v": true}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "p string").select(P.json_object(F.col("p")).alias("d"))
    got = df.select(P.amount(F.col("d"), "$.v").cast("string"), P.bad_amount(F.col("d"), "$.v")).collect()
    assert [g[0] for g in got] == ["1.0001", "1.0001", "-0.0001", "150.0000", None, None, None, None, None, None, None, None]
    assert [g[1] for g in got] == [False, False, False, False, True, True, False, False, False, True, True, True]


def test_timestamp_reader_needs_full_date_and_time(spark):
    rows = [
        '{"t": "2026-03-05T17:21:15+08:00"}', '{"t": "2026-03-05T09:21:15Z"}', '{"t": "2026-03-05T09:21:15"}',
        '{"t": "2026-03-05T09:21:15.250Z"}', '{"t": "2026-03-05"}', '{"t": "10:15:00"}', '{"t": ""}', '{"t": "2026-02-30T00:00:00Z"}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "p string").select(P.json_object(F.col("p")).alias("d"))
    got = [r[0] for r in df.select(F.date_format(P.timestamp(F.col("d"), "$.t"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == [
        "2026-03-05 09:21:15.000", "2026-03-05 09:21:15.000", "2026-03-05 09:21:15.000", "2026-03-05 09:21:15.250",
        None, None, None, None,
    ]


def test_flag_reader(spark):
    rows = ['{"f": true}', '{"f": " Yes "}', '{"f": "off"}', '{"f": "1"}', '{"f": 1}', '{"f": "maybe"}', "{}"]
    df = spark.createDataFrame([(r,) for r in rows], "p string").select(P.json_object(F.col("p")).alias("d"))
    assert [r[0] for r in df.select(P.flag(F.col("d"), "$.f")).collect()] == [True, True, False, True, None, None, None]


def test_business_key_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([(" A ", None, "b"), ("a", "", " B"), ("x|y", "z", "1")], "a string, b string, c string")
    got = [r[0] for r in df.select(business_key(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["a||b", "a||b", "x|y|z|1"]


def test_canonical_json_ignores_key_order_and_spacing():
    a = canonical_text('{"b": 1, "a": {"y": [1, 2.50], "x": "é"}}')
    b = canonical_text('{"a":{"x":"é","y":[1,2.5]},"b":1}')
    assert a == b == '{"a":{"x":"\\u00e9","y":[1,2.5]},"b":1}'
    assert canonical_text('{"a":1}{"b":2}') is None
    assert canonical_text("[1]") is None
    assert canonical_text('{"v": 1e400}') == '{"v":Infinity}'
    assert json.loads(canonical_text('{"a":1,"a":2}')) == {"a": 2}


def test_landing_path_metadata_layouts(spark):
    keys = [
        "raw/source_system=p/brand=qv/entity=gameTx/run_type=incremental/date_field=createdDate/window_from=20260307T180000+0800/window_to=20260307T190000+0800/batch_id=b1/part-0001.jsonl.gz",
        "raw/brand=qv/entity=gameTx/run_type=backfill/creation_date=2026-03-07/batch_id=b2/part-0001.jsonl.gz",
        "brand=x/entity=y/a/batch_id=z1/more/batch_id=z2/manifest.json",
        "tmp/upload 00-0000.jsonl.gz",
        "raw/xbrand=x/entity=y/batch_id=z/part.jsonl.gz",
    ]
    objects = spark.createDataFrame([("bkt", k) for k in keys + keys[:1]], "s3_bucket string, s3_key string")
    got = {r.s3_key: r for r in landing_path_metadata(objects).collect()}
    assert len(got) == 5
    first = got[keys[0]]
    assert (first.brand_key, first.source_entity, first.run_type, first.batch_id, first.matched) == ("qv", "gameTx", "incremental", "b1", True)
    assert got[keys[1]].batch_id == "b2" and got[keys[1]].run_type == "backfill"
    assert got[keys[2]].batch_id == "z2" and got[keys[2]].is_manifest and got[keys[2]].run_type is None
    assert not got[keys[3]].matched and got[keys[3]].brand_key is None
    assert not got[keys[4]].matched


def test_integers_of_any_length_keep_their_digits():
    text = '{"n":' + "7" * 5000 + "}"
    assert canonical_text(text) == text


def _plan(spark, expr) -> str:
    df = spark.createDataFrame([("{}",)], "p string").select(P.json_object(F.col("p")).alias("d"), "p").repartition(2)
    return df.select(expr.alias("out"))._jdf.queryExecution().analyzed().toString().splitlines()[0].lower()


def test_a_payload_is_parsed_once(spark):
    assert _plan(spark, P.json_object(F.col("p"))).count("parse_json(") == 1


def test_the_id_rule_reads_its_value_once(spark):
    assert _plan(spark, P.blank_id(F.col("d"), "$.id")).count("variant_get(") == 1
