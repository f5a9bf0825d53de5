"""Message decoding: permissive, typed, key order free, never failing."""

from pyspark.sql import functions as F

from meterline.functions.decode import decode_messages


def _utc(s):
    # Decoded times are compared as epoch seconds: some lie beyond year 9999.
    return s


# Payloads made up for the test, one per decoding rule.
PAYLOADS = [
    (1, '{"bytes":1,"timestamp":1600545287,"app":"CHAT","id":"u1","antenna_id":"A"}'),
    (2, '{"antenna_id":"A","id":"u1","app":"CHAT","timestamp":1600545287,"bytes":1,"extra":{"x":[1,2]}}'),
    (3, '{"bytes":1,"timestamp":"2020-09-19T21:54:47+02:00","app":"CHAT","id":"u1","antenna_id":"A"}'),
    (4, '{"bytes":3000000000,"timestamp":1600545287000}'),
    (5, '{"bytes":"x","timestamp":1600545287,"app":"CHAT"}'),
    (6, '{"bytes":true,"timestamp":"2020-09-19T21:54:47","app":5,"id":null,"antenna_id":{"a":1}}'),
    (7, '{"bytes":5601,"timestamp":1772416819,"app":"CLOUDBOX","id":"9e58'),
    (8, '[{"bytes":1}]'),
    (9, ""),
    (10, None),
    (11, "not json"),
    (12, "{}"),
    (13, '{"bytes":1} and more'),
    (14, '{"bytes":1.5,"timestamp":"2020-09-19T19:54:47Z"}'),
    (15, '{"timestamp":99999999999999999,"id":"123","antenna_id":"true","app":"[x"}'),
    (16, '{"timestamp":"1600545287","app":["CHAT"],"id":12.5e3,"antenna_id":false}'),
]


def _decoded(spark):
    df = spark.createDataFrame(PAYLOADS, "msg_offset long, payload string")
    decoded = decode_messages(df, flag=True).withColumn("timestamp", F.unix_seconds("timestamp"))
    return {r["msg_offset"]: r for r in decoded.collect()}


def test_well_formed_and_reordered_keys_decode_alike(spark):
    d = _decoded(spark)
    for k in (1, 2):
        r = d[k]
        assert (r.bytes, r.timestamp, r.app, r.id, r.antenna_id) == (1, _utc(1600545287), "CHAT", "u1", "A")
        assert r.is_object


def test_iso_text_with_offset_is_that_instant(spark):
    assert _decoded(spark)[3].timestamp == _utc(1600545287)


def test_large_bytes_kept_and_milliseconds_read_as_seconds(spark):
    r = _decoded(spark)[4]
    assert r.bytes == 3_000_000_000
    assert r.timestamp == 1600545287000


def test_bad_value_nulls_only_its_field(spark):
    r = _decoded(spark)[5]
    assert r.bytes is None and r.app == "CHAT" and r.timestamp == _utc(1600545287)


def test_wrong_json_types_become_null(spark):
    r = _decoded(spark)[6]
    assert (r.bytes, r.timestamp, r.app, r.id, r.antenna_id) == (None, None, None, None, None)
    assert r.is_object


def test_not_one_object_gives_five_nulls(spark):
    d = _decoded(spark)
    for k in (7, 8, 9, 10, 11, 13):
        r = d[k]
        assert not r.is_object, k
        assert (r.bytes, r.timestamp, r.app, r.id, r.antenna_id) == (None,) * 5, k


def test_empty_object_is_an_object_without_fields(spark):
    r = _decoded(spark)[12]
    assert r.is_object and r.timestamp is None


def test_float_bytes_rejected_and_zulu_time_read(spark):
    r = _decoded(spark)[14]
    assert r.bytes is None and r.timestamp == _utc(1600545287)


def test_decoding_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(PAYLOADS[:3], "msg_offset long, payload string")
        micros = {r[0]: r[1] for r in decode_messages(df).selectExpr("msg_offset", "unix_seconds(timestamp)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == {1: 1600545287, 2: 1600545287, 3: 1600545287}


def test_text_that_looks_like_json_stays_text(spark):
    r = _decoded(spark)[15]
    assert (r.id, r.antenna_id, r.app) == ("123", "true", "[x")


def test_epoch_seconds_beyond_the_timestamp_range_become_null(spark):
    assert _decoded(spark)[15].timestamp is None


def test_digits_in_text_are_not_epoch_seconds_and_non_strings_are_not_text(spark):
    r = _decoded(spark)[16]
    assert (r.timestamp, r.app, r.id, r.antenna_id) == (None, None, None, None)
