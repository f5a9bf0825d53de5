"""Messages that must not stop or distort anything, with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from fixtures import T0, at, events_df
from meterline import schemas as S
from meterline.functions.decode import decode_messages
from meterline.operators import metrics as M

GOOD = '{"bytes":1,"timestamp":1600545287,"app":"CHAT","id":"u1","antenna_id":"A"}'


def message(offset, seconds, bytes_=1, user="u1", antenna="A", app="CHAT"):
    return offset, 0, at(86_400), json.dumps({"bytes": bytes_, "timestamp": T0 + seconds, "app": app, "id": user, "antenna_id": antenna})


def topic(spark, rows):
    return spark.createDataFrame(rows, S.TOPIC_SCHEMA)


@pytest.mark.parametrize("text", ["2020-09-19T21:54+02:00", "2020-09-19T21:54:00+0200", "2020-09-19T21:54:00+02", "2020-09-19T19:54:00.000Z"])
def test_iso_times_with_any_offset(spark, text):
    df = topic(spark, [(1, 0, at(0), json.dumps({"timestamp": text}))])
    assert decode_messages(df).select(F.unix_seconds("timestamp")).first()[0] == 1_600_545_240


def test_capacity_reports_count_all_traffic_once(spark):
    # u9 has no user row; u1 might be loaded twice. Neither may change an antenna's bytes.
    events = events_df(spark)
    peaks = {(r.antenna_id, r.timestamp, r.bytes) for r in M.antenna_peak_hour(events).collect()}
    assert peaks == {("A", at(0), 611), ("B", at(0), 40)}
    shares = {(r.timestamp, r.app): round(r.share, 4) for r in M.app_share_by_hour(events).collect()}
    assert shares == {(at(0), "CHAT"): round(590 / 651, 4), (at(0), "MAIL"): round(61 / 651, 4), (at(3_600), "CHAT"): 1.0}
