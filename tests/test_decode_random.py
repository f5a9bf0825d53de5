"""Decoding agrees with the reference SQL on generated payloads, odd ones included."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline import report_sql as Q
from meterline.functions.decode import decode_messages
from meterline.sources.tables import topic_table
from oracle import assert_same

# Values made up for the test: every JSON type, text that looks like other types, and
# event times as integers, ISO text with and without an offset.
TEXT = st.one_of(
    st.text(max_size=12),
    st.sampled_from(["123", "true", "false", "null", "[x", "{y", "-1.5e3", "CHATLY", " padded ", "Ærin"]),
)
ISO = st.builds(
    lambda y, mo, d, h, mi, s, frac, off: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
    st.integers(1971, 2100), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
    st.integers(0, 59), st.integers(0, 59), st.sampled_from(["", ".5", ".123456"]),
    st.sampled_from(["Z", "+02:00", "-05:30", "+14:00", ""]),
)
VALUE = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**62), 2**62),
    st.integers(-(10**13), 10**13),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    TEXT,
    ISO,
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
FIELDS = ["bytes", "timestamp", "app", "id", "antenna_id", "note"]


@st.composite
def payloads(draw):
    keys = draw(st.lists(st.sampled_from(FIELDS), unique=True))
    obj = {k: draw(VALUE) for k in keys}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["object", "object", "object", "truncated", "array", "empty", "none", "junk", "trailing"]))
    if shape == "truncated":
        return text[: max(1, len(text) // 2)]
    if shape == "array":
        return f"[{text}]"
    if shape == "empty":
        return ""
    if shape == "none":
        return None
    if shape == "junk":
        return "not json"
    if shape == "trailing":
        return text + " x"
    return text


SETTINGS = settings(max_examples=int(os.environ.get("DECODE_EXAMPLES", "15")), deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(payloads(), min_size=1, max_size=25))
def test_decoding_matches_reference_sql(spark, payloads):
    folder = tempfile.mkdtemp(prefix="run-")
    table = pa.table(
        {
            "msg_offset": pa.array(range(len(payloads)), pa.int64()),
            "topic_partition": pa.array([0] * len(payloads), pa.int32()),
            "arrival_ts": pa.array([0] * len(payloads), pa.timestamp("us", tz="UTC")),
            "payload": pa.array(payloads, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "usage_messages.parquet"))
    messages = topic_table(spark, os.path.join(folder, "usage_messages.parquet"))
    assert_same(decode_messages(messages), folder, Q.DECODED_MESSAGES)
