"""Permissive decoding of usage messages.

A message is a JSON object `{"bytes": N, "timestamp": T, "app": .., "id": .., "antenna_id": ..}`.
Handsets are not trusted, so decoding never fails; a bad value becomes null:

* the payload must be one JSON object, else all five fields are null;
* `bytes` is kept only when it is a JSON integer;
* `timestamp` is a JSON integer of epoch seconds (UTC), or ISO-8601 text with an offset;
* `app`, `id` and `antenna_id` are kept only when they are JSON strings;
* key order does not matter, extra fields are ignored, a missing field nulls only itself.

The payload is parsed once by `from_json`, strictly: no single quotes, no NaN. `bytes` is read as BIGINT, which takes only
JSON integers. `timestamp` is read as a VARIANT, which keeps its JSON type: an integer
becomes epoch seconds (null when too large for a timestamp), text is parsed with a
strict ISO-8601 format that requires the offset. The text fields are read as STRING,
which would also accept a number, boolean, object or array as its JSON text; only when
a value looks like such a literal (rare: ids are UUIDs, apps are names) is the field's
JSON type looked up in a VARIANT parse of that one payload. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TEXT_FIELDS = ("app", "id", "antenna_id")
_OBJECT = "`bytes` BIGINT, `timestamp` VARIANT, `app` STRING, `id` STRING, `antenna_id` STRING"
_PARSE_SCHEMA = f"`v` ARRAY<STRUCT<{_OBJECT.replace('` ', '`: ')}>>"

# ISO-8601 date-times with a zone offset (Z or +hh:mm, +hhmm, +hh); seconds may be left out.
ISO_OFFSET_FORMATS = tuple(f"yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]{zone}" for zone in ("XXX", "XX", "X"))
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON text of a non-string value: true, false, a number, an object or an array.
_JSON_LITERAL = r"^(true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|[\[{].*)$"
# Largest epoch second whose microsecond count still fits a signed 64-bit integer.
_MAX_EPOCH_SECONDS = 9223372036854
_JSON_SPACE = " \t\r\n"


def _object_shape(payload: Column) -> Column:
    # A JSON object starts with "{" and ends with "}" once surrounding white space is cut.
    text = F.trim(payload, F.lit(_JSON_SPACE))
    return text.startswith("{") & text.endswith("}")


def _field_kind(payload: Column, field: str) -> tuple[Column, Column]:
    """(JSON type name, VARIANT value) of one top-level field, from a VARIANT parse."""
    value = F.try_variant_get(F.try_parse_json(payload), f"$.{field}", "variant")
    return F.schema_of_variant(value), value


def _exact_text(payload: Column, field: str, text: Column) -> Column:
    kind, _ = _field_kind(payload, field)
    return F.when(text.rlike(_JSON_LITERAL), F.when(kind == "STRING", text)).otherwise(text)


def _event_time(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    seconds = F.when(kind == "BIGINT", F.variant_get(value, "$", "bigint"))
    from_seconds = F.when(F.abs(seconds) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
    text = F.when(kind == "STRING", F.variant_get(value, "$", "string"))
    return F.coalesce(from_seconds, *[F.try_to_timestamp(text, F.lit(f)) for f in ISO_OFFSET_FORMATS])


def decode_messages(
    messages: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ("msg_offset",), flag: bool = False
) -> DataFrame:
    """Decode a DataFrame of raw messages into the five event columns.

    Keeps the columns named in `keep` (such as the offset) in front of the event fields;
    with `flag`, adds `is_object`, whether the payload was one JSON object. Works on batch
    and streaming DataFrames alike.
    """
    payload = F.col(payload_col)
    # The parse is emitted through a one-element generator: Catalyst pushes filters on
    # decoded fields down to the generator's output but not into it, so a later filter
    # cannot copy the parse into its own condition and run it again for every field.
    # The payload is parsed as the only element of an array: text after the object then
    # makes a second element or an error instead of being passed over.
    listed = F.concat(F.lit('{"v":['), payload, F.lit("]}"))
    parts = [F.from_json(listed, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_all"), _object_shape(payload).alias("_shape")]
    parsed = messages.select(*keep, payload.alias("_payload"), F.inline(F.array(F.struct(*parts))))
    ok = F.coalesce(F.col("_shape") & (F.size("_all.v") == 1) & F.get("_all.v", F.lit(0)).isNotNull(), F.lit(False))
    parsed = parsed.select(*keep, "_payload", ok.alias("_ok"), F.get("_all.v", F.lit(0)).alias("_t"))
    ok = F.col("_ok")
    raw = F.col("_payload")
    fields = [
        F.when(ok, F.col("_t.bytes")).alias("bytes"),
        F.when(ok, _event_time(F.col("_t.timestamp"))).alias("timestamp"),
        *[F.when(ok, _exact_text(raw, f, F.col(f"_t.{f}"))).alias(f) for f in _TEXT_FIELDS],
    ]
    if flag:
        fields.append(ok.alias("is_object"))
    return parsed.select(*keep, *fields)
