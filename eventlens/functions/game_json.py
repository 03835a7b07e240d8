"""Game-event payloads: validation, typed decoding and JSON encoding.

A payload is valid when it is one JSON object without a repeated key and its
known fields have the types of the event schema: ``type``, ``player_id``,
``question_id`` and ``timestamp`` are strings, ``correct`` a boolean,
``response_time_ms`` an integer, each when present and not null; and
``score_delta``, when present, an integer (a number written without fraction or
exponent; null or text is invalid). Extra keys are allowed and ignored.

The known fields are parsed once into variant values; their types come from
``schema_of_variant``. An integer must also be written as digits, which the raw
token shows (the variant form stores ``1.0`` as a whole decimal).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_by_value

STRING_FIELDS = ["type", "player_id", "question_id", "timestamp"]
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
# Event time text: 'YYYY-MM-DDTHH:MM:SS' with an optional fraction of up to six digits, read as UTC.
EVENT_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

PAYLOAD_FIELDS = [*STRING_FIELDS, "correct", "response_time_ms", "score_delta"]
# Strict JSON: the defaults also accept single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "columnNameOfCorruptRecord": "_broken"}

DECODED_COLUMNS = ["valid", "type", "player_id", "question_id", "correct", "response_time_ms",
                   "score_delta", "event_time", "error"]


def _field(name: str) -> Column:
    return F.col(f"_payload.{name}")


def _kind(name: str) -> Column:
    return F.schema_of_variant(_field(name))


def single_json_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    JSON functions stop after the first value, so the text is counted as an array
    element: alone, and with another one after it, which a text that closes the
    array itself would hide.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def json_fields(text: Column, names: list[str], sql_type: str = "variant") -> Column:
    """Some top-level fields of a JSON object; ``_broken`` is set where they cannot be parsed.

    Other fields are checked but not built, so keys repeated inside them do no
    harm. A missing field is null, a JSON null is a variant null.
    """
    return F.from_json(text, ", ".join(f"{n} {sql_type}" for n in names) + ", _broken string", STRICT_JSON)


def distinct_top_level_keys(text: Column) -> Column:
    """True when no key repeats at the top level of a JSON object text."""
    return all_distinct(F.json_object_keys(text))


def all_distinct(keys: Column) -> Column:
    """True when no key repeats in a list of keys; false for a null list."""
    return F.coalesce(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(False))


def is_object_text(text: Column) -> Column:
    """For text already known to hold one JSON value: true when that value is an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def parse_event_time(text: Column) -> Column:
    """Instant of a zone-less ISO text read as UTC, or null if it does not fit."""
    return F.when(text.rlike(EVENT_TIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def decode_events(raw: DataFrame, value_col: str = "value", columns: list[str] = DECODED_COLUMNS) -> DataFrame:
    """Add typed event columns, ``valid`` and ``error`` to each raw record, or only some of these ``columns``.

    Invalid records keep null in every field column and a reason in ``error``;
    valid records have a null ``error`` and ``score_delta`` 0 when absent.

    The fields are parsed once per record. They come out of a one-row generator,
    which keeps later filters on ``valid`` above it: pushed below, such a filter
    would repeat the parse for every field it checks.

    Only a key repeated at the top level makes a record invalid; repeats inside
    the values of extra keys do not.
    """
    text = F.col(value_col)
    parsed = raw.withColumns({"_payload": json_fields(text, PAYLOAD_FIELDS), "_keys": F.json_object_keys(text)})

    def int_ok(name: str, null_ok: bool) -> Column:
        present = _field(name).isNotNull()
        is_null = _kind(name) == "VOID"
        return ~present | (is_null if null_ok else F.lit(False)) | _kind(name).isin(*INTEGER_TYPES)

    def typed_ok(name: str, kind: str) -> Column:
        return _field(name).isNull() | _kind(name).isin("VOID", kind)

    # nothing can follow an object whose only closing brace ends the text, so most texts need no other test
    plain_object = text.startswith("{") & (F.instr(text, "}") == F.length(text)) & F.col("_keys").isNotNull()
    error = F.when(text.isNull(), F.lit("null payload")) \
        .when(~(plain_object | single_json_value(text)), F.lit("not one JSON value")) \
        .when(~is_object_text(text), F.lit("not a JSON object")) \
        .when(~all_distinct(F.col("_keys")), F.lit("repeated top-level key")) \
        .when(F.col("_payload._broken").isNotNull(), F.lit("not JSON")) \
        .when(~int_ok("score_delta", null_ok=False), F.lit("score_delta is not an integer"))
    for name in STRING_FIELDS:
        error = error.when(~typed_ok(name, "STRING"), F.lit(f"{name} is not a string"))
    error = error.when(~typed_ok("correct", "BOOLEAN"), F.lit("correct is not a boolean")) \
        .when(~int_ok("response_time_ms", null_ok=True), F.lit("response_time_ms is not an integer"))
    checked = parsed.withColumn("_error", error)
    ok = F.col("_error").isNull()

    def get(name: str, sql_type: str) -> Column:
        return F.when(ok, F.expr(f"variant_get(_payload.{name}, '$', '{sql_type}')"))

    fields = {
        "valid": ok,
        "type": get("type", "string"),
        "player_id": get("player_id", "string"),
        "question_id": get("question_id", "string"),
        "correct": get("correct", "boolean"),
        "response_time_ms": get("response_time_ms", "bigint"),
        "score_delta": F.when(ok, F.coalesce(F.expr("variant_get(_payload.score_delta, '$', 'bigint')"),
                                             F.lit(0).cast("bigint"))),
        "event_time": F.when(ok, parse_event_time(F.expr("variant_get(_payload.timestamp, '$', 'string')"))),
        "error": F.col("_error"),
    }
    return checked.select(*raw.columns, F.inline(F.array(F.struct(*(fields[c].alias(c) for c in columns)))))


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("valid"))


_JSON_SPACE = re.compile(r"[ \t\r\n]*")


def restamp(text: str | None, timestamp: str, read: Callable[[str, int], tuple]) -> str | None:
    """A JSON object's text with another ``timestamp`` and without its null fields; null for other texts.

    Values are copied as written, so long numbers and keys repeated inside them stay.
    ``read`` gives the JSON value at a position and its end.
    """
    fields = []
    try:
        at = _JSON_SPACE.match(text).end()
        if text[at] != "{":
            return None
        at = _JSON_SPACE.match(text, at + 1).end()
        while text[at] != "}":
            name, end = read(text, at)
            colon = _JSON_SPACE.match(text, end).end()
            value, end = read(text, _JSON_SPACE.match(text, colon + 1).end())
            if name != "timestamp" and value is not None:
                fields.append(text[at:end])
            at = _JSON_SPACE.match(text, end).end()
            if text[at] == ",":
                at = _JSON_SPACE.match(text, at + 1).end()
    except (TypeError, ValueError, IndexError):
        return None
    fields.append(f'"timestamp":"{timestamp}"')
    # a line break can only stand between values
    return "{" + ",".join(fields).replace("\r", " ").replace("\n", " ") + "}"


def encode_events(payloads: DataFrame, emitted_at: Column | None = None,
                  value_col: str = "value") -> DataFrame:
    """Payload objects stamped with the emit time, each as one line of JSON.

    Every field of the original object except ``timestamp`` is kept with its
    JSON value, null-valued fields are left out, and ``timestamp`` is set to the
    emit time as zone-less ISO text with six fraction digits. ``emitted_at``
    defaults to the current time. A value that is no JSON object gives null.
    """
    stamp = emitted_at if emitted_at is not None else F.current_timestamp()
    iso = F.date_format(F.to_utc_timestamp(stamp, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

    # no built-in function copies a field as written: parsing fails on keys repeated inside it
    @F.pandas_udf("string")
    def encoded(texts: pd.Series, stamps: pd.Series) -> pd.Series:
        read = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        return pd.Series([restamp(t, s, read) for t, s in zip(texts, stamps, strict=True)], dtype=object)

    return payloads.withColumn(value_col, encoded(F.col(value_col), iso))


ship_by_value(__name__)
