"""Plain-Python restatements of the payload rules, used to check the Spark versions."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

TIME_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


class _Obj(dict):
    repeated = False


def _pairs(pairs):
    obj = _Obj()
    for k, v in pairs:
        if k in obj:
            obj.repeated = True
        obj[k] = v
    return obj


def _no_constants(name):
    raise ValueError(name)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def decode(value):
    """(valid, fields) for one payload text, following the event schema rules."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(obj, dict) or obj.repeated:
        return False, None
    if "score_delta" in obj and not _is_int(obj["score_delta"]):
        return False, None
    for k in ("type", "player_id", "question_id", "timestamp"):
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return False, None
    if obj.get("correct") is not None and not isinstance(obj["correct"], bool):
        return False, None
    if obj.get("response_time_ms") is not None and not _is_int(obj["response_time_ms"]):
        return False, None
    ts = obj.get("timestamp")
    event_time = None
    if ts is not None and TIME_TEXT.match(ts):
        try:
            event_time = datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)
        except ValueError:
            event_time = None
    return True, {
        "type": obj.get("type"), "player_id": obj.get("player_id"), "question_id": obj.get("question_id"),
        "correct": obj.get("correct"), "response_time_ms": obj.get("response_time_ms"),
        "score_delta": obj.get("score_delta", 0), "event_time": event_time, "raw": obj,
    }
