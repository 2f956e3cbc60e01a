"""The keyed JSON envelope of the creator topic: ``{"type": ..., "data": {...}}``.

Encoding keeps NULL fields and writes timestamps as ISO-8601 text with
microseconds and no zone, in UTC. Decoding is strict: a value must be one JSON
object and nothing else, and a field must have the JSON type of its column.
Whatever is missing, NULL or of another type reads as NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_MESSAGE = "user_data"
VIDEO_MESSAGE = "video_data"

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Landed responses may have a shorter fraction or none.
TIMESTAMP_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
#: ISO-8601 date and time; seconds, fraction and zone may be missing.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"

ENCODE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT, "timeZone": "UTC"}
#: Follows the message inside an array, so that text after the message shows.
END_MARK = "end of message"

VIDEO_FIELDS = (
    "id string, user_id string, caption string, create_time timestamp, like_count bigint, "
    "comment_count bigint, view_count bigint, share_count bigint, collected_at timestamp"
)
USER_FIELDS = (
    "id string, username string, display_name string, bio string, follower_count bigint, "
    "following_count bigint, created_at timestamp, updated_at timestamp"
)


def encode_value(kind: str, data: Column) -> Column:
    """JSON text of the envelope around a struct of row fields."""
    return F.to_json(F.struct(F.lit(kind).alias("type"), data.alias("data")), ENCODE_OPTIONS)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), 0)


def iso_time(text: Column) -> Column:
    """The instant of an ISO-8601 text, read as UTC unless it names a zone."""
    def instant(text: Column) -> Column:
        whole = (
            F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text)
            .when(text.rlike(r"[T ]\d{2}:\d{2}$"), F.concat(text, F.lit(":00Z")))
            .otherwise(F.concat(text, F.lit("Z")))
        )
        return F.when(text.rlike(ISO_TIME), whole.try_cast("timestamp"))

    return _once(text, instant)


def parsed_message(value: Column) -> Column:
    """UTF-8 JSON bytes or text as a variant; NULL when it is not exactly one JSON value."""
    return _once(
        F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(f',"{END_MARK}"]'))),
        lambda inside: F.when(F.try_variant_get(inside, "$[1]", "string") == END_MARK, F.try_variant_get(inside, "$[0]", "variant")))


def message_field(message: Column, path: str, kind: str = "string") -> Column:
    """One field of a parsed message, NULL unless it has the JSON type of ``kind``."""
    json_type, read_as = ("BIGINT", "bigint") if kind == "bigint" else ("STRING", "string")
    found = _once(F.try_variant_get(message, path, "variant"),
                  lambda v: F.when(F.schema_of_variant(v) == json_type, F.try_variant_get(v, "$", read_as)))
    return iso_time(found) if kind == "timestamp" else found


def message_data(message: Column, fields: str = VIDEO_FIELDS) -> list[Column]:
    """The ``data`` fields of a parsed message as columns, by name."""
    named = [f.split() for f in fields.split(",")]
    return [message_field(message, f"$.data.{name}", kind).alias(name) for name, kind in named]
