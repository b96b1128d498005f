"""Batch and streaming parser for the raw feed: one JSON payload per message, some of which are statuses.

Each message is classified as the first matching ``kind``:

``keepalive``  null, empty or only whitespace
``malformed``  anything but exactly one well-formed JSON object
``delete``     an object with a top-level field of that name; likewise ``limit``
``status``     an object with a 64-bit integer ``id``, a string ``text``, a string
               ``user.screen_name`` and a ``created_at`` like ``Fri Mar 01 02:00:05 +0000 2024``
``invalid``    any other object
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    make_dt_interval,
    map_keys,
    schema_of_variant,
    sha2,
    size,
    substring,
    transform,
    try_make_timestamp_ntz,
    when,
)

REJECTED_KINDS = ("malformed", "invalid")

# Day and month names in the feed's timestamp format.
_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_TIMESTAMP_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_MONTHS)}) \d\d \d\d:\d\d:[0-5]\d "
    r"[+-](?:[01]\d|2[0-3])[0-5]\d (?!0000)\d{4}\z"
)

# Read fields as variants to preserve their JSON type; a string column would also accept a number.
_PAYLOAD_SCHEMA = """
    id variant, text variant, created_at variant, user struct<screen_name variant>,
    delete struct<status struct<id variant>>, limit struct<track variant>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feed(messages: DataFrame) -> DataFrame:
    """Parse the ``payload`` column and add ``kind``, ``reason`` and the status fields.

    ``status_id``, ``created_at`` (in UTC), ``screen_name`` and ``text`` are each populated whenever the
    message has a valid value, regardless of its kind. ``reason`` explains why a message was rejected
    and is null otherwise. ``withdrawn_id`` is the status id from a delete notice, and ``n_withheld``
    is the count from a limit notice.
    """
    # The generators act as a Catalyst optimization barrier, so downstream filters cannot repeat the parsing.
    payload = col("payload")
    keys = col("keys")
    message = col("message")
    parsed = messages.withColumn(
        "keys", explode(array(_top_level_keys(payload)))
    ).withColumn(
        "message",
        explode(array(when(keys.isNotNull(), from_json(payload, _PAYLOAD_SCHEMA)))),
    )
    status_fields = {
        "status_id": _cast_if_type_matches(message["id"], "BIGINT"),
        "text": _cast_if_type_matches(message["text"], "STRING"),
        "screen_name": _cast_if_type_matches(message["user"]["screen_name"], "STRING"),
        "created_at": _cast_if_type_matches(message["created_at"], "STRING"),
    }
    invalid_fields = concat_ws(
        ", ", *[when(col(name).isNull(), lit(name)) for name in status_fields]
    )
    kind = (
        when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z"), "keepalive")
        .when(keys.isNull(), "malformed")
        .when(array_contains(keys, "delete"), "delete")
        .when(array_contains(keys, "limit"), "limit")
        .when(invalid_fields == "", "status")
        .otherwise("invalid")
    )
    reason = when(col("kind") == "malformed", "not one well-formed JSON object").when(
        col("kind") == "invalid", concat(lit("missing or unusable: "), invalid_fields)
    )
    return (
        parsed.withColumns(status_fields)
        .withColumn("created_at", _parse_utc_timestamp(col("created_at")))
        .withColumn("kind", kind)
        .withColumn("reason", reason)
        .withColumn(
            "withdrawn_id",
            _cast_if_type_matches(message["delete"]["status"]["id"], "BIGINT"),
        )
        .withColumn(
            "n_withheld", _cast_if_type_matches(message["limit"]["track"], "BIGINT")
        )
        .drop("keys", "message")
    )


def statuses_from_feed(messages: DataFrame) -> DataFrame:
    """Convert the feed to statuses for the streaming jobs, emitting a heartbeat for each non-status message."""

    def status_field(name: str) -> Column:
        return when(col("kind") == "status", col(name)).alias(name)

    return parse_feed(messages).select(
        *map(status_field, ("status_id", "created_at")),
        "received_at",
        *map(status_field, ("screen_name", "text")),
    )


def _top_level_keys(payload: Column) -> Column:
    """Return the payload's top-level keys, or null if it is not exactly one JSON object.

    Spark ignores trailing content after a JSON value, so the payload is parsed inside an array, followed by
    a sentinel. The sentinel is the payload's own hash, so the payload cannot contain it.
    """
    sentinel = sha2(payload, 256)
    json_array = concat(lit("["), payload, lit(',{"end":"'), sentinel, lit('"}]'))

    def extract_keys(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["end"] == sentinel),
            map_keys(get(items, 0)),
        )

    return transform(
        array(
            from_json(json_array, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
        ),
        extract_keys,
    )[0]


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _parse_utc_timestamp(raw_timestamp: Column) -> Column:
    """Parse a feed timestamp to UTC; null if the format, date or time is invalid. A wrong weekday is ignored."""

    def int_at(position: int, length: int = 2) -> Column:
        return substring(raw_timestamp, position, length).try_cast("int")

    month = array_position(lit(list(_MONTHS)), substring(raw_timestamp, 5, 3)).cast(
        "int"
    )
    local_time = try_make_timestamp_ntz(
        int_at(27, 4), month, int_at(9), int_at(12), int_at(15), int_at(18)
    )
    sign = when(substring(raw_timestamp, 21, 1) == "-", -1).otherwise(1)
    utc_offset = make_dt_interval(hours=sign * int_at(22), mins=sign * int_at(24))
    return when(raw_timestamp.rlike(_TIMESTAMP_PATTERN), local_time - utc_offset)
