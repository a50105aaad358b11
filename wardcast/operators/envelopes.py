"""Decode and encode the JSON envelopes that wrap report texts.

All ``*_texts`` functions return the schema that ``reports.parse_report_lines`` expects:
``origin``, ``origin_id`` and ``part_no`` identify the source, ``text`` holds the report text, and
``raw`` holds the input bytes when no text could be extracted. The columns in ``keep`` are
passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sha2,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from wardcast.functions.conditions import first_match
from wardcast.functions.strict_json import (
    parse_object,
    string_value,
    parse_with_blank_strings,
)
from wardcast.operators.shaping import evaluate_once

PassthroughColumns = Sequence[Column | str]


def decode_records(records: DataFrame) -> DataFrame:
    """Add each topic record's ``message``, ``uuid`` and ``value_bytes``, and a ``status``.

    The status is ``ok`` or the reason the message is missing: ``empty``, ``bad_utf8``, ``bad_json`` or
    ``no_message``.
    """
    value_text = col("record_value").cast("string")
    n_bytes = length("record_value").cast("long")
    parsed_df = _with_json_string_fields(
        records, try_validate_utf8(value_text), ["message", "uuid"]
    )
    status_conditions = {
        "ok": isnotnull("message"),
        "no_message": col("is_object"),
        "empty": coalesce(n_bytes, lit(0)) == 0,
        "bad_utf8": ~is_valid_utf8(value_text),
    }
    classified_df = parsed_df.withColumns(
        {
            "status": first_match(status_conditions).otherwise("bad_json"),
            "value_bytes": n_bytes,
        }
    )
    return classified_df.drop("is_object")


def topic_texts(records: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Extract the message from each topic record."""
    value_text = try_validate_utf8(col("record_value").cast("string"))
    parsed_df = _with_json_string_fields(
        records, value_text, ["message"]
    ).withColumnRenamed("message", "text")
    return _to_text_rows(parsed_df, "topic", "record_offset", col("record_value"), keep)


def event_texts(events: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Extract the message from each log event, dropping all other event fields."""
    parsed_df = _with_json_string_fields(
        events, col("payload"), ["message"]
    ).withColumnRenamed("message", "text")
    return _to_text_rows(parsed_df, "event", "event_seq", col("payload"), keep)


def poll_texts(polls: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Explode each weekly poll response into parts numbered from 1; an unparseable response yields part 0."""
    body = col("body")
    schema = "message array<string>"
    response = parse_object(body, schema)
    blanked = parse_with_blank_strings(body, schema)
    elements_df = (
        evaluate_once(
            polls,
            elements=arrays_zip(
                response.message.alias("value"), blanked.message.alias("blanked")
            ),
        )
        .filter(~array_size("elements").eqNullSafe(0))
        .withColumn("unreadable", when(isnull("elements"), body))
        .select("*", posexplode_outer("elements").alias("index", "element"))
        .withColumn("text", string_value(col("element.value"), col("element.blanked")))
    )
    raw_value = coalesce("element.value", "unreadable")
    return _to_text_rows(
        elements_df,
        "poll",
        "poll_id",
        raw_value,
        keep,
        part_no=coalesce(col("index") + 1, lit(0)),
    )


def extract_file_texts(files: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Extract the body of each fetched file."""
    return _to_text_rows(
        files.withColumnRenamed("body", "text"), "file", "fetch_id", lit(None), keep
    )


def encode_envelopes(
    texts: DataFrame, producer: Column | str, max_bytes: int
) -> DataFrame:
    """Serialize each text as ``{"message": ..., "uuid": ...}`` in ``record_value``, keyed by the UUID.

    ``reason`` is ``malformed`` for a null text and ``oversize`` above ``max_bytes``; in both cases the
    value is null. The UUID is a hash of the producer and the text's source position, so it is unique
    per text and a retried task produces the same records.
    """
    digest = sha2(concat_ws("/", lit(producer), "origin", "origin_id", "part_no"), 256)
    record_uuid = regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
    envelope = to_json(struct(col("text").alias("message"), "uuid"))
    reason = first_match(
        {"malformed": isnull("text"), "oversize": octet_length("envelope") > max_bytes}
    )
    encoded_df = evaluate_once(
        texts.withColumn("uuid", record_uuid), envelope=envelope
    ).withColumn("reason", reason)
    return encoded_df.withColumns(
        {
            "record_key": col("uuid").cast("binary"),
            "record_value": when(isnull("reason"), col("envelope").cast("binary")),
            "raw": when(
                col("reason") == "oversize", col("text").cast("binary")
            ).otherwise(col("raw")),
        }
    ).drop("text", "uuid", "envelope")


def _with_json_string_fields(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Parse ``text`` as JSON, adding an ``is_object`` flag and each requested field that holds a string."""
    schema = ", ".join(f"{name} string" for name in field_names)
    values = col("values")
    string_fields = {
        name: string_value(values[name], parse_with_blank_strings(text, schema)[name])
        for name in field_names
    }
    parsed_df = df.withColumn("values", parse_object(text, schema))
    return evaluate_once(parsed_df, **string_fields, is_object=values.isNotNull()).drop(
        "values"
    )


def _to_text_rows(
    df: DataFrame,
    origin: str,
    id_col: str,
    raw_value: Column,
    keep: PassthroughColumns,
    part_no: Column | int = 0,
) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        col(id_col).alias("origin_id"),
        lit(part_no).alias("part_no"),
        "text",
        when(isnull("text"), raw_value.cast("binary")).alias("raw"),
        *keep,
    )
