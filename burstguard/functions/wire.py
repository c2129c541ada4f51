"""Column expressions for the click wire format and the stored host state format.

A click message is a JSON object ``{"type", "ip", "event_time", "url"}``.  Parsing
goes through Spark's variant type (``try_parse_json``), which gives each field's
JSON type, so validation is a handful of JVM-side expressions instead of a
per-row Python parser.

Two parsers exist, as in the detectors that use them:

* **strict**: all four fields present, ``type``/``ip``/``url`` JSON strings and
  ``event_time`` an integer, or a string of an optional minus and digits, that
  fits in 64 bits.  Extra fields and field order do not matter.
* **lenient**: any JSON object gives a row; text fields take the field's text
  (numbers as their digits), missing or null fields become null, and an
  ``event_time`` that is not an integer becomes null.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIRE_FIELDS = ("type", "ip", "event_time", "url")
TEXT_FIELDS = ("type", "ip", "url")

# Variant type names for a JSON integer that fits in a signed 64-bit long.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INTEGER_TEXT = r"\A-?[0-9]+\z"

# The compact text of a valid click, as encode_click writes it, with no escapes and only ASCII in its
# strings.  The quotes of such a message show where its fields are, so it needs no JSON parser.
_PLAIN = r"[ !#-\[\]-~]*+"
COMPACT_CLICK = rf'\A\{{"type":"{_PLAIN}","ip":"{_PLAIN}","event_time":(?:0|[1-9][0-9]{{0,17}}),"url":"{_PLAIN}"\}}\z'
COMPACT_PLACES = {"type": 3, "ip": 7, "event_time": 10, "url": 13}  # between the quotes

# Marks the end of a parsed message.  It is new in every process, so no sender can know it.
END_MARK = secrets.token_hex(16)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parsed(value: Column | str = "value") -> Column:
    """The message parsed into a variant, or null when it is not exactly one JSON object.

    JSON white space may surround the object, but nothing may follow it.  The parser stops
    after the first JSON value, so the message is read as the only element of a list with an
    end mark behind it.  A message that closes the list itself would have to bring the mark.
    """
    value = F.col(value) if isinstance(value, str) else value
    element = bound(_listed(value), lambda listed: _only_element(listed, "variant"))
    return bound(element, lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), v))


def _listed(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("[["), value, F.lit(f'],"{END_MARK}"]')))


def _only_element(listed: Column, kind: str) -> Column:
    """The message in a list of :func:`_listed` as the type ``kind``, if nothing follows it."""
    whole = F.try_variant_get(listed, "$[0][1]", "variant").isNull() & (F.try_variant_get(listed, "$[1]", "string") == END_MARK)
    return F.when(whole, F.try_variant_get(listed, "$[0][0]", kind))


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """Variant type name of a field: STRING, BIGINT, VOID (JSON null), null if absent."""
    return F.schema_of_variant(field(v, name))


def field_text(v: Column, name: str) -> Column:
    """The field as text: a string's content, a number's digits; null if missing or null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def integer_time(v: Column, name: str = "event_time") -> Column:
    """The field as a 64-bit integer when it is one or is integer text, else null."""
    return _integer(field_type(v, name), field_text(v, name), F.try_variant_get(v, f"$.{name}", "bigint"))


def _integer(kind: Column, text: Column, number: Column) -> Column:
    """``number`` where the JSON type is an integer, else the integer that a string spells."""
    return F.when(kind.isin(*INTEGER_TYPES), number).when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_failure(value: Column | str = "value", v: Column | str = "v") -> Column:
    """Why a message fails strict validation, or null when it is valid.

    ``v`` is :func:`parsed` of ``value``; only text that is no object is parsed again.
    """
    value = F.col(value) if isinstance(value, str) else value
    v = F.col(v) if isinstance(v, str) else v
    return _failure(value, v, {name: field_type(v, name) for name in WIRE_FIELDS}, integer_time(v))


def _failure(value: Column, v: Column, kinds: dict[str, Column], time: Column) -> Column:
    """The first reason why a message is invalid, from its object and the types and time in it."""
    chain = (
        F.when(value.isNull(), F.lit("null message"))
        .when(F.trim(value) == "", F.lit("empty message"))
        .when(v.isNull() & F.try_parse_json(value).isNull(), F.lit("malformed JSON"))
        .when(v.isNull(), F.lit("not a single JSON object"))
    )
    for name in TEXT_FIELDS:
        kind = kinds[name]
        chain = chain.when(kind.isNull(), F.lit(f"missing field {name}")).when(
            kind != "STRING", F.lit(f"field {name} is not a string")
        )
    return chain.when(kinds["event_time"].isNull(), F.lit("missing field event_time")).when(
        time.isNull(), F.lit("event_time is not a 64-bit integer")
    )


def with_checked_click(messages: DataFrame) -> DataFrame:
    """Messages with ``click``, a struct of the typed click fields in their text ``value``.

    ``failure`` says why the message is invalid (null when it is valid), and
    ``original_message`` keeps the text of an invalid one.  The text is taken apart in steps,
    each in columns of its own, so that no part is computed twice.  Only messages that aren't
    compact clicks go through the JSON parser.
    """
    value, v, parts = F.col("value"), F.col("parsed_object"), F.col("parsed_parts")
    kinds = {name: F.col(f"parsed_{name}_kind") for name in WIRE_FIELDS}
    texts = {name: F.col(f"parsed_{name}_text") for name in WIRE_FIELDS}
    wire_struct = f"struct<{', '.join(f'{name} variant' for name in WIRE_FIELDS)}>"
    cut = messages.withColumn("parsed_parts", compact_parts(value))
    listed = cut.withColumn("parsed_list", F.when(parts.isNull(), _listed(value)))
    objects = listed.withColumn("parsed_object", _only_element(F.col("parsed_list"), wire_struct))
    fields = objects.withColumns(
        {f"parsed_{name}_kind": F.schema_of_variant(v[name]) for name in WIRE_FIELDS}
        | {f"parsed_{name}_text": F.try_variant_get(v[name], "$", "string") for name in WIRE_FIELDS}
    )
    timed = fields.withColumn("parsed_time", _integer(kinds["event_time"], texts["event_time"], F.try_variant_get(v["event_time"], "$", "bigint")))
    checked = timed.withColumn("parsed_failure", F.when(parts.isNull(), _failure(value, v, kinds, F.col("parsed_time"))))
    parsed_fields, compact = texts | {"event_time": F.col("parsed_time")}, compact_fields(parts)
    typed = {name: F.when(parts.isNull(), parsed_fields[name]).otherwise(compact[name]) for name in WIRE_FIELDS}
    original = F.when(F.col("parsed_failure").isNotNull(), value).alias("original_message")
    click = F.struct(F.col("parsed_failure").alias("failure"), *[typed[name].alias(name) for name in WIRE_FIELDS], original)
    return checked.select(*messages.columns, click.alias("click"))


def compact_parts(value: Column) -> Column:
    """A message in the form COMPACT_CLICK cut at its quotes; null for any other."""
    return F.when(value.rlike(COMPACT_CLICK), F.split(value, '"'))


def compact_fields(parts: Column) -> dict[str, Column]:
    """The typed click fields in :func:`compact_parts`, null without them."""
    texts = {name: F.get(parts, F.lit(place)) for name, place in COMPACT_PLACES.items()}
    return texts | {"event_time": F.btrim(texts["event_time"], F.lit(":,")).cast("bigint")}


def own_members(value: Column) -> Column:
    """The members of a JSON object without its string values and without nested members."""
    string = r'"(?:[^"\\]|\\.)*+"'
    members = F.regexp_extract(F.regexp_replace(value, rf"({string}\s*:)|{string}", "$1"), r"(?s)\{(.*)\}", 1)
    levels = F.array_repeat(F.lit(0), F.regexp_count(members, F.lit(r"[\[{]")))
    return F.aggregate(levels, members, lambda rest, _: F.regexp_replace(rest, r"[\[{][^\[\]{}]*+[\]}]", "null"))


def literal_text(value: Column, v: Column, name: str) -> Column:
    """A field as it is written in the message: a string's content, a number's own digits.

    The variant keeps a number's value but not its spelling (``1.50``, ``1e3``), so that is
    looked up in the text, next to the field's name.
    """
    text = field_text(v, name)
    spelled = F.regexp_extract(own_members(value), rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    return F.when(field_type(v, name).rlike("INT|DECIMAL|DOUBLE"), F.coalesce(F.nullif(spelled, F.lit("")), text)).otherwise(text)


def lenient_fields(v: Column, value: Column | str = "value") -> list[Column]:
    """Click fields from any JSON object, missing or mistyped ones as null."""
    value = F.col(value) if isinstance(value, str) else value
    return [
        literal_text(value, v, "type").alias("type"),
        literal_text(value, v, "ip").alias("ip"),
        integer_time(v).alias("event_time"),
        literal_text(value, v, "url").alias("url"),
    ]


def lenient_click(value: str = "value") -> Column:
    """A message parsed once into a struct of its click fields, null when it is no JSON object."""
    text = F.col(value)
    return bound(parsed(text), lambda v: F.when(v.isNotNull(), F.struct(*lenient_fields(v, text))))


def with_lenient_click(messages: DataFrame) -> DataFrame:
    """Messages with ``click`` as :func:`lenient_click` gives it, their text parsed in a step before."""
    v, parts = F.col("parsed_object"), F.col("parsed_parts")
    compact = F.struct(*[text.alias(name) for name, text in compact_fields(parts).items()])
    click = F.when(parts.isNotNull(), compact).when(v.isNotNull(), F.struct(*lenient_fields(v)))
    cut = messages.withColumn("parsed_parts", compact_parts(F.col("value")))
    objects = cut.withColumn("parsed_object", F.when(parts.isNull(), parsed()))
    return objects.withColumn("click", click).drop("parsed_object", "parsed_parts")


def encode_click(
    type_col: str = "type", ip_col: str = "ip", time_col: str = "event_time", url_col: str = "url"
) -> Column:
    """Compact wire JSON of a click, keys in wire order, nulls written as null."""
    return F.to_json(
        F.struct(
            F.col(type_col).alias("type"),
            F.col(ip_col).alias("ip"),
            F.col(time_col).cast("bigint").alias("event_time"),
            F.col(url_col).alias("url"),
        ),
        {"ignoreNullFields": "false"},
    )


def position_id(topic: str = "topic", partition: str = "kafka_partition", offset: str = "kafka_offset") -> Column:
    """A UUID-shaped id derived only from a message's position in the log.

    Equal positions give equal ids, so a replay or rerun keeps them; a retry of
    the same payload at a new offset gets a new id.
    """
    digest = F.md5(
        F.concat_ws(
            "\u0000",
            F.col(topic),
            F.col(partition).cast("string"),
            F.col(offset).cast("string"),
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
