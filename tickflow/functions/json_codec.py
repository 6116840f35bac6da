"""JSON wire format of a tick.

Decoding parses each message once into a VARIANT and checks the JSON type of
every field, which ``from_json`` cannot do: it silently turns a number into
text for a string field and an integer into a time for a timestamp field.
All checks are built-in expressions, so decoding stays inside generated code.

Texts written the way ``encode_tick`` writes them need no parser: one pattern
shows that all fields are there in the right form, and quotes cut them apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.text import float_text
from tickflow.schema import STRING_FIELDS, TICK_FIELDS, WIRE_TIME_FORMAT

NO_REAL_TIME = "last_trade_time is not a real date and time"

# last_trade_time must be exactly yyyy-MM-dd HH:mm:ss.
_WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A tick in wire order without spaces, escapes, signs and exponents. Any other text is parsed.
_TEXT, _DIGITS = r'"[^"\\\x00-\x1f]*+"', "(?:0|[1-9][0-9]{0,%d})"
_WIRE_TICK_PATTERN = (
    r"\A\{" + "".join(f'"{name}":{_TEXT},' for name in STRING_FIELDS)
    + f'"price":{_DIGITS % 8}' + r"(?:\.[0-9]{1,8})?" + f',"volume":{_DIGITS % 17},'
    + r'"last_trade_time":"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"\}\z'
)

# JSON numbers parse to these variant types; only BIGINT is an integer.
_NUMBER_KINDS = ("BIGINT", "DOUBLE")


def parse_json(value: Column) -> Column:
    """Parse message text into a VARIANT; null when it is not one complete JSON value.

    The parser stops after the first value and ignores what follows. So the
    text is parsed as the first of two array elements; the second, a hash of
    the text, stands in its place only if the text was one value.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "bigint") == mark
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def wire_parts(value: Column) -> Column:
    """A message text in plain wire form, cut at its quotes; null for any other text."""
    return F.when(value.rlike(_WIRE_TICK_PATTERN), F.split(value, '"'))


def wire_values(parts: Column) -> dict[str, Column]:
    """Typed values of the seven fields of ``wire_parts``, with ``time_text`` for the time."""
    number = lambda place: F.btrim(F.get(parts, F.lit(place)), F.lit(":,"))
    values = {name: F.get(parts, F.lit(4 * i + 3)) for i, name in enumerate(STRING_FIELDS)}
    return values | {
        "price": number(18).cast("float"), "volume": number(20).cast("bigint"), "time_text": F.get(parts, F.lit(23)),
    }


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, f"$.{name}", "variant")


def field_kind(parsed: Column, name: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), ...

    Null when the field is absent or the value is not an object.
    """
    return F.schema_of_variant(_field(parsed, name))


def parse_wire_time(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null unless it names a real date and time."""
    # There is no year 0.
    well_formed = text.rlike(_WIRE_TIME_PATTERN) & ~text.startswith("0000")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def field_kinds(parsed: Column) -> dict[str, Column]:
    """JSON type of each of the seven tick fields of a parsed message."""
    return {name: field_kind(parsed, name) for name in TICK_FIELDS}


def tick_values(parsed: Column) -> dict[str, Column]:
    """Typed values of the seven fields of a parsed message, plus ``time_text``.

    Values are null where a field is absent or cannot be read as its type;
    whether the message is good is decided by ``rejection_reason``.
    """
    values: dict[str, Column] = {
        name: F.variant_get(parsed, f"$.{name}", "string") for name in STRING_FIELDS
    }
    values["price"] = F.try_variant_get(parsed, "$.price", "float")
    values["volume"] = F.try_variant_get(parsed, "$.volume", "bigint")
    values["time_text"] = F.variant_get(parsed, "$.last_trade_time", "string")
    return values


def rejection_reason(
    value: Column,
    parsed_ok: Column,
    kinds: dict[str, Column],
    price: Column,
    time_text: Column,
    last_trade_time: Column,
) -> Column:
    """Why a message is not a good tick; null exactly when it is one.

    A good tick is one JSON object with the seven fields (exact names, any
    order, extra fields ignored): the four string fields JSON strings, price
    a JSON number, volume a JSON integer within 64 bits and last_trade_time
    a real UTC date-time in wire format. Every argument should be a column
    already computed by the caller: expressions inside the branches of a
    ``CASE`` are not shared with the rest of the row's projection.
    """
    reason = F.when(value.isNull(), F.lit("null value"))
    reason = reason.when(value == F.lit(""), F.lit("empty value"))
    reason = reason.when(~parsed_ok, F.lit("not one complete JSON value"))
    no_field = None
    for name in TICK_FIELDS:
        cond = kinds[name].isNull()
        no_field = cond if no_field is None else (no_field & cond)
    reason = reason.when(no_field, F.lit("not a JSON object with tick fields"))
    for name in TICK_FIELDS:
        reason = reason.when(kinds[name].isNull(), F.lit(f"missing field {name}"))
        reason = reason.when(kinds[name] == F.lit("VOID"), F.lit(f"null field {name}"))
    for name in STRING_FIELDS + ("last_trade_time",):
        reason = reason.when(kinds[name] != F.lit("STRING"), F.lit(f"{name} is not a JSON string"))
    is_number = kinds["price"].isin(*_NUMBER_KINDS) | kinds["price"].startswith("DECIMAL(")
    reason = reason.when(~is_number, F.lit("price is not a JSON number"))
    reason = reason.when(kinds["volume"] != F.lit("BIGINT"), F.lit("volume is not a 64-bit JSON integer"))
    reason = reason.when(price.isNull(), F.lit("price out of float range"))
    reason = reason.when(
        ~time_text.rlike(_WIRE_TIME_PATTERN), F.lit("last_trade_time not in yyyy-MM-dd HH:mm:ss form")
    )
    reason = reason.when(
        last_trade_time.isNull(), F.lit(NO_REAL_TIME)
    )
    return reason


def encode_tick(
    symbol: Column,
    name: Column,
    currency: Column,
    stock_exchange: Column,
    price: Column,
    volume: Column,
    last_trade_time: Column,
) -> Column:
    """One JSON tick in wire order, with price as its shortest round-tripping decimal.

    Strings and the time go through ``to_json`` (escaping, UTC formatting,
    fractions dropped); the price text is spliced in so that it is exactly
    the shortest decimal of the 32-bit float.
    """
    opts = {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"}
    head = F.to_json(
        F.struct(
            symbol.alias("symbol"),
            name.alias("name"),
            currency.alias("currency"),
            stock_exchange.alias("stockExchange"),
        ),
        opts,
    )
    tail = F.to_json(F.struct(volume.alias("volume"), last_trade_time.alias("last_trade_time")), opts)
    return F.concat(
        F.left(head, F.length(head) - F.lit(1)),
        F.lit(',"price":'),
        float_text(price),
        F.lit(","),
        F.substr(tail, F.lit(2)),
    )
