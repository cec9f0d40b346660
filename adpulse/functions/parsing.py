"""Column expressions that turn a raw topic record into typed event fields.

A message is UTF-8 text with nine tab-separated fields and no quoting:

    user_id, event_name, advertiser, campaign ("3 9": campaign, space, creative),
    gender, income, page_url, region, country

Parsing never drops a record: missing positions become NULL, extra positions
are ignored and text fields are kept byte for byte. Numbers are read the way
the original non-ANSI ingest read them: surrounding spaces and control
characters are trimmed, an optional sign and digits may be followed by a
fraction that is dropped toward zero, and anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t"
CAMPAIGN_SEPARATOR = " "
EXPECTED_FIELDS = 9

# A whole number: optional sign, digits, optionally a dot and digits.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"
# Spaces and control characters trimmed around a number.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21)) + "\x7f"


def decode_value(value: Column) -> Column:
    """Binary message value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """TRUE when the binary value is well-formed UTF-8 (NULL stays NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def split_fields(text: Column) -> Column:
    """Split at every tab; adjacent or edge tabs give '' fields."""
    return F.split(text, FIELD_SEPARATOR, -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL when the message is shorter."""
    return F.get(fields, F.lit(position))


def whole_number(text: Column, type_name: str) -> Column:
    """Read text as a whole number of the given integral type, else NULL.

    '42' and ' 42' give 42, '3.7' gives 3, '-3.7' gives -3; '', letters,
    exponents ('1.234e9') and values out of the type's range give NULL.
    """
    trimmed = F.trim(text, F.lit(_TRIM_CHARS))
    # No match extracts '', which try_cast turns into NULL like any other
    # unreadable value; one regular expression per value.
    integral = F.regexp_extract(trimmed, WHOLE_NUMBER_PATTERN, 1)
    return integral.try_cast(type_name)


def campaign_id(campaign_field: Column) -> Column:
    """Campaign id: the field's text up to the first space, as an int.

    '3 9' gives 3, '12' gives 12, '3.7 2' gives 3; ' 3' gives NULL because its
    first token is empty.
    """
    first_token = F.substring_index(campaign_field, CAMPAIGN_SEPARATOR, 1)
    return whole_number(first_token, "int")


def creative_id(campaign_field: Column) -> Column:
    """Creative id: the campaign field's second space-separated token, as an
    int. '3 9' gives 9; '3', '3 ' and '3 x' give NULL."""
    tokens = F.split(campaign_field, CAMPAIGN_SEPARATOR, -1)
    return whole_number(F.get(tokens, F.lit(1)), "int")


def payload_columns(fields: Column) -> list[Column]:
    """The nine typed event columns from a split message."""
    return [
        whole_number(field(fields, 0), "bigint").alias("user_id"),
        field(fields, 1).alias("event_name"),
        field(fields, 2).alias("advertiser"),
        campaign_id(field(fields, 3)).alias("campaign"),
        field(fields, 4).alias("gender"),
        field(fields, 5).alias("income"),
        field(fields, 6).alias("page_url"),
        field(fields, 7).alias("region"),
        field(fields, 8).alias("country"),
    ]
