"""Strict validation and lossless parsing of CSV text.

Spark's CSV reader silently repairs malformed quoting, so quoting is validated here before parsing.
The checks also work on record fragments, so a malformed record never has to be reassembled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"

# An escaped (doubled) quote matches as two adjacent quoted segments. Possessive quantifiers keep
# the regex engine from recursing on long fields.
_QUOTED_SEGMENT = '"[^"]*+"'
_FIELD = f'(?:(?:{_QUOTED_SEGMENT})++|[^",]*+)'
_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Use a null marker that no export contains, so only unquoted empty fields are read as null.
_READ_OPTIONS = {"escape": '"', "nullValue": "\x00", "mode": "FAILFAST"}


def balance_quotes(
    fragment: Column, starts_quoted: Column, ends_quoted: Column
) -> Column:
    """Add quotes where a fragment of a multi-line record starts or ends inside a quoted field."""
    return concat_ws("", when(starts_quoted, '"'), fragment, when(ends_quoted, '"'))


def is_well_quoted(text: Column) -> Column:
    """Check that each field has no quotes, or is fully quoted with its inner quotes doubled."""
    return text.rlike(_FIELDS)


def has_fields(text: Column, count: int) -> Column:
    """Check that the text has valid quoting and exactly `count` fields."""
    return text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}+\z")


def separator_count(text: Column) -> Column:
    """Count the commas outside quotes. The text must have balanced quotes."""
    return octet_length(regexp_replace(text, f'{_QUOTED_SEGMENT}|[^",]++', ""))


def parse_record(text: Column, schema: StructType) -> Column:
    """Losslessly parse a well-formed record into a struct of the schema's string fields."""
    # Spark's parser drops NUL inside quotes and a leading U+FEFF, and stops at U+FFFF.
    use_fallback = (
        text.contains("\x00")
        | text.startswith(BYTE_ORDER_MARK)
        | text.contains("\uffff")
    )
    return when(use_fallback, _split_fields(text, schema)).otherwise(
        from_csv(text, schema.simpleString(), _READ_OPTIONS)
    )


def _split_fields(text: Column, schema: StructType) -> Column:
    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).when(field != "", field)

    def to_struct(values: Column) -> Column:
        return struct(
            *(values[index].alias(name) for index, name in enumerate(schema.names))
        )

    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD}),"))
    # Wrap in a single-element array so the split is evaluated once for all fields.
    return transform(array(transform(fields, unquote)), to_struct)[0]
