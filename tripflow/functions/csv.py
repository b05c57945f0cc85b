"""CSV text split into records and fields by regular expressions, inside the JVM.

A field that starts with a double quote runs to the next undoubled quote, plus any text up to the next comma
or line break; between the quotes, commas, line breaks and doubled quotes are data. Quotes elsewhere
are plain text. A quoted field that never closes runs to the end of the text. All repetitions are
possessive, so that fields of any length are matched without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSIDE = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{INSIDE}(?:"[^,\r\n]*+|\z)|[^",\r\n][^,\r\n]*+|)'
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r\n|\r|\n|\z)"
BLANK = r"^[ \t]*+\z"

# Field count of a record whose last quoted field never closes.
UNCLOSED = -1


def csv_records(text: Column) -> Column:
    """All records of a whole file's text that are not blank, the header first."""
    records = F.regexp_extract_all(text, F.lit(RECORD), F.lit(1))
    return F.filter(records, lambda record: ~record.rlike(BLANK))


def csv_fields(record: Column) -> Column:
    """The record's fields as written, quotes included; most records hold no quotes and are cut at their commas."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    return F.when(record.rlike(r'["\r\n]'), quoted).otherwise(F.split(record, ",", -1))


def field_count(record: Column, fields: Column | None = None) -> Column:
    """Number of fields: 0 for a blank record, ``UNCLOSED`` if a quote never closes."""
    fields = csv_fields(record) if fields is None else fields
    return (
        F.when(record.rlike(BLANK), F.lit(0))
        .when(F.element_at(fields, -1).rlike(rf'^"{INSIDE}\z'), F.lit(UNCLOSED))
        .otherwise(F.size(fields))
    )


def field_text(field: Column) -> Column:
    """What a field as written stands for: without its quotes, doubled quotes once."""
    inside = F.regexp_extract(field, rf'^"({INSIDE})"', 1)
    after = F.regexp_extract(field, rf'^"{INSIDE}"([^,\r\n]*+)\z', 1)
    quoted = F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)
    return F.when(field.startswith('"'), quoted).otherwise(field)
