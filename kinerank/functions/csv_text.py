"""Parse and serialize CSV text stored in a column.

Spark's CSV reader maps columns by position and validates records individually. Each trial file
has its own header and is accepted or rejected as a whole, so this module parses them with
built-in functions instead. All patterns use possessive quantifiers to guarantee linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# Quoting can only begin at the start of a field; an unclosed quote consumes the remaining text.
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"(?:\A\x{{FEFF}})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line terminators, empty lines and a leading BOM."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


def fields(record: Column) -> Column:
    """Split a record into fields, unquoted but otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unterminated quoted field, which can only occur in the last record."""
    return ~record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def to_record(schema: StructType) -> Column:
    """Serialize the schema's columns as a CSV record, quoting as needed and leaving nulls empty."""
    csv_fields = []
    for field in schema:
        text = F.coalesce(F.col(field.name).cast("string"), F.lit(""))
        if field.dataType == StringType():
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
        csv_fields.append(text)
    return F.concat_ws(",", *csv_fields)


def from_fields(fields_col: str, schema: StructType) -> list[Column]:
    """Cast the ``fields`` of a record serialized by ``to_record`` back to the schema's columns."""
    return [
        F.expr(f"nullif({fields_col}[{i}], '')").cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
