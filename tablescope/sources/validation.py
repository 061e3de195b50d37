"""Checking uploaded CSV lines against the types their columns should have.

Each value stands or falls by itself: one that does not fit its column becomes null and
is reported on its own row, and changes neither other rows nor the column's type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.sources.csv import BYTE_ORDER_MARK, FILE_COLUMN, by_name, cast_text, fits, merge_headers, null_tokens, parse_header

LINE, NUMBER = "_line", "_number"

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_PARSE = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _typed(text: Column, kind: str) -> Column:
    """The value as ``kind`` (long, double, timestamp or string), null where it does not fit."""
    if kind == "string":
        return F.nullif(F.trim(text), F.lit(""))
    fitting = text.rlike(_DATE) if kind == "timestamp" else fits(text, kind)
    return F.when(fitting, cast_text(text, kind))


def validate_lines(lines: DataFrame, file: str, number: str, line: str, types: Mapping[str, str]) -> DataFrame:
    """One row per data line of the files, typed, with the columns whose value does not fit.

    ``lines`` holds the text lines of CSV files; line 1 of each file is its header and blank
    lines are skipped. ``types`` gives the wanted columns as long, double, timestamp
    (yyyy-MM-dd, with or without HH:mm:ss) or string. Text loses outer spaces. Missing
    values are null and fit. The result has the file, the line number and the line as
    given, the typed columns, ``bad_columns`` (names in header order) and ``accepted``.
    """
    given = lines.select(q(file).alias(FILE_COLUMN), q(number).alias(NUMBER), q(line).alias(LINE))
    layout = merge_headers(given.where(F.col(NUMBER) == 1).select(FILE_COLUMN, F.col(LINE).alias("header")), parse_header)
    bare = F.regexp_replace(LINE, r"\r\z", "")
    schema = ", ".join(f"_c{i} string" for i in range(max(layout.width, 1)))
    parsed = given.where((F.col(NUMBER) > 1) & (F.trim(bare) != "")).withColumn("_parsed", F.from_csv(bare, schema, _PARSE))
    fields = F.array(*[null_tokens(F.col(f"_parsed._c{i}")) for i in range(max(layout.width, 1))])
    rows = by_name(parsed.withColumn("_fields", fields), F.col("_fields"), layout, [FILE_COLUMN, NUMBER, LINE])

    known = [n for n in layout.names if n in types]
    typed = {n: _typed(q(n), kind) if n in known else F.lit(None).cast("string") for n, kind in types.items()}
    bad = F.concat_ws(",", *[F.when(q(n).isNotNull() & typed[n].isNull(), F.lit(n)) for n in known if types[n] != "string"])
    return rows.select(
        F.col(FILE_COLUMN).alias(file),
        F.col(NUMBER).alias(number),
        F.col(LINE).alias(line),
        *[c.alias(n) for n, c in typed.items()],
        bad.alias("bad_columns"),
        (bad == "").alias("accepted"),
    )


#: A field with the comma before it: quoted, with doubled quotes for one, or plain.
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'


def _fields(line: Column) -> Column:
    """All fields of a CSV line, however many, unquoted."""
    quoted = lambda field: F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda field: F.when(field.startswith('"'), quoted(field)).otherwise(field))


def field_count_report(lines: DataFrame, file: str, number: str, line: str) -> DataFrame:
    """The data lines of CSV files that have more or fewer fields than their file's header.

    A table has no place for surplus fields, and fills missing ones with nulls; this tells
    where. ``lines`` is as for ``validate_lines``. One row per such line: n_expected and
    n_found fields, and surplus, the fields beyond the header's as text, as they are.
    """
    bare = F.regexp_replace(F.ltrim(q(line), F.lit(BYTE_ORDER_MARK)), r"\r\z", "")
    given = lines.select(q(file).alias(file), q(number).alias(number), bare.alias(LINE))
    expected = given.where(q(number) == 1).select(q(file), F.size(_fields(F.col(LINE))).alias("n_expected"))
    data = given.where((q(number) > 1) & (F.trim(LINE) != "")).select(file, number, _fields(F.col(LINE)).alias("_fields"))
    found = data.join(expected, file).where(F.size("_fields") != F.col("n_expected"))
    surplus = F.filter("_fields", lambda _, i: i >= F.col("n_expected"))
    return found.select(file, number, "n_expected", F.size("_fields").alias("n_found"), surplus.alias("surplus"))
