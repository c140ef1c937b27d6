"""Validated loading of headerless delimited text lines into typed rows.

Lines come as rows ``(file_name, line_no, line)``, either from an exported
table of lines or from ``read_lines``.  Each line is checked with built-in
expressions only (regular expressions, ``split`` and ``try_cast``), so
validation runs inside generated code on the executors.  Bad lines are not
silently dropped: ``split_valid`` returns them as a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
#: Optionally signed digits with an optional point and one or two decimals.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "int", "money" or "text"

    def spark_type(self) -> str:
        return {"long": "bigint", "int": "int", "money": "decimal(12,2)", "text": "string"}[self.kind]


@dataclass(frozen=True)
class LineSchema:
    """The fields of one kind of delimited line and the name of its header."""
    fields: tuple[Field, ...]
    sep: str = ","

    @property
    def header(self) -> str:
        return self.fields[0].name


CUSTOMER_LINE = LineSchema((
    Field("cust_id", "long"), Field("name", "text"), Field("age", "int"),
    Field("gender", "text"), Field("country_code", "int"), Field("salary", "money")))

TRANSACTION_LINE = LineSchema((
    Field("trans_id", "long"), Field("cust_id", "long"), Field("total", "money"),
    Field("num_items", "int"), Field("description", "text")))


def _field_ok(value: Column, field: Field) -> Column:
    if field.kind in ("long", "int"):
        return value.rlike(INTEGER_PATTERN) & value.try_cast(field.spark_type()).isNotNull()
    if field.kind == "money":
        return value.rlike(MONEY_PATTERN) & value.try_cast(field.spark_type()).isNotNull()
    return F.lit(True)


def classify_lines(lines: DataFrame, schema: LineSchema, line_col: str = "line") -> DataFrame:
    """Add ``_skip`` (blank or header line), ``_valid`` and the typed fields.

    Rules: one trailing carriage return is dropped; blank and white-space
    lines and lines whose first field is the header name are skipped; the
    line is split on the separator and each field trimmed of spaces; a valid
    line has exactly the schema's number of fields, every numeric field
    matching its pattern and fitting its type.  Text fields keep their case
    and Unicode.
    """
    text = F.regexp_replace(F.col(line_col), "\\r\\z", "")
    staged = lines.withColumn("_text", text).withColumn("_parts", F.split("_text", _regex_literal(schema.sep), -1))
    n = len(schema.fields)

    def part(i: int) -> Column:
        # Fields are read one by one (no lambda), so the checks stay in generated code.
        return F.trim(F.get(F.col("_parts"), i))

    skip = F.col("_text").rlike(r"^\s*$") | (part(0) == F.lit(schema.header))
    valid = F.size("_parts") == n
    for i, field in enumerate(schema.fields):
        valid = valid & _field_ok(part(i), field)
    typed = [part(i).try_cast(f.spark_type()).alias(f.name) for i, f in enumerate(schema.fields)]
    return staged.select("*", skip.alias("_skip"), (~skip & valid).alias("_valid"), *typed)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_valid(lines: DataFrame, schema: LineSchema, keep: tuple[str, ...] = ("file_name", "line_no"),
                line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: typed valid rows and the quarantined lines.

    ``rows`` has the ``keep`` columns followed by the schema's fields;
    ``rejected`` has the ``keep`` columns and the line as stored.
    """
    staged = classify_lines(lines, schema, line_col)
    rows = staged.filter("_valid").select(*keep, *[f.name for f in schema.fields])
    rejected = staged.filter(~F.col("_skip") & ~F.col("_valid")).select(*keep, line_col)
    return rows, rejected


def lines_of_files(lines: DataFrame, prefix: str, name_col: str = "file_name") -> DataFrame:
    """Lines of the files whose name starts with ``prefix``; ``name_col`` holds names without folders.

    The plain comparison reaches the scan, which passes over other files' row groups.
    """
    return lines.filter(F.col(name_col).startswith(prefix))


def route_mixed(lines: DataFrame, routes: dict[str, LineSchema],
                keep: tuple[str, ...] = ("file_name", "line_no")) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Split one folder of mixed files into tables by file-name prefix.

    Only the file's own name decides the table, never a folder name.  Every
    prefix yields ``(rows, rejected)`` from a filter over the same scan.
    """
    return {prefix: split_valid(lines_of_files(lines, prefix), schema, keep)
            for prefix, schema in routes.items()}


class BadLines(ValueError):
    """Lines that do not fit the schema were found and ``on_bad='fail'``."""


def read_delimited(spark, path: str, schema: LineSchema, on_bad: str = "fail",
                   quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows from headerless delimited files (one file or a folder).

    ``on_bad``: ``'fail'`` raises ``BadLines`` if any line is invalid,
    ``'drop'`` leaves invalid lines out, and ``'quarantine'`` writes them to
    ``quarantine_dir`` (file name and text) before returning the valid rows.
    Blank and header lines are skipped in every mode; a trailing carriage
    return (CRLF files) is dropped.
    """
    from tessera.sources.text_files import read_lines

    if on_bad not in ("fail", "drop", "quarantine"):
        raise ValueError("on_bad must be 'fail', 'drop' or 'quarantine'")
    rows, rejected = split_valid(read_lines(spark, path), schema, keep=("file_name",))
    if on_bad == "fail":
        sample = rejected.limit(3).collect()
        if sample:
            raise BadLines(f"lines that do not fit the schema, e.g. {[tuple(r) for r in sample]}")
    elif on_bad == "quarantine":
        if not quarantine_dir:
            raise ValueError("quarantine needs quarantine_dir")
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return rows.drop("file_name")


def read_mixed_directory(spark, path: str, routes: dict[str, LineSchema]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """One folder of several kinds of files, split by file-name prefix into typed tables.

    Each table reads only its own files, large ones in several tasks;
    ``line_no`` orders the lines of a file (see ``read_placed_lines``).
    """
    from tessera.sources.text_files import read_placed_lines

    return {prefix: split_valid(read_placed_lines(spark, path, prefix), schema) for prefix, schema in routes.items()}
