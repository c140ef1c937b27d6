"""Typed fields read by key from JSON object text.

Bodies are parsed into Spark's ``VARIANT`` type, which keeps each value's
JSON type.  That makes the rules exact: an integer column takes only JSON
integers that fit, a string column only JSON strings, and anything else is
NULL.  Bodies that are not one JSON object are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of an airfield record used by the jobs, with their Spark types.
AIRFIELD_FIELDS = (("id", "bigint"), ("flags", "int"), ("elevation", "int"),
                   ("kind", "string"), ("name", "string"))

_JSON_TYPE = {"bigint": ("BIGINT",), "int": ("BIGINT",), "string": ("STRING",),
              "double": ("BIGINT", "DOUBLE", "DECIMAL")}


def _typed_value(key: str, spark_type: str) -> Column:
    """The value of ``key`` when its JSON type suits ``spark_type``, else NULL."""
    path = "$." + key if key.isidentifier() else f"$['{key}']"
    kind = F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")
    matches = None
    for name in _JSON_TYPE[spark_type]:
        cond = kind.startswith(name)
        matches = cond if matches is None else matches | cond
    return F.when(matches, F.expr(f"try_variant_get(_v, '{path}', '{spark_type}')"))


def parse_records(bodies: DataFrame, fields: Sequence[tuple[str, str]] = AIRFIELD_FIELDS,
                  body_col: str = "body", keep: Sequence[str] = ("file_name", "line_start")
                  ) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)`` from a column of JSON object text.

    ``records`` holds the ``keep`` columns and one typed column per field;
    ``rejected`` holds the ``keep`` columns of bodies that are not one valid
    JSON object.
    """
    # The parser stops at the end of a value; inside brackets, any text after the object is an error.
    staged = (bodies.select(*keep, F.expr(f"try_parse_json(concat('[', {body_col}, ']'))").alias("_all"),
                            F.col(body_col).rlike(r"\}\s*\z").alias("_ends"))
              .select(*keep, F.expr("variant_get(_all, '$[0]')").alias("_v"),
                      (F.col("_ends") & F.expr("variant_get(_all, '$[1]')").isNull()).alias("_one")))
    is_object = F.col("_one") & F.expr("schema_of_variant(_v)").startswith("OBJECT")
    staged = staged.withColumn("_ok", F.coalesce(is_object, F.lit(False)))
    records = staged.filter("_ok").select(
        *keep, *[_typed_value(k, t).alias(k) for k, t in fields])
    rejected = staged.filter(~F.col("_ok")).select(*keep)
    return records, rejected
