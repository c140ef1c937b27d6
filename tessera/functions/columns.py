"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Age bands, as (label, lowest age, highest age), both ends included.
#: The last band also takes age 70.
AGE_BANDS = (
    ("Tens", 10, 19),
    ("Twenties", 20, 29),
    ("Thirties", 30, 39),
    ("Forties", 40, 49),
    ("Fifties", 50, 59),
    ("Sixties", 60, 70),
)

#: Gender values that take part in a label; compared exactly.
GENDERS = ("Male", "Female")

#: Characters that separate words: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def age_gender_label(age: Column | str = "age", gender: Column | str = "gender") -> Column:
    """Label such as ``'Tens Male'``; NULL for other ages or genders."""
    age = F.col(age) if isinstance(age, str) else age
    gender = F.col(gender) if isinstance(gender, str) else gender
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return F.when(gender.isin(*GENDERS), F.concat(band, F.lit(" "), gender))


def all_age_gender_labels() -> list[str]:
    """The twelve segment labels, bands in age order, Male before Female."""
    return [f"{band} {g}" for band, _, _ in AGE_BANDS for g in GENDERS]




def zero_money(precision: int = 22) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def exact_mean(sum_col: Column, count_col: Column, scale: int) -> Column:
    """Decimal mean of a decimal sum, rounded half up to ``scale`` places."""
    # decimal(22,2) / decimal(19,0) keeps 18 places, so the single rounding
    # below is the only one that matters.
    quotient = sum_col.cast("decimal(22,2)") / count_col.cast("decimal(19,0)")
    return F.round(quotient, scale).cast(f"decimal(16,{scale})")


def significant(value: Column, digits: int = 9) -> Column:
    """A double rounded half up to ``digits`` significant digits.

    Used to make rankings of computed doubles independent of summation order.
    Infinity and NaN pass through unchanged.
    """
    text = F.format_string(f"%.{digits - 1}e", value)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))
