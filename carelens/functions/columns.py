"""Reusable Column expressions.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counts as exact decimals.  decimal(20,0) operands keep 18 fractional digits
# in a quotient (decimal(38,0) would be cut to 6 and round twice).
EXACT = T.DecimalType(20, 0)


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num, den, digits: int) -> Column:
    """round(num / den, digits) half up, computed in decimal; NULL when den is 0.

    Counts are divided as exact decimals so that a quotient such as 0.145
    rounds up as written rather than following its binary approximation.
    """
    n = col_or_name(num).cast(EXACT)
    d = col_or_name(den).cast(EXACT)
    return F.round(F.try_divide(n, F.nullif(d, F.lit(0).cast(EXACT))), digits).cast("double")


def percent(num, den, digits: int = 2) -> Column:
    """round(100 * num / den, digits) half up; NULL when den is 0."""
    n = col_or_name(num).cast(EXACT) * F.lit(100)
    d = col_or_name(den).cast(EXACT)
    return F.round(F.try_divide(n, F.nullif(d, F.lit(0).cast(EXACT))), digits).cast("double")


def safe_div(num, den) -> Column:
    """Floating division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(col_or_name(num).cast("double"), col_or_name(den).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def distinct_where(cond: Column, value) -> Column:
    """Distinct count of ``value`` over rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, col_or_name(value)))


def expected_per_day(order) -> Column:
    """Readings expected per day from a collection order text.

    'Both' means two readings, 'First' one, anything else none; the
    comparison is exact.
    """
    o = col_or_name(order)
    return (F.when(o == F.lit("Both"), F.lit(2))
            .when(o == F.lit("First"), F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def utc_month_start(ts) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_or_name(ts)), "month")


def year_month(ts) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(col_or_name(ts), "yyyy-MM")


def iso_year(day) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col_or_name(day)).cast("int")


def iso_week(day) -> Column:
    return F.weekofyear(col_or_name(day)).cast("int")


def weekday_name(day) -> Column:
    """English weekday name, 'Monday'..'Sunday'."""
    return F.date_format(col_or_name(day), "EEEE")


def care_day(local_ts) -> Column:
    """Care day of a local timestamp: days start at 03:00 local time."""
    return F.to_date(col_or_name(local_ts) - F.expr("INTERVAL 3 HOURS"))


def blank_to_null(c) -> Column:
    """NULL for an empty string, else the value unchanged."""
    c = col_or_name(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def days_between(later, earlier) -> Column:
    return F.datediff(col_or_name(later), col_or_name(earlier)).cast("int")


def valid_json(text) -> Column:
    """Whether a text is one JSON value and nothing else; null for a null text.

    Spark's readers stop after the first value, so the text is read inside a list,
    where a stray ``}`` or further text breaks it, and inside an object, where a
    stray ``]`` or a second value does.
    """
    text = col_or_name(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, broken string", strict)
    return F.when(text.isNotNull(), F.coalesce(alone & inside["broken"].isNull(), F.lit(False)))
