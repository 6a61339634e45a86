"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; none of it needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position ids grouped by role on the pitch (ids 1-25 of the provider's
# position list): goalkeeper, back line, midfield and forwards.
GOALKEEPER_IDS = [1]
DEFENDER_IDS = [2, 3, 4, 5, 6, 7, 8]
MIDFIELDER_IDS = [9, 10, 11, 12, 13, 14, 15, 16, 18, 19, 20]
FORWARD_IDS = [17, 21, 22, 23, 24, 25]


def match_id_from_file_name(file_name: Column) -> Column:
    """The digit run directly before a trailing '.json', as bigint; NULL if absent.

    Events and lineups carry their match only in the file name
    (``events/<match_id>.json``). Copies such as ``events/7 (1).json`` and
    names too long for a bigint give NULL instead of failing the job.
    """
    digits = F.regexp_extract(file_name, r"(\d+)\.json$", 1)
    return digits.try_cast("bigint")


def strict_date(text: Column) -> Column:
    """Text 'YYYY-MM-DD' as a date; anything else, or an impossible day, is NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def season_label(date: Column, start_month: int = 8) -> Column:
    """Season of a date, turning over on the first day of ``start_month``.

    With the default August start, 31 July 2021 is '2020/2021' and
    1 August 2021 is '2021/2022'. A NULL date gives NULL.
    """
    year = F.year(date)
    first = F.when(F.month(date) >= start_month, year).otherwise(year - 1)
    return F.concat(first.cast("string"), F.lit("/"), (first + 1).cast("string"))


def position_group(position_id: Column) -> Column:
    """Role group of a position id; ids outside 1-25 are 'Unknown'."""
    return (
        F.when(position_id.isin(GOALKEEPER_IDS), "Goalkeeper")
        .when(position_id.isin(DEFENDER_IDS), "Defender")
        .when(position_id.isin(MIDFIELDER_IDS), "Midfielder")
        .when(position_id.isin(FORWARD_IDS), "Forward")
        .otherwise("Unknown")
    )


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals (Spark's ``round``)."""
    return F.round(value, digits)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def first_non_null(*columns: Column) -> Column:
    """First non-NULL value of the arguments, in argument order."""
    return F.coalesce(*columns)


def similarity_score(distance: Column) -> Column:
    """Similarity in (0, 100] from a Euclidean distance: 100 / (1 + distance)."""
    return F.lit(100.0) / (F.lit(1.0) + distance)
