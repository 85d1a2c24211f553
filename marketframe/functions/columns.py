"""Column transforms, applied to whole tables as native Spark expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = "yyyyMMdd"


def to_stock_id(code: Column | str) -> Column:
    """Feed code to table id: every '.' becomes '-' (``600000.SH`` -> ``600000-SH``)."""
    return F.translate(_c(code), ".", "-")


def to_feed_code(stock_id: Column | str) -> Column:
    """Table id back to the feed code: every '-' becomes '.'."""
    return F.translate(_c(stock_id), "-", ".")


def date_or_null(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text; NULL where it is not eight digits naming a real day."""
    c = _c(text)
    return F.when(c.rlike(r"\A[0-9]{8}\z"), F.try_to_date(c, DATE_TEXT))


def parse_date(text: Column | str, what: str = "date") -> Column:
    """Parse ``yyyyMMdd`` text; NULL stays NULL and anything else that is not a
    valid calendar day fails the query."""
    c = _c(text)
    parsed = date_or_null(c)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {what} (yyyyMMdd): "), c))) \
        .otherwise(parsed)


def format_date(d: Column | str) -> Column:
    return F.date_format(_c(d), DATE_TEXT)


def report_period(end: Column | str) -> Column:
    """Period 1-4 of a period-end date: months 1-3, 4-7, 8-11 and 12.

    This is ``floor(month / 4) + 1``, which differs from the calendar quarter in
    July, October and November; stored periods follow this rule.
    """
    return (F.floor(F.month(_c(end)) / 4) + 1).cast("int")


def period_end_date(year: Column | str, period: Column | str) -> Column:
    """31 March, 30 June or 30 September for periods 1-3; 31 December otherwise."""
    p = _c(period)
    month = F.when(p.isin(1, 2, 3), p * 3).otherwise(F.lit(12))
    return F.last_day(F.make_date(_c(year), month, F.lit(1)))


def earliest_date(*dates: Column, default: Column) -> Column:
    """Earliest non-NULL of the dates, else ``default``."""
    return F.coalesce(F.least(*dates), default)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark keeps the two apart, the stored tables do not."""
    return F.nanvl(_c(c), F.lit(None).cast("double"))






def is_nan_value(c: Column | str) -> Column:
    x = _c(c)
    return x.isNotNull() & F.isnan(x)


# Below 1e-3 Java's formatter decides ties on the shortest decimal text, while
# the subject text follows the exact binary value. These are the ties between
# four-decimal steps there, 0.00005, 0.00015, ..., 0.00095, each with the double
# nearest to it and whether that double lies above the exact tie.
_SMALL_TIES = tuple(
    (float(Decimal(2 * k + 1) / Decimal(20000)),
     Decimal(float(Decimal(2 * k + 1) / Decimal(20000))) > Decimal(2 * k + 1) / Decimal(20000))
    for k in range(10)
)


def format_fixed4(c: Column | str) -> Column:
    """A double printed with exactly four decimals, as C's ``%.4f`` does:
    rounding follows the exact binary value, exact halves go to even, NULL and
    NaN print ``nan``, infinities ``inf`` and ``-inf``."""
    x = _c(c)
    a = F.abs(x)
    steps = sum(
        (F.when((a > F.lit(t)) | ((a == F.lit(t)) & F.lit(above)), 1).otherwise(0)
         for t, above in _SMALL_TIES),
        F.lit(0),
    )
    small = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        F.lit("0."),
        F.lpad(steps.cast("string"), 4, "0"),
    )
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when((a < F.lit(1e-3)) & (x != 0), small)
        .otherwise(F.translate(F.format_number(x, 4), ",", ""))
    )


def forecast_subject(kind: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``type (lo% - hi%)``: bounds with four decimals, a missing type as ``None``."""
    return F.concat(
        F.coalesce(_c(kind), F.lit("None")),
        F.lit(" ("), format_fixed4(lo), F.lit("% - "), format_fixed4(hi), F.lit("%)"),
    )


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
