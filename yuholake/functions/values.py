"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XBRL element of net sales in the summary of business results.
NET_SALES_ELEMENT = "jpcrp_cor:NetSalesSummaryOfBusinessResults"

# XBRL element of revenue for companies that report under IFRS.
IFRS_REVENUE_ELEMENT = "jpcrp_cor:RevenueIFRSSummaryOfBusinessResults"

# Duration contexts of the six-year revenue series, by years before the
# reported year, and the revenue-series column each one fills.
SALES_CONTEXTS = {
    0: "CurrentYearDuration",
    1: "Prior1YearDuration",
    2: "Prior2YearDuration",
    3: "Prior3YearDuration",
    4: "Prior4YearDuration",
    5: "Prior5YearDuration",
}
SALES_COLUMNS = {
    0: "current_sales",
    1: "previous_sales",
    2: "sales_2_years_ago",
    3: "sales_3_years_ago",
    4: "sales_4_years_ago",
    5: "sales_5_years_ago",
}
# Revenue-series columns from the oldest year to the current one.
SALES_OLDEST_FIRST = [SALES_COLUMNS[n] for n in range(5, -1, -1)]

# A value that reads as an integer amount: optional sign, ASCII digits and an
# optional fraction, with surrounding white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]*)?)\s*$"
# A value that reads as a decimal number: as above, or a bare fraction, with an
# optional exponent. Full-width digits, commas and dashes do not match.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Period bounds inside a filing description such as
# "有価証券報告書－第9期(2025/01/01－2025/12/31)": the start sits between an ASCII
# "(" and a full-width hyphen U+FF0D, the end between that hyphen and ")".
PERIOD_START_PATTERN = r"\(([0-9]{4}/[0-9]{2}/[0-9]{2})－"
PERIOD_END_PATTERN = r"－([0-9]{4}/[0-9]{2}/[0-9]{2})\)"
DESCRIPTION_DATE_FORMAT = "yyyy/MM/dd"


def integer_reading(text: Column) -> Column:
    """Read fact text as a 64-bit integer, or null.

    A fraction is rounded half away from zero (the decimal cast rounds half up
    on the magnitude); anything else (commas, full-width digits, dashes, prose,
    values beyond the 64-bit range) gives null.
    """
    number = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(number != "", number.try_cast("decimal(38,0)").try_cast("bigint"))


def is_number_text(text: Column) -> Column:
    """True when the text reads as a decimal number (see ``_NUMBER_TEXT``)."""
    return text.rlike(_NUMBER_TEXT)


def description_date(description: Column, pattern: str) -> Column:
    """The yyyy/MM/dd date captured by ``pattern``; null on no match or an impossible date."""
    found = F.regexp_extract(description, pattern, 1)
    return F.when(found != "", F.try_to_date(found, DESCRIPTION_DATE_FORMAT))


def growth_rate(current: Column, base: Column) -> Column:
    """(current - base) / base as a double; null on a null input or a zero base.

    The difference is taken exactly (as a decimal) before the one rounding to
    double, so it equals integer subtraction without risk of overflow.
    """
    diff = current.cast("decimal(20,0)") - base.cast("decimal(20,0)")
    return F.when(base != 0, diff.cast("double") / base.cast("double"))


def compound_growth(current: Column, base: Column, years: int) -> Column:
    """(current / base) ^ (1 / years) - 1 when both ends are positive, else null."""
    ratio = current.cast("double") / base.cast("double")
    return F.when((current > 0) & (base > 0), F.pow(ratio, 1.0 / years) - 1)


def strictly_rising(values_oldest_first: list[Column]) -> Column:
    """True when the oldest value is positive and every later one is strictly higher.

    Any null makes it false; the result is never null.
    """
    cond = values_oldest_first[0] > 0
    for older, newer in zip(values_oldest_first, values_oldest_first[1:]):
        cond = cond & (older < newer)
    return F.coalesce(cond, F.lit(False))


# Sales-size bands for the screen reports, by sales four years before, in yen:
# (upper edge exclusive, label); the last band has no upper edge.
SIZE_BANDS = [
    (1_000_000_000, "10億円未満"),
    (10_000_000_000, "10億〜100億円"),
    (100_000_000_000, "100億〜1,000億円"),
    (300_000_000_000, "1,000億〜3,000億円"),
]
TOP_SIZE_BAND = "3,000億円以上"
# Label units: 億 (10^8 yen) below 10^12 yen, 兆 (10^12 yen) from there up.
OKU = 100_000_000
CHO = 1_000_000_000_000


def size_band(sales: Column) -> Column:
    """Band label of a yen amount; an edge belongs to the band above; null stays null."""
    expr = None
    for edge, label in SIZE_BANDS:
        expr = F.when(sales < edge, label) if expr is None else expr.when(sales < edge, label)
    return expr.when(sales.isNotNull(), TOP_SIZE_BAND)


def yen_label(amount: Column) -> Column:
    """Whole units of 億円, or of 兆円 from 10^12 yen up, rounded half to even."""
    oku = amount.cast("double") / OKU
    in_cho = F.bround(oku / (CHO // OKU), 0).cast("long")
    in_oku = F.bround(oku, 0).cast("long")
    return F.when(oku >= CHO // OKU, F.format_string("%d兆円", in_cho)).when(
        oku.isNotNull(), F.format_string("%d億円", in_oku))


def percent_one_decimal(value: Column) -> Column:
    """A percentage rounded half to even to one decimal (6.25 gives 6.2)."""
    return F.bround(value, 1)
