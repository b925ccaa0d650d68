"""Display labels for ranking tables and cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.columns import ColumnOrName, as_column, fill_null
from viewtide.functions.text import strip


def direction(change: ColumnOrName) -> Column:
    """Return ``up``, ``down`` or ``flat`` based on the sign of ``change``, or ``unknown`` for null."""
    change = as_column(change)
    return (
        F.when(change > 0, "up")
        .when(change < 0, "down")
        .when(change == 0, "flat")
        .otherwise("unknown")
    )


def gain_label(gain: ColumnOrName) -> Column:
    """Format a gain with a sign and thousands separators, such as ``+1,204``. Null becomes ``N/A``."""
    sign = F.when(as_column(gain) >= 0, "+").otherwise("")
    return fill_null(F.concat(sign, F.format_number(gain, 0)), "N/A")


def views_label(views: ColumnOrName) -> Column:
    """Format a view count as "about N views" in Japanese, in units of ten thousand (万) for 10,000 and above."""
    views = as_column(views)
    ten_thousands = F.concat(
        F.replace(F.format_number(views / 10_000, 1), F.lit(",")), F.lit("万")
    )
    formatted_count = F.when(views >= 10_000, ten_thousands).otherwise(
        F.format_number(views, 0)
    )
    return F.concat(F.lit("約"), formatted_count, F.lit("回"))


def dated_title(title: ColumnOrName, date: ColumnOrName) -> Column:
    """Append ``（yyyy.MM.dd）`` to the title, or leave it unchanged if the date is null."""
    return F.concat(title, fill_null(F.date_format(date, "（yyyy.MM.dd）"), ""))


def format_date_label(text: ColumnOrName) -> Column:
    """Trim the text and format it as ``yyyy/MM/dd`` if it is exactly eight digits."""
    return F.regexp_replace(
        strip(text), r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1/$2/$3"
    )


def age_years(published_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the number of whole years between two dates, assuming 365.25 days per year."""
    return F.floor(F.datediff(as_of_date, published_date) / 365.25).cast("int")
