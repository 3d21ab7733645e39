"""Column helpers shared by the operators: type-driven column choice, missing-value tests and text
normalisation. Everything here builds JVM-side ``Column`` expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    """Accept a column name or a Column. Names are looked up literally, so dots and spaces are safe."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c.replace('`', '``')}`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of every numeric column (integer, floating and decimal types), in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN in a floating column."""
    c = col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value as a double, or null when it is null or NaN: the input of every statistic that
    ignores missing values."""
    c = col(name)
    if is_floating(df, name):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def nan_to_null(c: Column) -> Column:
    """Null out NaN in a double expression."""
    return F.when(~F.isnan(c), c)


def title_label(c: Column) -> Column:
    """Trim a label and fold it to an initial capital ('  wEST ' becomes 'West'); null stays null."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def net_amount(amount: str = "sales_amount", discount: str = "discount_percent") -> Column:
    """Amount after discount: amount * (1 - discount / 100). Null when either operand is null."""
    return col(amount) * (F.lit(1.0) - col(discount).cast("double") / F.lit(100.0))


def month_label(ts: Column) -> Column:
    """Calendar month 'yyyy-MM' of a timestamp in the session time zone (UTC for the jobs)."""
    return F.date_format(ts, "yyyy-MM")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, computed on epoch seconds (independent of the
    session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


def readable_time(text: Column) -> Column:
    """The instant that a text names as yyyy-MM-dd (midnight in the session time zone) or as
    yyyy-MM-ddTHH:mm:ssZ, outer spaces ignored; null for any other text and for dates that don't exist."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?$"), t.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_names = [n for n in names if n not in df.columns]
    if missing_names:
        raise ValueError(f"missing columns: {missing_names}")


def quote(name: str) -> str:
    """Back-quote an identifier for use inside a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"
