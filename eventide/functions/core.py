"""Small column expressions shared by the jobs: time, rounding, hashing, messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that identify one message on a partitioned topic.
MESSAGE_ID = ("kafka_partition", "kafka_offset")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_messages(df: DataFrame, keys=MESSAGE_ID) -> DataFrame:
    """Drop re-read copies: rows repeating a message id count once.

    A re-read copy repeats the whole row, so a distinct over the selected
    columns (which include the message id) removes exactly the copies.  It
    plans as a hash aggregate on all columns, where keeping one row per id
    would need a sort-based aggregate over the raw rows.  The rows are dealt by
    id first: hardly any is a copy, so tasks that read the table would hold all
    their rows in memory and drop almost none.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"message id columns {missing} are not selected")
    return df.repartition(*keys).distinct()


def utc(c: str | Column) -> Column:
    """A zone-less timestamp read as UTC (the session zone is UTC)."""
    return col(c).cast("timestamp")


def epoch_ms(c: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp (zone-less read as UTC)."""
    return F.unix_millis(utc(c))


def ms_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(col(c))


def iso_ts(c: str | Column) -> Column:
    """ISO 8601 text as a UTC timestamp; unreadable text gives null."""
    return F.try_to_timestamp(col(c))


def local_ts(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Patterned local-time text as a timestamp; blank or unreadable text gives null."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Decimal rounding with halves away from zero (15.555 -> 15.56)."""
    return F.round(col(c), places)


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Decimal rounding with halves to even (banker's rounding)."""
    return F.bround(col(c), places)


def hashed_uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed and the given columns.

    The draw depends only on its inputs, never on partitioning or task order,
    so reruns and retried tasks give the same numbers.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def time_flags(ts: str | Column) -> list[Column]:
    """Day-part and week flags of a timestamp as 0/1 doubles.

    Morning is [6, 12), afternoon [12, 18), evening [18, 24); hours 0 to 5 set
    no day-part flag.  Saturday and Sunday are the weekend.
    """
    h = F.hour(col(ts))
    weekend = F.weekday(col(ts)) >= 5
    as_d = lambda cond: F.when(cond, 1.0).otherwise(0.0)
    return [
        as_d((h >= 6) & (h < 12)).alias("is_morning"),
        as_d((h >= 12) & (h < 18)).alias("is_afternoon"),
        as_d(h >= 18).alias("is_evening"),
        as_d(weekend).alias("is_weekend"),
        as_d(~weekend).alias("is_weekday"),
    ]


def mean_rounded(c: str | Column, places: int = 2) -> Column:
    """Mean rounded half up to ``places``, summed in decimal so that halves are exact.

    A double running sum can land just below a half (5.975 as 5.97499...)
    and round the wrong way; decimal sums of the stored values do not.
    """
    return F.round(F.avg(col(c).cast("decimal(24,8)")), places).cast("double")
