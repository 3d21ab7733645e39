"""``hourly_grid``: a table function for SQL that turns an uneven time series into an hourly one.

    SELECT * FROM hourly_grid(TABLE(readings), 'sensor_id', 'read_at', 'temperature')

The result has the three named columns and ``filled``. Spark asks the function for its columns and for the
partitioning it needs, so every series arrives as a whole and in order, and one hour of it is held at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

from tablelens.session import ship_package

_HOUR = dt.timedelta(hours=1)


@udtf
class HourlyGrid:
    """Arguments: a table and the names of its series, time and value columns.

    A row belongs to the full UTC hour nearest to its time, half past to the later one. An hour has the mean
    of its values; hours in between without any lie on a straight line between their neighbours and are
    ``filled``. Rows without series, time or value are left out."""

    @staticmethod
    def analyze(table: AnalyzeArgument, series: AnalyzeArgument, time: AnalyzeArgument, value: AnalyzeArgument) -> AnalyzeResult:
        if not table.isTable:
            raise ValueError("the first argument must be a table, as in TABLE(name)")
        known = {f.name: f.dataType for f in table.dataType.fields}
        for name in (series.value, time.value, value.value):
            if name not in known:
                raise ValueError(f"the table has no column {name!r}")
        if not isinstance(known[time.value], T.TimestampType):
            raise ValueError(f"{time.value!r} must be a timestamp")
        columns = [(series.value, known[series.value]), (time.value, T.TimestampType()), (value.value, T.DoubleType()), ("filled", T.BooleanType())]
        return AnalyzeResult(T.StructType([T.StructField(*c) for c in columns]), partitionBy=[PartitioningColumn(f"`{series.value}`")],
                             orderBy=[OrderingColumn(f"`{time.value}`")])

    def __init__(self) -> None:
        self.series = self.hour = self.last = None  # the open hour, and the one before it with its mean
        self.total, self.n = 0.0, 0

    def eval(self, row, series: str, time: str, value: str) -> Iterator[tuple]:
        if row[series] is None or row[time] is None or row[value] is None:
            return
        moved = row[time].astimezone(dt.timezone.utc) + _HOUR / 2
        hour = moved.replace(minute=0, second=0, microsecond=0)
        if self.hour is not None and hour != self.hour:
            yield from self._close()
        self.series, self.hour = row[series], hour
        self.total, self.n = self.total + float(row[value]), self.n + 1

    def terminate(self) -> Iterator[tuple]:
        if self.hour is not None:
            yield from self._close()

    def _close(self) -> Iterator[tuple]:
        mean = self.total / self.n
        if self.last:
            since, before = self.last
            steps = (self.hour - since) // _HOUR
            for i in range(1, steps):
                yield self.series, since + i * _HOUR, before + (mean - before) * i / steps, True
        yield self.series, self.hour, mean, False
        self.last, self.total, self.n = (self.hour, mean), 0.0, 0


def register_grids(spark: SparkSession) -> None:
    """Make ``hourly_grid`` known to SQL statements of this session."""
    ship_package(spark)
    spark.udtf.register("hourly_grid", HourlyGrid)
