"""Profiles of JSON columns and the hourly table function."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from tablelens.functions.grids import register_grids

TEXTS = ['{"a":[1,2],"B b":{"c":null}}', None, "", '[{"x":true},{"x":"s"}, {"x":"t"}]', " 3.5 ", '{"a":[], "id":2.5}', "{", "null", '{"a":[1,2],"B b":{"c":null}}']


def test_hourly_grid_fills_gaps_on_a_line(spark):
    def at(hour, minute=0):
        return dt.datetime(2025, 3, 30, hour, minute)

    rows = [("a", at(1, 10), 8.0), ("a", at(0, 50), 12.0), ("a", at(3, 30), 16.0), ("b", at(2), 1.0), (None, at(2), 1.0), ("b", None, 1.0), ("b", at(9), None)]
    spark.createDataFrame(rows, "name string, `when` timestamp, level double").createOrReplaceTempView("uneven")
    register_grids(spark)
    got = spark.sql("SELECT * FROM hourly_grid(TABLE(uneven), 'name', 'when', 'level')")
    assert got.columns == ["name", "when", "level", "filled"]
    assert sorted(map(tuple, got.collect())) == [("a", at(1), 10.0, False), ("a", at(2), 12.0, True), ("a", at(3), 14.0, True), ("a", at(4), 16.0, False),
                                                 ("b", at(2), 1.0, False)]
    with pytest.raises(Exception, match="no column"):
        spark.sql("SELECT * FROM hourly_grid(TABLE(uneven), 'name', 'then', 'level')")
