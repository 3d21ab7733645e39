"""Access log files read by format name. All log lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tablelens.functions.accesslog import parse_access_log
from tablelens.sources.logfiles import parse_line, register_log_format

GOOD = '10.1.2.3 - - [05/Mar/2025:10:00:00 +0230] "GET /a?b=Ü HTTP/1.1" 200 {size} "-" "agent"'
LINES = [GOOD.format(size=5), GOOD.format(size="-"), "", "junk", GOOD.replace("05/Mar", "31/Feb").format(size=1), GOOD.replace(" HTTP/1.1", "").format(size=7),
         GOOD.replace("200", "99999999999").format(size=7), "::1" + GOOD.format(size=5), GOOD.format(size=9) + " more"]


def test_lines_parse_as_in_columns(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    want = [(r.ip, r.method, r.url, r.protocol, r.status, r.size) for r in parse_access_log(df).where("valid").collect()]
    found = [p for p in map(parse_line, LINES) if p]
    assert [(p[0], *p[2:]) for p in found] == want and found[0][1].timestamp() == 1741159800


@pytest.mark.parametrize("split", [1, 100, 1 << 20])
def test_files_are_read_in_ranges_of_whole_lines(spark, tmp_path, split):
    register_log_format(spark)
    os.makedirs(tmp_path / "logs" / "server")
    (tmp_path / "logs" / "server" / "one.log").write_text("\n".join(LINES), encoding="utf-8")
    (tmp_path / "logs" / "empty").write_text("")
    got = spark.read.format("accesslog").option("splitBytes", split).load(str(tmp_path / "logs")).collect()
    assert sorted(r.size for r in got) == [0, 5, 7, 9] and {r.source_file for r in got} == {"server/one.log"}


def test_stream_reads_each_file_once(spark, tmp_path):
    register_log_format(spark)
    logs, table = tmp_path / "logs", str(tmp_path / "table")
    logs.mkdir()
    for number, name in enumerate("ba"):
        (logs / name).write_text(LINES[0] + "\n" + LINES[1], encoding="utf-8")
        os.utime(logs / name, ns=(number, number))
        (spark.readStream.format("accesslog").load(str(logs)).writeStream.option("path", table)
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        assert spark.read.parquet(table).count() == 2 * (number + 1)
