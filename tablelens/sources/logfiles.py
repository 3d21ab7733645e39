"""``accesslog``: web server access logs as a format of their own, in batch and as a stream.

    register_log_format(spark)
    spark.read.format("accesslog").load("/logs")
    spark.readStream.format("accesslog").load("/logs")

Every file below the folder is read; large ones are cut into ranges of whole lines for several tasks. A
stream picks up files in the order of their modification time, so a file must appear in the folder complete
and with its current time. Folders may be local or in any store that Arrow's file systems reach.
"""

from __future__ import annotations

import datetime as dt
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tablelens.functions.accesslog import LINE_PATTERN
from tablelens.session import ship_package

SPLIT_BYTES = 32 << 20

_LINE = re.compile(LINE_PATTERN, re.ASCII)
_TIME = re.compile(r"\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}", re.ASCII)


def parse_line(line: str) -> tuple | None:
    """(ip, ts, method, url, protocol, status, size) of a valid log line, else None."""
    match = _LINE.match(line)
    if not match or not _TIME.fullmatch(match[2]):
        return None
    try:
        at = dt.datetime.strptime(match[2], "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:  # not a real date
        return None
    status, size = int(match[6]), 0 if match[7] == "-" else int(match[7])
    return None if status >= 1 << 31 or size >= 1 << 63 else (match[1], at, *match.group(3, 4, 5), status, size)


@dataclass
class LogRanges(InputPartition):
    """What one task reads: (path, name, start, end) for the lines of each file that begin from ``start``
    up to ``end``."""
    ranges: list[tuple]


class _Files:
    def __init__(self, options: dict):
        if not options.get("path"):
            raise ValueError("name the folder of the log files: load(path)")
        self.path, self.split = options["path"], int(options.get("splitBytes", SPLIT_BYTES))

    def listed(self) -> list[tuple]:
        """(modification time, path, name below the folder, bytes) of all files."""
        from pyarrow.fs import FileSelector, FileType

        files, root = self._open()
        found = files.get_file_info(FileSelector(root, recursive=True))
        return sorted((f.mtime_ns or 0, f.path, f.path[len(root):].lstrip("/"), f.size) for f in found
                      if f.type == FileType.File and not f.base_name.startswith((".", "_")))

    def _open(self):
        from pyarrow.fs import FileSystem

        files, root = FileSystem.from_uri(self.path)
        return files, root.rstrip("/")

    def tasks(self, files: list[tuple]) -> list[LogRanges]:
        """Ranges of ``split`` bytes at most; small files are read together."""
        tasks, room = [], 0
        for _, path, name, size in files:
            for start in range(0, size, self.split):
                end = min(start + self.split, size)
                if end - start > room:
                    tasks.append(LogRanges([]))
                    room = self.split
                tasks[-1].ranges.append((path, name, start, end))
                room -= end - start + self.split // 1000  # opening a file takes time too
        return tasks

    def read(self, part: LogRanges) -> Iterator[tuple]:
        files, _ = self._open()
        for path, name, start, end in part.ranges:
            with files.open_input_file(path) as file:
                lines = io.BufferedReader(file, 1 << 20)
                if start:  # a line that began before belongs to the range before
                    lines.seek(start - 1)
                    lines.readline()
                while lines.tell() < end and (line := lines.readline()):
                    if parsed := parse_line(line.decode("utf-8", "replace").rstrip("\r\n")):
                        yield name, *parsed


class _BatchReader(_Files, DataSourceReader):
    def partitions(self) -> list[LogRanges]:
        return self.tasks(self.listed()) or [LogRanges([])]


class _StreamReader(_Files, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"modified": -1, "path": ""}

    def latestOffset(self) -> dict:
        files = self.listed()
        return {"modified": files[-1][0], "path": files[-1][1]} if files else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[LogRanges]:
        since, until = (start["modified"], start["path"]), (end["modified"], end["path"])
        return self.tasks([f for f in self.listed() if since < f[:2] <= until])


class AccessLogSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "accesslog"

    def schema(self) -> str:
        return "source_file string, ip string, ts timestamp, method string, url string, protocol string, status int, size bigint"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def register_log_format(spark: SparkSession) -> None:
    """Make the format ``accesslog`` known to this session."""
    ship_package(spark)
    spark.dataSource.register(AccessLogSource)
