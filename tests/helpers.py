"""Small builders for test inputs."""

from __future__ import annotations

import datetime
from decimal import Decimal

from arledger.schemas import LINE_SCHEMA

BASE_TIME = datetime.datetime(2015, 3, 1, 12, 0, 0)


def line_rows(lines_by_file: dict[str, list[str]], start_id: int = 1, minutes_apart: int = 60):
    """Line-table rows for files given as lists of raw lines, files landing an hour apart."""
    rows = []
    line_id = start_id
    for f_index, (file_name, lines) in enumerate(lines_by_file.items()):
        landed = BASE_TIME + datetime.timedelta(minutes=minutes_apart * f_index)
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, file_name, no, text, landed + datetime.timedelta(seconds=no)))
            line_id += 1
    return rows


def line_frame(spark, lines_by_file: dict[str, list[str]], start_id: int = 1):
    return spark.createDataFrame(line_rows(lines_by_file, start_id), LINE_SCHEMA)


def counted_reads(rows):
    """The same rows, and a counter of how many have been read in all."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def d(text: str) -> Decimal:
    return Decimal(text)
