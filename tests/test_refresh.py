"""Refreshes of the whole lake: totals, repeats, and stops after every step."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from layerflow.jobs import refresh, workspace
from layerflow.jobs.refresh import RefreshedLake
from layerflow.tables import forget

FILES = "path string, modified_at timestamp, length long, content binary"


def _file(name, day, text):
    content = text.encode()
    return (f"ingress/people/crm/{day:%Y-%m-%d}/{name}", day, len(content), bytearray(content))


def _files(spark):
    """Made-up files of two months: re-delivered, empty, and with bad records."""
    january, february = (datetime(2026, m, 3, tzinfo=timezone.utc) for m in (1, 2))
    rows = [
        _file("a.txt", january, "Ada\t36\nBob\tx\n"), _file("b.txt", january, "Ada\t36\nBob\tx\n"), _file("c.txt", january, ""),
        _file("d.txt", february, "Cleo\t20\nDan\t30\n\t5\n"), _file("e.txt", datetime(2026, 3, 1, tzinfo=timezone.utc), "only bad\n"),
    ]
    return spark.createDataFrame(rows, FILES)


def _lake(spark):
    return RefreshedLake.under(*workspace(spark, "test-refresh"))


def _names(spark, lake):
    return [Counter(r["name"] for r in spark.table(x.qualified_name).collect()) for x in (lake.raw, lake.enriched, lake.gold)]


WANTED = [("2026-01-01", 3, 2, 2, 2), ("2026-02-01", 1, 2, 1, 4), ("2026-03-01", 1, 0, 1, 4)]


def test_refreshes_by_month_and_their_repetition(spark):
    lake = _lake(spark)
    first = sorted((str(r[0]), *r[1:]) for r in refresh.refresh_by_month(spark, _files(spark), lake).collect())
    assert first == WANTED
    stamps = spark.table(lake.enriched.qualified_name).collect()
    for spec in (lake.raw, lake.quarantine, lake.enriched, lake.gold, lake.commits):
        forget(spark, spec)  # as in a new session
    again = refresh.refresh_by_month(spark, _files(spark), lake).collect()
    assert sorted((str(r[0]), *r[1:]) for r in again) == WANTED
    assert sorted(spark.table(lake.enriched.qualified_name).collect()) == sorted(stamps)
    assert _names(spark, lake) == [Counter({"Ada": 2, "Cleo": 1, "Dan": 1})] * 3


@pytest.mark.parametrize("steps", range(6))
def test_a_refresh_stopped_after_any_step_can_be_run_again(spark, monkeypatch, steps):
    """Five writes make a refresh: four partitions and the commit record."""
    lake, left = _lake(spark), [steps]

    class Killed(BaseException):
        pass

    def stopping(write):
        def run(*args, **kwargs):
            if not left[0]:
                raise Killed
            left[0] -= 1
            write(*args, **kwargs)
        return run

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "replace_partition", stopping(refresh.replace_partition))
        patch.setattr(refresh, "append", stopping(refresh.append))
        try:
            refresh.refresh(spark, _files(spark).where("month(modified_at) = 1"), lake, "2026-01-01")
            assert steps == 5
        except Killed:
            assert steps < 5
    finished = refresh.finished_rows(spark, lake, lake.gold).count()
    assert finished == (2 if steps == 5 else 0)
    found = refresh.refresh_by_month(spark, _files(spark), lake).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == WANTED
    assert _names(spark, lake) == [Counter({"Ada": 2, "Cleo": 1, "Dan": 1})] * 3


def test_late_records_replace_only_their_days(spark):
    """Made-up records: one delivered again, one that lands a month late, and one without a recording time."""
    tables = refresh.DailyRecords.under(*workspace(spark, "test-late-days"))
    at = lambda month, day: datetime(2026, month, day, 23, 30, tzinfo=timezone.utc)
    row = lambda rec, name, recorded, landed: (rec, name, 30, "DE", 1, "a.csv", recorded, landed)
    january = [row(1, "Ada", at(1, 1), at(1, 2)), row(2, "Bob", at(1, 2), at(1, 2)), row(1, "Ada B", at(1, 1), at(1, 3)), row(3, "No", None, at(1, 3))]
    february = [row(4, "Cleo", at(1, 1), at(2, 1)), row(5, "Dan", at(2, 1), at(2, 1))]
    merge = lambda rows, name: refresh.merge_late_records(spark, spark.createDataFrame(rows, refresh.RAW_PEOPLE_SCHEMA), tables, name)
    stored = lambda: sorted((str(r.day), r.rec_id, r.name) for r in spark.table(tables.records.qualified_name).collect())
    files = lambda: {str(r[0]): r[1] for r in spark.table(tables.records.qualified_name).select("day", "_metadata.file_path").collect()}
    merge(january, "2026-01")
    assert stored() == [("2026-01-01", 1, "Ada B"), ("2026-01-02", 2, "Bob")]
    before = files()
    for _ in range(2):
        merge(february, "2026-02")
        assert stored() == [("2026-01-01", 1, "Ada B"), ("2026-01-01", 4, "Cleo"), ("2026-01-02", 2, "Bob"), ("2026-02-01", 5, "Dan")]
    assert files()["2026-01-02"] == before["2026-01-02"] and files()["2026-01-01"] != before["2026-01-01"]
    merge([], "2026-03")
    assert spark.table(tables.replaced.qualified_name).count() == 4
