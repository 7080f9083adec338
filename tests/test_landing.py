"""Landing parse checked against a plain-Python parser of the same rules."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from layerflow.tables import forget

_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
_WHOLE = re.compile(r"^[+-]?[0-9]+$")
_CSV_FIELD = r'"(?:[^"]|"")*"|[^,"][^,]*|'
_CSV_LINE = re.compile(rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*$")


def _csv_fields(line):
    if not _CSV_LINE.match(line):
        return None
    out, i = [], 0
    while True:
        if line.startswith('"', i):
            j = i + 1
            buf = []
            while True:
                k = line.index('"', j)
                if line.startswith('""', k):
                    buf.append(line[j:k] + '"')
                    j = k + 2
                else:
                    buf.append(line[j:k])
                    i = k + 1
                    break
            out.append("".join(buf))
        else:
            k = line.find(",", i)
            k = len(line) if k < 0 else k
            out.append(line[i:k] or None)
            i = k
        if i >= len(line):
            return out
        i += 1
        if i == len(line):
            out.append(None)
            return out


def _instant(text):
    if text is None:
        return None, True
    if not _INSTANT.match(text):
        return None, False
    t = text.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = datetime.fromisoformat(t).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None, False
    return v, True


def _age(text):
    if text is None:
        return None, True
    if not _WHOLE.match(text):
        return None, False
    v = int(text)
    return (v, True) if -(2**31) <= v < 2**31 else (None, False)


def parse_file(path, content):
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    pieces = text.split("\n")
    if pieces[-1] == "":
        pieces = pieces[:-1]
    kind = path.rsplit(".", 1)[-1] if "." in path.rsplit("/", 1)[-1] else ""
    good, bad = [], []
    for no, raw in enumerate(pieces, start=1):
        line = raw[:-1] if raw.endswith("\r") else raw
        if kind == "csv" and no == 1:
            continue
        name = age_t = country = rec_t = None
        reason = None
        if kind == "csv":
            f = _csv_fields(line)
            if f is None or len(f) != 4:
                reason = "field_count"
            else:
                name, age_t, country, rec_t = f
        elif kind == "txt":
            f = line.split("\t")
            if len(f) != 2:
                reason = "field_count"
            else:
                name, age_t = (x if x != "" else None for x in f)
        elif kind == "json":
            try:
                obj = json.loads(line)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                reason = "bad_json"
            else:
                def text(k):
                    v = obj.get(k)
                    if v is None or isinstance(v, str):
                        return v
                    if isinstance(v, bool):
                        return "true" if v else "false"
                    return json.dumps(v)
                name, age_t, country, rec_t = text("name"), text("age"), text("country_code"), text("recorded_at")
        age, age_ok = _age(age_t)
        rec, rec_ok = _instant(rec_t)
        if reason is None:
            if not age_ok:
                reason = "bad_age"
            elif not rec_ok:
                reason = "bad_recorded_at"
            elif name is None:
                reason = "null_name"
            elif age_t is None:
                reason = "null_age"
        if reason is None:
            good.append((path, no, name, age, country, rec))
        else:
            bad.append((path, no, line, reason))
    return good, bad


def _ingress(tmp_path):
    # Made-up landing files for the test, laid out as ingress/people/<source>/<day>/<file>.
    files = {
        "people/crm/2026-01-05/a.csv": "name,age,country_code,recorded_at\r\nAnn,7,DE,2026-01-05T10:00:00Z\r\nBo,x,SE,\r\n",
        "people/web/2026-01-06/b.json": '{"name": "Cy", "age": 30}\n{"name": "Di"\n',
        "people/web/2026-01-06/c.txt": "Ed\t40\n\t\t\n",
        "people/web/2026-01-07/empty.csv": "",
    }
    for rel, text in files.items():
        path = tmp_path / "ingress" / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    return str(tmp_path / "ingress"), files


def test_landing_stream_loads_new_files_once(spark, tmp_path):
    from layerflow.streaming.jobs import landing_stream, landing_to_raw_stream

    root, _ = _ingress(tmp_path)
    out = tmp_path / "out"
    for _ in range(2):
        queries = landing_to_raw_stream(
            landing_stream(spark, root), str(out / "raw"), str(out / "bad"), str(out / "checkpoint")
        )
        for q in queries:
            q.awaitTermination()
    raw = spark.read.parquet(str(out / "raw"))
    assert sorted((r["name"], r["age"]) for r in raw.collect()) == [("Ann", 7), ("Cy", 30), ("Ed", 40)]
    assert spark.read.parquet(str(out / "bad")).count() == 3
