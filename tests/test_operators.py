"""Operators and jobs without a SQL statement of their result, checked against plain
Python over the same rows, and laws the operators must keep."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from layerflow.jobs import people, schemas, snapshots
from layerflow.operators.diff import diff_rows, fill_blanks, schema_diff
from layerflow.operators.intervals import overlapping_pairs
from layerflow.plans.layers import LayerSet, standard_steps
from layerflow.plans.pipeline import UnknownStep, run
from layerflow.sources import read_input

SCALES = ["sf0.01", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


# Unicode white space as Java's \p{IsWhite_Space} defines it.
_WHITE = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


def py_norm(name):
    s = unicodedata.normalize("NFC", name)
    out, space = [], False
    for ch in s:
        if ch in _WHITE:
            space = True
            continue
        if space:
            out.append(" ")
            space = False
        out.append(ch)
    if space:
        out.append(" ")
    return "".join(out).strip(" ").lower().replace("\u03c2", "\u03c3")


@pytest.mark.parametrize("scale", SCALES)
def test_name_variants_match_python(spark, scale):
    raw = read_input(spark, folder(scale), "raw_people").select("name").collect()
    counts = Counter(r["name"] for r in raw if r["name"] is not None)
    norms = {n: py_norm(n) for n in counts}
    variants = Counter(v for v in norms.values())
    want = {(n, norms[n], c, variants[norms[n]]) for n, c in counts.items() if norms[n] != ""}
    got = {tuple(r) for r in people.name_variants(spark, folder(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_top_names_match_python(spark, scale, k=20):
    raw = [r["name"] for r in read_input(spark, folder(scale), "raw_people").select("name").collect()]
    total = len(raw)
    counts = Counter(py_norm(n) for n in raw if n is not None)
    counts.pop("", None)
    ordered = sorted(counts.values(), reverse=True)
    threshold = ordered[min(k, len(ordered)) - 1]
    want = {}
    for norm, c in counts.items():
        if c >= threshold:
            want[norm] = (c, 1 + sum(1 for v in counts.values() if v > c))
    got = {r["norm_name"]: (r["n_rows"], r["rank"]) for r in people.top_names(spark, folder(scale), k).collect()}
    assert got == want
    shares = {r["norm_name"]: r["share"] for r in people.top_names(spark, folder(scale), k).collect()}
    assert all(abs(shares[n] - want[n][0] / total) < 1e-12 for n in want)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_names_within_bounds(spark, scale):
    raw = read_input(spark, folder(scale), "raw_people").select("batch_id", "name").collect()
    exact = defaultdict(set)
    for r in raw:
        exact[r["batch_id"]]
        if r["name"] is not None:
            exact[r["batch_id"]].add(r["name"])
    got = {r["batch_id"]: r["approx_names"] for r in people.approx_distinct_names_per_batch(spark, folder(scale)).collect()}
    assert set(got) == set(exact)
    errors = []
    for b, names in exact.items():
        n = len(names)
        if n <= 100:
            assert got[b] == n
        else:
            errors.append(abs(got[b] - n) / n)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_column_profile_within_bounds(spark, scale):
    got = {(r["table_name"], r["column_name"]): r for r in people.approx_column_profile(spark, folder(scale)).collect()}
    for table in ("raw_people", "enriched_people", "people_snapshots"):
        rows = read_input(spark, folder(scale), table).collect()
        for col in rows[0].asDict() if rows else []:
            values = [r[col] for r in rows]
            distinct = len({v for v in values if v is not None})
            g = got[(table, col)]
            assert g["n_rows"] == len(rows) and g["n_null"] == sum(v is None for v in values)
            if distinct <= 100:
                assert g["approx_distinct"] == distinct, (table, col)
            else:
                assert abs(g["approx_distinct"] - distinct) <= 0.05 * distinct, (table, col)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_hot_names_and_quantiles(spark, scale):
    raw = [tuple(r) for r in read_input(spark, folder(scale), "raw_people").select("name", "age", "country_code").collect()]
    total = len(raw)
    counts = Counter(n for n, _, _ in raw if n is not None)
    got = {r["name"]: r["share_est"] for r in people.approx_hot_names(spark, folder(scale)).collect()}
    for n, c in counts.items():
        if c / total >= 0.01:
            assert abs(got[n] - c / total) <= 0.002
    assert all(counts[n] / total >= 0.005 for n in got)
    ages = defaultdict(list)
    for _, a, cc in raw:
        if a is not None and 0 <= a <= 130:
            ages[cc].append(a)
    for r in people.approx_age_quantiles(spark, folder(scale)).collect():
        xs = sorted(ages[r["country_code"]])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["age_q"])
        hi = sum(1 for x in xs if x <= r["age_q"])
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = people.sample_raw_rows(spark, sf001, fraction=0.05, seed=7)
    b = people.sample_raw_rows(spark, sf001, fraction=0.05, seed=7)
    n = read_input(spark, sf001, "raw_people").count()
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(len(rows_a) - 0.05 * n) <= 4 * sd


def _text(v):
    return v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else str(v)


@pytest.mark.parametrize("scale", SCALES)
def test_column_profile_matches_python(spark, scale):
    rows = read_input(spark, folder(scale), "raw_people").collect()
    got = {r["column_name"]: r for r in people.column_profile(spark, folder(scale)).collect()}
    for col in rows[0].asDict():
        values = [r[col] for r in rows if r[col] is not None]
        g = got[col]
        assert g["n_rows"] == len(rows) and g["n_null"] == len(rows) - len(values)
        assert g["n_distinct"] == len(set(values))
        assert g["min_value"] == _text(min(values)) and g["max_value"] == _text(max(values))


@pytest.mark.parametrize("scale", SCALES)
def test_enriched_stamps_match_python(spark, scale):
    import re

    rows = [r["date"] for r in read_input(spark, folder(scale), "enriched_people").select("date").collect()]
    got = {r["date"]: r for r in people.enriched_stamp_check(spark, folder(scale)).collect()}
    for text, n in Counter(rows).items():
        valid = bool(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", text))
        parsed = None
        if valid:
            try:
                parsed = datetime.fromisoformat(text)
            except ValueError:
                valid = False
        assert got[text]["n_rows"] == n and got[text]["valid"] == valid and got[text]["run_time"] == parsed


def _py_verdict(batch, declared):
    if declared is None:
        return "unknown_table", ""
    names = [c["name"] for c in batch]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        return "duplicate_column", ",".join(dup)
    if not batch:
        return "empty", ""
    btypes = {c["name"]: c["type"] for c in batch}
    dnames = [c["name"] for c in declared]
    dropped = sorted(n for n in dnames if n not in btypes)
    if dropped:
        return "dropped", ",".join(dropped)
    retyped = sorted(c["name"] for c in declared if btypes[c["name"]] != c["type"])
    if retyped:
        return "retyped", ",".join(retyped)
    added = sorted(n for n in names if n not in dnames)
    if added:
        return "evolve", ",".join(added)
    return "accept", ""


@pytest.mark.parametrize("scale", SCALES)
def test_batch_checks_and_fold_match_python(spark, scale):
    specs = {r["table_name"]: r["columns"] for r in read_input(spark, folder(scale), "table_specs").collect()}
    batches = sorted(read_input(spark, folder(scale), "batch_schemas").collect(), key=lambda r: (r["arrived_at"], r["batch_id"]))
    got = {r["batch_id"]: (r["verdict"], r["detail"]) for r in schemas.check_batch_schemas(spark, folder(scale)).collect()}
    assert got == {b["batch_id"]: _py_verdict(b["columns"], specs.get(b["table_name"])) for b in batches}
    current = {t: [(c["name"], c["type"], c["nullable"], None) for c in cols] for t, cols in specs.items()}
    for b in batches:
        t = b["table_name"]
        if t not in current:
            continue
        decl = [{"name": n, "type": ty} for n, ty, _, _ in current[t]]
        if _py_verdict(b["columns"], decl)[0] == "evolve":
            have = {n for n, *_ in current[t]}
            current[t] += [(c["name"], c["type"], True, b["batch_id"]) for c in b["columns"] if c["name"] not in have]
    want = {(t, i + 1, *c) for t, cols in current.items() for i, c in enumerate(cols)}
    got_fold = {tuple(r) for r in schemas.evolve_table_schema(spark, folder(scale)).collect()}
    assert got_fold == want


def test_schema_diff_cases(spark):
    base = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType(), False)])
    reordered = T.StructType([T.StructField("age", T.IntegerType(), True), T.StructField("name", T.StringType())])
    assert schema_diff(spark, base, reordered).count() == 0
    renamed = T.StructType([T.StructField("name", T.StringType()), T.StructField("Age", T.IntegerType())])
    assert {tuple(r) for r in schema_diff(spark, base, renamed).collect()} == {
        ("age", "int", "", ""), ("", "", "Age", "int")
    }
    nested = T.StructType([T.StructField("s", T.StructType([T.StructField("a", T.IntegerType())]))])
    nested2 = T.StructType([T.StructField("s", T.StructType([T.StructField("a", T.LongType())]))])
    assert schema_diff(spark, nested, nested2).count() == 1


def test_row_diff_laws(spark):
    left = spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, None, 5), (2, 1, "b", 1), (3, 1, "c", 2)], "k1 int, k2 int, s string, n int"
    )
    right = spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, "x", 5), (2, 1, "b", 1), (4, 1, "d", 3)], "k1 int, k2 int, s string, n int"
    )
    d = diff_rows(left, right, ["k1", "k2"], ["s", "n"])
    assert {tuple(r) for r in d.collect()} == {(1, 2, None, "x", 5, 5), (3, 1, "c", None, 2, None), (4, 1, None, "d", None, 3)}
    mirrored = diff_rows(right, left, ["k1", "k2"], ["s", "n"]).select("k1", "k2", "right_s", "left_s", "right_n", "left_n")
    assert {tuple(r) for r in mirrored.collect()} == {tuple(r) for r in d.collect()}
    assert diff_rows(left, left, ["k1", "k2"], ["s", "n"]).count() == 0
    assert diff_rows(left, left.limit(0), ["k1", "k2"], ["s", "n"]).count() == 4
    blank = fill_blanks(d).where("k1 = 3").first()
    assert blank["right_s"] == "" and blank["right_n"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_apply_snapshot_changes_ends_at_last_snapshot(spark, scale):
    got = snapshots.apply_snapshot_changes(spark, folder(scale))
    snaps = read_input(spark, folder(scale), "people_snapshots")
    last = snaps.select(F.max("snapshot_date")).first()[0]
    want = snapshots.representatives(snaps.where(F.col("snapshot_date") == last)).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_merge_is_idempotent(spark, sf001):
    from layerflow.operators.snapshots import merge_changes, snapshot_changes

    snaps = read_input(spark, sf001, "people_snapshots")
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    cols = ["person_id", "name", "age", "gender", "country_code", "updated_at", "snapshot_date"]
    reps = snapshots.representatives(snaps)
    current = reps.where(F.col("snapshot_date") == days[0]).select(*cols)
    upserts = reps.where(F.col("snapshot_date") == days[1]).select(*cols)
    removed = snapshot_changes(snaps).where((F.col("snapshot_date") == days[1]) & (F.col("change") == "removed"))
    once = merge_changes(current, upserts, removed)
    twice = merge_changes(once, upserts, removed)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == upserts.count()


def test_overlaps_match_brute_force(spark):
    base = datetime(2026, 1, 1)
    rows = []
    import random

    rng = random.Random(5)
    for i in range(300):
        s = base + timedelta(minutes=rng.randrange(0, 20000))
        e = None if rng.random() < 0.05 else s + timedelta(minutes=rng.randrange(-5, 600))
        rows.append((i, rng.choice(["a", "b"]), s, e))
    df = spark.createDataFrame(rows, "run_id long, job_name string, started_at timestamp, ended_at timestamp")
    far = datetime(9999, 1, 1)
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1]:
                ae, be = a[3] or far, b[3] or far
                if a[2] < ae and b[2] < be and a[2] < be and b[2] < ae:
                    want.add((a[0], b[0], a[1]))
    for width in (None, 60_000_000, 3_600_000_000 * 24 * 30):
        got = {tuple(r) for r in overlapping_pairs(df, "run_id", "job_name", "started_at", "ended_at", width).collect()}
        assert got == want


def test_pipeline_dry_run_and_unknown_step(spark, sf0001):
    from layerflow.storage import scratch_dir
    import uuid

    layers = LayerSet.under(scratch_dir(spark, "test-pipeline"), f"_{uuid.uuid4().hex[:8]}")
    from layerflow.tables import provision
    from layerflow.sinks import append

    provision(spark, layers.specs())
    append(spark.createDataFrame([("a", 1), ("a", 1)], "name string, age int"), layers.raw)
    steps = standard_steps(layers)
    preview = run(spark, steps, dry_run=True)
    assert sorted(map(tuple, preview[-1].batch.collect())) == [("a", "male"), ("a", "male")]
    assert spark.table(layers.enriched.qualified_name).count() == 0
    assert spark.table(layers.gold.qualified_name).count() == 0
    with pytest.raises(UnknownStep):
        run(spark, steps, only=["enrich", "publish"])
    run(spark, steps)
    run(spark, steps)
    assert spark.table(layers.enriched.qualified_name).count() == 4
    assert spark.table(layers.gold.qualified_name).count() == 6


def test_multiset_diff_counts_copies(spark):
    from layerflow.jobs.layers import multiset_diff

    left = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, None), (2, "b"), (3, "x")], "k int, v string")
    got = {tuple(r) for r in multiset_diff(left, right).collect()}
    assert got == {(1, None, "left", 1), (3, "c", "left", 1), (3, "x", "right", 1)}
    assert multiset_diff(left, left).count() == 0


def test_quarantine_split_sends_valid_rows_downstream(spark, sf001):
    import uuid

    from layerflow.jobs.people import classify_raw, quarantine_split, quarantine_table
    from layerflow.storage import scratch_dir

    root, suffix = scratch_dir(spark, "test-quarantine"), f"_{uuid.uuid4().hex[:8]}"
    layers = LayerSet.under(root, suffix)
    raw = read_input(spark, sf001, "raw_people")
    quarantine_split(raw, layers.enriched, quarantine_table(root, suffix))
    reasons = Counter(r["reason"] for r in classify_raw(raw).select("reason").collect())
    enriched = spark.table(layers.enriched.qualified_name)
    assert enriched.count() == reasons[None]
    assert enriched.where("date <> '2024-12-12 15:16:07.777000'").count() == 0
    stored = Counter(r["reason"] for r in spark.table(quarantine_table(root, suffix).qualified_name).collect())
    assert stored == {k: v for k, v in reasons.items() if k is not None}


@pytest.mark.parametrize("scale", SCALES)
def test_schema_diff_and_drift_history_match_python(spark, scale):
    from datetime import timezone

    specs = {r["table_name"]: r["columns"] for r in read_input(spark, folder(scale), "table_specs").collect()}
    batches = read_input(spark, folder(scale), "batch_schemas").collect()
    declared = specs["raw_people"]
    want = Counter()
    for b in batches:
        if b["table_name"] != "raw_people":
            continue
        names = {c["name"] for c in b["columns"]}
        dtypes = {c["name"]: c["type"] for c in declared}
        for d in declared:
            if d["name"] not in names:
                want[(b["batch_id"], d["name"], d["type"], "", "")] += 1
        for c in b["columns"]:
            if c["name"] not in dtypes:
                want[(b["batch_id"], "", "", c["name"], c["type"])] += 1
            elif dtypes[c["name"]] != c["type"]:
                want[(b["batch_id"], c["name"], dtypes[c["name"]], c["name"], c["type"])] += 1
    got = Counter(tuple(r) for r in schemas.schema_diff(spark, folder(scale)).collect())
    assert got == want

    drift = Counter()
    for b in batches:
        day = b["arrived_at"].replace(tzinfo=timezone.utc).date() if b["arrived_at"].tzinfo is None else b["arrived_at"].astimezone(timezone.utc).date()
        drift[(b["table_name"], day, _py_verdict(b["columns"], specs.get(b["table_name"]))[0])] += 1
    got_drift = {(r["table_name"], r["day"], r["verdict"]): r["n_batches"]
                 for r in schemas.schema_drift_history(spark, folder(scale)).collect()}
    assert got_drift == dict(drift)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_enriched_per_person_matches_python(spark, scale):
    import re

    def parsed(text):
        if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    want = {}
    for r in read_input(spark, folder(scale), "enriched_people").collect():
        stamp_time = parsed(r["date"])
        if r["name"] is None or r["age"] is None or stamp_time is None:
            continue
        last, n = want.get((r["name"], r["age"]), (stamp_time, 0))
        want[(r["name"], r["age"])] = (max(last, stamp_time), n + 1)
    got = {(r["name"], r["age"]): (r["last_run"], r["n_copies"])
           for r in people.latest_enriched_per_person(spark, folder(scale)).collect()}
    assert got == want


def test_runs_without_an_end_in_sight_overlap_all_later_ones(spark):
    base = datetime(2026, 1, 1)
    rows = [(i, "a", base + timedelta(minutes=i), base + timedelta(minutes=i, seconds=30)) for i in range(2000)]
    rows.append((5000, "a", base, datetime(9999, 12, 31)))
    df = spark.createDataFrame(rows, "run_id long, job_name string, started_at timestamp, ended_at timestamp")
    pairs = overlapping_pairs(df, "run_id", "job_name", "started_at", "ended_at").collect()
    assert sorted((r[0], r[1]) for r in pairs) == [(i, 5000) for i in range(2000)]


def test_stamps_are_utc_in_a_zone_with_daylight_saving(spark):
    from layerflow.functions.stamps import parse_stamp_utc, utc_text

    stamps = ["2026-03-29 01:30:00.000001", "2026-03-29 02:30:00.5", "2026-10-25 00:30:00", "2026-10-25 01:30:00"]
    df = spark.createDataFrame([(x,) for x in [*stamps, "2026-02-30 00:00:00", "2026-01-01 00:00:00\n", None]], "stamp string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = [r[0] for r in df.select(utc_text(parse_stamp_utc(F.col("stamp")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(x if "." in x else x + ".").ljust(26, "0") for x in stamps] + [None] * 3
