"""Writes: contracts, save modes, evolution, partitions, text round trips and data safety."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow import sinks
from layerflow.contracts import ContractViolation, check_schema
from layerflow.sinks import DataExists, append, overwrite, write, write_path
from layerflow.sources import read_path, read_table
from layerflow.storage import scratch_dir
from layerflow.tables import TableSpec, ensure_table, forget, provision, table_exists

PEOPLE = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("age", T.IntegerType(), False),
])


def _spec(spark, schema=PEOPLE, fmt="parquet", partition_by=()):
    root = scratch_dir(spark, "test-sinks")
    return TableSpec("people", schema, fmt, f"{root}/people", f"t_{uuid.uuid4().hex[:8]}", partition_by)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_matches_by_name_and_keeps_duplicates(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1), ("a", 1)], "name string, age int"), spec)
    append(spark.createDataFrame([(2, "b")], "age int, name string"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1), ("a", 1), ("b", 2)]


def test_append_to_unregistered_files_keeps_them(spark):
    spec = _spec(spark)
    write_path(spark.createDataFrame([("old", 1)], "name string, age int"), spec.location)
    append(spark.createDataFrame([("new", 2)], "name string, age int"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("new", 2), ("old", 1)]


def test_silent_cast_is_refused(spark):
    spec = _spec(spark)
    ensure_table(spark, spec)
    with pytest.raises(ContractViolation) as err:
        append(spark.createDataFrame([("a", 7.9)], "name string, age double"), spec)
    assert err.value.reason == "retyped"
    assert spark.table(spec.qualified_name).count() == 0


def test_new_column_with_forbidden_null_leaves_schema(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    before = spark.table(spec.qualified_name).schema
    with pytest.raises(ContractViolation):
        append(spark.createDataFrame([(None, 2, "x")], "name string, age int, extra string"), spec)
    assert spark.table(spec.qualified_name).schema == before
    assert spark.table(spec.qualified_name).count() == 1


def test_null_in_required_column_writes_nothing(spark):
    spec = _spec(spark)
    batch = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "name string, age int")
    with pytest.raises(ContractViolation):
        append(batch, spec)
    assert spark.table(spec.qualified_name).count() == 0
    append(batch.where(F.col("name").isNotNull()), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("", 2), ("a", 1)]


def test_nullability_inside_arrays_is_ignored():
    a = T.StructType([T.StructField("xs", T.ArrayType(T.IntegerType(), False))])
    b = T.StructType([T.StructField("xs", T.ArrayType(T.IntegerType(), True))])
    assert check_schema(a, b).compatible


def test_evolve_then_reregister_sees_all_columns(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    append(spark.createDataFrame([("b", 2, "SE")], "name string, age int, country string"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1, None), ("b", 2, "SE")]
    forget(spark, spec)
    ensure_table(spark, spec, merge_file_schemas=True)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1, None), ("b", 2, "SE")]


def test_save_modes(spark):
    spec = _spec(spark)
    ensure_table(spark, spec)
    one = spark.createDataFrame([("a", 1)], "name string, age int")
    two = spark.createDataFrame([("b", 2)], "name string, age int")
    assert write(one, spec, "errorifexists")
    with pytest.raises(DataExists):
        write(two, spec, "errorifexists")
    assert not write(two, spec, "ignore")
    write(two, spec, "overwrite")
    assert _rows(spark.table(spec.qualified_name)) == [("b", 2)]
    with pytest.raises(ValueError):
        write(two, spec, "merge")


def test_failed_overwrite_keeps_rows(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    with pytest.raises(ContractViolation):
        overwrite(spark.createDataFrame([(None, 2)], "name string, age int"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1)]


def test_overwrite_from_itself(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1), ("b", 2)], "name string, age int"), spec)
    overwrite(spark.table(spec.qualified_name).where("age > 1"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("b", 2)]


def test_partition_values_keep_type_and_text(spark):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType())])
    spec = _spec(spark, schema, partition_by=("code",))
    append(spark.createDataFrame([("007", 1), (None, 2), ("a b", 3), (" x", 4)], "code string, n int"), spec)
    got = {tuple(r) for r in spark.table(spec.qualified_name).select("code", "n").collect()}
    assert got == {("007", 1), (None, 2), ("a b", 3), (" x", 4)}


def test_partitioned_table_registered_over_files_sees_rows(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("code", T.StringType())])
    spec = _spec(spark, schema, partition_by=("code",))
    write_path(spark.createDataFrame([(1, "a"), (2, "b")], "n int, code string"), spec.location, partition_by=("code",))
    assert ensure_table(spark, spec)
    assert not ensure_table(spark, spec)
    assert spark.table(spec.qualified_name).count() == 2


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_formats_round_trip(spark, fmt):
    # Made-up values for the test: spaces, quotes, commas, newlines, NULL against ''.
    rows = [
        (" lead", 1, datetime(2026, 1, 5, 10, 0, 0, 123456)),
        ('say "hi", twice\nnext', None, datetime(2026, 1, 5, 10, 0, 0)),
        ("", 3, None),
        (None, 4, datetime(2026, 1, 5)),
        ("tab\there Ünï", 5, datetime(2026, 1, 5, 0, 0, 0, 1)),
    ]
    schema = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ])
    spec = _spec(spark, schema, fmt)
    append(spark.createDataFrame(rows, schema), spec)
    back = spark.table(spec.qualified_name)
    assert back.schema["age"].dataType == T.IntegerType()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    again = read_path(spark, spec.location, schema, fmt)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)


def test_provision_is_repeatable_and_refuses_missing_formats(spark):
    root = scratch_dir(spark, "test-provision")
    db = f"t_{uuid.uuid4().hex[:8]}"
    specs = [
        TableSpec("a", PEOPLE, "parquet", f"{root}/a", db),
        TableSpec("A", PEOPLE, "parquet", f"{root}/A2", db),
        TableSpec("d", PEOPLE, "delta", f"{root}/d", db),
        TableSpec("files", PEOPLE, "binaryFile", f"{root}/files", db),
    ]
    first = [status for _, status in provision(spark, specs)]
    assert first[0] == "created" and first[1] == "exists"
    assert first[3] == "refused"
    assert [status for _, status in provision(spark, specs)][:2] == ["exists", "exists"]
    assert table_exists(spark, specs[0])


def test_without_a_lower_case_name_the_first_by_code_point_defines_the_table(spark):
    root, db = scratch_dir(spark, "test-provision"), f"t_{uuid.uuid4().hex[:8]}"
    specs = [TableSpec(n, T.StructType.fromDDL(f"{n[:2]}_column int"), "parquet", f"{root}/{n}", db) for n in ("pEOPLE", "People", "PeoplE")]
    assert [status for _, status in provision(spark, specs)] == ["exists", "exists", "created"]
    assert spark.table(specs[0].qualified_name).columns == ["Pe_column"]


def test_read_table_falls_back_to_path(spark):
    spec = _spec(spark)
    write_path(spark.createDataFrame([("a", 1)], "name string, age int"), spec.location)
    assert _rows(read_table(spark, spec)) == [("a", 1)]


def test_empty_string_in_required_partition_is_refused(spark):
    schema = T.StructType([T.StructField("code", T.StringType(), False), T.StructField("n", T.IntegerType())])
    spec = _spec(spark, schema, partition_by=("code",))
    with pytest.raises(ContractViolation):
        append(spark.createDataFrame([("a", 1), ("", 2)], "code string, n int"), spec)
    assert spark.table(spec.qualified_name).count() == 0
    append(spark.createDataFrame([("a", 1)], "code string, n int"), spec)
    assert spark.table(spec.qualified_name).count() == 1


def test_partition_value_with_slash_and_added_column(spark):
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType())])
    spec = _spec(spark, schema, partition_by=("code",))
    append(spark.createDataFrame([("a/b", 1), ("007", 2)], "code string, n int"), spec)
    append(spark.createDataFrame([("a/b", 3, "x")], "code string, n int, extra string"), spec)
    got = {tuple(r) for r in spark.table(spec.qualified_name).select("code", "n", "extra").collect()}
    assert got == {("a/b", 1, None), ("007", 2, None), ("a/b", 3, "x")}
    assert spark.table(spec.qualified_name).columns[-1] == "code"


def test_stamp_and_constants_edge_cases(spark):
    from datetime import timezone

    from layerflow.operators.transforms import add_constants, stamp

    empty = spark.createDataFrame([], "name string, age int")
    assert stamp(empty, datetime(2026, 1, 1)).count() == 0
    dated = spark.createDataFrame([("a", 1, "old")], "name string, age int, date string")
    row = stamp(dated, datetime(2026, 1, 1, 12, 0, 0, tzinfo=timezone.utc)).first()
    assert row["date"] == "2026-01-01 12:00:00.000000" and len(row) == 3
    same = spark.createDataFrame([("a", 1)] * 100, "name string, age int")
    out = add_constants(stamp(same, datetime(2026, 1, 1)), {"gender": "male", "revision": 1})
    assert out.count() == 100 and out.distinct().count() == 1
    assert dict(out.dtypes)["revision"] == "int"


def test_delta_tables_when_the_connector_is_installed(spark):
    from layerflow.tables import format_is_writable

    if not format_is_writable(spark, "delta"):
        pytest.skip("no Delta Lake connector in this session")
    spec = _spec(spark, fmt="delta")
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    append(spark.createDataFrame([("b", 2, "SE")], "name string, age int, country string"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1, None), ("b", 2, "SE")]
    with pytest.raises(ContractViolation):
        append(spark.createDataFrame([(None, 3, "SE")], "name string, age int, country string"), spec)


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_write_path_round_trip_and_refusal(spark, fmt):
    from pyspark.errors import AnalysisException

    # Made-up rows for the test: spaces, quotes, a line break, NULL against ''.
    rows = [(" a", 1), ('b "q"\nc', None), ("", 3), (None, 4)]
    df = spark.createDataFrame(rows, "name string, age int")
    path = f"{scratch_dir(spark, 'test-write-path')}/people"
    write_path(df, path, fmt)
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    assert sorted(map(tuple, read_path(spark, path, schema, fmt).collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(AnalysisException):
        write_path(df, path, fmt)
    assert read_path(spark, path, schema, fmt).count() == len(rows)


def test_overwrite_that_cannot_take_its_place_keeps_rows(spark, monkeypatch):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    rename = sinks._rename

    def failing(session, source, target):
        if ".staged-" in source:
            raise OSError("storage is away")
        rename(session, source, target)

    monkeypatch.setattr(sinks, "_rename", failing)
    with pytest.raises(OSError, match="storage is away"):
        overwrite(spark.createDataFrame([("b", 2)], "name string, age int"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [("a", 1)]


class Killed(BaseException):
    """Stands for the end of the process: no code handles it."""


def _dies_at(monkeypatch, module, name, call):
    """Lets ``module.name`` run ``call`` times and then end the process."""
    run, left = getattr(module, name), [call]

    def stopping(*args):
        if not left[0]:
            raise Killed
        left[0] -= 1
        return run(*args)

    monkeypatch.setattr(module, name, stopping)


@pytest.mark.parametrize("partition_by", [(), ("name",)])
def test_a_table_outlives_an_overwrite_killed_between_its_renames(spark, monkeypatch, partition_by):
    schema = T.StructType([PEOPLE["age"], PEOPLE["name"]]) if partition_by else PEOPLE
    spec = _spec(spark, schema, partition_by=partition_by)
    one, two = (spark.createDataFrame([r], "name string, age int") for r in (("a", 1), ("b", 2)))
    overwrite(two, spec)
    overwrite(one, spec)  # leaves replaced rows beside the table, which are not to come back
    with monkeypatch.context() as patch:
        _dies_at(patch, sinks, "_rename", 1)
        with pytest.raises(Killed):
            overwrite(two, spec)
    read = lambda: _rows(read_table(spark, spec).select("name", "age"))
    assert read() == [("a", 1)]
    append(two, spec)
    assert read() == [("a", 1), ("b", 2)]


def test_overwritten_partitions_leave_the_others_alone(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType(), False), T.StructField("code", T.StringType())])
    spec, rows = _spec(spark, schema, partition_by="code"), lambda *x: spark.createDataFrame(x, "n int, code string")
    append(rows((1, "a"), (2, "b"), (3, None)), spec)
    files = lambda: {r[0]: r[1] for r in spark.table(spec.qualified_name).select("code", "_metadata.file_path").collect()}
    before = files()
    sinks.overwrite_partitions(rows((4, "b"), (5, "c")), spec)
    assert _rows(spark.table(spec.qualified_name)) == [(1, "a"), (3, None), (4, "b"), (5, "c")]
    assert files()["a"] == before["a"] and files()[None] == before[None]
    with pytest.raises(ContractViolation):
        sinks.overwrite_partitions(rows((None, "a")), spec)
    sinks.replace_partition(rows().select("n"), spec, "a")
    assert _rows(spark.table(spec.qualified_name)) == [(3, None), (4, "b"), (5, "c")]
    with pytest.raises(ValueError, match="no partitions"):
        sinks.overwrite_partitions(rows((1, "a")), replace(spec, partition_by=()))


@pytest.mark.parametrize("partition_by", [(), ("code",)])
def test_removed_rows_rewrite_only_their_files(spark, monkeypatch, partition_by):
    """Made-up people in a file each; the codes need escapes in a folder's name."""
    schema = T.StructType.fromDDL("name string, age int, code string")
    spec = _spec(spark, schema, partition_by=partition_by)
    people = [("Ada", 1, "x y"), (None, 2, "a/b=%"), ("Bob", 3, "a/b=%"), ("Bob", 3, "a/b=%"), ("Cleo", 4, None), ("Bob", 5, "only")]
    for part in (people[:1], people[1:4], people[4:5], people[5:]):
        append(spark.createDataFrame(part, schema).coalesce(1), spec)
    read = lambda: sorted(map(tuple, spark.table(spec.qualified_name).select("name", "age", "code").collect()), key=str)
    places = lambda: {r[0]: r[1] for r in spark.table(spec.qualified_name).select("age", "_metadata.file_path").collect()}
    everyone, before = read(), places()
    for call in range(4):  # fails at each move, and is killed at each
        with monkeypatch.context() as patch:
            move, left = sinks.move, [call]

            def failing(*args):
                left[0] -= 1
                if left[0] == -1:
                    raise OSError("storage is away")
                move(*args)

            patch.setattr(sinks, "move", failing)
            if call < 3:
                with pytest.raises(OSError, match="away"):
                    sinks.remove_rows(spark, spec, F.col("name") == "Bob")
                spark.catalog.refreshTable(spec.qualified_name)
                assert read() == everyone
        if call < 3:
            with monkeypatch.context() as patch:
                _dies_at(patch, sinks, "move", call)
                with pytest.raises(Killed):
                    sinks.remove_rows(spark, spec, F.col("name") == "Bob")
            ensure_table(spark, spec)
            spark.catalog.refreshTable(spec.qualified_name)
            assert read() == everyone
    removed, old = sinks.remove_rows(spark, spec, F.col("name") == "Bob")
    assert removed == 3 and read() == [x for x in everyone if x[0] != "Bob"]
    assert places()[1] == before[1] and places()[4] == before[4] and places()[2] != before[2]
    assert {r[0] for r in spark.read.option("recursiveFileLookup", "true").parquet(old).select("name").collect()} == {"Bob", None}
    assert sinks.remove_rows(spark, spec, F.col("name") == "Bob") == (0, None)


def test_an_erased_person_is_gone_from_every_table(spark):
    from layerflow.jobs.upkeep import erase_person

    tables = [replace(_spec(spark, T.StructType.fromDDL("name string")), name=n) for n in ("first", "second", "third")]
    names = [["Zoë  Groß", "ZOE\u0308 GROSS ", "Zoë Groß-Ames", None, "", "Bob"], ["Bob", "Bob"], []]
    for spec, held in zip(tables, names):
        append(spark.createDataFrame([(x,) for x in held], "name string"), spec)
    for erased in (2, 0):
        found = [tuple(r)[:3] for r in erase_person(spark, tables, "zoë groß").collect()]
        assert found == [("first", erased, 4), ("second", 0, 2), ("third", 0, 0)]
    with pytest.raises(ValueError):
        erase_person(spark, tables, " ")


def test_overwrite_of_a_partitioned_table_drops_old_partitions(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("code", T.StringType())])
    spec = _spec(spark, schema, partition_by="code")
    append(spark.createDataFrame([(1, "a"), (2, "b")], "n int, code string"), spec)
    overwrite(spark.createDataFrame([(3, "b"), (4, "c")], "n int, code string"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [(3, "b"), (4, "c")]


def test_added_columns_stay_when_an_append_registers_the_table_again(spark):
    spec = _spec(spark)
    append(spark.createDataFrame([("a", 1, "x")], "name string, age int, city string"), spec)
    forget(spark, spec)
    assert read_table(spark, spec).columns == ["name", "age", "city"]
    append(spark.createDataFrame([("b", 2, "y")], "name string, age int, city string"), spec)
    assert _rows(read_table(spark, spec)) == [("a", 1, "x"), ("b", 2, "y")]


def test_tables_of_a_named_catalog(spark):
    spec = replace(_spec(spark, partition_by="name"), catalog="spark_catalog")
    append(spark.createDataFrame([("a", 1)], "name string, age int"), spec)
    overwrite(spark.createDataFrame([("b", 2)], "name string, age int"), spec)
    assert _rows(read_table(spark, spec).select("name", "age")) == [("b", 2)]


def test_a_migration_follows_the_new_schema_or_changes_nothing(spark, monkeypatch):
    old = _spec(spark)
    append(spark.createDataFrame([("a", 1), ("a", 1)], "name string, age int"), old)
    new = replace(old, schema=T.StructType([T.StructField("age", T.StringType())]))
    rows = spark.table(old.qualified_name).selectExpr("cast(age as string) age")
    register = sinks.ensure_table

    def fail(session, spec):
        if spec == new:
            raise OSError("no catalog")
        return register(session, spec)

    monkeypatch.setattr(sinks, "ensure_table", fail)
    with pytest.raises(OSError):
        sinks.migrate(rows, old, new)
    assert _rows(spark.table(old.qualified_name)) == [("a", 1), ("a", 1)]
    monkeypatch.undo()
    sinks.migrate(spark.table(old.qualified_name).selectExpr("cast(age as string) age"), old, new)
    append(spark.createDataFrame([("7",)], "age string"), new)
    assert _rows(spark.table(new.qualified_name)) == [("1",), ("1",), ("7",)]
    with pytest.raises(ContractViolation):
        append(spark.createDataFrame([("a", 1)], "name string, age int"), new)


def test_compaction_keeps_rows_and_splits_large_partitions(spark):
    spec = _spec(spark, partition_by="name")
    rows = spark.range(4000).selectExpr("if(id % 4 = 0, 'b', 'a') name", "cast(id as int) age")
    write_path(rows.repartition(20), spec.location, partition_by=("name",))
    ensure_table(spark, spec)
    table = lambda: spark.table(spec.qualified_name)
    files = lambda: {r[0]: r[1] for r in table().groupBy("name").agg(F.count_distinct("_metadata.file_path")).collect()}
    before = _rows(table())
    sinks.compact(spark, spec)
    assert files() == {"a": 1, "b": 1} and _rows(table()) == before
    # Shares this small would be written together if adaptive execution merged them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.compact(spark, spec, target_bytes=4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files()["a"] > 1 and _rows(table()) == before


def test_an_undone_run_leaves_enriched_and_gold(spark, monkeypatch):
    from layerflow.jobs import upkeep
    from layerflow.jobs.upkeep import undo_run

    enriched = _spec(spark, T.StructType.fromDDL("name string, age int, date string"))
    gold = replace(_spec(spark, T.StructType.fromDDL("name string, gender string")), name="gold")
    stamps = ["2026-01-02 00:00:00", "2026-01-02 00:00:00.000", "2026-01-01 00:00:00.5", "2026-13-01 00:00:00", None]
    append(spark.createDataFrame([(str(i), i, s) for i, s in enumerate(stamps)], "name string, age int, date string"), enriched)
    for _ in range(2):
        left = undo_run(spark, enriched, gold, datetime(2026, 1, 2))
        assert _rows(left) == [(n, "male") for n in "234"]
    with monkeypatch.context() as patch:  # killed between the two tables
        _dies_at(patch, upkeep, "overwrite", 1)
        with pytest.raises(Killed):
            undo_run(spark, enriched, gold)
    assert _rows(undo_run(spark, enriched, gold)) == [("3", "male"), ("4", "male")]
    assert _rows(spark.table(enriched.qualified_name).select("name")) == [("3",), ("4",)]


@pytest.mark.parametrize("moves", range(5))
def test_partitions_are_all_replaced_or_none(spark, monkeypatch, moves):
    """Two files go and three come, one of them in a new partition; the process ends at each of these moves."""
    schema = T.StructType.fromDDL("n int, code string")
    spec, rows = _spec(spark, schema, partition_by="code"), lambda *x: spark.createDataFrame(x, schema).coalesce(1)
    old = [(1, "a"), (2, "b"), (3, "c")]
    append(rows(*old), spec)
    with monkeypatch.context() as patch:
        _dies_at(patch, sinks, "move", moves)
        with pytest.raises(Killed):
            sinks.overwrite_partitions(rows((4, "a"), (5, "b"), (6, "d")), spec)
    sinks.forget(spark, spec)
    ensure_table(spark, spec)
    assert _rows(spark.table(spec.qualified_name)) == old
    sinks.overwrite_partitions(spark.table(spec.qualified_name).where("code = 'a'").selectExpr("n + 3 n", "code"), spec)
    assert _rows(spark.table(spec.qualified_name)) == [(2, "b"), (3, "c"), (4, "a")]
