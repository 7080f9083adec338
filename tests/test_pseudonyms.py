"""Pseudonymized copies against Python's own keyed hash."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter
from datetime import date

import pytest

from layerflow.jobs import workspace
from layerflow.jobs.pseudonyms import PERSONAL_TEXTS, copy_lake, pseudonymize
from layerflow.sources import read_input
from layerflow.tables import TableSpec

KEY = b"made up for this test"
TABLES = ("raw_people", "enriched_people", "people_snapshots", "person_details")


def _pseudonym(text, key=KEY):
    return None if text is None else hmac.new(key, text.encode(), hashlib.sha256).hexdigest()


def test_copies_hold_the_same_rows_under_pseudonyms(spark, odd):
    root, suffix = workspace(spark, "test-pseudonyms")
    tables = {x: read_input(spark, odd, x) for x in TABLES}
    specs = {x: TableSpec(x, df.schema, "parquet", f"{root}/{x}", f"copies{suffix}") for x, df in tables.items()}
    found = copy_lake([(tables[x], specs[x]) for x in TABLES], KEY).collect()
    expected = Counter()
    for name, df in tables.items():
        rows, copies = Counter(), Counter(map(tuple, spark.table(specs[name].qualified_name).collect()))
        for row in df.collect():
            values = row.asDict()
            for c in set(PERSONAL_TEXTS) & set(values):
                values[c] = _pseudonym(values[c])
                expected[name, c, values[c]] += 1
            if values.get("birth_date"):
                values["birth_date"] = date(values["birth_date"].year, 1, 1)
            rows[tuple(values.values())] += 1
        assert copies == rows
    assert {tuple(x)[:3]: x["n_rows"] for x in found} == expected and len(found) == len(expected)


def test_texts_that_differ_get_different_pseudonyms(spark):
    texts = ["Ada", "ada", "Ada ", "", None, "Åsa", "Åsa", "\0"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "id int, email string")
    found = [x["email"] for x in pseudonymize(rows, KEY).orderBy("id").collect()]
    assert found == [_pseudonym(x) for x in texts] and len(set(found)) == len(texts)
    assert not set(found[:4]) & {x["email"] for x in pseudonymize(rows, b"another").collect()}


def test_plans_do_not_show_the_key(spark, odd):
    plan = pseudonymize(read_input(spark, odd, "raw_people"), KEY)._jdf.queryExecution()
    text = plan.toString() + plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("extended"))
    for mixed in (0, 0x36, 0x5C):
        part = bytes(x ^ mixed for x in KEY)
        assert part.hex() not in text.lower() and part.decode("latin-1") not in text


@pytest.mark.parametrize("key", [b"", b"x" * 65])
def test_unusable_keys_are_refused(spark, key):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(spark.range(1), key)
