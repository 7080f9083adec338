"""Resolve records into persons by name and age, with rare misspellings led back to their name.

Records belong to the same person when they

* share an upstream record id, or
* agree on name (apart from case, spacing, composition and accents) and on a plausible age, or
* agree on surname, age and country, and one's given name is a misspelling of the other's,

transitively. A misspelling is one letter away (replaced, missing or added) from a name that is
written at least ``MISSPELT`` times as often, and each one is led back to the most frequent such
name only. Two common names therefore never meet over a rare one between them, and persons don't
grow as more names fill the space between. Given names of fewer than ``SHORTEST`` letters are
compared whole only, since most short names are one letter away from another.

Misspellings are found on the distinct names without comparing them in pairs: names that meet at a
shared pattern differ in one letter. Persons come from alternating large-star and small-star rounds,
which rewire each component into a star around its smallest node using only map-side-combined
``min`` aggregates and joins (never a node's neighbour list in one place). Each round's edges are
stored to cut the plan's lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions.checks import known_country, plausible_age
from layerflow.functions.names import norm_name
from layerflow.storage import cut_lineage, stored

#: A name is taken for a misspelling of one that is so many times as frequent.
MISSPELT = 10
#: Given names with fewer letters have no misspellings.
SHORTEST = 4


def strip_marks(col: Column) -> Column:
    """The text with accents and other combining marks removed (via ICU's decomposer)."""
    decomposed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), col, F.lit(False)
    )
    plain = F.when(col.rlike(r"[^\x00-\x7F]"), decomposed).otherwise(col)
    return F.regexp_replace(plain, r"\p{M}+", "")


def misspellings(names: DataFrame) -> DataFrame:
    """``plain, meant`` for the names among ``names (plain, n)`` that are misspelt, by frequency.

    Two given names one letter apart share a pattern: with the replaced letter blanked out, or the
    longer one without its extra letter. Patterns are kept as 128-bit digests, so a long name takes
    memory in proportion to its length.
    """
    parts = names.select(
        "plain", "n", F.substring_index("plain", " ", -1).alias("surname"),
        F.regexp_extract("plain", r"(?s)^(.*) [^ ]*\z", 1).alias("given"),
    ).where(F.length("given") >= SHORTEST).withColumn("letters", F.length("given"))
    # Patterns are only made of names that can be meant, and of those that can be misspellings of one: with
    # its surname, at most one letter more or less, and rare enough.
    common = parts.where(F.col("n") >= MISSPELT)
    near = common.groupBy("surname", "letters").agg(F.max("n").alias("most")).select(
        "surname", F.explode(F.array(*[F.col("letters") + i for i in (-1, 0, 1)])).alias("letters"), "most"
    ).groupBy("surname", "letters").agg(F.max("most").alias("most"))
    parts = parts.join(near, ["surname", "letters"]).where(
        (F.col("n") >= MISSPELT) | (F.col("most") >= MISSPELT * F.col("n"))
    )
    # Names take little room but their patterns much work, so they are dealt to as many tasks as a shuffle has.
    parts = parts.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "plain")

    def without_letter(mark: str, role: str | None) -> Column:
        given = F.col("given")
        return F.transform(F.sequence(F.lit(1), F.length(given)), lambda i: F.struct(
            F.md5(F.concat(given.substr(F.lit(1), i - 1), F.lit(mark), given.substr(i + 1, F.length(given)))).alias("pattern"),
            F.lit(role).cast("string").alias("role"),
        ))

    whole = F.array(F.struct(F.md5("given").alias("pattern"), F.lit("short").alias("role")))
    patterns = parts.select(
        "plain", "n", "surname", F.explode(F.concat(whole, without_letter("", "long"), without_letter("\n", None))).alias("p")
    ).select("plain", "n", "surname", "p.*")
    # Names with an extra letter meet the one without it, not each other. Few names share a pattern, so each group
    # fits a window; joined to their groups, the patterns could be broadcast, as they look as small as the names.
    alike = Window.partitionBy("surname", "pattern")
    most = lambda other: F.max(F.when(F.coalesce(F.col("role") != other, F.lit(True)), F.struct("n", "plain"))).over(alike)
    met = patterns.select("plain", "n", "role", most("long").alias("for_long"), most("short").alias("for_short")).select(
        "plain", "n", F.when(F.col("role") == "short", F.col("for_short")).otherwise(F.col("for_long")).alias("top")
    )
    return met.where(F.col("top.n") >= MISSPELT * F.col("n")).groupBy("plain").agg(F.max("top").alias("top")).select(
        "plain", F.col("top.plain").alias("meant")
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = _both_ways(edges).where(F.col("b") < F.col("a"))
    smallest = lower.groupBy("a").agg(F.min("b").alias("m"))
    linked = lower.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = smallest.select("a", F.col("m").alias("b"))
    return linked.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node has a
    smaller neighbour and also another neighbour."""
    per_node = _both_ways(edges).groupBy("a").agg(
        F.count(F.when(F.col("b") < F.col("a"), True)).alias("lower"),
        F.count(F.lit(1)).alias("degree"),
    )
    return per_node.where((F.col("lower") > 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """``(node, label)``: the smallest node id of each node's connected component.

    ``edges`` holds undirected edges ``(a, b)`` between node ids of any ordered type. Large-star
    and small-star steps alternate until every component is a star around its
    smallest node (Kiveris et al., 2014: O(log^2 n) rounds); each round's edges are
    kept by ``keep``, which cuts the plan's lineage.
    """
    given = keep(edges.select("a", "b").distinct())
    nodes = _both_ways(given).select(F.col("a").alias("node")).distinct()
    current = given.where(F.col("a") != F.col("b"))
    while not _is_forest_of_stars(current):
        current = keep(_small_star(_large_star(current)))
    centre = _both_ways(current).groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("label")
    )
    return nodes.join(centre, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )


def name_forms(raw: DataFrame) -> DataFrame:
    """``name, n, norm, plain``: the raw rows with a record id per written name, with its normal form and that without marks.

    Normalising is the dearest step per value, so it is done once per distinct name. Blank names are left out.
    """
    names = raw.where("rec_id IS NOT NULL AND name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    forms = names.withColumn("norm", norm_name(F.col("name"))).withColumn("plain", strip_marks(F.col("norm")))
    return stored(forms).where(F.col("norm") != "")


def record_persons(raw: DataFrame, forms: DataFrame | None = None) -> DataFrame:
    """``rec_id, person_id`` for the records that have a name and a plausible age in some raw row.

    A person's id is its smallest record id. Every other record is a person of its own. ``forms`` are
    the rows' :func:`name_forms`, if the caller has them.
    """
    forms = name_forms(raw) if forms is None else forms
    meant = misspellings(stored(forms.groupBy("plain").agg(F.sum("n").alias("n"))))

    # Rows are first reduced to what tells people apart, and only then meet the forms of their names.
    aged = raw.select(
        "rec_id", "name", plausible_age(F.col("age")).alias("age"), known_country(F.col("country_code")).alias("country")
    ).where("rec_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL")
    cells = aged.groupBy("name", "age", "country").agg(F.min("rec_id").alias("first"))
    cells = stored(cells.join(forms.select("name", "plain"), "name"))

    # People by name and age, as the smallest of their record ids.
    people = stored(cells.groupBy("plain", "age").agg(F.min("first").alias("first")))
    places = cells.where(F.col("country").isNotNull()).select("plain", "age", "country").distinct().join(people, ["plain", "age"])
    places = stored(places)
    corrected = places.join(meant, "plain").select(F.col("meant").alias("plain"), "age", "country", F.col("first").alias("a"))
    same_place = corrected.join(places, ["plain", "age", "country"]).select("a", F.col("first").alias("b"))

    # A record delivered with different data joins the people it names.
    written = cells.select("name", "plain", "age").distinct().join(people, ["plain", "age"]).select("name", "age", "first")
    named = stored(aged.select("rec_id", "name", "age").join(written, ["name", "age"]).select("rec_id", "first").distinct())
    records = named.groupBy("rec_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    several = records.where("first < last").select("rec_id", F.col("first").alias("b"))
    redelivered = named.join(several, "rec_id").select(F.col("first").alias("a"), "b")

    labels = connected_components(same_place.unionByName(redelivered), stored).withColumnRenamed("node", "first")
    return records.select("rec_id", "first").join(labels, "first", "left").select(
        "rec_id", F.coalesce("label", "first").alias("person_id")
    )


def person_clusters(raw: DataFrame) -> DataFrame:
    """Every raw row with the person it resolves to.

    Output: ``rec_id, batch_id, name, person_id`` (the smallest record id of the person),
    ``person_name`` (its most frequent normalised name) and ``n_names`` (its normalised names).
    Rows without a name or a plausible age are resolved through their record id alone, and rows
    without a record id have no person.
    """
    forms = name_forms(raw)
    persons = stored(record_persons(raw, forms))
    resolved = raw.select("rec_id", "batch_id", "name").join(persons, "rec_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "rec_id")
    )
    names = resolved.where("person_id IS NOT NULL AND name IS NOT NULL").groupBy("person_id", "name").agg(F.count(F.lit(1)).alias("n"))
    written = names.join(forms.select("name", "norm"), "name").groupBy("person_id", "norm").agg(F.sum("n").alias("n"))
    called = written.groupBy("person_id").agg(
        F.max_by("norm", F.struct("n", "norm")).alias("person_name"), F.count(F.lit(1)).alias("n_names")
    )
    return resolved.join(called, "person_id", "left").select(
        "rec_id", "batch_id", "name", "person_id", "person_name", F.coalesce("n_names", F.lit(0)).alias("n_names")
    )
