"""Chainable steps between declared tables, with dry run.

A :class:`Step` reads its source table, transforms it and appends the result to its
target table. :func:`run` executes steps in list order. A real run reads every
source from storage, so each step sees what the previous one stored. A dry run
writes nothing and issues no DDL: the first step reads its source as stored and each
later step whose source is the previous step's target is fed that step's output in
memory, so the preview shows the new batch alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layerflow.contracts import ContractViolation
from layerflow.sinks import append
from layerflow.sources import read_table
from layerflow.tables import TableSpec


class UnknownStep(KeyError):
    """A requested step name is not part of the pipeline."""


@dataclass(frozen=True)
class Step:
    name: str
    source: TableSpec
    transform: Callable[[DataFrame], DataFrame]
    target: TableSpec


@dataclass
class StepResult:
    """The batch a step produced, and whether it was stored."""

    step: str
    batch: DataFrame
    written: bool
    refused: ContractViolation | None = None


def run(
    spark: SparkSession,
    steps: Sequence[Step],
    *,
    only: Sequence[str] | None = None,
    dry_run: bool = False,
    raise_on_refusal: bool = True,
) -> list[StepResult]:
    """Run ``steps`` (or the named subset ``only``, in pipeline order)."""
    names = [s.name for s in steps]
    if only is not None:
        unknown = [n for n in only if n not in names]
        if unknown:
            raise UnknownStep(f"unknown step(s) {unknown}; known: {names}")
        steps = [s for s in steps if s.name in set(only)]
    results: list[StepResult] = []
    previous: Step | None = None
    for step in steps:
        if dry_run and previous is not None and _same_table(previous.target, step.source):
            source = results[-1].batch
        else:
            source = read_table(spark, step.source)
        batch = step.transform(source)
        result = StepResult(step.name, batch, written=False)
        if not dry_run:
            try:
                append(batch, step.target)
                result.written = True
            except ContractViolation as exc:
                if raise_on_refusal:
                    raise
                result.refused = exc
        results.append(result)
        previous = step
    return results


def _same_table(a: TableSpec, b: TableSpec) -> bool:
    return (a.database, a.name) == (b.database, b.name)
