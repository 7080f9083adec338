"""layerflow: layered table pipelines on Apache Spark.

Declare tables once (schema, format, location, partitioning), provision them, and move
rows raw -> enriched -> gold through chainable DataFrame steps that can be previewed
with a dry run. Writes check a contract first: new columns widen a table, dropped or
retyped columns and NULLs in required columns refuse the whole batch.
"""

from layerflow.contracts import ContractViolation
from layerflow.plans.layers import LayerSet, standard_steps
from layerflow.plans.pipeline import Step, StepResult, UnknownStep, run
from layerflow.sinks import DataExists, append, overwrite, write, write_path
from layerflow.sources import read_input, read_landing, read_path, read_table
from layerflow.tables import TableSpec, ensure_table, forget, provision, specs_from_listing

__version__ = "0.1.0"

__all__ = [
    "ContractViolation",
    "DataExists",
    "LayerSet",
    "Step",
    "StepResult",
    "TableSpec",
    "UnknownStep",
    "append",
    "ensure_table",
    "forget",
    "overwrite",
    "provision",
    "read_input",
    "read_landing",
    "read_path",
    "read_table",
    "run",
    "specs_from_listing",
    "standard_steps",
    "write",
    "write_path",
]
