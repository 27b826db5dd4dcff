"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cagebook.plans import (
    breeding,
    cages,
    census,
    exports,
    genotypes,
    loading,
    merges,
    models,
    pedigree,
    plates,
    reviews,
    roster,
    searches,
    shipments,
    stock,
)
from cagebook.streaming import arrivals, edits

Job = Callable[..., DataFrame]

JOB_MODULES = [
    loading,
    roster,
    exports,
    merges,
    cages,
    reviews,
    census,
    stock,
    searches,
    genotypes,
    breeding,
    pedigree,
    plates,
    shipments,
    models,
    edits,
    arrivals,
]

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
