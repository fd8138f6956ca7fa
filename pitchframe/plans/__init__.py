"""Built-in jobs. Each takes a SparkSession and its input, and returns a DataFrame.

The input, `data_dir`, is a directory of tables, a landing directory, a payload store or a
`Landing`. Jobs that write tables also take `out_dir`, which defaults to a new scratch directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchframe.plans import (
    downloads,
    events,
    fm,
    linking,
    models,
    play,
    quality,
    registry,
    results,
    steps,
    sw,
)

_MODULES = (
    registry,
    fm,
    sw,
    events,
    downloads,
    quality,
    linking,
    results,
    play,
    models,
    steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
