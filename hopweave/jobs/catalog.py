"""Job registry, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hopweave.jobs import (
    deliveries,
    learning,
    links,
    ranking,
    routes,
    social,
    streams,
    structure,
    upkeep,
    values,
)

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
_MODULES = (
    values,
    routes,
    deliveries,
    structure,
    links,
    ranking,
    social,
    upkeep,
    streams,
    learning,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# Jobs that resume from state saved by a previous run. Their commands require a persistent output directory.
STATEFUL_JOBS = {
    name
    for name in JOBS
    if name.startswith(("stream_", "refresh_", "resume_", "apply_"))
}
