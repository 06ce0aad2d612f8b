"""Format results as human-readable lines for text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = ", "


def format_path(joined_labels: Column | str) -> Column:
    """Wrap labels already joined by ``PATH_SEPARATOR`` in brackets, e.g. ``[A, C, E]``. Nulls are preserved."""
    return F.concat(F.lit("["), joined_labels, F.lit("]"))


def format_route_line(
    source_label: Column,
    target_label: Column | str,
    cost: Column | str,
    path: Column | str | None = None,
) -> Column:
    """Format ``A to D costs 9``, plus ``via`` and ``path`` if given, or ``A to D is unreachable`` for a null cost."""
    if path is None:
        reachable_line = F.format_string(
            "%s to %s costs %s", source_label, target_label, cost
        )
    else:
        reachable_line = F.format_string(
            "%s to %s costs %s via %s", source_label, target_label, cost, path
        )
    return F.when(
        F.isnull(cost),
        F.format_string("%s to %s is unreachable", source_label, target_label),
    ).otherwise(reachable_line)


def format_maximum_line(maximum: int | None) -> str:
    """Format the report line for a graph's maximum vertex value."""
    return (
        "No vertex has a value"
        if maximum is None
        else f"The largest value in the graph is {maximum}"
    )


def format_iterations_line(iterations: int, k: int) -> str:
    """Format the report line for the iteration count at which the top-k ranking first repeats."""
    return f"Iterations needed for a stable top {k}: {iterations}"
