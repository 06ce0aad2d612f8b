"""Trace predecessor chains to their roots.

Uses pointer jumping: each jump joins every unfinished chain to the chain of its furthest known ancestor.
Resolved lengths multiply with every pass, so the number of passes is logarithmic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import PredecessorCycleError
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import save

JUMPS_PER_PASS = 2


def trace_paths(
    predecessors: DataFrame, stop: str = "id", separator: str | None = None
) -> DataFrame:
    """Return ``(id, root_id, hops, path)`` for a table ``(id, pred)``, where a null ``pred`` marks a root.

    ``path`` is an array of the ``stop`` column's values from the root to the vertex, inclusive. A chain
    also ends at a vertex whose predecessor has no row. A cycle raises ``PredecessorCycleError``.
    With a ``separator``, ``path`` is a delimited string instead, which is cheaper to shuffle and save.
    """
    chains, num_unfinished = _follow_predecessors(
        predecessors, stop=stop, separator=separator
    )
    if num_unfinished:
        raise PredecessorCycleError(
            f"the predecessors of {num_unfinished} vertices never reach a root"
        )
    return chains.select("id", "root_id", "hops", "path")


def find_roots(predecessors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, root_id)`` within each ``by`` group. The root is null if the chain leads into a cycle."""
    chains, _ = _follow_predecessors(predecessors, by)
    return chains.selectExpr("id", *by, "if(pred IS NULL, root_id, NULL) AS root_id")


def _follow_predecessors(
    predecessors: DataFrame,
    by: Sequence[str] = (),
    stop: str | None = None,
    separator: str | None = None,
) -> tuple[DataFrame, int]:
    """Return all chains and the number that never reach a root. A chain is finished when its ``pred`` is null."""
    initial_exprs = {"pred": "pred", "root_id": "id", "hops": "0L"}
    jump_exprs = {
        "pred": "above.pred",
        "root_id": "coalesce(above.root_id, root_id)",
        "hops": "coalesce(above.hops + 1, 0) + hops",
    }
    if separator is not None:
        initial_exprs["path"] = f"string(`{stop}`)"
        jump_exprs["path"] = (
            f"coalesce(above.path || string(X'{separator.encode().hex()}') || path, path, above.path)"
        )
    elif stop is not None:
        initial_exprs["path"] = f"array(`{stop}`)"
        jump_exprs["path"] = "coalesce(concat(above.path, path), path)"

    def select(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        return df.selectExpr(
            "id",
            *by,
            *(f"{expression} AS {name}" for name, expression in columns.items()),
        )

    def save_chains(df: DataFrame) -> tuple[DataFrame, int]:
        saved = save(df, unfinished=F.count("pred"))
        return saved.frame, saved.metrics["unfinished"]

    current, num_unfinished = save_chains(select(predecessors, initial_exprs))
    chains = current
    while num_unfinished:
        ancestors = chains.selectExpr(
            "id AS pred", *by, f"struct({', '.join(initial_exprs)}) AS above"
        )
        current = current.filter("pred IS NOT NULL")
        prev_unfinished = num_unfinished
        for _ in range(JUMPS_PER_PASS):
            current = select(
                lookup(current, ancestors, ["pred", *by], "left"), jump_exprs
            )
        current, num_unfinished = save_chains(current)
        chains = chains.filter("pred IS NULL").union(current)
        # Each pass finishes at least one rooted chain if any remain, so no progress means the rest lead into cycles.
        if num_unfinished == prev_unfinished:
            break
    return chains, num_unfinished
