"""Apply an edge change log ``(change_id, src, dst, op, weight, changed_at)``.

Only ``put`` and ``delete`` operations are applied. The latest change per ``(src, dst)``, ordered by ``changed_at``
and then ``change_id``, takes precedence, so late-arriving and duplicate records are handled safely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.joins import lookup
from hopweave.plans.ordering import number_rows

_VALID_OP_CONDITION = "coalesce(op IN ('put', 'delete'), false)"


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the records with a null or unsupported operation, unchanged."""
    return changes.filter(f"NOT {_VALID_OP_CONDITION}")


def edge_states(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return the latest state of each edge as ``(src, dst, live, weight, change_id, changed_at)``.

    ``earlier`` is an existing state table to merge in. Deleted edges are kept as tombstones so that
    an older, late-arriving put cannot restore them.
    """
    states = changes.filter(_VALID_OP_CONDITION).selectExpr(
        "src",
        "dst",
        "op = 'put' AS live",
        "if(op = 'put', weight, NULL) AS weight",
        "change_id",
        "changed_at",
    )
    return latest_states(states if earlier is None else states.unionByName(earlier))


def latest_states(states: DataFrame) -> DataFrame:
    """Deduplicate ``edge_states`` rows, keeping the latest per ``(src, dst)``."""
    latest = states.groupBy("src", "dst").agg(
        F.expr("max(struct(changed_at, change_id, live, weight)) AS last")
    )
    return latest.select(
        "src", "dst", "last.live", "last.weight", "last.change_id", "last.changed_at"
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change log into ``edges`` and return ``(src, dst, weight, changed)``.

    A put upserts a single row in place of all rows for its ``(src, dst)``, and a delete removes them all.
    """
    return apply_states(edges, edge_states(changes))


def apply_states(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Merge precomputed ``edge_states`` into ``edges``, with the same semantics as ``apply_changes``."""
    unchanged = lookup(edges, states.select("src", "dst"), ["src", "dst"], "left_anti")
    upserts = states.filter("live").selectExpr(
        "src", "dst", "weight", "true AS changed"
    )
    return unchanged.selectExpr("src", "dst", "weight", "false AS changed").union(
        upserts
    )


def edge_history(changes: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history ``(change_id, src, dst, weight, valid_from, valid_to)``, one row per put.

    Each row is valid until the edge's next change. That change is found by a self-join on position in the
    sorted log rather than a window over ``(src, dst)``, so a hot key is spread across many tasks.
    """
    log = number_rows(
        changes.filter(_VALID_OP_CONDITION).distinct(),
        ["src", "dst", "changed_at", "change_id"],
    )
    next_changes = log.selectExpr(
        "position - 1 AS position", "src", "dst", "changed_at AS valid_to"
    )
    return (
        log.filter("op = 'put'")
        .join(next_changes, ["position", "src", "dst"], "left")
        .selectExpr(
            "change_id", "src", "dst", "weight", "changed_at AS valid_from", "valid_to"
        )
    )
