"""Iterative edge relaxation: propagate the best value along edges until convergence.

This loop is shared by maximum propagation, shortest paths, widest paths and connected components.
"""

import re
from collections.abc import Sequence
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.supersteps import STEPS_PER_CHECKPOINT, Supersteps

# Supersteps process only the frontier while at most this fraction of the state is changing. Affects the plan only.
FRONTIER_SHARE = 0.1


class Relaxation(Supersteps):
    """A run in which every vertex keeps the ``best`` (minimum or maximum) value it has received.

    ``seeds`` has one row ``(id, value)`` per starting vertex. A seed whose optional ``active`` column
    is false has already sent its messages. ``message_expr`` and its filter ``allowed`` are SQL
    expressions over the sender's ``value`` and the edge's attributes. Only vertices that have just
    improved send messages, and vertices without a value have no row.

    Multiple searches can share the supersteps. If they reach mostly the same vertices, give each a column
    ``value_0``, ``value_1``, ...; otherwise give each its own rows, keyed by the non-null columns ``by``.
    With multiple value columns, a message contains only those that have just improved, and ``allowed`` may
    specify one condition per column.

    Once few vertices are active, the checkpointed state becomes a fixed base that is not shuffled, joined to edges or
    rewritten. Supersteps then process only the rows that have improved on it, and read only the edge and base state
    partitions that contain those rows.

    With ``count_hops``, each value comes with ``hops`` (or ``hops_0``, ...), the superstep in which it
    last improved. This is the minimum number of edges needed to reach the vertex with that value.
    """

    def __init__(
        self,
        adjacency: Adjacency,
        seeds: DataFrame,
        message_expr: str = "value",
        best: Literal["min", "max"] = "min",
        by: Sequence[str] = (),
        allowed: str | Sequence[str] = "true",
        count_hops: bool = False,
        keep_history: bool = False,
    ):
        self.adjacency = adjacency
        value_cols = [
            name for name in seeds.columns if re.fullmatch(r"value(_\d+)?", name)
        ]
        # Maps each state column to (initial expression over the seeds, aggregate for each superstep).
        columns = {"clock": ("0L", "max(clock) + 1")} if count_hops else {}
        conditions = (
            [allowed] * len(value_cols) if isinstance(allowed, str) else allowed
        )
        send_conditions = []
        improvements = []
        hop_counts = {}
        for slot, (name, condition) in enumerate(
            zip(value_cols, conditions, strict=True)
        ):
            message, should_send = (
                re.sub(r"\bvalue\b", name, expr)
                for expr in (message_expr, f"({condition})")
            )
            if len(value_cols) > 1:
                should_send = f"(fresh & shiftleft(1L, {slot})) <> 0 AND {should_send}"
                message = f"if({should_send}, {message}, NULL)"
            best_value = f"{best}(if({IS_STATE_ROW}, {name}, {message}))"
            improved = f"NOT ({best_value} <=> {carry_state(name)})"
            columns[name] = (name, best_value)
            send_conditions.append(should_send)
            improvements.append(improved)
            if count_hops:
                hops_col = name.replace("value", "hops")
                hop_counts[hops_col] = (
                    "0L",
                    f"if({improved}, max(clock) + 1, {carry_state(hops_col)})",
                )
        if len(value_cols) > 1:
            # Bitmask of the value columns that improved in this superstep.
            bits = (
                f"shiftleft(bigint({improved}), {slot})"
                for slot, improved in enumerate(improvements)
            )
            columns["fresh"] = ("-1L", " | ".join(bits))
        columns |= hop_counts
        columns["active"] = (
            "active" if "active" in seeds.columns else "true",
            " OR ".join(improvements),
        )

        aggregates = [
            F.expr(f"{aggregate} AS {name}") for name, (_, aggregate) in columns.items()
        ]
        initial_exprs = [
            f"{initial} AS {name}" for name, (initial, _) in columns.items()
        ]

        def step(state: DataFrame) -> DataFrame:
            return adjacency.deliver(
                state, by, sends=f"active AND ({' OR '.join(send_conditions)})"
            ).agg(*aggregates)

        self._keys = ["id", *adjacency.layers, *by]
        self._values = value_cols
        self._best = best
        self._resting: DataFrame | None = None
        self._resting_rows = 0
        self._frontier: Supersteps | None = None
        state = seeds.dropna("all", subset=value_cols).selectExpr(
            "id", *adjacency.layers, *by, *initial_exprs
        )
        super().__init__(
            state, step, adjacency.partitions, keep_history, sorted_by=self._keys
        )

    @property
    def values(self) -> DataFrame:
        """The vertices reached, with their current values and, if enabled, hop counts."""
        return self.state.drop("active", "clock", "fresh")

    @property
    def settled(self) -> bool:
        """Whether the run has converged, i.e. no value improved in the last superstep."""
        return self.measured.get("active") == 0

    def advance(self, num_steps: int = STEPS_PER_CHECKPOINT) -> Self:
        """Run ``num_steps`` supersteps and record the state's ``rows`` and ``active`` counts in ``measured``."""
        if self._resting is None:
            return self._advance_all(num_steps)
        counts = self._frontier.advance(
            num_steps, active=F.count_if("active"), added=F.count_if("added")
        ).measured
        changed = self._frontier.state.drop("added")
        unchanged = self._resting.join(changed, self._keys, "left_anti").withColumn(
            "active", F.lit(False)
        )
        self.state = unchanged.unionByName(changed)
        self.measured = {
            "rows": self._resting_rows + counts["added"],
            "active": counts["active"],
        }
        self.steps += num_steps
        if counts["active"] and counts["rows"] > FRONTIER_SHARE * self._resting_rows:
            self._resting = None
        return self

    def resume_from(self, state: DataFrame) -> None:
        """Resume from ``state``, a saved subset of the current state."""
        self.state, self._resting = state, None

    def settle(self) -> Self:
        """Run supersteps until convergence."""
        while not self.settled:
            self.advance()
        return self

    def discard(self) -> None:
        super().discard()
        if self._frontier is not None:
            self._frontier.discard()
            self._frontier = None

    def frontier_step(self, changed: DataFrame) -> DataFrame:
        """Run one superstep over the rows that differ from the base state. ``added`` flags rows missing from it."""
        candidates = self._step(changed.drop("added"))
        attributes = [name for name in candidates.columns if name not in self._keys]
        base_state = self._resting.withColumnsRenamed(
            {name: f"rested_{name}" for name in attributes}
        )
        best_func = "least" if self._best == "min" else "greatest"
        is_improved = {
            name: f"NOT ({best_func}({name}, rested_{name}) <=> rested_{name})"
            for name in self._values
        }
        merged_cols = {
            name: F.expr(f"if({is_improved[value_col]}, {name}, rested_{name})")
            for name in attributes
            if (value_col := name.replace("hops", "value")) in is_improved
        }
        improved = candidates.join(base_state, self._keys, "left").filter(
            " OR ".join(is_improved.values())
        )
        return improved.withColumns(merged_cols).select(
            *candidates.columns, F.expr("rested_active IS NULL AS added")
        )

    @property
    def _may_rest(self) -> bool:
        return 0 < self.measured["active"] <= FRONTIER_SHARE * self.measured["rows"]

    def _move_all(self, num_steps: int) -> None:
        super().advance(num_steps, active=F.count_if("active"))

    def _advance_all(self, num_steps: int) -> Self:
        self._move_all(num_steps)
        if self._may_rest:
            self._resting, self._resting_rows = self.state, self.measured["rows"]
            active = self.state.filter("active")
            self._frontier = Supersteps(
                active, self.frontier_step, self._partitions, self._keep_history
            )
        return self
