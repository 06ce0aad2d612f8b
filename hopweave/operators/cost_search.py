"""Shortest-path cost search over non-negative edge weights."""

import numpy as np
from pyspark.sql import DataFrame

from hopweave.operators.relaxation import Relaxation
from hopweave.operators.shortest import ADD_WEIGHT
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.blocks import SuperstepRules


class CostSearch(Relaxation):
    """A ``Relaxation`` that sums edge weights, starting from seeds with non-negative costs.

    On a large graph with integer weights, supersteps run on its ``Blocks`` while many vertices are active. Both
    execution paths produce the same values and hop counts.
    """

    def __init__(
        self, adjacency: Adjacency, seeds: DataFrame, count_hops: bool = False
    ):
        super().__init__(adjacency, seeds, ADD_WEIGHT, count_hops=count_hops)
        self._hops = [
            name.replace("value", "hops") for name in self._values if count_hops
        ]
        # NumPy overflows silently, so require weights of at most 32 bits, whose sums cannot overflow.
        weights_fit_int32 = dict(adjacency.edges.dtypes)["weight"] in (
            "tinyint",
            "smallint",
            "int",
        )
        seeds_are_bigint = {
            dtype for _, dtype in seeds.select("id", *self._values).dtypes
        } == {"bigint"}
        self._blocks = (
            adjacency.blocks if weights_fit_int32 and seeds_are_bigint else None
        )

    def _move_all(self, num_steps: int) -> None:
        if self._blocks is None or num_steps <= 0:
            return super()._move_all(num_steps)
        columns = self.state.columns
        numeric_columns = [*self._values, *self._hops]
        improved_mask_expr = (
            f"if(active, {'fresh' if 'fresh' in columns else '1L'}, 0L) AS fresh"
        )
        initial_state = self.state.selectExpr(
            *self._keys,
            *(f"coalesce({name}, -1) AS {name}" for name in numeric_columns),
            improved_mask_expr,
        )
        new_state = self._blocks.run(
            initial_state,
            _cost_rules(len(self._values), bool(self._hops), self.steps),
            num_steps,
        )
        self.steps += num_steps
        nullable_exprs = (f"nullif({name}, -1) AS {name}" for name in numeric_columns)
        new_state = new_state.selectExpr(
            *self._keys,
            *nullable_exprs,
            "fresh",
            "fresh <> 0 AS active",
            f"{self.steps}L AS clock",
        )
        self.state = new_state.select(*columns)
        super()._move_all(0)
        if self._may_rest:
            self.state = self.state.repartition(self._partitions, *self._keys)
            super()._move_all(0)


def _cost_rules(num_costs: int, count_hops: bool, start_step: int) -> SuperstepRules:
    """Build superstep rules for a state of costs, optional hop counts and a bitmask of newly improved costs."""
    # Sentinel value: the maximum uint64, which Spark reads as -1.
    unreached = ~np.uint64(0)
    bit_masks = np.uint64(1) << np.arange(num_costs, dtype=np.uint64)[:, None]

    def send(state: np.ndarray) -> np.ndarray:
        return np.where(state[-1] & bit_masks, state[:num_costs], unreached)

    def add_weights(costs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.where(costs == unreached, unreached, costs + weights)

    def receive(state: np.ndarray, candidate_costs: np.ndarray, step: int) -> None:
        improved = candidate_costs < state[:num_costs]
        np.minimum(state[:num_costs], candidate_costs, out=state[:num_costs])
        if count_hops:
            state[num_costs:-1][improved] = start_step + step
        state[-1] = (improved * bit_masks).sum(axis=0)

    return SuperstepRules(
        (num_costs * (1 + count_hops) + 1, num_costs),
        unreached,
        np.minimum,
        send,
        add_weights,
        receive,
    )
