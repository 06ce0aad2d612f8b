"""The superstep loop shared by all iterative jobs."""

from collections.abc import Callable, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.plans.partitioning import fixed_partitioning
from hopweave.plans.scratch import Saved, checkpoint

STEPS_PER_CHECKPOINT = 5

Step = Callable[[DataFrame], DataFrame]


class Supersteps:
    """Applies ``step`` iteratively to a ``state`` DataFrame with a fixed number of ``partitions``.

    Up to ``STEPS_PER_CHECKPOINT`` steps run as one Spark job that ends in a reliable checkpoint, so at
    most those steps are recomputed if an executor is lost. A ``step`` that reads its input more than once
    should be advanced one step at a time. Each checkpoint replaces the previous one unless ``keep_history``
    is set. ``sorted_by`` sorts each checkpoint within partitions for repeated sort-merge joins on those columns.
    """

    def __init__(
        self,
        state: DataFrame,
        step: Step,
        partitions: int,
        keep_history: bool = False,
        sorted_by: Sequence[str] = (),
    ):
        self.state = state
        self.steps = 0
        self.measured: dict[str, Any] = {}
        self._step = step
        self._partitions = partitions
        self._keep_history = keep_history
        self._sorted_by = sorted_by
        self._latest: Saved | None = None

    def advance(self, num_steps: int = STEPS_PER_CHECKPOINT, **metrics: Column) -> Self:
        """Run ``num_steps`` steps and store the new state's ``metrics`` and row count (``rows``) in ``measured``."""
        if num_steps < 0:
            raise ValueError(f"the number of steps cannot be {num_steps}")
        with fixed_partitioning(self.state.sparkSession, self._partitions):
            for step_index in range(num_steps):
                if step_index and step_index % STEPS_PER_CHECKPOINT == 0:
                    self._checkpoint()
                self.state = self._step(self.state)
            self._checkpoint(**metrics)
        self.steps += num_steps
        return self

    def run_while(self, unsettled: str) -> DataFrame:
        """Iterate until no row matches the SQL predicate ``unsettled``. Steps after convergence must be no-ops."""
        while self.advance(unsettled=F.expr(f"any({unsettled})")).measured["unsettled"]:
            pass
        return self.state

    def discard(self) -> None:
        """Release the latest checkpoint unless ``keep_history`` is set. The state must no longer be in use."""
        if self._latest is not None and not self._keep_history:
            self._latest.discard()

    def _checkpoint(self, **metrics: Column) -> None:
        saved_table = checkpoint(self.state, self._sorted_by, **metrics)
        self.discard()
        self._latest, self.state, self.measured = (
            saved_table,
            saved_table.frame,
            saved_table.metrics,
        )
