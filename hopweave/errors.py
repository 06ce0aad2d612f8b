"""Exceptions for problems with a graph or its input data."""


class GraphError(Exception):
    """Base class for data errors raised by this library."""


class MissingColumnError(GraphError):
    """A table is missing a required column."""


class NegativeCycleError(GraphError):
    """A cycle of negative weight can be reached, so cheapest routes are undefined."""


class PredecessorCycleError(GraphError):
    """A predecessor chain contains a cycle and never reaches a root."""


class NotConvergedError(GraphError):
    """An algorithm reached its iteration limit without converging."""
