"""Helpers for measuring shuffle volume in iterative algorithms."""

from hopweave.plans import scratch, supersteps


def collect_shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Execute ``df`` and return ``metric`` for each shuffle. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def track_checkpoint_shuffles(monkeypatch, metric="shuffleRecordsWritten"):
    """Return a list to which each superstep checkpoint appends the shuffle total since the previous checkpoint."""
    totals = []

    def checkpoint_spy(df, *order, **metrics):
        totals.append(sum(collect_shuffle_metrics(df, metric)))
        return scratch.checkpoint(df, *order, **metrics)

    monkeypatch.setattr(supersteps, "checkpoint", checkpoint_spy)
    return totals
