"""Link prediction with a logistic regression trained on the most recently formed ties.

Every pair with a common neighbour is a candidate. Pairs whose only common neighbours are hubs are too numerous to
enumerate, but their features depend only on those hubs and the endpoint degrees. Vertices with the same hubs and degree
are therefore grouped into cohorts, and one row per cohort pair represents all such pairs in both training and ranking.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.algebra import weighted_sum
from hopweave.functions.calendar import MICROS_PER_HOUR, epoch_period_index
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.edges import to_bidirectional_edges
from hopweave.operators.suggestions import HUB_DEGREE, generate_two_hop_pairs
from hopweave.plans.joins import block_join, lookup
from hopweave.plans.ordering import number_within, top_per_group
from hopweave.plans.scratch import Saved, materialize, save, small_table

# Fraction of the most recent ties that the model is trained to predict from the earlier graph.
TRAINING_SHARE = 0.2

FEATURES = {
    "log_mutual": "ln(mutual)",
    "closeness": "closeness",
    "overlap": "mutual / (degree + candidate_degree - mutual)",
    "log_degrees": "ln(degree) + ln(candidate_degree)",
    "acquainted": "double(acquainted)",
}

# Weight of the synthetic example (with mean features) added per class so the model can be fitted on any history.
PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class Prediction:
    """The predicted ``ties``, the number of training ``examples``, and the number of positives (``formed``)."""

    ties: DataFrame
    examples: int
    formed: int


@dataclass(frozen=True)
class _Candidates:
    """All ordered pairs with a common neighbour, with their ``FEATURES``.

    ``listed`` has one row per pair that has a non-hub common neighbour, or is ``tied``, acquainted or labelled.
    ``blocks`` has one row per cohort pair with a common hub, and is None if there are no hubs. A block's ``pairs``
    count includes listed pairs flagged ``in_block``. ``members`` maps each ``id`` adjacent to a hub to its ``cohort``.
    """

    listed: DataFrame
    blocks: DataFrame | None
    members: DataFrame


def predict_ties(
    edges: DataFrame, relationship: str, k: int = 5, *, hub_degree: int = HUB_DEGREE
) -> Prediction:
    """Predict each id's ``k`` most likely new ties of one ``relationship``, as ``(id, position, candidate, score)``.

    ``edges`` has ``src``, ``dst``, ``relationship`` and a non-null ``created_at``; direction is ignored. Regardless of
    graph size or shape, an id's candidates are all non-neighbours with a common neighbour. The score is the
    probability given by a logistic regression on the common neighbours, the degrees, and acquaintance through another
    edge type. Equal scores are ordered by common neighbours, then by candidate. ``hub_degree`` affects speed only.
    """
    pairs = (
        edges.filter("src <> dst")
        .select(
            F.expr("least(src, dst) AS src"),
            F.expr("greatest(src, dst) AS dst"),
            epoch_period_index("created_at", MICROS_PER_HOUR).alias("hour"),
            (F.col("relationship") == relationship).alias("is_tie"),
        )
        .groupBy("src", "dst")
        .agg(
            F.expr("min(hour) AS met_at"),
            F.expr("min(hour) FILTER (WHERE is_tie) AS tied_at"),
        )
    )
    encoded = EncodedGraph(graph_of_edges(materialize(pairs)))
    examples = _build_training_examples(encoded.edges, hub_degree)
    # Round so that equivalent candidates get equal scores regardless of floating-point summation order.
    score = f"rint(1e9 / (1 + exp(-({_fit(examples)})))) / 1e9 AS score"
    current = encoded.edges.selectExpr(
        "src", "dst", "tied_at IS NOT NULL AS tied", "tied_at IS NULL AS acquainted"
    )
    candidates = _candidates(current.withColumn("label", F.lit(False)), hub_degree)
    scored = candidates.listed.filter("NOT tied").selectExpr(
        "id", "candidate", "log_mutual", score
    )
    if candidates.blocks is not None:
        scored = scored.unionByName(_top_unlisted_candidates(candidates, score, k))
    top_k = top_per_group(
        scored, ["id"], [F.desc("score"), F.desc("log_mutual"), "candidate"], k
    )
    ties = encoded.decode(
        top_k.select("id", "position", "candidate", "score"), "id", "candidate"
    )
    return Prediction(ties, examples.metrics["pairs"], examples.metrics["formed"])


def _candidates(pairs: DataFrame, hub_degree: int) -> _Candidates:
    """Generate candidate ties from the undirected ``pairs(src, dst, tied, acquainted, label)``."""
    flag_cols = ["tied", "acquainted", "label"]
    flagged_pairs = to_bidirectional_edges(pairs).selectExpr(
        "src AS id", "dst AS candidate", *flag_cols
    )
    ties = flagged_pairs.filter("tied").selectExpr("id", "candidate AS via")
    degrees = materialize(ties.groupBy("id").agg(F.expr("count(1) AS degree")))
    ties = lookup(ties, degrees.toDF("via", "degree"), "via")

    hubs = F.expr(
        f"sort_array(collect_list(struct(degree, via)) FILTER (WHERE degree > {hub_degree})) AS hubs"
    )
    vertices = materialize(ties.groupBy("id").agg(F.expr("count(1) AS degree"), hubs))
    cohorts = vertices.filter("size(hubs) > 0").groupBy("hubs", "degree")
    cohorts = save(cohorts.agg(F.expr("min(id) AS cohort"), F.expr("count(1) AS size")))
    vertices = lookup(vertices, cohorts.frame.drop("size"), ["hubs", "degree"], "left")

    pair_stats = (
        generate_two_hop_pairs(ties, hub_degree)
        .filter("id <> candidate")
        .unionByName(flagged_pairs, allowMissingColumns=True)
        .groupBy("id", "candidate")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("mutual", "closeness")
            ),
            *(F.expr(f"any({name}) IS TRUE AS {name}") for name in flag_cols),
        )
    )
    joined = lookup(pair_stats, vertices, "id")
    joined = lookup(
        joined,
        vertices.toDF("candidate", "candidate_degree", "theirs", "candidate_cohort"),
        "candidate",
    )
    hub_cols = {
        "mutual": F.expr("mutual + size(shared)"),
        "closeness": F.expr(
            "aggregate(shared.degree, closeness, (sum, degree) -> sum + 1 / degree)"
        ),
        "in_block": F.expr("size(shared) > 0"),
    }
    joined = (
        joined.withColumn("shared", F.array_intersect("hubs", "theirs"))
        .withColumns(hub_cols)
        .filter("mutual > 0")
    )
    listed = _materialize_features(
        joined,
        "id",
        "candidate",
        "cohort",
        "candidate_cohort",
        "in_block",
        "tied",
        "label",
    )
    members = vertices.filter("cohort IS NOT NULL").select("id", "cohort")
    return _Candidates(
        listed, _blocks(cohorts.frame) if cohorts.rows else None, members
    )


def _blocks(cohorts: DataFrame) -> DataFrame:
    """Return ``(cohort, candidate_cohort, candidate_size, pairs)`` with ``FEATURES`` based on common hubs only."""
    cohort_hubs = cohorts.selectExpr("cohort", "inline(hubs)")
    common_hubs = block_join(
        cohort_hubs, cohort_hubs.selectExpr("cohort AS candidate_cohort", "via"), "via"
    )
    blocks = common_hubs.groupBy("cohort", "candidate_cohort")
    blocks = blocks.agg(
        F.expr("count(1) AS mutual"), F.expr("sum(1 / degree) AS closeness")
    )
    sizes = cohorts.select("cohort", "degree", "size")
    blocks = lookup(blocks, sizes, "cohort")
    blocks = lookup(
        blocks,
        sizes.toDF("candidate_cohort", "candidate_degree", "candidate_size"),
        "candidate_cohort",
    )
    pair_count_expr = (
        "size * (candidate_size - int(cohort = candidate_cohort)) AS pairs"
    )
    unacquainted = blocks.withColumn("acquainted", F.lit(False))
    return _materialize_features(
        unacquainted, "cohort", "candidate_cohort", "candidate_size", pair_count_expr
    )


def _materialize_features(df: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        df.selectExpr(
            *columns,
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def _top_unlisted_candidates(
    candidates: _Candidates, score_expr: str, k: int
) -> DataFrame:
    """Return ``(id, candidate, log_mutual, score)`` for at least the top ``k`` unlisted pairs of each id.

    Ids in a cohort share one ranking. Each takes enough rows to leave ``k`` after excluding itself and its listed pairs.
    """
    listed = candidates.listed.filter("in_block").select("id", "candidate")
    members = candidates.members.join(listed.groupBy("id").count(), "id", "left")
    members = members.selectExpr(
        "id", "cohort", f"coalesce(count, 0) + {k + 1} AS length"
    )
    members = materialize(number_within(members, ["cohort"], ["id"], "seat"))
    limits = members.groupBy("cohort").agg(F.expr("max(length) AS length"))

    # Candidates in a block score equally, so take its smallest ids to fill the positions left by higher-ranked blocks.
    offset_expr = """sum(candidate_size) OVER (PARTITION BY cohort ORDER BY score DESC, log_mutual DESC)
        - sum(candidate_size) OVER (PARTITION BY cohort, score, log_mutual) AS ahead"""
    blocks = candidates.blocks.selectExpr(
        "cohort", "candidate_cohort", "candidate_size", "log_mutual", score_expr
    )
    top = lookup(blocks.selectExpr("*", offset_expr), limits, "cohort").filter(
        "ahead < length"
    )
    top = top.withColumn(
        "seat", F.expr("explode(sequence(1L, least(candidate_size, length - ahead)))")
    )
    member_ids = members.selectExpr(
        "cohort AS candidate_cohort", "seat", "id AS candidate"
    )
    top = lookup(top, member_ids, ["candidate_cohort", "seat"]).select(
        "cohort", "candidate", "log_mutual", "score"
    )
    rankings = number_within(
        top, ["cohort"], [F.desc("score"), F.desc("log_mutual"), "candidate"]
    )

    positions = members.selectExpr(
        "id", "cohort", "explode(sequence(1L, length)) AS position"
    )
    scored = lookup(positions, rankings, ["cohort", "position"]).select(
        "id", "candidate", "log_mutual", "score"
    )
    return scored.filter("id <> candidate").join(
        listed, ["id", "candidate"], "left_anti"
    )


def _build_training_examples(pairs: DataFrame, hub_degree: int) -> Saved:
    """Save the candidates as of a cutoff time, with a ``label`` for whether a tie formed later, and the feature means.

    Duplicate examples are merged into one row, with their count as its ``weight``.
    """
    # Times are whole hours, so the exact percentile needs only a small histogram.
    cutoff = (
        pairs.agg(F.floor(F.percentile("tied_at", 1 - TRAINING_SHARE))).first()[0] or 0
    )
    flag_exprs = [
        f"tied_at <= {cutoff} AS tied",
        f"met_at <= {cutoff} AS acquainted",
        f"tied_at > {cutoff} AS label",
    ]
    candidates = _candidates(
        pairs.selectExpr("src", "dst", *flag_exprs).filter("acquainted OR label"),
        hub_degree,
    )
    examples = candidates.listed.filter("NOT tied").selectExpr(
        *FEATURES, "double(label) AS label", "1L AS weight"
    )
    if candidates.blocks is not None:
        keys = ["cohort", "candidate_cohort"]
        unlisted = candidates.blocks.join(
            candidates.listed.filter("in_block").groupBy(*keys).count(), keys, "left"
        )
        unlisted = unlisted.selectExpr(
            *FEATURES, "0D AS label", "pairs - coalesce(count, 0) AS weight"
        )
        examples = examples.unionByName(unlisted.filter("weight > 0"))
    examples = examples.withColumn("closeness", F.expr("rint(1e12 * closeness) / 1e12"))
    # Clamp the mean so that rounding error cannot give a constant feature non-zero variance.
    mean_template = (
        "least(greatest(sum(weight * {0}) / sum(weight), min({0})), max({0}))"
    )
    return save(
        examples.groupBy(*FEATURES, "label").agg(F.expr("sum(weight) AS weight")),
        pairs=F.expr("coalesce(sum(weight), 0)"),
        formed=F.expr("coalesce(sum(if(label = 1, weight, 0)), 0)"),
        squares=F.expr(
            "coalesce(sum(cast(weight AS decimal(19, 0)) * weight), 0)"
        ).cast("string"),
        **{name: F.expr(mean_template.format(name)) for name in FEATURES},
    )


def _fit(examples: Saved) -> str:
    """Fit the model and return the log odds of a new tie as a SQL expression over the ``FEATURES``."""
    prior = [
        (*(examples.metrics[name] or 0.0 for name in FEATURES), label, PRIOR_WEIGHT)
        for label in (0.0, 1.0)
    ]
    train_df = examples.frame.withColumn("weight", F.expr("double(weight)"))
    train_df = train_df.union(
        small_table(train_df.sparkSession, prior, train_df.schema.toDDL())
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    num_pairs = examples.metrics["pairs"]
    sum_squared_weights = int(examples.metrics["squares"])
    # The second term is a standard normal prior on the coefficients, which matters most for small training sets.
    penalty = 0.001 + 1 / (num_pairs + 1)
    # Spark scales the penalty by variances, whose denominator is (sum of weights)^2 - sum of squared weights.
    # Correct for the effect of merging duplicate examples on that denominator.
    prior_term = 4 * num_pairs * PRIOR_WEIGHT + 2 * PRIOR_WEIGHT**2
    penalty *= (num_pairs**2 - sum_squared_weights + prior_term) / (
        num_pairs**2 - num_pairs + prior_term
    )
    model = LogisticRegression(
        regParam=penalty, weightCol="weight", maxIter=25, tol=1e-5
    ).fit(vectors)
    examples.discard()
    return weighted_sum(
        [model.intercept, *model.coefficients.toArray()], ["1", *FEATURES]
    )
