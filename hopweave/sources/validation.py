"""Line-level validation of vertex and edge files. Every line is either loaded or quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.edges import tag_edges
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import materialize
from hopweave.sources.text import LINK_RELATIONSHIP, split_lines

VERTEX_OUTCOMES = ("loaded", "malformed", "repeated_id")
EDGE_OUTCOMES = ("loaded", "malformed", "unknown_src", "unknown_dst")


def check_vertex_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line, id, title, outcome)`` per line. For each id, one line with the greatest title is loaded."""
    # The serial number breaks ties between duplicate lines. Materialize it so both sides of the join see the same value.
    parsed = materialize(
        split_lines(lines, "id", "title").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    selected_serials = parsed.groupBy("id").agg(
        F.expr("max(struct(title, serial)).serial AS chosen")
    )
    return lookup(parsed, selected_serials, "id", "left").selectExpr(
        "line",
        "id",
        "title",
        "CASE WHEN id IS NULL THEN 'malformed' WHEN serial = chosen THEN 'loaded' ELSE 'repeated_id' END AS outcome",
    )


def check_edge_lines(lines: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(line, src, dst, outcome)`` per line. A line is loaded if both endpoints exist in ``vertices``."""
    known_ids = vertices.selectExpr("id", "true AS known")
    # To reduce shuffle size, null out the raw text of well-formed lines and reconstruct it after the joins.
    parsed = split_lines(lines, "src", "dst").withColumn(
        "line", F.expr("if(src IS NULL, line, NULL)")
    )
    return lookup_ends(parsed, known_ids, "left").selectExpr(
        "coalesce(line, src || '\\t' || dst) AS line",
        "src",
        "dst",
        """CASE WHEN src IS NULL THEN 'malformed'
                WHEN src_known IS NULL THEN 'unknown_src'
                WHEN dst_known IS NULL THEN 'unknown_dst'
                ELSE 'loaded' END AS outcome""",
    )


def loaded_vertices(validated_lines: DataFrame) -> DataFrame:
    """Return the vertex table ``(id, title)`` for lines that passed validation."""
    return validated_lines.filter("outcome = 'loaded'").select("id", "title")


def loaded_edges(validated_lines: DataFrame) -> DataFrame:
    """Return the edge table ``(src, dst, relationship)`` for lines that passed validation."""
    return tag_edges(
        validated_lines.filter("outcome = 'loaded'").select("src", "dst"),
        LINK_RELATIONSHIP,
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return ``(line, outcome)`` for lines that failed validation."""
    return validated_lines.filter("outcome <> 'loaded'").select("line", "outcome")


def count_outcomes(validated_lines: DataFrame, outcomes: tuple[str, ...]) -> DataFrame:
    """Return ``(outcome, line_count)`` for each of ``outcomes``, including zero counts."""
    counts = validated_lines.selectExpr(
        *(f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in outcomes)
    )
    return counts.unpivot([], list(outcomes), "outcome", "line_count")
