"""Near-duplicate detection: MinHash LSH candidates are filtered by odd sketches and verified on full shingle sets.

Documents with identical shingle sets are collapsed into one node up front. Within each band bucket, every node is
first compared with a single pivot, which links most of a duplicate group in linear time. The remaining comparisons
are made only across connected components, in tiles of bounded size. Bucket sizes are not capped, and no step
enumerates all pairs within a group.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import map_texts, limit_arrow_batch_size
from hopweave.llm.columns import broadcast_if_small
from hopweave.llm.sketches import SHINGLES_SCHEMA, SIGNATURE_SCHEMA, Sketcher
from hopweave.llm.tiles import filter_candidate_rows, find_spanning_links
from hopweave.operators.components import extend_components
from hopweave.operators.edges import explode_endpoints
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import Saved, materialize, save, compute_and_save

# Approximate block size in shingles. A fixed per-node overhead also bounds the number of nodes in a block.
SHINGLES_PER_BLOCK = 1 << 20
SHINGLES_PER_NODE = 1 << 10

_TILE_KEYS = ["bucket", "left_block", "right_block"]


def near_duplicate_groups(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. Two documents are linked if their sets of 64-bit
    shingle hashes meet the similarity threshold of ``sketcher``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if it equals the row's own id.

    Null texts and texts with no words are never linked. Each row is treated as a document, even if its id is
    duplicated. ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    groups = compute_and_save(
        lambda: _DuplicateSearch(documents, sketcher).groups()
    ).frame
    is_representative = F.col("doc_id").eqNullSafe(F.col("leader.doc_id"))
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Deduplicate ``documents``, keeping exactly one row with the smallest id from each near-duplicate group.

    All columns are preserved. Rows whose text is null or has no words belong to no group and are always kept.
    """

    def flag_representatives() -> DataFrame:
        duplicates = _DuplicateSearch(documents, sketcher).groups().filter("shared")
        is_representative = F.col("text_hash") == F.col("leader.text_hash")
        return duplicates.select(
            F.struct("doc_id", "text_hash").alias("identity"),
            is_representative.alias("leads"),
        ).distinct()

    keyed_rows = documents.select(
        F.struct("*").alias("row"), F.struct("doc_id", _text_hash()).alias("identity")
    )
    duplicate_keys = broadcast_if_small(compute_and_save(flag_representatives))
    representatives = keyed_rows.join(
        duplicate_keys.filter("leads"), "identity", "left_semi"
    ).dropDuplicates(["identity"])
    return (
        keyed_rows.join(duplicate_keys, "identity", "left_anti")
        .unionByName(representatives)
        .select("row.*")
    )


class _DuplicateSearch:
    """Intermediate tables for one near-duplicate search.

    A ``node`` is a distinct non-empty shingle set, and ``leader`` identifies its representative row.
    """

    def __init__(self, documents: DataFrame, sketcher: Sketcher):
        self.sketcher = sketcher
        self.texts = documents.select("doc_id", "text", _text_hash())
        signature = map_texts(sketcher.signatures, "text", SIGNATURE_SCHEMA).alias(
            "signature"
        )
        signatures_df = self.texts.select("doc_id", "text_hash", signature)
        with limit_arrow_batch_size(documents.sparkSession):
            self.rows = materialize(
                signatures_df.select("doc_id", "text_hash", "signature.*")
            )
        unique_sets = self.rows.filter("n_shingles > 0").groupBy("digest")
        unique_sets = unique_sets.agg(
            F.min(_representative_sort_key()).alias("leader"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
        self.nodes = materialize(
            unique_sets.withColumn("node", F.monotonically_increasing_id())
        )

    def groups(self) -> DataFrame:
        """Return each row's id, hash, shingle count, group ``leader`` and whether it has duplicates (``shared``)."""
        nodes = self.nodes.select("node", "digest", "leader", "copies")
        components = self._components()
        duplicate_nodes = materialize(
            _with_component(nodes, components).filter("copies > 1 OR linked")
        )
        representatives = duplicate_nodes.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        representative_by_digest = save(
            lookup(
                duplicate_nodes.select("digest", "component"),
                representatives,
                "component",
            ).drop("component")
        )
        return lookup(
            self.rows, broadcast_if_small(representative_by_digest), "digest", "left"
        ).select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.coalesce("leader", _representative_sort_key()).alias("leader"),
            F.col("leader").isNotNull().alias("shared"),
        )

    def _components(self) -> DataFrame | None:
        """Return ``(id, component_id)`` for all linked nodes, or None if there are no links."""
        band_entries = self.nodes.select(
            "node", F.posexplode("bands").alias("band", "bucket")
        )
        buckets = band_entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size")
        )
        members = materialize(
            lookup(
                band_entries, buckets.filter("size > 1").hint("shuffle_hash"), "bucket"
            )
        )
        candidate_ids = broadcast_if_small(save(members.select("node").distinct()))
        candidates = materialize(self.nodes.join(candidate_ids, "node", "left_semi"))

        non_pivots = members.filter("node <> pivot")
        components = _merge_linked_components(
            None, self._pivot_links(non_pivots, candidates)
        )
        remaining = non_pivots.filter("size > 2").select("node", "band", "bucket")
        return _merge_linked_components(
            components,
            self._cross_links(remaining, _with_component(candidates, components)),
        )

    def _pivot_links(self, non_pivots: DataFrame, candidates: DataFrame) -> Saved:
        pairs = non_pivots.selectExpr("node AS src", "pivot AS dst").distinct()
        sketch_pairs = lookup_ends(pairs, candidates.selectExpr("node AS id", "sketch"))
        bit_counts = F.zip_with(
            "src_sketch",
            "dst_sketch",
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        hamming_distance = F.aggregate(
            bit_counts, F.lit(0), lambda total, count: total + count
        )
        candidate_pairs = save(
            sketch_pairs.filter(
                hamming_distance <= self.sketcher.most_differing_bits
            ).select("src", "dst")
        )
        if not candidate_pairs.rows:
            return candidate_pairs
        shingle_sets = self._full_sets(
            explode_endpoints(candidate_pairs.frame).toDF("node"), candidates
        ).toDF("id", "shingles")
        # Jaccard test 100 * intersection >= percent * union, rearranged to reference the intersection only once.
        intersection_size = F.size(
            F.array_intersect("src_shingles", "dst_shingles")
        ).cast("long")
        total_size = F.size("src_shingles").cast("long") + F.size("dst_shingles")
        is_similar = (
            100 + self.sketcher.percent
        ) * intersection_size >= self.sketcher.percent * total_size
        return save(
            lookup_ends(candidate_pairs.frame, shingle_sets)
            .filter(is_similar)
            .select("src", "dst")
        )

    def _cross_links(self, members: DataFrame, candidates: DataFrame) -> Saved:
        sketcher = self.sketcher

        def filter_candidates(tile: pa.Table) -> pa.Table:
            return filter_candidate_rows(tile, sketcher)

        def verify_candidates(tile: pa.Table) -> pa.Table:
            return find_spanning_links(tile, sketcher)

        component_members = materialize(
            members.join(candidates.select("node", "component", "n_shingles"), "node")
        )
        tiles = _assign_tiles(component_members).join(
            candidates.select("node", "bands", "sketch"), "node"
        )
        filtered_tiles = save(
            tiles.groupBy(_TILE_KEYS).applyInArrow(
                filter_candidates, tiles.schema.toNullable()
            )
        )
        if not filtered_tiles.rows:
            return filtered_tiles
        tiles_with_shingles = filtered_tiles.frame.join(
            self._full_sets(filtered_tiles.frame.select("node"), candidates), "node"
        )
        return save(
            tiles_with_shingles.groupBy(_TILE_KEYS).applyInArrow(
                verify_candidates, "src long, dst long"
            )
        )

    def _full_sets(self, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``(node, shingles)``, recomputing shingles from the source texts for the given nodes only."""
        representatives = candidates.select("node", "digest", "leader.text_hash")
        requested_nodes = save(
            representatives.join(nodes.distinct(), "node", "left_semi")
        )
        texts = lookup(self.texts, broadcast_if_small(requested_nodes), "text_hash")
        shingle_sets = texts.select(
            "node",
            "digest",
            map_texts(self.sketcher.shingles, "text", SHINGLES_SCHEMA).alias("found"),
        )
        verified_sets = shingle_sets.filter("digest = found.digest").select(
            "node", "found.shingles"
        )
        return materialize(verified_sets.dropDuplicates(["node"]))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate the members of multi-component buckets across tiles so that every cross-component pair shares a tile.

    A bucket too large for one tile is split into blocks, and each tile is a pair of blocks. The blocks of the largest
    component are numbered last and marked ``passive``: they are not paired with each other.
    """
    size_in_blocks = F.sum(F.col("n_shingles") + SHINGLES_PER_NODE) / SHINGLES_PER_BLOCK
    component_sizes = members.groupBy("bucket", "component").agg(
        size_in_blocks.alias("load")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.expr("count(1) AS parts"),
        F.expr("max(struct(load, component)).component AS largest"),
        F.expr("if(sum(load) > 2, ceil(sum(load) - max(load)), 1) AS active_blocks"),
        F.expr("if(sum(load) > 2, ceil(max(load)), 0) AS passive_blocks"),
    )
    members_to_compare = lookup(
        members, buckets.filter("parts > 1"), "bucket"
    ).withColumn("passive", F.expr("component = largest"))
    replicated_members = members_to_compare.selectExpr(
        *members.columns,
        "passive",
        """if(passive AND passive_blocks > 0,
              active_blocks + pmod(hash(node), passive_blocks), pmod(hash(node), active_blocks)) AS block""",
        "explode(sequence(0, active_blocks + if(passive, 0, passive_blocks) - 1)) AS other",
    )
    tile_columns = {
        "left_block": F.least("block", "other"),
        "right_block": F.greatest("block", "other"),
    }
    return replicated_members.withColumns(tile_columns).drop("other")


def _merge_linked_components(
    components: DataFrame | None, links: Saved
) -> DataFrame | None:
    return (
        materialize(extend_components(components, links.frame))
        if links.rows
        else components
    )


def _with_component(nodes: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add each node's ``component`` and a ``linked`` flag indicating whether it is connected to another node."""
    if components is None:
        return nodes.withColumns({"linked": F.lit(False), "component": F.col("node")})
    joined = nodes.join(components.toDF("node", "component"), "node", "left")
    return joined.withColumns(
        {
            "linked": F.col("component").isNotNull(),
            "component": F.coalesce("component", "node"),
        }
    )


def _text_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows that have the same id but different texts."""
    return F.xxhash64("doc_id", "text").alias("text_hash")


def _representative_sort_key() -> Column:
    """Return the sort key whose minimum identifies a group's representative row. Null ids sort last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
