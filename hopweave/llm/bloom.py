"""Bloom filters and filter cascades, built with aggregations and probed with column expressions.

The cascade is from Larisch et al., "CRLite" (2017). Its first level encodes the member keys. Each subsequent level
encodes the false positives of the previous level, until none remain.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.columns import nested_literal, let
from hopweave.plans.scratch import Saved, save, scratch_scope

# Each level is collected to the driver and embedded in the query plan, so cap it at 32 MB (about ten million keys).
MAX_LEVEL_BITS = 1 << 28
FALSE_POSITIVE_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``hashes`` hash functions and a bitmap stored as signed 64-bit ``words``."""

    words: list[int]
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys: Saved, fpp: float, seed: int) -> Self:
        """Build a filter from the ``key`` column, sized for a false positive probability of about ``fpp``."""
        num_bits = max(1, math.ceil(keys.rows * -math.log(fpp) / math.log(2) ** 2))
        if num_bits > MAX_LEVEL_BITS:
            raise ValueError(
                f"a filter of {keys.rows} keys needs over {MAX_LEVEL_BITS} bits; split the list"
            )
        bloom = cls(
            [0] * math.ceil(num_bits / 64), max(1, round(-math.log2(fpp))), seed
        )
        bit_positions = F.transform(
            bloom._rounds(), lambda hash_index: bloom._bit(F.col("key"), hash_index)
        )
        set_bits = keys.frame.select(F.explode(bit_positions).alias("bit"))
        words = set_bits.groupBy(F.expr("bit div 64")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for index, word in words.collect():
            bloom.words[index] = word
        return bloom

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, but false negatives are not."""
        words = nested_literal(self.words, "array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(
            self._rounds(), lambda hash_index: let(self._bit(key, hash_index), is_set)
        )

    def _rounds(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), 64 * len(self.words)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade whose membership test is exact for its members and the universe it was built over."""

    levels: list[BloomFilter]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        fpp: float = FALSE_POSITIVE_RATE,
    ) -> Self:
        """Build a cascade from ``members`` and ``universe``, which must each have a single non-null ``key`` column.

        ``universe`` is scanned once and may contain duplicates. ``universe_size`` is an upper bound on its distinct
        key count. The first level is sized to produce about as many false positives as there are members, so the
        shuffles and all later levels scale with ``members`` rather than ``universe``.
        """
        with scratch_scope():
            encoded = save(members.distinct())
            levels = [
                BloomFilter.of(
                    encoded, min(fpp, max(encoded.rows, 1) / max(universe_size, 1)), 0
                )
            ]
            candidates = universe.filter(
                levels[0].might_contain(F.col("key"))
            ).distinct()
            false_positives = save(candidates.join(encoded.frame, "key", "left_anti"))
            while false_positives.rows:
                levels.append(BloomFilter.of(false_positives, fpp, len(levels)))
                encoded, false_positives = false_positives, save(
                    encoded.frame.filter(levels[-1].might_contain(F.col("key")))
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may produce false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
