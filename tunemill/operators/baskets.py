"""Frequent itemset mining with exact support counts.

Items below the minimum support are pruned first and the rest get IDs in ascending order of support.
Itemsets are only extended with more frequent items, so an item in every basket starts no itemset.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tunemill.operators.joins import skew_join, prefilter_by_keys
from tunemill.operators.pairs import TILE_ROWS, find_oversized_groups, match_within
from tunemill.operators.ranking import top_per_group
from tunemill.scratch import materialize

# A basket is identified by a 128-bit fingerprint of its columns.
BASKET_KEY = ["basket_high", "basket_low"]
MAX_PAIRS_PER_MEMBER = 32


def _is_ordered_pair() -> Column:
    return col("item") < col("other_item")


class Baskets:
    """Frequent itemset miner over the distinct non-null `item` values per `basket_cols` group.

    An itemset is frequent if it occurs in at least `min_support` baskets.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_cols: Sequence[str],
        item: str,
        min_support: int,
        tile_rows: int = TILE_ROWS,
    ):
        fingerprint = [
            xxhash64(lit(name), *basket_cols).alias(name) for name in BASKET_KEY
        ]
        item_names = rows.select(*fingerprint, col(item).alias("name")).dropna()
        self.min_baskets = min_support
        self.tile_rows = tile_rows
        self.items = materialize(
            self._frequent(item_names.distinct(), ["name"])
            .orderBy("baskets", "name")
            .withColumn("item", monotonically_increasing_id())
        )
        self.members = materialize(
            skew_join(item_names, self.items.select("name", "item"), ["name"])
            .drop("name")
            .distinct()
        )

    def _frequent(self, occurrences: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        counts = occurrences.groupBy(*key_cols).agg(count("*").alias("baskets"))
        return counts.where(col("baskets") >= self.min_baskets)

    def _pair_occurrences(self) -> DataFrame:
        """Return `(basket, item, other_item)` rows, complete for all potentially frequent pairs."""
        oversized = find_oversized_groups(self.members, BASKET_KEY, self.tile_rows)
        (oversized_pair_count,) = oversized.agg(F.sum(col("group_size") ** 2)).first()
        if oversized_pair_count is None:
            return match_within(self.members, BASKET_KEY, _is_ordered_pair())
        if oversized_pair_count <= MAX_PAIRS_PER_MEMBER * self.members.count():
            return match_within(self.members, BASKET_KEY, _is_ordered_pair(), oversized)
        return self._pairs_without_expanding_giants(oversized)

    def _pairs_without_expanding_giants(self, oversized: DataFrame) -> DataFrame:
        """Return pair occurrences when self-joining a few huge baskets would dominate the cost.

        A frequent pair occurs in some basket that is not among the `min_baskets - 1` largest of
        either item. When oversized, those largest baskets are therefore excluded from candidate
        generation and only probed for candidates from other baskets. Their cost is then one lookup
        per candidate instead of quadratic in their size.
        """
        member_key = [*BASKET_KEY, "item"]
        oversized_members = skew_join(self.members, oversized, BASKET_KEY)
        by_size = [desc("group_size"), *BASKET_KEY]
        deferred = materialize(
            top_per_group(
                oversized_members, ["item"], by_size, self.min_baskets - 1
            ).select(*member_key)
        )
        remaining = self.members.join(deferred, member_key, "left_anti")
        generated_pairs = match_within(
            remaining, BASKET_KEY, _is_ordered_pair(), oversized
        )
        candidates = materialize(
            generated_pairs.select("item", "other_item").distinct()
        )

        def probe(item_col: str, other_col: str) -> DataFrame:
            probes = skew_join(
                candidates, deferred.withColumnRenamed("item", item_col), [item_col]
            )
            other_members = oversized_members.withColumnRenamed("item", other_col)
            return skew_join(
                probes, other_members, [*BASKET_KEY, other_col], "left_semi"
            )

        matched_pairs = probe("item", "other_item").unionByName(
            probe("other_item", "item")
        )
        return generated_pairs.unionByName(materialize(matched_pairs.distinct()))

    def _described(self, itemsets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Replace the item ID in each of `item_cols` with a struct of its `name` and `baskets`."""
        item_details = self.items.select("item", struct("name", "baskets"))
        for item_col in item_cols:
            itemsets = skew_join(
                itemsets, item_details.toDF(item_col, "description"), [item_col]
            )
            itemsets = itemsets.drop(item_col).withColumnRenamed(
                "description", item_col
            )
        return itemsets

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair once with its support count (`baskets`). `item` and
        `other_item` are structs of the item's `name` and its own support count."""
        cols = ["item", "other_item"]
        return self._described(
            materialize(self._frequent(self._pair_occurrences(), cols)), cols
        )

    def frequent_sets(self, min_size: int, max_size: int) -> DataFrame:
        """Return `(names, baskets)` for frequent itemsets of two or more items in the size range.

        Candidates are built by joining frequent itemsets in the same basket that differ only in
        their last item. A candidate is counted only if it may be frequent without its first item.
        """
        results = []
        prefix: list[str] = []
        candidates = self._pair_occurrences()
        for size in range(2, max_size + 1):
            prefix = [*prefix, f"item_{size - 1}"]
            item_cols = [*prefix, "item"]
            occurrences = candidates.withColumnsRenamed(
                {"item": prefix[-1], "other_item": "item"}
            )
            frequent = materialize(self._frequent(occurrences, item_cols))
            if size >= min_size:
                names = sort_array(
                    array(*[col(item_col)["name"] for item_col in item_cols])
                )
                enriched = self._described(frequent, item_cols)
                results.append(enriched.select(names.alias("names"), "baskets"))
            if size < max_size:
                filtered = materialize(
                    skew_join(occurrences, frequent, item_cols, "left_semi")
                )
                group_cols = [*BASKET_KEY, *prefix]
                oversized = find_oversized_groups(filtered, group_cols, self.tile_rows)
                candidates = match_within(
                    filtered, group_cols, _is_ordered_pair(), oversized
                )
                suffix = [*item_cols[1:], "other_item"]
                candidates = prefilter_by_keys(
                    candidates, frequent.select(*item_cols).toDF(*suffix), suffix
                )
        return reduce(DataFrame.union, results)
