"""Baskets in long format, with one row per ``basket_id`` and ``item``, so large baskets do not create large rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    lit,
    sort_array,
)

from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ordering import number_rows
from sparkmine.workspace import materialize

# Baskets with more rows than this are treated as oversized.
OVERSIZED_BASKET_THRESHOLD = 5_000


@dataclass(frozen=True)
class SupportRule:
    """A relative minimum support of one in every ``one_in`` baskets, with a lower bound of ``at_least``."""

    one_in: int = 1_000
    at_least: int = 30

    def threshold(self, num_baskets: int) -> int:
        """Return the absolute support threshold for ``num_baskets`` baskets."""
        return max(self.at_least, -(-num_baskets // self.one_in))


def absolute_support(support: int | SupportRule, num_baskets: int) -> int:
    """Return the minimum number of baskets that must contain an itemset for it to be frequent."""
    threshold = (
        support.threshold(num_baskets) if isinstance(support, SupportRule) else support
    )
    if threshold < 1:
        raise ValueError(f"The support must be at least 1, not {threshold}")
    return threshold


def valid_items(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``basket_id`` or ``item``."""
    return rows.filter((col("basket_id") != "") & (col("item") != "")).select(
        "basket_id", "item"
    )


@dataclass(frozen=True)
class Baskets:
    """Basket rows, which may contain duplicates, with the basket count and a DataFrame of oversized baskets."""

    rows: DataFrame
    count: int
    oversized: DataFrame
    oversized_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, oversized_above: int = OVERSIZED_BASKET_THRESHOLD
    ) -> "Baskets":
        """Count the baskets in valid ``rows`` and identify the oversized ones."""
        observation = Observation()
        is_oversized = col("count") > oversized_above
        sizes = rows.groupBy("basket_id").count()
        sizes = sizes.observe(
            observation,
            F.count("*").alias("all"),
            count_if(is_oversized).alias("oversized"),
        )
        oversized = materialize(sizes.filter(is_oversized))
        return cls(
            rows, observation.get["all"], oversized, observation.get["oversized"]
        )

    def set_aside(self, n: int) -> tuple[DataFrame, DataFrame]:
        """Split off the ``n`` largest oversized baskets, returning (remaining rows, their rows with ``size_rank``)."""
        ranked = number_rows(self.oversized, [desc("count"), "basket_id"], "size_rank")
        largest = materialize_lookup_table(
            ranked.filter(col("size_rank") <= n).select("basket_id", "size_rank")
        )
        return lookup_join(self.rows, largest, "basket_id", "anti"), lookup_join(
            self.rows, largest, "basket_id"
        )


def build_baskets(baskets: Baskets) -> DataFrame:
    """Return each basket's sorted distinct ``items`` and ``item_rows``, its row count including duplicates.

    Oversized baskets are pre-aggregated by item to limit skew, so the task for such a basket receives each item once.
    """
    rows = baskets.rows.withColumn("count", lit(1))
    if baskets.oversized_count:
        regular_rows, oversized_rows = baskets.set_aside(baskets.oversized_count)
        rows = regular_rows.withColumn("count", lit(1)).unionByName(
            oversized_rows.groupBy("basket_id", "item").count()
        )
    items = sort_array(collect_set("item"))
    return rows.groupBy("basket_id").agg(
        items.alias("items"), F.sum("count").alias("item_rows")
    )


def frequent_items(
    rows: DataFrame, support: int | SupportRule = SupportRule()
) -> DataFrame:
    """Return each ``item`` that meets the minimum support, with its ``support`` and ``basket_share``."""
    rows = valid_items(rows)
    num_baskets = rows.select("basket_id").distinct().count()
    return (
        rows.groupBy("item")
        .agg(count_distinct("basket_id").alias("support"))
        .filter(col("support") >= absolute_support(support, num_baskets))
        .withColumn("basket_share", col("support") / num_baskets)
    )
