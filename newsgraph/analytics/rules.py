"""Association rules between themes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.values import distinct_values
from newsgraph.operators.materialise import (
    SizedDataFrame,
    materialise,
    materialise_with_stats,
)
from newsgraph.operators.skew import join_lookup
from newsgraph.sources.tables import Tables, read_articles


def _extend_itemsets(itemsets_df: DataFrame, item_column: str) -> DataFrame:
    """Generate one candidate itemset per theme in ``rest``, keeping the subsequent themes for the next extension."""
    return (
        itemsets_df.select("*", F.posexplode("rest").alias("position", item_column))
        .withColumn("rest", F.expr("slice(rest, position + 2, size(rest))"))
        .drop("position")
    )


def _filter_frequent_itemsets(
    itemsets_df: DataFrame, frequent_itemsets: SizedDataFrame, *item_columns: str
) -> DataFrame:
    return join_lookup(
        itemsets_df, frequent_itemsets.named(*item_columns), item_columns, "semi"
    )


def theme_rules(
    spark: SparkSession,
    tables: Tables,
    min_baskets: int = 5,
    one_in: int = 200,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between themes, with one or two themes in the antecedent.

    Each article's themes form a basket. A rule's itemset must occur in at least ``min_baskets`` baskets and have a
    support of at least ``1 / one_in``. Uses Apriori (Agrawal and Srikant, 1994) because Spark's FP-growth cannot
    limit itemsets to three items and would enumerate every subset of a large, frequently repeated basket.
    """
    baskets_df = materialise(
        read_articles(spark, tables, spread=True)
        .groupBy(F.sort_array(distinct_values("themes_v1")).alias("rest"))
        .agg(F.count("*").alias("copies"))
    ).filter(F.array_size("rest") > 0)
    total_baskets = baskets_df.agg(F.sum("copies")).first()[0] or 0
    min_support_count = max(min_baskets, math.ceil(total_baskets / one_in))

    def find_frequent_itemsets(
        itemsets_df: DataFrame, *item_columns: str
    ) -> SizedDataFrame:
        return materialise_with_stats(
            itemsets_df.groupBy(*item_columns)
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= min_support_count)
        )

    candidate_items_df = _extend_itemsets(baskets_df, "a")
    frequent_items = find_frequent_itemsets(candidate_items_df, "a")
    candidate_pairs_df = _filter_frequent_itemsets(
        _extend_itemsets(
            _filter_frequent_itemsets(candidate_items_df, frequent_items, "a"), "b"
        ),
        frequent_items,
        "b",
    )
    frequent_pairs = find_frequent_itemsets(candidate_pairs_df, "a", "b")
    candidate_triples_df = _extend_itemsets(
        _filter_frequent_itemsets(candidate_pairs_df, frequent_pairs, "a", "b"), "c"
    )
    frequent_triples = find_frequent_itemsets(
        _filter_frequent_itemsets(
            _filter_frequent_itemsets(candidate_triples_df, frequent_pairs, "a", "c"),
            frequent_pairs,
            "b",
            "c",
        ),
        "a",
        "b",
        "c",
    )

    single_itemsets_df = frequent_items.rows.selectExpr("array(a) AS themes", "baskets")
    pair_itemsets_df = frequent_pairs.rows.selectExpr(
        "array(a, b) AS themes", "baskets"
    )
    return (
        pair_itemsets_df.union(
            frequent_triples.rows.selectExpr("array(a, b, c)", "baskets")
        )
        .withColumn("consequent", F.explode("themes"))
        .withColumn("antecedent", F.array_remove("themes", F.col("consequent")))
        .join(
            single_itemsets_df.union(pair_itemsets_df).toDF(
                "antecedent", "with_antecedent"
            ),
            "antecedent",
        )
        .withColumn("confidence", F.col("baskets") / F.col("with_antecedent"))
        .filter(F.col("confidence") >= min_confidence)
        .join(frequent_items.rows.toDF("consequent", "with_consequent"), "consequent")
        .withColumn(
            "lift", F.col("confidence") * total_baskets / F.col("with_consequent")
        )
        .select("antecedent", "consequent", "baskets", "confidence", "lift")
    )
