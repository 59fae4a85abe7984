"""Topic modelling of article themes and names using latent Dirichlet allocation (LDA)."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.functions.mentions import mention_terms
from newsgraph.functions.values import distinct_values
from newsgraph.operators.materialise import materialise
from newsgraph.operators.mixtures import fit_topic_distribution
from newsgraph.operators.ranks import top_per_group
from newsgraph.sources.tables import Tables, read_articles
from newsgraph.sources.versioned import publish

TOP_TERM_COUNT = 6


def _topic_term_weights(articles: DataFrame, topics: int) -> DataFrame:
    """Sum each topic's shares over the articles containing each term, returning (``topic_no``, ``mass``, ``term``)."""
    share_sums = F.array(
        *(F.sum(F.col("shares")[topic_no]) for topic_no in range(topics))
    ).alias("masses")
    by_term = (
        articles.select(F.explode("terms").alias("term"), "shares")
        .groupBy("term")
        .agg(share_sums)
    )
    return by_term.select(F.posexplode("masses").alias("topic_no", "mass"), "term")


def discover_topics(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    topics: int = 12,
    slots: int = 1 << 15,
    passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model and return each article's ``topic_shares``, ``main_topic`` and that topic's top terms.

    Each variational Bayes pass covers all articles with bootstrap weights. All terms are used, hashed into ``slots``
    buckets. Articles without terms get uniform shares and a null main topic. If ``output`` is set, the topic-term
    weights are published there as (``topic_no``, ``term``, ``weight``).
    """
    term_arrays = (
        F.coalesce(terms, F.array())
        for terms in (distinct_values("themes_v1"), mention_terms("name"))
    )
    terms_df = read_articles(spark, tables, spread=True).withColumn(
        "terms", F.array_union(*term_arrays)
    )
    hashing_tf = HashingTF(numFeatures=slots, inputCol="terms", outputCol="features")
    corpus = materialise(
        hashing_tf.transform(terms_df.select("record_id", "doc_id", "terms"))
    )
    has_terms = F.size("terms") > 0
    shares = F.array_repeat(F.lit(1 / topics), topics)
    if not corpus.filter(has_terms).isEmpty():
        shares = F.coalesce(
            fit_topic_distribution(corpus, "features", topics, slots, passes, seed),
            shares,
        )
    articles = materialise(
        corpus.select("record_id", "doc_id", "terms", shares.alias("shares"))
    )

    # Both broadcast DataFrames are small: one row per topic.
    term_weights = _topic_term_weights(articles, topics)
    if output:
        topic_totals = F.broadcast(
            term_weights.groupBy("topic_no").agg(F.sum("mass").alias("total"))
        )
        publish(
            term_weights.join(topic_totals, "topic_no").selectExpr(
                "topic_no", "term", "mass / total AS weight"
            ),
            output,
        )
    top_terms = (
        top_per_group(
            term_weights, ["topic_no"], [F.desc("mass"), "term"], TOP_TERM_COUNT
        )
        .groupBy(F.col("topic_no").alias("main_topic"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "term")))["term"].alias(
                "topic_terms"
            )
        )
    )
    main_topic = F.expr("int(array_position(shares, array_max(shares))) - 1")
    return (
        articles.withColumn("main_topic", F.when(has_terms, main_topic))
        .join(F.broadcast(top_terms), "main_topic", "left")
        .select(
            "record_id",
            "doc_id",
            F.col("shares").alias("topic_shares"),
            "main_topic",
            "topic_terms",
        )
    )
