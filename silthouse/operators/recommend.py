"""Item recommendations based on user category affinity and item popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silthouse.operators.latest import top_per_group
from silthouse.operators.numbering import rank_within_group
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, shared_folder
from silthouse.sources.folders import Folder

# Weight of the overall popularity prior, as a pseudo-count of a user's items.
PRIOR_ITEMS = 5.0
# Candidate ranks are exploded in chunks of this size to spread a heavy user across tasks.
POSITIONS_PER_ROW = 1000
_OVERALL_CATEGORY = "all"


def recommend(
    interactions: DataFrame, categories: DataFrame, count: int = 10
) -> DataFrame:
    """Return each user's top ``count`` unseen items among those other users interacted with.

    Args:
        interactions: Non-null ``user`` and ``item`` pairs. Duplicates count once.
        categories: One row per ``item`` with its ``category``, which may be missing.

    Returns ``user``, ``position``, ``item`` and ``score``. A user is modelled as choosing either a
    category's popularity ranking, in proportion to their past interactions, or the overall ranking,
    and then an item by its share of that ranking. The score is the item's resulting probability.

    Within a ranking, less popular items score lower. For a user who has seen ``n`` of its items,
    only the top ``n + count`` are therefore candidates. Scoring these gives the exact top items
    without a cross join of users and items.
    """
    with shared_folder(interactions.sparkSession).draft() as temp_dir:
        interactions = materialize(
            interactions.select("user", "item").distinct(), temp_dir
        )
        rankings = materialize(
            _popularity_rankings(interactions, categories, temp_dir), temp_dir
        )
        categorized = join_dimension(
            interactions, rankings.select("item", "chart"), "item", "inner"
        )
        seen_counts = materialize(
            categorized.groupBy("user", "chart").agg(F.count("*").alias("own")),
            temp_dir,
        )
        return materialize(
            _top_unseen_items(interactions, rankings, seen_counts, count)
        )


def _top_unseen_items(
    interactions: DataFrame, rankings: DataFrame, seen_counts: DataFrame, count: int
) -> DataFrame:
    ranked_items = rankings.select(
        F.struct("chart", "rank").alias("place"), "item", "share", "overall"
    )
    affinity = F.when(
        F.col("chart") != _OVERALL_CATEGORY, F.col("own") * F.col("share")
    ).otherwise(0.0)
    weights = (
        join_dimension(
            _candidate_ranks(seen_counts, count), ranked_items, "place", "inner"
        )
        .select(
            "user", "item", (affinity + PRIOR_ITEMS * F.col("overall")).alias("weight")
        )
        .join(interactions, ["user", "item"], "left_anti")
        .groupBy("user", "item")
        .agg(F.max("weight").alias("weight"))
    )
    top_items = top_per_group(
        weights, ["user"], [F.desc("weight"), F.col("item")], count, "position"
    )
    score = F.col("weight") / (F.col("own") + PRIOR_ITEMS)
    user_totals = seen_counts.filter(F.col("chart") == _OVERALL_CATEGORY)
    return top_items.join(user_totals, "user").select(
        "user", "position", "item", score.alias("score")
    )


def _candidate_ranks(seen_counts: DataFrame, count: int) -> DataFrame:
    """Explode each user and ranking into one row per candidate rank, keyed by ``place``."""
    max_rank = F.col("own") + count
    chunk_start = F.col("first")
    ranks = F.sequence(
        chunk_start, F.least(max_rank, chunk_start + POSITIONS_PER_ROW - 1)
    )
    return (
        seen_counts.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(POSITIONS_PER_ROW)))
        )
        .repartition("user", "first")
        .withColumn("rank", F.explode(ranks))
        .withColumn("place", F.struct("chart", "rank"))
    )


def _popularity_rankings(
    interactions: DataFrame, categories: DataFrame, temp_dir: Folder
) -> DataFrame:
    """Return each item's ``rank`` and ``share`` of users, both overall and within its category."""
    category_label = F.concat(F.lit("category "), F.col("category").cast("string"))
    item_counts = materialize(
        interactions.groupBy("item")
        .agg(F.count("*").alias("users"))
        .join(categories, "item", "left")
        .select(
            "item",
            "users",
            F.explode(F.array(F.lit(_OVERALL_CATEGORY), category_label)).alias("chart"),
        )
        .filter("chart IS NOT NULL"),
        temp_dir,
    )
    totals = item_counts.groupBy("chart").agg(F.sum("users").alias("chart_users"))
    overall_total = (
        totals.filter(F.col("chart") == _OVERALL_CATEGORY)
        .select("chart_users")
        .scalar()
    )
    ranked = rank_within_group(item_counts, "chart", "users", "item", "rank")
    return join_dimension(ranked, totals, "chart", unjoined=item_counts).select(
        "chart",
        "rank",
        "item",
        (F.col("users") / F.col("chart_users")).alias("share"),
        (F.col("users") / overall_total).alias("overall"),
    )
