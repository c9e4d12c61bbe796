"""Personalized, popularity-based recommendations of items that each user has not yet viewed.

Each item is ranked by viewer count in two groups (the `shelf` column): its category and the full catalogue.
The model assumes that a user picks a category in proportion to their viewing history, or occasionally the
full catalogue, and then picks an item in proportion to its share of that group's viewers.

Under this model, only the highest-ranked unseen items in each group can appear in a user's top N. Scoring
only those candidates gives the exact result without a cross join of users and items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.models.training import compute_training_cutoff
from tidewatch.operators.joins import lookup, with_group_totals
from tidewatch.operators.ranking import order_by_count_desc, top_n
from tidewatch.operators.rows import alias_columns
from tidewatch.operators.timeline import Timeline, sum_before
from tidewatch.plans.items import views
from tidewatch.session import materialize

_CATALOGUE, _NO_CATEGORY = "catalogue", "none"
# Weight of the global popularity prior, as a pseudo-count of items viewed by the user.
_GLOBAL_POPULARITY_WEIGHT = 10


def personal_hot_items(events: DataFrame, n: int = 10) -> DataFrame:
    """Run `recommend_items` on views up to the training cutoff, holding out later views for evaluation."""
    view_events = views(events, "user_id", "item_id")
    return recommend_items(
        view_events.filter(F.col("ts") <= compute_training_cutoff(view_events)), n
    )


def recommend_items(view_events: DataFrame, n: int = 10) -> DataFrame:
    """Return up to `n` unseen items that each user is most likely to view next, as `user_id`, `rnk` and `item_id`."""
    user_items = materialize(
        view_events.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        )
    )
    ranked_items = materialize(_rank_items_by_group(user_items))
    ranks_by_item = ranked_items.groupBy("item_id").agg(
        F.collect_list(F.struct("shelf", "place")).alias("spots")
    )
    seen_ranks = materialize(
        lookup(user_items, ranks_by_item, ["item_id"]).select(
            "user_id", F.inline("spots")
        )
    )

    weight = F.when(F.col("shelf") == _CATALOGUE, _GLOBAL_POPULARITY_WEIGHT).otherwise(
        F.col("n_seen")
    )
    # Category candidates can also be picked from the full catalogue, so add their global popularity score.
    global_score = F.when(F.col("shelf") == _CATALOGUE, 0).otherwise(
        _GLOBAL_POPULARITY_WEIGHT * F.col("overall_share")
    )
    scores = (
        lookup(_top_unseen_ranks(seen_ranks, n), ranked_items, ["shelf", "place"])
        .groupBy("user_id", "item_id")
        .agg(F.max(weight * F.col("share") + global_score).alias("score"))
    )
    return top_n(
        scores, ["user_id"], order_by_count_desc("item_id", "score"), n
    ).select("user_id", "rnk", "item_id")


def _rank_items_by_group(user_items: DataFrame) -> DataFrame:
    """Return each item's 1-based rank (`place`) in both of its groups, with its group and overall viewer shares."""
    category_counts = user_items.groupBy("item_id", "category_id").count()
    items = category_counts.groupBy("item_id").agg(
        F.sum("count").alias("viewers"),
        F.max(F.struct("count", "category_id"))["category_id"].alias("home"),
    )
    primary_category = F.coalesce(F.col("home").cast("string"), F.lit(_NO_CATEGORY))
    item_groups = items.select(
        "item_id",
        "viewers",
        F.explode(F.array(primary_category, F.lit(_CATALOGUE))).alias("shelf"),
    )
    shares = with_group_totals(item_groups, ["shelf"], total=F.sum("viewers")).select(
        "shelf",
        "item_id",
        *alias_columns(
            unpopularity=-F.col("viewers"),
            share=F.col("viewers") / F.col("total"),
            overall_share=F.try_divide("viewers", F.lit(user_items.count())),
        ),
    )
    timeline = Timeline.of(materialize(shares), ["shelf"], ("unpopularity", "item_id"))
    return timeline.scan(ahead=sum_before(F.lit(1))).rows.withColumn(
        "place", F.col("ahead") + 1
    )


def _top_unseen_ranks(seen_ranks: DataFrame, n: int) -> DataFrame:
    """Return the top `n` unseen ranks and the seen item count for each user and group in `seen_ranks`."""
    running_counts = (
        Timeline.of(seen_ranks, ["user_id", "shelf"], ("place",))
        .scan(seen_ahead=sum_before(F.lit(1)))
        .rows
    )
    unseen_ahead = F.col("place") - 1 - F.col("seen_ahead")
    # The i-th unseen rank is i plus the number of seen ranks preceded by fewer than i unseen ranks.
    unseen_ranks = F.array(*(i + F.count_if(unseen_ahead < i) for i in range(1, n + 1)))
    return (
        running_counts.groupBy("user_id", "shelf")
        .agg(F.count("*").alias("n_seen"), unseen_ranks.alias("places"))
        .select("user_id", "shelf", "n_seen", F.explode("places").alias("place"))
    )
