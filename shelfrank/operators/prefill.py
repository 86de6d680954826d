"""Precompute recommendations from each user's recent ratings, without waiting for a new rating.

Every product that matches one of a user's recent ratings is a candidate, and is scored as in
``online``. A hub is a product that appears in many similarity lists, as best sellers usually do.
Joining all its raters to all those lists would be quadratic, so hubs are handled in two steps that
keep the result exact:

- For candidates already found through a non-hub product, the hub's contribution is looked up.
- Any other candidate has the same score for all users with the same hub ratings (their profile).
  These candidates are ranked once per profile, and each user gets the top ones that are not already
  among their rated products or candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import round_for_ordering
from shelfrank.operators import online, similar_lists
from shelfrank.operators.candidates import with_candidates
from shelfrank.operators.joins import lookup_join, find_skewed_keys, salted_join
from shelfrank.operators.ratings import PAIR_KEY, get_rated_pairs
from shelfrank.settings import OnlineSettings
from shelfrank.sources.scratch import materialize

# Products that appear in more similarity lists than this are treated as hubs.
HUB_LISTING_THRESHOLD = 1_000

_USER_KEY = ["user_id"]
_CANDIDATE_KEY = ["user_id", "candidate_id"]


def recommend_from_recent_ratings(
    recent_ratings: DataFrame,
    similarity_lists: DataFrame,
    ratings: DataFrame,
    settings: OnlineSettings = OnlineSettings(),
) -> DataFrame:
    """Return ``user_id, pos, product_id, score``, excluding a user's rated and recent products."""
    links = materialize(online.links(similarity_lists, settings.threshold))
    sum_aggs = [
        F.sum(term).alias(name)
        for name, term in online.tally(F.col("score"), settings).items()
    ]
    rating_stats = recent_ratings.groupBy(
        "user_id", F.col("product_id").alias("recent_id")
    ).agg(*sum_aggs)
    rating_stats = materialize(rating_stats)
    rated_pairs = ratings.select(*PAIR_KEY).union(
        rating_stats.select("user_id", "recent_id")
    )

    hubs = find_skewed_keys(links, ["recent_id"], HUB_LISTING_THRESHOLD)
    non_hub_stats = rating_stats.join(hubs, "recent_id", "left_anti")
    score_terms = online.terms(
        salted_join(non_hub_stats, links, ["recent_id"]), _USER_KEY
    )
    if not hubs.isEmpty():
        score_terms = materialize(online.added_up(score_terms, _USER_KEY))
        hub_inputs = [
            df.join(hubs, "recent_id", "left_semi") for df in (rating_stats, links)
        ]
        hub_matches = _find_hub_matches(
            score_terms.select(*_CANDIDATE_KEY), rated_pairs, *hub_inputs, settings
        )
        score_terms = score_terms.unionByName(online.terms(hub_matches, _USER_KEY))

    scored_candidates = online.scores(score_terms, _USER_KEY)
    unrated_candidates = scored_candidates.join(
        get_rated_pairs(rated_pairs).toDF(*_CANDIDATE_KEY), _CANDIDATE_KEY, "left_anti"
    )
    top_candidates = online.best_first(unrated_candidates, _USER_KEY, settings)
    return top_candidates.select(
        "user_id", "pos", F.col("candidate_id").alias("product_id"), "score"
    )


def _find_hub_matches(
    existing_candidates: DataFrame,
    rated_pairs: DataFrame,
    rating_stats: DataFrame,
    links: DataFrame,
    settings: OnlineSettings,
) -> DataFrame:
    """Return hub matches for existing candidates and for hub-only ones that could be recommended."""
    profile = F.sort_array(
        F.collect_list(F.struct(*rating_stats.drop("user_id").columns))
    )
    profiles = materialize(
        rating_stats.groupBy("user_id").agg(profile.alias("profile"))
    )
    profile_stats = (
        profiles.select("profile").distinct().select("profile", F.inline("profile"))
    )
    score_terms = online.terms(
        salted_join(profile_stats, links, ["recent_id"]), ["profile"]
    )
    profile_scores = online.scores(score_terms, ["profile"]).withColumnsRenamed(
        {"candidate_id": "other_id", "score": "sim"}
    )
    # Truncate each profile's ranking, leaving room for the most exclusions any of its users has.
    excluded_pairs = rated_pairs.union(existing_candidates)
    exclusion_counts = profiles.join(
        excluded_pairs.groupBy("user_id").count(), "user_id"
    )
    rank_limits = exclusion_counts.groupBy("profile").agg(
        (F.max("count") + settings.candidates).alias("depth")
    )
    rank_window = Window.partitionBy("profile").orderBy(
        round_for_ordering("sim").desc(), "other_id"
    )
    ranked_scores = profile_scores.withColumn(
        "place", F.row_number().over(rank_window)
    ).join(rank_limits, "profile")
    rankings = similar_lists.nest_pairs(
        ranked_scores.where("place <= depth"), owner="profile"
    )

    hub_candidates = with_candidates(
        profiles, rankings, excluded_pairs, settings.candidates
    )
    all_candidates = existing_candidates.union(
        hub_candidates.select("user_id", F.explode("candidates.candidate_id"))
    )
    return lookup_join(
        all_candidates.join(rating_stats, "user_id"),
        links,
        ["candidate_id", "recent_id"],
    )
