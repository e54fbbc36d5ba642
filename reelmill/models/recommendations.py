"""Recommend the films a user is likely to rate next, using item-based collaborative filtering and popularity."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.models import is_held_out
from reelmill.operators.dedup import top_n_per_key
from reelmill.operators.numbering import with_sorted_index
from reelmill.operators.sketches import estimate_jaccard_similarity
from reelmill.operators.skew import detect_skew, broadcast_or_salted_join
from reelmill.plans.ratings.validation import RATING_KEY_COLUMNS, read_latest_ratings
from reelmill.runtime import (
    compute_partition_count,
    checkpoint_with_metrics,
    run_concurrently,
    staged,
)
from reelmill.sinks.warehouse import Warehouse

DEFAULT_NEIGHBOURS = 5
MIN_SHARED_RATERS = 3

# Shrinkage term added to a film's rater count to down-weight similarities based on few raters.
AUDIENCE_PRIOR = 20
POPULARITY_WEIGHT = 10

_RANKS_PER_ROW = 10_000
_RATINGS_PER_CELL = 4_000_000
_RATINGS_PER_BATCH = 20_000


def recommend_films(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    neighbours: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Write each user's top ten unrated films to the `recommendations` table, training without held-out ratings.

    `neighbours` is the number of similar films scored per rated film. Higher values give more diverse
    recommendations but cost more to compute.
    """
    train_df = staged(
        read_latest_ratings(spark, source)
        .filter(~is_held_out("line_no"))
        .select(*RATING_KEY_COLUMNS)
    )
    return Warehouse(spark, target).store(
        "recommendations", recommend(train_df, neighbours=neighbours)
    )


def recommend(
    ratings: DataFrame, top_n: int = 10, neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return the `top_n` films for each user, given materialised, distinct (`user_id`, `movie_id`) pairs.

    Each rated film scores its nearest `neighbours` by the estimated fraction of its raters who also
    rated them, and popular films get an additional score for every user. There is no cross join of
    users and films: the number of candidates is linear in the number of ratings.

    Users are hash-partitioned into cells, and each cell receives each of its films' neighbour lists once, so
    scores are generated and summed without a shuffle. Only hot users' scores are spread across tasks.
    """
    spark = ratings.sparkSession
    similarities, popularity, hot_users = run_concurrently(
        spark,
        lambda: _find_item_neighbours(ratings, neighbours),
        lambda: _rank_by_popularity(ratings),
        lambda: detect_skew(ratings, "user_id"),
    )
    if not hot_users:
        return _recommend_by_cell(ratings, similarities[0], popularity[0], top_n)
    with_slice_counts = hot_users.sized(ratings, "user_id")
    regular_ratings, hot_ratings = (
        with_slice_counts.filter(f"_slices {op} 1").select(*RATING_KEY_COLUMNS)
        for op in "=>"
    )
    return _recommend_by_cell(
        regular_ratings, similarities[0], popularity[0], top_n
    ).union(_recommend_by_shuffle(hot_ratings, similarities, popularity, top_n))


def _recommend_by_cell(
    ratings: DataFrame, similarities: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Recommend films for non-hot users, who need only a bounded prefix of the popularity ranking."""
    user_counts = ratings.groupBy("user_id").count()
    total_ratings, max_user_ratings = user_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    top_films = (
        popularity.filter(f"place < {max_user_ratings + top_n}")
        .toArrow()
        .sort_by("place")
    )
    num_cells = compute_partition_count(
        ratings.sparkSession, total_ratings, _RATINGS_PER_CELL
    )
    ratings = ratings.selectExpr(
        f"pmod(hash(user_id), {num_cells}) AS cell", *RATING_KEY_COLUMNS
    )
    neighbour_lists = similarities.groupBy("movie_id").agg(
        F.expr("collect_list(struct(other, score)) AS votes")
    )
    neighbour_lists = neighbour_lists.selectExpr(
        "movie_id AS film", "votes.other AS others", "votes.score AS scores"
    )
    neighbour_lists = (
        ratings.selectExpr("cell AS to_cell", "movie_id AS film")
        .distinct()
        .join(neighbour_lists, "film")
    )
    grouped = ratings.repartitionById(num_cells, "cell").groupBy("cell")
    return grouped.cogroup(
        neighbour_lists.repartitionById(num_cells, "to_cell").groupBy("to_cell")
    ).applyInArrow(
        _make_cell_scorer(
            top_films["movie_id"].to_numpy(), top_films["score"].to_numpy(), top_n
        ),
        "user_id bigint, rank_no int, movie_id bigint, score double",
    )


def _make_cell_scorer(
    popular_films: np.ndarray, popularity_scores: np.ndarray, top_n: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-cell scoring function. It is a closure so executors do not need to import this package."""

    def score_batch(
        users: np.ndarray, films: np.ndarray, neighbour_lists: pa.Table
    ) -> pa.Table:
        unique_users, rating_counts = np.unique(users, return_counts=True)
        candidate_counts = np.minimum(rating_counts + top_n, len(popular_films))
        popularity_ranks = np.arange(candidate_counts.sum()) - np.repeat(
            candidate_counts.cumsum() - candidate_counts, candidate_counts
        )
        neighbour_ids, neighbour_scores = (
            neighbour_lists[name].combine_chunks() for name in ("others", "scores")
        )
        exclusions = users, films, np.full(len(users), -np.inf)
        similar = (
            users[neighbour_ids.value_parent_indices().to_numpy()],
            neighbour_ids.flatten(),
            neighbour_scores.flatten(),
        )
        popular = (
            np.repeat(unique_users, candidate_counts),
            popular_films[popularity_ranks],
            popularity_scores[popularity_ranks],
        )
        candidates = pa.table(
            list(map(np.concatenate, zip(exclusions, similar, popular))),
            ["user", "film", "score"],
        )
        totals = candidates.group_by(["user", "film"], use_threads=False).aggregate(
            [("score", "sum")]
        )
        user, film, score = (
            totals[name].to_numpy() for name in ("user", "film", "score_sum")
        )
        order = np.lexsort((film, -score, user))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(user[order], user[order])
        top_n_mask = (rank <= top_n) & (score[order] > 0)
        order = order[top_n_mask]
        rank = rank[top_n_mask].astype(np.int32)
        return pa.table(
            [user[order], rank, film[order], score[order]],
            ["user_id", "rank_no", "movie_id", "score"],
        )

    def score_cell(ratings: pa.Table, neighbour_lists: pa.Table) -> pa.Table:
        ratings, neighbour_lists = (
            ratings.sort_by([(name, "ascending") for name in RATING_KEY_COLUMNS]),
            neighbour_lists.combine_chunks(),
        )
        users, films = (
            ratings[name].cast(pa.int64()).to_numpy() for name in RATING_KEY_COLUMNS
        )
        film_indices = pc.index_in(
            ratings["movie_id"], neighbour_lists["film"].combine_chunks()
        )
        batch_bounds = [
            *np.unique(np.searchsorted(users, users[::_RATINGS_PER_BATCH])),
            len(users),
        ]
        batches = (slice(start, end) for start, end in pairwise(batch_bounds))
        return pa.concat_tables(
            score_batch(
                users[batch], films[batch], neighbour_lists.take(film_indices[batch])
            )
            for batch in batches
        )

    return score_cell


def _recommend_by_shuffle(
    ratings: DataFrame,
    similarities: tuple[DataFrame, int],
    popularity: tuple[DataFrame, int],
    top_n: int,
) -> DataFrame:
    """Recommend films for users with any number of ratings, at the cost of shuffling one row per partial score."""
    similar = broadcast_or_salted_join(
        ratings, *similarities, "movie_id", "user_id"
    ).select("user_id", "other", "score")
    popular = broadcast_or_salted_join(
        _generate_candidate_ranks(ratings, top_n), *popularity, "place", "user_id"
    ).select(*RATING_KEY_COLUMNS, "score")
    exclusions = ratings.selectExpr(*RATING_KEY_COLUMNS, "double('-infinity') AS score")
    scored = (
        exclusions.union(similar)
        .union(popular)
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.expr("sum(score) AS score"))
    )
    recommendations = top_n_per_key(
        scored.filter("score > 0"), ["user_id"], [F.desc("score"), "movie_id"], top_n
    )
    return recommendations.select("user_id", "rank_no", "movie_id", "score")


def _find_item_neighbours(ratings: DataFrame, neighbours: int) -> tuple[DataFrame, int]:
    """Return the similarity `score` from each film to each of its neighbours (`other`), and the row count."""
    overlaps = estimate_jaccard_similarity(
        ratings.selectExpr("movie_id AS item", "user_id AS member"),
        neighbours,
        MIN_SHARED_RATERS,
    )
    scores = overlaps.selectExpr(
        "item AS movie_id", "other", f"shared / (size + {AUDIENCE_PRIOR}) AS score"
    )
    scores = staged(scores)
    return scores, scores.count()


def _rank_by_popularity(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return each film's popularity rank (`place`) and `score`, and the number of films."""
    film_counts, totals = checkpoint_with_metrics(
        ratings.groupBy("movie_id").count(),
        films=F.count("*"),
        ratings=F.expr("coalesce(sum(count), 1)"),
    )
    ranked = with_sorted_index(film_counts, [F.desc("count"), "movie_id"], "place")
    score_expr = f"count * {POPULARITY_WEIGHT} / {totals['ratings']} AS score"
    return ranked.selectExpr("place", "movie_id", score_expr), totals["films"]


def _generate_candidate_ranks(ratings: DataFrame, top_n: int) -> DataFrame:
    """Generate the first `n + top_n` popularity ranks for each user with `n` ratings, as at most `n` are already rated."""
    return (
        ratings.groupBy("user_id")
        .agg(F.expr(f"count(1) + {top_n - 1} AS last"))
        .selectExpr("*", f"explode(sequence(0L, last, {_RANKS_PER_ROW})) AS first")
        .selectExpr(
            "user_id",
            f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS place",
        )
    )
