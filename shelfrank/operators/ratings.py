"""Filter, validate, merge and split rating rows (``user_id, product_id, score, ts``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite, deterministic_uniform
from shelfrank.functions.times import is_valid_ts
from shelfrank.operators.joins import repartition_for_parallelism
from shelfrank.operators.parsing import RATING_COLUMNS
from shelfrank.operators.ranking import add_global_row_number
from shelfrank.settings import SEED, ParamGrid

PAIR_KEY = ("user_id", "product_id")
OTHER_KEY = {"user_id": "product_id", "product_id": "user_id"}

# Bounds of the customer rating scale.
MIN_SCORE = 1
MAX_SCORE = 5

_DUPLICATES_PER_CHUNK = 100_000


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    return ratings.where(_has_both_ids())


def filter_trainable(ratings: DataFrame) -> DataFrame:
    """Keep the rows usable for training: those with both ids and a finite score."""
    return drop_null_ids(ratings).where(is_finite(F.col("score")))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs, regardless of score or timestamp."""
    return drop_null_ids(ratings).select(*PAIR_KEY).distinct()


def aggregate_pair_totals(ratings: DataFrame) -> DataFrame:
    """Compute sufficient statistics per user-product pair: score count, sum and sum of squares."""
    by_pair = filter_trainable(ratings).groupBy(*PAIR_KEY)
    return by_pair.agg(
        F.count("*").alias("rating_count"),
        F.sum("score").alias("score_sum"),
        F.sum(F.col("score") * F.col("score")).alias("square_sum"),
    )


def collect_rated_products(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's distinct rated products in ascending order, and their rating count.

    Duplicates are aggregated first, so a user's list is bounded by the catalog size.
    """
    products_by_user = (
        drop_null_ids(ratings)
        .groupBy(*PAIR_KEY)
        .count()
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list("product_id")).alias("ids"),
            F.sum("count").alias("rows"),
        )
    )
    return users.join(products_by_user, "user_id", "left").select(
        "user_id",
        F.coalesce("ids", F.array()).alias("product_ids"),
        F.coalesce("rows", F.lit(0)).alias("rating_count"),
    )


def build_dense_index(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``id, idx, rating_count``, indexing the ids in ``key`` from 0 in ascending order."""
    ids = (
        filter_trainable(ratings)
        .groupBy(F.col(key).alias("id"))
        .agg(F.count("*").alias("rating_count"))
    )
    index = (F.col("number") - 1).cast("int").alias("idx")
    return add_global_row_number(ids, ["id"], "number").select(
        "id", index, "rating_count"
    )


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings, returning the latest per user-product pair with its merge ``outcome``.

    Timestamp ties prefer incoming over existing ratings, then the later input line. Ties between
    existing ratings prefer the highest score.
    """
    null_line_no = F.lit(None).cast("bigint").alias("line_no")
    candidates = filter_trainable(existing).select(*RATING_COLUMNS, null_line_no)
    candidates = candidates.unionByName(incoming.select(*RATING_COLUMNS, "line_no"))
    merged = candidates.groupBy(*PAIR_KEY).agg(
        F.max(F.struct("ts", "line_no", "score")).alias("winner"),
        F.bool_or(F.col("line_no").isNull()).alias("was_stored"),
    )
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("winner.line_no").isNotNull(), "updated")
        .otherwise("kept")
    )
    return merged.select(
        *PAIR_KEY, "winner.score", "winner.ts", outcome.alias("outcome")
    )


def random_split(
    ratings: DataFrame, test_share: float = ParamGrid.test_share, seed: int = SEED
) -> DataFrame:
    """Return the trainable rows with a ``side`` column set to 'train' or 'test'.

    Assignment uses a hash of the row, so it is deterministic across file layouts and retries.
    Duplicate rows are numbered and assigned independently; otherwise one heavily duplicated row
    would skew the split ratio.
    """
    row_counts = filter_trainable(ratings).groupBy(*RATING_COLUMNS).count()
    chunks = row_counts.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), F.col("count"), F.lit(_DUPLICATES_PER_CHUNK))),
    )
    is_skewed = F.col("count") > _DUPLICATES_PER_CHUNK
    chunks = chunks.where(~is_skewed).unionByName(
        repartition_for_parallelism(chunks.where(is_skewed), *chunks.columns)
    )
    chunk_end = F.least(F.col("first") + _DUPLICATES_PER_CHUNK - 1, F.col("count"))
    numbered_rows = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    is_test = deterministic_uniform(seed, *RATING_COLUMNS, "copy") < test_share
    return numbered_rows.select(
        *RATING_COLUMNS, F.when(is_test, "test").otherwise("train").alias("side")
    )


def run_quality_checks(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``check_name, failed_rows, total_rows`` for eight checks, scanning the ratings once.

    Counts are rolled up from distinct rows to pairs to products, and each check is added at the
    grain it requires.
    """
    score = F.col("score")
    row_count = F.col("total_rows")
    has_score = is_finite(score).eqNullSafe(True)
    row_checks = {
        "null_user": F.when(F.col("user_id").isNull(), row_count),
        "null_product": F.when(F.col("product_id").isNull(), row_count),
        "no_score": F.when(~has_score, row_count),
        "score_range": F.when(
            has_score & ~score.between(MIN_SCORE, MAX_SCORE), row_count
        ),
        "bad_ts": F.when(~is_valid_ts(F.col("ts")).eqNullSafe(True), row_count),
        "repeated_row": row_count - 1,
    }
    per_row = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("total_rows"))
    per_pair = _roll_up_counts(per_row.withColumns(row_checks), *PAIR_KEY).withColumn(
        "repeated_pair", F.when(_has_both_ids(), row_count - 1)
    )
    catalog_ids = (
        products.select("product_id").distinct().withColumn("listed", F.lit(True))
    )
    is_unknown = F.col("product_id").isNotNull() & F.col("listed").isNull()
    per_product = (
        _roll_up_counts(per_pair, "product_id")
        .join(catalog_ids, "product_id", "left")
        .withColumn("unknown_product", F.when(is_unknown, row_count))
        .drop("listed")
    )
    checks = _roll_up_counts(per_product).unpivot(
        "total_rows", None, "check_name", "failed_rows"
    )
    return checks.select("check_name", "failed_rows", "total_rows")


def _roll_up_counts(counts: DataFrame, *keys: str) -> DataFrame:
    count_columns = [name for name in counts.columns if name not in RATING_COLUMNS]
    return counts.groupBy(*keys).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )


def _has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
