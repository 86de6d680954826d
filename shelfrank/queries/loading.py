"""Queries for loading, validating and cleaning stored data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import ratings, similar_lists
from shelfrank.operators.catalog import get_latest_products
from shelfrank.operators.factors import union_users_and_products
from shelfrank.operators.serving import latest_documents
from shelfrank.plans import (
    documents,
    loading,
    models,
    offline,
    products,
    statistics,
    stores,
)
from shelfrank.queries import sql
from shelfrank.queries.inputs import InputWarehouse
from shelfrank.sources.documents import DocumentStore
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import materialize, new_scratch_folder
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import (
    PRODUCT_LINES,
    PRODUCT_RATINGS,
    PRODUCTS,
    RATING_LINES,
    RATINGS,
    SIMILAR_LISTS,
    STORED_RECS,
)


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog and rating files and return a summary of both tables."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    loading.load_files(*inputs.delivered_files(), target)
    return loading.load_summary(target)


LOAD_TABLES_SQL = f"""
SELECT 'product' AS table_name, (SELECT count(*) FROM product_lines) AS lines_read,
       count(*) AS rows_stored,
       (SELECT count(*) FROM product_lines) - count(*) AS lines_quarantined,
       count(DISTINCT product_id) AS products, NULL AS users, NULL AS score_sum
FROM {sql.PRODUCTS}
UNION ALL
SELECT 'rating', (SELECT count(*) FROM rating_lines), count(*),
       (SELECT count(*) FROM rating_lines) - count(*), count(DISTINCT product_id),
       count(DISTINCT user_id), coalesce(sum(score), 0)
FROM {sql.DELIVERED_RATINGS}
"""


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog file and return the product table, with one row per valid line."""
    target = Warehouse.scratch(spark)
    loading.load_product_file(
        InputWarehouse(spark, data_dir).read(PRODUCT_LINES), target
    )
    return target.read(PRODUCTS)


LOAD_PRODUCTS_SQL = f"SELECT * FROM {sql.PRODUCTS}"


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating file and return the rating table, with one row per valid line."""
    target = Warehouse.scratch(spark)
    loading.load_rating_file(InputWarehouse(spark, data_dir).read(RATING_LINES), target)
    return target.read(loading.LOADED_RATINGS)


LOAD_RATINGS_SQL = f"SELECT * FROM {sql.DELIVERED_RATINGS}"


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from both input files with their rejection reasons."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    loading.check_files(*inputs.delivered_files(), target)
    return target.read(loading.LOAD_QUARANTINE)


LOAD_QUARANTINE_SQL = f"""
SELECT 'product' AS source, line_no, line AS raw,
       IF(len(string_split(line, '^')) < 7, 'too_few_fields', 'bad_product_id') AS reason
FROM product_lines ANTI JOIN {sql.PRODUCTS} USING (line_no)
UNION ALL
SELECT 'rating', line_no, line,
       CASE WHEN len(f) < 4 THEN 'too_few_fields' WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN product_id IS NULL THEN 'bad_product_id' WHEN score IS NULL THEN 'bad_score'
            ELSE 'bad_ts' END
FROM {sql.parsed_ratings("rating_lines", "line", ",")} WHERE NOT ({sql.WELL_FORMED})
"""


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating file into the history and return the latest rating per user and product."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    loading.merge_delivery(inputs.read(RATING_LINES), inputs, target)
    return target.read(loading.CURRENT_RATINGS)


MERGE_RATING_DELIVERY_SQL = f"""
SELECT user_id, product_id, score, ts,
       CASE WHEN bool_and(line_no IS NOT NULL) OVER pair THEN 'inserted'
            WHEN line_no IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT * FROM {sql.TRAINABLE} UNION ALL BY NAME SELECT * FROM {sql.DELIVERED_RATINGS})
WINDOW pair AS (PARTITION BY user_id, product_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id
    ORDER BY ts DESC NULLS LAST, line_no DESC NULLS LAST, score DESC) = 1
"""


def lookup_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products rated by each user in the rating events, using a key lookup."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.write(RATINGS, inputs.ratings())
    users = materialize(inputs.events().select("user_id").distinct())
    return ratings.collect_rated_products(
        users, target.read(RATINGS, KeySet(users, "user_id"))
    )


LOOKUP_RATED_PRODUCTS_SQL = f"""
SELECT user_id, list_sort(list_distinct(list(product_id))) AS product_ids,
       count(product_id) AS rating_count
FROM (SELECT DISTINCT user_id FROM {sql.EVENTS}) LEFT JOIN ratings USING (user_id)
GROUP BY user_id
"""


def lookup_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page for each product in the rating events, using lookups by product ID."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.write_all(
        {
            PRODUCTS: inputs.products(),
            PRODUCT_RATINGS: inputs.ratings(),
            SIMILAR_LISTS: inputs.similar_lists(),
        }
    )
    return products.build_product_pages(inputs.events(), target)


LOOKUP_PRODUCT_PAGES_SQL = f"""
WITH summaries AS (
    SELECT product_id, count(*) AS rating_count, count(DISTINCT user_id) AS raters,
           avg(score) FILTER (isfinite(score)) AS avg_score
    FROM ratings GROUP BY 1),
related AS (
    SELECT p.product_id,
           list(struct_pack(product_id := other_id, name, sim) ORDER BY sim DESC, other_id) AS best
    FROM {sql.STORED_PAIRS} p JOIN {sql.CATALOG} c ON c.product_id = other_id
    WHERE sim > 0.6 AND other_id <> p.product_id GROUP BY 1)
SELECT product_id, name, image_url, coalesce(rating_count, 0) AS rating_count,
       coalesce(raters, 0) AS raters, avg_score, coalesce(best[:20], []) AS related
FROM (SELECT DISTINCT product_id FROM {sql.EVENTS}) LEFT JOIN {sql.CATALOG} USING (product_id)
LEFT JOIN summaries USING (product_id) LEFT JOIN related USING (product_id)
"""


def retire_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove products not in the catalog and report the outcome for each stored list and vector."""
    inputs = InputWarehouse(spark, data_dir)
    return products.remove_unlisted_products(
        inputs.products(), inputs, Warehouse.scratch(spark)
    )


RETIRE_PRODUCTS_SQL = f"""
WITH listed AS (SELECT product_id FROM {sql.PRODUCTS}),
stores AS (
    SELECT *, store = 'online' OR owner_id IN (FROM listed) AS stays FROM (
        SELECT 'similar' AS store, product_id AS owner_id, recs FROM similar_lists
        UNION ALL SELECT 'online', user_id, recs FROM {sql.LATEST_DOCUMENTS}
        UNION ALL SELECT 'factors', product_id, NULL FROM product_factors)),
kept AS (
    SELECT store, owner_id, list(entry ORDER BY place) AS entries
    FROM (SELECT *, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place FROM stores)
    WHERE entry.product_id IN (FROM listed) GROUP BY 1, 2),
cleaned AS (
    SELECT *, IF(stays AND store <> 'factors', coalesce(entries, []), NULL) AS remaining
    FROM stores LEFT JOIN kept USING (store, owner_id))
SELECT store, owner_id,
       IF(stays, IF(len(remaining) < len(recs), 'trimmed', 'kept'), 'deleted') AS outcome,
       len(recs) - len(remaining) AS removed, remaining AS recs
FROM cleaned
"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that fail each of the eight pre-training data quality checks."""
    inputs = InputWarehouse(spark, data_dir)
    return ratings.run_quality_checks(inputs.ratings(), inputs.products())


VALIDATE_RATINGS_SQL = f"""
SELECT check_name, failed_rows, total_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(product_id) AS null_product,
           count(*) - count(*) FILTER (isfinite(score)) AS no_score,
           count(*) FILTER (isfinite(score) AND score NOT BETWEEN 1 AND 5) AS score_range,
           count(*) - count(*) FILTER (ts BETWEEN 0 AND 253402300799) AS bad_ts,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(*) FILTER (has_ids) - count(DISTINCT (user_id, product_id)) FILTER (has_ids)
               AS repeated_pair,
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM {sql.PRODUCTS}))
               AS unknown_product
    FROM (SELECT *, user_id IS NOT NULL AND product_id IS NOT NULL AS has_ids FROM ratings)
) UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the mappings from 64-bit user and product IDs to zero-based indexes."""
    target = Warehouse.scratch(spark)
    models.store_id_indexes(InputWarehouse(spark, data_dir).ratings(), target)
    return union_users_and_products(
        target.read(models.USER_INDEX), target.read(models.PRODUCT_INDEX)
    )


DENSE_ID_INDEX_SQL = f"""
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INT) AS idx,
       count(*) AS rating_count
FROM (SELECT unnest(['user', 'product']) AS kind, unnest([user_id, product_id]) AS id
      FROM {sql.TRAINABLE})
GROUP BY kind, id
"""


def exchange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all eight application collections and compare the content read back to the source."""
    inputs = InputWarehouse(spark, data_dir)
    store = DocumentStore(new_scratch_folder(spark, "documents"))
    derived = Warehouse.scratch(spark)
    statistics.refresh_statistics(inputs.ratings(), derived)
    offline.refresh_user_lists(models.load_model(inputs), derived)
    collection_dfs = {
        "Product": inputs.products(),
        "Rating": inputs.ratings(),
        "ProductRecs": inputs.similar_lists(),
        "StreamRecs": inputs.read(STORED_RECS),
    }
    for name in documents.COLLECTIONS.keys() - collection_dfs.keys():
        collection_dfs[name] = derived.read(documents.COLLECTIONS[name].table)
    documents.export_collections(spark, collection_dfs, store)

    expected = collection_dfs | {
        "Product": get_latest_products(collection_dfs["Product"]),
        "StreamRecs": latest_documents(collection_dfs["StreamRecs"]),
    }
    reports = (
        documents.compare_collection(store, name, expected[name])
        for name in sorted(expected)
    )
    return reduce(DataFrame.unionByName, reports)


EXCHANGE_DOCUMENTS_SQL = f"""
WITH sizes(collection, documents, list_entries) AS (
    SELECT 'Product', count(*), 0 FROM {sql.CATALOG}
    UNION ALL SELECT 'Rating', count(*), 0 FROM ratings
    UNION ALL SELECT 'ProductRecs', count(*), sum(len(recs)) FROM similar_lists
    UNION ALL SELECT 'StreamRecs', count(*), sum(len(recs)) FROM {sql.LATEST_DOCUMENTS}
    UNION ALL SELECT 'UserRecs', count(DISTINCT user_id), count(*) FROM {sql.USER_LISTS}
    UNION ALL SELECT 'RateMoreProducts', count(DISTINCT product_id), 0 FROM ratings
    UNION ALL SELECT 'AverageProducts', count(DISTINCT product_id), 0 FROM ratings
    UNION ALL SELECT 'RateMoreRecentlyProducts', count(yearmonth), 0
    FROM (SELECT DISTINCT product_id, {sql.yearmonth("ts")} AS yearmonth FROM ratings)
    WHERE product_id IS NOT NULL)
SELECT collection, documents, CAST(coalesce(list_entries, 0) AS BIGINT) AS list_entries,
       0 AS missing, 0 AS unexpected
FROM sizes
"""


def compact_stored_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the online store by dropping stale document versions left by concurrent writers."""
    return stores.compact_documents(
        InputWarehouse(spark, data_dir), Warehouse.scratch(spark)
    )


COMPACT_STORED_RECS_SQL = f"SELECT * FROM {sql.LATEST_DOCUMENTS}"


def audit_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, low-similarity, asymmetric and non-catalog entries per list."""
    inputs = InputWarehouse(spark, data_dir)
    return similar_lists.audit_lists(inputs.similar_lists(), inputs.products())


AUDIT_SIMILAR_LISTS_SQL = f"""
WITH pairs AS {sql.STORED_PAIRS},
sizes AS (
    SELECT product_id, len(recs) AS entries,
           len(list_filter(recs, lambda e: e.product_id IS NOT NULL AND isfinite(e.score))) AS sound
    FROM similar_lists)
SELECT sizes.product_id, entries, entries - sound AS broken, sound - count(p.sim) AS repeated,
       count(*) FILTER (p.other_id = p.product_id) AS self_pairs,
       count(*) FILTER (p.sim <= 0.6) AS weak,
       count(p.sim) - count(back.sim) AS one_way,
       count(p.sim) - count(listed.product_id) AS unlisted
FROM sizes LEFT JOIN pairs p ON p.product_id = sizes.product_id
LEFT JOIN pairs back ON back.product_id = p.other_id AND back.other_id = p.product_id
LEFT JOIN {sql.CATALOG} listed ON listed.product_id = p.other_id
GROUP BY sizes.product_id, entries, sound
"""
