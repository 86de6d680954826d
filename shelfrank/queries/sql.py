"""DuckDB subqueries and expressions shared by the reference SQL in this package."""


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(expr: str) -> str:
    expr = trim(expr)
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_decimal(expr: str) -> str:
    expr = trim(expr)
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def yearmonth(ts: str, time_zone: str = "UTC") -> str:
    valid_ts = f"CASE WHEN {ts} BETWEEN 0 AND 253402300799 THEN {ts} END"
    local_ts = f"timezone('{time_zone}', to_timestamp({valid_ts}))"
    return f"CAST(year({local_ts}) * 100 + month({local_ts}) AS INT)"


def split_labels(expr: str) -> str:
    labels = f"list_transform(string_split({expr}, '|'), lambda piece: {trim('piece')})"
    return f"list_distinct(list_filter({labels}, lambda piece: piece <> ''))"


def row_position(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS pos"


def parsed_ratings(table: str, column: str, separator: str) -> str:
    """Build a subquery that adds the split fields ``f`` and parsed rating columns to every row."""
    return f"""(
        SELECT *, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS product_id,
               {parse_decimal("f[3]")} AS score, {parse_integer("f[4]")} AS ts
        FROM (SELECT *, string_split({column}, '{separator}') AS f FROM {table}))"""


def events(messages: str) -> str:
    return f"""(
        SELECT msg_no, received_at, user_id, product_id, score, ts
        FROM {parsed_ratings(messages, "message", "|")} WHERE {WELL_FORMED})"""


def _valid_vectors(table: str, key: str) -> str:
    return f"""(
        SELECT {key}, CAST(features AS DOUBLE[]) AS v FROM {table}
        WHERE len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50)"""


WELL_FORMED = "user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL"
ARRIVAL_TS = "CAST(floor(epoch_us(received_at) / 1e6) AS BIGINT)"
ARRIVAL_DAY = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"

TRAINABLE = """(
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score))"""

EVENTS = events("rating_messages")

DELIVERED_RATINGS = f"""(
    SELECT line_no, user_id, product_id, score, ts
    FROM {parsed_ratings("rating_lines", "line", ",")} WHERE {WELL_FORMED})"""

PRODUCTS = f"""(
    SELECT line_no, {parse_integer("f[1]")} AS product_id, {trim("f[2]")} AS name,
           {trim("f[5]")} AS image_url, {trim("f[6]")} AS categories, {trim("f[7]")} AS tags
    FROM (SELECT line_no, string_split(line, '^') AS f FROM product_lines)
    WHERE len(f) >= 7 AND product_id IS NOT NULL)"""

CATALOG = f"""(
    SELECT * FROM {PRODUCTS} QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id))"""

PAYLOADS = f"""(
    SELECT log_no AS msg_no, received_at,
           {trim("string_split(line, 'PRODUCT_RATING_PREFIX:')[2]")} AS message
    FROM app_logs)"""

STORED_PAIRS = """(
    SELECT product_id, entry.product_id AS other_id, arg_max(entry.score, place) AS sim
    FROM (SELECT product_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place
          FROM similar_lists)
    WHERE entry.product_id IS NOT NULL AND isfinite(entry.score)
    GROUP BY 1, 2)"""

RECENTS = f"""(
    SELECT user_id, CAST(pos AS INT) AS pos, {parse_integer("string_split(entry, ':')[1]")} AS product_id,
           {parse_decimal("string_split(entry, ':')[2]")} AS score
    FROM (SELECT list_key, TRY_CAST(list_key[8:] AS BIGINT) AS user_id, unnest(entries) AS entry,
                 generate_subscripts(entries, 1) AS pos
          FROM recent_lists)
    WHERE list_key = 'userId:' || user_id AND pos <= 21
      AND product_id IS NOT NULL AND score IS NOT NULL)"""

LATEST_DOCUMENTS = """(
    SELECT user_id, doc_no, recs, count(*) OVER (PARTITION BY user_id) AS versions
    FROM stored_recs QUALIFY doc_no = max(doc_no) OVER (PARTITION BY user_id))"""

USER_VECTORS = _valid_vectors("user_factors", "user_id")
PRODUCT_VECTORS = _valid_vectors("product_factors", "product_id")

COSINE_SIMILARITIES = f"""(
    WITH sized AS (
        SELECT *, sqrt(list_dot_product(v, v)) AS size FROM {PRODUCT_VECTORS} WHERE size > 0)
    SELECT a.product_id, b.product_id AS other_id,
           list_dot_product(a.v, b.v) / (a.size * b.size) AS sim
    FROM sized a JOIN sized b ON a.product_id <> b.product_id)"""

POSITIVE_PREDICTIONS = f"""(
    SELECT user_id, product_id, list_dot_product(u.v, p.v) AS score
    FROM {USER_VECTORS} u JOIN {PRODUCT_VECTORS} p ON list_dot_product(u.v, p.v) > 0)"""

USER_LISTS = f"""(
    SELECT user_id, {row_position("user_id", "score DESC, product_id")}, product_id, score
    FROM {POSITIVE_PREDICTIONS} QUALIFY pos <= 20)"""


def period_statistics(new_ratings: str) -> str:
    """Build a query for monthly and all-time rating counts and mean scores per product.

    The statistics cover the rating history plus ``new_ratings``.
    """
    return f"""
    WITH rated AS (
        SELECT product_id, score, ts FROM ratings WHERE product_id IS NOT NULL
        UNION ALL SELECT product_id, score, ts FROM {new_ratings})
    SELECT product_id, yearmonth, count(*) AS rating_count,
           avg(score) FILTER (isfinite(score)) AS avg_score
    FROM (SELECT product_id, score, unnest([0, {yearmonth("ts")}]) AS yearmonth FROM rated)
    WHERE yearmonth IS NOT NULL GROUP BY ALL"""


def candidates(requests: str, pairs: str = STORED_PAIRS, rated: str = "ratings") -> str:
    """Build a subquery for the 20 most similar unrated products per requested user-product pair."""
    return f"""(
        SELECT user_id, product_id, {row_position("user_id, product_id", "sim DESC, other_id")},
               other_id AS candidate_id, sim
        FROM (SELECT DISTINCT user_id, product_id FROM {requests}) q
        JOIN {pairs} s USING (product_id)
        WHERE NOT EXISTS (
            SELECT 1 FROM {rated} r WHERE r.user_id = q.user_id AND r.product_id = s.other_id)
        QUALIFY pos <= 20)"""


# Online score components, aggregated over a join of similarities ``s`` and recent ratings ``r``.
SCORE_TERMS = """
    avg(s.sim * r.score) AS base_score,
    CAST(count(*) FILTER (r.score > 3) AS INT) AS boosts,
    CAST(count(*) FILTER (r.score <= 3) AS INT) AS penalties,
    base_score + log10(greatest(1, boosts)) - log10(greatest(1, penalties)) AS score"""


def online_scores(
    candidate_rows: str, pairs: str = STORED_PAIRS, recents: str = RECENTS
) -> str:
    return f"""(
        SELECT *, {row_position("user_id, product_id", "round(score, 9) DESC, candidate_id")}
        FROM (SELECT c.user_id, c.product_id, c.candidate_id, {SCORE_TERMS}
              FROM {candidate_rows} c JOIN {recents} r ON r.user_id = c.user_id
              JOIN {pairs} s ON s.product_id = c.candidate_id AND s.other_id = r.product_id
              WHERE s.sim > 0.6 GROUP BY 1, 2, 3))"""
