"""Shared table definitions. Job-specific tables are defined alongside their job."""

from shelfrank.sources.table import Table

RATING_DDL = "user_id bigint, product_id bigint, score double, ts bigint"
RECS_DDL = "recs array<struct<product_id: bigint, score: double>>"

# Raw input text files, one row per line.
PRODUCT_LINES = Table("product_lines", "line_no bigint, line string")
RATING_LINES = Table("rating_lines", "line_no bigint, line string")

# Streaming sources. Columns are offset, arrival time and text payload, in that order.
APP_LOGS = Table("app_logs", "log_no bigint, received_at timestamp, line string")
RATING_MESSAGES = Table(
    "rating_messages", "msg_no bigint, received_at timestamp, message string"
)

PRODUCTS = Table(
    "products",
    "line_no bigint, product_id bigint, name string, image_url string, categories string, "
    "tags string",
    lookup_key="product_id",
)

# The rating history. ``ts`` is in epoch seconds, and all columns are nullable.
RATINGS = Table("ratings", RATING_DDL, lookup_key="user_id")
PRODUCT_RATINGS = Table("ratings_by_product", RATING_DDL, lookup_key="product_id")

# A dump of the key-value store that holds each user's latest ratings.
RECENT_LISTS = Table(
    "recent_lists", "list_key string, entries array<string>", "list_key"
)

USER_FACTORS = Table(
    "user_factors", "user_id bigint, features array<float>", "user_id", versioned=True
)
PRODUCT_FACTORS = Table(
    "product_factors",
    "product_id bigint, features array<float>",
    "product_id",
    versioned=True,
)

# Offline recommendations per user, and similar products per product.
USER_RECS = Table("user_recs", f"user_id bigint, {RECS_DDL}")
SIMILAR_LISTS = Table(
    "similar_lists", f"product_id bigint, {RECS_DDL}", "product_id", versioned=True
)

# Online recommendations as persisted in a document store. A user can have multiple documents.
STORED_RECS = Table(
    "stored_recs",
    f"doc_no bigint, user_id bigint, {RECS_DDL}",
    "user_id",
    versioned=True,
)
