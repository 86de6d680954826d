"""Parse, deduplicate and rank the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import parse_labels
from shelfrank.operators.parsing import filter_valid_rows, parse_product_lines
from shelfrank.operators.ranking import latest_per_key, top_per_group
from shelfrank.settings import LIST_LENGTH


def parse_products(product_lines: DataFrame) -> DataFrame:
    """Parse each valid line of the catalog file into a row, keeping duplicate ids."""
    return filter_valid_rows(parse_product_lines(product_lines)).drop("line")


def get_latest_products(products: DataFrame) -> DataFrame:
    """Deduplicate by product id. Later lines in the catalog file supersede earlier ones."""
    return latest_per_key(products, "product_id", "line_no")


def get_top_products_by_category(
    catalog: DataFrame, product_statistics: DataFrame, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``top_n`` products in each category by rating count."""
    category_products = catalog.join(product_statistics, "product_id").withColumn(
        "category", F.explode(parse_labels(F.col("categories")))
    )
    top_products = top_per_group(
        category_products, ["category"], [F.desc("rating_count"), "product_id"], top_n
    )
    return top_products.select(
        "category", "pos", "product_id", "name", "rating_count", "avg_score"
    )
