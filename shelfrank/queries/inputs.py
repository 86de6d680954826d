"""Readers that load and parse a data directory's input tables for the queries."""

from pyspark.sql import DataFrame

from shelfrank.operators import recents
from shelfrank.operators.catalog import parse_products
from shelfrank.operators.parsing import filter_valid_rows, parse_messages
from shelfrank.sources.streams import FolderChannel
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import (
    APP_LOGS,
    PRODUCT_LINES,
    RATING_LINES,
    RATING_MESSAGES,
    RATINGS,
    RECENT_LISTS,
    SIMILAR_LISTS,
)


class InputWarehouse(Warehouse):
    """A warehouse that also holds the raw input files and the archives of both streams."""

    def delivered_files(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw lines of the catalog file and the ratings file."""
        return self.read(PRODUCT_LINES), self.read(RATING_LINES)

    def ratings(self) -> DataFrame:
        return self.read(RATINGS)

    def products(self) -> DataFrame:
        return parse_products(self.read(PRODUCT_LINES))

    def events(self) -> DataFrame:
        """Return the valid rating messages as a batch DataFrame."""
        return filter_valid_rows(parse_messages(self.read(RATING_MESSAGES))).drop(
            "message"
        )

    def recents(self) -> DataFrame:
        return recents.from_lists(self.read(RECENT_LISTS))

    def similar_lists(self) -> DataFrame:
        return self.read(SIMILAR_LISTS)

    def log_stream(self) -> FolderChannel:
        return FolderChannel(self.location(APP_LOGS), self.format)

    def message_stream(self) -> FolderChannel:
        return FolderChannel(self.location(RATING_MESSAGES), self.format)
