"""Generate a small shop dataset with edge cases in every table.

All data is synthetic, including the log lines and the deliberately corrupted text. The data is
skewed: one user and one product each account for a third of the ratings, and a third of the product
vectors are duplicates.
"""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RECS_TYPE = pa.list_(pa.struct({"product_id": _ID, "score": pa.float64()}))
SCHEMAS = {
    "ratings": {"user_id": _ID, "product_id": _ID, "score": pa.float64(), "ts": _ID},
    "product_lines": {"line_no": _ID, "line": _TEXT},
    "rating_lines": {"line_no": _ID, "line": _TEXT},
    "app_logs": {"log_no": _ID, "received_at": _TIME, "line": _TEXT},
    "rating_messages": {"msg_no": _ID, "received_at": _TIME, "message": _TEXT},
    "recent_lists": {"list_key": _TEXT, "entries": pa.list_(_TEXT)},
    "similar_lists": {"product_id": _ID, "recs": _RECS_TYPE},
    "stored_recs": {"doc_no": _ID, "user_id": _ID, "recs": _RECS_TYPE},
    "product_factors": {"product_id": _ID, "features": pa.list_(pa.float32())},
    "user_factors": {"user_id": _ID, "features": pa.list_(pa.float32())},
}

GUEST, BEST_SELLER = 1, 7
USERS = [GUEST, 0, -5, 2**32 + 1, 2**63 - 1, -(2**63), *range(100, 140)]
PRODUCTS = [BEST_SELLER, 0, -3, 2**32 + 7, 2**63 - 1, -(2**63), *range(500, 570)]

# 2024-12-29 00:00 UTC. The streams span six days from this timestamp.
STREAM_START = 1_735_430_400

_SCORES = [1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]
_BAD_NUMBERS = [
    "",
    "x",
    "NaN",
    "1e999",
    "1.5d",
    "\u00a05",
    "\ufeff1",
    "\u0663",
    "9" * 20,
    '"4"',
]
_RATING_LOG_PREFIX = "PRODUCT_RATING_PREFIX:"


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _DataGenerator(seed)
    arrival_times = [STREAM_START + 1_300 * i for i in range(400)]
    ratings = generator.with_repeats([generator.stored_rating() for _ in range(900)])
    replayed_messages = ["|".join(map(str, rating)) for rating in ratings[:20]]
    messages = generator.with_repeats(
        [*map(generator.message, arrival_times), *replayed_messages]
    )
    rating_lines = [generator.line(",", generator.stored_rating()) for _ in range(300)]
    rating_lines += [
        generator.line(",", (user, product, 2.0, ts))
        for user, product, _, ts in ratings[:30]
    ]
    product_lines = [
        generator.product_line(product) for product in [*PRODUCTS[:-6], *PRODUCTS[4:12]]
    ]
    list_keys = [f"userId:{user}" for user in USERS[:-5]]
    return {
        "ratings": ratings + [(GUEST, BEST_SELLER, 5.0, 1_700_000_000)] * 60,
        "product_lines": _add_line_numbers(
            [*product_lines, "", "12^short", "x^n^c^e^u^c^t", "13^^^^^^"]
        ),
        "rating_lines": _add_line_numbers(
            generator.with_repeats([*rating_lines, "", "user,product,score,ts"])
        ),
        "app_logs": generator.stream(
            generator.with_repeats([*map(generator.log_line, arrival_times)])
        ),
        "rating_messages": generator.stream([*messages, None, ""])
        + _generate_late_messages(),
        "recent_lists": [
            (key, generator.recent_entries())
            for key in [*list_keys, "uid:7", "userId:07", "userId:+139"]
        ],
        "similar_lists": [(product, generator.recs(60)) for product in PRODUCTS[:-8]],
        "stored_recs": [
            (3 * i, generator.user(), generator.recs(12)) for i in range(50)
        ],
        "product_factors": generator.factors(PRODUCTS[:-4], copies=24),
        "user_factors": generator.factors(USERS[:-4], copies=3),
    }


def _generate_late_messages() -> list[tuple]:
    """Generate late-arriving messages for the guest user, with event times 20 seconds apart."""
    arrival_ts = STREAM_START + 7 * 86_400
    received_at = datetime.fromtimestamp(arrival_ts, UTC)
    messages = (
        f"{GUEST}|{500 + i % 9}|{1 + i % 5}|{arrival_ts - 20 * i}" for i in range(22)
    )
    return [
        (msg_no, received_at, message)
        for msg_no, message in enumerate(messages, start=10**9)
    ]


def _add_line_numbers(lines: list[str]) -> list[tuple]:
    return [(2 * index + 1, line) for index, line in enumerate(lines)]


class _DataGenerator(random.Random):
    def mostly(self, default, *edge_cases, odd_share: float = 0.06):
        return self.choice(edge_cases) if self.random() < odd_share else default

    def with_repeats(self, rows: list) -> list:
        """Replace every tenth row with a duplicate of the row three positions earlier."""
        return [
            rows[index - 3] if index % 10 == 9 else row
            for index, row in enumerate(rows)
        ]

    def user(self) -> int:
        return self.mostly(self.choice(USERS), GUEST, odd_share=1 / 3)

    def product(self) -> int:
        return self.mostly(self.choice(PRODUCTS), BEST_SELLER, odd_share=1 / 3)

    def stored_rating(self) -> tuple:
        month_boundaries = 1_704_038_399, 1_704_038_400, 1_704_067_199, 1_704_067_200
        edge_case_times = (
            None,
            0,
            -1,
            1_700_000_000_000,
            253_402_300_799,
            *month_boundaries,
        )
        return (
            self.mostly(self.user(), None),
            self.mostly(self.product(), None),
            self.mostly(self.choice(_SCORES), None, math.nan, math.inf, -1.0, 0.0, 9.0),
            self.mostly(
                1_700_000_000 + 400_000 * self.randrange(88),
                *edge_case_times,
                odd_share=0.15,
            ),
        )

    def field(self, value) -> str:
        text = self.mostly(
            str(value), f" {value}\t", f"+{value}", f"0{value}", f"{value}\x00"
        )
        return self.mostly(text, *_BAD_NUMBERS, odd_share=0.02)

    def line(self, separator: str, values: tuple) -> str:
        fields = [self.field(value) for value in values]
        return separator.join(self.mostly(fields, fields[:-1], [*fields, "extra", ""]))

    def message(self, arrival_ts: int) -> str:
        edge_case_times = (
            arrival_ts - 86_400,
            arrival_ts - 86_401,
            arrival_ts + 300,
            arrival_ts + 301,
            arrival_ts * 1000,
        )
        ts = self.mostly(
            arrival_ts - self.randrange(60), *edge_case_times, odd_share=0.15
        )
        return self.line("|", (self.user(), self.product(), self.choice(_SCORES), ts))

    def log_line(self, arrival_ts: int) -> str | None:
        message = self.message(arrival_ts)
        edge_cases = [
            None,
            "GET /health",
            f"INFO {_RATING_LOG_PREFIX} \t",
            f"{_RATING_LOG_PREFIX}{_RATING_LOG_PREFIX}{message}",
            f"{_RATING_LOG_PREFIX}\n{message} {_RATING_LOG_PREFIX}2|2|2|2",
            f"{_RATING_LOG_PREFIX.lower()}{message}",
            f"ERROR {_RATING_LOG_PREFIX}{message}\n\tat checkout",
        ]
        return self.mostly(
            f"INFO web {_RATING_LOG_PREFIX}{message}", *edge_cases, odd_share=0.3
        )

    def stream(self, payloads: list) -> list[tuple]:
        rows = [
            (
                1_000 * i + 5,
                datetime.fromtimestamp(STREAM_START + 1_300 * i + 0.5, UTC),
                payload,
            )
            for i, payload in enumerate(payloads)
        ]
        return self.sample(rows, len(rows))

    def product_line(self, product_id: int) -> str:
        categories = self.choices(
            ["Books", "books", " Books ", "Toys", "", "电子"], k=2
        )
        tags = self.choices(["sale", "sale ", "", *"abcdefgh"], k=self.randrange(7))
        name = self.mostly(f"Item {self.randrange(999)}", '\t"Quoted", too ', "A^B")
        url = f"https://img.example/{product_id}.png"
        return "^".join(
            [
                self.field(product_id),
                name,
                "1,2",
                "X1",
                url,
                "|".join(categories),
                "|".join(tags),
            ]
        )

    def recent_entries(self) -> list[str | None]:
        count = self.choice([0, 3, 12, 21, 30])
        pairs = [(self.product(), self.choice(_SCORES)) for _ in range(count)]
        return [self.mostly(self.line(":", pair), None) for pair in pairs]

    def recs(self, max_length: int) -> list:
        def make_entry() -> tuple | None:
            score = self.mostly(
                round(self.uniform(0.5, 1), 2), 0.6, None, math.nan, math.inf
            )
            return self.mostly((self.mostly(self.product(), None), score), None)

        return [
            make_entry()
            for _ in range(self.choice([0, 1, max_length // 3, max_length]))
        ]

    def factors(self, ids: list[int], copies: int) -> list[tuple]:
        """Generate vectors in three clusters, followed by duplicate, boundary and invalid ones."""

        def sample_vector(cluster: int) -> list[float]:
            return [(dim % 3 == cluster) + self.gauss(-0.2, 0.35) for dim in range(50)]

        threshold_vectors = [[3.0, 4.0] + [0.0] * 48, [1.0] + [0.0] * 49]
        invalid_vectors = [[], [1.0] * 49, [math.nan] * 50, [None] + [1.0] * 49]
        edge_cases = (
            [sample_vector(0)] * copies
            + threshold_vectors
            + [[0.0] * 50, [-1.0] * 50]
            + invalid_vectors
        )
        vectors = [
            sample_vector(i % 3) for i in range(len(ids) - len(edge_cases))
        ] + edge_cases
        return list(zip(ids, vectors, strict=True))
