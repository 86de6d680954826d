"""Default settings shared by the batch and streaming jobs."""

from dataclasses import dataclass

SEED = 42

# Recommendation defaults: entries per list, recent ratings read per user, the cosine similarity
# that a product pair must exceed, and the score above which a rating counts as a like.
LIST_LENGTH = 20
RECENT_LENGTH = 21
SIMILARITY_THRESHOLD = 0.6
LIKE_THRESHOLD = 3.0

# Scores are rounded to this many decimals for sorting, so summation order cannot break a tie.
ORDER_DECIMALS = 9

# Wire formats: the rating marker in a log line, the key of forwarded messages, and the key
# prefix of a user's list in the recent-ratings store.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"
FORWARD_KEY = "logProcessor"
RECENT_KEY_PREFIX = "userId:"

BATCH_INTERVAL = "2 seconds"

# Number of latent factors.
RANK = 50


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``implicit`` treats ratings as implicit feedback and ignores scores."""

    rank: int = RANK
    iterations: int = 5
    regularisation: float = 0.01
    implicit: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter grid and the fraction of ratings held out for evaluation."""

    ranks: tuple[int, ...] = (100, 200, 250)
    regularisations: tuple[float, ...] = (1.0, 0.1, 0.01, 0.001)
    iterations: int = 5
    test_share: float = 0.2
    seed: int = SEED

    def settings(self) -> list[AlsSettings]:
        return [
            AlsSettings(rank, self.iterations, float(regularisation), seed=self.seed)
            for rank in self.ranks
            for regularisation in self.regularisations
        ]


@dataclass(frozen=True)
class OfflineSettings:
    """Settings for offline recommendations. Setting ``recall`` enables approximate search."""

    length: int = LIST_LENGTH
    threshold: float = SIMILARITY_THRESHOLD
    recall: float | None = None


@dataclass(frozen=True)
class OnlineSettings:
    """Settings for generating recommendations from an incoming rating."""

    candidates: int = LIST_LENGTH
    recents: int = RECENT_LENGTH
    threshold: float = SIMILARITY_THRESHOLD
    liked_above: float = LIKE_THRESHOLD
