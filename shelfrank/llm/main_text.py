"""Extract a web page's main text as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Pages that wrap their content in ``article`` or ``main`` provide the training labels. Their token
counts estimate the probability that a word or tag with a given element and class is content. A
word's score is that probability (positive), and a tag's score is its logarithm (negative). The
labels are not used as features, so pages without this markup are scored the same way.

Scores inside a boilerplate container are scaled by the probability that it holds the article, which
is also learned, starting from a low prior. A first pass finds the container, if any, that holds the
article. Only the other containers are dropped, and a second pass finds the article's boundaries.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import Batches, as_bytes, iter_chunks
from shelfrank.llm.corpus import null_to_empty, broadcast_model
from shelfrank.llm.html_tokens import Furniture, Token, tokenize

# Number of feature hashing buckets, which bounds the model size.
NUM_BUCKETS = 1 << 18
# Prose elements. Their prior probability of being content is PROSE_CHANCE, versus OTHER_CHANCE
# for all other elements. PRIOR_TOKENS is the weight of the prior, as a token pseudocount.
PROSE_TAGS = frozenset(
    "b blockquote br code em h1 h2 h3 h4 h5 h6 i p pre span strong sub sup u".split()
)
PROSE_CHANCE = 0.9
OTHER_CHANCE = 0.4
PRIOR_TOKENS = 8
# Prior probability that a boilerplate container holds the article, without and with a title.
FURNITURE_CHANCE, TITLED_CHANCE = 0.1, 0.7


@dataclass(frozen=True)
class TokenWeights:
    """The (content, total) counts of labelled tokens for each hashed feature."""

    counts: dict[int, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame) -> "TokenWeights":
        """Fit token counts on the pages whose ``html`` explicitly marks its content."""
        ddl = "bucket bigint, content bigint, total bigint"
        counts = pages.select(null_to_empty("html")).mapInArrow(_count_tokens, ddl)
        sums = counts.groupBy("bucket").sum("content", "total").collect()
        return cls({bucket: (content, total) for bucket, content, total in sums})

    def weight(self, kind: str, element: str, css_class: str) -> float:
        """Return the score of a word or tag. The CSS class refines the element-level estimate."""
        prob = PROSE_CHANCE if element in PROSE_TAGS else OTHER_CHANCE
        for bucket in _hash_features(kind, element, css_class):
            content, total = self.counts.get(bucket, (0, 0))
            prob = (content + PRIOR_TOKENS * prob) / (total + PRIOR_TOKENS)
        return prob if kind == "words" else math.log(prob)

    def chances(self, tokens: list[Token]) -> dict[Furniture | None, float]:
        """Return the probability that each enclosing boilerplate container holds the article."""
        probs: dict[Furniture | None, float] = {None: 1.0}
        containers = _with_ancestors(token.inside for token in tokens) - {None}
        for container in sorted(containers, key=lambda container: container.depth):
            content, total = self.counts.get(
                _hash_features(*_get_boilerplate_feature(container))[0], (0, 0)
            )
            prior = TITLED_CHANCE if container.has_title else FURNITURE_CHANCE
            conditional_prob = (content + PRIOR_TOKENS * prior) / (total + PRIOR_TOKENS)
            probs[container] = probs[container.outer] * conditional_prob
        return probs


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None
) -> DataFrame:
    """Return ``page_id, url, text`` for every row, fitting weights on ``pages`` if none are given.

    Entities are decoded, blocks are joined in document order, and whitespace is collapsed to single
    spaces. Boilerplate such as menus, adverts and comments is removed even within an article.

    Pages are not truncated. Null, empty and wordless pages produce an empty string, and ties between
    regions go to the first. Duplicate rows are preserved, and null IDs and URLs are passed through.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_weights = broadcast_model(
        pages.sparkSession, weights or TokenWeights.fit(pages)
    )
    html_df = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    return html_df.mapInArrow(
        partial(_extract_batches, broadcast_weights), html_df.schema
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _hash_features(kind: str, element: str, css_class: str) -> list[int]:
    features = [f"{kind} {element}", f"{kind} {element} {css_class}"][
        : 2 if css_class else 1
    ]
    return [zlib.crc32(feature.encode()) % NUM_BUCKETS for feature in features]


def _tokenize_pages(pages: pa.Array) -> Iterable[list[Token]]:
    return (tokenize(page.decode(errors="replace")) for page in as_bytes(pages))


def _count_tokens(batches: Batches) -> Batches:
    sums = np.zeros((NUM_BUCKETS, 2), np.int64)
    for chunk in iter_chunks(batches, "html"):
        feature_counts: Counter[tuple] = Counter()
        for tokens in _tokenize_pages(chunk["html"]):
            _count_page_features(tokens, feature_counts)
        for (*feature, is_content), count in feature_counts.items():
            sums[_hash_features(*feature)] += (count * is_content, count)
    buckets = np.flatnonzero(sums[:, 1])
    yield pa.record_batch(
        {"bucket": buckets, "content": sums[buckets, 0], "total": sums[buckets, 1]}
    )


def _with_ancestors(containers: Iterable[Furniture | None]) -> set[Furniture | None]:
    """Return the containers and all their ancestors, including None for the page root."""
    visited: set[Furniture | None] = {None}
    for container in containers:
        while container not in visited:
            visited.add(container)
            container = container.outer
    return visited


def _get_boilerplate_feature(container: Furniture) -> tuple[str, str, str]:
    return "titled" if container.has_title else "untitled", container.label, ""


def _count_page_features(tokens: list[Token], feature_counts: Counter[tuple]) -> None:
    """Count features, trusting only the likeliest container's labels: comments use ``article`` too."""
    words = [token for token in tokens if token.kind == "words" and token.count]
    priors = TokenWeights().chances(words)
    weighted_counts = Counter()
    for token in words:
        weighted_counts[token.inside] += token.count * priors[token.inside]
    likeliest_path = _with_ancestors(
        [max(weighted_counts, key=weighted_counts.get, default=None)]
    )
    marked_words = [
        token for token in words if token.marked and token.inside in likeliest_path
    ]
    if not marked_words:
        return
    content_level = max(token.marked for token in marked_words)
    article_containers = _with_ancestors(
        token.inside for token in marked_words if token.marked == content_level
    )
    for token in tokens:
        if token.inside in article_containers:
            feature_counts[*token[:3], token.marked == content_level] += token.count
    word_count = sum(token.count for token in marked_words)
    for container in priors.keys() - {None}:
        feature_counts[
            *_get_boilerplate_feature(container), container in article_containers
        ] += word_count


def _extract_article(
    tokens: list[Token], scores: list[float], weights: TokenWeights
) -> str:
    probs = weights.chances(tokens)
    scored = list(zip(tokens, scores, strict=True))
    sums: Counter[Furniture | None] = Counter()
    for token, score in scored[
        find_max_subarray(raw_score * probs[tok.inside] for tok, raw_score in scored)
    ]:
        sums[token.inside] += score
    # A container must outscore its boilerplate penalty, so a few menu words cannot qualify.
    candidates = (
        container
        for container in sums
        if not container
        or sums[container] > -container.depth * math.log(FURNITURE_CHANCE)
    )
    article_containers = _with_ancestors(
        [
            max(
                candidates,
                key=lambda container: sums[container] * probs[container],
                default=None,
            )
        ]
    )
    scored = [
        (token, score) for token, score in scored if token.inside in article_containers
    ]
    region = scored[find_max_subarray(score for _, score in scored)]
    return " ".join("".join(token.text + token.withheld for token, _ in region).split())


def _extract_batches(shared: Broadcast, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        weight_cache: dict[tuple, float] = {}
        texts = []
        for tokens in _tokenize_pages(chunk["text"]):
            for feature in {token[:3] for token in tokens}.difference(weight_cache):
                weight_cache[feature] = shared.value.weight(*feature)
            scores = [weight_cache[token[:3]] * token.count for token in tokens]
            texts.append(_extract_article(tokens, scores, shared.value))
        yield chunk.set_column(2, "text", pa.array(texts, chunk["text"].type))
