"""PII detection and masking with weak supervision, in pure Spark SQL.

Permissive regexes generate candidates, and labelers vote on them (see ``pii_labelers``). From the
votes across the corpus, ``label_model`` estimates each labeler's reliability and trains a
classifier, which is applied as a column expression. Well-formed email and IP addresses, card
numbers and international phone numbers are base spans, which are always reported; the
classifier adds looser forms of these, and spans of the other PII kinds.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import label_model
from shelfrank.llm.corpus import (
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
    store,
)
from shelfrank.llm.pii_labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    is_base_kind,
    reported_kind,
    build_feature_columns,
    build_vote_columns,
)

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
# A non-base span must exceed this probability. Candidates whose votes cancel out stay below it.
THRESHOLD = 0.6


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and the logistic regression model trained with them."""

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "SpanClassifier":
        """Fit the classifier on the full output of ``find_candidates``."""
        labelers = list(build_vote_columns())
        cols = [*build_vote_columns(), *build_feature_columns()]
        pattern_counts = candidates.groupBy(*cols).count().collect()
        matrix = np.array(sorted(pattern_counts), float).reshape(-1, len(cols) + 1)
        votes = matrix[:, : len(labelers)]
        features = matrix[:, :-1]
        counts = matrix[:, -1]
        reliabilities, soft_labels = label_model.estimate_reliabilities(votes, counts)
        intercept, *weights = label_model.fit_classifier(
            features, counts, soft_labels
        ).tolist()
        return cls(
            dict(zip(labelers, reliabilities.tolist(), strict=True)),
            intercept,
            dict(zip(cols, weights, strict=True)),
        )

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id, spans`` for every row, with spans in ``PII_KINDS`` order, then by start.

    A span has ``kind, start, end, is_base, probability``, with end-exclusive code point offsets
    into the full text. Spans may overlap, but a non-base span never overlaps a base span.
    A null or empty text has no spans. Duplicate rows are preserved but vote once, and null ids
    are passed through. Other columns are ignored, and empty input gives empty output.
    """
    kind_rank = F.array_position(
        F.lit([kind.name for kind in PII_KINDS]), F.col("kind")
    )
    span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct(kind_rank, span)))[
        "span"
    ].alias("spans")
    spans_by_doc = store(
        _detect_spans(docs, threshold).groupBy("key").agg(sorted_spans)
    )
    joined = select_keyed_texts(docs).select("key").join(spans_by_doc, "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``<EMAIL>``. Keep all rows and columns.

    Overlapping spans share one mask, named after the first. Null and PII-free texts are unchanged.
    """
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    mask = F.concat(F.lit("<"), F.upper("kind"), F.lit(">")).alias("mask")
    edit = F.when(F.col("start") >= F.col("resume"), F.struct("resume", "start", mask))
    edits = (
        _detect_spans(docs, threshold)
        .withColumn("resume", F.zeroifnull(prev_end))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(edit)).alias("cuts"), F.max("end").alias("rest")
        )
    )

    def apply_masks(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        segments = F.transform(
            "cuts", lambda x: F.concat(substring(x.resume, x.start), x.mask)
        )
        return F.concat(
            F.array_join(segments, ""), substring(F.col("rest"), F.size(characters))
        )

    # Split into characters once: arrays are indexed in constant time, while strings are rescanned.
    masked_text = F.transform(F.array(F.split("row.text", "")), apply_masks)[0]
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(masked_text)
    joined = join_findings(select_keyed_rows(docs), edits, "key", "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return ``key, kind, start, end, is_base`` plus vote and feature columns per candidate."""
    window = Window.partitionBy("key", "kind").orderBy("number")
    allows_overlap = F.col("kind").isin(
        [kind.name for kind in PII_KINDS if kind.overlapping]
    )
    consumed = F.when(allows_overlap, 1).otherwise(F.length("value"))
    start = (F.sum(F.col("gap") + consumed).over(window) - consumed).cast("int")
    return (
        _matches(select_keyed_texts(docs))
        .distinct()
        .withColumns(
            {"start": start, **build_vote_columns(), **build_feature_columns()}
        )
        .withColumn("end", F.col("start") + F.length("value"))
        .withColumn("is_base", is_base_kind() & (F.col("regex_for") > 0))
        .drop("number", "gap", "value", "before")
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Return each kind's regex matches by ``number``, with the preceding gap's length and suffix."""
    text = F.col("text")
    prefilters = {
        regex: f"has_{n}"
        for n, regex in enumerate(sorted({kind.needs for kind in PII_KINDS}))
    }
    flagged = texts.withColumns(
        {name: text.rlike(regex) for regex, name in prefilters.items()}
    )
    matches, gaps = [], []
    for kind in PII_KINDS:
        # The lookahead captures a candidate while the match consumes only its first character.
        pattern = f"(?=({kind.pattern}))." if kind.overlapping else kind.pattern
        values = F.regexp_extract_all(text, F.lit(pattern), int(kind.overlapping))
        values = F.when(F.col(prefilters[kind.needs]), values).alias("values")
        matches.append(F.struct(F.lit(kind.name).alias("kind"), values))
        gaps.append(F.when(F.col("kind") == kind.name, F.split(text, pattern)))
    pairs = F.arrays_zip("values", F.coalesce(*gaps).alias("gaps"))
    return (
        flagged.select("key", "text", F.inline(F.array(*matches)))
        .where(F.size("values") > 0)
        .select("key", "kind", F.posexplode(pairs).alias("number", "pair"))
        .where(F.col("pair.values").isNotNull())
        .select(
            "key",
            "kind",
            "number",
            F.col("pair.values").alias("value"),
            F.length("pair.gaps").alias("gap"),
            F.right("pair.gaps", F.lit(CONTEXT_CHARS)).alias("before"),
        )
    )


def _detect_spans(docs: DataFrame, threshold: float) -> DataFrame:
    """Return base spans, plus non-base candidates above ``threshold`` that overlap none of them."""
    candidates = store(find_candidates(docs))
    probability = SpanClassifier.fit(candidates).probability().alias("probability")
    spans = candidates.select(
        "key", "kind", "start", "end", "is_base", probability
    ).where(F.col("is_base") | (~is_base_kind() & (F.col("probability") > threshold)))
    doc_window = Window.partitionBy("key")
    prev_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_base = (prev_end > F.col("start")) | (next_start < F.col("end"))
    keep = F.col("is_base") | ~F.coalesce(overlaps_base, F.lit(False))
    return (
        spans.withColumns({"stays": keep, "kind": reported_kind()})
        .where("stays")
        .drop("stays")
    )
