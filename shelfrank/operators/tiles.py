"""Blocked vector search: each task scores a bounded set of queries against a bounded set of items.

A search assigns its vectors to tiles (see ``search`` and ``cells``), and Spark shuffles them by
tile. Within a tile, scores are computed as small matrix products and only the matches are emitted
as rows. The products use single precision and only select candidates, with a margin that covers
their rounding error. Each candidate pair is then rescored individually in double precision, so a
pair has the same score in any tile and identical vectors tie exactly.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    group_indices_by_key,
    get_list_spans,
    flatten_list_values,
    positions_in_runs,
    find_runs,
    to_list_array,
    to_matrix,
    to_values,
    unit_rows,
)
from shelfrank.functions.numbers import round_for_ordering
from shelfrank.functions.parcels import RECORD_BLOCK_DDL, pack_record_blocks
from shelfrank.functions.reach import Axis
from shelfrank.operators.ranking import top_per_group
from shelfrank.settings import ORDER_DECIMALS

# Approximate maximum number of queries, and of items, per tile.
TILE_SIDE = 65_536

# Minimum number of scores that justifies the overhead of a task.
MIN_TILE_SCORES = 1_000_000

# Number of scores a task holds in memory at a time.
PANEL_SCORES = 4_000_000

# Sample size per side for fitting the axis. The axis affects the scan order, not the results.
AXIS_VECTORS = 2_000

# Number of scores per scan step; small enough to fit in the CPU cache.
_SWEEP_SCORES = 1 << 19
_SWEEP_ROWS = 512
# A group of this many items is skipped for a query if its maximum score is below the cutoff.
_SWEEP_GROUP = 32

_MAX_TASKS = 200_000
_MAX_CHUNK_ROWS = 2_048
_RESCORED_AT_ONCE = 1_024
_QUERY, _ITEM, _BARRED = range(3)
_NO_CELL = -1
_SCRAMBLER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tiling:
    """Query and item vectors (``id, features``), with each row assigned to a ``tile``.

    Attributes:
        count: the number of tiles.
        single_pass: whether each query is scored against all of its items in a single tile.
        barred: ``tile, id, other_id``, distinct query-item pairs to exclude from the results.

    Instead of ``barred``, both sides may have a ``cells`` array. A query is then scored only
    against the items in its listed cells. Queries may have a ``bar`` column, a cutoff score
    already reached elsewhere; ``best`` then prunes candidates that are clearly below it.
    """

    queries: DataFrame
    items: DataFrame
    count: int
    single_pass: bool = False
    barred: DataFrame | None = None

    def best(
        self, length: int, cosine: bool = False, positive_only: bool = True
    ) -> DataFrame:
        """Return each query's top ``length`` items as ``id, pos, other_id, score``.

        The score is the dot product. With ``cosine``, it is the cosine similarity and self-matches
        are excluded. Ties are broken by ascending item id.
        """
        ddl = "id bigint, other_id bigint, score double, pos int"
        matches = self._run(lambda tile: tile.best(length, positive_only), ddl, cosine)
        if not self.single_pass:
            score = round_for_ordering("score") if cosine else F.col("score")
            matches = top_per_group(matches, ["id"], [score.desc(), "other_id"], length)
        return matches.select("id", "pos", "other_id", "score")

    def above(self, threshold: float) -> DataFrame:
        """Return ``id, other_id, score`` for non-self pairs whose cosine exceeds the threshold."""
        ddl = "id bigint, other_id bigint, score double"
        return self._run(lambda tile: tile.above(threshold), ddl, cosine=True)

    def parcels_above(self, threshold: float, num_groups: int) -> DataFrame:
        """Return the ``above`` pairs in both directions, packed into blocks by a hash of ``id``.

        Expects a triangular tiling. Each record holds ``id``, ``other_id`` and the bit pattern of
        ``score``.
        """

        def pack_matches(tile: _Tile) -> Iterator[pa.RecordBatch]:
            for records in tile.both_ways_above(threshold):
                yield pack_record_blocks(
                    (records[0].view(np.uint64) * _SCRAMBLER >> 32) % num_groups,
                    records,
                )

        return self._run(pack_matches, RECORD_BLOCK_DDL, cosine=True)

    def count_above(self, thresholds: Sequence[float]) -> DataFrame:
        """Return ``id, counts``: each vector's number of ``above`` matches per threshold.

        A pair also counts towards its item, unless that item is also a query in the same tile.
        A triangular tiling therefore gives the counts of a full self-join.
        """
        ddl = "id bigint, counts array<bigint>"
        tile_counts = self._run(
            lambda tile: tile.count_above(thresholds), ddl, cosine=True
        )
        sums = [F.sum(F.col("counts")[index]) for index in range(len(thresholds))]
        return tile_counts.groupBy("id").agg(F.array(*sums).alias("counts"))

    def _run(
        self, search: Callable[["_Tile"], Iterator], ddl: str, cosine: bool
    ) -> DataFrame:
        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(list(batches))
            queries, items, excluded = (
                rows.filter(pc.equal(rows["role"], role))
                for role in (_QUERY, _ITEM, _BARRED)
            )
            if len(queries) and len(items):
                yield from map(
                    pa.record_batch, search(_Tile(queries, items, excluded, cosine))
                )

        rows = self.queries.withColumn("role", F.lit(_QUERY))
        for role, df in ((_ITEM, self.items), (_BARRED, self.barred)):
            if df is not None:
                labelled = df.withColumn("role", F.lit(role))
                rows = rows.unionByName(labelled, allowMissingColumns=True)
        tiles = rows.repartitionById(min(self.count, _MAX_TASKS), "tile").groupBy(
            "tile"
        )
        return tiles.applyInArrow(search_tile, ddl)


class _Tile:
    """The vectors of one tile. In the score matrix, rows are queries and columns are items."""

    def __init__(
        self, queries: pa.Table, items: pa.Table, barred: pa.Table, cosine: bool
    ) -> None:
        # Sort so that each cell is a contiguous column range, with duplicate vectors at its end.
        duplicate_ranks = _rank_duplicate_vectors(items)
        cells = _get_cell_matrix(items)[:, 0]
        order = np.lexsort((duplicate_ranks, cells))
        items = items.take(order)
        self._copies = duplicate_ranks[order]
        self._cells = cells[order]

        self._cosine = cosine
        self._has_cells = "cells" in queries.column_names
        self._probes = _get_cell_matrix(queries)
        self._barred_rows, self._barred_columns = _get_excluded_indices(
            barred, queries, items
        )
        self._query_ids = to_values(queries["id"])
        self._item_ids = to_values(items["id"])
        self._queries = to_matrix(queries["features"]).astype(np.float64)
        self._items = to_matrix(items["features"]).astype(np.float64)
        self._query_norms = np.linalg.norm(self._queries, axis=1)
        self._item_norms = np.linalg.norm(self._items, axis=1)

        # Approximate scores are scaled to [-1, 1], which preserves each query's item ranking.
        scaled = (
            unit_rows(self._items)
            if cosine
            else self._items / (self._item_norms.max() or 1)
        )
        self._rough_items = scaled.astype(np.float32)
        self._rough_queries = unit_rows(self._queries).astype(np.float32)
        self._rough_bars = _get_scaled_cutoffs(
            queries, self._query_norms * self._item_norms.max()
        )
        self._margin = (scaled.shape[1] + 4) * np.finfo(np.float32).eps

    def best(self, length: int, positive_only: bool) -> Iterator[dict]:
        # Fetch one extra candidate, since a query may match itself.
        top_k = length + 1
        floor = 0.0 if positive_only else -np.inf
        # Candidates must reach these approximate scores, within the error margin.
        # A zero query vector has no positive score.
        cutoffs = np.maximum(self._rough_bars, floor)
        cutoffs[positive_only & (self._query_norms == 0)] = np.inf
        for candidates in (self._probed if self._has_cells else self._swept)(
            cutoffs, top_k
        ):
            rows, columns, approx_scores = self._joined(candidates)
            is_candidate = (
                approx_scores
                > _nth_highest_score(rows, approx_scores, length) - self._margin
            )
            yield self._ranked(rows[is_candidate], columns[is_candidate], length, floor)

    def above(self, threshold: float) -> Iterator[dict]:
        for chunk in self._chunks():
            rows, columns, _ = self._nearly_above(chunk, threshold)
            scores = self._exact_scores(rows, columns)
            yield self._matches(rows, columns, scores, scores > threshold)

    def both_ways_above(self, threshold: float) -> Iterator[np.ndarray]:
        # A diagonal tile already produces its pairs in both directions.
        is_diagonal = self._query_ids[0] in self._item_ids
        buffer, size = [], 0
        for matches in self.above(threshold):
            records = np.array(
                [matches["id"], matches["other_id"], matches["score"].view(np.int64)]
            )
            buffer += [records] if is_diagonal else [records, records[[1, 0, 2]]]
            size += records.size
            if size >= PANEL_SCORES:
                yield np.hstack(buffer)
                buffer, size = [], 0
        if size:
            yield np.hstack(buffer)

    def count_above(self, thresholds: Sequence[float]) -> Iterator[dict]:
        ids = np.concatenate([self._query_ids, self._item_ids])
        counts = np.zeros((len(ids), len(thresholds)), np.int64)
        for chunk in self._chunks():
            rows, columns, approx_scores = self._nearly_above(chunk, min(thresholds))
            scores = approx_scores.astype(np.float64)
            needs_rescore = np.any(
                [abs(scores - threshold) <= self._margin for threshold in thresholds],
                axis=0,
            )
            scores[needs_rescore] = self._exact_scores(
                rows[needs_rescore], columns[needs_rescore]
            )
            pairs = np.array([rows, columns + len(self._query_ids)])
            for index, threshold in enumerate(thresholds):
                counts[:, index] += np.bincount(
                    pairs[:, scores > threshold].ravel(), minlength=len(ids)
                )
        unique_ids, first_indices = np.unique(ids, return_index=True)
        yield {"id": unique_ids, "counts": to_list_array(counts[first_indices])}

    def _probed(self, cutoffs: np.ndarray, top_k: int) -> Iterator[list[tuple]]:
        """Yield candidates from the probed cells per chunk, including each row's ``top_k``."""
        for chunk in self._chunks():
            candidates = []
            for rows, first_column, approx_scores in self._panels(
                chunk, max_copies=top_k
            ):
                cutoffs[rows] = _raise_cutoffs(cutoffs[rows], approx_scores, top_k)
                cutoff = cutoffs[rows, None] - self._margin
                candidates.append(
                    _entries_above_cutoff(cutoff, rows, first_column, approx_scores)
                )
            yield candidates

    def _swept(self, cutoffs: np.ndarray, top_k: int) -> Iterator[list[tuple]]:
        """Yield candidates like ``_probed``, scanning all items by descending ``Axis.promise``.

        A row's scan terminates early once no remaining item can reach its cutoff.
        """
        excluded_counts = np.bincount(self._barred_rows, minlength=len(cutoffs))
        matrices = self._rough_queries, self._rough_items
        axis = Axis.fit(
            *(matrix[:: len(matrix) // AXIS_VECTORS + 1] for matrix in matrices)
        )
        order = np.argsort(-axis.promise(self._rough_items), kind="stable")
        bounds = axis.reach(self._rough_items[order]).astype(np.float32)
        suffix_max = np.maximum.accumulate(bounds[::-1])[::-1]
        columns = order[:0]
        for start in range(0, len(cutoffs), _SWEEP_ROWS):
            rows = np.arange(start, min(start + _SWEEP_ROWS, len(cutoffs)))
            is_included = self._copies < top_k + excluded_counts[rows].max()
            if np.count_nonzero(is_included) != len(columns):
                columns = order[is_included[order]]
                items = self._rough_items[columns]
                bounds = suffix_max[is_included[order]] + self._margin
                scan_positions = np.full(len(order), len(columns))
                scan_positions[columns] = np.arange(len(columns))
            span = slice(*np.searchsorted(self._barred_rows, [start, rows[-1] + 1]))
            excluded = np.array(
                [self._barred_rows[span], scan_positions[self._barred_columns[span]]]
            )
            excluded = excluded.take(np.argsort(excluded[1]), axis=1)
            candidates = self._sweep(
                rows, items, axis, bounds, excluded, cutoffs, top_k
            )
            yield [
                (hit_rows, columns[positions], scores)
                for hit_rows, positions, scores in candidates
            ]

    def _sweep(
        self,
        rows: np.ndarray,
        items: np.ndarray,
        axis: Axis,
        reach: np.ndarray,
        barred: np.ndarray,
        cutoffs: np.ndarray,
        top_k: int,
    ) -> list[tuple]:
        """Scan the items in blocks and collect the ``top_k`` candidates for the given rows.

        ``reach[i]`` gives an upper bound on the scores of all items from position ``i`` onwards.
        The excluded pairs in ``barred`` must be sorted by item position.
        """
        candidates = [(rows[:0], rows[:0], cutoffs[:0])]
        queries = self._rough_queries[rows]
        weights = axis.blends(queries)
        start = last_pruned_at = 0
        while start < len(items):
            is_active = cutoffs[rows] - self._margin <= weights @ reach[start]
            if not is_active.any():
                break
            if not is_active.all():
                rows = rows[is_active]
                queries = queries[is_active]
                weights = weights[is_active]
            width = max(top_k, min(_SWEEP_SCORES, PANEL_SCORES) // len(rows))
            width = min(width, len(items) - start)
            end = start + (width - width % _SWEEP_GROUP or width)
            approx_scores = _rough_scores(items[start:end], queries)
            if barred.size:
                excluded_rows, positions = barred[
                    :, slice(*np.searchsorted(barred[1], [start, end]))
                ]
                row_idx = np.minimum(
                    np.searchsorted(rows, excluded_rows), len(rows) - 1
                )
                is_present = rows[row_idx] == excluded_rows
                approx_scores[positions[is_present] - start, row_idx[is_present]] = (
                    -np.inf
                )
            approx_scores = approx_scores.reshape(
                -1, min(end - start, _SWEEP_GROUP), len(rows)
            )
            group_max = approx_scores.max(axis=1)
            is_above = group_max > cutoffs[rows] - self._margin
            if 2 * np.count_nonzero(is_above) > is_above.size:
                scores = np.ascontiguousarray(approx_scores.reshape(-1, len(rows)).T)
                cutoffs[rows] = _raise_cutoffs(cutoffs[rows], scores, top_k)
                candidates.append(
                    _entries_above_cutoff(
                        cutoffs[rows, None] - self._margin, rows, start, scores
                    )
                )
            else:
                groups, row_idx = np.divmod(np.flatnonzero(is_above), len(rows))
                cutoff = cutoffs[rows[row_idx], None] - self._margin
                indices = np.arange(len(row_idx))
                hits, positions, scores = _entries_above_cutoff(
                    cutoff, indices, start, approx_scores[groups, :, row_idx]
                )
                candidates.append(
                    (
                        rows[row_idx[hits]],
                        groups[hits] * _SWEEP_GROUP + positions,
                        scores,
                    )
                )
            if end >= 2 * last_pruned_at:
                candidates = [
                    _prune_to_top_candidates(candidates, cutoffs, top_k, self._margin)
                ]
                last_pruned_at = end
            start = end
        return candidates

    def _chunks(self) -> list[np.ndarray]:
        """Split the rows into contiguous chunks so that no score panel exceeds ``PANEL_SCORES``."""
        size = np.clip(
            PANEL_SCORES // np.bincount(self._cells).max(), 1, _MAX_CHUNK_ROWS
        )
        return np.split(
            np.arange(len(self._queries)), range(size, len(self._queries), size)
        )

    def _panels(
        self, chunk: np.ndarray, max_copies: int | None = None
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the query rows, first column and approximate scores for each probed cell.

        ``max_copies`` limits each row to about that many non-excluded duplicates of any vector.
        """
        span = slice(*np.searchsorted(self._barred_rows, [chunk[0], chunk[-1] + 1]))
        excluded_rows = self._barred_rows[span] - chunk[0]
        excluded_columns = self._barred_columns[span]
        max_excluded = np.bincount(excluded_rows).max(initial=0)
        probes = self._probes[chunk]
        for indices in group_indices_by_key(probes.ravel()):
            rows = chunk[indices // probes.shape[1]]
            cell = probes.flat[indices[0]]
            if cell == _NO_CELL:
                continue
            start, end = np.searchsorted(self._cells, [cell, cell + 1])
            if max_copies is not None:
                end = start + np.searchsorted(
                    self._copies[start:end], max_copies + max_excluded
                )
            approx_scores = _rough_scores(
                self._rough_queries[rows], self._rough_items[start:end]
            )
            if max_excluded:
                in_panel = excluded_columns < end
                approx_scores[excluded_rows[in_panel], excluded_columns[in_panel]] = (
                    -np.inf
                )
            yield rows, start, approx_scores

    def _nearly_above(self, chunk: np.ndarray, threshold: float) -> list[np.ndarray]:
        cutoff = np.float32(threshold - self._margin)
        return self._joined(
            [_entries_above_cutoff(cutoff, *panel) for panel in self._panels(chunk)]
        )

    def _joined(self, candidates: list[tuple]) -> list[np.ndarray]:
        """Concatenate the panels' rows, columns and scores, dropping self-pairs for cosine."""
        rows, columns, _ = entries = [
            np.concatenate(parts) for parts in zip(*candidates, strict=True)
        ]
        if not self._cosine:
            return entries
        ids_differ = self._query_ids[rows] != self._item_ids[columns]
        return [values[ids_differ] for values in entries]

    def _ranked(
        self, rows: np.ndarray, columns: np.ndarray, length: int, floor: float
    ) -> dict:
        scores = self._exact_scores(rows, columns)
        sort_scores = scores.round(ORDER_DECIMALS) if self._cosine else scores
        order = np.lexsort((self._item_ids[columns], -sort_scores, rows))
        ranks = positions_in_runs(rows[order]).astype(np.int32)
        is_selected = (ranks < length) & (scores[order] > floor)
        return {
            **self._matches(rows, columns, scores, order[is_selected]),
            "pos": ranks[is_selected] + 1,
        }

    def _exact_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        dots = np.empty(len(rows))
        for start in range(0, len(rows), _RESCORED_AT_ONCE):
            batch = slice(start, start + _RESCORED_AT_ONCE)
            dots[batch] = (
                self._queries[rows[batch]] * self._items[columns[batch]]
            ).sum(axis=1)
        if not self._cosine:
            return dots
        return (dots / (self._query_norms[rows] * self._item_norms[columns])).clip(
            -1, 1
        )

    def _matches(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        scores: np.ndarray,
        selected: np.ndarray,
    ) -> dict:
        return {
            "id": self._query_ids[rows[selected]],
            "other_id": self._item_ids[columns[selected]],
            "score": scores[selected],
        }


def _get_cell_matrix(vectors: pa.Table) -> np.ndarray:
    """Return one row of cell ids per vector, padded with ``_NO_CELL``."""
    if "cells" not in vectors.column_names:
        return np.zeros((len(vectors), 1), dtype=np.int32)
    _, lengths = get_list_spans(vectors["cells"])
    cells = np.full((len(vectors), lengths.max()), _NO_CELL, dtype=np.int32)
    cells[np.arange(lengths.max()) < lengths[:, None]] = flatten_list_values(
        vectors["cells"]
    )
    return cells


def _get_scaled_cutoffs(queries: pa.Table, scales: np.ndarray) -> np.ndarray:
    """Return the queries' dot product cutoffs, rescaled to match their approximate scores."""
    cutoffs = np.full(len(queries), -np.inf)
    if "bar" in queries.column_names:
        raw_cutoffs = to_values(queries["bar"].fill_null(-np.inf))
        cutoffs = np.divide(raw_cutoffs, scales, out=cutoffs, where=scales > 0).clip(
            -2, 2
        )
    return cutoffs.astype(np.float32)


def _rank_duplicate_vectors(items: pa.Table) -> np.ndarray:
    """Count, for each item, the items that outrank it with the same vector and a lower id."""
    matrix = to_matrix(items["features"])
    _, vector_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((to_values(items["id"]), vector_ids))
    return positions_in_runs(vector_ids[order])[np.argsort(order)]


def _get_excluded_indices(
    barred: pa.Table, queries: pa.Table, items: pa.Table
) -> np.ndarray:
    """Return the row and column indices of the excluded pairs, sorted by row."""
    if not len(barred):
        return np.empty((2, 0), dtype=np.int64)
    rows = pc.index_in(barred["id"], queries["id"])
    columns = pc.index_in(barred["other_id"], items["id"])
    indices = pa.table({"row": rows, "column": columns}).drop_null().sort_by("row")
    return np.array([to_values(column) for column in indices.columns], dtype=np.int64)


def _rough_scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return queries @ items.T


def _prune_to_top_candidates(
    candidates: list[tuple], cutoffs: np.ndarray, count: int, margin: float
) -> tuple:
    """Raise each row's cutoff in place to its ``count``-th highest score, and prune candidates.

    Only candidates scoring above the cutoff minus ``margin`` are returned.
    """
    rows, columns, approx_scores = map(np.concatenate, zip(*candidates, strict=True))
    order = np.argsort(4.0 * rows - approx_scores)
    starts, lengths = find_runs(rows[order])
    nth_idx = order[starts[lengths >= count] + count - 1]
    cutoffs[rows[nth_idx]] = np.maximum(cutoffs[rows[nth_idx]], approx_scores[nth_idx])
    selected = np.flatnonzero(approx_scores > cutoffs[rows] - margin)
    return rows[selected], columns[selected], approx_scores[selected]


def _raise_cutoffs(cutoffs: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Raise each row's cutoff to a score reached by ``count`` of its entries, if that is higher.

    For wide panels, using column group maxima is faster and gives a nearly as tight cutoff.
    """
    num_rows, num_columns = scores.shape
    num_groups = 12 * count
    if num_columns >= 2 * num_groups:
        scores = (
            scores[:, : num_columns - num_columns % num_groups]
            .reshape(num_rows, -1, num_groups)
            .max(axis=1)
        )
    needs_update = np.count_nonzero(scores > cutoffs[:, None], axis=1) >= count
    if needs_update.any():
        cutoffs[needs_update] = np.partition(scores[needs_update], -count, axis=1)[
            :, -count
        ]
    return cutoffs


def _nth_highest_score(
    rows: np.ndarray, approx_scores: np.ndarray, n: int
) -> np.ndarray:
    """Return, per entry, its row's ``n``-th highest score, or the lowest if the row has fewer."""
    # Approximate scores span less than 4, so one sort orders by row and then by descending score.
    order = np.argsort(4.0 * rows - approx_scores)
    starts, lengths = find_runs(rows[order])
    nth = np.empty_like(approx_scores)
    nth[order] = np.repeat(
        approx_scores[order[starts + np.minimum(lengths, n) - 1]], lengths
    )
    return nth


def _entries_above_cutoff(
    cutoff: np.ndarray, rows: np.ndarray, first_column: int, approx_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hits = np.flatnonzero(approx_scores > cutoff)
    row_idx, columns = np.divmod(hits, approx_scores.shape[1])
    return rows[row_idx], columns + first_column, approx_scores.ravel()[hits]
