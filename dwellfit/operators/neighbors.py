"""Exact k-nearest-neighbour join of two large tables, without a cross join.

1. The feature space is partitioned into cells of roughly equal size. The boundaries come from a
   sample, which affects only load balancing.
2. Each probe (query row) is shuffled to its home cell, where its k nearest points set a search radius.
3. A probe whose radius overlaps other cells searches only those cells, and the results are merged.

Among identical points only the k lowest ids can be neighbours, so an oversized cell first drops the
other duplicates. If it is still oversized, its points are split into shards and its probes into buckets
(`share`), which bounds the size of each group. Tasks receive only the cell layout, which has a fixed maximum size.

Rows are shuffled with their raw features and preprocessed inside the tasks. This lets all cross-validation folds
share one shuffle, even though each fold has its own preprocessing.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, explode_outer, expr
from pyspark.sql.pandas.types import from_arrow_schema

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import MAX_BLOCK_ROWS, to_matrix
from dwellfit.functions.kd_tree import DISTANCE_DECIMALS, KdTree, PointIndex
from dwellfit.functions.shapes import TreeStructure
from dwellfit.functions.sql import ident, to_aliased_columns, double_array_literal
from dwellfit.operators.preparation import NumericState, Preparation, Vocabulary
from dwellfit.runtime import materialize, task_slots

# Approximate per-group limit on points and on probes. A task loads one group at a time and needs several copies of it.
ROWS_PER_GROUP = 2**17
GROUPS_PER_TASK = 4
MIN_CELLS, MAX_CELLS = 16, 2**17
SAMPLE_PER_CELL = 32
MIN_SAMPLE = 2048

_ALL = -1
_GROUP_KEYS = ("cell", "shard", "share")
_NEIGHBOR_TYPE = pa.struct(
    {
        "rounded": pa.float64(),
        "id": pa.int64(),
        "distance": pa.float64(),
        "label": pa.float64(),
    }
)

# Each shard emits one row per probe, and may add one per fold with its serialized `index` for the cross-cell search.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "cell": pa.int32(),
        "shard": pa.int32(),
        "fold": pa.int32(),
        "index": pa.binary(),
        "id": pa.int64(),
        "place": pa.list_(pa.float64()),
        "radius": pa.float64(),
        "neighbors": pa.list_(_NEIGHBOR_TYPE),
        "to_visit": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class NeighborSearch:
    """Nearest-neighbour search over the `count` labelled rows of `points`, in the feature space of `preparation`.

    If `folds` provides one preparation per fold, points and probes must have a `fold` column. Each probe is then
    compared only with points outside its fold, in that fold's feature space.
    """

    points: Dataset
    preparation: Preparation
    count: int
    folds: tuple[Preparation, ...] = ()

    def nearest(self, probes: Dataset, k: int) -> DataFrame:
        """Return each probe's `id` and its ranked `neighbors`, as structs with `id`, `distance` and `label`.

        Neighbours are ordered by distance rounded to six decimals, then by id.
        """
        return self.summarized(probes, k, "neighbors").withColumnRenamed(
            "summary", "neighbors"
        )

    def summarized(self, probes: Dataset, k: int, summary: str) -> DataFrame:
        """Return each probe's `id` and the SQL expression `summary` evaluated over its `neighbors` (see `nearest`).

        Neighbour lists are materialized only for probes that still need a cross-cell search.
        """
        routed, layout = self._route(probes, k)
        is_complete = "size(to_visit) = 0"
        pending_exprs = {
            name: f"IF({is_complete}, NULL, {name})" for name in ("place", "neighbors")
        }
        result_cols = to_aliased_columns(
            pending_exprs, summary=f"IF({is_complete}, {summary}, NULL)"
        )
        home_results = layout.search_at_home(routed)
        materialized = materialize(
            home_results.select(
                *home_results.drop(*pending_exprs).columns, *result_cols
            )
        )
        indexes = materialized.where("index IS NOT NULL")
        probe_results = materialized.where("index IS NULL")

        merged = layout.visit_other_cells(
            probe_results.where(f"NOT ({is_complete})"), indexes
        )
        return (
            probe_results.where(is_complete)
            .select("id", "summary")
            .unionByName(merged.select("id", *to_aliased_columns(summary=summary)))
        )

    def pairs(self, probes: Dataset, k: int) -> DataFrame:
        """Return the join as `(probe_id, rank, neighbor_id, feature_distance)` rows."""
        return explode_neighbors(self.nearest(probes, k))

    def own_pairs(self, k: int) -> DataFrame:
        """Self-join the points in the format of `pairs`. A row never matches itself, but can match its duplicates."""
        exclude_self_expr = f"slice(filter(neighbors, neighbor -> neighbor.id != id), 1, {k}) AS neighbors"
        return explode_neighbors(
            self.nearest(self.points, k + 1).selectExpr("id", exclude_self_expr)
        )

    def _route(self, probes: Dataset, k: int) -> tuple[DataFrame, _PartitionLayout]:
        """Union points and probes, assign each row its `cell`, and derive the partition layout from the cell counts."""
        spaces = self._spaces
        cells = self._spaces[0].cells

        @arrow_udf("array<int>")
        def assign_cells_udf(raw_vectors: pa.Array, target_folds: pa.Array) -> pa.Array:
            return _assign_cells(
                spaces, spaces[0].lines(raw_vectors), target_folds.to_numpy()
            )

        points = self._placed(
            self.points,
            f"DOUBLE({ident(self.points.label)}) AS label",
            "false AS is_probe",
        )
        combined = points.unionByName(
            self._placed(probes, "DOUBLE(NULL) AS label", "true AS is_probe")
        )
        routed = combined.withColumn(
            "cell",
            explode_outer(
                assign_cells_udf("place", expr(f"IF(is_probe, fold, {_ALL})"))
            ),
        )
        point_counts, probe_counts = _count_by_cell(
            routed, cells, "NOT is_probe", "is_probe"
        )
        if point_counts.max() > ROWS_PER_GROUP:
            in_oversized_cell = f"(NOT is_probe AND {double_array_literal(point_counts)}[cell] > {ROWS_PER_GROUP})"
            routed = routed.where(f"NOT {in_oversized_cell}").unionByName(
                materialize(_limit_duplicate_points(routed.where(in_oversized_cell), k))
            )
            (point_counts,) = _count_by_cell(routed, cells, "NOT is_probe")
        return routed, _PartitionLayout(
            spaces, np.ceil(point_counts / ROWS_PER_GROUP), probe_counts, k
        )

    def _placed(self, data: Dataset, *extra_exprs: str) -> DataFrame:
        """Build the raw feature vector `place`: numeric values (NaN if missing), then vocabulary indices."""
        feature_exprs = [
            f"coalesce(DOUBLE({ident(state.column)}), DOUBLE('NaN'))"
            for state in self.preparation.numeric
        ]
        feature_exprs += [
            f"DOUBLE({vocabulary.position})" for vocabulary in self._vocabularies
        ]
        vector_expr = f"array({', '.join(feature_exprs)}) AS place"
        fold_expr = "INT(fold) AS fold" if self.folds else "0 AS fold"
        return data.rows.selectExpr(
            f"BIGINT({ident(data.key)}) AS id", vector_expr, fold_expr, *extra_exprs
        )

    @cached_property
    def _vocabularies(self) -> list[Vocabulary]:
        return Vocabulary.per_column(self.folds or [self.preparation])

    @cached_property
    def _spaces(self) -> list[_FeatureSpace]:
        """One feature space per fold, all split at the same rows of a bounded sample. Every cell has a sampled point."""
        num_cells = min(max(2 * self.count // ROWS_PER_GROUP, MIN_CELLS), MAX_CELLS)
        sample_size = max(num_cells * SAMPLE_PER_CELL, MIN_SAMPLE)
        is_sampled = f"shiftrightunsigned(xxhash64(id), 11) < {min(sample_size / self.count, 1.0) * 2**53:.0f}L"
        spaces = [
            _FeatureSpace(
                preparation.numeric,
                list(
                    map(Vocabulary.codes, self._vocabularies, preparation.categorical)
                ),
            )
            for preparation in self.folds or [self.preparation]
        ]
        sample = spaces[0].lines(
            self._placed(self.points)
            .where(is_sampled)
            .select("place")
            .distinct()
            .toArrow()["place"]
        )
        if not sample.size:
            sample = np.zeros((len(sample), 1))
        coords = spaces[0].coordinates(sample)
        samples_per_cell = sample_size // num_cells
        tree = KdTree.build(
            coords,
            len(self.preparation.numeric),
            samples_per_cell,
            samples_per_cell // 8,
        )
        shapes = (
            _remap_thresholds(tree.shape, coords, space.coordinates(sample))
            for space in spaces
        )
        return [
            replace(space, cells=replace(tree, shape=shape).covering_space())
            for space, shape in zip(spaces, shapes)
        ]


def explode_neighbors(nearest: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of `NeighborSearch.nearest` into one row per probe and neighbour."""
    exploded = nearest.selectExpr(
        "id AS probe_id", *passthrough_cols, "posexplode_outer(neighbors)"
    ).where("pos IS NOT NULL")
    neighbor_exprs = (
        "pos + 1 AS rank",
        "col.id AS neighbor_id",
        "col.distance AS feature_distance",
    )
    return exploded.selectExpr("probe_id", *neighbor_exprs, *passthrough_cols)


@dataclass(frozen=True)
class _FeatureSpace:
    """The feature space of one preparation: numeric statistics, vocabulary-index-to-code lookups, and cells."""

    numeric: Sequence[NumericState]
    codes: Sequence[np.ndarray]
    cells: KdTree | None = None

    def lines(self, raw_vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert raw feature vectors to a matrix with one row per input column."""
        return np.ascontiguousarray(
            to_matrix(raw_vectors, len(self.numeric) + len(self.codes)).T
        )

    def coordinates(self, raw_matrix: np.ndarray) -> np.ndarray:
        """Return the z-scores of the imputed numeric values, followed by the category codes."""
        coords = np.empty(raw_matrix.shape)
        for axis, state in enumerate(self.numeric):
            coords[axis] = (
                np.where(np.isfinite(raw_matrix[axis]), raw_matrix[axis], state.fill)
                - state.mean
            ) / state.scale
        for axis, codes in enumerate(self.codes, start=len(self.numeric)):
            coords[axis] = codes.take(raw_matrix[axis].astype(np.intp))
        return coords


@dataclass(frozen=True)
class _PartitionLayout:
    """The partitioning of one search: its cells, with the number of shards and of probes assigned to each."""

    spaces: Sequence[_FeatureSpace]
    shards: np.ndarray
    probe_counts: np.ndarray
    k: int

    def search_at_home(self, routed: DataFrame) -> DataFrame:
        """Index every shard and query each probe against one shard of its home cell."""

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches)
            points, (cell, shard, bucket) = _filter_points(group), (
                group[name][0].as_py() for name in _GROUP_KEYS
            )
            for fold, space in enumerate(self.spaces):
                index = self._index(points, cell, fold)
                if index is not None and bucket == 0:
                    yield _build_result_batch(
                        cell=[cell], shard=[shard], fold=[fold], index=[_packed(index)]
                    )
                for probes in _iter_probe_batches(group, fold):
                    coords = space.coordinates(space.lines(probes["place"]))
                    neighbors, radius = _query_index(
                        index, coords, np.full(len(probes), np.inf)
                    )
                    passthrough_cols = {
                        name: probes[name]
                        for name in ("cell", "shard", "fold", "id", "place")
                    }
                    to_visit = self._reach(space.cells, cell, coords, radius)
                    yield _build_result_batch(
                        **passthrough_cols,
                        radius=radius,
                        neighbors=neighbors,
                        to_visit=to_visit,
                    )

        sharded = routed.selectExpr(
            "*", f"INT(pmod(xxhash64(id), {self._shard_count})) AS shard"
        )
        return self._in_groups(sharded, self.probe_counts).applyInArrow(
            search_group, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )

    def visit_other_cells(
        self, pending_probes: DataFrame, indexes: DataFrame
    ) -> DataFrame:
        """Query each probe against every unsearched shard within its radius, and merge the results into its top k."""

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches)
            index_rows = _filter_points(group)
            for fold, index in zip(
                index_rows["fold"].to_pylist(),
                map(_deserialize_index, index_rows["index"]),
            ):
                space = self.spaces[fold]
                for probes in _iter_probe_batches(group, fold):
                    coords = space.coordinates(space.lines(probes["place"]))
                    radius = probes["radius"].to_numpy()
                    yield _build_result_batch(
                        id=probes["id"],
                        neighbors=_query_index(index, coords, radius)[0],
                    )

        probe_cols = ("id", "fold", "place", "radius")
        queries = (
            pending_probes.selectExpr(
                *probe_cols,
                "cell AS home",
                "shard AS seen",
                "explode(to_visit) AS cell",
            )
            .selectExpr("*", f"explode(sequence(0, {self._shard_count} - 1)) AS shard")
            .where("cell != home OR shard != seen")
            .selectExpr(*probe_cols, "cell", "shard", "true AS is_probe")
        )
        (query_counts,) = _count_by_cell(queries, self.spaces[0].cells, "true")
        home_results = pending_probes.select("id", "neighbors")
        if not query_counts.any():
            return home_results
        queried_indexes = indexes.where(
            f"{double_array_literal(query_counts)}[cell] > 0"
        )
        combined = queries.unionByName(
            queried_indexes.selectExpr(
                "cell", "shard", "fold", "index", "false AS is_probe"
            ),
            True,
        )
        cross_cell_results = self._in_groups(combined, query_counts).applyInArrow(
            search_group, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        candidates = home_results.unionByName(
            cross_cell_results.where("size(neighbors) > 0").select("id", "neighbors")
        )
        top_k_expr = f"slice(sort_array(flatten(collect_list(neighbors))), 1, {self.k})"
        return candidates.groupBy("id").agg(*to_aliased_columns(neighbors=top_k_expr))

    @property
    def _shard_count(self) -> str:
        return f"INT({double_array_literal(self.shards)}[cell])"

    def _in_groups(self, rows: DataFrame, probe_counts: np.ndarray) -> GroupedData:
        """Group each shard's points with its probes. With many probes, salt them into buckets and replicate the points.

        Groups are numbered consecutively and assigned to tasks round-robin, which is more even than hash partitioning.
        """
        num_slots = task_slots(rows.sparkSession)
        num_probes = probe_counts.sum()
        probes_per_bucket = min(
            max(num_probes / num_slots, MAX_BLOCK_ROWS), ROWS_PER_GROUP
        )
        bucket_counts = np.maximum(
            np.ceil(probe_counts / np.maximum(self.shards, 1) / probes_per_bucket), 1
        )
        bucket_count_expr = f"BIGINT({double_array_literal(bucket_counts)}[cell])"
        bucket_expr = f"explode(IF(is_probe, array(pmod(xxhash64(id, cell), {bucket_count_expr})), sequence(0L, {bucket_count_expr} - 1))) AS share"

        group_offsets = np.cumsum([0, *(self.shards * bucket_counts)])
        group_no_expr = f"INT({double_array_literal(group_offsets)}[cell] + shard * {bucket_count_expr} + share) AS group_no"
        numbered = rows.selectExpr("*", bucket_expr).selectExpr("*", group_no_expr)
        return numbered.repartitionById(
            max(num_slots, int(group_offsets[-1]) // GROUPS_PER_TASK), "group_no"
        ).groupBy("group_no")

    def _index(self, points: pa.Table, cell: int, fold: int) -> PointIndex | None:
        """Index the cell's candidate points for a fold's probes, or return None if there are none. Runs on executors."""
        space = self.spaces[fold]
        coords, candidate_idx = space.coordinates(
            space.lines(points["place"])
        ), np.arange(len(points))
        if len(self.spaces) > 1:
            candidate_idx = candidate_idx[
                (points["fold"].to_numpy() != fold)
                & (space.cells.shape.route(coords) == cell)
            ]
            coords = coords.take(candidate_idx, axis=1)
        ids, labels = (
            points[name].to_numpy()[candidate_idx] for name in ("id", "label")
        )
        return (
            PointIndex(coords, ids, labels, space.cells.numbers, self.k)
            if len(candidate_idx)
            else None
        )

    def _reach(
        self, cells: KdTree, home_cell: int, coords: np.ndarray, radius: np.ndarray
    ) -> pa.ListArray:
        """List the cells within each probe's radius that still have unsearched points. Runs on executors."""
        probe_indices = [np.zeros(0, int)]
        target_cells = [np.zeros(0, np.int32)]
        for cell, probes_in_range in cells.leaves_within(coords, radius):
            if cell != home_cell or self.shards[cell] > 1:
                probe_indices.append(probes_in_range)
                target_cells.append(np.full(len(probes_in_range), cell, np.int32))
        return _group_values_by_row(
            np.concatenate(probe_indices),
            pa.array(np.concatenate(target_cells)),
            len(radius),
        )


def _remap_thresholds(
    shape: TreeStructure, source_coords: np.ndarray, target_coords: np.ndarray
) -> TreeStructure:
    """Map each split threshold from a point's source coordinate to the same point's target coordinate."""
    threshold = shape.threshold.copy()
    for axis, axis_coords in enumerate(source_coords):
        (unique_values, first_idx), split_mask = (
            np.unique(axis_coords, return_index=True),
            shape.feature == axis,
        )
        threshold[split_mask] = target_coords[
            axis, first_idx[unique_values.searchsorted(shape.threshold[split_mask])]
        ]
    return replace(shape, threshold=threshold)


def _assign_cells(
    spaces: Sequence[_FeatureSpace], raw_matrix: np.ndarray, target_folds: np.ndarray
) -> pa.ListArray:
    """Return each row's distinct cells in its target fold's space, or in every space for `_ALL`. Runs on executors.

    A row's cell differs between spaces only because of imputed values and unseen levels.
    """
    cells = np.array(
        [space.cells.shape.route(space.coordinates(raw_matrix)) for space in spaces],
        np.int32,
    )
    cells = np.sort(
        np.where(
            target_folds == _ALL,
            cells,
            cells[target_folds, np.arange(len(target_folds))],
        ).T
    )
    row_idx, col_idx = np.nonzero(np.diff(cells, prepend=-1))
    return _group_values_by_row(row_idx, pa.array(cells[row_idx, col_idx]), len(cells))


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest ids per feature vector and fold.

    Spark applies the limit before the shuffle, so no task receives every copy of a heavily duplicated point.
    """
    row_number_expr = "row_number() OVER (PARTITION BY xxhash64(place), place, fold ORDER BY id) AS copy_no"
    return (
        points.selectExpr("*", row_number_expr).where(f"copy_no <= {k}").drop("copy_no")
    )


def _count_by_cell(rows: DataFrame, cells: KdTree, *conditions: str) -> np.ndarray:
    counts = np.zeros((len(conditions), len(cells.shape)))
    for cell, *cell_counts in (
        rows.groupBy("cell")
        .agg(*(expr(f"count_if({condition})") for condition in conditions))
        .collect()
    ):
        counts[:, cell] = cell_counts
    return counts


def _query_index(
    index: PointIndex | None, coords: np.ndarray, radius: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each probe's neighbours and k-th distance (infinite if fewer than k are found). Runs on executors."""
    if index is None:
        return pa.array([[]] * len(radius), pa.list_(_NEIGHBOR_TYPE)), radius
    probe_idx, point_idx, distance = index.search(coords, radius)
    fields = [
        distance.round(DISTANCE_DECIMALS),
        index.ids[point_idx],
        distance,
        index.labels[point_idx],
    ]
    kth_distance = np.where(
        np.bincount(probe_idx, minlength=len(radius)) < index.k, np.inf, 0.0
    )
    np.maximum.at(kth_distance, probe_idx, distance)
    return (
        _group_values_by_row(
            probe_idx,
            pa.StructArray.from_arrays(fields, fields=list(_NEIGHBOR_TYPE)),
            len(radius),
        ),
        kth_distance,
    )


def _packed(index: PointIndex) -> bytes:
    """Serialize and compress an index.

    The index is copied several times before the cross-cell search, and most of its coordinates repeat.
    """
    sink = pa.BufferOutputStream()
    with pa.output_stream(sink, compression="zstd") as stream:
        pickle.dump(index, stream, pickle.HIGHEST_PROTOCOL)
    return sink.getvalue().to_pybytes()


def _deserialize_index(stored: pa.BinaryScalar) -> PointIndex:
    with pa.input_stream(stored.as_buffer(), compression="zstd") as stream:
        return pickle.loads(stream.read())


def _filter_points(group: pa.Table) -> pa.Table:
    return group.filter(pc.invert(group["is_probe"]))


def _iter_probe_batches(group: pa.Table, fold: int) -> Iterator[pa.RecordBatch]:
    probes = group.filter(pc.and_(group["is_probe"], pc.equal(group["fold"], fold)))
    return filter(len, probes.combine_chunks().to_batches(MAX_BLOCK_ROWS))


def _build_result_batch(**columns: object) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {field.name: pa.nulls(num_rows, field.type) for field in _SEARCH_RESULT_SCHEMA}
        | columns,
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _group_values_by_row(
    rows: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    offsets = np.cumsum(np.bincount(rows + 1, minlength=row_count + 1), dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(rows, kind="stable"))
    )
