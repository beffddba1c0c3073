"""Near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least `t` have a squared distance of at most `2 - 2t`.
That distance is rotation-invariant and additive over any split of the coordinates into blocks, so
a similar pair must be within its proportional distance budget in at least one block. Each block is
range-joined with that budget, and candidates are verified against the original vectors. There are
no false negatives.

Spark partitions the vectors into bounded-size tiles, and each task range-joins its tile by
recursively splitting it into bounding boxes. Vectors can first be assigned to a grid in each block,
so that only neighbouring cells share tiles. This replicates vectors per block and cell, so the grid
is used only when it shuffles fewer rows.

Each pair is attributed to the first block that matches it, so tasks can count links without
emitting them. All tasks agree on that block because its coordinates are integers with exact sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from screentide.functions.expressions import named, quoted
from screentide.llm.arrays import lengths_to_offsets
from screentide.llm.components import find_connected_components, find_local_components
from screentide.llm.tasks import add_columns
from screentide.operators.combining import join_lookup
from screentide.workspace import materialize

# Coordinates are quantised to steps of 1 / _FIXED_POINT_SCALE. Products stay well below 2**53.
_FIXED_POINT_SCALE = 1 << 22
# A grid cell ID uses one byte per axis, for at most seven axes.
_MAX_GRID_AXES = 7
_MIN_CELL_WIDTH = _FIXED_POINT_SCALE // 64
# Sentinel block ID for tiles that use no grid and therefore cover all blocks.
_ALL_BLOCKS = -1
# Bounding boxes are split until they have at most this many pairs to compare.
_PAIRS_PER_BATCH = 1 << 18

_CELL_ASSIGNMENTS_SCHEMA = "places array<struct<block: int, cell: long, home: boolean>>"
_CELL_KEY = ("label", "dimensions", "block", "cell")
_TILE_RESULT_SCHEMA = "node long, leader long, links long"

# A boolean pair mask, followed by the vector indices of its rows and columns.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@cache
def _build_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    gaussian = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    return np.rint(np.linalg.qr(gaussian).Q * _FIXED_POINT_SCALE)


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class _Subspaces:
    """Settings for rotating vectors and splitting them into blocks with distance budgets."""

    threshold: float
    blocks: int
    seed: int

    def split(self, unit_vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return the rotated coordinates and squared-distance budget of each block."""
        dimensions = unit_vectors.shape[1]
        rotated = np.rint(
            np.rint(unit_vectors * _FIXED_POINT_SCALE)
            @ _build_rotation_matrix(dimensions, self.seed)
            / _FIXED_POINT_SCALE
        )
        # The three roundings add less than three quantisation steps of distance per dimension.
        radius = math.sqrt(2 - 2 * self.threshold) * _FIXED_POINT_SCALE + 4 * dimensions
        blocks = np.array_split(rotated, min(self.blocks, dimensions), axis=1)
        budget_per_axis = math.ceil(radius**2 / dimensions)
        return [
            (np.ascontiguousarray(block), budget_per_axis * block.shape[1])
            for block in blocks
        ]


def _cells(
    points: np.ndarray, budget: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (point, cell, home) arrays for each point's home cell and higher-ID cells in range.

    Cells are over twice as wide as the search radius, so only the nearer boundary on each axis
    can be crossed.
    """
    width = max(2 * math.ceil(math.sqrt(budget)) + 2, _MIN_CELL_WIDTH)
    cell_coords, offsets = np.divmod(points.astype(np.int64), width)
    strides = 256 ** np.arange(points.shape[1])
    crossings = np.array(list(product((0, 1), repeat=points.shape[1]))).T
    distances = np.square(np.minimum(offsets, width - offsets)) @ crossings
    cell_deltas = (np.where(2 * offsets < width, -1, 1) * strides) @ crossings
    point, crossing = np.nonzero((distances <= budget) & (cell_deltas >= 0))
    return (
        point,
        (cell_coords @ strides)[point] + cell_deltas[point, crossing],
        crossing == 0,
    )


def _assign_cells(
    vectors: pa.ListArray, subspaces: _Subspaces, axes: int
) -> list[pa.Array]:
    lengths = pc.list_value_length(vectors).to_numpy()
    chunks = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        blocks = subspaces.split(_normalise_vectors(vectors.take(rows)))
        for block, (points, budget) in enumerate(blocks):
            point, cell, is_home = _cells(points[:, :axes], budget)
            chunks.append(
                (rows[point], np.full(len(point), block, np.int32), cell, is_home)
            )
    row, *fields = map(np.concatenate, zip(*chunks))
    cells = pa.StructArray.from_arrays(fields, ["block", "cell", "home"]).take(
        np.argsort(row)
    )
    return [pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(row)), cells)]


def _within_distance_mask(
    points: np.ndarray, budget: float, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_points = points[left]
    right_points = points[right]
    products = left_points @ right_points.T
    products -= np.einsum("ij,ij->i", right_points, right_points) / 2
    return (
        products
        >= (np.einsum("ij,ij->i", left_points, left_points)[:, None] - budget) / 2
    )


def _drop_unpaired_vectors(
    pairs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> _Pairs:
    """Drop vectors with no matches from the pair mask and its index arrays."""
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    return pairs[rows][:, columns], left[rows], right[columns]


def _split_on_widest_axis(points: np.ndarray, chosen: np.ndarray) -> list[np.ndarray]:
    """Split the `chosen` point indices in half along the axis with the highest variance."""
    subset = points[chosen]
    return np.array_split(chosen[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2)


def _range_join(
    points: np.ndarray, budget: float, left: np.ndarray, right: np.ndarray
) -> Iterator[_Pairs]:
    """Yield pairs within `budget` across two disjoint sets, pruning by bounding box."""
    left_points = points[left]
    right_points = points[right]
    gaps = right_points - right_points.clip(
        left_points.min(axis=0), left_points.max(axis=0)
    )
    right = right[np.einsum("ij,ij->i", gaps, gaps) <= budget]
    if len(left) * len(right) > _PAIRS_PER_BATCH:
        smaller, larger = sorted((left, right), key=len)
        for half in _split_on_widest_axis(points, larger):
            yield from _range_join(points, budget, half, smaller)
    elif len(right):
        yield _within_distance_mask(points, budget, left, right), left, right


def _self_range_join(
    points: np.ndarray, budget: float, chosen: np.ndarray
) -> Iterator[_Pairs]:
    """Yield each pair of `chosen` points within `budget` exactly once."""
    if len(chosen) ** 2 <= _PAIRS_PER_BATCH:
        yield np.triu(
            _within_distance_mask(points, budget, chosen, chosen), 1
        ), chosen, chosen
        return
    halves = _split_on_widest_axis(points, chosen)
    yield from _range_join(points, budget, *halves)
    for half in halves:
        yield from _self_range_join(points, budget, half)


def _find_similar_pairs(tile: pa.Table, subspaces: _Subspaces) -> Iterator[_Pairs]:
    """Yield the tile's pairs that meet the cosine threshold and match in no earlier block."""
    tile_block, *parts = (
        tile[name][0].as_py() for name in ("block", "left_part", "right_part")
    )
    sides = [
        np.flatnonzero(tile["part"].to_numpy() == part) for part in sorted(set(parts))
    ]
    join = _self_range_join if len(sides) == 1 else _range_join
    unit_vectors = _normalise_vectors(tile["vector"].combine_chunks())
    blocks = subspaces.split(unit_vectors)
    for block in range(len(blocks)) if tile_block == _ALL_BLOCKS else [tile_block]:
        for candidates in join(*blocks[block], *sides):
            pairs, left, right = _drop_unpaired_vectors(*candidates)
            pairs &= unit_vectors[left] @ unit_vectors[right].T >= subspaces.threshold
            for earlier_block in blocks[:block]:
                if pairs.any():
                    pairs, left, right = _drop_unpaired_vectors(pairs, left, right)
                    pairs &= ~_within_distance_mask(*earlier_block, left, right)
            if pairs.any():
                yield pairs, left, right


def _join_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    """Return the link count and local component root of each linked vector in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs, left, right in _find_similar_pairs(tile, subspaces):
        link_counts[left] += pairs @ copies[right]
        link_counts[right] += copies[left] @ pairs
        rows, columns = np.nonzero(pairs & (roots[left, None] != roots[right]))
        if len(rows):
            old_roots, new_roots = find_local_components(
                roots[left[rows]], roots[right[columns]]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
    linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[linked],
            "leader": nodes[roots[linked]],
            "links": link_counts[linked],
        }
    )


class _Layout(NamedTuple):
    """Cell assignments, with per-cell partition counts for home and replicated (guest) vectors."""

    members: DataFrame
    shapes: DataFrame
    most_parts: int
    shuffled_rows: float

    @classmethod
    def of(cls, members: DataFrame, tile_values: int) -> "_Layout":
        """Build a layout from per-cell row counts, without reading the vectors."""
        rows_per_part = f"greatest({tile_values} DIV dimensions, 1)"
        cell_stats = materialize(
            members.groupBy(*_CELL_KEY)
            .agg(*named(residents="count_if(home)", guests="count_if(NOT home)"))
            .where("residents > 0 AND residents + guests > 1")
            .selectExpr(
                "*",
                f"ceil(residents / {rows_per_part}) AS home_parts",
                f"ceil(guests / {rows_per_part}) AS guest_parts",
            )
        )
        cost = (
            "double(residents) * guest_parts + double(residents + guests) * home_parts"
        )
        totals = cell_stats.selectExpr(
            "coalesce(max(home_parts), 0)", f"coalesce(sum({cost}), 0)"
        )
        return cls(members, cell_stats, *totals.first())

    def tiles(self) -> DataFrame:
        """Replicate each row to its partition's tiles. Guest rows pair only with home rows."""
        part = "if(home, 0, home_parts) + pmod(xxhash64(node), if(home, home_parts, guest_parts))"
        paired_parts = "sequence(0, home_parts + if(home, guest_parts, 0) - 1)"
        return (
            join_lookup(self.members, self.shapes, _CELL_KEY, "inner")
            .selectExpr("*", f"{part} AS part", f"explode({paired_parts}) AS met")
            .selectExpr(
                *(*_CELL_KEY, "node", "copies", "vector", "part"),
                "least(part, met) AS left_part",
                "greatest(part, met) AS right_part",
            )
        )


def _choose_layout(
    nodes: DataFrame, subspaces: _Subspaces, tile_values: int, grid_axes: int | None
) -> _Layout:
    """Choose the layout that shuffles fewer rows.

    A grid shuffles each vector at least once per block.
    """

    def build_grid_layout(axes: int) -> _Layout:
        assign_cells = partial(_assign_cells, subspaces=subspaces, axes=axes)
        assigned = materialize(
            add_columns(nodes, "vector", assign_cells, _CELL_ASSIGNMENTS_SCHEMA)
        )
        return _Layout.of(
            assigned.selectExpr("*", "inline(places)").drop("places"), tile_values
        )

    if grid_axes:
        return build_grid_layout(grid_axes)
    single_cell = nodes.selectExpr(
        "*", f"{_ALL_BLOCKS} AS block", "0L AS cell", "true AS home"
    )
    ungridded = _Layout.of(single_cell, tile_values)
    if grid_axes == 0 or ungridded.most_parts <= subspaces.blocks:
        return ungridded
    gridded = build_grid_layout(
        min(math.ceil(math.log2(ungridded.most_parts)), _MAX_GRID_AXES)
    )
    return min(ungridded, gridded, key=lambda layout: layout.shuffled_rows)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    blocks: int = 8,
    tile_values: int = 1 << 20,
    grid_axes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row with its ID, `n_links` (the number of directly linked rows),
    `component_id` (the smallest ID in its connected component) and `kept` (whether the row has
    that ID). Without a `label_column`, all vectors are compared.

    The last four parameters affect only the execution plan. Each side of a tile holds about
    `tile_values` vector elements. `grid_axes`, from 0 (no grid) to 7, overrides the cost-based
    layout selection.

    Rows are never linked if the label is null or the vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different lengths are not linked. Duplicate rows are
    linked to each other. Rows with null IDs are linked normally, but `component_id` is null only
    if every ID in the component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    if grid_axes not in (None, *range(_MAX_GRID_AXES + 1)):
        raise ValueError(f"A grid has from 0 to {_MAX_GRID_AXES} axes.")
    vector = quoted(vector_column)
    label = quoted(label_column) if label_column else "0"
    valid = f"""{label} IS NOT NULL AND exists({vector}, x -> x != 0)
        AND forall({vector}, x -> abs(x) < double('inf'))"""
    rows = embeddings.selectExpr(
        f"{quoted(id_column)} AS id",
        f"{label} AS label",
        f"if({valid}, {vector}, NULL) AS vector",
    )
    nodes = materialize(
        rows.where("vector IS NOT NULL")
        .groupBy("label", "vector")
        .agg(*named(copies="count(*)", first_id="min(id)"))
        .selectExpr(
            "*", "size(vector) AS dimensions", "monotonically_increasing_id() AS node"
        )
    )
    subspaces = _Subspaces(threshold, blocks, seed)
    tiles = _choose_layout(nodes, subspaces, tile_values, grid_axes).tiles()
    tile_results = materialize(
        tiles.groupBy(*_CELL_KEY, "left_part", "right_part").applyInArrow(
            lambda tile: _join_tile(tile, subspaces), _TILE_RESULT_SCHEMA
        )
    )
    edges = tile_results.where("node != leader").selectExpr(
        "node AS source", "leader AS target"
    )
    link_counts = tile_results.groupBy("node").agg(*named(links="sum(links)"))
    linked = materialize(
        nodes.join(
            link_counts.join(find_connected_components(edges), "node"), "node", "left"
        )
        .selectExpr(
            *("label", "vector", "first_id"),
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .where("n_links > 0")
    )
    component_ids = linked.groupBy("component").agg(
        *named(component_id="min(first_id)")
    )
    component_lookup = materialize(join_lookup(linked, component_ids, ["component"]))
    return join_lookup(rows, component_lookup, ["label", "vector"]).selectExpr(
        f"id AS {quoted(id_column)}",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "id <=> coalesce(component_id, id) AS kept",
    )
