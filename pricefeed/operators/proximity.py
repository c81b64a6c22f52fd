"""Fixed-radius neighbour search that avoids enumerating every pair of sites in dense areas.

A site is a distinct point in space, so co-located stations cost no more than a single station.
Space is partitioned into cubes twice as wide as the radius, and each site checks the cubes that its
search radius can reach, at most eight. Sparse cubes are resolved site by site. Dense cubes are
subdivided recursively, as in an octree: a child fully inside the radius is recorded as one block, a
child fully outside is pruned, and only those on the boundary are split further. Callers aggregate per
block before joining, so the cost scales with the boundary length rather than the number of neighbours.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions.places import (
    AXES,
    chord_km,
    encode_grid_cell,
    get_grid_cell_id,
)
from pricefeed.workspace import materialize, materialize_with_metric

MAX_LEAF_SITES = 64

# At this depth a cube is nanometres wide, so its sites are handled individually.
MAX_DEPTH = 40
SINGLE_SITE_LEVEL = -1


@dataclass(frozen=True)
class Neighbourhoods:
    """The result of a neighbour search, as two DataFrames of `site` and `block`.

    `members` maps each block to its sites. `reach` maps each site to the blocks that together
    contain every site within the radius exactly once, including the site itself.
    """

    members: DataFrame
    reach: DataFrame


def build_neighbourhoods(
    points: DataFrame, radius_km: float, max_leaf_sites: int = MAX_LEAF_SITES
) -> Neighbourhoods:
    """Build the neighbourhood of each site in `points`, whose `site` column comes from `to_cartesian`."""
    radius = chord_km(radius_km)
    width = 2 * radius
    sites = points.select("site").distinct()
    members = sites.withColumn("block", _cube_key(width, level=0))
    root_block = _block_key(0, [F.col(axis) for axis in AXES]).alias("block")
    candidates = _explode_cubes_in_radius(sites, radius, width).select(
        "site", root_block
    )
    member_dfs, reach_dfs = [], []

    for level in range(1, MAX_DEPTH + 1):
        members = materialize(
            _split_blocks(members, width, level, max_leaf_sites), "blocks"
        )
        overlaps, boundary_count = materialize_with_metric(
            _child_blocks_in_radius(candidates, members, radius),
            F.count_if(~F.col("inside")),
            "reach",
        )
        reach, candidates = (
            overlaps.filter(F.col("inside") == inside).drop("inside")
            for inside in (True, False)
        )
        members = members.drop("parent")
        reach_dfs.append(reach)
        member_dfs.append(members.join(reach, "block", "left_semi"))
        if not boundary_count:
            break
        members = members.join(candidates, "block", "left_semi")

    return Neighbourhoods(
        reduce(DataFrame.unionByName, member_dfs),
        reduce(DataFrame.unionByName, reach_dfs),
    )


def with_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row into one row per grid `cell` that may contain a neighbour, at most eight.

    `is_home` marks the cell containing the `site`. Joining the home rows to all rows on `cell` matches
    any two sites within the radius exactly once. Intended for joins with additional selective keys.
    """
    radius = chord_km(radius_km)
    home_cell = get_grid_cell_id(F.col("site"), 2 * radius)
    cell = encode_grid_cell(map(F.col, AXES), 2 * radius)
    return (
        _explode_cubes_in_radius(points, radius, 2 * radius)
        .select(
            *points.columns, cell.alias("cell"), (cell == home_cell).alias("is_home")
        )
        .join(_bounding_boxes(points.withColumn("cell", home_cell), ["cell"]), "cell")
        .filter(_box_intersects_radius(radius))
        .select(*points.columns, "cell", "is_home")
    )


def _block_key(level: int, position: list[Column]) -> Column:
    coordinates = (
        value.cast("double").alias(axis) for axis, value in zip(AXES, position)
    )
    return F.struct(F.lit(level).alias("level"), *coordinates)


def _cube_key(width: float, level: int) -> Column:
    return _block_key(
        level, [F.floor(F.col("site")[axis] / width * 2.0**level) for axis in AXES]
    )


def _explode_cubes_in_radius(
    sites: DataFrame, radius: float, width: float
) -> DataFrame:
    """Explode each row into one row per cube its radius may reach, with the cube's `x`, `y` and `z` indices."""
    for axis in AXES:
        min_index, max_index = (
            F.floor((F.col("site")[axis] + offset) / width)
            for offset in (-radius, radius)
        )
        sites = sites.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
    return sites


def _split_blocks(
    members: DataFrame, width: float, level: int, max_leaf_sites: int
) -> DataFrame:
    """Assign each site to a child cube or a single-site block, keeping its previous block as `parent`."""
    should_subdivide = (F.col("count") > max_leaf_sites) & F.lit(level < MAX_DEPTH)
    single_site_block = _block_key(
        SINGLE_SITE_LEVEL, [F.col("site")[axis] for axis in AXES]
    )
    return members.join(members.groupBy("block").count(), "block").select(
        "site",
        F.col("block").alias("parent"),
        F.when(should_subdivide, _cube_key(width, level))
        .otherwise(single_site_block)
        .alias("block"),
    )


def _bounding_boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.groupBy(*keys).agg(
        *(F.min(F.col("site")[axis]).alias(f"low_{axis}") for axis in AXES),
        *(F.max(F.col("site")[axis]).alias(f"high_{axis}") for axis in AXES),
    )


def _gaps_to_box() -> list[tuple[Column, Column]]:
    """Return, per axis, the site's signed distances below the box's lower bound and above its upper bound."""
    return [
        (
            F.col(f"low_{axis}") - F.col("site")[axis],
            F.col("site")[axis] - F.col(f"high_{axis}"),
        )
        for axis in AXES
    ]


def _box_intersects_radius(radius: float) -> Column:
    nearest_gaps = (F.greatest(*gaps, F.lit(0.0)) for gaps in _gaps_to_box())
    return sum(gap * gap for gap in nearest_gaps) <= radius**2


def _box_within_radius(radius: float) -> Column:
    farthest_gaps = (F.least(*gaps) for gaps in _gaps_to_box())
    return sum(gap * gap for gap in farthest_gaps) <= radius**2


def _child_blocks_in_radius(
    candidates: DataFrame, members: DataFrame, radius: float
) -> DataFrame:
    """Return the children of each site's candidate blocks whose bounding boxes intersect its search radius."""
    return (
        candidates.withColumnRenamed("block", "parent")
        .join(_bounding_boxes(members, ["parent", "block"]), "parent")
        .filter(_box_intersects_radius(radius))
        .select("site", "block", _box_within_radius(radius).alias("inside"))
    )
