"""Competition between nearby stations: price comparison and local markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.places import chord_km, get_grid_cell_id
from pricefeed.functions.prices import PRICE_SUM_TYPE, compute_mean
from pricefeed.operators.graphs import connected_components
from pricefeed.operators.observations import SERIES_KEY
from pricefeed.operators.proximity import MAX_LEAF_SITES, build_neighbourhoods
from pricefeed.operators.quantiles import count_values, rank_values
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.stations.descriptions import located_stations
from pricefeed.workspace import materialize

COMPETITION_RADIUS_KM = 5.0


def compare_with_neighbours(
    prices_df: DataFrame,
    snapshots_df: DataFrame,
    radius_km: float = COMPETITION_RADIUS_KM,
    few_sites: int = MAX_LEAF_SITES,
) -> DataFrame:
    """Compare each geolocated station's price with those of its neighbours within `radius_km`.

    Returns the neighbour count, their mean price, the cheapest neighbour and the number of cheaper ones.

    Prices are pre-aggregated per block of sites. Each station sums the blocks within its radius and
    subtracts its own contribution, which avoids a pairwise join in dense areas.
    """
    offers_df = materialize(
        prices_df.join(located_stations(snapshots_df), "station_id").drop("updated_at"),
        "offers",
    )
    neighbourhoods = build_neighbourhoods(offers_df, radius_km, few_sites)
    block_key = ["block", "fuel_type"]
    block_offers_df = offers_df.join(neighbourhoods.members, "site").drop("site")
    lookups_df = offers_df.join(neighbourhoods.reach, "site").drop("site")

    # Add the lookup prices with zero weight to count how many of the block's prices are below each one.
    weighted_df = block_offers_df.withColumn("offers", F.lit(1)).unionByName(
        lookups_df.withColumn("offers", F.lit(0))
    )
    ranks_df = rank_values(
        count_values(weighted_df, block_key, F.col("price"), F.col("offers")), block_key
    )
    sums_df = block_offers_df.groupBy(*block_key).agg(F.sum("price").alias("price_sum"))
    # Keep the two cheapest offers in case the cheapest is the station's own.
    two_cheapest_df = (
        block_offers_df.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*block_key).orderBy("price", "station_id")
            ),
        )
        .filter(F.col("place") <= 2)
        .groupBy(*block_key)
        .agg(F.collect_list(F.struct("price", "station_id")).alias("cheapest"))
    )

    neighbour_count = F.sum("total") - 1
    cheapest_neighbour = F.array_min(
        F.filter("cheapest", lambda offer: offer["station_id"] != F.col("station_id"))
    )
    return (
        lookups_df.join(
            ranks_df.withColumnRenamed("value", "price"), [*block_key, "price"]
        )
        .join(sums_df.join(two_cheapest_df, block_key), block_key)
        .groupBy(*SERIES_KEY, "price")
        .agg(
            neighbour_count.alias("neighbours"),
            F.sum("below").alias("cheaper_neighbours"),
            compute_mean(
                F.sum("price_sum").cast(PRICE_SUM_TYPE) - F.col("price"),
                neighbour_count,
            ).alias("neighbour_mean"),
            F.min(cheapest_neighbour)["station_id"].alias("cheapest_neighbour"),
        )
        .withColumn("price", F.col("price").cast("double"))
    )


def _grid_cell_id(radius_km: float) -> Column:
    """Return the site's 3D grid cell id. Cells are sized so that any two sites in a cell are within the radius."""
    return get_grid_cell_id(F.col("site"), chord_km(radius_km) / 1.75)


def markets(
    snapshots_df: DataFrame,
    radius_km: float = COMPETITION_RADIUS_KM,
    few_sites: int = MAX_LEAF_SITES,
) -> DataFrame:
    """Group geolocated stations into markets, the connected components of the neighbour graph.

    A market's id is its lowest station id. The graph's nodes are grid cells rather than stations,
    so a dense town needs only a few nodes.
    """
    stations_df = materialize(located_stations(snapshots_df), "sites")
    neighbourhoods = build_neighbourhoods(stations_df, radius_km, few_sites)
    cell_id = _grid_cell_id(radius_km).alias("node")
    # All sites in a block or within range of it share a market, so link each to one representative cell of the block.
    representatives_df = neighbourhoods.members.groupBy("block").agg(
        F.min(_grid_cell_id(radius_km)).alias("other")
    )
    edges_df = (
        neighbourhoods.members.unionByName(neighbourhoods.reach)
        .select("block", cell_id)
        .distinct()
        .join(representatives_df, "block")
    )

    components_df = (
        stations_df.select("station_id", cell_id)
        .join(connected_components(edges_df), "node", "left")
        .select("station_id", F.coalesce("component", "node").alias("component"))
    )
    markets_df = components_df.groupBy("component").agg(
        F.min("station_id").alias("market_id"), F.count("*").alias("market_size")
    )
    return components_df.join(
        prepare_lookup_table(markets_df, "markets"), "component"
    ).drop("component")
