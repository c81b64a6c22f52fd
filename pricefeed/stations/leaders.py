"""Price leaders: PageRank over the follower-to-leader graph of price changes.

Time is bucketed into slots the length of the follow window. A change follows a neighbour if it comes after that
neighbour's first matching change (same fuel and direction) in the slot, or within the window of its last one in the
previous slot. Changes are encoded as integers and packed into pages, so neighbours are joined per page, not per change.

In a dense block the graph is nearly complete, so its edges are counted once, in salted joins, and never materialized.
Their contributions in each iteration are computed from running sums over the block's timeline instead.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.places import is_within_distance
from pricefeed.functions.times import (
    interval_literal,
    timestamp_ntz_literal,
    microseconds_between,
    get_time_bucket,
)
from pricefeed.operators.graphs import page_rank
from pricefeed.operators.observations import SERIES_KEY
from pricefeed.operators.proximity import build_neighbourhoods, with_cells
from pricefeed.operators.sizing import find_skewed_keys, prepare_lookup_table
from pricefeed.stations.competition import COMPETITION_RADIUS_KM
from pricefeed.stations.descriptions import located_stations
from pricefeed.stations.histories import quotes_with_previous
from pricefeed.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_row_count,
)

FOLLOW_WINDOW = timedelta(hours=12)
RANK_PASSES = 20
RANK_DAMPING = 0.85

# A block with more stations than this is dense. In smaller blocks, a follower has fewer edges than price changes.
DENSE_BLOCK_STATIONS = 256

MOVE_KEY = ("slot", "is_rise", "fuel_type")

# A page holds a station's changes for a fixed number of fuels and slots. Each fuel and direction gets its own range
# of slots (a lane), which starts with the last slot of the previous page.
PAGE_KEY = ("span", "fuels")
FUELS_PER_PAGE = 16
SLOTS_PER_PAGE = 128
SLOTS_PER_LANE = SLOTS_PER_PAGE + 1
SLOT_MICROSECONDS = FOLLOW_WINDOW // timedelta(microseconds=1)
CHANGES_PER_SHEET = 1024


def rank_price_leaders(
    raw: DataFrame,
    snapshots: DataFrame,
    radius_km: float = COMPETITION_RADIUS_KM,
    crowd: int = DENSE_BLOCK_STATIONS,
) -> DataFrame:
    """Rank stations with a known location by PageRank over the follower graph, and count their followers."""
    stations = materialize(located_stations(snapshots), "sites")
    changes = materialize(_price_changes(raw), "price-changes")
    cells, max_salt_buckets = materialize_with_metric(
        _salt_cells(stations, radius_km, crowd), F.max("parts"), "cells"
    )
    pairs = _count_followed_changes(changes, cells, radius_km)

    dense_blocks = (
        _find_dense_blocks(stations, radius_km, crowd)
        if (max_salt_buckets or 0) > 1
        else None
    )
    if dense_blocks is None or dense_blocks.isEmpty():
        edges = materialize(pairs.withColumn("followers", F.lit(1)), "followings")
        propagate = None
    else:
        edges = materialize(_aggregate_dense_edges(pairs, dense_blocks), "followings")
        propagate = _build_dense_propagator(changes, dense_blocks)

    nodes = stations.select(F.col("station_id").alias("node"))
    scores = page_rank(
        nodes,
        edges.filter(F.col("source").isNotNull()),
        RANK_PASSES,
        RANK_DAMPING,
        propagate,
    )
    followers = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("followers").alias("followers")
    )
    return scores.join(followers, "node", "left").select(
        F.col("node").alias("station_id"),
        F.zeroifnull("followers").alias("followers"),
        "score",
    )


def _price_changes(raw: DataFrame) -> DataFrame:
    return (
        quotes_with_previous(raw)
        .filter(F.col("price") != F.col("previous.price"))
        .select(
            *SERIES_KEY,
            "updated_at",
            (F.col("price") > F.col("previous.price")).alias("is_rise"),
            get_time_bucket(F.col("updated_at"), FOLLOW_WINDOW).alias("slot"),
        )
    )


def _lead_windows(changes: DataFrame) -> DataFrame:
    """Compute when each station leads other changes, per `MOVE_KEY`: up to `until` and after `since` in the slot."""
    return (
        changes.withColumn("slots_ago", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("slot", F.col("slot") + F.col("slots_ago"))
        .groupBy("station_id", *MOVE_KEY)
        .agg(
            (
                F.max(F.when(F.col("slots_ago") == 1, F.col("updated_at")))
                + interval_literal(FOLLOW_WINDOW)
            ).alias("until"),
            F.min(F.when(F.col("slots_ago") == 0, F.col("updated_at"))).alias("since"),
        )
    )


def _salt_cells(stations: DataFrame, radius_km: float, crowd: int) -> DataFrame:
    """Salt each cell into `parts` buckets of about `crowd` stations.

    Each station is replicated to every bucket, but `is_home` is true in only one `part`.
    """
    cells = with_cells(stations, radius_km)
    bucket_counts = (
        cells.filter("is_home")
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / crowd).alias("parts"))
    )
    return (
        cells.join(bucket_counts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "is_home",
            F.col("is_home")
            & (F.col("part") == F.pmod(F.xxhash64("station_id"), "parts")),
        )
    )


def _div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _build_change_pages(changes: DataFrame) -> DataFrame:
    """Encode changes per station and page as sorted `moments`: microsecond offsets into the concatenated lanes.

    `sheet` 0 holds the first and last change of each slot, which are all the leader side of the join needs. The rest
    are chunked into further sheets, so row size is bounded however often a station changes its prices.
    """
    fuel_ids = (
        changes.select("fuel_type")
        .distinct()
        .withColumn("fuel", F.monotonically_increasing_id())
    )
    spans = F.sequence(
        _div(F.col("slot"), SLOTS_PER_PAGE), _div(F.col("slot") + 1, SLOTS_PER_PAGE)
    )
    lane = F.col("fuel") % FUELS_PER_PAGE * 2 + F.col("is_rise").cast("int")
    slot_offset = lane * SLOTS_PER_LANE + 1 - F.col("span") * SLOTS_PER_PAGE
    offset = (
        microseconds_between(timestamp_ntz_literal(datetime.min), F.col("updated_at"))
        + slot_offset * SLOT_MICROSECONDS
    )
    encoded_changes = (
        changes.join(prepare_lookup_table(fuel_ids, "fuels"), "fuel_type")
        .withColumn("span", F.explode(spans))
        .select(
            "station_id",
            "span",
            _div(F.col("fuel"), FUELS_PER_PAGE).alias("fuels"),
            offset.alias("moment"),
        )
    )
    station_page_key = ["station_id", *PAGE_KEY]
    page_window = Window.partitionBy(*station_page_key).orderBy("moment")
    slot = _div(F.col("moment"), SLOT_MICROSECONDS)
    is_interior = F.lag(slot).over(page_window) == F.lead(slot).over(page_window)
    sheet = F.when(
        is_interior, 1 + _div(F.row_number().over(page_window), CHANGES_PER_SHEET)
    ).otherwise(0)
    return (
        repartition_by_row_count(encoded_changes, station_page_key, changes.count())
        .withColumn("sheet", sheet)
        .groupBy(*station_page_key, "sheet")
        .agg(F.sort_array(F.collect_list("moment")).alias("moments"))
    )


def _count_followed_changes(
    changes: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame:
    """Count, as `weight`, the price changes of `source` that followed a matching change by its neighbour `target`."""
    pages = materialize(_build_change_pages(changes), "pages")
    slots = F.transform(
        "moments", lambda offset: _div(offset, SLOT_MICROSECONDS).cast("short")
    )
    join_keys = ["cell", "part", *PAGE_KEY]
    leader_pages = (
        pages.filter(F.col("sheet") == 0)
        .join(cells.filter("is_home"), "station_id")
        .select(*join_keys, "station_id", "site", "moments", slots.alias("slots"))
        .withColumnsRenamed(
            {"station_id": "target", "site": "target_site", "moments": "leads"}
        )
        .withColumn("slots_backward", F.reverse("slots"))
    )
    offset = F.col("moment")
    slot = _div(F.col("moment"), SLOT_MICROSECONDS)
    first_in_slot = F.get("leads", F.array_position("slots", slot.cast("short")) - 1)
    last_in_previous_slot = F.get(
        "leads",
        F.size("leads") - F.array_position("slots_backward", (slot - 1).cast("short")),
    )
    follows_leader = (offset > first_in_slot) | (
        offset <= last_in_previous_slot + SLOT_MICROSECONDS
    )
    return (
        pages.join(cells, "station_id")
        .withColumnRenamed("station_id", "source")
        .join(leader_pages, join_keys)
        .filter(
            (F.col("source") != F.col("target"))
            & is_within_distance(F.col("site"), F.col("target_site"), radius_km)
        )
        .withColumn("moment", F.explode("moments"))
        .filter((slot % SLOTS_PER_LANE > 0) & follows_leader)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _find_dense_blocks(stations: DataFrame, radius_km: float, crowd: int) -> DataFrame:
    """List the dense blocks that contain each station (`inside`) or lie entirely within its radius (`in_reach`).

    Stations with neither are omitted.
    """
    neighbourhoods = build_neighbourhoods(stations, radius_km)
    dense_keys = find_skewed_keys(
        stations.join(neighbourhoods.members, "site"), ["block"], crowd
    )
    inside = neighbourhoods.members.join(dense_keys, "block").withColumnRenamed(
        "block", "inside"
    )
    in_reach = neighbourhoods.reach.join(dense_keys, "block").withColumnRenamed(
        "block", "in_reach"
    )
    per_site = inside.unionByName(in_reach, allowMissingColumns=True).groupBy("site")
    blocks = per_site.agg(
        *(F.collect_set(name).alias(name) for name in ("inside", "in_reach"))
    )
    return materialize(stations.join(blocks, "site").drop("site"), "crowds")


def _aggregate_dense_edges(pairs: DataFrame, dense_blocks: DataFrame) -> DataFrame:
    """Return the edges, aggregating those into dense blocks to a `weight` per source and `followers` per target."""
    pairs_with_blocks = pairs.join(
        dense_blocks.select(F.col("station_id").alias("source"), "in_reach"),
        "source",
        "left",
    ).join(
        dense_blocks.select(F.col("station_id").alias("target"), "inside"),
        "target",
        "left",
    )
    null_id = F.lit(None).cast("bigint")
    half_edges = F.array(
        F.struct("source", null_id.alias("target")),
        F.struct(null_id.alias("source"), "target"),
    )
    endpoints = F.when(F.arrays_overlap("in_reach", "inside"), half_edges).otherwise(
        F.array(F.struct("source", "target"))
    )
    per_edge = pairs_with_blocks.select(F.inline(endpoints), "weight").groupBy(
        "source", "target"
    )
    return per_edge.agg(
        F.sum("weight").alias("weight"), F.count("*").alias("followers")
    )


def _build_dense_propagator(
    changes: DataFrame, dense_blocks: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates each follower's contribution per followed change to dense block members.

    A block's timeline has a row with `sign` 0 for each change by a station in range. Members sample the running sum
    of those rows at the boundaries of their lead windows. Self-contributions are subtracted to exclude self-loops.
    """

    def make_boundary(timestamp: Column, sign: int) -> Column:
        return F.struct(timestamp.alias("updated_at"), F.lit(sign).alias("sign"))

    since, until = F.col("since"), F.col("until")
    boundaries = F.array(
        make_boundary(F.when(until.isNotNull(), F.least(until, since)), 1),
        make_boundary(since, -1),
        make_boundary(
            F.when(since.isNotNull(), timestamp_ntz_literal(datetime.max)), 1
        ),
    )
    node = F.col("station_id").alias("node")
    reachable_block = F.explode("in_reach").alias("block")
    follower_events = changes.join(dense_blocks, "station_id").select(
        node, *MOVE_KEY, "updated_at", reachable_block
    )
    member_windows = (
        _lead_windows(changes)
        .join(dense_blocks, "station_id")
        .withColumn("block", F.explode("inside"))
    )
    boundary_events = member_windows.select(
        node, *MOVE_KEY, "block", F.inline(boundaries)
    ).dropna(subset="updated_at")
    timeline = materialize(
        boundary_events.unionByName(follower_events.withColumn("sign", F.lit(0))),
        "crowd-timeline",
    )

    def compute_signed_sums(
        events: DataFrame, amount: Column, *extra_keys: str
    ) -> DataFrame:
        running_window = Window.partitionBy("block", *MOVE_KEY, *extra_keys).orderBy(
            "updated_at"
        )
        running_sum = F.sum(F.when(F.col("sign") == 0, amount)).over(running_window)
        return events.select("node", (F.col("sign") * running_sum).alias("amount"))

    self_loop_weights = materialize(
        compute_signed_sums(timeline, F.lit(1), "node")
        .groupBy("node")
        .agg(F.sum("amount").alias("own")),
        "own",
    )

    def propagate(contributions: DataFrame) -> DataFrame:
        self_loop_corrections = contributions.join(self_loop_weights, "node").select(
            "node", (-F.col("amount") * F.col("own")).alias("amount")
        )
        return compute_signed_sums(
            timeline.join(contributions, "node", "left"), F.col("amount")
        ).unionByName(self_loop_corrections)

    return propagate
