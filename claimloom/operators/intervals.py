"""Overlap detection and concurrency counts for half-open time intervals [`start`, `stop`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import epoch_micros
from claimloom.functions.text import map_values
from claimloom.operators.joins import join_skewed
from claimloom.operators.running import with_balanced_slices, with_running_total
from claimloom.plans.lineage import materialize_measured

# Each grid level has cells 2**4 times as wide as the previous level.
_GRID_STEP_BITS = 4


def find_overlaps(intervals: DataFrame, key: str, owner_column: str) -> DataFrame:
    """Return one row per pair of overlapping intervals with the same `key` and different owners.

    The output columns are `key`, `earlier_owner`, `later_owner` and `overlap_micros`. Two intervals overlap when
    one starts inside the other, which allows a binned range join. Each interval is indexed by the few cells it
    covers at a grid level suited to its length, and each start time probes its own cell at every level in use.
    The cost scales with the number of overlaps, and a multi-year interval needs no more cells than a one-hour one.
    """
    spans, grid_levels = _assign_grid_levels(
        intervals.select(key, owner_column, "start", "stop")
    )
    interval_cells = spans.select(
        key,
        "grid",
        F.explode(F.sequence(_cell(F.col("start")), _cell(F.col("stop") - 1))).alias(
            "cell"
        ),
        F.col(owner_column).alias("earlier_owner"),
        F.col("start").alias("earlier_start"),
        F.col("stop").alias("earlier_stop"),
    )
    start_cells = (
        spans.withColumnRenamed(owner_column, "later_owner")
        .withColumn("grid", F.explode(F.lit(grid_levels).cast("array<int>")))
        .withColumn("cell", _cell(F.col("start")))
    )

    start = F.col("start")
    later_owner = F.col("later_owner")
    earlier_owner = F.col("earlier_owner")
    start_offset = start - F.col("earlier_start")
    starts_later = (start_offset > 0) | (
        (start_offset == 0) & (later_owner > earlier_owner)
    )
    return (
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast all the cells.
        join_skewed(
            start_cells,
            interval_cells.hint("merge"),
            [key, "grid", "cell"],
            spread_by="later_owner",
        )
        .filter(
            starts_later
            & (start < F.col("earlier_stop"))
            & (later_owner != earlier_owner)
        )
        .select(
            key,
            "earlier_owner",
            "later_owner",
            (F.least("stop", "earlier_stop") - start).alias("overlap_micros"),
        )
    )


def with_open_interval_count(
    points: DataFrame,
    output_column: str,
    time_column: str,
    intervals: DataFrame,
    key: str,
) -> DataFrame:
    """Add the number of intervals with the same `key` that are open at each point's `time_column`.

    Uses a running total over one timeline of starts (+1), stops (-1) and points, which avoids a range join.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias(time_column), F.lit(1).alias("_change")),
        F.struct(F.col("stop").alias(time_column), F.lit(-1).alias("_change")),
    )
    deltas = intervals.filter(F.col(key).isNotNull()).select(
        key, F.inline(endpoints), F.lit(False).alias("_is_point")
    )
    timeline = points.withColumn("_is_point", F.lit(True)).unionByName(
        deltas, allowMissingColumns=True
    )
    order_by = [time_column, "_is_point"]
    sliced = with_balanced_slices(timeline, [key, *order_by])
    running_counts = with_running_total(
        sliced, output_column, F.col("_change"), [key], order_by, [F.col("slice")]
    )
    return running_counts.filter("_is_point").select(*points.columns, output_column)


def _assign_grid_levels(intervals: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the intervals in microseconds, each with a `grid` level (cell width 2**grid), and the levels in use.

    The finest level is based on the 25th percentile of interval length. Lengths are measured in bits, so the
    collected set has fewer than 64 values.
    """
    spans = intervals.withColumns(
        {endpoint: epoch_micros(F.col(endpoint)) for endpoint in ("start", "stop")}
    )
    spans, metrics = materialize_measured(
        spans.withColumn("bits", F.ceil(F.log2(F.col("stop") - F.col("start")))),
        "intervals",
        short=F.percentile_approx("bits", 0.25, accuracy=100),
        all=F.collect_set("bits"),
    )
    min_level = metrics["short"]
    level_by_bits = {
        bits: min_level
        + max(bits - 1 - min_level, 0) // _GRID_STEP_BITS * _GRID_STEP_BITS
        for bits in metrics["all"]
    }
    return spans.withColumn(
        "grid", map_values(F.col("bits"), level_by_bits).cast("int")
    ), sorted(set(level_by_bits.values()))


def _cell(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("grid"))
