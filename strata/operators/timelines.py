"""Per-key timelines: trips between pauses, and the spans in which a state held.

Both need each key's rows in time order. A key that sends a large share of all
rows must not end up in one task, so rows are first ordered within slices of
time, each a task's work of its own. What a slice says about its borders is one
small row, and only those rows are put in order over a key's whole history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import great_circle_km, known_position
from strata.functions.time import MS_PER_HOUR

PAUSE_MS = 1_800_000


def _slice(time_col: str, slice_ms: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(slice_ms))


def trips(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: Sequence[str],
    latitude: str,
    longitude: str,
    speed: str,
    pause_ms: int = PAUSE_MS,
    slice_ms: int = MS_PER_HOUR,
) -> DataFrame:
    """One row per trip: a key's longest runs of rows without a pause of more than ``pause_ms``.

    Gives the key, start_timestamp, end_timestamp, messages, max_velocity and
    distance_km, the way between successive known positions of the trip. Rows
    without a time take part in no trip. ``tiebreak`` orders rows of equal time.
    """
    order = Window.partitionBy(key, "slice").orderBy(time_col, *tiebreak)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col(time_col) - F.lag(time_col).over(order) > pause_ms, F.lit(True))
    rows = (
        df.where(F.col(time_col).isNotNull())
        .select(
            key,
            F.col(time_col).alias("time"),
            *[c for c in tiebreak],
            F.col(speed).alias("speed"),
            known_position(latitude, longitude).alias("position"),
            _slice(time_col, slice_ms).alias("slice"),
        )
        .withColumnRenamed("time", time_col)
        .withColumn("run", F.sum(begins.cast("int")).over(order))
        .withColumn("from", F.last(F.when(F.col("position").isNotNull(), F.struct("run", "position")), ignorenulls=True).over(before))
        .withColumn("km", F.when(F.col("from.run") == F.col("run"), great_circle_km(F.col("from.position"), F.col("position"))))
    )
    place = F.when(F.col("position").isNotNull(), F.struct(time_col, *tiebreak))
    parts = rows.groupBy(key, "slice", "run").agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        F.count("*").alias("messages"),
        F.max("speed").alias("speed"),
        F.sum("km").alias("km"),
        F.min_by("position", place).alias("first"),
        F.max_by("position", place).alias("last"),
    )
    return _join_parts(parts, key, pause_ms)


def _join_parts(parts: DataFrame, key: str, pause_ms: int) -> DataFrame:
    """Trips from their parts in each slice, with the way from one part's last position to the next one's first."""
    order = Window.partitionBy(key).orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") - F.lag("end").over(order) > pause_ms, F.lit(True))
    joined = (
        parts.withColumn("trip", F.sum(begins.cast("int")).over(order))
        .withColumn("from", F.last(F.when(F.col("last").isNotNull(), F.struct("trip", "last")), ignorenulls=True).over(before))
        .withColumn("between", F.when(F.col("from.trip") == F.col("trip"), great_circle_km(F.col("from.last"), F.col("first"))))
    )
    way = F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("between"), F.lit(0.0))
    return (
        joined.groupBy(key, "trip")
        .agg(
            F.min("start").alias("start_timestamp"),
            F.max("end").alias("end_timestamp"),
            F.sum("messages").alias("messages"),
            F.max("speed").alias("max_velocity"),
            way.alias("distance_km"),
        )
        .drop("trip")
    )


def state_spans(
    df: DataFrame,
    key: str,
    time_col: str,
    attributes: Mapping[str, Column],
    tiebreak: Sequence[str],
    slice_ms: int = 24 * MS_PER_HOUR,
) -> DataFrame:
    """One row per key, attribute and run of equal states: state, valid_from and valid_to.

    A state holds until the next different one begins; the last one is open.
    Nulls say nothing. Of states reported for one time the last in ``tiebreak``
    order counts. ``attributes`` maps names to text columns.
    """
    # One row per message is dealt out, to a task for each key and slice; everything up to the runs happens there.
    states = list(attributes)
    dealt = (
        df.where(F.col(time_col).isNotNull())
        .select(key, F.col(time_col).alias("time"), *tiebreak, *[attributes[n].alias(f"state_{i}") for i, n in enumerate(states)])
        .withColumn("slice", _slice("time", slice_ms))
        # The join below drops rows without a key; left out here, both its sides read the same shuffle.
        .where(F.col(key).isNotNull() & F.col("slice").isNotNull())
        .repartition(key, "slice")
    )
    order = F.struct(*tiebreak)
    newest = [F.max_by(f"state_{i}", F.when(F.col(f"state_{i}").isNotNull(), order)).alias(f"state_{i}") for i in range(len(states))]
    reported = F.explode(F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(f"state_{i}").alias("state")) for i, n in enumerate(states)]))
    known = dealt.groupBy(key, "slice", "time").agg(*newest).select(key, "slice", "time", reported.alias("reported"))
    known = known.where("reported.state IS NOT NULL").select(key, "slice", "time", "reported.*")
    group = [key, "attribute"]
    order = Window.partitionBy(*group, "slice").orderBy("time")
    changed = F.coalesce(F.col("state") != F.lag("state").over(order), F.lit(True))
    runs = (
        known.withColumn("changed", changed)
        .where("changed")
        .withColumns({"until": F.lead("time").over(order), "place": F.row_number().over(order)})
        .drop("changed")
    )
    # A slice's first run goes on from the slice before if that ended in the same state.
    slices = runs.groupBy(*group, "slice").agg(
        F.min_by(F.struct("state", "time", "until"), "time").alias("first"), F.max_by("state", "time").alias("last_state")
    )
    history = Window.partitionBy(*group).orderBy("slice")
    borders = (
        slices.withColumn("goes_on", F.coalesce(F.lag("last_state").over(history) == F.col("first.state"), F.lit(False)))
        .withColumn("begins", F.when(F.col("goes_on"), F.col("first.until")).otherwise(F.col("first.time")))
        .withColumn("next", F.first("begins", ignorenulls=True).over(history.rowsBetween(1, Window.unboundedFollowing)))
        .select(*group, "slice", "goes_on", "next")
    )
    return (
        runs.join(borders, [*group, "slice"])
        .where(~(F.col("goes_on") & (F.col("place") == 1)))
        .select(*group, "state", F.col("time").alias("valid_from"), F.coalesce("until", "next").alias("valid_to"))
    )


def with_states_so_far(
    df: DataFrame,
    key: str,
    time_col: str,
    attributes: Mapping[str, str],
    tiebreak: Sequence[str],
    slice_ms: int = 24 * MS_PER_HOUR,
) -> DataFrame:
    """Each row with the newest value that its key had reported for every attribute by then.

    ``attributes`` maps new columns to those they come from. Rows of the same time
    count, and of those the last in ``tiebreak`` order; nulls say nothing. A row
    without key or time gets nulls.
    """
    order = F.struct(time_col, *tiebreak)
    known = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    values = {n: F.when(known & F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value"))) for n, c in attributes.items()}
    rows = df.withColumns({"_slice": _slice(time_col, slice_ms), **values})
    history = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_slice").agg(*[F.max(n).alias(n) for n in attributes])
    earlier = ends.select(key, "_slice", *[F.max(n).over(history).alias(f"_{n}") for n in attributes])
    so_far = Window.partitionBy(key, "_slice").orderBy(time_col)
    joined = rows.withColumns({n: F.max(n).over(so_far) for n in attributes}).join(earlier, [key, "_slice"], "left")
    states = {n: F.when(known, F.coalesce(f"{n}.value", f"_{n}.value")) for n in attributes}
    return joined.withColumns(states).select(*df.columns, *attributes)
