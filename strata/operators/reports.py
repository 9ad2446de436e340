"""Per-key reports: latest state, peaks per bucket, top-N per group, positions.

All reports are single aggregations or window-group-limits, so Spark plans a
partial aggregation before each shuffle and a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency(time_col: str, tiebreak: Sequence[str] = ()) -> Column:
    """Ordering value for "newest": event time, then the tie-break columns.

    Struct ordering puts a null field below any value, so a row with a null
    event time is older than every row that has one.
    """
    return F.struct(F.col(time_col), *[F.col(c) for c in tiebreak])


def latest_state(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    attributes: Mapping[str, str],
    tiebreak: Sequence[str] = (),
    last_time_name: str = "last_reported_timestamp",
) -> DataFrame:
    """Per key: the greatest event time and the newest non-null value of each attribute.

    Each attribute (``{output name: column}``) is chosen independently from the
    newest row where it is not null, so a late null never hides an earlier value.
    Ties on event time go to the larger ``tiebreak`` values, in order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = recency(time_col, tiebreak)
    aggs = [F.max(time_col).alias(last_time_name)]
    for out, c in attributes.items():
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def peak_per_key_bucket(
    df: DataFrame,
    key: str,
    buckets: Iterable[str],
    measure: str,
    out: str = "max_velocity",
) -> DataFrame:
    """Greatest value of ``measure`` per (key, bucket); a group of nulls gives null."""
    return df.groupBy(key, *buckets).agg(F.max(measure).alias(out))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    keep_rank: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; ties never add rows.

    ``row_number() <= n`` is planned as a partial window-group-limit before the
    shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    return out if keep_rank else out.drop(rank_col)


def number_groups_in_order(
    df: DataFrame,
    group: str,
    rank_col: str,
    position_col: str = "position",
    nulls_last: bool = True,
) -> DataFrame:
    """Number rows 1, 2, ... across groups: by group ascending, then in-group rank.

    ``rank_col`` must already number each group's rows 1..k. The offset of each
    group is the row count of the groups before it, computed over the per-group
    count table (one row per group, meant for reports with few groups such as
    hours of day), so the report itself is never pulled into one task. The join
    carries no broadcast hint: adaptive execution broadcasts the offsets only
    after measuring them small, and shuffles both sides otherwise.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    g = F.col(group).asc_nulls_last() if nulls_last else F.col(group).asc_nulls_first()
    w = Window.orderBy(g).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_g"), F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset")
    )
    joined = df.join(offsets, df[group].eqNullSafe(offsets["_g"]), "inner")
    return joined.withColumn(
        position_col, (F.col("_offset") + F.col(rank_col)).cast("int")
    ).drop("_g", "_offset")
