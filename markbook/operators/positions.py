"""Row numbering within groups that never gathers a group into one task.

A window ``row_number().over(partitionBy(key).orderBy(...))`` sends every row of a key to one
task, and an unpartitioned window sends the whole table to one.  Reports here must survive a
key that holds a third of all rows, so numbering is done on a range-partitioned sort instead:

1. ``repartitionByRange`` on (keys, order) splits even a hot key across many partitions, and
   ``sortWithinPartitions`` orders each partition.
2. ``monotonically_increasing_id`` then numbers rows consecutively inside each partition.
3. A per-(partition, key) aggregate gives where each key starts in each partition and how
   many of its rows earlier partitions hold (a running sum over partitions of that key).
4. A join on (partition, key) turns the row id into the 1-based position.

Every step is balanced: no task sees more than one range partition of data.

When the tagged rows feed two consumers (the aggregate and the join), they are checkpointed
first.  Range bounds come from sampling, and two separate evaluations of the exchange could
sample differently and place a row in different partitions; reading one stored copy keeps the
partition ids and row ids consistent, even when tasks are retried.  Reports ordered by date, id or mean
need none of this: ``with_position_by_step`` splits a hot key by ranges of those values instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.session import materialize, shuffle_partitions

_PID = "_rank_pid"
_ROW = "_rank_row"
_FIRST = "_rank_first"
_COUNT = "_rank_count"
_BEFORE = "_rank_before"
_CELL = "_rank_cell"


def _sorted_partitions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       num_partitions: int | None) -> DataFrame:
    n = num_partitions or shuffle_partitions(df.sparkSession)
    spec = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    return (df.repartitionByRange(n, *spec)
            .sortWithinPartitions(*spec)
            .withColumn(_PID, F.spark_partition_id())
            .withColumn(_ROW, F.monotonically_increasing_id()))


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based rank of each row within ``keys`` (all rows when empty) by the
    sort expressions ``order``.  Give ``order`` a unique tie-break so numbering is stable."""
    keys = list(keys)
    tagged = materialize(_sorted_partitions(df, keys, order, num_partitions))
    renamed = {k: f"_rank_key{i}" for i, k in enumerate(keys)}
    stats = (tagged.groupBy(_PID, *keys)
             .agg(F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT))
             .select(F.col(_PID).alias("_rank_spid"), _FIRST, _COUNT,
                     *[F.col(k).alias(r) for k, r in renamed.items()]))
    earlier = (Window.partitionBy(*renamed.values()).orderBy("_rank_spid")
               .rowsBetween(Window.unboundedPreceding, -1))
    stats = stats.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    cond = F.col(_PID) == F.col("_rank_spid")
    for k, r in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    if not keys:
        # One row per partition: the size is bounded by the partition count.
        stats = F.broadcast(stats)
    joined = tagged.join(stats, cond, "inner")
    pos = (F.col(_ROW) - F.col(_FIRST) + 1 + F.col(_BEFORE)).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def with_position_by_step(df: DataFrame, keys: Sequence[str], steps: Sequence[Column], order: Sequence[Column],
                          name: str = "position") -> DataFrame:
    """``with_position`` for reports whose order begins with coarse ``steps`` (ascending, nulls first).

    Rows are numbered within each step of a key, and the rows of its earlier steps are added.  A key with a
    third of all rows is thus split by its steps, and only one count for each of them meets in one task, so
    there should be few steps to a key and few rows to a step.  Nothing depends on where a row is computed,
    so nothing has to be stored first.
    """
    # Structs whose fields are null alike are equal, so rows with a null key find their counts too.
    stepped = df.withColumn(_CELL, F.struct(*keys, F.struct(*steps).alias(_PID)))
    earlier = (Window.partitionBy(*[f"{_CELL}.{k}" for k in keys]).orderBy(f"{_CELL}.{_PID}")
               .rowsBetween(Window.unboundedPreceding, -1))
    counts = (stepped.groupBy(_CELL).agg(F.count(F.lit(1)).alias(_COUNT))
              .select(_CELL, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE)))
    numbered = stepped.withColumn(_ROW, F.row_number().over(Window.partitionBy(_CELL).orderBy(*order)))
    return numbered.join(counts, _CELL).select(*df.columns, (F.col(_ROW) + F.col(_BEFORE)).cast("bigint").alias(name))


def id_step(column: str) -> Column:
    """Steps of 65,536 neighbouring ids."""
    return F.shiftright(column, 16)


def with_position_by_id(df: DataFrame, column: str = "id", name: str = "position") -> DataFrame:
    """Number all rows by an id column."""
    return with_position_by_step(df, [], [id_step(column)], [F.col(column).asc()], name)


def with_position_by_day(df: DataFrame, keys: Sequence[str], day: str, order: Sequence[Column],
                         newest_first: bool = False, name: str = "position") -> DataFrame:
    """Number rows within ``keys`` by date (rows without one last) and then by ``order``."""
    days = F.unix_date(day)
    rank = F.coalesce(-days if newest_first else days, F.lit((1 << 31) - 1))
    return with_position_by_step(df, keys, [rank], order, name)


def numbered_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Per key: n = count of non-null values, total = sum(value) and weighted = sum(i * value),
    where i is the 1-based rank of a non-null value within its key by ``order``; null values use
    up no rank.  Keys whose values are all null still give a row (n = 0).  Exact DECIMAL(38,0)
    sums.

    Ranks are never materialized per row: inside a range partition a key's non-null rows come
    first and carry consecutive ids, so sum(i * v) = sum(id * v) - (first_id - 1) * sum(v) +
    before * sum(v), with ``before`` the key's non-null rows in earlier partitions.  Only
    aggregates are shuffled.
    """
    keys = list(keys)
    nulls_last = [F.col(value).isNull().asc()] + list(order)
    tagged = _sorted_partitions(df, keys, nulls_last, num_partitions)
    dec = "decimal(38,0)"
    local = (F.col(_ROW).bitwiseAND(F.lit((1 << 33) - 1))).cast(dec)
    v = F.col(value).cast(dec)
    part = tagged.groupBy(_PID, *keys).agg(
        F.count(v).alias(_COUNT),
        F.min(F.when(v.isNotNull(), local)).alias(_FIRST),
        F.sum(v).alias("_total"),
        F.sum(local * v).alias("_id_weighted"),
    )
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    weighted = (F.col("_id_weighted") - (F.col(_FIRST) - 1) * F.col("_total")
                + F.col(_BEFORE).cast(dec) * F.col("_total"))
    zero = F.lit(0).cast(dec)
    return (part.groupBy(*keys)
            .agg(F.sum(_COUNT).alias("n"),
                 F.coalesce(F.sum("_total"), zero).cast(dec).alias("total"),
                 F.coalesce(F.sum(weighted), zero).cast(dec).alias("weighted")))


def latest_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                  name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows before this one, within ``keys`` (all
    rows when empty) by ``order``, which must be unique; null when there is none.

    Each range partition looks back within itself; what a key last held in earlier partitions comes
    from one row per partition and key.
    """
    keys = list(keys)
    tagged = materialize(_sorted_partitions(df, keys, order, num_partitions))
    here = Window.partitionBy(_PID, *keys).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"_rank_key{i}" for i, k in enumerate(keys)}
    ends = (tagged.groupBy(_PID, *keys)
            .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(_ROW))).alias("_end")))
    earlier = (Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(F.col(_PID).alias("_rank_spid"), *[F.col(k).alias(r) for k, r in renamed.items()],
                       F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    ends = ends.where(F.col("_carried").isNotNull())
    cond = F.col(_PID) == F.col("_rank_spid")
    for k, r in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    local = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(here))
    return local.join(ends, cond, "left").select(*df.columns, F.coalesce("_local", "_carried").alias(name))


def sums_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add, for every row, what ``numbered_sums`` would give for the rows before it within ``keys`` by
    ``order``: n, total and weighted.  ``value`` must not be null.

    With N, S and W those sums over a key's earlier partitions and n, s and w over its rows so far in
    this one, the weighted sum is W + w + N s: every rank here moves up by N.
    """
    keys, dec = list(keys), "decimal(38,0)"
    tagged = materialize(_sorted_partitions(df, keys, order, num_partitions))
    group = Window.partitionBy(_PID, *keys).orderBy(_ROW)
    here = group.rowsBetween(Window.unboundedPreceding, -1)
    v = F.col(value).cast(dec)
    zero = lambda c: F.coalesce(c, F.lit(0).cast(dec)).cast(dec)
    ranked = tagged.withColumn("_rank", F.row_number().over(group))
    product = F.col("_rank").cast(dec) * v
    part = (ranked.groupBy(_PID, *keys).agg(F.count(F.lit(1)).cast(dec).alias("_n"), F.sum(v).alias("_s"),
                                            F.sum(product).alias("_w")))
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumns({"_more_n": zero(F.sum("_n").over(earlier)), "_more_s": zero(F.sum("_s").over(earlier))})
    part = part.withColumn("_more_w", zero(F.sum(F.col("_w") + F.col("_more_n") * F.col("_s")).over(earlier)))
    part = part.where(F.col("_more_n") > 0).select(_PID, *keys, "_more_n", "_more_s", "_more_w")
    local = ranked.withColumns({"_n": (F.col("_rank") - 1).cast(dec), "_s": zero(F.sum(v).over(here)),
                                "_w": zero(F.sum(product).over(here))})
    joined = local.join(part, [_PID, *keys], "left")
    return joined.select(*df.columns, (F.col("_n") + zero(F.col("_more_n"))).cast("bigint").alias("n"),
                         (F.col("_s") + zero(F.col("_more_s"))).cast(dec).alias("total"),
                         (F.col("_w") + zero(F.col("_more_w")) + zero(F.col("_more_n")) * F.col("_s")).cast(dec).alias("weighted"))


def running_max_before(df: DataFrame, time_col: str, value_col: str,
                       name: str = "prior_max", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value_col`` over rows with a strictly earlier ``time_col``
    (null when there is none).

    Rows are range-partitioned by time (equal times share a partition), each partition computes
    its own strictly-earlier running maximum, and the maximum of all earlier partitions (one row
    per partition, so bounded by the partition count) is added back.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    t = F.unix_micros(F.col(time_col))
    ranged = materialize(df.repartitionByRange(n, F.col(time_col).asc_nulls_first())
                         .withColumn(_PID, F.spark_partition_id())
                         .withColumn("_rm_t", t))
    local_w = (Window.partitionBy(_PID).orderBy("_rm_t")
               .rangeBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_rm_local", F.max(value_col).over(local_w))
    per_part = ranged.groupBy(_PID).agg(F.max(value_col).alias("_rm_part"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select(F.col(_PID).alias("_rm_pid"),
                               F.max("_rm_part").over(earlier).alias("_rm_before"))
    joined = local.join(F.broadcast(per_part), F.col(_PID) == F.col("_rm_pid"), "left")
    prior = F.greatest(F.col("_rm_local"), F.col("_rm_before"))
    return joined.select(*df.columns, prior.alias(name))
