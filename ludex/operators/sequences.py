"""Per-key ordered sequences (previous row, running counts) that split long keys.

``lag`` or a running sum over ``Window.partitionBy(key).orderBy(...)`` puts
every row of a key into one task.  A title re-listed in a tenth of all feeds
would then be one task.  Here the rows are range-partitioned by
(key, order) into a fixed number of partitions instead, so a long key spans
many partitions:

0. every row gets a deterministic range bucket of (key, order)
   (``ludex.operators.ranges``), so a long key spans many buckets;
1. inside each bucket, the previous row and running values are computed
   per key (a window over (partition, key), which holds only that
   partition's share of the key);
2. each (partition, key) contributes one summary row (its last values and
   totals); a window over those summaries, which has at most one row per
   partition for any key, carries values across partition boundaries;
3. the first row of each (partition, key) takes the carried values.

Every step works on at most one partition's share of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.ranges import range_buckets


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    lag_cols: Sequence[str] = (),
    last_non_null: Sequence[str] = (),
    running_sum: str | None = None,
    lead_cols: Sequence[str] = (),
) -> DataFrame:
    """Add, per row, values from other rows of the same key in ``order``:

    * ``_prev_<c>`` for each of ``lag_cols``: the previous row's value, and
      ``_has_prev`` (false for a key's first row);
    * ``_next_<c>`` for each of ``lead_cols``: the next row's value;
    * ``_last_<c>`` for each of ``last_non_null``: the latest non-null value
      among strictly earlier rows (null if none);
    * ``_run_<c>`` for ``running_sum``: the sum of the column over the rows up
      to and including this one.

    ``order`` must be a total order within a key.
    """
    order = list(order)
    bucket, small = range_buckets(df, [F.col(key), *order])
    if small:
        # The sample held every row, so the whole input is small: one window
        # per key is enough.
        return _whole_key(df, key, order, lag_cols, last_non_null, running_sum, lead_cols)
    ranged = df.withColumn("_pid", bucket)
    local = Window.partitionBy("_pid", key).orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_pid", key)
    cols = {"_pos": F.row_number().over(local)}
    for c in lag_cols:
        cols[f"_lag_{c}"] = F.lag(c).over(local)
    for c in lead_cols:
        cols[f"_lead_{c}"] = F.lead(c).over(local)
        cols[f"_part_first_{c}"] = F.first(c).over(local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    for c in last_non_null:
        cols[f"_loc_last_{c}"] = F.last(c, ignorenulls=True).over(before)
        cols[f"_part_last_{c}"] = F.last(c, ignorenulls=True).over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    if running_sum:
        cols[f"_loc_run_{running_sum}"] = F.sum(running_sum).over(upto)
        cols[f"_part_sum_{running_sum}"] = F.sum(running_sum).over(whole)
    cols["_part_rows"] = F.count(F.lit(1)).over(whole)
    local_rows = ranged.withColumns(cols)

    # One summary row per (partition, key): its last row's values, its first row's and totals.
    summary_cols = [F.col("_pid"), F.col(key)]
    summary_cols += [F.col(c).alias(f"_end_{c}") for c in lag_cols]
    summary_cols += [F.col(f"_part_first_{c}").alias(f"_begin_{c}") for c in lead_cols]
    summary_cols += [F.col(f"_part_last_{c}").alias(f"_end_last_{c}") for c in last_non_null]
    if running_sum:
        summary_cols.append(F.col(f"_part_sum_{running_sum}").alias("_end_sum"))
    summaries = local_rows.where(F.col("_pos") == F.col("_part_rows")).select(*summary_cols)
    chain = Window.partitionBy(key).orderBy("_pid")
    earlier = chain.rowsBetween(Window.unboundedPreceding, -1)
    carry = {"_carry_has": F.lag("_pid").over(chain).isNotNull()}
    for c in lag_cols:
        carry[f"_carry_{c}"] = F.lag(f"_end_{c}").over(chain)
    for c in lead_cols:
        carry[f"_carry_next_{c}"] = F.lead(f"_begin_{c}").over(chain)
    for c in last_non_null:
        carry[f"_carry_last_{c}"] = F.last(f"_end_last_{c}", ignorenulls=True).over(earlier)
    if running_sum:
        carry["_carry_sum"] = F.coalesce(F.sum("_end_sum").over(earlier), F.lit(0))
    carried = summaries.select("_pid", key, *[v.alias(k) for k, v in carry.items()])

    out = local_rows.join(carried, ["_pid", key], "left")
    first = F.col("_pos") == 1
    final = {"_has_prev": F.when(first, F.col("_carry_has")).otherwise(F.lit(True))}
    for c in lag_cols:
        final[f"_prev_{c}"] = F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}"))
    for c in lead_cols:
        final[f"_next_{c}"] = F.when(F.col("_pos") == F.col("_part_rows"), F.col(f"_carry_next_{c}")).otherwise(F.col(f"_lead_{c}"))
    for c in last_non_null:
        final[f"_last_{c}"] = F.coalesce(F.col(f"_loc_last_{c}"), F.col(f"_carry_last_{c}"))
    if running_sum:
        final[f"_run_{running_sum}"] = F.col(f"_loc_run_{running_sum}") + F.col("_carry_sum")
    drop = [c for c in out.columns if c.startswith(("_lag_", "_lead_", "_loc_", "_part_", "_carry_", "_end_"))] + ["_pid", "_pos"]
    return out.withColumns(final).drop(*drop)


def _whole_key(df, key, order, lag_cols, last_non_null, running_sum, lead_cols):
    w = Window.partitionBy(key).orderBy(*order)
    cols = {"_has_prev": F.lag(F.lit(1)).over(w).isNotNull()}
    for c in lag_cols:
        cols[f"_prev_{c}"] = F.lag(c).over(w)
    for c in lead_cols:
        cols[f"_next_{c}"] = F.lead(c).over(w)
    for c in last_non_null:
        cols[f"_last_{c}"] = F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if running_sum:
        cols[f"_run_{running_sum}"] = F.sum(running_sum).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumns(cols)
