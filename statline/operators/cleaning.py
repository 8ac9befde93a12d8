"""Cleaning of delivered observations: normalise, validate, keep first delivery.

Validation comes before de-duplication, so an invalid row never uses up its
key. "First" is the smallest delivery ``seq``. De-duplication is a grouped
``min_by`` rather than a window: its partial aggregation collapses a hot key
inside each map task, so a hero holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.functions.text import squash_whitespace
from statline.operators.ranking import rate_means, top_k_per_group

OBS_KEY = ["snapshot_date", "slug", "platform", "region", "queue", "tier"]
RAW_COLUMNS = ["seq", "batch_id", "landed_at", "snapshot_date", "slug", "platform", "region",
               "queue", "tier", "win_rate", "pick_rate"]


def normalise_text(raw: DataFrame, columns=("slug", "platform", "region")) -> DataFrame:
    for c in columns:
        raw = raw.withColumn(c, squash_whitespace(F.col(c)))
    return raw


def _bad_number(c: Column) -> Column:
    return F.isnan(c) | (c < 0) | (c > 100) | (c == float("inf")) | (c == float("-inf"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a non-empty slug and both rates present (empty platform or region pass)."""
    return df.where(F.col("slug").isNotNull() & (F.col("slug") != "")
                    & F.col("win_rate").isNotNull() & F.col("pick_rate").isNotNull())


def keep_in_range(df: DataFrame) -> DataFrame:
    """Rows whose two rates are numbers in [0, 100]; NaN, infinity and null fail."""
    win, pick = F.col("win_rate"), F.col("pick_rate")
    return df.where(win.isNotNull() & pick.isNotNull() & ~_bad_number(win) & ~_bad_number(pick))


def reject_reason(df: DataFrame) -> Column:
    """First failed rule: missing_slug, missing_rate, out_of_range; null when valid."""
    win, pick = F.col("win_rate"), F.col("pick_rate")
    return (F.when(F.col("slug").isNull() | (F.col("slug") == ""), F.lit("missing_slug"))
            .when(win.isNull() | pick.isNull(), F.lit("missing_rate"))
            .when(_bad_number(win) | _bad_number(pick), F.lit("out_of_range")))


def first_per_key(df: DataFrame, key=OBS_KEY, order: str = "seq") -> DataFrame:
    """The row with the smallest ``order`` per key (nulls equal), all columns kept.

    Rows sharing a key and an ``order`` value must be copies (as re-deliveries
    are), so each column can be taken with its own ``min_by``. Those buffers
    are fixed-width, which keeps the plan on a hash aggregate with a map-side
    partial step instead of sorting every row.
    """
    others = [c for c in df.columns if c not in key and c != order]
    g = df.groupBy(*key).agg(F.min(order).alias(order),
                             *[F.min_by(c, F.col(order)).alias(c) for c in others])
    return g.select(*df.columns)


def with_reasons(raw: DataFrame) -> DataFrame:
    norm = normalise_text(raw)
    return norm.withColumn("reject_reason", reject_reason(norm))


def to_rate(c: Column) -> Column:
    """A validated double rate as DECIMAL(5,2), rounded half up."""
    return F.round(c, 2).cast("decimal(5,2)")


CLEAN_COLUMNS = ["seq", "snapshot_date", "slug", "platform", "region", "queue", "tier",
                 "win_rate", "pick_rate"]


def clean_observations(raw: DataFrame) -> DataFrame:
    """Kept observations: one per key, text normalised, rates as DECIMAL(5,2)."""
    return kept_rows(with_reasons(raw))


def kept_rows(tagged: DataFrame) -> DataFrame:
    """The kept observations among rows that ``with_reasons`` tagged."""
    valid = tagged.where(F.col("reject_reason").isNull())
    kept = first_per_key(valid.select(*CLEAN_COLUMNS))
    return kept.select("seq", "snapshot_date", "slug", "platform", "region", "queue", "tier",
                       to_rate(F.col("win_rate")).alias("win_rate"),
                       to_rate(F.col("pick_rate")).alias("pick_rate"))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: every row failing a rule, as delivered, with its reason."""
    return with_reasons(raw).where(F.col("reject_reason").isNotNull())


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows per outcome (first failing rule, duplicate, kept) plus a total."""
    tagged = with_reasons(raw)
    # The table is read once: valid rows are counted per key, rejected ones per reason.
    keys = [F.when(F.col("reject_reason").isNull(), F.col(k)).alias(k) for k in OBS_KEY]
    per_key = tagged.groupBy("reject_reason", *keys).agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("reject_reason").isNull()
    sums = per_key.groupBy("reject_reason").agg(F.sum("n").alias("n"), F.sum(F.when(valid, 1)).alias("kept"))
    # At most four rows, which become one with a list of all outcomes; an empty table has a total of 0.
    parts = F.when(valid, F.array(F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")),
                                  F.struct(F.lit("duplicate").alias("reason"), (F.col("n") - F.col("kept")).alias("rows")))) \
        .otherwise(F.array(F.struct(F.col("reject_reason").alias("reason"), F.col("n").alias("rows"))))
    whole = sums.agg(F.flatten(F.collect_list(parts)).alias("parts"), F.coalesce(F.sum("n"), F.lit(0)).alias("all"))
    total = F.array(F.struct(F.lit("total").alias("reason"), F.col("all").alias("rows")))
    return (whole.select("all", F.inline(F.concat(total, F.filter("parts", lambda p: p["rows"] > 0))))
            .select("reason", "rows", F.try_divide("rows", "all").alias("share")))


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """All raw columns of the smallest-seq row per key, with no other cleaning."""
    return first_per_key(raw.select(*RAW_COLUMNS))


def run_record(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """One row: rows in, kept and dropped."""
    rin = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    rk = kept.agg(F.count(F.lit(1)).alias("kept"))
    return (rin.join(rk, how="inner")
            .select("rows_in", "kept", (F.col("rows_in") - F.col("kept")).alias("dropped")))


def day_leaders(kept: DataFrame, prefix: str) -> DataFrame:
    """Per snapshot date: the slug with the highest exact mean win (ties to the smaller slug).

    Means are aggregated per (date, slug) first, so the ranking window spans
    the slugs of one day, not its rows.
    """
    g = rate_means(kept, ["snapshot_date", "slug"])
    top = top_k_per_group(g, ["snapshot_date"], [F.col("mean_win").desc_nulls_last(), "slug"], 1)
    return top.select("snapshot_date", F.col("slug").alias(f"{prefix}_leader"),
                      F.col("mean_win").alias(f"{prefix}_mean"))


def late_leader_change(raw: DataFrame, zone: str) -> DataFrame:
    """Per snapshot date: the leader from rows landed by the end of that business day, the
    leader from all rows, and whether late rows changed it.

    Both sides are cleaned the same way (first valid delivery per key), so a
    late re-delivery can only matter where no on-time row held its key.
    """
    landed = business_date(F.col("landed_at"), zone)
    on_time = raw.where(landed <= F.col("snapshot_date"))
    late = raw.groupBy("snapshot_date").agg(
        F.count_if(landed > F.col("snapshot_date")).cast("long").alias("late_rows"))
    j = (late.join(day_leaders(clean_observations(on_time), "on_time"), "snapshot_date", "left")
         .join(day_leaders(clean_observations(raw), "final"), "snapshot_date", "left"))
    return j.select("snapshot_date", "late_rows", "on_time_leader", "on_time_mean", "final_leader",
                    "final_mean",
                    (~F.col("on_time_leader").eqNullSafe(F.col("final_leader"))).alias("changed"))
