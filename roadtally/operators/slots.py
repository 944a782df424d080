"""Deduplicate five-minute slots to the latest value per station and time, and derive metrics from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    expr,
    floor,
    lag,
    lead,
    posexplode,
    when,
)

from roadtally.functions.columns import named
from roadtally.functions.quality import completeness, police_quality
from roadtally.functions.times import (
    epoch_minute,
    from_epoch_minute,
    hour_start,
    hour_window_start,
)
from roadtally.operators.counts import with_section_total
from roadtally.operators.hourly import SLOTS_PER_HOUR
from roadtally.operators.ranking import first_per_key
from roadtally.runtime import task_count
from roadtally.schemas import CLASS_COUNT_COLUMNS, FIVE_MINUTE

SLOT_MINUTES = 5

# Hours with at least this many observed minutes are extrapolated to sixty; the rest are treated as missing.
MIN_OBSERVED_MINUTES = 45

# Replaces a null source volume in comparisons; it is smaller than any 32-bit count.
_NULL_VOLUME_SENTINEL = f"{-(2**32)}L"

# Number of consecutive slots tracked by one 64-bit presence mask.
_SLOTS_PER_MASK = 60


def _build_slot_grid(df: DataFrame) -> DataFrame:
    """Pivot police slots to one row per station, hour and ``phase`` (minute offset from the five-minute grid).

    Twelve-element arrays hold each slot's resolved volume, last and first publication times (null if absent)
    and conflict flag. The latest publication takes precedence, even if null; ties go to the largest volume.
    Pivoting deduplicates with max aggregates instead of a sort and shuffles a twelfth as many rows.

    The wide rows are built only after the last shuffle, whose partition count scales with the input. The output is
    partitioned by station and ``obs_date``, so daily or hourly operations keyed on both need no further shuffle.
    """

    def build_slot_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(slot) for slot in range(SLOTS_PER_HOUR))})"

    first_published_column = (
        "first_published_at" if "first_published_at" in df.columns else "published_at"
    )
    min_max_aggs = {
        f"{agg}_{slot}": f"{agg}(value) FILTER (WHERE slot = {slot})"
        for agg in ("min", "max")
        for slot in range(SLOTS_PER_HOUR)
    }
    publications = (
        df.select(
            "*",
            *named(
                slot=f"minute(ts) DIV {SLOT_MINUTES}",
                value=f"coalesce(volume, {_NULL_VOLUME_SENTINEL})",
            ),
        )
        .withColumns(
            {
                "ts_hour": hour_window_start("ts"),
                "phase": expr(f"minute(ts) % {SLOT_MINUTES}"),
            }
        )
        .groupBy(
            "station_uid",
            "ts_hour",
            "phase",
            *named(last="published_at", first=first_published_column),
        )
        .agg(
            *named(
                n_rows="count(*)",
                n_values="count(volume)",
                delivered="sum(volume)",
                **min_max_aggs,
            )
        )
    )
    slot_filter = "FILTER (WHERE max_{0} IS NOT NULL)"
    dated_publications = publications.withColumn("obs_date", expr("date(ts_hour)"))
    repartitioned = dated_publications.repartition(
        task_count(df), "station_uid", "obs_date"
    )
    return repartitioned.groupBy("station_uid", "obs_date", "ts_hour", "phase").agg(
        *named(
            volumes=build_slot_array_sql(
                f"try_cast(max_by(max_{{0}}, last) {slot_filter} AS INT)"
            ),
            last_published=build_slot_array_sql(f"max(last) {slot_filter}"),
            first_published=build_slot_array_sql(f"min(first) {slot_filter}"),
            conflicts=build_slot_array_sql("min(min_{0}) < max(max_{0})"),
            **{name: f"sum({name})" for name in ("n_rows", "n_values", "delivered")},
        )
    )


def _sum_over_slots_sql(template: str) -> str:
    """Build SQL that sums ``template`` over the slots of a ``_build_slot_grid`` row, treating nulls as 0."""
    return " + ".join(
        f"coalesce(bigint({template.format(slot)}), 0)"
        for slot in range(SLOTS_PER_HOUR)
    )


def get_latest_slots(df: DataFrame) -> DataFrame:
    """Return the latest value of each police slot, with its first and last publication times.

    ``df`` may include earlier results, which makes merging idempotent and order-independent.
    """
    slots = _build_slot_grid(df).select(
        "*", posexplode("last_published").alias("slot", "published_at")
    )
    return slots.filter("published_at IS NOT NULL").select(
        "station_uid",
        *named(
            ts=f"ts_hour + make_dt_interval(0, 0, {SLOT_MINUTES} * slot + phase)",
            volume="volumes[slot]",
        ),
        police_quality("volumes[slot]").alias("quality"),
        "published_at",
        *named(first_published_at="first_published[slot]"),
    )


def get_latest_slot_series(df: DataFrame) -> DataFrame:
    """Return the ``get_latest_slots`` volumes as hourly arrays of twelve consecutive slots starting at ``ts``."""
    return _build_slot_grid(df).select(
        "station_uid", *named(ts="ts_hour + make_dt_interval(0, 0, phase)"), "volumes"
    )


def compute_police_five_minute_totals(df: DataFrame) -> DataFrame:
    """Return the latest police slots as five-minute cross-section totals."""
    totals = get_latest_slots(df).select(
        "*", *named(volume_total_5m="CAST(volume AS BIGINT)", source="'police'")
    )
    return totals.select(*FIVE_MINUTE)


def compute_highway_five_minute_totals(df: DataFrame) -> DataFrame:
    """Return the latest, then most complete, five-minute cross-section total per highway station and time."""
    totals = with_section_total(df).withColumnRenamed("volume", "volume_total_5m")
    sort_order = [desc("fetched_at"), desc("n_obs"), desc("volume_total_5m"), "source"]
    latest_totals = first_per_key(totals, ["ts", "station_uid"], sort_order)
    return latest_totals.withColumn(
        "quality", completeness("n_obs", len(CLASS_COUNT_COLUMNS))
    ).select(*FIVE_MINUTE)


def reconcile_hourly_totals(five_minute: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare the sum of each hour's five-minute totals with the total that the hourly feed reports."""
    hourly_sums = five_minute.groupBy(
        "station_uid", hour_start("ts").alias("ts_hour")
    ).agg(
        *named(n_ok_slots="count_if(quality = 'ok')", volume_5m="sum(volume_total_5m)")
    )
    is_comparable = f"quality = 'ok' AND n_ok_slots = {SLOTS_PER_HOUR}"
    status = f"""CASE
        WHEN quality IS NULL THEN 'no_hourly'
        WHEN NOT ({is_comparable}) THEN 'incomplete'
        WHEN volume_1h = volume_5m THEN 'equal'
        ELSE 'differs'
    END"""
    return hourly_sums.join(hourly, ["station_uid", "ts_hour"], "left").select(
        *hourly_sums.columns,
        "volume_1h",
        *named(
            status=status,
            difference=f"if({is_comparable}, volume_1h - volume_5m, NULL)",
        ),
    )


def extrapolate_partial_hours(
    df: DataFrame, min_minutes: int = MIN_OBSERVED_MINUTES
) -> DataFrame:
    """Extrapolate partial police hours to sixty minutes; ``gap_flag`` is 0 (complete), 1 (scaled) or 2 (too short)."""
    observed_hours = (
        _build_slot_grid(df)
        .filter("phase = 0")
        .withColumn(
            "observed_minutes",
            expr(
                f"{SLOT_MINUTES} * int({_sum_over_slots_sql('volumes[{}] IS NOT NULL')})"
            ),
        )
        .withColumn(
            "observed_volume",
            expr(
                f"if(observed_minutes > 0, {_sum_over_slots_sql('volumes[{}]')}, NULL)"
            ),
        )
        .select("station_uid", "ts_hour", "observed_minutes", "observed_volume")
    )
    has_min_coverage = f"observed_minutes >= {min_minutes}"
    return observed_hours.select(
        "*",
        *named(
            gap_flag=f"CASE WHEN observed_minutes = 60 THEN 0 WHEN {has_min_coverage} THEN 1 ELSE 2 END",
            expanded_volume=f"if({has_min_coverage}, try_divide(observed_volume * 60, observed_minutes), NULL)",
        ),
    )


def audit_duplicate_slots(df: DataFrame) -> DataFrame:
    """Return police hours that contain duplicate slots, with totals before and after deduplication."""
    hourly_stats = (
        _build_slot_grid(df)
        .groupBy("station_uid", "obs_date", "ts_hour")
        .agg(
            *named(
                n_rows="sum(n_rows)",
                n_times=f"sum({_sum_over_slots_sql('last_published[{}] IS NOT NULL')})",
                n_conflicts=f"sum({_sum_over_slots_sql('conflicts[{}]')})",
                volume_1h="sum(delivered)",
            ),
            completeness("sum(n_values)", SLOTS_PER_HOUR).alias("quality"),
            *named(
                clean_volume=f"sum({_sum_over_slots_sql('volumes[{}]')}) FILTER (WHERE array_max(volumes) IS NOT NULL)"
            ),
            completeness(
                f"sum({_sum_over_slots_sql('volumes[{}] IS NOT NULL')})", SLOTS_PER_HOUR
            ).alias("clean_quality"),
        )
    )
    return hourly_stats.filter("n_rows > n_times").drop("obs_date")


def find_daily_peak_hour(df: DataFrame) -> DataFrame:
    """Find the twelve consecutive slots with the highest total volume per police station and day."""
    day_window = Window.partitionBy("station_uid", "obs_date").orderBy("ts_hour")
    next_hour_volumes = when(
        lead("ts_hour").over(day_window) == expr("ts_hour + INTERVAL 1 HOUR"),
        lead("volumes").over(day_window),
    )
    # Any null slot makes the sum null, so no rolling window spans a gap or midnight.
    slot_exprs = [f"get(volumes, offset + {slot})" for slot in range(SLOTS_PER_HOUR)]
    rolling_totals = (
        _build_slot_grid(df)
        .filter("phase = 0")
        .withColumn("volumes", concat("volumes", coalesce(next_hour_volumes, array())))
        .withColumn("offset", expr(f"explode(sequence(0, {SLOTS_PER_HOUR - 1}))"))
        .select(
            "station_uid",
            "obs_date",
            *named(
                peak_start=f"ts_hour + make_dt_interval(0, 0, {SLOT_MINUTES} * offset)",
                peak_volume=f"0L + {' + '.join(slot_exprs)}",
                max_slot_volume=f"greatest({', '.join(slot_exprs)})",
            ),
        )
    )
    peaks = first_per_key(
        rolling_totals,
        ["station_uid", "obs_date"],
        [desc_nulls_last("peak_volume"), "peak_start"],
    )
    peak_factor = f"if(max_slot_volume > 0, peak_volume / ({SLOTS_PER_HOUR}L * max_slot_volume), NULL)"
    return peaks.filter("peak_volume IS NOT NULL").withColumn(
        "peak_factor", expr(peak_factor)
    )


def find_stuck_readings(df: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find runs of complete hours in which a police station reports the same non-zero volume in every slot."""
    constant_hours = (
        _build_slot_grid(df)
        .filter(
            f"phase = 0 AND volumes[0] != 0 AND volumes = array_repeat(volumes[0], {SLOTS_PER_HOUR})"
        )
        .select("station_uid", "ts_hour", *named(volume="volumes[0]"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("station_uid", "volume").orderBy("ts_hour")
    )
    return (
        constant_hours.withColumn("stretch", epoch_minute("ts_hour") - 60 * row_number)
        .groupBy("station_uid", "volume", "stretch")
        .agg(
            *named(
                first_hour="min(ts_hour)", last_hour="max(ts_hour)", n_hours="count(*)"
            )
        )
        .filter(col("n_hours") >= min_hours)
        .select("station_uid", "first_hour", "last_hour", "n_hours", "volume")
    )


def find_slot_gaps(df: DataFrame) -> DataFrame:
    """Find runs of missing slots between two present slots for each police station.

    Slot presence is aggregated into bitmasks before the shuffle. Only run boundaries are unpacked
    afterwards, so the per-station sort scales with the number of days and outages rather than rows.
    """
    masks = (
        df.select("station_uid", floor(epoch_minute("ts") / SLOT_MINUTES).alias("slot"))
        .groupBy(
            "station_uid", expr(f"slot - pmod(slot, {_SLOTS_PER_MASK})").alias("base")
        )
        .agg(
            *named(
                mask=f"bit_or(shiftleft(1L, CAST(pmod(slot, {_SLOTS_PER_MASK}) AS INT)))"
            )
        )
    )
    transitions = (
        masks.withColumn("bit", expr(f"explode(sequence(0, {_SLOTS_PER_MASK}))"))
        .filter("getbit(mask ^ shiftleft(mask, 1), bit) = 1")
        .select(
            "station_uid", *named(slot="base + bit", present="getbit(mask, bit) = 1")
        )
    )
    station_window = Window.partitionBy("station_uid").orderBy("slot", "present")
    return (
        transitions.select(
            "station_uid",
            "present",
            *named(resumed="slot"),
            lag("slot").over(station_window).alias("stopped"),
        )
        .filter("present AND resumed > stopped")
        .select(
            "station_uid",
            from_epoch_minute(f"stopped * {SLOT_MINUTES}").alias("gap_start"),
            from_epoch_minute(f"resumed * {SLOT_MINUTES}").alias("gap_end"),
            expr("resumed - stopped").alias("n_slots"),
        )
    )
