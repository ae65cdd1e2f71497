"""Production: counters, product campaigns, changeovers, equipment effectiveness and shift reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    max_by,
    rint,
    struct,
    to_date,
    when,
)

from millwright.analytics.readings import deduplicate_by_max_value
from millwright.analytics.reliability import up_and_down_runs
from millwright.functions.clock import to_hours, to_minutes, floor_to_minute, shift_name
from millwright.functions.numbers import is_finite, zero_if_null, safe_divide
from millwright.functions.rules import first_match
from millwright.functions.sensors import (
    COUNTER_LABELS,
    PRODUCT_LABELS,
    has_label,
    value_for_label,
)
from millwright.functions.states import aggregate_failure_labels, state_priority
from millwright.operators.joins import lookup_join
from millwright.operators.timeline import as_of, forward_fill, find_runs, with_previous
from millwright.sources.plant import Plant
from millwright.sources.scratch import materialize

# Typical (min, max) durations of campaigns and changeovers.
CAMPAIGN_HOURS = (8, 72)
SETUP_MINUTES = (30, 180)

OUTPUT_LABELS = ("production", "rejects")
MAX_SKU_CODE = 2**31 - 1


def counter_increases(plant: Plant) -> DataFrame:
    """Return the per-sample increase of every cumulative counter."""
    return compute_counter_increases(plant.with_labels(*COUNTER_LABELS).registered)


def compute_counter_increases(counter_readings: DataFrame, *tag_cols: str) -> DataFrame:
    """Compute each sample's `increase` over the tag's previous sample. `tag_cols` lists tag-level columns to retain.

    A decrease is treated as a counter reset to zero. The increase is null for a tag's first sample.
    """
    value = col("value")
    prev_value = col("previous.value")
    return (
        with_previous(
            deduplicate_by_max_value(counter_readings, "tag", *tag_cols),
            "tag",
            ["value"],
        )
        .withColumn(
            "increase", when(value < prev_value, value).otherwise(value - prev_value)
        )
        .withColumn("is_reset", (value < prev_value).eqNullSafe(True))
        .drop("previous")
    )


def compute_production_running_total(plant: Plant) -> DataFrame:
    """Compute each location's daily output and running total, accounting for counter resets."""
    daily_output = (
        _compute_production_increases(plant)
        .groupBy("location_id", to_date("time").alias("day"))
        .agg(
            zero_if_null(F.sum("increase")).alias("output"),
            count_if("is_reset").alias("resets"),
        )
    )
    running_total = F.sum("output").over(
        Window.partitionBy("location_id").orderBy("day")
    )
    return daily_output.select(
        "location_id",
        "day",
        F.round("output", 2).alias("produced"),
        "resets",
        F.round(running_total, 2).alias("running_total"),
    )


def sku_campaigns(plant: Plant) -> DataFrame:
    """Find consecutive runs of the same SKU code on each production line and classify their durations."""
    value = col("value")
    codes = plant.with_labels(*PRODUCT_LABELS).located.filter(
        value.between(0, MAX_SKU_CODE) & (value == rint(value))
    )
    samples = deduplicate_by_max_value(codes, "location_id").withColumn(
        "sku_code", value.cast("int")
    )
    hours = to_hours(col("last_time") - col("start_time"))
    return find_runs(samples, "location_id", "sku_code").select(
        "location_id",
        "start_time",
        col("last_time").alias("end_time"),
        "next_start",
        "sku_code",
        "samples",
        hours.alias("hours"),
        _classify_duration(hours, *CAMPAIGN_HOURS).alias("length_class"),
    )


def find_setup_intervals(plant: Plant) -> DataFrame:
    """Return each changeover with its duration and the SKUs as of its start and end times."""
    plant = plant.extract("setup_change", *PRODUCT_LABELS)
    samples = (
        plant.with_labels("setup_change")
        .located.filter(is_finite())
        .groupBy("location_id", "time")
        .agg(bool_or(col("value") != 0).alias("is_on"))
    )
    boundaries = (
        find_runs(samples, "location_id", "is_on")
        .filter("is_on")
        .select("location_id", "start_time", col("next_start").alias("end_time"))
        .withColumn("time", explode(array_compact(array("start_time", "end_time"))))
    )
    sku_changes = sku_campaigns(plant).select(
        "location_id", col("start_time").alias("time"), "sku_code"
    )
    minutes = to_minutes(col("end_time") - col("start_time"))
    return (
        as_of(boundaries, sku_changes, "location_id")
        .groupBy("location_id", "start_time", "end_time")
        .agg(
            minutes.alias("minutes"),
            _classify_duration(minutes, *SETUP_MINUTES).alias("length_class"),
            F.max(when(col("time") == col("start_time"), col("sku_code"))).alias(
                "from_sku"
            ),
            F.max(when(col("time") == col("end_time"), col("sku_code"))).alias(
                "to_sku"
            ),
        )
    )


def get_current_products(skus: DataFrame) -> DataFrame:
    """Return the current catalogue record (highest `id`) for each SKU code, whether or not it is active."""
    attributes = struct(*(name for name in skus.columns if name != "sku_code"))
    return (
        skus.groupBy("sku_code")
        .agg(max_by(attributes, "id").alias("product"))
        .select("sku_code", "product.*")
    )


def compute_campaign_results(plant: Plant, skus: DataFrame) -> DataFrame:
    """Compute each campaign's output, rejects, margin and deviation from the product's target temperature."""
    plant = plant.extract("temperature", *OUTPUT_LABELS, *PRODUCT_LABELS)
    temperatures = (
        plant.with_labels("temperature")
        .located.filter(is_finite())
        .groupBy("location_id", "time")
        .agg(
            F.sum("value").alias("temperature_sum"),
            count("*").alias("temperature_count"),
        )
    )
    measures = _compute_output_counts(plant).unionByName(
        temperatures, allowMissingColumns=True
    )
    campaigns = _with_period_totals(_build_campaign_periods(plant), measures)
    produced = zero_if_null("produced")
    rejected = zero_if_null("rejected")
    mean_temperature = col("temperature_sum") / col("temperature_count")
    return lookup_join(
        campaigns,
        get_current_products(skus),
        "sku_code",
        spread_by="location_id",
        how="left",
    ).select(
        *("location_id", "start_time", "sku_code", "sku_name"),
        produced.alias("produced"),
        rejected.alias("rejected"),
        (
            (produced - rejected) * col("selling_price")
            - produced * col("raw_material_cost")
        ).alias("margin"),
        mean_temperature.alias("mean_temperature"),
        (mean_temperature - col("target_temperature")).alias("temperature_offset"),
    )


def compute_campaign_oee(plant: Plant, skus: DataFrame) -> DataFrame:
    """Compute overall equipment effectiveness (OEE) per campaign: availability * performance * quality, unclipped."""
    filtered_plant, states = _extract_samples_and_states(
        plant, *OUTPUT_LABELS, *PRODUCT_LABELS
    )
    periods = _build_campaign_periods(filtered_plant)
    campaigns = (
        _with_period_totals(periods, _compute_output_counts(filtered_plant))
        .filter(col("period_end") > col("start_time"))
        .join(_compute_downtime(periods, states), ["location_id", "start_time"], "left")
    )
    planned_minutes = to_minutes(col("period_end") - col("start_time"))
    up_minutes = planned_minutes - zero_if_null("down_minutes")
    produced = zero_if_null("produced")
    return (
        lookup_join(
            campaigns,
            get_current_products(skus),
            "sku_code",
            spread_by="location_id",
            how="left",
        )
        .select(
            *("location_id", "start_time", "sku_code"),
            planned_minutes.alias("planned_minutes"),
            up_minutes.alias("up_minutes"),
            safe_divide(up_minutes, planned_minutes).alias("availability"),
            safe_divide(produced, up_minutes * col("ideal_speed")).alias("performance"),
            safe_divide(produced - zero_if_null("rejected"), produced).alias("quality"),
        )
        .withColumn("oee", col("availability") * col("performance") * col("quality"))
    )


def shift_report(plant: Plant) -> DataFrame:
    """Summarize reported, failure and warning minutes, output and peak temperature and vibration per machine shift."""
    machines = plant.machines()
    shift_keys = [
        "location_id",
        to_date("time").alias("day"),
        shift_name("time").alias("shift"),
    ]
    peak_cols = ("max_temperature", "max_vibration")
    activity = (
        machines.located.groupBy("location_id", floor_to_minute("time").alias("time"))
        .agg(
            *aggregate_failure_labels(),
            F.max(value_for_label("temperature")).alias("max_temperature"),
            F.max(value_for_label("vibration")).alias("max_vibration"),
        )
        .groupBy(*shift_keys)
        .agg(
            count("*").alias("reported_minutes"),
            F.sum("is_failure").alias("failure_minutes"),
            F.sum("is_pre_failure").alias("warning_minutes"),
            *(F.max(name).alias(name) for name in peak_cols),
        )
    )
    output = (
        _compute_production_increases(machines)
        .groupBy(*shift_keys)
        .agg(F.sum("increase").alias("produced"))
    )
    return activity.join(output, ["location_id", "day", "shift"], "left").select(
        *(
            "location_id",
            "day",
            "shift",
            "reported_minutes",
            "failure_minutes",
            "warning_minutes",
        ),
        zero_if_null("produced").alias("produced"),
        *peak_cols,
    )


def _classify_duration(duration: Column, lower: float, upper: float) -> Column:
    return first_match(
        [
            (duration.isNull(), "open"),
            (duration < lower, "short"),
            (duration > upper, "long"),
        ],
        "normal",
    )


def _compute_production_increases(plant: Plant) -> DataFrame:
    return compute_counter_increases(
        plant.with_labels("production").located, "location_id"
    )


def _extract_samples_and_states(plant: Plant, *labels: str) -> tuple[Plant, DataFrame]:
    """Extract deduplicated samples for the given sensor labels, plus all `state_moments`, in one scan of the readings.

    Only the state is needed from the other sensors, so they are aggregated to one row per location and timestamp
    before being materialized.
    """
    sample_cols = [
        when(has_label(*labels), col(name)).alias(name) for name in ("tag", "value")
    ]
    priority = F.max(state_priority()).alias("priority")
    agg_df = materialize(
        plant.located.groupBy("location_id", "time", *sample_cols).agg(priority)
    )
    samples = agg_df.dropna(subset="tag").select("time", "tag", "value")
    states = (
        agg_df.dropna(subset="priority")
        .groupBy("location_id", "time")
        .agg(F.max("priority").alias("priority"))
    )
    return plant.with_labels(*labels).with_readings(samples), states


def _compute_output_counts(plant: Plant) -> DataFrame:
    """Compute the units `produced` and `rejected` at each counter sample, per location."""
    increases = compute_counter_increases(
        plant.with_labels(*OUTPUT_LABELS).located, "location_id", "label"
    )
    return increases.select(
        "location_id",
        "time",
        when(has_label("production"), col("increase")).alias("produced"),
        when(has_label("rejects"), col("increase")).alias("rejected"),
    )


def _build_campaign_periods(plant: Plant) -> DataFrame:
    """Build each campaign's (start, end] period, ending at the next campaign's start or, if none, its last sample."""
    period_end = coalesce("next_start", "end_time").alias("period_end")
    return materialize(
        sku_campaigns(plant).select("location_id", "start_time", period_end, "sku_code")
    )


def _select_period_starts(periods: DataFrame) -> DataFrame:
    return periods.select(
        "location_id", col("start_time").alias("time"), "start_time", "period_end"
    )


def _with_period_totals(periods: DataFrame, measures: DataFrame) -> DataFrame:
    """Add the sum of each timestamped measure within each period. Totals are null for periods with no measurements."""
    measure_cols = [
        name for name in measures.columns if name not in ("location_id", "time")
    ]
    totals = (
        as_of(measures, _select_period_starts(periods), "location_id", inclusive=False)
        .filter(col("time") <= col("period_end"))
        .groupBy("location_id", "start_time")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    return periods.join(totals, ["location_id", "start_time"], "left")


def _compute_downtime(periods: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the downtime in minutes for each location and period.

    Any overlap between a period and a downtime interval begins at the start of one of them. A single ordered pass
    over all start times therefore finds every overlap without a range join.
    """
    down_intervals = (
        up_and_down_runs(states)
        .filter("is_down")
        .select(
            "location_id",
            col("start_time").alias("time"),
            coalesce("next_start", "last_time").alias("up_at"),
        )
    )
    fill_cols = ("start_time", "period_end", "up_at")
    start_events = _select_period_starts(periods).join(
        down_intervals, ["location_id", "time"], "full"
    )
    overlap_end = least("period_end", "up_at")
    return (
        forward_fill(start_events, "location_id", fill_cols)
        .dropna(subset=list(fill_cols))
        .filter(overlap_end > col("time"))
        .groupBy("location_id", "start_time")
        .agg(to_minutes(F.sum(overlap_end - col("time"))).alias("down_minutes"))
    )
