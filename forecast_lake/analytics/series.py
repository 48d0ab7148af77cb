"""Time series analysis of each point's temperatures.

The functions take dated facts: ``at_date``, ``point_id``, ``min_temp`` and ``max_temp``, unique per
day and point, from the store or the lake. A point's window partition therefore holds at most one
row per calendar day, and every report needs a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecast_lake.functions.measures import HOT_DAY_THRESHOLD
from forecast_lake.schemas import MEASURES


def find_coverage_gaps(facts: DataFrame) -> DataFrame:
    """Find each point's date ranges with no temperature, excluding leading and trailing gaps."""
    non_null_facts = facts.filter(F.isnotnull(F.coalesce(*MEASURES)))
    prev_date = F.lag("at_date").over(_point_time_window())
    return non_null_facts.select(
        "point_id",
        F.date_add(prev_date, 1).alias("gap_start"),
        F.date_sub("at_date", 1).alias("gap_end"),
        (F.datediff("at_date", prev_date) - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def find_suspect_facts(facts: DataFrame, threshold: int = 10) -> DataFrame:
    """Find facts whose minimum exceeds their maximum, or that contain a spike.

    A spike is a value at least ``threshold`` degrees above both adjacent days, or below both.
    """
    day = F.col("at_date")
    window = _point_time_window()
    has_adjacent_days = (
        F.datediff(F.lead(day).over(window), F.lag(day).over(window)) == 2
    )

    def is_spike(measure: str) -> Column:
        value = F.col(measure).cast("bigint")
        rise = value - F.lag(measure).over(window)
        fall = value - F.lead(measure).over(window)
        is_peak = (rise >= threshold) & (fall >= threshold)
        is_dip = (rise <= -threshold) & (fall <= -threshold)
        return has_adjacent_days & (is_peak | is_dip)

    flags = {
        "inverted": F.col("min_temp") > F.col("max_temp"),
        "min_spike": is_spike("min_temp"),
        "max_spike": is_spike("max_temp"),
    }
    null_safe_flags = [
        flag.eqNullSafe(True).alias(name) for name, flag in flags.items()
    ]
    return facts.select(day, "point_id", *MEASURES, *null_safe_flags).filter(
        F.greatest(*flags)
    )


def compute_trailing_anomaly(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compare each maximum with the point's mean maximum over the preceding calendar ``days``."""
    trailing_window = (
        Window.partitionBy("point_id").orderBy("day_no").rangeBetween(-days, -1)
    )
    return (
        facts.withColumn("day_no", F.unix_date("at_date"))
        .select(
            "at_date",
            "point_id",
            "max_temp",
            F.count("max_temp").over(trailing_window).alias("window_days"),
            F.avg("max_temp").over(trailing_window).alias("window_mean"),
        )
        .withColumn("anomaly", F.col("max_temp") - F.col("window_mean"))
    )


def find_heat_spells(
    facts: DataFrame, threshold: int = HOT_DAY_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find each point's runs of at least ``min_days`` consecutive hot days, with their peak."""
    # Gaps and islands: day number minus row number is constant within a run, so it identifies it.
    day_no = F.unix_date("at_date")
    spell_id = day_no - F.row_number().over(_point_time_window())
    return (
        facts.filter(F.col("max_temp") >= threshold)
        .withColumn("spell", spell_id)
        .groupBy("point_id", "spell")
        .agg(
            F.min("at_date").alias("spell_start"),
            F.max("at_date").alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
            F.max("max_temp").alias("peak_temp"),
            F.max_by("at_date", F.struct("max_temp", -day_no)).alias("peak_date"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("spell")
    )


def accumulate_degree_days(facts: DataFrame, base: float = 18.0) -> DataFrame:
    """Compute daily and year-to-date heating and cooling degree days relative to ``base``."""
    mean_temp = (F.col("min_temp").cast("double") + F.col("max_temp")) / 2
    ytd_window = (
        Window.partitionBy("point_id", "year")
        .orderBy("at_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    degree_days = {"heating": base - mean_temp, "cooling": mean_temp - base}
    return (
        facts.filter(F.isnotnull("min_temp") & F.isnotnull("max_temp"))
        .withColumns(
            {name: F.greatest(delta, F.lit(0.0)) for name, delta in degree_days.items()}
        )
        .withColumn("year", F.year("at_date"))
        .select(
            "at_date",
            "point_id",
            *degree_days,
            *[
                F.sum(name).over(ytd_window).alias(f"{name}_to_date")
                for name in degree_days
            ],
        )
    )


def interpolate_gaps(facts: DataFrame) -> DataFrame:
    """Linearly interpolate each missing day between two known values of a point's measure."""
    known_values = facts.unpivot(
        ["point_id", "at_date"], list(MEASURES), "measure", "before"
    ).filter(F.isnotnull("before"))
    window = _point_time_window("measure")
    gaps = (
        known_values.select(
            "point_id",
            "measure",
            "before",
            F.col("at_date").alias("before_date"),
            F.lead("before").over(window).cast("double").alias("after"),
            F.lead("at_date").over(window).alias("after_date"),
        )
        .withColumn("span", F.datediff("after_date", "before_date"))
        .filter(F.col("span") > 1)
    )
    prev_value = F.col("before")
    step = F.col("step")
    span = F.col("span")
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), span - 1))).select(
        "point_id",
        "measure",
        F.date_add("before_date", step).alias("at_date"),
        "before_date",
        "after_date",
        F.round(prev_value + (F.col("after") - prev_value) * step / span, 9).alias(
            "estimate"
        ),
    )


def _point_time_window(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy("point_id", *extra_partition_cols).orderBy("at_date")
