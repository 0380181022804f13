"""Opening hours: when businesses are open in the course of a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.states import resolve_state

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CLOSED_STATUSES = ["Permanently closed", "Temporarily closed"]
HOURS_OF_WEEK = 168

_TIME = r"(0?[1-9]|1[0-2])(?::([0-5][0-9]))?"
#: A range of times, once white space is gone and letters are capital.
RANGE = rf"{_TIME}(AM|PM)?-{_TIME}(AM|PM)"


def _minute(hour: Column, minute: Column, half: Column) -> Column:
    """Minute of the day of a time on the twelve-hour clock."""
    minutes = F.when(minute == "", 0).otherwise(minute.try_cast("int"))
    return hour.try_cast("int") % 12 * 60 + minutes + F.when(half == "PM", 720).otherwise(0)


def open_hours(hours: Column) -> Column:
    """Hours of the week (0 is Monday at midnight) at whose start a business is open.

    ``hours`` is a list of pairs of a weekday and a text with its opening times. A pair
    that is not understood in full adds none. An hour may come more than once.
    """

    def of_day(pair: Column) -> Column:
        clean = F.translate(F.upper(F.regexp_replace(F.get(pair, F.lit(1)), r"(?U)\s", "")), "–", "-")
        day = F.array_position(
            F.array(*[F.lit(d.upper()) for d in WEEKDAYS]),
            F.upper(F.regexp_replace(F.get(pair, F.lit(0)), r"(?U)\s", "")),
        )

        def of_range(text: Column) -> Column:
            part = [F.regexp_extract(text, f"^{RANGE}$", i) for i in range(1, 7)]
            start = _minute(part[0], part[1], F.when(part[2] == "", part[5]).otherwise(part[2]))
            end = _minute(part[3], part[4], part[5])
            return F.struct(start.alias("start"), F.when(end > start, end).otherwise(end + 1440).alias("end"))

        ranges = (
            F.when(clean == "OPEN24HOURS", F.array(F.struct(F.lit(0).alias("start"), F.lit(1440).alias("end"))))
            .when(clean.rlike(f"^{RANGE}(,{RANGE})*$"), F.transform(F.split(clean, ","), of_range))
        )
        # A range that holds no full hour, such as 9:10 to 9:50, must not count backwards.
        first, past = (lambda r: F.ceil(r["start"] / 60)), (lambda r: F.ceil(r["end"] / 60))
        lists = F.transform(
            F.filter(ranges, lambda r: first(r) < past(r)),
            lambda r: F.transform(
                F.sequence(first(r), past(r) - 1), lambda h: ((day - 1) * 24 + h) % HOURS_OF_WEEK
            ),
        )
        understood = (F.size(pair) == 2) & (day > 0) & lists.isNotNull()
        return F.when(understood, F.flatten(lists)).otherwise(F.array().cast("array<bigint>"))

    return F.coalesce(F.flatten(F.transform(hours, of_day)), F.array().cast("array<bigint>"))


def open_businesses_by_hour(businesses: DataFrame, states: list[tuple[str, str]]) -> DataFrame:
    """(state, weekday, hour, n_open) for all hours of the week in each state.

    Listings marked as closed are left out. Rows of one business in a state are put
    together first, and then only counts per state and hour are exchanged.
    """
    spark: SparkSession = businesses.sparkSession
    running = businesses.where("gmap_id IS NOT NULL").where(
        F.col("state").isNull() | ~F.col("state").isin(CLOSED_STATUSES)
    )
    per_business = (
        running.select("gmap_id", resolve_state(F.col("address"), states).alias("state"), open_hours(F.col("hours")).alias("open"))
        .groupBy("state", "gmap_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("open"))).alias("open"))
    )
    counts = per_business.select("state", F.explode("open").alias("slot")).groupBy("state", "slot").agg(
        F.count("*").alias("n_open")
    )
    names = F.array(*map(F.lit, WEEKDAYS))
    week = spark.range(HOURS_OF_WEEK).select(F.col("id").alias("slot"))
    return (
        # A handful of states, each with every hour.
        per_business.select("state").distinct().crossJoin(week)
        .join(counts, ["state", "slot"], "left")
        .select(
            "state",
            F.get(names, F.floor(F.col("slot") / 24).cast("int")).alias("weekday"),
            (F.col("slot") % 24).cast("int").alias("hour"),
            F.coalesce("n_open", F.lit(0)).alias("n_open"),
        )
    )
