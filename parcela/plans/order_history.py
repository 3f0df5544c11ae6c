"""How orders and customers add up over time: restated months, re-entered orders, customers of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions.dates import utc_day, valid_event_time
from parcela.functions.geometry import finite_or_null

# Two orders of a customer so close in time and place are probably one.
REENTRY_SECONDS = 600
REENTRY_DEGREES = 0.001

# Theta sketches with 2^14 entries: exact for small districts, then within 1 % or so.
SKETCH_LOG_ENTRIES = 14


def restated_units(winners: DataFrame, landed: DataFrame) -> DataFrame:
    """Orders and units of each order month as known at the end of each landing month.

    The first delivery of an order is the one that stays, so an order enters
    the figures in the month it lands and never leaves or moves.  Each
    landing month's figures are therefore running totals of what it added.
    """

    def month_of(instant: str) -> Column:
        return F.date_format(utc_day(instant), "yyyy-MM")

    added = (
        winners.select(month_of("landed_at").alias("as_of"), F.substring(valid_event_time("date"), 1, 7).alias("month"), "quantity_products")
        .where("month IS NOT NULL")
        .groupBy("as_of", "month")
        .agg(F.count("*").alias("orders"), F.coalesce(F.sum(F.col("quantity_products").cast("long")), F.lit(0)).alias("units"))
    )
    # From here on there is one row for each pair of calendar months.
    as_of = landed.select(month_of("landed_at").alias("as_of")).distinct()
    first = added.groupBy("month").agg(F.min("as_of").alias("first"))
    grid = as_of.join(F.broadcast(first), F.col("as_of") >= F.col("first")).select("as_of", "month")
    so_far = Window.partitionBy("month").orderBy("as_of")
    filled = grid.join(added, ["as_of", "month"], "left").select("as_of", "month", *[F.coalesce(c, F.lit(0)).alias(f"added_{c}") for c in ("orders", "units")])
    return filled.select("as_of", "month", *[F.sum(f"added_{c}").over(so_far).alias(c) for c in ("orders", "units")], "added_orders", "added_units")


def _cells(value: Column, reach: float, size: float) -> Column:
    """The grid cells that an interval of ``reach`` on both sides of ``value`` touches, two at most."""
    return F.array_distinct(F.array(F.floor((value - reach) / size), F.floor((value + reach) / size)))


def reentered_orders(winners: DataFrame, seconds: int = REENTRY_SECONDS, degrees: float = REENTRY_DEGREES) -> DataFrame:
    """Orders that repeat an earlier one of the same customer, close in time and place.

    A band join: earlier orders are entered under every cell of time and
    place that they can reach, later ones look into their own.  Cells split
    a customer with very many orders over tasks.  Of orders at one place and
    second only the first can be the first match of another, so the rest are
    not entered.
    """
    valid = valid_event_time("date")
    orders = winners.where("order_id IS NOT NULL AND customer_id IS NOT NULL").select(
        "order_id", "customer_id", "quantity_products",
        F.unix_timestamp(F.try_to_timestamp(valid, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("at"),
        "landed_at", finite_or_null(F.col("longitude")).alias("x"), finite_or_null(F.col("latitude")).alias("y"),
    ).where("at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL")
    place, size, wide = ["customer_id", "at", "x", "y"], 4 * degrees, 4 * seconds
    # A hair more than the distance, so that rounding hides no neighbour.
    reach = degrees * 1.001
    first = orders.groupBy(*place).agg(F.min(F.struct("landed_at", "order_id", "quantity_products")).alias("order"))
    entered = (
        first.withColumn("slot", F.explode(F.array_distinct(F.array(F.floor(F.col("at") / wide), F.floor((F.col("at") + seconds) / wide)))))
        .withColumn("cx", F.explode(_cells(F.col("x"), reach, size)))
        .withColumn("cy", F.explode(_cells(F.col("y"), reach, size)))
        .select("customer_id", "slot", "cx", "cy", F.struct("at", "order.*", "x", "y").alias("earlier"))
    )
    looking = orders.withColumns({"slot": F.floor(F.col("at") / wide), "cx": F.floor(F.col("x") / size), "cy": F.floor(F.col("y") / size)})
    distance = F.sqrt(F.pow(F.col("x") - F.col("earlier.x"), 2) + F.pow(F.col("y") - F.col("earlier.y"), 2))
    before = F.struct("earlier.at", "earlier.landed_at", "earlier.order_id") < F.struct("at", "landed_at", "order_id")
    pairs = looking.join(entered, ["customer_id", "slot", "cx", "cy"]).withColumn("distance", distance)
    pairs = pairs.where(before & (F.col("at") - F.col("earlier.at") <= seconds) & (F.col("distance") <= degrees))
    matches = pairs.groupBy("order_id", "customer_id", "at", "quantity_products").agg(F.min(F.struct("earlier", "distance")).alias("match"))
    return matches.select(
        "order_id",
        "customer_id",
        F.col("match.earlier.order_id").alias("first_order_id"),
        (F.col("at") - F.col("match.earlier.at")).alias("seconds_apart"),
        F.col("match.distance").alias("distance"),
        F.col("quantity_products").eqNullSafe(F.col("match.earlier.quantity_products")).alias("same_quantity"),
    )


def daily_customers(silver: DataFrame) -> DataFrame:
    """One sketch of the customers for each district and day: comuna, day, customers."""
    day = F.to_date(F.substring(valid_event_time("date"), 1, 10))
    dated = silver.where("customer_id IS NOT NULL").select("comuna", day.alias("day"), "customer_id").where("day IS NOT NULL")
    return dated.groupBy("comuna", "day").agg(F.theta_sketch_agg("customer_id", F.lit(SKETCH_LOG_ENTRIES)).alias("customers"))


def customers_of_periods(daily: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Distinct customers per district in two periods, and those of the first that the second lacks.

    Reads nothing but the stored ``daily_customers``.  Periods are inclusive
    days as text and may overlap.
    """
    within = [F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))) for start, end in (first, second)]
    merged = daily.where(within[0] | within[1]).groupBy(F.col("comuna").alias("Comuna")).agg(
        *[F.theta_union_agg(F.when(inside, F.col("customers")), F.lit(SKETCH_LOG_ENTRIES)).alias(name) for inside, name in zip(within, ("first", "second"))]
    )
    lost = F.theta_difference("first", "second")
    return merged.select(
        "Comuna",
        F.theta_sketch_estimate("first").alias("first_customers"),
        F.theta_sketch_estimate("second").alias("second_customers"),
        F.theta_sketch_estimate(lost).alias("lost_customers"),
    )
