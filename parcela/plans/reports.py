"""Sales, commission and district reports over silver orders.

Every function takes DataFrames and returns a DataFrame, so a report can be
run on the stored silver layer, on silver built on the fly, or on rows a test
builds.  Aggregations are plain ``groupBy``/``agg`` (partial aggregation
before the shuffle absorbs hot customers and employees); exact distinct
counts are written as two grouping levels so no ``Expand`` doubles the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions.dates import valid_event_time

# Default report window: silver years '2023' to '2024', compared as text.
DEFAULT_YEARS = ("2023", "2024")


def in_years(df: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Keep silver orders whose year text lies in the inclusive range."""
    lo, hi = years
    return df.where(F.col("year").between(F.lit(lo), F.lit(hi)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (used for the dimension snapshots)."""
    return df.distinct()


# ---------------------------------------------------------------- gold reports


def _commissions(silver: DataFrame, employees: DataFrame) -> DataFrame:
    """Commission per silver order, in no order; NULL and unknown employees drop out."""
    emp = distinct_rows(employees.select("employee_id", "comission"))
    return (
        silver.select("employee_id", "quantity_products")
        .join(emp, "employee_id", "inner")
        .select(
            "employee_id",
            (F.col("quantity_products").cast("double") * F.col("comission")).alias("final_commission"),
        )
    )


def order_commissions(silver: DataFrame, employees: DataFrame) -> DataFrame:
    """Commission per silver order: units x the employee's rate, largest first.

    Inner join on employee_id, so NULL and unknown employees drop out.
    """
    return _commissions(silver, employees).orderBy(F.col("final_commission").desc_nulls_last())


def units_by_customer(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Units per customer in the year window, largest first (NULL id is a group)."""
    return (
        in_years(silver, years)
        .groupBy("customer_id")
        .agg(F.sum("quantity_products").alias("total_quantity_products"))
        .orderBy(F.col("total_quantity_products").desc_nulls_last())
    )


def units_by_employee_year(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Units per employee and year in the window, in employee then year order."""
    return (
        in_years(silver, years)
        .groupBy("employee_id", F.col("year").cast("int").alias("sale_year"))
        .agg(F.sum("quantity_products").alias("total_quantity_products_sells"))
        .orderBy(F.col("employee_id").asc_nulls_first(), F.col("sale_year").asc_nulls_first())
    )


def units_by_district(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Units per district (``Comuna``) in the window, largest first."""
    return (
        in_years(silver, years)
        .groupBy(F.col("comuna").alias("Comuna"))
        .agg(F.sum("quantity_products").alias("total_quantity_products_sells"))
        .orderBy(F.col("total_quantity_products_sells").desc_nulls_last())
    )


def customers_by_district(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Exact distinct customers per district in the window, largest first."""
    pairs = in_years(silver, years).select("comuna", "customer_id").distinct()
    return (
        pairs.groupBy(F.col("comuna").alias("Comuna"))
        .agg(F.count("customer_id").alias("num_customers"))
        .orderBy(F.col("num_customers").desc())
    )


GOLD_REPORTS = ("order_commissions", "units_by_customer", "units_by_employee_year", "units_by_district", "customers_by_district")


def gold_reports(silver: DataFrame, employees: DataFrame, years=DEFAULT_YEARS) -> dict[str, DataFrame]:
    """The five gold reports over one silver DataFrame."""
    return {
        "order_commissions": order_commissions(silver, employees),
        "units_by_customer": units_by_customer(silver, years),
        "units_by_employee_year": units_by_employee_year(silver, years),
        "units_by_district": units_by_district(silver, years),
        "customers_by_district": customers_by_district(silver, years),
    }


# --------------------------------------------------------- listings and joins


def listing_columns() -> list[Column]:
    """Columns of a delivery line, from a silver order joined with its customer."""
    names = {
        "order_id": "Numero_de_orden",
        "quantity_products": "Cantidad_de_productos",
        "name": "Nombre_cliente",
        "phone": "Telefono_cliente",
        "address": "Direccion_cliente",
        "comuna": "Comuna",
        "codigo_postal": "Codigo_postal",
    }
    return [F.col(column).alias(name) for column, name in names.items()]


def delivery_listing(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's contact details, district and postal code."""
    cust = distinct_rows(customers.select("customer_id", "name", "phone", "address"))
    return silver.join(cust, "customer_id", "inner").select(*listing_columns())


def _ranked(df: DataFrame, order_cols, n: int) -> DataFrame:
    """Top ``n`` rows by ``order_cols`` with a 1-based ``rank``.

    The limit runs as a top-k (``TakeOrderedAndProject``); only those ``n``
    rows reach the single-partition window that numbers them.
    """
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_customers_by_units(silver: DataFrame, n: int = 20, years=DEFAULT_YEARS) -> DataFrame:
    """The ``n`` customers with most units, ties by id, NULL total and id last."""
    ranked = _ranked(
        units_by_customer(silver, years),
        [F.col("total_quantity_products").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        n,
    )
    return ranked.select("rank", "customer_id", "total_quantity_products")


def top_employees_by_units(silver: DataFrame, n: int = 10, years=DEFAULT_YEARS) -> DataFrame:
    """The ``n`` most productive employees by units, ties by id."""
    totals = (
        in_years(silver, years)
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.coalesce(F.sum("quantity_products"), F.lit(0)).cast("bigint").alias("total_units"))
    )
    ranked = _ranked(totals, [F.col("total_units").desc(), F.col("employee_id").asc()], n)
    return ranked.select("rank", "employee_id", "total_units")


def units_by_district_named(silver: DataFrame, names: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """units_by_district with the district name from the attribute list."""
    by_id = (
        names.where(F.col("identificacion").isNotNull())
        .groupBy("identificacion")
        .agg(F.min("nombre").alias("nombre"))
    )
    units = units_by_district(silver, years)
    return (
        units.join(by_id, units["Comuna"] == by_id["identificacion"], "left")
        .select("Comuna", "nombre", "total_quantity_products_sells")
        .orderBy(F.col("total_quantity_products_sells").desc_nulls_last())
    )


def commission_by_employee(silver: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders and total commission per employee over all years."""
    return (
        _commissions(silver, employees)
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_commission").alias("total_commission"))
        .orderBy(F.col("total_commission").desc_nulls_last())
    )


def orders_by_customer(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Orders and units per customer in the window, most orders first."""
    return (
        in_years(silver, years)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("units"))
        .orderBy(F.col("orders").desc())
    )


def units_by_postal_code(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Orders and units per postal code in the window, largest first."""
    return (
        in_years(silver, years)
        .groupBy("codigo_postal")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("units"))
        .orderBy(F.col("units").desc_nulls_last())
    )


def units_by_district_month(silver: DataFrame) -> DataFrame:
    """Monthly orders and units per district over all years."""
    return silver.groupBy(F.col("comuna").alias("Comuna"), "year", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("units")
    )


def district_postal_crosstab(silver: DataFrame) -> DataFrame:
    """Orders per (district, postal code) pair, to see how the layers line up."""
    return silver.groupBy(F.col("comuna").alias("Comuna"), "codigo_postal").agg(F.count(F.lit(1)).alias("orders"))


def customer_district_spread(silver: DataFrame) -> DataFrame:
    """Orders and distinct districts per customer over all years."""
    per_pair = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "comuna").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count("comuna").alias("districts")
    )


def employee_district_coverage(silver: DataFrame) -> DataFrame:
    """Orders, distinct districts and units per employee over all years."""
    per_pair = (
        silver.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "comuna")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity_products").alias("u"))
    )
    return per_pair.groupBy("employee_id").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count("comuna").alias("districts"),
        F.sum("u").cast("bigint").alias("units"),
    )


def units_by_hour(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Orders and units by hour-of-day text in the window."""
    return (
        in_years(silver, years)
        .groupBy(F.substring("time", 1, 2).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("units"))
    )


def customer_order_span(silver_with_date: DataFrame) -> DataFrame:
    """Orders and first/last valid order time per customer."""
    valid = valid_event_time("date")
    return (
        silver_with_date.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.min(valid).alias("first_date"), F.max(valid).alias("last_date"))
    )


def inactive_customers(silver: DataFrame, customers: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Snapshot customers with no order in the window, with their all-time orders."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    active = in_years(silver, years).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    counts = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        ids.join(active, "customer_id", "left_anti")
        .join(counts, "customer_id", "left")
        .select("customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    )


def orphan_orders(silver: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Silver orders whose customer or employee is missing or unknown."""
    cust = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_ck", F.lit(True))
    emp = employees.where(F.col("employee_id").isNotNull()).select("employee_id").distinct().withColumn("_ek", F.lit(True))
    flagged = (
        silver.select("order_id", "customer_id", "employee_id")
        .join(cust, "customer_id", "left")
        .join(emp, "employee_id", "left")
        .select(
            "order_id",
            "customer_id",
            "employee_id",
            F.coalesce("_ck", F.lit(False)).alias("customer_known"),
            F.coalesce("_ek", F.lit(False)).alias("employee_known"),
        )
    )
    return flagged.where(~F.col("customer_known") | ~F.col("employee_known"))


def district_unit_share(silver: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Each district's share of its year's units in the window."""
    per = (
        in_years(silver, years)
        .groupBy("year", F.col("comuna").alias("Comuna"))
        .agg(F.coalesce(F.sum("quantity_products"), F.lit(0)).cast("bigint").alias("units"))
    )
    # One row per (year, district): a tiny table, so the per-year window is cheap.
    total = F.sum("units").over(Window.partitionBy("year"))
    return per.withColumn("share", F.when(total != 0, F.col("units") / total))


def commission_by_district_year(silver: DataFrame, employees: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Orders and commission per (year, district) in the window."""
    emp = distinct_rows(employees.select("employee_id", "comission"))
    return (
        in_years(silver, years)
        .select("year", "comuna", "employee_id", "quantity_products")
        .join(emp, "employee_id", "inner")
        .groupBy("year", F.col("comuna").alias("Comuna"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("quantity_products").cast("double") * F.col("comission")).alias("total_commission"),
        )
    )


def units_by_customer_year(silver: DataFrame) -> DataFrame:
    """Orders and units per (customer, year text) over all years."""
    return silver.groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("units")
    )


def new_customers_by_month(silver_with_date: DataFrame) -> DataFrame:
    """Customers whose first valid order falls in each month."""
    first = (
        silver_with_date.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(valid_event_time("date")).alias("first_order"))
        .where(F.col("first_order").isNotNull())
    )
    return first.groupBy(F.substring("first_order", 1, 7).alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))


def district_month_share(silver: DataFrame) -> DataFrame:
    """Each district's share of its month's units over all years."""
    per = units_by_district_month(silver).drop("orders")
    # One row per (district, month): the window sorts a small table.
    total = F.sum("units").over(Window.partitionBy("year", "month"))
    return per.withColumn("share", F.when(total != 0, F.col("units") / total))


def customer_retention(silver_with_date: DataFrame) -> DataFrame:
    """What part of each month's new customers ordered again in later months.

    A customer belongs to the month of the first order with a valid date.
    """
    month = F.substring(valid_event_time("date"), 1, 7)
    active = silver_with_date.select("customer_id", month.alias("month")).dropna().distinct()
    # At most one row per customer and month is left, so no customer is hot.
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))

    def number(month_text: str):
        return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int")

    since = (number("month") - number("cohort_month")).alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone of a cohort orders in its first month.
    return counts.withColumn("retention", F.col("customers") / F.max("customers").over(Window.partitionBy("cohort_month")))


def employee_year_over_year(silver: DataFrame) -> DataFrame:
    """Each employee's units in 2024 against 2023."""
    def units_in(year: str):
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("quantity_products"))), F.lit(0)).cast("bigint")

    per = (
        silver.where(F.col("year").isin("2023", "2024") & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(units_in("2023").alias("units_2023"), units_in("2024").alias("units_2024"))
    )
    return per.withColumn("change", F.col("units_2024") - F.col("units_2023"))


def approx_customers_by_month(silver_with_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month of a valid date.

    The sketch is a fixed-size partial aggregate, so the cost does not grow
    with the number of distinct customers; rsd=0.01 keeps every month well
    inside a 5% error.
    """
    month = F.substring(valid_event_time("date"), 1, 7)
    return (
        silver_with_date.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    )


def customer_order_history(silver_with_date: DataFrame, customer_id: int) -> DataFrame:
    """All orders of one customer with date text, units and district."""
    return silver_with_date.where(F.col("customer_id") == F.lit(customer_id)).select(
        "order_id", "date", "quantity_products", F.col("comuna").alias("Comuna")
    )
