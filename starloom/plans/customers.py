"""Customer reports: who is one person, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.business import round_money, rounded_ratio
from starloom.operators.groups import smallest_in_group
from starloom.operators.integrity import distinct_keys
from starloom.plans.star import Star


def customer_identities(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer id with the smallest id of the same person and the person's ids.

    Ids belong together if order lines name the same card with them, or if customer rows
    have the same birth date and e-mail address (in any case, without spaces around it).
    """
    mail = F.lower(F.trim("email_address"))
    known = users.where((mail != "") & F.col("date_of_birth").isNotNull())
    shared = orders.where(F.col("card_number") != "").select("user_uuid", F.concat(F.lit("card "), "card_number").alias("shared"))
    shared = shared.union(known.select("user_uuid", F.concat(F.col("date_of_birth").cast("string"), F.lit(" "), mail)))
    groups = smallest_in_group(shared, "user_uuid", "shared")
    ids = users.select("user_uuid").union(orders.select("user_uuid")).where("user_uuid is not null").distinct()
    persons = ids.join(groups.withColumnRenamed("item", "user_uuid"), "user_uuid", "left").select(
        "user_uuid", F.coalesce("group", "user_uuid").alias("person_id")
    )
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return persons.join(sizes, "person_id").select("user_uuid", "person_id", "id_count")


def customer_retention(star: Star) -> DataFrame:
    """Customers of each first-purchase year who buy again, and their sales, by years since.

    Sales are added up per customer and year first; a customer then has one row a year.
    """
    yearly = star.sales_by_sale(fact_keys=["user_uuid"], date_keys=["year"])
    yearly = yearly.withColumn("year", F.col("year").try_cast("int")).where("year between 1 and 9999")
    yearly = yearly.join(distinct_keys(star.dim_users, "user_uuid"), "user_uuid", "left_semi")
    first = yearly.groupBy("user_uuid").agg(F.min("year").alias("cohort_year"))
    since = (F.col("year") - F.col("cohort_year")).alias("years_since")
    kept = yearly.join(first, "user_uuid").groupBy("cohort_year", since).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")
    )
    cohorts = first.groupBy("cohort_year").agg(F.count("*").alias("_all"))
    return kept.join(cohorts, "cohort_year").select(
        "cohort_year", "years_since", "customers",
        rounded_ratio(F.col("customers") * 100, F.col("_all")).alias("retention_pct"),
        round_money(F.col("sales")).alias("total_sales"),
    )
