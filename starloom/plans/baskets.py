"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import top_per_group

PRODUCTS_PER_TASK = 1000


def products_bought_together(
    fact: DataFrame, k: int = 10, products_per_part: int = PRODUCTS_PER_TASK
) -> DataFrame:
    """For each product, the ``k`` others that most of its customers bought as well.

    ``fact`` has ``user_uuid`` and ``product_code``; rows without either are left out.
    Ties go to the smaller code. ``lift`` says how much likelier a customer of one product
    bought the other than any customer did.

    A customer with n products yields n * n / 2 pairs, which can't be avoided. They are
    spread: the n products are dealt into parts of about ``products_per_part``, and each
    part meets all n in a task of its own. Pairs are added up before they are shuffled.
    """
    bought = fact.where(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull())
    bought = bought.select("user_uuid", "product_code").distinct()
    parts = bought.groupBy("user_uuid").agg(F.ceil(F.count("*") / products_per_part).cast("int").alias("_parts"))
    customers = parts.agg(F.count("*").alias("n")).scalar()
    sized = bought.join(parts, "user_uuid")
    left = sized.select(
        "user_uuid", F.pmod(F.xxhash64("product_code"), F.col("_parts")).cast("int").alias("_part"), F.col("product_code").alias("a")
    )
    right = sized.select(
        "user_uuid", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("product_code").alias("b")
    )
    pairs = left.join(right, ["user_uuid", "_part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("common_customers"))
    both = F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("c")), F.struct(F.col("b").alias("p"), F.col("a").alias("c"))))
    pairs = pairs.select(both.alias("pair"), "common_customers").select(
        F.col("pair.p").alias("product_code"), F.col("pair.c").alias("companion_code"), "common_customers"
    )
    best = top_per_group(
        pairs, ["product_code"], [F.desc("common_customers"), F.asc("companion_code")], k=k, rank_col="companion_rank"
    )
    buyers = bought.groupBy("product_code").agg(F.count("*").alias("_buyers"))
    companions = buyers.select(F.col("product_code").alias("companion_code"), F.col("_buyers").alias("_companion_buyers"))
    lift = F.col("common_customers") * customers / (F.col("_buyers") * F.col("_companion_buyers"))
    return best.join(buyers, "product_code").join(companions, "companion_code").select(
        "product_code", F.col("companion_rank").cast("int"), "companion_code", "common_customers", lift.cast("double").alias("lift")
    )
