"""Keep a written star current as sale times are delivered.

Order lines often arrive before the record of their sale. They wait, without a date key,
until a delivery names their sale id. Only waiting lines are read and written then:

* ``dim_date_times`` grows by one part for each call, holding the cleaned new records.
* ``order_lines`` grows by one part as well. Its ``dated`` rows are final; its other rows
  are all lines still waiting, and take the place of those of the part before.

All parts of a call become visible together, so a call that stops has no effect, and
files delivered before are left out, so a repeated one has none either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.integrity import null_orphan_keys
from starloom.plans import loads
from starloom.plans.build import conform_table
from starloom.sources.warehouse import Warehouse

TIMES, LINES, DELIVERIES, FILES = "dim_date_times", "order_lines", "deliveries", "delivered_files"
COUNTS = ("new_sale_times", "newly_dated_lines")


def delivery_number(source_file: Column) -> Column:
    """The first run of digits in a file's name; NULL without one."""
    return F.regexp_extract(source_file, "[0-9]+", 0).try_cast("bigint")


class DeliveredStar:
    """The sale-time dimension and the fact of a star that takes deliveries."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def start(self, orders: DataFrame, users: DataFrame) -> None:
        """Write all order lines without a sale time; unknown customers become NULL."""
        lines = null_orphan_keys(orders, users, "user_uuid").withColumn("sale_id", F.col("date_uuid"))
        waiting = lines.withColumns({"delivery": F.lit(None).cast("bigint"), "dated": F.lit(0)})
        self.warehouse.commit(self._stage(LINES, waiting, ("dated",)))

    def _stage(self, name: str, df: DataFrame, partition_by: tuple = ()) -> dict:
        return self.warehouse.stage(name, df, uuid.uuid4().hex, count_rows=False, partition_by=partition_by)

    def _lines(self, dated: bool) -> DataFrame:
        """Lines with their sale time known, of all parts, or still waiting, of the last."""
        if dated:
            return self.warehouse.read_parts(LINES).where("dated = 1").drop("v")
        return self.warehouse.read(LINES).where("dated = 0")

    def deliver(self, records: DataFrame) -> None:
        """Add sale-time records of any number of deliveries, as if one came after the other.

        A line is dated by the first delivery that names its sale id. The join's second key
        lets adaptive execution split a sale id that very many lines share.
        """
        files = self.warehouse.read_parts(FILES)
        new = records if files is None else records.join(files.select("source_file"), "source_file", "left_anti")
        delivery = delivery_number(F.col("source_file")).alias("delivery")
        seen = self._stage(FILES, new.select("source_file", delivery).distinct())
        times = loads.load_date_times(new).where(F.col("date_uuid").isNotNull())
        times = self._stage(TIMES, conform_table(times, "dim_date_times"))

        written = self.spark.read.parquet(times["path"]).select("date_uuid", delivery)
        earliest = F.min(F.struct(F.col("delivery").isNotNull(), "delivery"))["delivery"]  # NULL comes first
        named = written.groupBy(F.col("date_uuid").alias("sale_id")).agg(earliest.alias("_by"), F.lit(True).alias("_named"))
        waiting = self._lines(dated=False)
        keys = ["sale_id", "_hash"]
        joined = waiting.withColumn("_hash", F.xxhash64("sale_id")).join(
            named.withColumn("_hash", F.xxhash64("sale_id")), keys, "left"
        )
        dated = joined.withColumns({"dated": F.col("_named").isNotNull().cast("int"), "delivery": F.col("_by")})
        lines = self._stage(LINES, dated.select(waiting.columns), ("dated",))

        counts = [
            self.spark.read.parquet(seen["path"]).select("delivery", F.lit(0).alias("t"), F.lit(0).alias("n")),
            written.select("delivery", F.lit(1), F.lit(0)),
            self.spark.read.parquet(lines["path"]).where("dated = 1").select("delivery", F.lit(0), F.lit(1)),
        ]
        report = counts[0].union(counts[1]).union(counts[2]).groupBy("delivery")
        report = report.agg(*[F.sum(c).alias(name) for c, name in zip("tn", COUNTS)])
        self.warehouse.commit(seen, times, lines, self._stage(DELIVERIES, report))

    def deliveries(self) -> DataFrame:
        """``delivery, new_sale_times, newly_dated_lines`` of all deliveries so far."""
        parts = self.warehouse.read_parts(DELIVERIES)
        return parts.groupBy("delivery").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])

    @property
    def dim_date_times(self) -> DataFrame:
        return self.warehouse.read_parts(TIMES).drop("v")

    @property
    def dim_orders(self) -> DataFrame:
        """The fact as a full build would write it: the date key where the sale is known."""
        known = self._lines(dated=True).unionByName(self._lines(dated=False))
        lines = known.withColumn("date_uuid", F.when(F.col("dated") == 1, F.col("sale_id")))
        return conform_table(lines.drop("sale_id", "delivery", "dated"), "dim_orders")
