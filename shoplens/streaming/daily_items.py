"""A table of each item's daily figures, kept current from the behaviour stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplens.functions.columns import seconds_to_ts
from shoplens.operators.windows import DAY, floor_div
from shoplens.streaming.microbatch import StateTables

#: The column that counts each behaviour.
COUNTED = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
#: Days that a batch looks up by name; with more it reads the whole table.
NAMED_DAYS = 1000


def some_days(rows: DataFrame) -> list[int]:
    """The days (``day_no``) of ``rows``, or one more than ``NAMED_DAYS`` of them."""
    return [r.day_no for r in rows.select("day_no").distinct().limit(NAMED_DAYS + 1).collect()]


def of_days(stored: DataFrame, days: list[int], rows: DataFrame) -> DataFrame:
    """What a table in folders by ``day_no`` holds of the days of ``rows``, which ``some_days`` has found."""
    if len(days) <= NAMED_DAYS:
        return stored.where(F.col("day_no").isin(days))
    return stored.join(rows.select("day_no").distinct(), "day_no", "left_semi")


class DailyItemStats:
    """Views, visitors, carts, favourites and purchases of each item and UTC day.

    No row is late: one that belongs to an earlier day corrects that day. A batch writes the days it
    touches anew and leaves the files of all others alone. Which users have viewed an item on a day is
    state that is only added to, in a folder per day; a view counts a visitor if the user isn't there
    yet. As a batch reads what earlier ones wrote and replaces its own, repeating it changes nothing.
    """

    name = "daily_items"
    KEY = ["day_no", "item_id"]
    TABLE = StructType([StructField("item_id", LongType())]
                       + [StructField(c, LongType()) for c in (*COUNTED, "visitors")] + [StructField("day_no", IntegerType())])
    SEEN = StructType([StructField("item_id", LongType()), StructField("user_id", LongType()),
                       StructField("day_no", IntegerType())])

    def __init__(self, tables: StateTables):
        self.tables = tables

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("behavior").isin(*COUNTED.values()) & seconds_to_ts("epoch_s").isNotNull()).select(
            floor_div("epoch_s", DAY).cast("int").alias("day_no"), "item_id", "user_id", "behavior").persist()
        days = some_days(rows)

        def touched(name: str, schema: StructType) -> DataFrame:
            return of_days(self.tables.earlier(name, batch_id, schema), days, rows)

        visitor = [*self.KEY, "user_id"]
        fresh = rows.where("behavior = 'pv'").select(*visitor).distinct().join(
            touched("seen", self.SEEN), visitor, "left_anti").persist()
        self.tables.emit("seen", batch_id, fresh, parts="day_no")
        counts = rows.groupBy(*self.KEY).agg(*[F.count_if(F.col("behavior") == b).alias(c) for c, b in COUNTED.items()])
        visitors = fresh.groupBy(*self.KEY).agg(F.count("*").alias("visitors"))
        parts = self.tables.newest(touched(self.name, self.TABLE), "day_no").unionByName(
            counts, allowMissingColumns=True).unionByName(visitors, allowMissingColumns=True)
        now = parts.groupBy(*self.KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*COUNTED, "visitors")])
        self.tables.emit(self.name, batch_id, now, parts="day_no")
        fresh.unpersist()
        rows.unpersist()

    def result(self) -> DataFrame:
        """The table as the last batch left it."""
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no")).alias("day")
        return self.tables.newest(self.tables.output(self.name, self.TABLE), "day_no").select(
            "item_id", day, "views", "visitors", "carts", "favs", "buys")
