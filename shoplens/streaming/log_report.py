"""A daily report over all logs of the shop, corrected as log files arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shoplens.operators.windows import DAY, floor_div
from shoplens.sources import lines
from shoplens.streaming.daily_items import of_days, some_days
from shoplens.streaming.microbatch import StateTables

#: The last second of the year 9999; days are reported from 1970 on.
LAST_SECOND = 253402300799
KINDS = {lines.TEXT: StringType(), lines.LONG: LongType(), lines.INT: IntegerType()}
LINE = StructType([StructField("log", StringType()), StructField("file_seq", LongType()), StructField("line_no", LongType()),
                   StructField("line", StringType()), StructField("bad_reason", StringType())])


def _typed_schema(layout: lines.Layout) -> StructType:
    return StructType([StructField("file_seq", LongType()), StructField("line_no", LongType())]
                      + [StructField(name, KINDS[kind]) for name, kind in layout.fields]
                      + [StructField("day_no", IntegerType())])


def _of_value(column: str, measures: dict[str, str]) -> Column:
    """The measure that a row counts for, by the value of ``column``."""
    return reduce(lambda found, m: F.when(F.col(column) == m[1], m[0]).otherwise(found), measures.items(),
                  F.lit(None).cast("string"))


#: By log: what a line counts for, and whose distinct number is reported as well or instead.
COUNTED = {
    "user_behavior": (lambda: _of_value("behavior", {"views": "pv", "purchases": "buy"}), "user_id"),
    "ad_clicks": (lambda: F.lit("ad_clicks"), None),
    "logins": (lambda: _of_value("login_state", {"failed_logins": "fail"}), None),
    "orders": (lambda: _of_value("event_type", {"orders": "create", "paid_orders": "pay"}), "order_id"),
    "receipts": (lambda: F.lit("receipts"), None),
}


class ShopReport:
    """Typed tables of all logs, a quarantine, and one row of figures per UTC day.

    A run adds its good lines to a table per log, in folders by day, and its bad ones to the quarantine. It then
    counts the days that have new lines again, from the folders of these days alone, and writes their rows anew; all
    other days stay as they are. A repeated run replaces what its first attempt wrote.
    """

    name = "report"
    TABLE = StructType([StructField(c, LongType()) for c in (
        "views", "visitors", "purchases", "ad_clicks", "failed_logins", "orders", "paid_orders", "receipts")]
        + [StructField("day_no", IntegerType())])

    def __init__(self, tables: StateTables):
        self.tables = tables

    def process(self, judged: DataFrame, batch_id: int) -> None:
        """Load lines with ``log, file_seq, line_no, line, bad_reason``."""
        self.tables.emit("lines", batch_id, judged.select(*LINE.names), parts="log")
        stored = self.tables.output("lines", LINE).where(F.col("batch_id") == batch_id)
        self.tables.emit("quarantine", batch_id, lines.bad(stored, tuple(LINE.names)))
        for log, layout in lines.LAYOUTS.items():
            time = F.col(layout.fields[-1][0])
            day = F.when(time.between(0, LAST_SECOND), floor_div(time, DAY)).cast("int")
            parsed = lines.parse_csv(stored.where(F.col("log") == log), layout, keep=("file_seq", "line_no"))
            typed = lines.good(parsed.withColumn("day_no", day), _typed_schema(layout).names)
            self.tables.emit(log, batch_id, typed, parts="day_no")

        new = self._all_logs(lambda log: self._typed(log).where(F.col("batch_id") == batch_id).select("day_no"))
        new = new.where("day_no is not null")
        days = some_days(new)
        if days:
            counted = self._all_logs(lambda log: self._counted(log, of_days(
                self._typed(log).where(F.col("batch_id") <= batch_id), days, new)))
            self.tables.emit(self.name, batch_id, self._figures(counted), parts="day_no")

    def _typed(self, log: str) -> DataFrame:
        return self.tables.output(log, _typed_schema(lines.LAYOUTS[log]))

    @staticmethod
    def _all_logs(rows_of) -> DataFrame:
        return reduce(DataFrame.unionByName, [rows_of(log) for log in lines.LAYOUTS])

    @staticmethod
    def _counted(log: str, typed: DataFrame) -> DataFrame:
        measure, who = COUNTED[log]
        return typed.select("day_no", measure().alias("measure"), (F.col(who) if who else F.lit(None).cast("long")).alias("who"))

    def _figures(self, counted: DataFrame) -> DataFrame:
        # Added up per user or order first, so that distinct ones are counted without gathering them.
        each = counted.groupBy("day_no", "measure", "who").agg(F.count("*").alias("n"))

        def total(measure: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col("n"))), F.lit(0)).alias(measure)

        def distinct(measure: str, name: str) -> Column:
            return F.count_if(F.coalesce(F.col("measure") == measure, F.lit(False))).alias(name)

        return each.groupBy("day_no").agg(
            total("views"), distinct("views", "visitors"), total("purchases"), total("ad_clicks"), total("failed_logins"),
            distinct("orders", "orders"), distinct("paid_orders", "paid_orders"), total("receipts"))

    def result(self) -> DataFrame:
        """The report as the last run left it."""
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no")).alias("day")
        return self.tables.newest(self.tables.output(self.name, self.TABLE), "day_no").select(day, *self.TABLE.names[:-1])
