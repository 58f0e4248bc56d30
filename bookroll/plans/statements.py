"""Tables that are described by the statements applied to them.

A statement log lists appends of insert batches, deletes and updates of rows by
their key, and column additions, in the order of ``change_id``. What a table held
after any statement follows from the log alone, so nothing is stored for it: all
statements are worked through at once, key by key.

The statements on a key fall into stretches. A stretch ends with a delete or with
an update of the key itself; up to there, all rows appended under the key share
the updates that come after them. Rows whose key was updated go on under the new
key in the next pass. There are as many passes as a row's key was updated at most.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroll.functions.identifiers import integer_from_text
from bookroll.session import written

#: Statements that change rows; each leaves a snapshot that can be read.
ROW_CHANGES = ("append", "delete", "update")
#: Width of the ranges of ``change_id`` over which running totals are taken.
RANGE = 1 << 20


class UnknownSnapshot(LookupError):
    """No statement of this id changed rows of the table."""


def converted(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """A value in a column's type; null if it does not convert.

    Text is read as a whole number after its edge spaces are removed.
    """
    if source == target:
        return value
    if isinstance(source, T.StringType) and isinstance(target, T.IntegralType):
        return integer_from_text(value, target.simpleString())
    return value.try_cast(target)


class StatementLog:
    """The states of table ``name``, which started empty with ``schema``.

    ``changes`` is the log of one or more tables (``change_id``, ``table_name``,
    ``op``, ``batch_no``, ``match_key``, ``column_name``, ``new_value``). ``batches``
    holds ``batch_no`` and the values to insert, bound to the table by position.
    ``ops`` leaves out statements of other kinds.
    """

    def __init__(
        self, name: str, schema: T.StructType, batches: DataFrame, changes: DataFrame, key: str = "SO_SO_BHXH", ops: tuple[str, ...] | None = None
    ):
        self.name, self.base, self.batches, self.key = name, schema, batches, key
        own = changes.where(F.col("table_name") == name)
        self.changes = own.where(F.col("op").isin(*ops)) if ops else own

    @cached_property
    def _additions(self) -> list[tuple[int, T.StructField]]:
        """The first addition of each further column, in order."""
        first = self.changes.where("op = 'add_column'").groupBy("column_name").agg(F.min(F.struct("change_id", "new_value")).alias("added"))
        rows = sorted((row["added"], row["column_name"]) for row in first.collect() if row["column_name"] not in self.base.names)
        return [(added["change_id"], T.StructField(name, T._parse_datatype_string(added["new_value"] or "string"))) for added, name in rows]

    def schema(self, snapshot: int | None = None) -> T.StructType:
        """The columns at a snapshot; added ones come last."""
        return T.StructType([*self.base, *(f for at, f in self._additions if snapshot is None or at < snapshot)])

    def snapshots(self) -> DataFrame:
        """The statements that changed rows, matching or not."""
        return self.changes.where(F.col("op").isin(*ROW_CHANGES))

    def last_snapshot(self, before: int | None = None) -> int | None:
        found = self.snapshots() if before is None else self.snapshots().where(F.col("change_id") < before)
        return found.agg(F.max("change_id")).first()[0]

    def first_snapshot(self) -> int | None:
        return self.snapshots().agg(F.min("change_id")).first()[0]

    def last_before_new_column(self) -> int | None:
        """The last snapshot before the first added column; the very last without one."""
        return self.last_snapshot(self._additions[0][0] if self._additions else None)

    def _upto(self, snapshot: int | None) -> DataFrame:
        return self.changes if snapshot is None else self.changes.where(F.col("change_id") <= snapshot)

    def _appended(self, snapshot: int | None) -> DataFrame:
        """Inserted rows with ``added``, the statement that inserted them."""
        appends = self._upto(snapshot).where("op = 'append'").select("batch_no", F.col("change_id").alias("added"))
        source = [c for c in self.batches.columns if c != "batch_no"]
        values = [converted(F.col(c), self.batches.schema[c].dataType, f.dataType).alias(f.name) for c, f in zip(source, self.base)]
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.base[len(source) :]]
        return self.batches.join(appends, "batch_no").select("added", *values, *missing)

    def _matching(self, snapshot: int | None) -> DataFrame:
        """Deletes and updates that can match rows: those with a key, and of columns that were there."""
        known = F.col("column_name").isin(*self.base.names)
        for at, field in self._additions:
            known = known | ((F.col("column_name") == field.name) & (F.col("change_id") > at))
        matching = self._upto(snapshot).where(F.col("match_key").isNotNull() & ((F.col("op") == "delete") | ((F.col("op") == "update") & known)))
        moves = (F.col("op") == "update") & (F.col("column_name") == self.key)
        return matching.select(
            F.col("match_key").alias("key"), F.col("change_id").alias("at"), "column_name", "new_value", (moves | (F.col("op") == "delete")).alias("ends"), moves.alias("moves")
        )

    def _passes(self, groups: DataFrame, snapshot: int | None) -> tuple[DataFrame, DataFrame]:
        """What became of ``groups`` of rows (``first_key``, ``added``, ``rows``), and how many rows each statement met.

        Groups come back with their last ``key``, ``deleted`` and the last update
        of each other column, if any, as ``set_<i>``.
        """
        statements = self._matching(snapshot)
        columns = [f.name for f in self.schema(snapshot) if f.name != self.key]
        sets = [f"set_{i}" for i in range(len(columns))]
        update = T.StructType([T.StructField("at", T.LongType()), T.StructField("new_value", T.StringType())])
        is_group = F.col("first_key").isNotNull()
        in_order = Window.partitionBy("key").orderBy("at", is_group)
        stretch = Window.partitionBy("key", "stretch")
        before = stretch.orderBy("at", is_group).rowsBetween(Window.unboundedPreceding, -1)
        moving = not statements.where("moves").isEmpty()

        current = groups.select("first_key", "added", "rows", F.col("first_key").alias("key"), F.col("added").alias("at"), *(F.lit(None).cast(update).alias(s) for s in sets))
        finished, met = [], []
        while True:
            events = current.unionByName(statements, allowMissingColumns=True)
            ended = F.coalesce(F.sum(F.col("ends").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            events = events.withColumn("stretch", ended)
            last = {s: F.max(F.when(F.col("column_name") == c, F.struct("at", "new_value"))).over(stretch) for s, c in zip(sets, columns)}
            end = F.max(F.when(F.col("ends"), F.struct("at", "new_value", "moves"))).over(stretch)
            events = events.withColumns(
                {"end": end, "met": F.sum("rows").over(before), **{f"{s}_new": update_ for s, update_ in last.items()}}
            )
            met.append(events.where(~is_group).select(F.col("at").alias("change_id"), "met"))
            newest = [F.when(F.col(f"{s}_new.at") > F.col("at"), F.col(f"{s}_new")).otherwise(F.col(s)).alias(s) for s in sets]
            passed = events.where(is_group).select("first_key", "added", "rows", "key", "end", *newest)
            if not moving:
                finished.append(passed)
                break
            passed = written(passed, "statement-pass")
            finished.append(passed.where("end is null or not end.moves"))
            moved = passed.where("end.moves")
            if moved.isEmpty():
                break
            current = moved.select("first_key", "added", "rows", F.col("end.new_value").alias("key"), F.col("end.at").alias("at"), *sets)
        outcomes = reduce(DataFrame.unionByName, finished).withColumn("deleted", F.col("end").isNotNull()).drop("end", "rows")
        return outcomes, reduce(DataFrame.union, met)

    def rows(self, snapshot: int | None = None) -> DataFrame:
        """The table's rows after statement ``snapshot``, or after all; repeated rows stay."""
        if snapshot is not None and self.snapshots().where(F.col("change_id") == snapshot).isEmpty():
            raise UnknownSnapshot(f"{self.name} has no snapshot {snapshot}")
        appended = self._appended(snapshot)
        named = self._matching(snapshot).select(F.col("key").alias("first_key")).distinct()
        groups = appended.groupBy(F.col(self.key).alias("first_key"), "added").agg(F.count("*").alias("rows")).join(named, "first_key", "left_semi")
        outcomes, _ = self._passes(groups, snapshot)
        outcomes = outcomes.withColumnRenamed("added", "appended_by")
        found = appended.join(outcomes, (F.col(self.key) == F.col("first_key")) & (F.col("added") == F.col("appended_by")), "left")
        schema = self.schema(snapshot)
        place = {name: i for i, name in enumerate(f.name for f in schema if f.name != self.key)}

        def value(field: T.StructField) -> Column:
            if field.name == self.key:
                return F.when(F.col("first_key").isNotNull(), F.col("key")).otherwise(F.col(self.key)).alias(field.name)
            update = F.col(f"set_{place[field.name]}")
            inserted = F.col(field.name) if field.name in self.base.names else F.lit(None).cast(field.dataType)
            return F.when(update.isNotNull(), converted(update["new_value"], T.StringType(), field.dataType)).otherwise(inserted).alias(field.name)

        return found.where("deleted is null or not deleted").select(*map(value, schema))

    def history(self) -> DataFrame:
        """One row for each snapshot with the rows that it added and removed, and all rows after it.

        The log holds no times: ``committed_at`` is the time of this query, rising by
        a microsecond from statement to statement.
        """
        appended = self._appended(None).groupBy(F.col(self.key).alias("first_key"), "added").agg(F.count("*").alias("rows"))
        _, met = self._passes(appended.where("first_key is not null"), None)
        matched = met.groupBy("change_id").agg(F.sum("met").alias("matched"))
        inserted = appended.groupBy(F.col("added").alias("change_id")).agg(F.sum("rows").alias("inserted"))
        counted = self.snapshots().join(matched, "change_id", "left").join(inserted, "change_id", "left")
        added = F.when(F.col("op") == "append", F.col("inserted")).when(F.col("op") == "update", F.col("matched"))
        removed = F.when(F.col("op") != "append", F.col("matched"))
        operation = F.when(F.col("op") == "update", "overwrite").otherwise(F.col("op"))
        sized = counted.select(
            F.col("change_id").alias("snapshot_id"),
            F.lit(self.name).alias("table_name"),
            operation.alias("operation"),
            F.coalesce(added, F.lit(0)).cast("long").alias("added_rows"),
            F.coalesce(removed, F.lit(0)).cast("long").alias("removed_rows"),
            F.floor(F.col("change_id") / RANGE).alias("range"),
        )
        growth = F.col("added_rows") - F.col("removed_rows")
        ranges = sized.groupBy("table_name", "range").agg(F.sum(growth).alias("growth"), F.count("*").alias("statements"))
        earlier = Window.partitionBy("table_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        carried = ranges.select("range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("growth", "statements")))
        within = Window.partitionBy("range").orderBy("snapshot_id")
        place = F.col("earlier_statements") + F.row_number().over(within)
        return sized.join(carried, "range").select(
            *sized.columns[:5],
            (F.col("earlier_growth") + F.sum(growth).over(within)).alias("total_rows"),
            F.timestamp_micros(F.unix_micros(F.current_timestamp()) + place).alias("committed_at"),
        )


def merge_batches(
    schema: T.StructType, batches: DataFrame, merges: DataFrame, key: str = "SO_SO_BHXH"
) -> tuple[DataFrame, DataFrame]:
    """The rows after merging batches by key, and the rejected ones with their ``change_id``.

    ``merges`` (``change_id``, ``batch_no``) are applied in the order of their ids:
    rows of known keys are replaced, others inserted. Equal rows of a batch count as
    one. Rejected are rows without key, and all rows of a key with different rows in
    one batch. Leave out later merges to read an earlier state.
    """
    arrived = StatementLog("", schema, batches, merges.select("change_id", "batch_no", F.lit("").alias("table_name"), F.lit("append").alias("op")), key)
    rows = arrived._appended(None).withColumnRenamed("added", "change_id").distinct()
    per_key = rows.groupBy("change_id", key).agg(F.count("*").alias("different"), F.first(F.struct(*schema.names)).alias("row"))
    accepted = per_key.where((F.col("different") == 1) & F.col(key).isNotNull())
    newest = accepted.groupBy(key).agg(F.max_by("row", "change_id").alias("row")).select("row.*")
    return newest, rows.join(accepted, ["change_id", key], "left_anti").select("change_id", *schema.names)
