"""The market store: partitioned Parquet tables in a Spark catalog database.

Layout
    ``bars``            partitioned by ``interval, exchange, symbol, part``
    ``ticks``           partitioned by ``exchange, symbol, part``
    ``bar_overview``    one row per bar series: priced count, first and last time
    ``tick_overview``   the same per tick series
    ``bar_quarantine``, ``tick_quarantine``  rows of rejected feed batches
    ``bar_waiting``, ``tick_waiting``        micro-batches of streams, until they are saved

Every series has partitions of its own, so loads, counts and deletes
read or drop whole partitions.  Part 0 is open: saves append to it.  Compaction
moves its rows into full files, each a part that is not rewritten again.  Rows are
time-sorted inside each file.  A delete drops partitions; compaction and re-zoning
replace partitions from a checked staging copy, and the overview and the quarantine are
replaced by a new version, which readers see only once it is complete.

There is no multi-statement transaction, so a save writes data first and the
overview second.  It adds what it stored to the counts, without reading what was
there before.  A mark on the overview tells while data may be ahead of it: after a
stopped save no count is trusted, and each series is counted from its data when
it is touched next.  Rerunning an interrupted save stores nothing twice.  One
writer per store at a time.

A save costs some fifteen small Spark jobs, however few its rows.  A micro-batch of a
stream is therefore only written down as it came, in one job, and many are
saved together, in their order of arrival.  Readers see no difference: the stored
rows, the overview and the quarantine are always given as if all of them were saved.
Every other change of the store saves them first.

The tables are managed by the session catalog.  A session that does not know
them, for one with Spark's default in-memory catalog or over a copied folder,
registers them from the store's folder (see :mod:`quoteloom.tables`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.time import DEFAULT_DB_TZ, rezone
from quoteloom.operators.ingest import (
    accept_batches,
    check_batches,
    flag_bad_rows,
    normalize,
    quarantined,
    release_report,
    repair_keys,
    resolve_first_writes,
    touched_ranges,
)
from quoteloom.operators.overview import (
    add_to_overview,
    count_priced,
    extend_overview,
    rebuild_overview,
    upsert_overview,
)
from quoteloom.operators.series import localize, restrict_to_series, sql_text, time_ranks
from quoteloom.schema import BAR, TICK, Kind
from quoteloom.session import list_folders_in_few_tasks, new_path, pin
from quoteloom.streaming.minutes import keep_minute_state
from quoteloom.tables import StoreTables

# Partition specs per ALTER TABLE ... DROP PARTITION statement.
_DROP_CHUNK = 200
# Changes of an overview that are kept as such before they are folded into a new version.
FOLD_EVERY = 32
# Small files that one task of a save writes, and the rows below which a save counts as small.
_FILES_PER_TASK = 8
_SMALL_SAVE = 1_000_000
# Part numbers that each compaction has for the full files of a series.
_PARTS = 1_000_000


def _ddl_columns(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


@dataclass
class SaveResult:
    """A save decided but not yet committed.

    ``rows``: normalized rows of accepted batches with ``batch_id`` and
    ``stored``.  It is lazy and describes the store as it is now, so it is
    only meaningful until :meth:`MarketStore.commit` appends.  ``accepted``:
    the same rows without the decision, stable across the commit.
    ``checked``: every feed row with ``problem``, ``bad`` and ``accepted``.
    """

    rows: DataFrame
    accepted: DataFrame
    checked: DataFrame


class Arrival(NamedTuple):
    """A micro-batch written down for a later save: its place in the order of arrival, its stream and
    number there, and whether (1 or 0) minute bars are kept of the rows it stores."""

    arrival: int
    stream: str
    epoch: int
    minutes: int

    @property
    def key(self) -> str:
        """Its partition.  One folder each, as a micro-batch takes little longer to write than its folders."""
        return f"{self.arrival}.{self.epoch}.{self.minutes}.{self.stream}"

    @classmethod
    def of(cls, key: str) -> "Arrival":
        arrival, epoch, minutes, stream = key.split(".", 3)
        return cls(int(arrival), stream, int(epoch), int(minutes))


class MarketStore:
    """Bars and ticks of many series, saved first-write-wins.

    ``db_tz`` is the zone whose wall-clock time a new store keeps.  It is a
    property of each stored table, so a store that is opened again goes on in
    its own zone.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, db_tz: str = DEFAULT_DB_TZ):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.db_tz = db_tz
        list_folders_in_few_tasks(spark)
        self.tables = StoreTables(spark, database, location)
        self.create_tables()

    @classmethod
    def scratch(cls, spark: SparkSession, db_tz: str = DEFAULT_DB_TZ) -> "MarketStore":
        """A new, empty store in the session's shared work folder."""
        name = f"quoteloom_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, new_path(spark, "store"), db_tz)

    # -- tables ---------------------------------------------------------

    def table(self, kind: Kind) -> str:
        return f"`{self.database}`.`{kind.name}s`"

    def overview_table(self, kind: Kind) -> str:
        return f"`{self.database}`.`{kind.name}_overview`"

    def quarantine_table(self, kind: Kind) -> str:
        return f"`{self.database}`.`{kind.name}_quarantine`"

    def waiting_table(self, kind: Kind) -> str:
        return f"`{self.database}`.`{kind.name}_waiting`"

    def create_tables(self) -> None:
        """Create the eight tables when missing."""
        tables = {}
        for kind in (BAR, TICK):
            tables[f"{kind.name}s"] = (self._definition(kind), {"db_tz": self.db_tz})
            tables[f"{kind.name}_overview"] = (
                f"({_ddl_columns(kind.overview_schema.fields)}, `exact` BOOLEAN, `version` STRING, `change` INT) "
                "USING parquet PARTITIONED BY (`version`, `change`) OPTIONS ('partitionOverwriteMode' = 'dynamic')",
                {"version": "first", "db_tz": self.db_tz},
            )
            tables[f"{kind.name}_quarantine"] = (
                f"({_ddl_columns(kind.feed_schema.fields)}, `bad` BOOLEAN, `version` STRING) "
                "USING parquet PARTITIONED BY (`version`)",
                {"version": "first"},
            )
            tables[f"{kind.name}_waiting"] = (
                f"({_ddl_columns(kind.feed_schema.fields)}, `bad` BOOLEAN, "
                "`key` STRING) USING parquet PARTITIONED BY (`key`) "
                "OPTIONS ('partitionOverwriteMode' = 'dynamic', 'mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'false')",
                {"saved": "0"},
            )
        self.tables.create(tables)
        for kind in (BAR, TICK):
            self._finish_move(kind)
        if self.tables.reopened:  # a save may have been stopped, which only the catalog knew
            for kind in (BAR, TICK):
                self._mark(kind, "yes")

    @staticmethod
    def _definition(kind: Kind) -> str:
        parts = ", ".join(f"`{c}`" for c in kind.partition_cols)
        return (
            f"({_ddl_columns(kind.schema.fields)}, `part` BIGINT) USING parquet PARTITIONED BY ({parts}, `part`) "
            "OPTIONS ('partitionOverwriteMode' = 'dynamic')"
        )

    def _properties(self, table: str) -> dict[str, str]:
        return self.tables.properties(table.split(".")[-1].strip("`"))

    def _set_properties(self, table: str, **values: str) -> None:
        self.tables.set_properties(table.split(".")[-1].strip("`"), **values)

    def zone(self, kind: Kind) -> str:
        """The zone whose wall-clock time the stored rows of ``kind`` show."""
        return self._properties(self.table(kind)).get("db_tz", self.db_tz)

    def read(self, name: str) -> DataFrame:
        """Current contents of a store table.

        Writes may come from another session (a streaming micro-batch runs in
        a clone of the session), so the cached file listing is refreshed first.
        """
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def data(self, kind: Kind) -> DataFrame:
        """Stored rows of ``kind``, columns in logical order."""
        stored, waiting = self._saved(kind), self._waiting(kind)
        return stored.unionByName(waiting.rows.where("stored").select(*kind.column_names)) if waiting else stored

    def _saved(self, kind: Kind) -> DataFrame:
        return self.read(self.table(kind)).select(*kind.column_names)

    def _version(self, table: str) -> str:
        return self._properties(table)["version"]

    def _current(self, table: str) -> DataFrame:
        """The current version of a table that is replaced as a whole."""
        return self.read(table).where(F.col("version") == self._version(table)).drop("version")

    def overview(self, kind: Kind) -> DataFrame:
        kept, waiting = self._counted(kind).select(*kind.overview_columns), self._waiting(kind)
        if not waiting:
            return kept
        ranges = touched_ranges(waiting.accepted, kind)
        recount = count_priced(restrict_to_series(self.data(kind), ranges, list(kind.series)), kind)
        return upsert_overview(kept, extend_overview(kept, ranges, recount, kind), kind)

    def _counted(self, kind: Kind) -> DataFrame:
        """The overview, with ``exact``: whether a count is known to match the stored rows."""
        latest = F.max_by(F.struct("count", "start", "end", "exact"), "change").alias("_row")
        return self._current(self.overview_table(kind)).groupBy(*kind.series).agg(latest).select(*kind.series, "_row.*")

    def quarantine(self, kind: Kind) -> DataFrame:
        held, waiting = self._current(self.quarantine_table(kind)), self._waiting(kind)
        return held.unionByName(self._not_held(kind, quarantined(waiting.checked, kind))) if waiting else held

    # -- writes -----------------------------------------------------------

    def _write_layout(self, rows: DataFrame, kind: Kind, tasks: int | None = None) -> DataFrame:
        """Rows arranged for a partitioned write: time-sorted within each series.

        Range partitioning on (series, datetime) spreads one busy series over
        many tasks and files instead of one, and keeps each file time-sorted.
        Series lie in the order of their hashes.  In the order of their names all those of
        an interval with few rows, such as daily bars, would be one task's files.
        Without ``tasks`` Spark picks their number by the size of the rows.
        """
        parts = [*kind.partition_cols, "part"]
        order = [F.xxhash64(*parts), *parts, "datetime"]
        by = order if tasks is None else [tasks, *order]
        return rows.repartitionByRange(*by).sortWithinPartitions(*parts, "datetime")

    def _most_tasks(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def append(self, kind: Kind, rows: DataFrame, tasks: int | None = None) -> None:
        """Append rows in store form, one partition per series, unchecked; the overview stays as it is."""
        self._mark(kind, "yes")
        self._write_layout(rows.withColumn("part", F.lit(0)), kind, tasks).select(*kind.table_columns).write.insertInto(self.table(kind))

    def _mark(self, kind: Kind, ahead: str) -> None:
        """Note whether stored rows may be ahead of the overview's counts."""
        self.tables.set_properties(f"{kind.name}_overview", lasting=False, data_ahead=ahead)

    def _distrust(self, kind: Kind) -> None:
        """After a stopped save, or rows that were appended unchecked, no count is exact."""
        if self._properties(self.overview_table(kind)).get("data_ahead"):
            self.replace_overview(kind, self._counted(kind).drop("exact"))

    def _partitions(self, table: str) -> list[dict[str, str]]:
        listed = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        return [{c: unquote(v) for c, v in (part.split("=", 1) for part in row[0].split("/"))} for row in listed]

    def _replace(self, table: str, rows: DataFrame, **properties: str) -> None:
        """Write ``rows`` as a new version, then switch to it and set ``properties`` in one step.

        A stop before the switch leaves the old version in force.  The version
        before the new one stays for reads under way; all others are dropped.
        """
        old, new = self._version(table), uuid.uuid4().hex
        columns = [F.lit(new).alias(c) if c == "version" else F.col(c) for c in self.spark.table(table).columns]
        rows.select(*columns).write.insertInto(table)
        self._set_properties(table, version=new, **properties)
        for part in self._partitions(table):
            if part["version"] not in (old, new):
                self._drop(table, [part])

    def replace_overview(self, kind: Kind, overview: DataFrame, **properties: str) -> None:
        """Replace the whole overview; counts are taken as exact only where a column ``exact`` says so."""
        exact = F.col("exact") if "exact" in overview.columns else F.lit(False)
        rows = overview.select(*kind.overview_columns, exact.alias("exact"), F.lit(0).alias("change"))
        self._replace(self.overview_table(kind), rows, **properties)

    def _change_overview(self, kind: Kind, changed: DataFrame) -> None:
        """Put ``changed`` rows in place of their series' rows; only they are written.

        Now and then all changes are folded into a new version.
        """
        table = self.overview_table(kind)
        version = self._version(table)
        number = 1 + max((int(p["change"]) for p in self._partitions(table) if p["version"] == version), default=0)
        added = [F.lit(True).alias("exact"), F.lit(version).alias("version"), F.lit(number).alias("change")]
        changed.select(*kind.overview_columns, *added).coalesce(1).write.insertInto(table, overwrite=True)
        if number >= FOLD_EVERY:
            self.replace_overview(kind, self._counted(kind))

    def put_quarantine(self, kind: Kind, checked: DataFrame) -> None:
        """Append the rows of rejected batches that the quarantine does not hold yet.

        A rerun adds nothing, while other rows that come under a known
        ``batch_id`` are kept: rows are told apart by all their values, and of
        equal ones as many are held as the largest delivery had.
        """
        rows = quarantined(checked, kind)
        if rows.isEmpty():
            return
        version = F.lit(self._version(self.quarantine_table(kind)))
        self._not_held(kind, rows).select("*", version).write.insertInto(self.quarantine_table(kind))

    def _not_held(self, kind: Kind, rejected: DataFrame) -> DataFrame:
        """Rejected rows that the quarantine table does not hold."""
        row = F.xxhash64(*kind.feed_schema.fieldNames()).alias("_row")
        known = self._current(self.quarantine_table(kind)).groupBy("batch_id", row).agg(F.count(F.lit(1)).alias("_known"))
        nth = F.row_number().over(Window.partitionBy("batch_id", "_row").orderBy("_row"))
        return (
            rejected.select("*", row).withColumn("_nth", nth).join(known, ["batch_id", "_row"], "left")
            .where(F.col("_nth") > F.coalesce("_known", F.lit(0)))
            .select(*kind.feed_schema.fieldNames(), "bad")
        )

    def release_quarantine(self, kind: Kind, exchange_codes, interval_codes=None) -> DataFrame:
        """Repair the quarantined batches, save those that now pass, and report what became of each.

        Released batches leave the quarantine after they are saved, so a rerun
        after a stop finds them stored and only removes them.
        """
        self._settle(kind)
        columns = kind.feed_schema.fieldNames()
        held = self.quarantine(kind)
        repaired = repair_keys(held.withColumnRenamed("bad", "was_bad"), exchange_codes)
        checked = pin(check_batches(repaired, kind, exchange_codes, interval_codes))
        result = self.resolve_feed(kind, checked.where("accepted").select(*columns), exchange_codes, interval_codes)
        report = pin(release_report(checked, result.rows, kind))
        self.commit(kind, result)
        self._replace(self.quarantine_table(kind), held.join(report.where("NOT released"), "batch_id", "left_semi").select(*columns, "bad"))
        return report

    # -- saving -------------------------------------------------------------

    def save_rows(self, kind: Kind, rows: DataFrame) -> None:
        """First-write-wins save of normalized rows (``batch_id`` plus store columns)."""
        self._settle(kind)
        resolved = resolve_first_writes(rows, self._saved(kind), kind, prune=True)
        self.commit(kind, SaveResult(rows=resolved, accepted=rows, checked=rows))

    def save(self, kind: Kind, rows: DataFrame) -> None:
        """Save rows in store form as one batch."""
        self.save_rows(kind, rows.select(F.lit(0).cast("long").alias("batch_id"), *kind.column_names))

    def resolve_feed(
        self,
        kind: Kind,
        feed: DataFrame,
        exchange_codes,
        interval_codes=None,
    ) -> SaveResult:
        """Check and quarantine feed batches, then decide which rows a save stores.

        Nothing is appended yet.  The checked feed is persisted because the
        quarantine, the decision and the overview all read it; a lost block
        is recomputed from the feed.  Allow-lists may be DataFrames or lists.
        """
        self._settle(kind)
        checked = check_batches(feed, kind, exchange_codes, interval_codes).persist(StorageLevel.MEMORY_AND_DISK)
        self.put_quarantine(kind, checked)
        accepted = normalize(checked, kind, self.zone(kind))
        rows = resolve_first_writes(accepted, self._saved(kind), kind, prune=True)
        return SaveResult(rows=rows, accepted=accepted, checked=checked)

    def commit(self, kind: Kind, result: SaveResult) -> None:
        """Append the rows ``result`` marks as stored, then add them to the overview.

        The stored rows are fixed before any file is written, as the decision
        reads the store.  Only series without an exact count are counted from
        their data.
        """
        self._distrust(kind)
        new = pin(result.rows.where("stored").select(*kind.column_names))
        series = list(kind.series)
        added, listed = localize(new.groupBy(*series).agg(F.count(kind.priced).alias("count"), F.count(F.lit(1)).alias("_rows")))
        self.append(kind, new, self._save_tasks(listed))
        ranges, _ = localize(touched_ranges(result.accepted, kind))
        old, _ = localize(self._counted(kind).join(ranges.select(*series), series, "left_semi"))
        unsure, listed = localize(ranges.select(*series).join(old.where("exact"), series, "left_anti"))
        recount = count_priced(restrict_to_series(self._saved(kind), unsure, series, listed), kind)
        self._change_overview(kind, add_to_overview(old, ranges, added.drop("_rows"), recount, kind))
        self._mark(kind, "")
        result.checked.unpersist()

    def _save_tasks(self, added: list | None) -> int | None:
        """Tasks that write rows of many series; None leaves it to Spark.

        Spark goes by size and would have a few tasks write the small files of all series.
        ``added`` has the ``_rows`` of each series, or is None if they are too many to list.
        """
        most = self._most_tasks()
        if added is None or len(added) >= most * _FILES_PER_TASK:
            return most
        if sum(r["_rows"] for r in added) > _SMALL_SAVE:
            return None
        return max(1, len(added) // _FILES_PER_TASK)

    def _load_tasks(self, kind: Kind, rows: DataFrame) -> int | None:
        """As :meth:`_save_tasks`, for rows whose series are not counted yet."""
        return self._save_tasks(localize(rows.groupBy(*kind.series).agg(F.count(F.lit(1)).alias("_rows")))[1])

    def save_feed(
        self,
        kind: Kind,
        feed: DataFrame,
        exchange_codes,
        interval_codes=None,
    ) -> None:
        """Check, quarantine, normalize and save raw feed batches in ascending ``batch_id``."""
        self.commit(kind, self.resolve_feed(kind, feed, exchange_codes, interval_codes))

    # -- micro-batches --------------------------------------------------------

    def take(self, kind: Kind, batch: DataFrame, stream: str, epoch: int, exchange_codes, interval_codes=None,
             minutes: bool = False, after: int | None = None) -> int:
        """Write down a micro-batch of raw feed rows, to be saved with others by :meth:`save_waiting`.

        One that comes again takes the place of its first attempt, or is left alone if it is saved already.
        Returns the last number in the order of arrival.  Whoever has just written down the one before
        may give what that returned as ``after``, which spares a look at what is there.
        """
        again = after is None  # only then may a stopped attempt have left files
        if again:
            arrivals, saved = self._arrivals(kind)
            known = [a.arrival for a in arrivals if (a.stream, a.epoch) == (stream, epoch)]
            if known and known[0] <= saved:
                return max(a.arrival for a in arrivals)
            after = max([saved, *(a.arrival for a in arrivals)])
            number = known[0] if known else after + 1
        else:
            number = after + 1
        key = F.lit(Arrival(number, stream, epoch, int(minutes)).key).alias("key")
        flagged = flag_bad_rows(batch, kind, exchange_codes, interval_codes)
        flagged.select(*kind.feed_schema.fieldNames(), "bad", key).write.insertInto(self.waiting_table(kind), overwrite=again)
        return max(number, after)

    def _arrivals(self, kind: Kind) -> tuple[list[Arrival], int]:
        """The micro-batches written down, and the number up to which they are saved."""
        listed = [Arrival.of(p["key"]) for p in self._partitions(self.waiting_table(kind))]
        return listed, int(self._properties(self.waiting_table(kind))["saved"]) if listed else 0

    def waiting(self, kind: Kind) -> list[Arrival]:
        """Micro-batches that are not saved yet, in their order of arrival."""
        arrivals, saved = self._arrivals(kind)
        return sorted(a for a in arrivals if a.arrival > saved)

    def _waiting(self, kind: Kind) -> SaveResult | None:
        """What saving the waiting micro-batches stores; None if there are none.

        Batches follow each other by arrival, then by ``batch_id``.
        """
        arrivals = self.waiting(kind)
        if not arrivals:
            return None
        rows = self.read(self.waiting_table(kind)).withColumn("arrival", F.substring_index("key", ".", 1).cast("long")).where(F.col("arrival").between(arrivals[0].arrival, arrivals[-1].arrival))
        checked = accept_batches(rows.withColumn("_batch", F.concat("arrival", F.lit(":"), "batch_id")), "_batch")
        accepted = normalize(checked.withColumn("batch_id", F.struct("arrival", "batch_id")), kind, self.zone(kind))
        return SaveResult(rows=resolve_first_writes(accepted, self._saved(kind), kind, prune=True), accepted=accepted, checked=checked)

    def waiting_rows(self, kind: Kind) -> DataFrame:
        """Rows that saving the waiting micro-batches will store, known by ``batch_id.arrival``."""
        return self._waiting(kind).rows.where("stored")

    def save_waiting(self, kind: Kind) -> None:
        """Save all waiting micro-batches.

        After a stop on the way they still wait, and saving them again stores nothing twice.
        Their files stay until the next such save, for reads under way.
        """
        arrivals, result = self.waiting(kind), self._waiting(kind)
        if not result:
            return
        self.put_quarantine(kind, result.checked)
        keep_minute_state(self, result.rows.where("stored"), [a for a in arrivals if a.minutes])
        self.commit(kind, result)
        self.tables.set_properties(f"{kind.name}_waiting", saved=str(arrivals[-1].arrival))
        before = [p for p in self._partitions(self.waiting_table(kind)) if Arrival.of(p["key"]).arrival < arrivals[0].arrival]
        self._drop(self.waiting_table(kind), before)

    def _settle(self, kind: Kind) -> None:
        """Finish what earlier calls have left to do, before the store is changed."""
        self._finish_move(kind)
        self.save_waiting(kind)

    def seed(self, kind: Kind, rows: DataFrame, overview: DataFrame | None = None) -> None:
        """Load an existing store's state as it is: rows appended unchecked,
        the overview persisted unchanged (stale or orphan rows included)."""
        self._settle(kind)
        self.append(kind, rows, self._load_tasks(kind, rows))
        if overview is not None:
            self.replace_overview(kind, overview)
            self._mark(kind, "")

    def rebuild_overview(self, kind: Kind) -> None:
        """Replace the overview with one computed from the stored rows."""
        self._settle(kind)
        self.replace_overview(kind, rebuild_overview(self.data(kind), kind).withColumn("exact", F.lit(True)))
        self._mark(kind, "")

    def correct_series(self, kind: Kind, series: DataFrame, feed: DataFrame,
                       exchange_codes, interval_codes=None) -> None:
        """Drop the given series, then save the feed, so that its values for those series now win."""
        self.drop_series(kind, series)
        self.save_feed(kind, feed, exchange_codes, interval_codes)

    def import_rows(self, kind: Kind, rows: DataFrame) -> None:
        """Bulk-load rows already in store form and compute their series' overview rows.

        Rows are saved as one batch, so same-key rows are all kept; a second
        import of the same rows adds nothing.  Into an empty table every row
        is new, so the key check (two shuffles of the rows) is skipped.
        """
        self._settle(kind)
        self._distrust(kind)
        tasks = None
        if self.data(kind).isEmpty():
            new_rows, tasks = rows.select(*kind.column_names), self._load_tasks(kind, rows)
        else:
            batch = rows.select(F.lit(0).cast("long").alias("batch_id"), *kind.column_names)
            new_rows = (
                resolve_first_writes(batch, self.data(kind), kind, prune=True)
                .where("stored").select(*kind.column_names)
            )
        self.append(kind, new_rows, tasks)
        series = rows.select(*kind.series).distinct()
        self._change_overview(kind, rebuild_overview(restrict_to_series(self.data(kind), series, list(kind.series)), kind))
        self._mark(kind, "")

    # -- deleting ---------------------------------------------------------------

    def drop_series(self, kind: Kind, series: DataFrame) -> None:
        """Drop the overview rows of the given series, then their partitions."""
        self._settle(kind)
        cols = list(kind.series)
        wanted = series.select(*cols).distinct()
        self.replace_overview(kind, self._counted(kind).join(wanted, cols, "left_anti"))
        named = {tuple(row) for row in wanted.select(*kind.partition_cols).toLocalIterator()}
        stored = self._partitions(self.table(kind))
        self._drop(self.table(kind), [p for p in stored if tuple(p[c] for c in kind.partition_cols) in named])

    def _drop(self, table: str, partitions: list[dict[str, str]]) -> None:
        specs = ["PARTITION (" + ", ".join(f"`{c}` = {sql_text(v)}" for c, v in p.items()) + ")" for p in partitions]
        for i in range(0, len(specs), _DROP_CHUNK):
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[i : i + _DROP_CHUNK])}")

    def delete_requests(self, kind: Kind, requests: DataFrame) -> DataFrame:
        """Apply whole-series deletes in ascending ``request_id``.

        Returns per request the priced-row count it removed: the series'
        count for the first request naming it, 0 for later ones and for
        unknown series.  Counts are pinned before anything is dropped.
        """
        self._settle(kind)
        cols = list(kind.series)
        reqs = requests.select("request_id", *cols)
        counts = count_priced(restrict_to_series(self.data(kind), reqs, cols), kind)
        result = pin(
            reqs.withColumn("_first", F.min("request_id").over(Window.partitionBy(*cols)))
            .join(counts, cols, "left")
            .select(
                "request_id", *cols,
                F.when(F.col("request_id") == F.col("_first"), F.coalesce("count", F.lit(0)))
                .otherwise(F.lit(0)).cast("long").alias("count"),
            )
        )
        self.drop_series(kind, reqs)
        return result

    # -- layout maintenance -----------------------------------------------------

    def file_counts(self, kind: Kind) -> DataFrame:
        """Per stored series: number of data files and rows."""
        files = self.read(self.table(kind)).select(*kind.series, F.col("_metadata.file_path").alias("_file"))
        return files.groupBy(*kind.series).agg(
            F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")
        )

    def compaction_plan(self, kind: Kind, rows_per_file: int) -> DataFrame:
        """Series that a compaction would rewrite, with the open files and rows it would take.

        These are series with two neighbouring open files, by their first time, that
        fit into one of ``rows_per_file`` rows, or with a larger file.  Full parts
        are not looked at.
        """
        files = self.read(self.table(kind)).where("part = 0").select(*kind.series, "datetime", F.col("_metadata.file_path").alias("_file"))
        sizes = files.groupBy(*kind.series, "_file").agg(F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("_first"))
        before = F.lag("rows").over(Window.partitionBy(*kind.series).orderBy("_first", "_file"))
        uneven = F.coalesce(before + F.col("rows") <= rows_per_file, F.lit(False)) | (F.col("rows") > rows_per_file)
        return sizes.withColumn("_uneven", uneven).groupBy(*kind.series).agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.max("_uneven").alias("_uneven")
        ).where("_uneven").drop("_uneven")

    def compact(self, kind: Kind, rows_per_file: int = 2_000_000) -> DataFrame:
        """Merge small files into time-sorted ones of ``rows_per_file`` rows; returns the series it rewrote.

        Only open files are read.  Each full file becomes a part of its own, which
        no later compaction touches, and what is left stays open, in one file.
        Compacting after every save therefore costs as much as the saves since the
        last full file, however long a series is.  Rows that came late lie in
        files by the time of their save.
        """
        self._settle(kind)
        cols = list(kind.series)
        plan = pin(self.compaction_plan(kind, rows_per_file))
        expected = plan.agg(F.sum("rows")).first()[0]
        if not expected:
            return plan
        number = int(self._properties(self.table(kind)).get("compactions", "0")) + 1
        rows = restrict_to_series(self.read(self.table(kind)).where("part = 0"), plan, cols).drop("part")
        piece = F.floor(F.col("_rank") / rows_per_file)
        rest = F.col("_total") - F.col("_total") % rows_per_file
        part = F.when(F.col("_rank") >= rest, 0).otherwise(piece + number * _PARTS).cast("long")
        placed = time_ranks(rows, cols).join(plan.select(*cols, F.col("rows").alias("_total")), cols).withColumn("part", part)
        staging = self._stage(kind, self._packed_layout(placed, kind), expected)
        self._set_properties(self.table(kind), moved_copy=staging, moving_to=self.zone(kind), packed="yes", compactions=str(number))
        self._finish_move(kind)
        return plan

    def _stage(self, kind: Kind, rows: DataFrame, expected: int) -> str:
        """Write ``rows`` to a new table laid out like the store's.

        The store's partitions are overwritten only from such a copy, once its
        row count is as ``expected``, so no job reads and writes the store at
        once and a failed check leaves it untouched.
        """
        name = f"{kind.name}_staging_{uuid.uuid4().hex[:8]}"
        self.tables.create({name: (self._definition(kind), {})})
        staging = self.tables.full_name(name)
        rows.select(*kind.table_columns).write.insertInto(staging)
        written = self.read(staging).count()
        if written != expected:
            self.tables.drop(name)
            raise RuntimeError(f"staging holds {written} rows, expected {expected}; store left as is")
        return name

    def _packed_layout(self, rows: DataFrame, kind: Kind) -> DataFrame:
        """Rows arranged so that each part of a series becomes one file.

        The number of tasks is fixed, as Spark would have one task write all small files.
        """
        parts = [*kind.partition_cols, "part"]
        return rows.repartition(self._most_tasks(), *parts).sortWithinPartitions(*parts, "datetime")

    def move_zone(self, to_tz: str) -> None:
        """Move the whole store, bars and ticks, to the zone ``to_tz``."""
        for kind in (BAR, TICK):
            self.rezone(kind, to_tz)

    def rezone(self, kind: Kind, to_tz: str) -> None:
        """Re-express every stored time and overview bound in ``to_tz``.

        The moved rows are staged and checked, and the table then notes that
        copy and the new zone.  Whatever follows can be repeated from the copy:
        after a stop, the next call or save finishes the move, and no time is
        shifted twice.
        """
        self._settle(kind)
        from_tz = self.zone(kind)
        if from_tz == to_tz:
            return
        rows = self.read(self.table(kind))
        moved = rows.withColumn("datetime", rezone("datetime", from_tz, to_tz))
        staging = self._stage(kind, self._write_layout(moved, kind), rows.count())
        self._set_properties(self.table(kind), moved_copy=staging, moving_to=to_tz, packed="")
        self._finish_move(kind)

    def _finish_move(self, kind: Kind) -> None:
        """Replace partitions from the copy that a compaction or a move to another zone noted.

        Every step can be repeated, so this also completes one that was stopped.
        """
        noted = self._properties(self.table(kind))
        staging, to_tz = noted.get("moved_copy"), noted.get("moving_to")
        if not staging:
            return
        copy = self.read(self.tables.full_name(staging))
        layout = self._packed_layout if noted["packed"] else self._write_layout
        layout(copy, kind).select(*kind.table_columns).write.insertInto(self.table(kind), overwrite=True)
        if noted["packed"]:  # where all open rows went into full files, nothing has replaced them
            full = copy.groupBy(*kind.partition_cols).agg(F.min("part").alias("part")).where("part > 0")
            self._drop(self.table(kind), [row.asDict() | {"part": "0"} for row in full.toLocalIterator()])
        from_tz = self._properties(self.overview_table(kind)).get("db_tz", noted["db_tz"])
        if from_tz != to_tz:
            bounds = [rezone(c, from_tz, to_tz).alias(c) for c in ("start", "end")]
            self.replace_overview(kind, self._counted(kind).select(*kind.series, "count", *bounds, "exact"), db_tz=to_tz)
        self._set_properties(self.table(kind), db_tz=to_tz, moved_copy="")
        self.tables.drop(staging)
