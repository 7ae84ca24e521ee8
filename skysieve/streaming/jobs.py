"""Structured Streaming jobs: catalog ingest, state ingest, proximity screen and alerts.

Every job reads a streaming DataFrame (from a landing folder, a message bus
or any other Spark source) and keeps its tables as merge-on-read logs
(:mod:`skysieve.streaming.batch_log`) under a job folder:

* progress lives in the query's checkpoint, so a restarted job resumes
  after the last committed micro-batch;
* a micro-batch whose output was written but whose commit was lost is
  skipped on replay, so nothing is doubled;
* late rows and corrections are ordinary rows of a later batch: the
  current tables are order-free merges, so no row is ever discarded for
  arriving late and the final tables equal the batch jobs over all rows.

A micro-batch may hold only part of an element file: lines whose record is not
complete yet wait in Spark's streaming state and come out with its last line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from skysieve import schemas, stages
from skysieve.operators import catalog as cat
from skysieve.operators import elements as el
from skysieve.operators import states as st
from skysieve.operators.features import add_features
from skysieve.operators.proximity import SCREEN_RADIUS_KM, closest_per_pair
from skysieve.operators.refine import EVENT_GATE_KM, needed_states, refine_from_states
from skysieve.operators.screening import CANDIDATE_COLUMNS, close_pairs_at
from skysieve.functions.time import jd_from_unix_seconds
from skysieve.plans.alerting import rank_alerts
from skysieve.streaming.batch_log import DEFAULT_MAX_LIVE, BatchLog, VersionedTable

_ELEMENT_CANDIDATES = StructType([
    StructField("norad_id", LongType()), StructField("name", StringType()),
    StructField("epoch_jd", DoubleType()), StructField("mean_motion", DoubleType()),
    StructField("inclination_deg", DoubleType()), StructField("raan_deg", DoubleType()),
    StructField("eccentricity", DoubleType()), StructField("arg_perigee_deg", DoubleType()),
    StructField("mean_anomaly_deg", DoubleType()), StructField("line1", StringType()),
    StructField("line2", StringType()), StructField("landed_ts", TimestampType()),
    StructField("source_file", StringType()), StructField("record_no", LongType())])

_REJECTS = StructType([
    StructField("source_file", StringType()), StructField("record_no", LongType()),
    StructField("reason", StringType()), StructField("n_lines", IntegerType()),
    StructField("raw_first_line", StringType())])

#: Delivered states with the UTC day of their time, which the log is partitioned by.
_STATES_BY_DAY = StructType([*schemas.EPHEMERIS.fields, StructField("epoch_day", DateType())])

#: Close pairs found at one coarse time by one micro-batch.
_PAIRS = StructType([
    StructField("id_A", LongType()), StructField("id_B", LongType()),
    StructField("epoch_ts", TimestampType()), StructField("distance_km", DoubleType()),
    StructField("version", LongType())])

#: Coarse times a micro-batch re-screened; its pairs supersede older ones at those times.
_SCREENED_TIMES = StructType([
    StructField("epoch_ts", TimestampType()), StructField("version", LongType())])


class StreamFolders:
    """Folder layout of one streaming job."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def _run(stream: DataFrame, handler, checkpoint: str, once: bool, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- catalog

#: Records of an element file that share one entry of the streaming state.
RECORDS_TOGETHER = 10_000
#: Waiting lines of such a run of records, column by column.
_WAITING = ", ".join(f"{f.name} array<{'bigint' if f.name == 'landed_ts' else f.dataType.simpleString()}>"
                     for f in schemas.TLE_LINES.fields)


def complete_records(lines: DataFrame) -> DataFrame:
    """Lines of a stream whose record has all of its three lines; the others wait for the rest.

    A line that is delivered again while its record waits counts once.
    """
    names = schemas.TLE_LINES.fieldNames()

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [pd.DataFrame(dict(zip(names, state.get, strict=True)))] if state.exists else []
        rows = pd.concat([*held, *(b[names] for b in batches)], ignore_index=True).drop_duplicates("line_id")
        complete = rows.groupby(rows["line_no"] // 3)["line_no"].transform("nunique") == 3
        waiting = rows[~complete]
        if len(waiting):
            state.update(tuple(waiting[c].tolist() for c in names))
        elif state.exists:
            state.remove()
        yield rows[complete].assign(landed_ts=pd.to_datetime(rows["landed_ts"][complete], unit="us"))

    together = F.floor(F.col("line_no") / (3 * RECORDS_TOGETHER)).alias("stretch")
    return (lines.select(*names, together).withColumn("landed_ts", F.unix_micros("landed_ts"))
            .groupBy("source_file", "stretch")
            .applyInPandasWithState(run, schemas.TLE_LINES, _WAITING, "append", GroupStateTimeout.NoTimeout))


class CatalogStream:
    """Element files to the current catalog (merged by epoch) and a reject quarantine."""

    def __init__(self, spark: SparkSession, folders: StreamFolders,
                 max_live: int = DEFAULT_MAX_LIVE, name: str = "catalog_ingest"):
        self.spark = spark
        self.folders = folders
        self.name = name  # of the query and its checkpoint
        self.max_live = max_live
        self.elements = BatchLog(spark, folders.table("element_log"), _ELEMENT_CANDIDATES)
        self.rejects = BatchLog(spark, folders.table("rejects"), _REJECTS)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of :func:`complete_records` into the tables."""
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classified = cat.classify_groups(lines)
            accepted = el.element_candidates(cat.accepted_records(classified, keep_landed=True))
            self.elements.append(el.latest_elements(accepted).drop("epoch_ts"), batch_id)
            self.rejects.append(cat.rejected_groups(classified), batch_id)
        finally:
            lines.unpersist()
        # The element log keeps one latest set per object; rejects are plain rows.
        self.elements.compact_when_over(el.latest_elements, self.max_live)
        self.rejects.compact_when_over(lambda rows: rows, self.max_live)

    def start(self, lines: DataFrame, once: bool = True) -> StreamingQuery:
        return _run(complete_records(lines), self.process, self.folders.checkpoint(self.name), once, self.name)

    def current(self) -> DataFrame:
        """The current catalog: one latest element set per object."""
        return el.latest_elements(self.elements.read()).select(*el.LATEST_COLUMNS)

    def current_rejects(self) -> DataFrame:
        """Rejected records, with those that still lack lines as partial ones."""
        partial = cat.rejected_groups(cat.classify_groups(self.waiting_lines()))
        return self.rejects.read().unionByName(partial)

    def waiting_lines(self) -> DataFrame:
        """Lines in the streaming state whose records still lack some."""
        state = self.spark.read.format("statestore").load(self.folders.checkpoint(self.name))
        names = schemas.TLE_LINES.fieldNames()
        columns = F.arrays_zip(*[F.col(f"value.groupState.{c}").alias(c) for c in names])
        return (state.select(F.explode(columns).alias("line")).select(*[F.col(f"line.{c}").alias(c) for c in names])
                .withColumn("landed_ts", F.timestamp_micros("landed_ts")))


# ---------------------------------------------------------------- states and proximity

def _merged_by_day(deliveries: DataFrame) -> DataFrame:
    return st.merge_states(deliveries).withColumn("epoch_day", F.to_date("epoch_ts"))


class StateStream:
    """Deliveries to the merged state table, optionally re-screening the touched coarse times."""

    def __init__(self, spark: SparkSession, folders: StreamFolders, step_s: int = 60,
                 radius_km: float = SCREEN_RADIUS_KM, screen: bool = False, on_batch=None,
                 max_live: int = DEFAULT_MAX_LIVE):
        self.spark = spark
        self.folders = folders
        self.step_s = step_s
        self.radius_km = radius_km
        self.screen = screen
        self.on_batch = on_batch
        self.max_live = max_live
        self.states = BatchLog(spark, folders.table("state_log"), _STATES_BY_DAY, ("epoch_day",))
        self.pairs = BatchLog(spark, folders.table("pair_log"), _PAIRS)
        self.screened = BatchLog(spark, folders.table("screened_times"), _SCREENED_TIMES)

    def process(self, deliveries: DataFrame, batch_id: int) -> None:
        self.states.append(_merged_by_day(deliveries), batch_id)
        if self.screen:
            self._screen_touched_times(deliveries, batch_id)
        self._compact()
        if self.on_batch is not None:
            self.on_batch(batch_id)

    def _compact(self) -> None:
        """Fold the logs once they hold too many folders; every merge keeps the current table."""
        self.states.compact_when_over(_merged_by_day, self.max_live)
        if self.screen:
            # Pairs first, while the screened-time log still names every newest version.
            self.pairs.compact_when_over(self._newest_pairs, self.max_live)
            self.screened.compact_when_over(
                lambda times: times.groupBy("epoch_ts").agg(F.max("version").alias("version")),
                self.max_live)

    def _newest_pairs(self, pairs: DataFrame) -> DataFrame:
        """Pairs of the newest screen of each coarse time; older screens are superseded."""
        latest = self.screened.read().groupBy("epoch_ts").agg(F.max("version").alias("version"))
        return pairs.join(latest, ["epoch_ts", "version"], "left_semi")

    def _screen_touched_times(self, deliveries: DataFrame, batch_id: int) -> None:
        """Re-screen every coarse time this batch delivered a state for.

        The states at those times come from the log's partitions of the
        touched days, so the new pairs are exactly what a full screen finds at those times now; they
        supersede every older version at the same times, including times
        where a correction moved a pair apart and no pair is left.
        """
        touched = (deliveries.where(st.on_coarse_grid(F.col("epoch_ts"), self.step_s))
                   .select("epoch_ts").distinct())
        touched = touched.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in touched.select(F.to_date("epoch_ts")).distinct().collect()]
            of_days = self.states.read().where(F.col("epoch_day").isin(days))
            pairs = close_pairs_at(of_days, touched, self.radius_km)
            version = F.lit(int(batch_id)).cast("bigint").alias("version")
            self.pairs.append(pairs.select("*", version), batch_id)
            self.screened.append(touched.select("epoch_ts", version), batch_id)
        finally:
            touched.unpersist()

    def start(self, deliveries: DataFrame, once: bool = True) -> StreamingQuery:
        name = "proximity_screen" if self.screen else "state_ingest"
        return _run(deliveries, self.process, self.folders.checkpoint(name), once, name)

    def current_states(self) -> DataFrame:
        """The current state table: one row per object, time and provider."""
        return st.merge_states(self.states.read()).select(*st.STATE_COLUMNS)

    def current_candidates(self) -> DataFrame:
        """Candidates from the newest screen of every coarse time, failed objects left out."""
        latest = self.screened.read().groupBy("epoch_ts").agg(F.max("version").alias("version"))
        pairs = self.pairs.read().join(latest, ["epoch_ts", "version"], "left_semi")
        failed = st.failed_objects(self.states.read(), self.step_s)
        pairs = (pairs.join(failed.withColumnRenamed("norad_id", "id_A"), "id_A", "left_anti")
                 .join(failed.withColumnRenamed("norad_id", "id_B"), "id_B", "left_anti"))
        best = closest_per_pair(pairs, "epoch_ts")
        return best.select(
            "id_A", "id_B", F.col("epoch_ts").alias("approx_tca_ts"),
            jd_from_unix_seconds(F.unix_seconds("epoch_ts")).alias("approx_tca_jd"),
            F.col("distance_km").alias("coarse_distance_km")).select(*CANDIDATE_COLUMNS)


# ---------------------------------------------------------------- alerts

class AlertStream:
    """Element files and deliveries to alerts, refreshed after every micro-batch.

    The expensive screen is incremental (only touched coarse times). After
    each batch of either stream the alert table gets a new version:
    candidates are refined from the current states, given features from the
    current catalog and scored by the fixed model. The newest version by
    start time is current, so a refresh that began before another stream's
    last commit never hides one that began after it.
    """

    def __init__(self, spark: SparkSession, folders: StreamFolders, model: PipelineModel,
                 step_s: int = 60, radius_km: float = SCREEN_RADIUS_KM,
                 gate_km: float = EVENT_GATE_KM):
        self.spark = spark
        self.model = model
        self.step_s = step_s
        self.gate_km = gate_km
        self.catalog = CatalogStream(spark, folders, name="alert_catalog")
        self.states = StateStream(spark, folders, step_s, radius_km, screen=True,
                                  on_batch=self.refresh)
        self.events = VersionedTable(spark, folders.table("events"), schemas.EVENTS)
        self.alerts = VersionedTable(spark, folders.table("alerts"), schemas.ALERTS)
        self.candidates = folders.table("alert_candidates")
        self.scores = folders.table("alert_scores")

    def _catalog_batch(self, lines: DataFrame, batch_id: int) -> None:
        self.catalog.process(lines, batch_id)
        self.refresh(batch_id)

    def current_events(self) -> DataFrame:
        """Encounter events (no label) from the current candidates, states and catalog.

        Candidates are written first: they tell which few states are needed, so the others aren't moved.
        """
        candidates = stages.written(self.states.current_candidates(), self.candidates)
        needed = needed_states(candidates, self.step_s).select("norad_id", "epoch_ts")
        deliveries = self.states.states.read().join(needed, ["norad_id", "epoch_ts"], "left_semi")
        refined = refine_from_states(candidates, st.screening_states(deliveries, self.step_s), self.step_s,
                                     gate_km=self.gate_km)
        return add_features(refined, self.catalog.current(), with_label=False)

    def refresh(self, batch_id: int | None = None) -> None:
        events, alerts = self.events.new_version_path(), self.alerts.new_version_path()
        self.current_events().write.parquet(events)  # ranking reads them more than once
        rank_alerts(self.spark.read.parquet(events), self.model, self.scores).write.parquet(alerts)

    def start(self, lines: DataFrame, deliveries: DataFrame,
              once: bool = True) -> list[StreamingQuery]:
        return [
            _run(complete_records(lines), self._catalog_batch,
                 self.catalog.folders.checkpoint(self.catalog.name), once, self.catalog.name),
            self.states.start(deliveries, once),
        ]

    def current(self) -> DataFrame:
        return self.alerts.read()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for stream runs started with ``once=True`` to finish; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
