"""Alerts when a symbol's feed falls silent during trading hours.

A detector that gets no bars reports nothing, so silence has to be noticed
without the symbol's help: the clock of the stream is the newest delivery of
*any* symbol, and a timer per symbol fires when that clock passes the moment
at which the alert is due. Sessions come as a stream too, so that a calendar
can be extended while the job runs; a session must be known before it closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidemark.operators.windows import interval_us
from tidemark.streaming import detector as D
from tidemark.streaming.stateful import keyed_state

EVENT_SCHEMA = "symbol string, session_id long, silent_from timestamp, alerted_at timestamp, resumed_at timestamp"
SESSION_SCHEMA = "session_id long, exchange string, open_at timestamp, close_at timestamp"
#: How much earlier than the newest delivery one may have arrived and still count.
TOLERANCE = "1 minute"


def spaced(times: np.ndarray, gap: int) -> np.ndarray:
    """The distinct times, in order, without those that lie between two others
    of one stretch of ``gap``: every pause longer than ``gap`` keeps its ends."""
    times = np.unique(times)
    stretch = times // gap
    inner = np.zeros(len(times), bool)
    inner[1:-1] = (stretch[1:-1] == stretch[:-2]) & (stretch[1:-1] == stretch[2:])
    return times[~inner]


class Silence(StatefulProcessor):
    """Keeps, for each open or coming session of a symbol, since when it is silent.

    Gives out a silence when it has lasted ``gap``, and once more, with its end,
    if a delivery ends it later. Times are microseconds.
    """

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sessions = handle.getListState("sessions", "id long, opens long, closes long, since long, alerted boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        times, known = np.zeros(0, np.int64), {s[0]: tuple(s) for s in self.sessions.get()}
        clock = timerValues.getCurrentWatermarkInMs() * 1000
        for part in rows:
            times = spaced(np.r_[times, part["at"].dropna().to_numpy(np.int64)], self.gap)
            listed = part.dropna(subset=["session_id"])[["session_id", "opens", "closes"]].astype("int64")
            for number, opens, closes in listed.itertuples(index=False, name=None):
                if closes > clock:
                    known.setdefault(number, (number, opens, closes, opens, False))
        yield from self.judged(key, known.values(), times, clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.judged(key, [tuple(s) for s in self.sessions.get()], np.zeros(0, np.int64),
                               timerValues.getCurrentWatermarkInMs() * 1000)

    def judged(self, key, sessions, times: np.ndarray, clock: int) -> Iterator[pd.DataFrame]:
        found, kept, due = [], [], []
        for number, opens, closes, since, alerted in sessions:
            for at in times[(times > since) & (times < closes)].tolist():
                if at - since > self.gap:
                    found.append((number, since, at))
                since, alerted = at, False
            alert = since + self.gap
            if not alerted and alert < min(closes, clock):
                found.append((number, since, None))
                alerted = True
            if closes > clock:
                kept.append((number, opens, closes, since, alerted))
                if not alerted and alert < closes:
                    due.append(alert)
        self.sessions.put(kept) if kept else self.sessions.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if due:
            self.handle.registerTimer(min(due) // 1000 + 1)  # once the clock is past it
        if found:
            out = pd.DataFrame(found, columns=["session_id", "since", "resumed"]).astype({"resumed": "Int64"})
            yield out.assign(symbol=key[0])[["symbol", "session_id", "since", "resumed"]]


def silence_events(deliveries: DataFrame, sessions: DataFrame, instruments: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Silences longer than ``gap``, as they are noticed and as they end.

    ``deliveries`` (``symbol``, ``arrived_at``) and ``sessions`` (see
    ``SESSION_SCHEMA``) are streams; ``instruments`` (``symbol``, ``exchange``)
    is a table. A silence runs from the opening or a delivery to the next
    delivery or the close. The clock is exact to the millisecond.
    """
    # The tolerance is added here and taken off by the watermark, so the clock
    # stands at the newest delivery and yet nothing a little older is dropped.
    arrived = (F.col("arrived_at") + F.expr(f"INTERVAL {TOLERANCE}")).alias("time")
    none = F.lit(None).cast("long")
    of_feed = deliveries.where("symbol is not null and arrived_at is not null").select(
        "symbol", arrived, F.unix_micros("arrived_at").alias("at"), none.alias("session_id"), none.alias("opens"),
        none.alias("closes"))
    of_calendar = sessions.join(instruments, "exchange").select(
        "symbol", F.lit(None).cast("timestamp").alias("time"), none.alias("at"), "session_id",
        F.unix_micros("open_at").alias("opens"), F.unix_micros("close_at").alias("closes"))
    rows = of_feed.unionByName(of_calendar).withWatermark("time", TOLERANCE)
    found = rows.groupBy("symbol").transformWithStateInPandas(
        Silence(interval_us(gap)), "symbol string, session_id long, since long, resumed long", "Append", "EventTime")
    return found.select("symbol", "session_id", F.timestamp_micros("since").alias("silent_from"),
                        F.timestamp_micros(F.col("since") + F.lit(interval_us(gap))).alias("alerted_at"),
                        F.timestamp_micros("resumed").alias("resumed_at"))


def start_silence_alerts(deliveries: DataFrame, sessions: DataFrame, instruments: DataFrame, output_path: str,
                         checkpoint_path: str, *, gap: str = "5 minutes", available_now: bool = False,
                         trigger_interval: str | None = "10 seconds") -> StreamingQuery:
    """Append each silence to ``output_path`` once when it is noticed, and once
    more when a delivery ends it, also across restarts."""
    with keyed_state(deliveries.sparkSession):
        return D.start_append(silence_events(deliveries, sessions, instruments, gap), output_path, checkpoint_path,
                              partition_by=(), available_now=available_now, trigger_interval=trigger_interval)


def silences(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per silence noticed so far; ``resumed_at`` is NULL if no delivery ended it."""
    return (spark.read.schema(EVENT_SCHEMA).parquet(output_path)
            .groupBy("symbol", "session_id", "silent_from", "alerted_at").agg(F.max("resumed_at").alias("resumed_at")))
