"""Search sessions of members, from the search log read as a stream.

A session goes on while each request comes less than ``PAUSE`` after the one
before. Every micro-batch adds the requests that arrived to the sessions that
its members still have open, and appends the sessions that changed to a log; the
latest entry of each is its current state. So sessions show up while they go on,
and the last one of each member needs no end of the stream.

Requests may arrive up to ``LATENESS`` late, also between two sessions, which
then become one: the later one is taken back in the log. Retried requests are
dropped by id while a retry can still come. Once the watermark shows that no
request can join a session any more, its state is freed.

Rows without a member take no part.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewlens.sources.stores import append_changes, read_changes
from reviewlens.sources.tables import SEARCH_REQUESTS
from reviewlens.streaming.review_feed import FILES_PER_BATCH
from reviewlens.streaming.state import stateful_session

PAUSE = 30 * 24 * 3600 * 1_000_000  # microseconds
LATENESS = "25 hours"  # a day, and some room, as a row exactly at the watermark is too late
SESSION = "user_id string, start long, end long, requests long, queries long, clients long"


def joined(sessions: Iterable[list], pause: int = PAUSE) -> list[list]:
    """Sessions [start, end, requests, queries, clients] in order, those less than ``pause`` apart made one."""
    out: list[list] = []
    for start, end, requests, queries, clients in sorted(sessions, key=lambda s: s[:2]):
        if out and start - out[-1][1] < pause:
            last = out[-1]
            last[1], last[2] = max(last[1], end), last[2] + requests
            last[3], last[4] = sorted({*last[3], *queries}), sorted({*last[4], *clients})
        else:
            out.append([start, end, requests, list(queries), list(clients)])
    return out


def _extend(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a member's new requests to the open sessions in ``state``; rows for those that changed."""
    if state.hasTimedOut:
        state.remove()
        return
    open_ones = json.loads(state.get[0]) if state.exists else []
    before, now = {s[0]: s[:3] for s in open_ones}, open_ones
    for frame in frames:
        now = joined([*now, *([at, at, 1, [q] if q else [], [c] if c else []] for at, q, c in zip(frame["micros"].tolist(), frame["query"], frame["client"]))])
    changed = [(key[0], s[0], s[1], s[2], len(s[3]), len(s[4])) for s in now if before.get(s[0]) != s[:3]]
    gone = [(key[0], start, start, 0, 0, 0) for start in before.keys() - {s[0] for s in now}]
    watermark = state.getCurrentWatermarkMs() * 1000
    kept = [s for s in now if s[1] + PAUSE > watermark]
    if kept:
        state.update((json.dumps(kept),))
        state.setTimeoutTimestamp(max(kept[-1][1] + PAUSE, watermark + 1000) // 1000 + 1)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(changed + gone, columns=["user_id", "start", "end", "requests", "queries", "clients"])


def session_changes(log: DataFrame) -> DataFrame:
    """The sessions that each batch of the search log changes; one with no requests has been joined to another."""
    at, query = F.col("requested_at").cast("timestamp"), F.lower(F.trim("query_text"))
    requests = log.where(F.col("user_id").isNotNull()).select("request_id", "user_id", at.alias("at"), query.alias("query"), "client")
    requests = requests.withWatermark("at", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    return (
        requests.withColumn("micros", F.unix_micros("at")).groupBy("user_id")
        .applyInPandasWithState(_extend, SESSION, "sessions string", "append", GroupStateTimeout.EventTimeTimeout)
    )


def run_search_sessions(spark: SparkSession, landing: str, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Consume the files now in ``landing`` and return all sessions so far.

    ``folder`` holds the log of sessions and the checkpoint, from which a later
    call goes on.
    """
    session = stateful_session(spark)
    log = session.readStream.schema(SEARCH_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        session_changes(log).writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: append_changes(batch, f"{folder}/sessions", batch_id))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return search_sessions(spark, folder)


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, started_at, ended_at, requests, queries, clients) of every session in ``folder``."""
    known = read_changes(spark, f"{folder}/sessions", ["user_id", "start"], SESSION).where("requests > 0")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    time = lambda micros: epoch + F.make_dt_interval(secs=(F.col(micros) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    return known.select("user_id", time("start").alias("started_at"), time("end").alias("ended_at"), "requests", "queries", "clients")
