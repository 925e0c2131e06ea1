"""Live leaderboards on the score stream.

Running totals per (player, team) are kept as absolute values in a stored
table; each micro-batch writes those of its own players, ranks the boards from all
totals, compares them with the boards published before and writes only the
ranks whose row changed.  Totals are absolute and every write is tagged
with its batch id, so a repeated micro-batch (after a failure) changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.core import MESSAGE_ID, epoch_ms
from eventide.operators import leaderboard as lb
from eventide.sources.tables import scan_or_empty
from eventide.streaming.store import VersionedTables, unseen_messages

PAIR_SCHEMA = "user_id string, team_id string, player_total bigint, team_name string"
PAIR_KEYS = ["user_id", "team_id"]
BOARD_COLUMNS = {
    "top_teams": ["rnk", "team_id", "team_name", "total_score"],
    "top_players": ["rnk", "user_id", "team_name", "total_score"],
    "team_mvps": ["rnk", "user_id", "team_name", "player_total", "team_total", "contrib_ratio"],
}
CHANGE_SCHEMA = "batch_id bigint, board string, rnk bigint, row string"


def boards_from_pairs(pairs: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The three boards from per-(player, team) totals."""
    teams = pairs.groupBy("team_id").agg(F.sum("player_total").cast("long").alias("total_score"),
                                         F.max("team_name").alias("team_name"))
    players = pairs.groupBy("user_id").agg(F.sum("player_total").cast("long").alias("total_score"),
                                           F.max("team_name").alias("team_name"))
    top_teams = lb.rank_top(teams, [F.desc("total_score"), F.asc("team_name"), F.asc("team_id")], n)
    top_players = lb.rank_top(players, [F.desc("total_score"), F.asc("user_id")], n)
    per_team = pairs.groupBy("team_id").agg(
        F.sum("player_total").cast("long").alias("team_total"), F.max("team_name").alias("team_name"),
        F.min(F.struct((-F.col("player_total")).alias("neg"), F.col("user_id"))).alias("best"))
    best = (per_team.where(F.col("team_total") > 0)
            .select(F.col("best.user_id").alias("user_id"), "team_name",
                    (-F.col("best.neg")).cast("long").alias("player_total"), "team_total")
            .withColumn("contrib_ratio", F.col("player_total") / F.col("team_total")))
    mvps = lb.rank_top(best, [F.desc("contrib_ratio"), F.asc("user_id")], n)
    return {"top_teams": top_teams.select(*BOARD_COLUMNS["top_teams"]),
            "top_players": top_players.select(*BOARD_COLUMNS["top_players"]),
            "team_mvps": mvps.select(*BOARD_COLUMNS["team_mvps"])}


class BoardStore(VersionedTables):
    """Stored pair totals, published boards and the change log under one folder."""

    def pairs(self, uncommitted: bool = False) -> DataFrame:
        return self.newest("pairs", PAIR_SCHEMA, PAIR_KEYS, uncommitted=uncommitted)

    def last_batch(self) -> int:
        """Id of the last micro-batch whose writes all completed."""
        version = self.version()
        return -1 if version is None else version

    def changes(self) -> DataFrame:
        return scan_or_empty(self.spark, f"{self.root}/changes", CHANGE_SCHEMA)


def board_schema(name: str) -> str:
    types = {"rnk": "bigint", "team_id": "string", "team_name": "string", "total_score": "bigint",
             "user_id": "string", "player_total": "bigint", "team_total": "bigint", "contrib_ratio": "double"}
    return ", ".join(f"{c} {types[c]}" for c in BOARD_COLUMNS[name])


def changed_ranks(old: DataFrame, new: DataFrame, name: str, batch_id: int) -> DataFrame:
    """Ranks whose row differs between two versions of a board (a vanished rank has a null row)."""
    cols = [c for c in BOARD_COLUMNS[name] if c != "rnk"]
    o = old.select("rnk", F.struct(*cols).alias("o"))
    n = new.select("rnk", F.struct(*cols).alias("n"))
    j = o.join(n, "rnk", "full_outer").where(~F.col("o").eqNullSafe(F.col("n")))
    return j.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(name).alias("board"),
                    F.col("rnk").cast("long").alias("rnk"),
                    F.when(F.col("n").isNotNull(), F.to_json("n")).alias("row"))


def apply_batch(store: BoardStore, batch: DataFrame, batch_id: int, n: int = 10) -> None:
    """Add one micro-batch to the totals, republish the boards and log the changed ranks.

    The new totals are written first and read back, so the three boards rank
    the stored table instead of recomputing the merge; the batch counts as
    done only when its version is committed, after every other write.
    """
    if batch_id <= store.last_batch():
        return
    part = lb.player_totals(batch)
    played = store.pairs().join(part.select(*PAIR_KEYS), PAIR_KEYS, "left_semi")
    merged = (played.unionByName(part)
              .groupBy("user_id", "team_id").agg(F.sum("player_total").cast("long").alias("player_total"),
                                                 F.max("team_name").alias("team_name")))
    olds = {name: store.read(name, board_schema(name)) for name in BOARD_COLUMNS}
    store.upsert("pairs", merged, batch_id, PAIR_SCHEMA, PAIR_KEYS)
    new_boards = boards_from_pairs(store.pairs(uncommitted=True), n)
    changes = None
    for name, board in new_boards.items():
        board = board.cache()
        new_boards[name] = board
        c = changed_ranks(olds[name], board, name, batch_id)
        changes = c if changes is None else changes.unionByName(c)
    changes.drop("batch_id").write.mode("overwrite").parquet(f"{store.root}/changes/batch_id={batch_id}")
    for name, board in new_boards.items():
        store.write(name, board, batch_id)
        board.unpersist()
    store.commit(batch_id)


MARK_SCHEMA = "kafka_partition int, kafka_offset bigint, content bigint"
MARK_CONTENT = ["user_id", "team_id", "team_name", "score"]


def catch_up(store: BoardStore, messages: DataFrame, n: int = 10) -> bool:
    """Count the messages of a stored topic that no earlier call has counted; whether there were any.

    Offsets only grow within a partition, so the last one counted of each tells
    what is new, and it is committed together with the totals: a stop loses and
    repeats nothing.  If a message counted last is gone or has changed, the
    topic is another one under the old name, and all of it is counted anew.
    """
    part, offset, content = F.col("kafka_partition"), F.col("kafka_offset"), F.xxhash64(*MARK_CONTENT)
    marks = {m.kafka_partition: m for m in store.read("marks", MARK_SCHEMA).collect()}  # one for each topic partition
    if marks:
        same = reduce(or_, [(part == p) & (offset == m.kafka_offset) & (content == m.content) for p, m in marks.items()])
        if messages.where(same).select(part).distinct().count() < len(marks):
            store.clear()
            marks = {}
    new = messages
    if marks:
        new = messages.where(reduce(or_, [(part == p) & (offset > m.kafka_offset) for p, m in marks.items()])
                             | ~part.isin(*marks))
    last = new.groupBy(part).agg(F.max(offset).alias("kafka_offset"), F.max_by(content, offset).alias("content")).collect()
    if not last:
        return False
    version = store.next_version()
    marks |= {m.kafka_partition: m for m in last}
    store.write("marks", store.spark.createDataFrame([tuple(m) for m in marks.values()], MARK_SCHEMA), version)
    apply_batch(store, lb.scores(new.select("kafka_partition", "kafka_offset", *MARK_CONTENT)), version, n)
    return True


def _start(stream: DataFrame, store: BoardStore, apply: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, every: str) -> StreamingQuery:
    """Start a query that gives ``apply`` the new messages of each micro-batch not yet committed."""
    def step(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch():
            apply(unseen_messages(store, batch, batch_id), batch_id)

    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)).start()


def run_live_boards(scores: DataFrame, store: BoardStore, checkpoint: str, n: int = 10,
                    available_now: bool = True, every: str = "1 second") -> StreamingQuery:
    """Start the live-board query: de-duplicate, then keep totals and boards in each micro-batch."""
    stream = scores.select(*MESSAGE_ID, "user_id", "team_id", "team_name", "score")
    return _start(stream, store, lambda df, bid: apply_batch(store, df, bid, n), checkpoint, available_now, every)


# ---------------------------------------------------------------- running totals with a TTL

TOTALS_SCHEMA = ("team_id string, total_score bigint, rounds bigint, last_event_time timestamp, restarted boolean, "
                 "updated_at timestamp")


def apply_totals_batch(store: BoardStore, batch: DataFrame, batch_id: int, ttl_ms: int = lb.TEAM_TTL_MS,
                       expire_idle: bool = True) -> None:
    """Carry the running totals of a micro-batch's teams on; a total restarts after ``ttl_ms`` without a round.

    Idle time is measured in event time between a team's rounds (so a replay
    gives the same totals).  With ``expire_idle`` a total also ends when its team
    receives nothing for ``ttl_ms`` of processing time, as a state TTL would.

    Of the batch only each team's runs are needed: if the last of them starts
    within the TTL of the stored total, so do those before it, and all add to it.
    """
    if batch_id <= store.last_batch():
        return
    runs = lb.running_totals_ttl(batch, "team_id", ttl_ms, max(1, min(60_000, ttl_ms)))
    played = runs.groupBy("team_id").agg(
        F.max(F.struct("run_start", "run_end", "rounds", "total_score")).alias("last"), F.count("*").alias("runs"),
        F.sum("rounds").alias("all_rounds"), F.sum("total_score").alias("all_score"))
    old = store.newest("totals", TOTALS_SCHEMA, ["team_id"])
    if expire_idle:
        old = old.where(epoch_ms("updated_at") > epoch_ms(F.current_timestamp()) - ttl_ms)
    old = old.select(F.col("team_id").alias("team"), F.struct("total_score", "rounds", "last_event_time").alias("old"))
    restarted = F.coalesce(epoch_ms("last.run_start") - epoch_ms("old.last_event_time") > ttl_ms, F.col("runs") > 1)
    carried = lambda c, added: F.when(F.col("restarted"), F.col(f"last.{c}")).otherwise(
        F.coalesce(f"old.{c}", F.lit(0)) + F.col(added)).alias(c)
    totals = (old.join(played, F.col("team").eqNullSafe(F.col("team_id")), "right").withColumn("restarted", restarted)
              .select("team_id", carried("total_score", "all_score"), carried("rounds", "all_rounds"),
                      F.greatest("old.last_event_time", "last.run_end").alias("last_event_time"), "restarted",
                      F.current_timestamp().alias("updated_at")))
    store.upsert("totals", totals, batch_id, TOTALS_SCHEMA, ["team_id"])
    store.commit(batch_id)


def run_team_totals(scores: DataFrame, store: BoardStore, checkpoint: str, ttl_ms: int = lb.TEAM_TTL_MS,
                    expire_idle: bool = True, available_now: bool = True, every: str = "1 second") -> StreamingQuery:
    """Start the query that keeps team totals without a watermark, in the stored table ``totals``.

    A replay turns ``expire_idle`` off, so that its totals do not depend on how
    long it takes; the event-time rule already restarts idle teams.
    """
    stream = scores.select(*MESSAGE_ID, "team_id", "score", "event_time_millis")
    return _start(stream, store, lambda df, bid: apply_totals_batch(store, df, bid, ttl_ms, expire_idle), checkpoint,
                  available_now, every)


# ---------------------------------------------------------------- hot streaks

STREAK_OUT = "user_id string, t long, short_term_avg double, long_term_avg double"
STREAK_STATE = "done_t long, ts array<long>, scores array<int>, pending_t array<long>, pending_s array<int>, pending_id array<long>"


def streak_step(short_ms: int, long_ms: int):
    """Per-player state for trailing means: rows wait until the watermark passes them.

    Once the watermark reaches rows, the means at the newest of their times are
    computed, with all rows of that time.  A row not after the time computed
    by an earlier batch is dropped.  The state holds
    only the last ``long_ms`` of computed rows and the rows still waiting.

    A re-read copy has the time of its message, so once that is computed the copy
    is dropped as late; until then the waiting row's id (``message``) tells it.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            done_t, ts, sc, *pending = state.get
            ts, sc, pending = list(ts or []), list(sc or []), list(zip(*[p or [] for p in pending]))
        else:
            done_t, ts, sc, pending = None, [], [], []
        if not state.hasTimedOut:
            known = {m for _, _, m in pending}
            for pdf in batches:
                ids = pdf["message"] if "message" in pdf else [None] * len(pdf)
                for t, s, m in zip(pdf["event_time_millis"], pdf["score"], ids):
                    if m is None or m not in known:
                        pending.append((int(t), int(s), None if m is None else int(m)))
                        known.add(m)
        wm = state.getCurrentWatermarkMs()
        ready = sorted((t, s) for t, s, _ in pending if t <= wm)
        waiting = [p for p in pending if p[0] > wm]
        fresh = [(t, s) for t, s in ready if done_t is None or t > done_t]
        out = None
        if fresh:
            done_t = fresh[-1][0]
            kept = [(t, s) for t, s in [*zip(ts, sc), *fresh] if t >= done_t - long_ms]
            ts, sc = [t for t, _ in kept], [s for _, s in kept]
            short = [s for t, s in kept if t >= done_t - short_ms]
            out = (done_t, sum(short) / len(short), sum(sc) / len(sc))
        if out is None and not waiting and not ts:
            state.remove()
            return
        state.update((done_t, ts, sc, *([p[i] for p in waiting] for i in range(3))))
        if waiting:
            state.setTimeoutTimestamp(max(min(p[0] for p in waiting), wm + 1))
        if out is not None:
            yield pd.DataFrame({"user_id": [key[0]], "t": [out[0]], "short_term_avg": [out[1]],
                                "long_term_avg": [out[2]]})
    return step


def hot_streak_stream(scores: DataFrame, delay: str = "5 seconds", short_ms: int = 10_000,
                      long_ms: int = 60_000) -> DataFrame:
    """Each player's newest computed trailing means, as rows pass a 5-second watermark.

    Copies of a message are told by partition and offset, since several rounds of
    a player may share one time.
    """
    from eventide.session import ship_package
    ship_package(scores.sparkSession)
    message = F.shiftleft(F.col("kafka_partition").cast("long"), 44).bitwiseOR(F.col("kafka_offset"))
    s = (scores.select("user_id", "score", "event_time_millis", F.coalesce(message, F.lit(-1)).alias("message"))
         .withColumn("event_time", F.timestamp_millis("event_time_millis"))
         .withWatermark("event_time", delay))
    return s.groupBy("user_id").applyInPandasWithState(streak_step(short_ms, long_ms), STREAK_OUT, STREAK_STATE,
                                                       "update", GroupStateTimeout.EventTimeTimeout)


LATEST_SCHEMA = "user_id string, t long, short_term_avg double, long_term_avg double"


def apply_streak_batch(store: BoardStore, batch: DataFrame, batch_id: int, n: int = 10) -> None:
    """Keep each player's newest computed row and republish the hot-streak board."""
    if batch_id <= store.last_batch():
        return
    newest = (batch.groupBy("user_id").agg(F.max(F.struct("t", "short_term_avg", "long_term_avg")).alias("m"))
              .select("user_id", "m.*"))
    store.upsert("latest", newest, batch_id, LATEST_SCHEMA, ["user_id"], [F.col("t")])
    latest = store.newest("latest", LATEST_SCHEMA, ["user_id"], [F.col("t")], uncommitted=True)
    hot = (latest.where(F.col("long_term_avg") > 0)
           .withColumn("hotness", F.col("short_term_avg") / F.col("long_term_avg")))
    board = lb.rank_top(hot, [F.desc("hotness"), F.asc("user_id")], n).select(
        "rnk", "user_id", "short_term_avg", "long_term_avg", "hotness")
    store.write("hot_streaks", board, batch_id)
    store.commit(batch_id)
