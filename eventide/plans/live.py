"""Live jobs on the score stream: running totals with a TTL, changed board ranks, hot streaks.

The stream jobs read the score topic; replayed from the stored table they
see it as a file stream, one arrival-ordered slice per micro-batch, with a
checkpoint under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide import session
from eventide.functions.core import distinct_messages
from eventide.operators.leaderboard import running_totals_ttl
from eventide.sources.tables import read_table
from eventide.streaming import boards as sb
from eventide.streaming.sources import file_topic, replay

def team_running_totals_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Per team, each run of rounds with its total; a team idle over 60 minutes restarts at zero.

    The last run of a team is its current running total.  The streaming
    form is ``eventide.streaming.boards.run_team_totals``.
    """
    s = distinct_messages(read_table(spark, root, "game_scores",
                                     ["team_id", "score", "event_time_millis", "kafka_partition", "kafka_offset"]))
    return running_totals_ttl(s)


def _replayed(spark: SparkSession, root: str, start: Callable[[DataFrame, str], StreamingQuery], slices: int) -> None:
    """Replay the score topic: ``start`` gets the stream and its checkpoint folder for every slice."""
    path = session.state_path(spark, "replay", "scores", fresh=True)
    checkpoint = session.state_path(spark, "checkpoints", "scores", fresh=True)
    replay(read_table(spark, root, "game_scores"), path,
           lambda: start(file_topic(spark, path, "game_scores"), checkpoint), slices)


def live_board_changes(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """The score stream replayed through the live boards: only the ranks that changed, per refresh."""
    store = sb.BoardStore(spark, session.state_path(spark, "live_boards", fresh=True))
    _replayed(spark, root, lambda scores, checkpoint: sb.run_live_boards(scores, store, checkpoint), slices)
    return store.changes().select("batch_id", "board", "rnk", "row")


def live_hot_streaks(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """The hot-streak board after the score stream, with rows released by a 5-second watermark."""
    store = sb.BoardStore(spark, session.state_path(spark, "hot_streaks", fresh=True))
    _replayed(spark, root, lambda scores, checkpoint: (
        sb.hot_streak_stream(scores).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: sb.apply_streak_batch(store, df, bid))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()), slices)
    return store.read("hot_streaks", "rnk bigint, user_id string, short_term_avg double, long_term_avg double, "
                                     "hotness double")


def live_team_totals(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """The score stream replayed through the per-team TTL state: each team's latest running total."""
    store = sb.BoardStore(spark, session.state_path(spark, "team_totals", fresh=True))
    _replayed(spark, root, lambda scores, checkpoint: sb.run_team_totals(scores, store, checkpoint, expire_idle=False),
              slices)
    return store.newest("totals", sb.TOTALS_SCHEMA, ["team_id"]).select(
        "team_id", "total_score", "rounds", "last_event_time")


# Expected results stated in SQL over the raw tables, for testing the jobs above.
TEAM_RUNNING_TOTALS_TTL_SQL = """
WITH s AS (SELECT DISTINCT * FROM game_scores),
g AS (SELECT team_id, event_time_millis AS t, score,
             CASE WHEN event_time_millis - lag(event_time_millis) OVER (PARTITION BY team_id ORDER BY event_time_millis)
                       <= 3600000 THEN 0 ELSE 1 END AS new_run FROM s),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY team_id ORDER BY t, new_run DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT team_id, make_timestamp(min(t) * 1000) AS run_start, make_timestamp(max(t) * 1000) AS run_end,
       CAST(count(*) AS BIGINT) AS rounds, CAST(sum(score) AS BIGINT) AS total_score
FROM r GROUP BY team_id, run
"""
