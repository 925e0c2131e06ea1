"""Score leaderboards: totals, shares, trailing means and top-n boards.

All boards are built from aggregates with map-side partial aggregation, so a
player or team holding a large share of the rows never lands whole in one
task.  Rankings always carry a total order (ties broken by ids) so a board
is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.core import distinct_messages, ms_to_ts


def scores(raw: DataFrame) -> DataFrame:
    """Score messages with re-read copies removed and event time in ms as ``t`` (when selected)."""
    d = distinct_messages(raw)
    return d.withColumn("t", F.col("event_time_millis")) if "event_time_millis" in raw.columns else d


def rank_top(df: DataFrame, order: list[Column], n: int = 10, rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    ``orderBy().limit()`` plans as a top-k per partition and a final merge of
    at most ``n`` rows per partition, so no global sort of the input happens;
    the numbering then runs over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def _named_totals(s: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Sum of score per keys with the greatest team name, in two steps.

    Summing per (keys, team_name) first is a hash aggregate over the rounds;
    the greatest name (a string maximum, which needs a sort-based aggregate)
    is then taken over that much smaller table only.
    """
    per_name = s.groupBy(*keys, "team_name").agg(F.sum("score").cast("long").alias("_s"))
    return per_name.groupBy(*keys).agg(F.sum("_s").cast("long").alias(out), F.max("team_name").alias("team_name"))


def score_totals(s: DataFrame, key: str) -> DataFrame:
    """Sum of score (as a long) and the greatest team name per key."""
    return _named_totals(s, [key], "total_score")


def top_teams(s: DataFrame, n: int = 10) -> DataFrame:
    """Teams by total score; names are reused, so ties fall to name, then id."""
    totals = score_totals(s, "team_id")
    board = rank_top(totals, [F.desc("total_score"), F.asc("team_name"), F.asc("team_id")], n)
    return board.select("rnk", "team_id", "team_name", "total_score")


def top_players(s: DataFrame, n: int = 10) -> DataFrame:
    """Players by total score, ties to the smaller user id."""
    totals = score_totals(s, "user_id")
    board = rank_top(totals, [F.desc("total_score"), F.asc("user_id")], n)
    return board.select("rnk", "user_id", "team_name", "total_score")


def hot_streaks(s: DataFrame, short_ms: int = 10_000, long_ms: int = 60_000, n: int = 10) -> DataFrame:
    """Short mean over long mean at each player's newest round.

    Only rounds within ``long_ms`` of a player's newest round matter.  They lie
    in the newest round's time bucket (of width ``long_ms``) or the one
    before, so the rounds are joined to those two buckets on
    (user_id, bucket): a heavy player's rounds spread over all its buckets
    and the join has no hot key.
    """
    rounds = s.select("user_id", "score", "t", F.floor(F.col("t") / long_ms).alias("bucket"))
    newest = rounds.groupBy("user_id").agg(F.max("t").alias("t_max"))
    wanted = newest.select("user_id", "t_max",
                           F.explode(F.array(F.floor(F.col("t_max") / long_ms),
                                             F.floor(F.col("t_max") / long_ms) - 1)).alias("bucket"))
    recent = (rounds.join(wanted, ["user_id", "bucket"])
              .where(F.col("t") >= F.col("t_max") - long_ms))
    means = recent.groupBy("user_id").agg(
        F.avg(F.when(F.col("t") >= F.col("t_max") - short_ms, F.col("score"))).alias("short_term_avg"),
        F.avg("score").alias("long_term_avg"))
    hot = (means.where(F.col("long_term_avg") > 0)
           .withColumn("hotness", F.col("short_term_avg") / F.col("long_term_avg")))
    board = rank_top(hot, [F.desc("hotness"), F.asc("user_id")], n)
    return board.select("rnk", "user_id", "short_term_avg", "long_term_avg", "hotness")


def player_totals(s: DataFrame) -> DataFrame:
    """Sum of score per (user_id, team_id) pair, with the pair's greatest team name."""
    return _named_totals(s, ["user_id", "team_id"], "player_total")


def player_share(s: DataFrame) -> DataFrame:
    """Each pair's total beside its team's total and their ratio.

    Team totals are added up in two steps and joined back, so the players of a
    large team stay spread over many tasks.
    """
    pairs = player_totals(s)
    teams = pairs.groupBy("team_id").agg(F.sum("player_total").cast("long").alias("team_total"))
    return (pairs.join(teams, "team_id")
            .withColumn("contrib_ratio", F.when(F.col("team_total") > 0,
                                                F.col("player_total") / F.col("team_total")))
            .select("user_id", "team_id", "player_total", "team_total", "contrib_ratio"))


def team_mvps(s: DataFrame, n: int = 10) -> DataFrame:
    """Best share in each team, then the ``n`` largest shares.

    Within one team the best share is the largest player total, so one
    aggregate per team picks it (ties to the smaller user id) together with
    the team total and name.
    """
    pairs = player_totals(s)
    per_team = pairs.groupBy("team_id").agg(
        F.sum("player_total").cast("long").alias("team_total"),
        F.max("team_name").alias("team_name"),
        F.min(F.struct((-F.col("player_total")).alias("neg"), F.col("user_id"))).alias("best"))
    best = (per_team.where(F.col("team_total") > 0)
            .select(F.col("best.user_id").alias("user_id"), "team_name",
                    (-F.col("best.neg")).cast("long").alias("player_total"), "team_total")
            .withColumn("contrib_ratio", F.col("player_total") / F.col("team_total")))
    board = rank_top(best, [F.desc("contrib_ratio"), F.asc("user_id")], n)
    return board.select("rnk", "user_id", "team_name", "player_total", "team_total", "contrib_ratio")


def board_census(boards: dict[str, DataFrame], prefix: str = "RBT") -> DataFrame:
    """Per board, how many rows have a user id with the prefix, and how many rows."""
    parts = [b.agg(F.count_if(F.col("user_id").startswith(prefix)).alias("robots"),
                   F.count(F.lit(1)).alias("entries"))
             .select(F.lit(name).alias("board"), "robots", "entries")
             for name, b in boards.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trailing_avg(df: DataFrame, key: str, t: str, value: str, spans: dict[str, int],
                 bucket_ms: int = 600_000) -> DataFrame:
    """Mean of ``value`` over event-time ranges ``[t - span, t]`` ending at each row.

    Both ends count, and so do rows at equal times; null values count for nothing.
    Each row enters a running sum at its time and leaves it when its span has
    passed, so the work is linear however many rows a span holds.  A plain
    window over ``key`` would put a heavy key's rows in one task, so the time
    axis is cut into buckets of ``bucket_ms``, and the rows that a bucket's spans
    reach back to (the last ``max(spans)`` of the one before) enter it as well.
    Sums are exact for whole numbers.
    """
    longest = max(spans.values())
    if bucket_ms < longest:
        raise ValueError("bucket_ms must be at least the longest span")
    b, after = F.floor(F.col(t) / bucket_ms), [-1, *spans.values()]
    own, next_too = F.array(b), F.array(b, b + 1)
    moves = (df.select(F.struct("*").alias("_row"), F.col(key), F.col(t).alias("_t"), F.col(value).alias("_value"), b.alias("_own"),
                       F.explode(F.when(F.col(t) >= (b + 1) * bucket_ms - longest, next_too).otherwise(own)).alias("_bucket"))
             .select("*", F.posexplode(F.array(*map(F.lit, after))).alias("_move", "_after"))
             .withColumn("_at", F.col("_t") + F.col("_after") + 1).where(F.col("_at") < (F.col("_bucket") + 1) * bucket_ms))
    upto = (Window.partitionBy(key, "_bucket").orderBy("_at")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    means = {}
    for i, name in enumerate(spans, 1):
        sign = F.when(F.col("_move") == 0, 1).when(F.col("_move") == i, -1)
        means[name] = F.try_divide(F.sum(sign * F.col("_value")).over(upto),
                                   F.sum(F.when(F.col("_value").isNotNull(), sign)).over(upto))
    return (moves.withColumns(means).where((F.col("_move") == 0) & (F.col("_own") == F.col("_bucket")))
            .select("_row.*", *spans))


def activity_profile(s: DataFrame) -> DataFrame:
    """Per player: first and last round, rounds, mean gap and mean arrival delay."""
    arrival_ms = F.unix_millis(F.col("kafka_timestamp").cast("timestamp"))
    agg = s.groupBy("user_id").agg(
        F.min("t").alias("t_min"), F.max("t").alias("t_max"), F.count(F.lit(1)).alias("rounds"),
        F.avg(arrival_ms - F.col("t")).alias("delay_ms"))
    return agg.select(
        "user_id", ms_to_ts("t_min").alias("first_event"), ms_to_ts("t_max").alias("last_event"),
        "rounds",
        F.when(F.col("rounds") > 1, (F.col("t_max") - F.col("t_min")) / 1000.0 / (F.col("rounds") - 1))
        .alias("mean_gap_seconds"),
        (F.col("delay_ms") / 1000.0).alias("mean_arrival_delay_seconds"))


def team_changes(raw: DataFrame) -> DataFrame:
    """Players seen under two or more team ids, with the team of their earliest round.

    Two aggregation steps: per (player, team) first, which collapses a heavy
    player's rows map-side, then per player over those few pairs.
    """
    pairs = raw.groupBy("user_id", "team_id").agg(F.min("event_time_millis").alias("first_t"))
    per_user = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.min(F.struct("first_t", "team_id")).alias("first"))
    return (per_user.where(F.col("teams") >= 2)
            .select("user_id", "teams", F.col("first.team_id").alias("first_team_id")))


def peak_overlap(spans: DataFrame, group: list[str], start: str, end: str,
                 closed: bool = True, bucket: int = 3_600_000) -> DataFrame:
    """Most spans open at one instant per group, and the earliest such instant.

    ``start`` and ``end`` are numeric instants (for example epoch ms).  Each
    span becomes +1 at its start and -1 at its end; a running sum in time
    order counts the open spans.  With ``closed`` spans that touch overlap
    (starts sort before ends at one instant); otherwise spans are half-open
    and ends sort first.  A null end never closes.  The running sum is
    computed per (group, time bucket) plus the totals of earlier buckets, so
    neither a large group nor a global count runs in one task.
    """
    starts = spans.select(*group, F.col(start).alias("at"), F.lit(1).alias("delta"))
    ends = (spans.where(F.col(end).isNotNull())
            .select(*group, F.col(end).alias("at"), F.lit(-1).alias("delta")))
    ev = starts.unionByName(ends).withColumn("_b", F.floor(F.col("at") / bucket))
    kind = F.desc("delta") if closed else F.asc("delta")
    running = running_sum(ev, group, "_b", [F.col("at"), kind], "delta", "open")
    per = running.groupBy(*group).agg(
        F.max(F.struct(F.col("open"), (-F.col("at")).alias("neg_at"))).alias("b"))
    return per.select(*group, F.col("b.open").cast("long").alias("peak"),
                      (-F.col("b.neg_at")).alias("peak_at"))


def running_sum(df: DataFrame, partition: list[str], bucket: str, order: list[Column],
                value: str, out: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` within ``partition``, computed by bucket.

    Buckets must follow the order (every row of bucket k sorts before every
    row of bucket k + 1).  Bucket totals form a small table whose prefix sums
    are joined back; the row-level window then runs within one
    (partition, bucket), which bounds the rows any task sorts.
    """
    totals = df.groupBy(*partition, bucket).agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1) \
        if partition else Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*partition, bucket, F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*partition, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(prefix, [*partition, bucket])
            .withColumn(out, F.col("_before") + F.sum(value).over(within))
            .drop("_before"))


def tenure(s: DataFrame, minutes: int, n: int = 10) -> DataFrame:
    """How long each team stood on the board of the ``n`` best, read at minutes 1 to ``minutes``.

    ``s`` has team_id, team_name, score and ``minute``, the first minute at which
    the board counts the round.  Output per team that was ever on it:
    minutes_on_board, minutes_first, best_rank and the first and last minute.

    A team keeps its total while it does not play, so its standing is a few
    spans, not a row for every minute.  The day is cut into stretches, shorter
    at its start.  The board of a stretch is reached only by teams whose highest
    total there is no less than the ``n``-th of all lowest totals, and only
    these are compared minute by minute.
    """
    order = Window.partitionBy("team_id").orderBy("minute")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (s.where(F.col("minute") <= minutes).groupBy("team_id", "minute")
             .agg(F.sum("score").cast("long").alias("won"), F.max("team_name").alias("name"))
             .select("team_id", F.col("minute").alias("since"), F.lead("minute", 1, minutes + 1).over(order).alias("until"),
                     F.sum("won").over(upto).alias("total"), F.max("name").over(upto).alias("name")))
    cuts = sorted({min(1 << i, minutes + 1) for i in range(6)} | {*range(60, minutes + 1, 60), minutes + 1})
    stretches = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in zip(cuts, cuts[1:])])
    met = F.filter(stretches, lambda x: (x["a"] < F.col("until")) & (F.col("since") < x["b"]))
    parts = (spans.select("*", F.explode(met).alias("stretch"))
             .withColumns({"since": F.greatest("since", "stretch.a"), "until": F.least("until", "stretch.b")}))
    teams = parts.groupBy("stretch", "team_id").agg(F.min("total").alias("low"), F.max("total").alias("high"),
                                                    F.min("since").alias("begin"))
    nth = F.row_number().over(Window.partitionBy("stretch").orderBy(F.desc("low")))
    bound = (teams.where(F.col("begin") == F.col("stretch.a")).withColumn("nth", nth).where(F.col("nth") <= n)
             .groupBy("stretch").agg(F.min(F.when(F.col("nth") == n, F.col("low"))).alias("bound")))
    able = (teams.join(F.broadcast(bound), "stretch", "left")  # one row for each stretch
            .where(F.col("bound").isNull() | (F.col("high") >= F.col("bound"))).select("stretch", "team_id"))
    rank = F.row_number().over(Window.partitionBy("minute").orderBy(F.desc("total"), "name", "team_id"))
    board = (parts.join(able, ["stretch", "team_id"], "left_semi")
             .withColumn("minute", F.explode(F.sequence("since", F.col("until") - 1)))
             .withColumn("rank", rank).where(F.col("rank") <= n))
    return board.groupBy("team_id").agg(
        F.count("*").alias("minutes_on_board"), F.count_if(F.col("rank") == 1).alias("minutes_first"),
        F.min("rank").alias("best_rank"), F.min("minute").alias("first"), F.max("minute").alias("last"))


#: A team idle for longer than this restarts its running total from zero.
TEAM_TTL_MS = 60 * 60 * 1000


def running_totals_ttl(scores: DataFrame, key: str = "team_id", ttl_ms: int = TEAM_TTL_MS,
                       bucket_ms: int = 60_000) -> DataFrame:
    """Per key, the totals of each run of rounds with no idle gap longer than ``ttl_ms``.

    A new run starts when a round comes more than ``ttl_ms`` after the key's
    previous round (event time).  Rounds are first summed per (key, minute),
    so a heavy key contributes one row per minute to the ordering window,
    and the gap test uses each minute's first and last round exactly.
    """
    per_min = (scores.groupBy(key, F.floor(F.col("event_time_millis") / bucket_ms).alias("_m"))
               .agg(F.min("event_time_millis").alias("t0"), F.max("event_time_millis").alias("t1"),
                    F.sum("score").cast("long").alias("s"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(key).orderBy("_m")
    starts = per_min.withColumn("_new", F.coalesce(F.col("t0") - F.lag("t1").over(w) > ttl_ms, F.lit(True)))
    runs = starts.withColumn("_run", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(key, "_run").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"),
                                          F.sum("s").cast("long").alias("total_score"),
                                          F.sum("n").cast("long").alias("rounds"))
            .select(key, ms_to_ts("t0").alias("run_start"), ms_to_ts("t1").alias("run_end"), "rounds",
                    "total_score"))
