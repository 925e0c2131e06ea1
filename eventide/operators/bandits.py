"""Contextual-bandit recommendation: feedback decoding, LinUCB statistics, ranking and replay.

LinUCB (Li, Chu, Langford and Schapire, 2010) keeps per arm
``A = lambda I + sum x x^T`` and ``b = sum r x``.  Both are plain sums, so
they are one ``groupBy(arm)`` with d(d+1)/2 + d sum columns, combined
map-side; two batches of statistics add up to the statistics of their
union.  Matrix inversion and per-request ranking run on Arrow batches with
NumPy inside Spark tasks, which meet the arms in blocks, so the catalogue may
have any size.  Random draws are hashes of (seed, policy, request, arm), so
results do not depend on partitioning, blocks or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.leaderboard import running_sum

DIM = 15
#: Names of the 15 context numbers, in vector order.
CONTEXT = ["age", "latitude", "longitude", "gender_F", "gender_M", "traffic_source_Display", "traffic_source_Email",
           "traffic_source_Facebook", "traffic_source_Organic", "traffic_source_Search", "is_morning",
           "is_afternoon", "is_evening", "is_weekend", "is_weekday"]
#: Arms whose models a task holds at a time while it ranks requests.
BLOCK_ARMS = 4096
#: Scores that a task computes at a time.
SCORES_AT_ONCE = 1 << 20


# ---------------------------------------------------------------- decoding

_NUMBER = r"^(BIGINT|DECIMAL|FLOAT|DOUBLE)"


def decode_feedback(messages: DataFrame, dim: int = DIM) -> DataFrame:
    """Decode feedback messages without ever failing on one; bad ones get a reason.

    Reasons, first that applies: ``undecodable`` (not a JSON object),
    ``bad_product_id``, ``bad_reward``, ``null_vector``, ``bad_vector_length``,
    ``bad_vector_value``.  Unknown extra fields are ignored.  Typed fields are
    filled only for ``ok`` rows.
    """
    # The parser ignores what follows a value; only one whole value fits both into a list and into an object.
    in_list = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit("}")))
    m = messages.select("*", F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.v", "variant")).alias("_v"))

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("_v", f"$.{name}", kind)

    def is_number(x: Column) -> Column:
        return F.coalesce(F.schema_of_variant(x).rlike(_NUMBER), F.lit(False))

    pid, reward = field("product_id", "string"), field("reward", "double")
    vec, entries = field("context_vector", "variant"), field("context_vector", "array<variant>")
    reason = (F.when(~F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)), F.lit("undecodable"))
              .when(pid.isNull() | ~pid.rlike(r"\A-?\d+\z") | pid.try_cast("long").isNull(), F.lit("bad_product_id"))
              .when(~is_number(field("reward", "variant")) | ~reward.isin(0.0, 1.0), F.lit("bad_reward"))
              .when(vec.isNull() | (F.schema_of_variant(vec) == "VOID"), F.lit("null_vector"))
              .when(F.coalesce(F.size(entries), F.lit(-1)) != dim, F.lit("bad_vector_length"))
              .when(F.exists(entries, lambda x: ~is_number(x)), F.lit("bad_vector_value")))
    m = m.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return m.select(
        *[c for c in messages.columns if c != "value"], "value",
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"), "reason",
        F.when(ok, field("event_id", "string")).alias("event_id"),
        F.when(ok, pid.try_cast("long")).alias("product_id"),
        F.when(ok, reward.cast("int")).alias("reward"),
        F.when(ok, field("context_vector", "array<double>")).alias("context_vector"),
        F.when(ok, field("timestamp", "long")).alias("timestamp"))


_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_history_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Positional parse of visit-log CSV lines: id, ``dim`` numbers, product id, reward.

    Fields are split on every comma (no quoting).  The header, lines with
    fewer than ``dim + 3`` fields, and lines whose numbers do not read are
    skipped; fields after the reward are ignored.
    """
    f = F.split(F.col("line"), ",", -1)
    ctx = F.slice(f, 2, dim)
    prod, rew = F.get(f, dim + 1), F.get(f, dim + 2)
    good = ((F.size(f) >= dim + 3) & (F.element_at(f, 1) != "event_id")
            & F.forall(ctx, lambda x: x.rlike(_DECIMAL)) & rew.rlike(r"\A[+-]?\d+\z")
            & rew.try_cast("int").isNotNull())
    return lines.where(good).select(
        "line_number", F.element_at(f, 1).alias("event_id"), prod.alias("product_id"),
        rew.try_cast("int").alias("reward"),
        F.transform(ctx, lambda x: F.trim(x).cast("double")).alias("context_vector"),
        F.lit(0).cast("long").alias("timestamp"))


def clean_id(c: Column) -> Column:
    """An id read as an integer after trimming white space, else -1."""
    return F.coalesce(F.trim(c).try_cast("long"), F.lit(-1).cast("long"))


def ordered_test_split(df: DataFrame, order: str, test_fraction: float = 0.2, bucket: int = 1 << 16) -> DataFrame:
    """Tag rows ``train`` or ``test``: the last ``ceil(test_fraction * n)`` rows in ``order`` test.

    Each row's position comes from a bucketed running count (bucket totals,
    their prefix sums, then a window inside one bucket), so no task ranks
    the whole log.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    pos = running_sum(df.withColumn("_one", F.lit(1)).withColumn("_b", F.floor(F.col(order) / bucket)),
                      [], "_b", [F.col(order)], "_one", "_pos")
    cut = n - F.ceil(n * test_fraction)
    return pos.withColumn("part", F.when(F.col("_pos") > cut, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_one", "_b", "_pos")


# ---------------------------------------------------------------- LinUCB statistics

def _upper(dim: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dim) for j in range(i, dim)]


def linucb_stats(events: DataFrame, arm: str = "arm", x: str = "context_vector", r: str = "reward",
                 dim: int = DIM, lam: float = 1.0, with_identity: bool = True) -> DataFrame:
    """Per arm: ``events``, ``a`` (row-major ``dim`` x ``dim``) and ``b``.

    One aggregation with d(d+1)/2 sums of products and d reward-weighted
    sums; ``lam I`` is added once per arm when ``with_identity``.
    """
    xs = [F.col(x)[i] for i in range(dim)]
    pairs = _upper(dim)
    agg = events.groupBy(arm).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(xs[i] * xs[j]).alias(f"_s{i}_{j}") for i, j in pairs],
        *[F.sum(F.col(r) * xs[i]).alias(f"_b{i}") for i in range(dim)])
    diag = lam if with_identity else 0.0

    def cell(i: int, j: int) -> Column:
        s = F.col(f"_s{min(i, j)}_{max(i, j)}")
        return (s + F.lit(diag)) if i == j else s

    a = F.array(*[F.array(*[cell(i, j) for j in range(dim)]) for i in range(dim)])
    b = F.array(*[F.col(f"_b{i}").cast("double") for i in range(dim)])
    return agg.select(F.col(arm).alias("arm"), "events", a.alias("a"), b.alias("b"))


def linucb_add(state: DataFrame, batch: DataFrame, dim: int = DIM, lam: float = 1.0) -> DataFrame:
    """State plus a batch of raw sums (no identity in the batch); a new arm starts from ``lam I``."""
    eye = F.array(*[F.array(*[F.lit(lam if i == j else 0.0) for j in range(dim)]) for i in range(dim)])
    zero = F.array(*[F.lit(0.0) for _ in range(dim)])
    s = state.select("arm", F.col("events").alias("e0"), F.col("a").alias("a0"), F.col("b").alias("b0"))
    t = batch.select("arm", F.col("events").alias("e1"), F.col("a").alias("a1"), F.col("b").alias("b1"))
    j = s.join(t, "arm", "full_outer")

    def add2(p: Column, q: Column) -> Column:
        return F.zip_with(p, q, lambda u, w: F.zip_with(u, w, lambda y, z: y + z))

    return j.select(
        "arm", (F.coalesce("e0", F.lit(0)) + F.coalesce("e1", F.lit(0))).alias("events"),
        add2(F.coalesce("a0", eye), F.coalesce("a1", F.array(*[zero for _ in range(dim)]))).alias("a"),
        F.zip_with(F.coalesce("b0", zero), F.coalesce("b1", zero), lambda y, z: y + z).alias("b"))


def _matrices(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim, dim))
    return np.stack([np.stack(list(m)) for m in series]).astype(float)


def linucb_solve(state: DataFrame, dim: int = DIM) -> DataFrame:
    """Per arm: ``a_inv``, ``b`` and ``theta = a_inv b``, inverting a batch of matrices at a time."""
    schema = T.StructType([T.StructField("arm", T.LongType()),
                           T.StructField("a_inv", T.ArrayType(T.ArrayType(T.DoubleType()))),
                           T.StructField("b", T.ArrayType(T.DoubleType())),
                           T.StructField("theta", T.ArrayType(T.DoubleType()))])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            a = _matrices(pdf["a"], dim)
            b = np.stack(list(pdf["b"])).astype(float) if len(pdf) else np.zeros((0, dim))
            inv = np.linalg.inv(a)
            theta = np.einsum("nij,nj->ni", inv, b)
            yield pd.DataFrame({"arm": pdf["arm"].astype("int64"), "a_inv": [m.tolist() for m in inv],
                                "b": [v.tolist() for v in b], "theta": [v.tolist() for v in theta]})

    from eventide.session import ship_package
    ship_package(state.sparkSession)
    return state.select("arm", "a", "b").mapInPandas(solve, schema)


def models_or_cold_start(arms: DataFrame, models: DataFrame, dim: int = DIM) -> DataFrame:
    """Every arm with its model; an arm without one gets ``a_inv = I``, ``b = 0``, ``theta = 0``."""
    eye = F.array(*[F.array(*[F.lit(1.0 if i == j else 0.0) for j in range(dim)]) for i in range(dim)])
    zero = F.array(*[F.lit(0.0) for _ in range(dim)])
    return (arms.select("arm").distinct().join(models, "arm", "left")
            .select("arm", F.coalesce("a_inv", eye).alias("a_inv"), F.coalesce("b", zero).alias("b"),
                    F.coalesce("theta", zero).alias("theta")))


# ---------------------------------------------------------------- ranking

ScoreFn = Callable[[np.ndarray, np.ndarray, dict, pd.DataFrame], np.ndarray]


def ucb_scores(x: np.ndarray, params: dict, alpha: float) -> np.ndarray:
    """``x . theta + alpha sqrt(x^T a_inv x)`` for every request row and arm."""
    mean = x @ params["theta"].T
    var = np.empty_like(mean)
    step = 64
    for s in range(0, len(params["arms"]), step):
        xa = np.einsum("nd,mde->nme", x, params["a_inv"][s:s + step])
        var[:, s:s + step] = np.einsum("nme,ne->nm", xa, x)
    return mean + alpha * np.sqrt(np.maximum(var, 0.0))


def _block_arrays(rows: list[pd.DataFrame], columns: list[str], dim: int) -> dict:
    """The models of one block as arrays, by arm."""
    pdf = pd.concat(rows).sort_values("arm")
    out = {"arms": pdf["arm"].to_numpy(dtype="int64")}
    for c in columns:
        if c == "a_inv":
            out[c] = _matrices(pdf[c], dim)
        elif c == "theta":
            out[c] = np.stack(list(pdf[c])).astype(float)
        elif c not in ("arm", "b"):
            out[c] = pdf[c].to_numpy()
    return out


def rank_requests(requests: DataFrame, id_cols: list[str], models: DataFrame, score: ScoreFn,
                  k: int | None, extra_cols: list[str] | None = None, dim: int = DIM,
                  x_col: str = "context_vector", block_arms: int = BLOCK_ARMS) -> DataFrame:
    """Score every arm for every request; keep the ``k`` best (or all when None).

    ``score(x, keys, params, batch)`` returns an (n, arms) matrix; ranking is
    by score descending, ties to the smaller arm.  It may instead return a
    pair (ranking keys, reported scores) when a policy ranks by a random draw
    but reports its own estimate.  A score must depend on its request and arm
    alone.  Output: the id columns, ``rank`` (when ``k``), ``arm`` and ``score``.

    Arms are dealt into blocks of about ``block_arms``.  A task reads the
    models of one block, then passes a share of the requests by them and keeps
    the best ``k`` of each, which are merged per request.  So neither the
    driver nor any task holds all models, and block sizes do not change results.
    """
    from eventide.session import ship_package
    spark = requests.sparkSession
    ship_package(spark)
    models = models.persist()
    blocks = max(1, -(-models.count() // block_arms))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns, extra = models.columns, extra_cols or []
    ids = [requests.schema[c] for c in id_cols]
    block_of = F.pmod(F.xxhash64("arm"), F.lit(blocks)).cast("int")
    dealt = models.select(
        block_of.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(0).alias("asks"),
        *[F.lit("0").cast(f.dataType).alias(f"id_{f.name}") for f in ids],
        *[F.col(c).alias(f"model_{c}") for c in columns])
    asked = requests.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64(*id_cols), F.lit(shares)).cast("int").alias("share"), F.lit(1).alias("asks"),
        *[F.col(c).alias(f"id_{c}") for c in id_cols], F.col(x_col).alias("x"),
        *[F.col(c).alias(f"with_{c}") for c in extra], F.lit(0).cast("long").alias("model_arm"))
    both = (dealt.unionByName(asked, allowMissingColumns=True).repartition("block", "share")
            .sortWithinPartitions("block", "share", "asks"))
    schema = T.StructType([*ids, T.StructField("arm", T.LongType()), T.StructField("by", T.DoubleType()),
                           T.StructField("score", T.DoubleType())])

    def best(pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
        x = np.stack(list(pdf["x"])).astype(float)
        asking = pdf[[f"id_{c}" for c in id_cols]].set_axis(id_cols, axis=1).assign(**{c: pdf[f"with_{c}"] for c in extra})
        by = score(x, asking[id_cols[0]].to_numpy(), params, asking)
        by, reported = by if isinstance(by, tuple) else (by, by)
        arms = params["arms"]
        kept = min(k or len(arms), len(arms))
        cols = np.argsort(-by, axis=1, kind="stable")[:, :kept].reshape(-1)
        rows = np.repeat(np.arange(len(pdf)), kept)
        return pd.DataFrame({c: asking[c].to_numpy()[rows] for c in id_cols} | {
            "arm": arms[cols], "by": np.asarray(by, float)[rows, cols], "score": np.asarray(reported, float)[rows, cols]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, rows, params = None, [], None
        for pdf in batches:
            for at, part in pdf.groupby(["block", "share"], sort=False):
                if at != here:
                    here, rows, params = at, [], None
                known = part[part["asks"] == 0]
                if len(known):
                    rows.append(known[[f"model_{c}" for c in columns]].set_axis(columns, axis=1))
                asks = part[part["asks"] == 1]
                if len(asks) and rows:
                    params = params or _block_arrays(rows, columns, dim)
                    step = max(1, SCORES_AT_ONCE // len(params["arms"]))
                    for at_row in range(0, len(asks), step):
                        yield best(asks.iloc[at_row:at_row + step], params)

    found = both.mapInPandas(run, schema)
    if not k:
        return found.drop("by")
    rank = F.row_number().over(Window.partitionBy(*id_cols).orderBy(F.desc("by"), "arm"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(*id_cols, "rank", "arm", "score")


def draws(seed: int, policy: int, keys: np.ndarray, arms: np.ndarray, nth: int = 0) -> np.ndarray:
    """Uniform numbers between 0 and 1, fixed by (seed, policy, request key, arm, nth)."""
    def mix(z: np.ndarray) -> np.ndarray:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the finaliser of SplitMix64
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        return z ^ (z >> np.uint64(31))

    start = mix(np.array([seed << 20 ^ policy << 10 ^ nth], np.uint64))
    by_key = mix(np.asarray(keys).astype(np.int64).view(np.uint64) + start)
    both = mix(by_key[:, None] ^ mix(np.asarray(arms, np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))[None, :])
    return ((both >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


def normal_draws(seed: int, policy: int, keys: np.ndarray, arms: np.ndarray, nth: int = 0) -> np.ndarray:
    """Standard normal numbers, fixed like ``draws``."""
    u, v = (draws(seed, policy, keys, arms, 2 * nth + i) for i in (0, 1))
    return np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v)


def beta_draws(seed: int, policy: int, keys: np.ndarray, arms: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Beta(a, b) numbers with a and b of at least 1, one pair for each request and arm, fixed like ``draws``."""
    def gamma(shape: np.ndarray, first: int) -> np.ndarray:
        # Marsaglia and Tsang: a cubed normal number is kept or drawn again
        d = shape - 1 / 3
        c, out = 1 / np.sqrt(9 * d), np.full(shape.shape, np.nan)
        for nth in range(first, first + 60, 2):
            z = normal_draws(seed, policy, keys, arms, nth)
            v = np.maximum(1 + c * z, 1e-300) ** 3
            kept = np.isnan(out) & (1 + c * z > 0) & (
                np.log(draws(seed, policy, keys, arms, 2 * nth + 2)) < z * z / 2 + d - d * v + d * np.log(v))
            out[kept] = (d * v)[kept]
            if not np.isnan(out).any():
                break
        return np.where(np.isnan(out), shape, out)

    x = gamma(a, 0)
    return x / (x + gamma(b, 100))


# ---------------------------------------------------------------- replay

def replay_metrics(recs: DataFrame, log: DataFrame, k: int = 5) -> DataFrame:
    """Offline replay: keep visits whose logged arm is among the policy's ``k``; score those.

    ``recs`` has (line_number, arm, score) rows; ``log`` has the test
    visits (line_number, arm, reward).  CTR, its standard error and AUC use
    the kept visits; recall uses every clicked test visit; precision is
    recall over ``k``.  AUC compares the logged arm's score of kept clicked
    and kept unclicked visits, ties counting half.
    """
    kept = (log.select("line_number", "arm", "reward")
            .join(recs.select("line_number", "arm", "score"), ["line_number", "arm"])).persist()
    per_score = kept.groupBy("score").agg(F.count_if(F.col("reward") == 1).alias("pos"),
                                          F.count_if(F.col("reward") != 1).alias("neg"))
    ranked = running_sum(per_score.withColumn("_b", F.floor(F.col("score") * 1000)), [], "_b",
                         [F.col("score")], "neg", "_neg_upto")
    visits = log.select(F.count(F.lit(1))).scalar()
    clicked = log.select(F.count_if(F.col("reward") == 1)).scalar()
    n_kept = kept.select(F.count(F.lit(1))).scalar()
    clicks = kept.select(F.count_if(F.col("reward") == 1)).scalar()
    auc_num = ranked.select(F.sum(F.col("pos") * (F.col("_neg_upto") - F.col("neg") * 0.5))).scalar()
    pairs = kept.select(F.count_if(F.col("reward") == 1) * F.count_if(F.col("reward") != 1)).scalar()
    ctr = F.try_divide(clicks, n_kept)
    recall = F.try_divide(clicks, clicked)
    spark = log.sparkSession
    return spark.range(1).select(
        visits.alias("visits"), n_kept.alias("kept"), clicks.alias("clicks"), ctr.alias("ctr"),
        F.sqrt(ctr * (1 - ctr) / n_kept).alias("se"), recall.alias("recall"), (recall / k).alias("precision"),
        F.try_divide(auc_num, pairs.cast("double")).alias("auc"))


def inverse_propensity(log: DataFrame, offered: DataFrame, ids: list[str], k: int) -> DataFrame:
    """The click rate a policy would earn, from a log whose arms were shown with unequal shares.

    ``log`` has ``ids``, ``arm`` and ``reward``; ``offered`` has the policy's
    ``k`` arms per visit.  ``ips`` divides the weighted clicks by all visits,
    ``snips`` by the weights of the visits where the policy offers the logged arm.
    """
    shares = log.groupBy("arm").agg(F.count("*").alias("shown"))
    judged = (log.join(offered.select(*ids, "arm", F.lit(1).alias("match")), [*ids, "arm"], "left").join(shares, "arm"))
    weight = F.col("match") / F.col("shown")  # the inverse share, in units of 1 / events
    sums = judged.agg(F.count("*").alias("events"), F.count("match").alias("matched"),
                      F.count_if((F.col("reward") == 1) & F.col("match").isNotNull()).alias("clicks"),
                      F.avg("reward").alias("logged_ctr"), F.sum(F.col("reward") * weight).alias("won"),
                      F.sum(weight).alias("weights"))
    return sums.select("events", "matched", "clicks", "logged_ctr",
                       F.when(F.col("events") > 0, F.coalesce("won", F.lit(0.0)) / k).alias("ips"),
                       F.try_divide("won", "weights").alias("snips"))
