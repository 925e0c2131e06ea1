"""Recommender jobs: feedback decoding, LinUCB training and ranking, policies and offline replay.

Feedback comes from two places: the past visit log (CSV text lines) and the
live feedback topic (JSON messages).  Both are parsed into one event shape
(arm, reward, 15-number context) that the LinUCB statistics aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.core import distinct_messages, hashed_uniform, iso_ts, time_flags
from eventide.operators import bandits as bd
from eventide.operators.encoding import (
    fit_encoder, load_encoder, one_hot, save_encoder, scaled, svd_embedding, tfidf)
from eventide.sources.sinks import earliest_per_key, latest_per_key, read_versioned, write_versioned
from eventide.sources.tables import read_table

SEED = 1237
K = 5
ALPHA = 1.0


def decoded_feedback(spark: SparkSession, root: str) -> DataFrame:
    return bd.decode_feedback(distinct_messages(read_table(spark, root, "rec_feedback")))


def feedback_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feedback message, typed when good; bad ones are put aside in a side table with their reason."""
    quarantined_feedback(spark, root)
    return decoded_feedback(spark, root).select(
        "kafka_partition", "kafka_offset", "status", "reason", "event_id", "product_id", "reward",
        "context_vector", "timestamp")


def quarantined_feedback(spark: SparkSession, root: str) -> DataFrame:
    """The side table of bad feedback messages with their reason and original text."""
    place = session.table_path(spark, root, "quarantine/feedback")
    write_versioned(decoded_feedback(spark, root).where(F.col("status") == "quarantined").select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "key", "value", "reason"), place)
    return read_versioned(spark, place)


def live_events(spark: SparkSession, root: str) -> DataFrame:
    """Good live feedback as (arm, reward, context_vector)."""
    return (decoded_feedback(spark, root).where(F.col("status") == "ok")
            .select(F.col("product_id").alias("arm"), "reward", "context_vector", "kafka_partition", "kafka_offset"))


def history_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """The past visit log parsed into feedback rows."""
    return bd.parse_history_lines(read_table(spark, root, "rec_history_lines"))


def history_events(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose product id reads as an integer, as (arm, reward, context_vector)."""
    h = history_lines_parse(spark, root)
    arm = F.trim("product_id").try_cast("long")
    return h.where(arm.isNotNull()).select(arm.alias("arm"), "reward", "context_vector")


def log_split(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned visits of the past log, split in log order: first 80% train, last 20% test."""
    h = history_lines_parse(spark, root)
    cleaned = h.select("line_number", bd.clean_id(F.col("event_id")).alias("event_id"),
                       bd.clean_id(F.col("product_id")).alias("arm"), "reward", "context_vector")
    return bd.ordered_test_split(cleaned, "line_number").select(
        "line_number", "event_id", "arm", "reward", "context_vector", "part")


def logged_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Click rate of the logged recommendations: history, live, and both."""
    h = history_lines_parse(spark, root).select(F.lit("history").alias("source"), "reward")
    live = live_events(spark, root).select(F.lit("live").alias("source"), "reward")
    both = h.unionByName(live)
    tagged = both.select(F.explode(F.array(F.col("source"), F.lit("all"))).alias("source"), "reward")
    return (tagged.groupBy("source").agg(F.count(F.lit(1)).alias("events"),
                                         F.count_if(F.col("reward") == 1).alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("events")))


def linucb_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-arm LinUCB statistics over the history and the good live feedback."""
    ev = history_events(spark, root).unionByName(live_events(spark, root).select("arm", "reward", "context_vector"))
    return bd.linucb_stats(ev)


def linucb_update(spark: SparkSession, root: str) -> DataFrame:
    """History statistics plus the live batch: equals fitting both at once."""
    state = bd.linucb_stats(history_events(spark, root))
    batch = bd.linucb_stats(live_events(spark, root).select("arm", "reward", "context_vector"), with_identity=False)
    return bd.linucb_add(state, batch)


def linucb_solve(spark: SparkSession, root: str) -> DataFrame:
    """Each arm's inverse matrix and weight vector."""
    return bd.linucb_solve(linucb_fit(spark, root))


def published_models(models: DataFrame) -> DataFrame:
    """Models in the serving store's shape: key ``linucb:<arm>``, product id text, ``a_inv``, ``b``."""
    return models.select(F.concat(F.lit("linucb:"), F.col("arm").cast("string")).alias("key"),
                         F.col("arm").cast("string").alias("product_id"), "a_inv", "b")


def linucb_train_job(spark: SparkSession, root: str) -> DataFrame:
    """The trainer's published store: one model per arm over history then live feedback.

    Sums do not depend on event order, so the final store equals a batch fit
    over both sources; the streaming trainer (``eventide.streaming.trainer``)
    reaches the same store incrementally.
    """
    store = session.table_path(spark, root, "click_models")
    write_versioned(published_models(linucb_solve(spark, root)), store)
    return read_versioned(spark, store)


def policy_value_ips(spark: SparkSession, root: str) -> DataFrame:
    """What a LinUCB policy trained on the history would earn from the live feedback.

    The logged products were not shown evenly, so each visit whose product the
    policy offers counts by the inverse of that product's share of the log.
    """
    log = (live_events(spark, root).select("kafka_partition", "kafka_offset", "arm", "reward", "context_vector")).persist()
    offered = bd.rank_requests(log, ["kafka_partition", "kafka_offset"], history_models(spark, root), _ucb(ALPHA), K)
    return bd.inverse_propensity(log, offered, ["kafka_partition", "kafka_offset"], K)


def history_models(spark: SparkSession, root: str) -> DataFrame:
    return bd.linucb_solve(bd.linucb_stats(history_events(spark, root)))


def catalogue_models(spark: SparkSession, root: str) -> DataFrame:
    arms = read_table(spark, root, "catalog_products", ["product_id"]).select(F.col("product_id").alias("arm"))
    return bd.models_or_cold_start(arms, history_models(spark, root))


def _ucb(alpha: float):
    def score(x, keys, p, batch):
        return bd.ucb_scores(x, p, alpha)
    return score


def linucb_score(spark: SparkSession, root: str) -> DataFrame:
    """Upper-confidence score of every catalogue product for every live feedback context."""
    req = live_events(spark, root).select("kafka_partition", "kafka_offset", "context_vector")
    return bd.rank_requests(req, ["kafka_partition", "kafka_offset"], catalogue_models(spark, root),
                            _ucb(ALPHA), k=None)


def recommend_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five best products for each live feedback context, cold-start products included."""
    req = live_events(spark, root).select("kafka_partition", "kafka_offset", "context_vector")
    return bd.rank_requests(req, ["kafka_partition", "kafka_offset"], catalogue_models(spark, root),
                            _ucb(ALPHA), k=K).select("kafka_partition", "kafka_offset", "rank", "arm", "score")


# ---------------------------------------------------------------- policies over the split log

def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = log_split(spark, root)
    return s.where(F.col("part") == "train"), s.where(F.col("part") == "test")


def _train_models(train: DataFrame) -> DataFrame:
    return bd.linucb_solve(bd.linucb_stats(train.select("arm", "reward", "context_vector")))


POLICY_CODES = {"random": 1, "popularity": 2, "lin_greedy": 3, "linucb": 4, "lin_ts": 5, "clusters_ts": 6}


def _uniform_scores(seed: int, code: int):
    """Uniform random ranking; the reported score is a constant, since the draw says nothing."""
    def score(x, keys, p, batch):
        drawn = bd.draws(seed, code, keys, p["arms"])
        return drawn, np.full_like(drawn, 0.5)
    return score


def random_recs(train: DataFrame, test: DataFrame, seed: int = SEED, k: int = K) -> DataFrame:
    arms = train.select("arm").distinct()
    return bd.rank_requests(test, ["line_number"], arms, _uniform_scores(seed, POLICY_CODES["random"]), k)


def popularity_recs(train: DataFrame, test: DataFrame, seed: int = SEED, k: int = K) -> DataFrame:
    """Draws without replacement with weight proportional to each arm's train click rate.

    Keys ``log(u) / w`` (Efraimidis and Spirakis): the largest k are a
    weighted sample.  Zero-weight arms rank after every positive one, at
    random.  The reported score is the arm's click rate.
    """
    weights = train.groupBy("arm").agg(F.avg("reward").alias("weight"))
    code = POLICY_CODES["popularity"]

    def score(x, keys, p, batch):
        w = p["weight"].astype(float)
        u = bd.draws(seed, code, keys, p["arms"])
        out = np.where(w > 0, np.log(u) / np.where(w > 0, w, 1.0), -1e300 * (2.0 - u))
        return out, np.broadcast_to(w, out.shape)

    return bd.rank_requests(test, ["line_number"], weights, score, k)


def lin_greedy_recs(train: DataFrame, test: DataFrame, seed: int = SEED, k: int = K, eps: float = 0.1) -> DataFrame:
    """Top k by ``x . theta``; for a fraction ``eps`` of visits, k uniform arms instead.

    Whether a visit explores is a hashed draw of (seed, visit); either way the
    reported score is the predicted click value ``x . theta``.
    """
    code = POLICY_CODES["lin_greedy"]
    flagged = test.withColumn("explored", hashed_uniform(seed, F.lit(code), F.col("line_number")) < eps)

    def score(x, keys, p, batch):
        greedy = x @ p["theta"].T
        explored = batch["explored"].to_numpy().astype(bool)[:, None]
        return np.where(explored, bd.draws(seed, code, keys, p["arms"]), greedy), greedy

    return bd.rank_requests(flagged, ["line_number", "explored"], _train_models(train), score, k)


def linucb_recs(train: DataFrame, test: DataFrame, k: int = K, alpha: float = ALPHA) -> DataFrame:
    return bd.rank_requests(test, ["line_number"], _train_models(train), _ucb(alpha), k)


def lin_ts_recs(train: DataFrame, test: DataFrame, seed: int = SEED, k: int = K, alpha: float = ALPHA) -> DataFrame:
    """Thompson sampling: ``x . theta + z alpha sqrt(x^T a_inv x)`` with a normal draw ``z`` per arm."""
    code = POLICY_CODES["lin_ts"]

    def score(x, keys, p, batch):
        mean = x @ p["theta"].T
        spread = bd.ucb_scores(x, p, 1.0) - mean
        return mean + alpha * bd.normal_draws(seed, code, keys, p["arms"]) * spread

    return bd.rank_requests(test, ["line_number"], _train_models(train), score, k)


def clusters_ts_recs(train: DataFrame, test: DataFrame, seed: int = SEED, k: int = K, clusters: int = 10) -> DataFrame:
    """Cluster contexts, then Thompson-sample each arm's click rate within the visit's cluster."""
    km = KMeans(k=clusters, seed=seed, featuresCol="_v", predictionCol="cluster").fit(
        train.select(array_to_vector("context_vector").alias("_v")))
    tr = km.transform(train.withColumn("_v", array_to_vector("context_vector")))
    counts = tr.groupBy("arm").agg(
        *[F.count_if(F.col("cluster") == c).alias(f"n{c}") for c in range(clusters)],
        *[F.count_if((F.col("cluster") == c) & (F.col("reward") == 1)).alias(f"c{c}") for c in range(clusters)])
    te = km.transform(test.withColumn("_v", array_to_vector("context_vector"))).drop("_v")
    code = POLICY_CODES["clusters_ts"]

    def score(x, keys, p, batch):
        mine = batch["cluster"].to_numpy().astype(int)
        shown, clicked = (np.stack([p[f"{x}{c}"] for c in range(clusters)]).astype(float)[mine] for x in "nc")
        return bd.beta_draws(seed, code, keys, p["arms"], 1 + clicked, 1 + shown - clicked)

    return bd.rank_requests(te, ["line_number"], counts, score, k, extra_cols=["cluster"])


def _policy_table(recs: DataFrame, with_explored: bool = False) -> DataFrame:
    cols = ["line_number", "rank", "arm"] + (["explored"] if with_explored else [])
    return recs.select(*cols)


def policy_random(spark: SparkSession, root: str) -> DataFrame:
    """Five distinct train arms drawn uniformly for each test visit."""
    train, test = _split(spark, root)
    return _policy_table(random_recs(train, test))


def policy_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Five distinct arms drawn in proportion to their train click rate for each test visit."""
    train, test = _split(spark, root)
    return _policy_table(popularity_recs(train, test))


def policy_lin_greedy(spark: SparkSession, root: str) -> DataFrame:
    """Top five by predicted click value, or five random arms for a tenth of the visits."""
    train, test = _split(spark, root)
    return _policy_table(lin_greedy_recs(train, test), with_explored=True)


def policy_lin_ts(spark: SparkSession, root: str) -> DataFrame:
    """Top five by weights drawn around the LinUCB estimate, per visit."""
    train, test = _split(spark, root)
    return _policy_table(lin_ts_recs(train, test))


def policy_clusters_ts(spark: SparkSession, root: str) -> DataFrame:
    """Top five by click rates sampled within the visit's context cluster."""
    train, test = _split(spark, root)
    return _policy_table(clusters_ts_recs(train, test))


def replay_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Offline replay of LinUCB fitted once on the train visits and frozen."""
    train, test = _split(spark, root)
    return bd.replay_metrics(linucb_recs(train, test), test)


def compare_policies(spark: SparkSession, root: str) -> DataFrame:
    """Six policies trained on the first 80% of the log, each scored by replay on the rest."""
    train, test = _split(spark, root)
    train, test = train.cache(), test.cache()
    recs = {"random": random_recs(train, test), "popularity": popularity_recs(train, test),
            "lin_greedy": lin_greedy_recs(train, test), "linucb": linucb_recs(train, test),
            "lin_ts": lin_ts_recs(train, test), "clusters_ts": clusters_ts_recs(train, test)}
    out = None
    for name, r in recs.items():
        m = bd.replay_metrics(r, test).select(F.lit(name).alias("policy"), "*")
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- encoders and contexts

USER_NUMERIC = ["age", "latitude", "longitude"]
USER_CATEGORICAL = ["gender", "traffic_source"]


def current_shop_users(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(read_table(spark, root, "shop_users"), ["user_id"], [iso_ts("updated_at")])


def encode_users(users: DataFrame, enc) -> DataFrame:
    """Users as scaled numbers and one-hot categories, without personal fields."""
    return users.select("user_id", *[scaled(c, *enc.bounds[c]).alias(c) for c in USER_NUMERIC],
                        *[x for c in USER_CATEGORICAL for x in one_hot(c, enc.vocab[c])])


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """Encoded current users; the fitted scaling and vocabularies are stored for reuse."""
    users = current_shop_users(spark, root)
    enc = fit_encoder(users, USER_NUMERIC, USER_CATEGORICAL)
    path = session.table_path(spark, root, "all_users_encoding")
    save_encoder(spark, enc, path)
    return encode_users(users, load_encoder(spark, path))


#: Users created from then on count as new: the encoding is fitted without them.
NEW_SINCE = "2026-09-01 00:00:00"


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of each user with what the encoding needs; equal times go to the greatest values."""
    order = [iso_ts("updated_at"), *map(F.col, ["created_at", "age", "gender", "latitude", "longitude", "traffic_source"])]
    users = read_table(spark, root, "shop_users", [
        "user_id", "updated_at", "created_at", *USER_NUMERIC, *USER_CATEGORICAL])
    return latest_per_key(users, ["user_id"], order)


def encode_new_users(spark: SparkSession, root: str, since: str = NEW_SINCE) -> DataFrame:
    """Users who signed up after the encoding was fitted, encoded by its stored state alone.

    New users may lie outside the fitted range, and get no column of their own
    for a value that nobody had before.
    """
    users, place = current_users(spark, root), session.table_path(spark, root, "user_encoding")
    is_new = iso_ts("created_at") >= F.lit(since).cast("timestamp")
    save_encoder(spark, fit_encoder(users.where(~is_new), USER_NUMERIC, USER_CATEGORICAL), place)
    encoded = encode_users(users.where(is_new), load_encoder(spark, place))
    return encoded.select("user_id", *[F.col(c) if c in encoded.columns else F.lit(0.0).alias(c) for c in bd.CONTEXT[:10]])


#: The mailing goes out on a Friday evening: its time flags, in the order of the context.
MAILING_FLAGS = {"is_evening": 1.0, "is_weekday": 1.0}


def campaign_recommendations(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The ``k`` products with the highest predicted click value for every user, for one mailing.

    A mailing cannot explore, so scores carry no bonus.  Products and their
    models come from the published store.
    """
    linucb_train_job(spark, root)
    theta = F.transform("a_inv", lambda row: F.reduce(F.zip_with(row, "b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x))
    models = read_versioned(spark, session.table_path(spark, root, "click_models")).select(
        F.col("product_id").cast("long").alias("arm"), theta.alias("theta"))
    users = current_users(spark, root)
    encoded = encode_users(users, fit_encoder(users, USER_NUMERIC, USER_CATEGORICAL))
    context = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) if c in encoded.columns else F.lit(MAILING_FLAGS.get(c, 0.0))
                        for c in bd.CONTEXT])
    return bd.rank_requests(encoded.select("user_id", context.alias("context_vector")), ["user_id"], models,
                            lambda x, keys, p, batch: x @ p["theta"].T, k)


def context_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 15-number visit context for each order's first version: user features and time flags."""
    users = current_shop_users(spark, root)
    enc = fit_encoder(users, USER_NUMERIC, USER_CATEGORICAL)
    feats = encode_users(users, enc)
    orders = read_table(spark, root, "shop_orders", ["order_id", "user_id", "created_at", "updated_at"])
    visits = earliest_per_key(orders, ["order_id"], [iso_ts("updated_at")])
    v = visits.select("order_id", "user_id", *time_flags(iso_ts("created_at")))
    j = v.join(feats, "user_id", "left")
    ctx = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in j.columns else F.lit(0.0)
                    for c in bd.CONTEXT])
    return j.select("order_id", "user_id", ctx.alias("context"))


#: Products listed by id in the product flag feature.
FLAGGED_IDS = list(range(1, 21))


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled price, listed-id flag and one-hot category per catalogue product."""
    p = read_table(spark, root, "catalog_products", ["product_id", "category", "retail_price"])
    enc = fit_encoder(p, ["retail_price"], ["category"])
    cats = F.array(*[F.when(F.col("category") == v, 1.0).otherwise(0.0) for v in enc.vocab["category"]])
    return p.select("product_id", scaled("retail_price", *enc.bounds["retail_price"]).alias("price"),
                    F.when(F.col("product_id").isin(FLAGGED_IDS), 1.0).otherwise(0.0).alias("flagged"),
                    cats.alias("categories"))


def product_text_embedding(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten-number text vector per product: TF-IDF of name and description reduced by SVD."""
    p = read_table(spark, root, "catalog_products", ["product_id", "name", "description"])
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit("")))
    return svd_embedding(tfidf(p, "product_id", text), "product_id", k)


def attribute(shown: DataFrame, visit: list[str], order: list[str], carried: list[str]) -> DataFrame:
    """One event per visit: the best-ranked clicked item with reward 1, else the first item with reward 0.

    ``shown`` has a row for each item with ``clicked``; ``order`` ranks them.
    """
    best = F.min(F.struct((~F.col("clicked")).alias("_missed"), *order, *carried)).alias("m")
    return shown.groupBy(*visit).agg(best).select(
        *visit, *[F.col(f"m.{c}").alias(c) for c in carried], F.when(F.col("m._missed"), 0).otherwise(1).alias("reward"))


def attribute_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Each visit's feedback messages reduced to one event.

    A visit is what shares an event id; its items rank in the order of their messages.
    """
    shown = (decoded_feedback(spark, root).where("status = 'ok'")
             .withColumn("clicked", F.col("reward") == 1))
    return attribute(shown, ["event_id"], ["kafka_partition", "kafka_offset"], ["product_id", "context_vector"])


# Expected results stated in SQL over the raw tables, for testing the jobs above.
_FB = """
fb AS (SELECT DISTINCT * FROM rec_feedback),
fj AS (SELECT kafka_partition, kafka_offset, value,
              CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj FROM fb),
fr AS (SELECT *,
         CASE WHEN is_obj THEN json_extract_string(value, '$.product_id') END AS pid,
         CASE WHEN is_obj THEN json_extract(value, '$.reward') END AS rw,
         CASE WHEN is_obj THEN json_extract(value, '$.context_vector') END AS cv FROM fj),
fq AS (SELECT *,
         CASE WHEN NOT is_obj THEN 'undecodable'
              WHEN pid IS NULL OR NOT regexp_full_match(pid, '-?[0-9]+')
                   OR TRY_CAST(pid AS BIGINT) IS NULL THEN 'bad_product_id'
              WHEN NOT coalesce(json_type(rw) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                 AND TRY_CAST(CAST(rw AS VARCHAR) AS DOUBLE) IN (0, 1), false) THEN 'bad_reward'
              WHEN cv IS NULL OR json_type(cv) = 'NULL' THEN 'null_vector'
              WHEN json_type(cv) <> 'ARRAY' OR json_array_length(cv) <> 15 THEN 'bad_vector_length'
              WHEN NOT list_bool_and(list_transform(range(15),
                       lambda i: coalesce(json_type(cv, '$[' || i || ']') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)))
                   THEN 'bad_vector_value'
         END AS reason FROM fr),
fd AS (SELECT kafka_partition, kafka_offset, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status,
              reason,
              CASE WHEN reason IS NULL THEN json_extract_string(value, '$.event_id') END AS event_id,
              CASE WHEN reason IS NULL THEN CAST(pid AS BIGINT) END AS product_id,
              CASE WHEN reason IS NULL THEN CAST(CAST(CAST(rw AS VARCHAR) AS DOUBLE) AS INTEGER) END AS reward,
              CASE WHEN reason IS NULL THEN CAST(cv AS DOUBLE[]) END AS context_vector,
              CASE WHEN reason IS NULL THEN CAST(json_extract(value, '$.timestamp') AS BIGINT) END AS timestamp
       FROM fq)"""

FEEDBACK_DECODE_QUARANTINE_SQL = f"WITH {_FB} SELECT * FROM fd"

_HL = r"""
hs AS (SELECT line_number, string_split(line, ',') AS f FROM rec_history_lines),
hp AS (SELECT line_number, f[1] AS event_id, f[17] AS product_id, TRY_CAST(f[18] AS INTEGER) AS reward,
              list_transform(f[2:16], lambda x: CAST(trim(x) AS DOUBLE)) AS context_vector,
              CAST(0 AS BIGINT) AS timestamp
       FROM hs
       WHERE len(f) >= 18 AND f[1] <> 'event_id'
         AND list_bool_and(list_transform(f[2:16],
                 lambda x: regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
         AND regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)"""

HISTORY_LINES_PARSE_SQL = f"WITH {_HL} SELECT * FROM hp"

LOG_SPLIT_SQL = f"""
WITH {_HL},
c AS (SELECT line_number, coalesce(TRY_CAST(trim(event_id) AS BIGINT), -1) AS event_id,
             coalesce(TRY_CAST(trim(product_id) AS BIGINT), -1) AS arm, reward, context_vector,
             row_number() OVER (ORDER BY line_number) AS pos, count(*) OVER () AS n FROM hp)
SELECT line_number, event_id, arm, reward, context_vector,
       CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS part FROM c
"""

LOGGED_CLICK_RATE_SQL = f"""
WITH {_FB}, {_HL},
e AS (SELECT 'history' AS source, reward FROM hp UNION ALL SELECT 'live', reward FROM fd WHERE status = 'ok'),
g AS (SELECT source, count(*) AS events, count(*) FILTER (WHERE reward = 1) AS clicks FROM e GROUP BY source
      UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE reward = 1) FROM e)
SELECT source, CAST(events AS BIGINT) AS events, CAST(clicks AS BIGINT) AS clicks, clicks / events AS click_rate FROM g
"""

_FIT = f"""{_FB}, {_HL},
ev AS (SELECT TRY_CAST(trim(product_id) AS BIGINT) AS arm, reward, context_vector FROM hp
       WHERE TRY_CAST(trim(product_id) AS BIGINT) IS NOT NULL
       UNION ALL SELECT product_id, reward, context_vector FROM fd WHERE status = 'ok'),
cells AS (SELECT arm, i, j, sum(context_vector[i] * context_vector[j]) + CASE WHEN i = j THEN 1.0 ELSE 0.0 END AS v
          FROM ev, range(1, 16) ti(i), range(1, 16) tj(j) GROUP BY arm, i, j),
rows_ AS (SELECT arm, i, list(v ORDER BY j) AS r FROM cells GROUP BY arm, i),
am AS (SELECT arm, list(r ORDER BY i) AS a FROM rows_ GROUP BY arm),
bc AS (SELECT arm, k, sum(reward * context_vector[k]) AS v FROM ev, range(1, 16) tk(k) GROUP BY arm, k),
bn AS (SELECT arm, count(*) AS events FROM ev GROUP BY arm),
bv AS (SELECT bc.arm, any_value(bn.events) AS events, list(CAST(v AS DOUBLE) ORDER BY k) AS b
       FROM bc JOIN bn ON bc.arm = bn.arm GROUP BY bc.arm)"""

LINUCB_FIT_SQL = f"""
WITH {_FIT}
SELECT am.arm, CAST(bv.events AS BIGINT) AS events, am.a, bv.b FROM am JOIN bv ON am.arm = bv.arm
"""


def linucb_trainer_stream(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """The trainer run as a stream: history first, then the feedback topic replayed; the published store."""
    from eventide.streaming import trainer
    from eventide.streaming.sources import file_topic, replay
    src = session.state_path(spark, "replay", "feedback", fresh=True)
    store = trainer.TrainerStore(spark, session.state_path(spark, "trainer", fresh=True))
    checkpoint = session.state_path(spark, "checkpoints", "trainer", fresh=True)
    replay(read_table(spark, root, "rec_feedback"), src, lambda: trainer.run_trainer(
        spark, history_events(spark, root), file_topic(spark, src, "rec_feedback"), store, checkpoint,
        available_now=True), slices)
    return store.models()
