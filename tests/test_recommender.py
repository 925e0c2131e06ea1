"""Recommender jobs: decoding, parsing, LinUCB algebra, ranking, replay and the policies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import bandits as bd
from eventide.plans import recommender as rec
from tests.conftest import assert_same, duck, odd_dir, sf_dir

CASES = [
    (rec.feedback_decode_quarantine, rec.FEEDBACK_DECODE_QUARANTINE_SQL, ["kafka_partition", "kafka_offset"]),
    (rec.history_lines_parse, rec.HISTORY_LINES_PARSE_SQL, ["line_number"]),
    (rec.log_split, rec.LOG_SPLIT_SQL, ["line_number"]),
    (rec.logged_click_rate, rec.LOGGED_CLICK_RATE_SQL, ["source"]),
    (rec.linucb_fit, rec.LINUCB_FIT_SQL, ["arm"]),
    (rec.linucb_update, rec.LINUCB_FIT_SQL, ["arm"]),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[f"{c[0].__name__}" for c in CASES])
def test_job_matches_sql(spark, job, sql, keys, root):
    d = odd_dir() if root == "odd" else sf_dir(root)
    assert_same(job(spark, d), duck(d, sql), keys, tol=1e-9)


def _events(spark, rows, dim=2):
    return spark.createDataFrame(rows, "arm long, reward int, context_vector array<double>")


def test_fit_and_solve_golden_cases(spark):
    ev = _events(spark, [(1, 1, [1.0, 0.0]), (2, 0, [0.0, 1.0])])
    got = {r.arm: r for r in bd.linucb_solve(bd.linucb_stats(ev, dim=2), dim=2).collect()}
    assert np.allclose(got[1].a_inv, [[0.5, 0], [0, 1]]) and np.allclose(got[1].b, [1, 0])
    assert np.allclose(got[2].a_inv, [[1, 0], [0, 0.5]]) and np.allclose(got[2].b, [0, 0])


def test_score_golden_case(spark):
    p = {"arms": np.array([1]), "a_inv": np.eye(2)[None], "theta": np.array([[1.0, 0.0]])}
    assert bd.ucb_scores(np.array([[1.0, 0.0]]), p, 1.0)[0, 0] == pytest.approx(2.0)


def test_learning_moves_an_arm_to_the_top(spark):
    rows = [(a, 0, [0.0, 1.0]) for a in (1, 2, 3)] + [(3, 1, [1.0, 0.0])] * 5
    models = bd.linucb_solve(bd.linucb_stats(_events(spark, rows), dim=2), dim=2)
    req = spark.createDataFrame([(1, [1.0, 0.0])], "line_number long, context_vector array<double>")
    top = bd.rank_requests(req, ["line_number"], models, lambda x, k, p, b: bd.ucb_scores(x, p, 1.0), 3, dim=2)
    assert [r.arm for r in top.orderBy("rank").collect()][0] == 3


def test_two_step_fit_equals_one_step(spark):
    rows = [(i % 3, i % 2, [float(i % 5), float(i % 7) / 3]) for i in range(40)]
    ev = _events(spark, rows)
    first, second = ev.where(F.col("reward") == 0), ev.where(F.col("reward") == 1)
    once = {r.arm: r for r in bd.linucb_stats(ev, dim=2).collect()}
    two = {r.arm: r for r in bd.linucb_add(bd.linucb_stats(first, dim=2),
                                           bd.linucb_stats(second, dim=2, with_identity=False), dim=2).collect()}
    assert once.keys() == two.keys()
    for a in once:
        assert np.allclose(once[a].a, two[a].a) and np.allclose(once[a].b, two[a].b)
        assert once[a].events == two[a].events


def test_solve_inverts(spark):
    out = rec.linucb_solve(spark, sf_dir()).collect()
    fit = {r.arm: r for r in rec.linucb_fit(spark, sf_dir()).collect()}
    for r in out[:20]:
        assert np.allclose(np.array(r.a_inv) @ np.array(fit[r.arm].a), np.eye(15), atol=1e-6)
        assert np.allclose(np.array(r.theta), np.array(r.a_inv) @ np.array(r.b))


def test_history_parse_golden_case(spark):
    # made-up log lines for the parser
    lines = spark.createDataFrame([
        (0, "event_id," + ",".join(bd.CONTEXT) + ",product_id,response"),
        (1, "42," + ",".join(str(round(0.1 * i, 1)) for i in range(1, 16)) + ",7,1"),
        (2, "1,2,3"),
        (3, "43,abc," + ",".join(["0.5"] * 14) + ",7,1"),
        (4, "44, 0.5," + ",".join(["0.5"] * 14) + ",8,0,extra"),
        (5, ""),
    ], "line_number long, line string")
    out = bd.parse_history_lines(lines).collect()
    assert [(r.event_id, r.product_id, r.reward) for r in out] == [("42", "7", 1), ("44", "8", 0)]
    assert out[0].context_vector[0] == pytest.approx(0.1)


def test_decode_reasons(spark):
    # made-up feedback messages, one per reason
    good = '{"event_id":"1","product_id":"3","reward":1,"context_vector":[%s],"timestamp":5}'
    vec = ",".join(["0.5"] * 15)
    msgs = [good % vec, '{"event_id":"1","product_id":"p3"', good.replace('"3"', '"p3"') % vec,
            good.replace('"reward":1', '"reward":null') % vec, good.replace("[%s]", "null"),
            good % ",".join(["0.5"] * 14), good % ",".join(["0.5"] * 14 + ["null"]),
            good.replace('"timestamp":5', '"timestamp":5,"extra":"x"') % vec]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "kafka_offset long, value string")
    got = [(r.status, r.reason) for r in bd.decode_feedback(df).orderBy("kafka_offset").collect()]
    assert [g[1] for g in got] == [None, "undecodable", "bad_product_id", "bad_reward", "null_vector",
                                   "bad_vector_length", "bad_vector_value", None]


def test_scores_and_top5_match_brute_force(spark):
    d = odd_dir()
    scores = rec.linucb_score(spark, d).toPandas()
    models = rec.catalogue_models(spark, d).toPandas().set_index("arm")
    live = rec.live_events(spark, d).toPandas().set_index(["kafka_partition", "kafka_offset"])
    assert len(scores) == len(live) * len(models)
    for r in scores.sample(200, random_state=1).itertuples():
        x = np.array(live.loc[(r.kafka_partition, r.kafka_offset), "context_vector"])
        m = models.loc[r.arm]
        want = x @ np.array(m.theta) + np.sqrt(x @ np.stack(m.a_inv) @ x)
        assert r.score == pytest.approx(want, rel=1e-9)
    top = rec.recommend_top5(spark, d).toPandas()
    assert len(top) == 5 * len(live)
    best = scores.sort_values(["score", "arm"], ascending=[False, True]).groupby(
        ["kafka_partition", "kafka_offset"]).head(5)
    assert set(map(tuple, best[["kafka_partition", "kafka_offset", "arm"]].values)) == \
        set(map(tuple, top[["kafka_partition", "kafka_offset", "arm"]].values))


def test_replay_golden_case(spark):
    # two contexts: morning [1, 0] and evening [0, 1]; the policy ranks coffee (1) in the
    # morning and pizza (2) in the evening; salad is 3
    recs = spark.createDataFrame([(i, a, s) for i, a, s in [
        (1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 2, 1.0), (5, 1, 1.0), (6, 2, 1.0)]],
        "line_number long, arm long, score double")
    log = spark.createDataFrame([(1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 2, 0), (5, 3, 1), (6, 1, 0)],
                                "line_number long, arm long, reward int")
    r = bd.replay_metrics(recs, log, k=1).first()
    assert (r.visits, r.kept, r.clicks, r.ctr) == (6, 2, 1, 0.5)


def test_policies_shape_and_bounds(spark):
    d = sf_dir()
    split = rec.log_split(spark, d)
    train_arms = {r.arm for r in split.where("part = 'train'").select("arm").distinct().collect()}
    n_test = split.where("part = 'test'").count()
    for job in (rec.policy_random, rec.policy_popularity, rec.policy_lin_greedy, rec.policy_lin_ts,
                rec.policy_clusters_ts):
        out = job(spark, d).toPandas()
        assert len(out) == 5 * n_test, job.__name__
        assert out.groupby("line_number").arm.nunique().eq(5).all()
        assert set(out.arm) <= train_arms
    greedy = rec.policy_lin_greedy(spark, d).toPandas()
    share = greedy.groupby("line_number").explored.first().mean()
    assert 0.02 < share < 0.25


def test_compare_policies_linucb_row_equals_replay(spark):
    d = sf_dir("sf0.1")
    cmp = rec.compare_policies(spark, d).toPandas().set_index("policy")
    rep = rec.replay_metrics(spark, d).toPandas().iloc[0]
    assert cmp.loc["linucb", "kept"] == rep.kept and cmp.loc["linucb", "auc"] == pytest.approx(rep.auc)
    assert cmp.visits.nunique() == 1
    assert cmp.loc["lin_greedy", "auc"] > cmp.loc["random", "auc"]
    assert cmp.loc["linucb", "auc"] > cmp.loc["random", "auc"]


def test_blocks_of_arms_do_not_change_the_ranking(spark):
    d = odd_dir()
    requests = rec.live_events(spark, d).select("kafka_partition", "kafka_offset", "context_vector")
    found = [sorted(map(tuple, bd.rank_requests(requests, ["kafka_partition", "kafka_offset"], rec.catalogue_models(spark, d),
                                                score, 5, block_arms=size).collect()))
             for score in (rec._ucb(1.0), rec._uniform_scores(3, 1)) for size in (7, 5000)]
    assert found[0] == found[1] and found[2] == found[3] and found[0] != found[2]


def test_draws_have_their_distributions():
    keys, arms = np.arange(300), np.arange(200)
    u, z = bd.draws(1, 2, keys, arms), bd.normal_draws(1, 2, keys, arms)
    a, b = np.full(u.shape, 3.0), np.full(u.shape, 9.0)
    beta = bd.beta_draws(1, 2, keys, arms, a, b)
    assert abs(u.mean() - 0.5) < 0.01 and abs(u.var() - 1 / 12) < 0.005
    assert abs(z.mean()) < 0.02 and abs(z.var() - 1) < 0.03
    assert abs(beta.mean() - 0.25) < 0.005 and abs(beta.var() - 27 / (144 * 13)) < 0.001
    assert np.array_equal(bd.draws(1, 2, keys[7:9], arms[5:]), u[7:9, 5:])


def test_policy_value_worked_out_by_hand(spark):
    # arm 1 was shown in 3 of 4 visits; the policy offers it in the first two, and arm 2 in the last
    log = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 2, 1)], "n int, arm int, reward int")
    offered = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2)], "n int, arm int")
    r = bd.inverse_propensity(log, offered, ["n"], 1).first()
    assert (r.events, r.matched, r.clicks, r.logged_ctr) == (4, 3, 2, 0.75)
    assert r.ips == pytest.approx((1 / 0.75 + 1 / 0.25) / 4)
    assert r.snips == pytest.approx((4 / 3 + 4) / (4 / 3 + 4 / 3 + 4))
    assert tuple(bd.inverse_propensity(log.limit(0), offered, ["n"], 1).first()) == (0, 0, 0, None, None, None)


def test_mailing_and_new_users(spark):
    d = odd_dir()
    users = rec.current_users(spark, d).toPandas().set_index("user_id")
    models = {int(r.product_id): np.stack(r.a_inv) @ np.array(r.b) for r in rec.linucb_train_job(spark, d).collect()}
    lo, hi = (users[["age", "latitude", "longitude"]].agg(f) for f in ("min", "max"))
    got = rec.campaign_recommendations(spark, d).toPandas()
    assert len(got) == 5 * len(users) and set(got.user_id) == set(users.index)
    for user, rows in list(got.groupby("user_id"))[:20]:
        u = users.loc[user]
        x = [*((u[c] - lo[c]) / (hi[c] - lo[c]) for c in lo.index), u.gender == "F", u.gender == "M",
             *(u.traffic_source == s for s in ("Display", "Email", "Facebook", "Organic", "Search")), 0, 0, 1, 0, 1]
        want = sorted(((-float(np.dot(x, t)), a) for a, t in models.items()))[:5]
        rows = rows.sort_values("rank")
        assert rows.score.tolist() == pytest.approx([-s for s, _ in want], rel=1e-9)
    new = rec.encode_new_users(spark, d)
    old = users[users.created_at < "2026-09-01"]
    assert new.columns == ["user_id", *bd.CONTEXT[:10]]
    for r in new.collect():
        u = users.loc[r.user_id]
        assert u.created_at >= "2026-09-01"
        assert r.age == pytest.approx((u.age - old.age.min()) / (old.age.max() - old.age.min()))
        assert (r.gender_F, r.gender_M) == (float(u.gender == "F"), float(u.gender == "M"))


def test_attribution_golden_case(spark):
    shown = spark.createDataFrame([(1, 2, 1, True), (1, 1, 2, True), (2, 2, 1, False), (2, 1, 2, False)],
                                  "v long, item long, rank int, clicked boolean")
    got = {r.v: (r.item, r.reward) for r in rec.attribute(shown, ["v"], ["rank"], ["item"]).collect()}
    assert got == {1: (2, 1), 2: (2, 0)}


def test_every_clicked_visit_keeps_its_click(spark):
    d = sf_dir()
    got = rec.attribute_feedback(spark, d).toPandas()
    ok = rec.feedback_decode_quarantine(spark, d).where("status = 'ok'").toPandas()
    assert got.event_id.is_unique
    assert set(got.event_id[got.reward == 1]) == set(ok.event_id[ok.reward == 1])


def test_feedback_fields_are_judged_by_their_json_type(spark):
    """Messages made up for this test, each with what is wrong with it."""
    from eventide.operators import bandits as bd
    vec = "[" + ", ".join(["0.5"] * 15) + "]"

    def message(pid='"7"', reward="1", vector=vec, after=""):
        return f'{{"event_id": "1", "product_id": {pid}, "reward": {reward}, "context_vector": {vector}}}{after}'

    cases = [(message(), None), (message(reward="1.0"), None), (message(pid='"1234567890123456789"'), None),
             (message(pid='"99999999999999999999"'), "bad_product_id"), (message(pid='"p17"'), "bad_product_id"),
             (message(after=" x"), "undecodable"), (message(after="]"), "undecodable"), (message(after="}"), "undecodable"),
             ("[1]", "undecodable"), (None, "undecodable"), (message(reward='"1"'), "bad_reward"),
             (message(reward="true"), "bad_reward"), (message(reward="null"), "bad_reward"),
             (message(vector="null"), "null_vector"), (message(vector=f'"{vec}"'), "bad_vector_length"),
             (message(vector=vec.replace("[0.5", '["0.5"')), "bad_vector_value")]
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value string")
    got = [r.reason for r in bd.decode_feedback(rows).orderBy("i").collect()]
    assert got == [reason for _, reason in cases]


def test_history_reward_is_a_whole_integer(spark):
    from eventide.operators import bandits as bd
    line = "e," + ",".join(["0.5"] * 15) + ",7,"
    ends = ["1", "0000000001", "1\r", " 1", "99999999999", "1,more"]
    rows = spark.createDataFrame([(i, line + e) for i, e in enumerate(ends)], "line_number long, line string")
    assert [r.line_number for r in bd.parse_history_lines(rows).orderBy("line_number").collect()] == [0, 1, 5]


def test_user_features_and_contexts(spark):
    d = sf_dir()
    uf = rec.user_features(spark, d).toPandas()
    assert list(uf.columns)[:4] == ["user_id", "age", "latitude", "longitude"]
    assert uf.user_id.is_unique and uf.age.between(0, 1).all()
    onehot = [c for c in uf.columns if c.startswith("gender_")]
    assert (uf[onehot].sum(axis=1) == 1).all()
    ctx = rec.context_vectors(spark, d).toPandas()
    assert ctx.order_id.is_unique and all(len(c) == 15 for c in ctx.context)
    assert all(c[13] + c[14] == 1 for c in ctx.context)


def test_product_features_and_text(spark):
    d = sf_dir()
    pf = rec.product_features(spark, d).toPandas()
    assert len(pf) == 400 and pf.price.between(0, 1).all()
    assert (pf.flagged == pf.product_id.le(20).astype(float)).all()
    assert all(sum(c) == 1.0 for c in pf.categories)
    emb = rec.product_text_embedding(spark, d).toPandas()
    assert len(emb) == 400 and [c for c in emb.columns if c.startswith("txt_")] == [f"txt_{i}" for i in range(10)]


def test_text_vectors_keep_distances(spark):
    from eventide.operators.encoding import projected, svd_embedding, tfidf
    words = [f"w{i}" for i in range(60)]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(words[20 * (i % 3):][:25], 12)) for i in range(60)]  # three made-up subjects
    weights = tfidf(spark.createDataFrame(list(enumerate(texts)), "id long, t string"), "id", F.col("t")).persist()
    full = weights.toPandas().pivot(index="id", columns="term", values="weight").fillna(0).to_numpy()
    points = np.stack(projected(weights, "id").orderBy("id").toPandas()["point"])
    few = svd_embedding(weights, "id", 10).orderBy("id").drop("id").toPandas().to_numpy()
    apart = lambda x: np.linalg.norm(x[:, None] - x[None], axis=2)[np.triu_indices(len(x), 1)]
    assert np.abs(apart(points) / apart(full) - 1).mean() < 0.15
    assert np.corrcoef(apart(few), apart(full))[0, 1] > 0.7


def test_a_task_scores_a_bounded_number_of_pairs_at_a_time(spark):
    models = spark.range(300).selectExpr("id arm", "array(double(id)) theta")
    asks = spark.range(40_000).selectExpr("id", "array(1d) context_vector")
    limit = bd.SCORES_AT_ONCE

    def score(x, keys, params, batch):
        assert len(x) * len(params["arms"]) <= limit
        return x @ params["theta"].T

    best = bd.rank_requests(asks, ["id"], models, score, 1, dim=1)
    assert best.groupBy("arm").count().collect() == [(299, 40_000)]
