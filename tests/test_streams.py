"""Stream replays of the change log and the feedback topic end where the batch jobs are."""

from __future__ import annotations

import uuid

import numpy as np

from eventide.plans import recommender as rec
from eventide.streaming import trainer
from eventide.streaming.sources import file_topic
from tests.conftest import odd_dir


def _paths(tmp_path):
    base = f"file://{tmp_path}/{uuid.uuid4().hex}"
    return base + "/src", base + "/store", base + "/ckpt"


def test_trainer_stream_equals_batch_fit(spark, tmp_path):
    d = odd_dir()
    src, store_root, ckpt = _paths(tmp_path)
    spark.read.parquet(f"{d}/rec_feedback.parquet").write.parquet(src)
    store = trainer.TrainerStore(spark, store_root)
    feed = file_topic(spark, src, "rec_feedback").dropDuplicates(["kafka_partition", "kafka_offset"])
    q = trainer.run_trainer(spark, rec.history_events(spark, d), feed, store, ckpt, available_now=True)
    q.awaitTermination()
    got = {r.key: r for r in store.models().collect()}
    want = {r.key: r for r in rec.linucb_train_job(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert np.allclose(got[k].a_inv, r.a_inv, atol=1e-9) and np.allclose(got[k].b, r.b, atol=1e-9)
    bad = store.quarantine().groupBy("reason").count().collect()
    assert bad and all(r.reason for r in bad)
