import threading
import time

from ledgerloom.models import training
from ledgerloom.session import MAX_CONCURRENT_ACTIONS, map_concurrently


def test_concurrent_fits_are_limited_by_cache_size(spark, monkeypatch):
    features = list("abcdefghij")
    assert (
        training.max_concurrent_fits(spark.range(1000), features)
        == MAX_CONCURRENT_ACTIONS
    )
    monkeypatch.setattr(training, "_cache_bytes", lambda _: 600_000)
    assert [
        training.max_concurrent_fits(spark.range(n_rows), features)
        for n_rows in (1000, 10_000)
    ] == [2, 1]
    thread_ids = map_concurrently(
        spark, lambda _: time.sleep(0.05) or threading.get_ident(), range(6), at_once=2
    )
    assert len(set(thread_ids)) <= 2
