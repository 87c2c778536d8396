"""Writers and end-to-end plans: modes, batching, snapshots, JSON Lines,
partitioned export, load metrics, merge and incremental reruns."""

import datetime as dt
import json
import os
import tempfile

import pytest

from articleflow import queries as Q
from articleflow.plans import load
from articleflow.sources.fetch import fetch_one


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return Q.transformed_articles(spark, sf01).persist()


def _tmp():
    return tempfile.mkdtemp(prefix="sink-")


def test_fetch_retries_with_a_fake_transport(spark):
    calls = {}

    def flaky(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if "down" in url:
            return 503, ""
        if calls[url] < 3:
            raise TimeoutError("slow")
        return 200, '{"session_id": "s", "articles": [{"url": "u"}]}'

    assert fetch_one("http://feed.example/a", flaky, 1.0, (0.0, 0.0, 0.0), sleep=lambda s: None) == (
        200, '{"session_id": "s", "articles": [{"url": "u"}]}', None, 3)
    status, body, err, attempts = fetch_one("http://feed.example/down", flaky, 1.0, (0.0, 0.0, 0.0), sleep=lambda s: None)
    assert (status, body, attempts) == (503, None, 4) and "503" in err
