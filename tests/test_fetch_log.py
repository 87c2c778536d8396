"""How requests end: retries, waits and outcomes against a made-up transport."""

import io

import pytest
from pyspark.sql import functions as F

from articleflow.sources.fetch import FetchError, fetch_log, read_until, request_outcome


def answer(url, timeout):
    if url == "slow":
        raise TimeoutError
    if url == "gone":
        raise FetchError(404, "HTTP 404")
    return 200, {"good": '{"articles": [{}, {}]}', "header": "{}"}.get(url, "<html>")


def test_outcomes_and_waits(spark):
    urls = spark.createDataFrame([(u,) for u in ("good", "header", "slow", "gone", "page")], "url string")
    log = fetch_log(F.col("url"), transport=answer, sleep=lambda s: None)
    got = {r["url"]: tuple(r)[1:] for r in urls.select("url", log.alias("x")).select("url", "x.*").collect()}
    assert got == {
        "good": ("ok", 200, 1, 0, 2), "header": ("ok", 200, 1, 0, None), "slow": ("timeout", None, 4, 17, None),
        "gone": ("http_error", 404, 4, 17, None), "page": ("bad_json", 200, 4, 17, None),
    }


def test_a_late_answer_counts_and_waits_are_kept():
    replies, slept = [(503, ""), (200, "{"), (200, "[]")], []
    assert request_outcome("u", lambda url, timeout: replies.pop(0), 30, (2, 5, 10), slept.append) == ("ok", 200, 3, 7, 0)
    assert slept == [2, 5]


def test_a_trickling_answer_ends_at_the_deadline():
    class Trickle(io.BytesIO):  # made up: one byte every two seconds
        now = 0.0

        def read1(self, size=-1):
            self.now += 2
            return super().read1(1)

    slow = Trickle(b"x" * 1000)
    with pytest.raises(TimeoutError):
        read_until(slow, 30.0, lambda: slow.now)
    assert slow.now == 32
    quick = Trickle(b"[{}]")
    assert read_until(quick, 30.0, lambda: quick.now) == b"[{}]"
