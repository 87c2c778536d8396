"""Fetching JSON documents from a table of endpoints.

Each executor task fetches the endpoints of its partition, a few at a time,
with a per-request timeout and retries after fixed back-off delays; an
endpoint that still fails becomes a row with its status and error instead of
failing the job.  Responses are parsed with the same envelope parser as
archived files, so a feed and an archive give the same rows.

The transport is a plain callable ``(url, timeout) -> (status, text)``, so
tests and offline runs can pass their own; the default speaks HTTP(S) and
``file:`` URLs through the standard library.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .envelopes import MALFORMED, envelope_shape, parse_envelopes

Transport = Callable[[str, float], tuple[int, str]]

FETCH_SCHEMA = "url string, status int, payload string, error string, attempts int"


class FetchError(Exception):
    """A response that should be retried or reported (status >= 400 or no answer)."""

    def __init__(self, status: int | None, message: str) -> None:
        super().__init__(message)
        self.status = status


def urllib_transport(url: str, timeout: float, clock: Callable[[], float] = time.monotonic) -> tuple[int, str]:
    """GET ``url`` and return (status, body as UTF-8 text), all within ``timeout`` seconds."""
    started = clock()
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), read_until(resp, started + timeout, clock).decode("utf-8")
    except urllib.error.HTTPError as exc:
        raise FetchError(exc.code, f"HTTP {exc.code}") from exc
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        raise FetchError(None, str(exc)) from exc


def read_until(body: BinaryIO, deadline: float, clock: Callable[[], float] = time.monotonic) -> bytes:
    """The whole ``body``, or ``TimeoutError`` once the clock passes ``deadline``.

    A socket's own limit holds for each read, so a server that sends a few bytes now and
    then would never reach it.  Here the time is checked after every part that arrives.
    """
    parts = []
    while part := body.read1(1 << 16):
        parts.append(part)
        if clock() > deadline:
            raise TimeoutError("the response took too long")
    return b"".join(parts)


def with_params(url: str, params: dict[str, object] | None) -> str:
    """``url`` with ``params`` added to its query string."""
    if not params:
        return url
    parts = urllib.parse.urlsplit(url)
    query = urllib.parse.parse_qsl(parts.query) + [(k, str(v)) for k, v in params.items()]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def fetch_one(url: str, transport: Transport, timeout: float, backoff: Sequence[float],
              sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str | None, str | None, int]:
    """Fetch with retries: one attempt, then one more after each back-off delay."""
    attempts = 0
    last: FetchError | None = None
    for delay in [0.0, *backoff]:
        if delay:
            sleep(delay)
        attempts += 1
        try:
            status, text = transport(url, timeout)
            if status >= 400:
                raise FetchError(status, f"HTTP {status}")
            return status, text, None, attempts
        except FetchError as exc:
            last = exc
        except Exception as exc:  # any transport failure is reported, not raised
            last = FetchError(None, f"{type(exc).__name__}: {exc}")
    return (last.status if last else None), None, (str(last) if last else None), attempts


def fetch_json(
    endpoints: DataFrame,
    url_col: str = "url",
    *,
    params: dict[str, object] | None = None,
    timeout: float = 30.0,
    backoff: Sequence[float] = (2.0, 5.0, 10.0),
    transport: Transport | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """One row per endpoint: ``url, status, payload, error, attempts``.

    Requests are I/O-bound, so each task sends up to ``concurrency`` of its
    partition's requests at a time; rows keep the partition's order.
    """
    send = transport or urllib_transport
    delays = tuple(backoff)
    workers = max(1, int(concurrency))

    def one(url):
        status, text, error, attempts = fetch_one(with_params(url, params), send, timeout, delays)
        return url, status, text, error, attempts

    def run(batches):
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for pdf in batches:
                rows = list(pool.map(one, list(pdf[url_col])))
                out = pd.DataFrame(rows, columns=["url", "status", "payload", "error", "attempts"])
                yield out.astype({"status": "Int32", "attempts": "Int32"})

    return endpoints.select(url_col).mapInPandas(run, FETCH_SCHEMA)


def fetch_envelopes(endpoints: DataFrame, url_col: str = "url", **kwargs) -> DataFrame:
    """Fetch endpoints and parse each response as an envelope (kind, header, records)."""
    fetched = fetch_json(endpoints, url_col, **kwargs).withColumnRenamed("url", "file_path")
    return parse_envelopes(fetched)


def request_outcome(url: str, transport: Transport, timeout: float, backoff: Sequence[int],
                    sleep: Callable[[float], None]) -> tuple[str, int | None, int, int, int | None]:
    """How an endpoint ended: outcome, last status, attempts, seconds waited and number of records.

    A response that is no JSON envelope is asked for again, like a failed request.
    """
    outcome, status, attempts, waited = "timeout", None, 0, 0
    for delay in [0, *backoff]:
        if delay:
            sleep(delay)
        attempts, waited = attempts + 1, waited + delay
        try:
            status, text = transport(url, timeout)
            outcome = "http_error"
            if status == 200:
                kind, *_, records = envelope_shape(text)
                if kind != MALFORMED:
                    return "ok", status, attempts, waited, None if records is None else len(records)
                outcome = "bad_json"
        except UnicodeDecodeError:
            outcome, status = "bad_json", 200
        except Exception as exc:  # an endpoint without an answer never stops the others
            status = getattr(exc, "status", None)
            outcome = "http_error" if status else "timeout"
    return outcome, status, attempts, waited, None


def fetch_log(url: Column, *, timeout: float = 30.0, backoff: Sequence[int] = (2, 5, 10), transport: Transport | None = None,
              sleep: Callable[[float], None] = time.sleep, concurrency: int = 8) -> Column:
    """Struct column ``(outcome, status, attempts, wait_seconds, n_records)`` of fetching ``url``.

    ``outcome`` is ``ok``, ``timeout`` (no answer), ``http_error`` or ``bad_json``,
    so a failed request never looks like a bad document.
    """
    send = transport or urllib_transport

    @F.pandas_udf("outcome string, status int, attempts bigint, wait_seconds bigint, n_records bigint")
    def run(urls: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            rows = list(pool.map(lambda u: request_outcome(u, send, timeout, backoff, sleep), urls))
        out = pd.DataFrame(rows, columns=["outcome", "status", "attempts", "wait_seconds", "n_records"])
        return out.astype({"status": "Int32", "n_records": "Int64"})

    return run.asNondeterministic()(url)  # requests are not repeated by the optimizer


cloudpickle.register_pickle_by_value(sys.modules[__name__])
