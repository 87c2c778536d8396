"""Reading crawl envelopes.

An envelope file is one whole JSON document per crawl::

    {"session_id": ..., "timestamp": ..., "articles_count": n, "articles": [{...}, ...]}

Archives also hold bare lists of records, headers without ``articles`` and
truncated files.  ``parse_envelopes`` classifies every file and exposes its
header and records without ever failing on a bad file:

* the payload is parsed once by Python's ``json`` in Arrow batches, because the
  built-in parsers stop at 16 to 128 MB, reject repeated keys and accept text
  after the document.  Invalid or truncated JSON becomes a row of kind
  ``malformed`` instead of an error;
* records arrive as ``array<map<string,string>>``.  A map keeps the
  difference between an absent key and a key holding JSON null, which the
  contract checks, the null audit and the defaults all depend on, and nested
  values (a ``tags`` list) arrive as their JSON text.

No step shuffles, and one file never needs more than its own row.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import spread

RECORDS_TYPE = "array<map<string,string>>"

ENVELOPE = "envelope"
HEADER_ONLY = "header_only"
LIST = "list"
MALFORMED = "malformed"

_BLANK = re.compile(r"[ \t\n\r]*")  # white space of JSON


SHAPE = (
    "kind string, session_id string, timestamp string, articles_count bigint, has_count boolean, "
    f"records {RECORDS_TYPE}"
)


def _text(value: object) -> str | None:
    """A JSON value as text: strings as they are, anything else as compact JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _whole(value: object) -> int | None:
    try:
        number = int(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _records(value: object) -> list | None:
    """Records as maps; an element that is no object becomes a null record, so the others keep their places."""
    if not isinstance(value, list):
        return None
    return [{_text(k): _text(v) for k, v in r.items()} if isinstance(r, dict) else None for r in value]


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def envelope_shape(payload: str | None) -> tuple:
    """The fields of ``SHAPE`` for one payload.  A repeated key keeps its last value."""
    try:
        doc = json.loads(payload or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        doc = None
    if isinstance(doc, list):
        return LIST, None, None, None, False, _records(doc)
    if not isinstance(doc, dict):
        return MALFORMED, None, None, None, False, None
    kind = ENVELOPE if "articles" in doc else HEADER_ONLY
    header = _text(doc.get("session_id")), _text(doc.get("timestamp")), _whole(doc.get("articles_count"))
    return kind, *header, "articles_count" in doc, _records(doc.get("articles"))


def complete_part(text: str) -> tuple[dict, list]:
    """Header values and records of a payload up to the first character that is not JSON.

    Only values that are complete before it count.  Records are the elements of the
    top-level list, or of ``articles`` in the top-level object.
    """
    decoder, header, records = json.JSONDecoder(parse_constant=_not_json), {}, []
    skip = lambda at: _BLANK.match(text, at).end()

    def elements(at: int) -> int:
        """Read a list into ``records``; returns where it ends."""
        records.clear()
        at = skip(at + 1)
        while text[at] != "]" or records:
            value, at = decoder.raw_decode(text, at)
            records.append(value)
            at = skip(at)
            if text[at] == "]":
                break
            at = skip(_after(text, at, ","))
        return at + 1

    try:
        at = skip(0)
        if text[at] == "[":
            elements(at)
        elif text[at] == "{":
            while text[at] != "}":
                key, at = decoder.raw_decode(text, skip(at + 1))
                at = skip(_after(text, skip(at), ":"))
                if key == "articles" and text[at] == "[":
                    at = elements(at)
                else:
                    header[key], at = decoder.raw_decode(text, at)
                at = skip(at)
                if text[at] not in ",}":
                    break
    except (ValueError, IndexError, TypeError, RecursionError):
        pass  # the text breaks here
    return header, records


def _after(text: str, at: int, mark: str) -> int:
    if text[at] != mark:
        raise ValueError(f"{mark} expected")
    return at + 1


def salvaged(payload: Column | str) -> Column:
    """Struct column ``(session_id, timestamp, records)``: what can be read of a payload, whole or broken."""
    return F.pandas_udf(_salvaged, f"session_id string, timestamp string, records {RECORDS_TYPE}")(payload)


def _salvaged(payloads: pd.Series) -> pd.DataFrame:
    parts = [complete_part(p or "") for p in payloads]
    rows = [(_text(h.get("session_id")), _text(h.get("timestamp")), _records(r)) for h, r in parts]
    return pd.DataFrame(rows, columns=["session_id", "timestamp", "records"])


def _shapes(payloads: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in SHAPE.split(", ")]
    out = pd.DataFrame([envelope_shape(p) for p in payloads], columns=names)
    return out.astype({"articles_count": "Int64"})


def parse_envelopes(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed shape of each payload to a table of files.

    Added columns: ``kind``, ``session_id``, ``timestamp``, ``articles_count``,
    ``has_count``, ``records`` (``array<map<string,string>>`` for envelopes and
    lists, else null) and ``n_records``.

    A small archive stored in one or two row groups is first spread over all
    cores.
    """
    shape = F.pandas_udf(_shapes, SHAPE)(payload)
    parsed = spread(files).select("*", F.inline(F.array(shape)))  # filters cannot repeat what comes out of a generator
    n = F.when(F.col("records").isNotNull(), F.size("records").cast("long"))
    return parsed.withColumn("n_records", n)


def read_envelopes(files: DataFrame) -> DataFrame:
    """One row per file with its kind and typed header fields."""
    return parse_envelopes(files).select(
        "file_path", "kind", "session_id", "timestamp", "articles_count", "has_count", "n_records"
    )


def envelope_files_from_path(spark: SparkSession, path: str) -> DataFrame:
    """Scan whole JSON files from storage as ``(file_path, modified_at, payload)``.

    A folder is read with all folders below it.  A file that is not UTF-8 has a null
    payload, which counts as malformed.

    Each file is read whole (a multi-line JSON document cannot be split), so
    parallelism comes from the number of files, not their size.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("payload"),
        )
    )


# Reference SQL (DuckDB, tables registered as views) for ``read_envelopes``.
READ_ENVELOPES_SQL = """
WITH v AS (
  SELECT file_path, CASE WHEN json_valid(payload) THEN payload END AS p FROM envelope_files),
t AS (SELECT file_path, p, json_type(p::JSON) AS jt FROM v)
SELECT file_path,
       CASE WHEN jt = 'OBJECT' AND json_exists(p, '$.articles') THEN 'envelope'
            WHEN jt = 'OBJECT' THEN 'header_only'
            WHEN jt = 'ARRAY' THEN 'list' ELSE 'malformed' END AS kind,
       CASE WHEN jt = 'OBJECT' THEN json_extract_string(p, '$.session_id') END AS session_id,
       CASE WHEN jt = 'OBJECT' THEN json_extract_string(p, '$.timestamp') END AS timestamp,
       CASE WHEN jt = 'OBJECT' THEN TRY_CAST(json_extract(p, '$.articles_count') AS BIGINT) END AS articles_count,
       COALESCE(jt = 'OBJECT' AND json_exists(p, '$.articles_count'), false) AS has_count,
       CAST(CASE WHEN jt = 'OBJECT' AND json_exists(p, '$.articles') THEN json_array_length(p, '$.articles')
                 WHEN jt = 'ARRAY' THEN json_array_length(p) END AS BIGINT) AS n_records
FROM t
"""
