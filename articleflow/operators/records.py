"""Operators over the article records inside envelope files.

Input is the output of ``sources.envelopes.parse_envelopes``: one row per file
with ``kind``, header fields and ``records`` (``array<map<string,string>>``).
All per-file work (key presence, null counts, defaults, checks) is done with
higher-order array functions on that single row, so none of it shuffles; the
records are exploded only when a row per record is the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contract import ARTICLE_FIELDS, DEFAULT_CONTRACT, RECORD_FIELDS, ArticleContract
from ..functions.text import PY_WHITESPACE, code_points, has_non_ascii, iso_to_timestamp, word_count
from ..runtime import bounded_broadcast, computed_once, new_run_dir, run_clock
from ..sources.envelopes import ENVELOPE, HEADER_ONLY, LIST, MALFORMED, salvaged
from .serve import serve_articles
from .warehouse import micros_desc

HEADER_COLUMNS = ("session_id", "timestamp", "articles_count")
UNNESTED_COLUMNS = ("file_path", "pos") + RECORD_FIELDS + HEADER_COLUMNS
LOADED_COLUMNS = (
    ("file_path", "pos")
    + RECORD_FIELDS
    + ("processed_at", "title_length", "body_length", "title_word_count", "body_word_count")
    + HEADER_COLUMNS
)
SIMPLE_LOADED_COLUMNS = LOADED_COLUMNS[: -len(HEADER_COLUMNS)]


def with_records(parsed: DataFrame) -> DataFrame:
    """Files whose payload carries records: envelopes and bare lists."""
    return parsed.where(F.col("kind").isin(ENVELOPE, LIST))


def file_keys(records: Column | str = "records") -> Column:
    """Distinct key names over all records of a file (a key holding null counts).

    A record that is itself null has no keys and changes nothing.
    """
    recs = F.col(records) if isinstance(records, str) else records
    real = F.filter(F.coalesce(recs, F.array()), lambda m: m.isNotNull())
    return F.array_distinct(F.flatten(F.transform(real, lambda m: F.map_keys(m))))


def missing_names(names: tuple[str, ...], keys: Column | str = "keys") -> Column:
    """The names, in the given order, that are not in ``keys``."""
    k = F.col(keys) if isinstance(keys, str) else keys
    return F.filter(F.array(*[F.lit(n) for n in names]), lambda n: ~F.array_contains(k, n))


def null_count(field: str, records: Column | str = "records") -> Column:
    """Records in which ``field`` is absent or JSON null."""
    recs = F.col(records) if isinstance(records, str) else records
    return F.size(F.filter(F.coalesce(recs, F.array()), lambda m: F.try_element_at(m, F.lit(field)).isNull())).cast("long")


def unnest_articles(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record, ``pos`` 1-based, the header copied onto every row.

    An absent key and a JSON null both give null; '' and padding are kept.
    ``keep`` names extra per-file columns to carry along (for example ``keys``).
    """
    exploded = with_records(parsed).select(
        "file_path", *HEADER_COLUMNS, *keep, F.posexplode("records").alias("_pos", "_rec")
    )
    return exploded.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        *[F.try_element_at("_rec", F.lit(f)).alias(f) for f in RECORD_FIELDS],
        *HEADER_COLUMNS,
        *keep,
    )


def limit_records(parsed: DataFrame, limit: int | None) -> DataFrame:
    """Keep the first ``limit`` records of each file; the declared count is untouched.

    The slice is applied to the array before it is exploded, so records past
    the limit are never materialised as rows.
    """
    if limit is None:
        return unnest_articles(parsed)
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    return unnest_articles(parsed.withColumn("records", F.slice("records", 1, limit)))


def file_site(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``site``, a struct of ``site_id`` and ``source_name``: the site whose session
    prefix starts the file's name (its last path segment), or null.

    Of several such sites the longest prefix wins, then the smallest site_id.  The lookup
    is one equality join for each length that a prefix has, so no file is held against
    all sites; the site table is broadcast only after its size is checked.
    """
    best = F.min(F.struct(*[c for c in ("site_id", "source_name") if c in sites.columns])).alias("_site")
    path = new_run_dir(sites.sparkSession, "site-prefixes")  # written once, so that its true size is known
    sites.where(F.col("session_prefix").isNotNull()).groupBy(F.col("session_prefix").alias("_prefix")).agg(best).write.parquet(path)
    known = sites.sparkSession.read.parquet(path)
    lengths = sorted((r[0] for r in known.select(F.length("_prefix")).distinct().collect()), reverse=True)
    name = F.substring_index("file_path", "/", -1)
    out, found = files, [F.lit(None).cast(known.schema["_site"].dataType)]
    for n in lengths:
        own = known.where(F.length("_prefix") == n).select(F.col("_prefix").alias(f"_prefix{n}"), F.col("_site").alias(f"_site{n}"))
        out = out.join(bounded_broadcast(own), F.substring(name, 1, n) == F.col(f"_prefix{n}"), "left").drop(f"_prefix{n}")
        found.insert(-1, F.col(f"_site{n}"))
    return out.withColumn("site", F.coalesce(*found)).drop(*[f"_site{n}" for n in lengths])


def site_source(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``site_source``: the source name of the file's site (see ``file_site``)."""
    return file_site(files, sites).withColumn("site_source", F.col("site.source_name")).drop("site")


def fill_defaults(
    unnested: DataFrame,
    contract: ArticleContract = DEFAULT_CONTRACT,
    keys: str = "keys",
    source_default: str = "site_source",
) -> DataFrame:
    """Replace nulls with the contract's defaults in fields that exist in the file.

    A field exists in a file when at least one of its records has the key.
    Existing fields: null becomes the default ('' for text, the site's source
    name for ``source``); '' and blank values stay.  A field present in no
    record stays null and is listed in ``absent_fields``.  ``scraped_at`` is
    never filled.
    """
    out = unnested
    for f in contract.default_fields:
        default = F.col(source_default) if f == "source" else F.lit(contract.defaults[f])
        out = out.withColumn(f, F.when(F.array_contains(F.col(keys), f), F.coalesce(F.col(f), default)).otherwise(F.col(f)))
    return out.withColumn("absent_fields", missing_names(contract.default_fields, keys))


def text_metrics(df: DataFrame) -> DataFrame:
    """Length in code points and word count of ``title`` and ``body``."""
    return (
        df.withColumn("title_length", code_points("title"))
        .withColumn("body_length", code_points("body"))
        .withColumn("title_word_count", word_count("title"))
        .withColumn("body_word_count", word_count("body"))
    )


def rejection(parsed: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """Add ``reason`` (null when the file is accepted) and ``missing_columns``.

    Rules in order: ``malformed``, ``no_articles`` (a header without records),
    ``empty``, ``missing_required`` (a contract field is a key of no record),
    ``missing_critical`` (a field validation needs is a key of no record).
    """
    miss_req = missing_names(contract.required, "keys")
    miss_crit = missing_names(contract.critical, "keys")
    n = F.coalesce(F.col("n_records"), F.lit(0))
    reason = (
        F.when(F.col("kind") == MALFORMED, F.lit("malformed"))
        .when(F.col("kind") == HEADER_ONLY, F.lit("no_articles"))
        .when(n == 0, F.lit("empty"))
        .when(F.size(miss_req) > 0, F.lit("missing_required"))
        .when(F.size(miss_crit) > 0, F.lit("missing_critical"))
    )
    empty = F.array().cast("array<string>")
    parsed = parsed.drop("keys", "reason", "missing_columns")
    with_keys = computed_once(parsed, keys=file_keys("records"))
    judged = computed_once(with_keys, reason=reason)
    return judged.withColumn(
        "missing_columns",
        F.when(F.col("reason") == "missing_required", miss_req)
        .when(F.col("reason") == "missing_critical", miss_crit)
        .otherwise(empty),
    )


def quarantine_report(parsed: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per rejected file with the first rule it breaks."""
    return rejection(parsed, contract).where(F.col("reason").isNotNull()).select("file_path", "reason", "missing_columns")


def transform_articles(
    parsed: DataFrame,
    sites: DataFrame,
    processed_at: Column | None = None,
    contract: ArticleContract = DEFAULT_CONTRACT,
    limit: int | None = None,
) -> DataFrame:
    """Accepted files to warehouse rows: unnest, defaults, metrics, session header.

    Rejected files (see ``rejection``) give no rows.  Keys other than the
    record fields are dropped; the header is copied as declared.  ``limit``
    keeps only the first records of each file (the declared count stays).
    """
    accepted = rejection(parsed, contract).where(F.col("reason").isNull())
    if limit is not None:
        accepted = accepted.withColumn("records", F.slice("records", 1, limit))
    accepted = site_source(accepted, sites)
    rows = unnest_articles(accepted, keep=("keys", "site_source"))
    rows = fill_defaults(rows, contract)
    rows = text_metrics(rows).withColumn("processed_at", processed_at if processed_at is not None else run_clock())
    return rows.select(*LOADED_COLUMNS)


def salvage_articles(parsed: DataFrame, sites: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """The records that rejected files still hold, one row each, with the reason of the rejection.

    A broken file gives the records that are complete before the break.  Field names count
    in any case, the lower-case one first, since an older exporter wrote ``URL`` and
    ``Title``.  Missing values get the contract's defaults.  Accepted files give no rows.
    """
    rejected = file_site(rejection(parsed, contract).where(F.col("reason").isNotNull()), sites)
    read = rejected.select("file_path", "reason", F.col("site.source_name").alias("_source"), F.inline(F.array(salvaged("payload"))))
    rows = read.select("*", F.posexplode("records").alias("_pos", "_rec")).where(F.col("_rec").isNotNull())

    def value(name: str) -> Column:
        any_case = F.get(F.map_values(F.map_filter("_rec", lambda k, _: F.lower(k) == name)), 0)
        found = F.when(F.map_contains_key("_rec", name), F.try_element_at("_rec", F.lit(name))).otherwise(any_case)
        default = F.col("_source") if name == "source" else F.lit(contract.defaults.get(name))
        return F.coalesce(found, default).alias(name)

    return rows.select(
        "file_path", (F.col("_pos") + 1).cast("int").alias("pos"), "reason", *[value(f) for f in ARTICLE_FIELDS], "session_id", "timestamp"
    )


def site_documents(parsed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, its newest accepted envelope as the articles endpoint serves it.

    Newest by the header's time, then by arrival, so a late file never replaces a newer crawl.
    """
    good = rejection(parsed).where((F.col("kind") == ENVELOPE) & F.col("reason").isNull())
    served = file_site(good, sites).where(F.col("site").isNotNull()).select(
        F.col("site.site_id").alias("site_id"), "modified_at", "file_path", iso_to_timestamp("timestamp").alias("_at")
    )
    order = F.struct(F.col("_at").isNull().alias("a"), micros_desc(F.col("_at")).alias("b"), micros_desc(F.col("modified_at")).alias("c"), "file_path")
    newest = served.groupBy("site_id").agg(F.min(order)["file_path"].alias("file_path"))
    articles = serve_articles(parsed).drop("status")
    return articles.join(bounded_broadcast(newest), "file_path").select("site_id", *articles.columns)


def transform_articles_simple(parsed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Records copied unchanged with title and body metrics; no defaults, no checks."""
    rows = text_metrics(unnest_articles(parsed))
    rows = rows.withColumn("processed_at", processed_at if processed_at is not None else run_clock())
    return rows.select(*SIMPLE_LOADED_COLUMNS)


def check_contract(parsed: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file with records: required fields that are a key of no record."""
    missing = missing_names(contract.required, file_keys("records"))
    return (
        with_records(parsed)
        .where(F.col("n_records") > 0)
        .select("file_path", missing.alias("missing"))
        .select(
            "file_path",
            (F.size("missing") == 0).alias("ok"),
            "missing",
            F.when(F.size("missing") > 0, F.concat(F.lit("Missing required column: "), F.get("missing", 0))).alias("error"),
        )
    )


def validate_batch(parsed: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file: emptiness and the validated fields that are a key of no record."""
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    missing = F.when(n == 0, F.array().cast("array<string>")).otherwise(
        missing_names(contract.validated, file_keys("records"))
    )
    return (
        with_records(parsed)
        .select("file_path", n.alias("_n"), missing.alias("missing"))
        .select(
            "file_path",
            F.col("_n").alias("records"),
            (F.col("_n") == 0).alias("empty"),
            "missing",
            ((F.col("_n") > 0) & (F.size("missing") == 0)).alias("valid"),
        )
    )


def null_audit(parsed: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per file and audited field: records, and records where the field is null.

    Counts are taken on the raw records, before defaults; '' is not null.
    Nothing is rejected: this is a warning report.
    """
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    per_field = F.array(
        *[F.struct(F.lit(f).alias("field"), null_count(f).alias("nulls")) for f in contract.audited]
    )
    return (
        with_records(parsed)
        .select("file_path", n.alias("records"), F.explode(per_field).alias("_f"))
        .select("file_path", F.col("_f.field").alias("field"), "records", F.col("_f.nulls").alias("nulls"))
    )


def record_key_profile(parsed: DataFrame) -> DataFrame:
    """Per key name over all records: files and records having it, null values,
    and the total number of records."""
    recs = with_records(parsed).select("file_path", F.explode("records").alias("_rec"))
    entries = recs.select("file_path", F.explode(F.map_entries("_rec")).alias("_e"))
    per_file = entries.groupBy(F.col("_e.key").alias("key_name"), "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_e.value").isNull()).alias("nulls")
    )
    per_key = per_file.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("long").alias("records_with_key"),
        F.sum("nulls").cast("long").alias("null_values"),
    )
    total = with_records(parsed).agg(F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("records_total"))
    return per_key.crossJoin(F.broadcast(total)).select(
        "key_name", "files", "records_with_key", "null_values", "records_total"
    )


def declared_vs_actual(parsed: DataFrame) -> DataFrame:
    """Per envelope: the declared ``articles_count`` against the records present."""
    declared = F.col("articles_count")
    actual = F.col("n_records")
    state = (
        F.when(~F.col("has_count"), F.lit("absent"))
        .when(declared.isNull(), F.lit("null"))
        .when(declared == actual, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return parsed.where(F.col("kind") == ENVELOPE).select(
        "file_path",
        "session_id",
        declared.alias("declared"),
        actual.alias("actual"),
        state.alias("state"),
        (declared - actual).alias("diff"),
    )


def author_style_report(unnested: DataFrame) -> DataFrame:
    """Per source as written: how author lines are spelled in raw records."""
    a = F.col("author")
    unknown = a == "By Unknown"
    spaced = a.startswith("By ") & ~unknown
    unspaced = a.rlike(f"^By[^{PY_WHITESPACE}]")
    return unnested.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(unknown).alias("unknown"),
        F.count_if(spaced).alias("spaced"),
        F.count_if(unspaced).alias("unspaced"),
        F.count_if(~F.coalesce(unknown | spaced | unspaced, F.lit(False))).alias("other"),
    )


def title_metrics_by_source(rows: DataFrame) -> DataFrame:
    """Per source of loaded rows: title length and word statistics."""
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("title_length").cast("double").alias("avg_title_length"),
        F.avg("title_word_count").cast("double").alias("avg_title_word_count"),
        F.max("title_length").cast("long").alias("max_title_length"),
        F.count_if(has_non_ascii("title")).alias("non_ascii_titles"),
    )


def title_length_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: approximate 50th, 90th and 99th percentile of title length."""
    q = F.percentile_approx("title_length", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "source",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


# Reference SQL (DuckDB) over the ``read_envelopes`` reference as a CTE named ``env``.
DECLARED_VS_ACTUAL_SQL = """
SELECT file_path, session_id, articles_count AS declared, n_records AS actual,
       CASE WHEN NOT has_count THEN 'absent' WHEN articles_count IS NULL THEN 'null'
            WHEN articles_count = n_records THEN 'match' ELSE 'mismatch' END AS state,
       articles_count - n_records AS diff
FROM env WHERE kind = 'envelope'
"""


def column_names(keys: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """A column name for each key: the key itself, or with ``_2``, ``_3``... if the name is taken.

    Names that differ only in case count as the same, since most tables and files
    cannot hold both.
    """
    real, used, out = {k.lower() for k in keys}, {t.lower() for t in taken}, []
    for k in keys:
        name, n = k, 1
        while name.lower() in used or (n > 1 and name.lower() in real):
            n += 1
            name = f"{k}_{n}"
        used.add(name.lower())
        out.append(name)
    return out


def records_to_table(parsed: DataFrame, max_columns: int = 1000) -> DataFrame:
    """Records as a table whose columns are the union of their keys.

    Absent keys give null; no records give an empty table with no key columns.  Key
    columns follow ``file_path`` and ``pos`` in code-point order of their names, as JSON
    schema inference orders fields.  Of keys that differ only in case, the most frequent
    keeps its name and the others are numbered (``url``, ``URL_2``), as are keys named like
    the first two columns.

    Records keyed by an id would give a column for each id.  So only the
    ``max_columns`` most frequent keys become columns, and only their names reach the
    driver.  If there are more keys, the others go to one VARIANT column named
    ``other_keys``.
    """
    recs = with_records(parsed).select("file_path", F.posexplode("records").alias("_pos", "_rec"))
    counted = recs.select(F.explode(F.map_keys("_rec")).alias("k")).groupBy("k").count()
    top = [r["k"] for r in counted.orderBy(F.desc("count"), "k").limit(max_columns + 1).collect()]
    keys = top[:max_columns]
    fixed = ("file_path", "pos") if len(top) <= max_columns else ("file_path", "pos", "other_keys")
    columns = [F.try_element_at("_rec", F.lit(k)).alias(name) for k, name in sorted(zip(keys, column_names(keys, fixed)))]
    if len(top) > max_columns:
        held = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
        rest = F.map_filter("_rec", lambda k, _: ~F.array_contains(held, k))
        columns.append(F.when(F.size(rest) > 0, F.to_variant_object(rest)).alias("other_keys"))
    return recs.select("file_path", (F.col("_pos") + 1).cast("int").alias("pos"), *columns)


def require_columns(df: DataFrame, contract: ArticleContract = DEFAULT_CONTRACT) -> DataFrame:
    """Raise ``ValueError("Missing required column: <name>")`` for the first
    contract field that is not a column (names compare case-sensitively)."""
    for name in contract.required:
        if name not in df.columns:
            raise ValueError(f"Missing required column: {name}")
    return df


def validate_table(df: DataFrame, critical_columns: tuple[str, ...] = ()) -> bool:
    """Raise if ``df`` is empty, then if any listed column is missing (naming all).

    An empty list means the generic record columns ``userId, title, body``.
    Returns ``True`` when both checks pass.
    """
    if df.isEmpty():
        raise ValueError("No data to validate: the table is empty")
    wanted = critical_columns or ("userId", "title", "body")
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"Missing critical columns: {missing}")
    return True
