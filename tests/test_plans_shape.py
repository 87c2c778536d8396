"""Physical plan properties that the jobs rely on for scale."""

from articleflow import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_has_no_shuffle_and_reads_json_only_in_python(spark, sf01):
    plan = _plan(Q.transformed_articles(spark, sf01))
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert plan.count("EvalPython") == 1 and "MapInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(Q.approx_fetch_delay_quantiles(spark, sf01))
    scan = next(ln for ln in plan.split("\n") if "FileScan parquet" in ln)
    assert "html" not in scan.split("ReadSchema:")[1]
    plan = _plan(Q.site_daily_volume(spark, sf01))
    scan = next(ln for ln in plan.split("\n") if "FileScan parquet" in ln)
    assert "IsNotNull(scraped_at)" in scan and "author" not in scan.split("ReadSchema:")[1]


def test_each_payload_is_parsed_once(spark, sf01):
    for q in (Q.transformed_articles, Q.quarantine_report, Q.check_contract, Q.null_audit):
        plan = q(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("_shapes(") == 1, q.__name__
