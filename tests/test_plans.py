"""Physical plans keep file content off the shuffle where the job allows it."""

import contextlib
import io
import os
import re

from logscope.config import COMPAT, STANDARD
from logscope.operators import catalog, reports, stats


def exchange_inputs(df):
    """Input columns of every exchange in the formatted physical plan, except
    round-robin repartitions."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    plan = text.getvalue()
    sections = re.split(r"\n\(\d+\) ", plan)
    inputs = []
    for section in sections:
        if section.startswith("Exchange") or section.startswith("BroadcastExchange"):
            if "RoundRobinPartitioning" in section:
                continue  # the test's own repartition of the input
            match = re.search(r"Input \[\d+\]: \[(.*)\]", section)
            inputs.append(match.group(1) if match else "")
    return inputs


def many_split_objects(spark, tables):
    # A store read in many splits, as on a cluster, so no spreading is added.
    objects = spark.read.parquet(os.path.join(tables, "log_objects.parquet"))
    return objects.repartition(spark.sparkContext.defaultParallelism * 2)


def test_statistics_and_reports_never_shuffle_content(spark, sf0001):
    objects = many_split_objects(spark, sf0001)
    jobs = [stats.log_stats(objects, STANDARD), stats.log_stats_compat(objects, COMPAT),
            reports.level_counts_hourly(objects), reports.file_line_census(objects),
            reports.landing_lag_quantiles(objects), catalog.object_key_catalog(objects),
            catalog.key_app_mismatches(objects)]
    for df in jobs:
        inputs = exchange_inputs(df)
        assert inputs and all("content" not in cols for cols in inputs), inputs


def test_line_jobs_limit_rows_per_key_before_the_shuffle(spark, sf0001):
    from logscope.sources.objects import current_objects

    objects = many_split_objects(spark, sf0001)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        current_objects(objects).explain("formatted")
    assert "WindowGroupLimit" in text.getvalue() and "Partial" in text.getvalue()
