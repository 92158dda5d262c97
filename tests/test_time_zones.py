"""Day, month and window boundaries are UTC whatever the session time zone."""

from __future__ import annotations

from hustings.plans import analysis, search


def _run(spark, zone, job, folder):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_session_zone(spark, small_dir):
    for job in (analysis.daily_party_volume, analysis.sentiment_shift_by_month,
                analysis.collection_quality_report, search.keyword_post_collection):
        assert _run(spark, "UTC", job, small_dir) == _run(spark, "America/Toronto", job,
                                                          small_dir), job.__name__
