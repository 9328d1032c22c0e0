import pytest
from pyspark.sql import functions as F

from showtally.quality import audits, checks
from tests.support import make_df, get_executed_plan, profile, session, title, tuples


def verdict(spark, values, check):
    df = make_df(spark, "n int", [(value,) for value in values])
    (result,) = tuples(
        checks.run_checks(df, [check]), "row_count", "observed", "status"
    )
    assert result[0] == len(values)
    return result[1:]


@pytest.mark.parametrize(("rows", "status"), [(0, "fail"), (9, "warn"), (10, "pass")])
def test_row_count_applies_fail_and_warn_thresholds(spark, rows, status):
    check = checks.row_count(fail_below=1, warn_below=10)
    assert verdict(spark, range(rows), check) == (rows, status)


def test_row_count_supports_exact_match_and_row_filter(spark):
    assert verdict(spark, [1, -1, None], checks.row_count(exact=2)) == (3, "fail")
    filtered_check = checks.row_count(exact=1, where=F.col("n") >= 0)
    assert verdict(spark, [1, -1, None], filtered_check) == (1, "pass")


@pytest.mark.parametrize(
    ("options", "violations"),
    [({}, 2), ({"null_fails": True}, 3), ({"strict_minimum": True}, 3)],
)
def test_range_bounds_are_inclusive_and_null_passes_by_default(
    spark, options, violations
):
    check = checks.in_range("n", 1, 20, **options)
    assert verdict(spark, [0, 1, 20, 21, None], check) == (violations, "fail")


def test_unique_check_counts_duplicated_values_including_null(spark):
    check = checks.unique("n", severity=checks.WARN)
    assert verdict(spark, [1, 1, 1, 2, None, None], check) == (2, "warn")


def test_empty_table_has_no_violations(spark):
    for check in (checks.not_null("n"), checks.in_range("n", 0), checks.unique("n")):
        assert verdict(spark, [], check) == (0, "pass")


def test_row_level_checks_share_one_scan(spark):
    suite = [
        checks.row_count(exact=3),
        checks.not_null("id"),
        checks.in_range("id", 0, 1),
    ]
    assert (
        get_executed_plan(checks.run_checks(spark.range(3), suite)).count("Range (")
        == 1
    )


def test_enforce_checks_reports_all_failures_and_logs_warnings(spark, caplog):
    suite = [
        checks.row_count(exact=1),
        checks.unique("n"),
        checks.not_null("n", checks.WARN),
    ]
    expected_message = "row_count observed 2; check n_unique observed 1"
    with pytest.raises(checks.QualityError, match=expected_message):
        checks.enforce_checks(
            make_df(spark, "n int", [(None,), (None,)]), suite, "numbers"
        )
    assert "numbers: check n_not_null observed 2" in caplog.text


def test_audits_log_summary_without_raising(spark, caplog):
    caplog.set_level("INFO", "showtally")
    tables = {
        "viewing_sessions": make_df(
            spark, "viewing_sessions", [session("2024-01-01", 1, 5)] * 2
        ),
        "subscriber_profiles": make_df(spark, "subscriber_profiles", [profile(1)]),
    }
    audits.row_counts(tables)
    audits.find_duplicate_keys(tables)
    catalog_df = make_df(spark, "content_catalog", [title(None)])
    audits.find_orphan_keys(tables["viewing_sessions"], {"content_id": catalog_df})
    assert (
        "subscriber_profiles has the schema struct<subscriber_id:bigint" in caplog.text
    )
    assert "fail: viewing_sessions has 1 repeated values" in caplog.text
    assert "pass: subscriber_profiles has 0 repeated values" in caplog.text
    assert "1 values of content_id" in caplog.text
