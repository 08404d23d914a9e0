"""The odd tables hold nulls, repeated rows and conflicting first versions."""

from __future__ import annotations

import pytest

from cardsettle.plans import queries as q


def test_conflicting_first_versions_stop_settlement(spark, odd_dir):
    with pytest.raises(Exception, match="conflicting first versions"):
        q.deduplicated_feed(spark, odd_dir).collect()
    with pytest.raises(Exception, match="conflicting first versions"):
        q.settlement_replay(spark, odd_dir).collect()


def test_queries_that_do_not_need_first_versions_still_run(spark, odd_dir):
    assert q.run_status(spark, odd_dir).count() > 0
    assert q.title_truncations(spark, odd_dir).count() >= 0
    assert q.scan_transactions(spark, odd_dir).count() > 0
    keys = q.dimension_key_check(spark, odd_dir).collect()
    assert all(r.n_rows >= 2 for r in keys)


def test_feed_checks_on_odd_tables_match_reference_sql(spark, odd_dir):
    from cardsettle.operators import feed

    from .conftest import duck_for
    from .helpers import assert_same_rows, rows_of, rows_of_sql

    duck = duck_for(odd_dir)
    # A later version is listed once even where the number's first versions conflict.
    assert_same_rows(rows_of(q.resent_conflicts(spark, odd_dir)), rows_of_sql(duck, feed.RESENT_CONFLICTS_SQL))
    assert_same_rows(rows_of(q.feed_validation_report(spark, odd_dir)), rows_of_sql(duck, feed.FEED_VALIDATION_REPORT_SQL))
