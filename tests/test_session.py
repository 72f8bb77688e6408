"""Tests for session configuration and concurrent actions."""

import pytest

from flowlens.concurrency import run_concurrently
from flowlens.session import set_defaults


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    applied_keys = set_defaults(
        session,
        {"spark.sql.session.timeZone": "UTC", "spark.sql.broadcastTimeout": "7"},
    )
    assert applied_keys == ["spark.sql.broadcastTimeout"]
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_failed_action_does_not_cancel_other_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
