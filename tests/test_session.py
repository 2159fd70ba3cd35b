"""Tests for the SparkSession configuration."""

from tallyfit.session import SETTINGS


def test_defaults_apply_unless_overridden(spark):
    overrides = {"spark.sql.session.timeZone": "Australia/Adelaide"}
    assert {name: spark.conf.get(name) for name in SETTINGS} == SETTINGS | overrides
