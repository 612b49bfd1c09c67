"""Sentiment page reports over the stored sentiment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import reports as R
from postpulse.plans.common import load


def sentiment_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.label_counts(load(spark, base_dir, "sentiment_log"))


def sentiment_shares_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.shares(load(spark, base_dir, "sentiment_log"))


def sentiment_timeline_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.timeline(load(spark, base_dir, "sentiment_log"))


def recent_positive_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_posts(load(spark, base_dir, "sentiment_log"), "positive")


def recent_neutral_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_posts(load(spark, base_dir, "sentiment_log"), "neutral")


def recent_negative_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_posts(load(spark, base_dir, "sentiment_log"), "negative")


def compound_quantiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.compound_quantiles(load(spark, base_dir, "sentiment_log"))
