"""Regression tests for fingerprints, which identify stored snapshots and so must never change."""

import hashlib

import pytest
from pyspark.sql import functions as F

from foreshock.operators.fingerprint import fingerprint


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_fingerprint_computes_exact_hash_sum_using_longs(spark, monkeypatch, count):
    df = spark.range(count).select(F.nullif(F.col("id") % 900, F.lit(7)).alias("value"))
    hashes = [
        row_hash
        for (row_hash,) in df.select(F.xxhash64("value", F.isnull("value"))).collect()
    ]
    digest_input = f"{df.dtypes}|{count}|{sum(hashes) if hashes else None}"
    agg_dtypes, original_first = set(), type(df).first
    monkeypatch.setattr(
        type(df),
        "first",
        lambda agg_df: agg_dtypes.update(dict(agg_df.dtypes).values())
        or original_first(agg_df),
    )
    assert fingerprint(df) == hashlib.sha256(digest_input.encode()).hexdigest()[:8]
    assert agg_dtypes == {"bigint"}
