"""Pseudonymize PII with deterministic tokens that remain usable as join keys."""

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

from casegraph.functions.text import column
from casegraph.session import UsageError, get_setting

_SHA256_BLOCK_BYTES = 64


def get_redaction_secret(spark: SparkSession) -> str:
    """Return the configured secret. There is no default, because a known secret lets tokens be brute-forced."""
    secret = get_setting(spark, "redaction.secret")
    if not secret:
        raise UsageError(
            "set spark.casegraph.redaction.secret or CASEGRAPH_REDACTION_SECRET"
        )
    return secret


def tokenize(df: DataFrame, columns: Iterable[str], secret: str) -> DataFrame:
    """Replace each non-null string in ``columns`` with its hex-encoded HMAC-SHA256 (RFC 2104).

    The key is passed as a scalar subquery rather than a literal, to keep it out of query plans and
    event logs.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    pads = {
        "inner": bytes(byte ^ 0x36 for byte in key),
        "outer": bytes(byte ^ 0x5C for byte in key),
    }
    with_pads_df = df.withColumn(
        "_pads", df.sparkSession.createDataFrame(pa.table({"pads": [pads]})).scalar()
    )

    def compute_hmac(name: str) -> Column:
        inner_hash = sha2(concat("_pads.inner", column(name).cast("binary")), 256)
        return sha2(concat("_pads.outer", unhex(inner_hash)), 256)

    return with_pads_df.withColumns(
        {name: compute_hmac(name) for name in columns}
    ).drop("_pads")
