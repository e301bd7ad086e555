"""Content-addressed image storage, deduplicated by digest. Graphs and reports store only the digest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, sha2, when

from casegraph.functions.text import Cell, base64_text, column
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.merge import MergeRule, MergePolicy
from casegraph.operators.set_rows import SetRows
from casegraph.store.loads import Load
from casegraph.store.snapshot import Snapshot

IMAGE_SET = "images"

_MERGE_RULE = MergeRule(("digest",), {"content": MergePolicy.GREATEST})


def image_digest(content: Cell) -> Column:
    """Return the SHA-256 digest of an image's bytes, or null for an empty file (not a valid image)."""
    return when(length(column(content)) > 0, sha2(column(content), 256))


def store_images(
    load: Load, images_df: DataFrame, only: DataFrame | None = None
) -> None:
    """Merge new images from ``images_df`` (one binary column), optionally limited to the digests in ``only``."""
    hashed_df = (
        images_df.toDF("content")
        .withColumn("digest", image_digest("content"))
        .filter("length(content) > 0")
    )
    new_df = _MERGE_RULE.fold(hashed_df)
    if only is not None:
        new_df = new_df.join(only.toDF("digest").distinct(), "digest", "left_semi")
    if IMAGE_SET in (snapshot := load.committed()):
        new_df = new_df.join(
            snapshot.read_unmerged(IMAGE_SET).select("digest"), "digest", "left_anti"
        )
    load.merge(SetRows(new_df, lit(IMAGE_SET), (IMAGE_SET,), _MERGE_RULE))


def with_base64(df: DataFrame, snapshot: Snapshot, digest_column: str) -> DataFrame:
    """Replace each digest in ``digest_column`` with its Base64-encoded image."""
    images_df = snapshot.read(IMAGE_SET).toDF(digest_column, "_content")
    joined_df = skew_safe_join(df, images_df, digest_column, "left")
    return joined_df.withColumn(digest_column, base64_text("_content")).select(
        *df.columns
    )
