"""Booking photo ingestion. The photo list maps images to files, and the photo index maps images to subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from casegraph.functions.identifiers import wrap_in_braces
from casegraph.functions.text import null_to_empty
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.graph import Entity, GraphMapping
from casegraph.operators.joins import first_per_key, skew_safe_join
from casegraph.operators.rejects import (
    REJECT_COLUMN,
    accepted,
    filter_preserving_rejects,
    build_reject,
    append_rejects,
)
from casegraph.sources.feeds import read_feed
from casegraph.sources.images import read_files
from casegraph.store import Load, Store
from casegraph.store.images import image_digest, store_images, with_base64

PHOTO_FOLDER = "booking"


def _read_photo_index(spark: SparkSession, source_dir: str) -> DataFrame:
    index = clean_cells(read_feed(spark, source_dir, "photo_index"))
    return index.selectExpr(
        "record_id", "Image_ID AS image_id", "Index_ID AS index_id", REJECT_COLUMN
    )


def deduplicate_photo_index(index: DataFrame) -> DataFrame:
    """Return the first index entry that has a subject id for each image."""
    valid_entries = accepted(index).filter(
        "image_id IS NOT NULL AND index_id IS NOT NULL"
    )
    candidates = valid_entries.selectExpr(
        "image_id", "record_id AS winner_record_id", "index_id AS winner_index_id"
    )
    return first_per_key(candidates, "image_id", "winner_record_id")


def find_rejected_index_entries(index: DataFrame) -> DataFrame:
    """Return the discarded index entries, each with a reason. Malformed records pass through as rejects."""
    reason = """CASE WHEN image_id IS NULL THEN 'blank_image'
                      WHEN index_id IS NULL THEN 'blank_index'
                      WHEN index_id = winner_index_id THEN 'repeat'
                      ELSE 'conflict' END"""
    classified = skew_safe_join(
        index, deduplicate_photo_index(index), "image_id", "left"
    ).selectExpr(
        "record_id",
        "image_id",
        "index_id",
        f"{reason} AS problem",
        "winner_record_id",
        "winner_index_id",
        REJECT_COLUMN,
    )
    return filter_preserving_rejects(
        classified, expr("record_id IS DISTINCT FROM winner_record_id")
    )


def attach_photos(
    photo_list: DataFrame, index: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``record_id, status, subject_id, mugshot`` for each listed photo. ``mugshot`` is the image digest."""
    digests = files.select(
        "file_path",
        lit(True).alias("has_file"),
        image_digest("file_bytes").alias("digest"),
    )
    photos = clean_cells(photo_list).selectExpr(
        "record_id",
        "Image_ID AS image_id",
        f"concat('{PHOTO_FOLDER}/', ExtractFilePath) AS file_path",
        REJECT_COLUMN,
    )
    indexed = skew_safe_join(photos, deduplicate_photo_index(index), "image_id", "left")
    status = """CASE WHEN image_id IS NULL THEN 'blank_id'
                     WHEN winner_index_id IS NULL THEN 'not_indexed'
                     WHEN has_file IS NULL THEN 'no_file'
                     ELSE 'ok' END"""
    return skew_safe_join(indexed, digests, "file_path", "left").select(
        "record_id",
        expr(status).alias("status"),
        wrap_in_braces("winner_index_id").alias("subject_id"),
        when(isnotnull("winner_index_id"), col("digest")).alias("mugshot"),
        REJECT_COLUMN,
    )


def load_photos(load: Load, source_dir: str) -> None:
    """Merge photos into the ``subjects`` entity set, and store photo statuses and rejected index entries."""
    spark = load.spark
    index = _read_photo_index(spark, source_dir)
    photo_list = read_feed(spark, source_dir, "photo_list")
    files = read_files(spark, source_dir, PHOTO_FOLDER)
    photos = attach_photos(photo_list, index, files)
    no_subject_reject = build_reject(
        "photo_list", col("record_id"), col("status"), set_name="subjects"
    )
    load.put("photo_index_problems", find_rejected_index_entries(index))
    load.put(
        "photos",
        append_rejects(photos, [when(isnull("subject_id"), no_subject_reject)]),
    )

    subject = Entity(
        "subjects", "subject_id", columns=["mugshot"], when=isnotnull("subject_id")
    )
    staged_photos = load.preview().read("photos")
    load.merge(GraphMapping("photo_list", [subject]).apply(staged_photos))
    store_images(load, files.select("file_bytes"), only=staged_photos.select("mugshot"))


def jail_photos_attach(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up each booking photo's subject in the index and attach the image to that subject."""
    store = Store(spark, store_dir)
    with store.load("photos") as load:
        load_photos(load, source_dir)
    photos = with_base64(store.read("photos"), store.snapshot(), "mugshot")
    return photos.withColumn(
        "mugshot", when(isnotnull("subject_id"), null_to_empty("mugshot"))
    )


def photo_index_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report blank, duplicate and conflicting ids in the photo index, along with the retained entry."""
    return accepted(find_rejected_index_entries(_read_photo_index(spark, source_dir)))
