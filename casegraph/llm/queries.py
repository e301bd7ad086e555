"""Jobs that run each operator with production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from casegraph.folders import new_scratch_path
from casegraph.llm.batches import sanitize_text
from casegraph.llm.decontamination import flag_contaminated
from casegraph.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from casegraph.llm.html_extraction import extract_main_text, infer_wrappers
from casegraph.llm.jaccard_join import jaccard_join
from casegraph.llm.labels import is_in_fold
from casegraph.llm.packing import pack_documents
from casegraph.llm.quality import fit_quality_model, score_quality
from casegraph.llm.search import build_index, search
from casegraph.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, scan_secrets
from casegraph.llm.token_counts import count_tokens_with_budget
from casegraph.llm.token_files import read_token_documents, write_token_files
from casegraph.llm.toxicity import fit_toxicity_model, score_toxicity
from casegraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    get_default_rules,
    index_rules,
    classify_urls,
    create_rule_table,
    url_host,
    url_path,
)
from casegraph.llm.whitening import (
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    quantize,
    whiten,
)

CONTEXT_TOKENS = 1024
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKED_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
STORED_END_ID = 1
GRID_SCALE = 64
GRID_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
INFILLING_CONFIG = InfillingConfig(seed=7, percent=100, spm_percent=50, unit="line")


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def read_labels(spark: SparkSession, source_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table as ``doc_id, label``."""
    return read_corpus_table(spark, source_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    documents_df = read_corpus_table(spark, source_dir, "documents")
    pieces_df = pack_documents(
        documents_df, BYTE_TOKENIZER, PACKED_END_ID, CONTEXT_TOKENS
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each web page's main text, using the wrapper inferred from all pages on the same host."""
    pages_df = read_corpus_table(spark, source_dir, "pages")
    return extract_main_text(pages_df, infer_wrappers(pages_df)).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, source_dir, "documents"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, source_dir, "documents"),
        output_dir,
        WORD_TOKENIZER,
        STORED_END_ID,
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and identify the leaked item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, source_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def most_relevant_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits, including self-matches, using every 20th document's full text as a query."""
    documents_df = read_corpus_table(spark, source_dir, "documents")
    return search(
        build_index(documents_df),
        documents_df.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, using a network trained with one of three folds held out."""
    documents_df = read_corpus_table(spark, source_dir, "documents")
    is_held_out = is_in_fold(1, folds=3)
    network = fit_quality_model(
        documents_df, read_labels(spark, source_dir, "quality").filter(~is_held_out)
    )
    return _select_predictions(score_quality(documents_df, network), is_held_out)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-matched ones.

    A span covers the whole match, so an ``assign`` span runs from its keyword to the end of its value.
    """

    def to_match_struct(secret: Column) -> Column:
        kind_order = array_position(lit(list(SECRET_KINDS)), secret["kind"]).alias(
            "place"
        )
        end, kind = (secret[name].alias(name) for name in ("end", "kind"))
        return struct(secret["match_start"].alias("start"), kind_order, end, kind)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_match_struct))
        spans = transform(
            matches,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, using a grammar model trained with one of five folds held out."""
    documents_df = read_corpus_table(spark, source_dir, "documents")
    is_held_out = is_in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents_df, read_labels(spark, source_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(score_toxicity(documents_df, model), is_held_out)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many code points fit."""
    documents_df = read_corpus_table(spark, source_dir, "documents")
    return count_tokens_with_budget(
        documents_df, BYTE_TOKENIZER, CONTEXT_TOKENS
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        col("n_tokens").cast("long").alias("n_tokens"),
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("chars_within_budget").alias("chars_within_limit"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten the valid embeddings, using the leading components fitted on the deduplicated vectors.

    Returns one row per embedding and component, along with the whitening error of the fit.
    """
    vectors_df = quantize(
        read_corpus_table(spark, source_dir, "embeddings"), GRID_SCALE, GRID_OFFSET
    )
    deduped_df = deduplicate_vectors(vectors_df)
    model = fit_whitening(deduped_df, WHITENED_COMPONENTS)
    exploded_df = whiten(vectors_df, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    )
    return exploded_df.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "at").alias("explained"),
        lit(identity_error(deduped_df, model)).alias("identity_error"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching site ``rule``, falling back to a default ``pattern``."""
    pages_df = read_corpus_table(spark, source_dir, "pages")
    rules_df = create_rule_table(
        spark, [*(("site", *rule) for rule in SITE_RULES.items()), *get_default_rules()]
    )
    is_site_rule = col("rule.kind") == "site"
    return classify_urls(pages_df, index_rules(rules_df, pages_df)).select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        when(is_site_rule, col("rule.pattern")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule.pattern")).alias("pattern"),
    )


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and the restored text."""
    return fill_in_middle(
        read_corpus_table(spark, source_dir, "documents"), INFILLING_CONFIG
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(INFILLING_CONFIG), 256).alias("restored_sha256"),
    )


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
