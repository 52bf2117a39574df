"""Predefined jobs that apply each operator to a full table in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from twinsift.llm.block_search import quantize, top_k_search
from twinsift.llm.chat import render_per_participant, with_token_masks
from twinsift.llm.chunk_dedup import remove_repeated_chunks
from twinsift.llm.hard_negatives import mine_hard_negatives
from twinsift.llm.jaccard_join import cluster_near_duplicates
from twinsift.llm.mixing import assign_cyclic_weights, plan_mix
from twinsift.llm.piece_model import PieceModel
from twinsift.llm.pieces import round_trip
from twinsift.llm.quality import evaluate_quality
from twinsift.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    build_corpus_scanner,
    scan_secrets,
)
from twinsift.llm.stages import SOURCE_WEIGHTS
from twinsift.llm.suffix_dedup import remove_repeated_substrings
from twinsift.llm.token_counts import UnigramModel, count_tokens
from twinsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    seed_labels,
    train_url_classifier,
)
from twinsift.llm.vectors import is_finite_vector
from twinsift.llm.whitening import Centre, fit_whitening, identity_error, whiten
from twinsift.sources.tables import read_table
from twinsift.workspace import store

MESSAGES_PER_PART = 1024
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and tokens using a unigram model of the default vocabulary."""
    return count_tokens(
        _read_documents(spark, data_dir), UnigramModel.of(PieceModel.load())
    ).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each repeated 400-byte substring.

    Returns removal statistics and a digest of the remaining text for each document. ``n_repeated`` counts the
    document's bytes in repeated substrings of at least 250 bytes (about fifty words).
    """
    deduplicated = remove_repeated_substrings(
        _read_documents(spark, data_dir),
        min_length=400,
        keep_first=False,
        report_length=250,
    )
    return deduplicated.select(*_removal_summary(), "n_repeated")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with token ids and loss masks.

    Conversations with more than ``MESSAGES_PER_PART`` messages are split, so no task has to hold one in full.
    """
    examples = render_per_participant(
        read_table(spark, data_dir, "conversations"),
        messages_per_part=MESSAGES_PER_PART,
    )
    return with_token_masks(examples, PieceModel.load())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), words=3, threshold=0.9
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, counts by kind, and a digest of the rule-based ones.

    A span covers the full match, including the variable name of an assignment. ``secrets`` has the offsets of each
    value alone, with its most likely format and that format's score.
    """

    def format_spans(findings: Column) -> Column:
        def to_sortable_span(secret: Column, index: Column) -> Column:
            span = concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
            return struct(
                secret["match_start"].alias("start"),
                index.alias("place"),
                span.alias("span"),
            )

        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, data_dir)
    rule_findings = F.filter("secrets", lambda secret: secret["kind"] != LEARNED_KIND)
    return scan_secrets(docs, build_corpus_scanner(docs)).select(
        "doc_id",
        *map(count_findings, RULES),
        sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(LEARNED_KIND),
        "secrets",
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages made of previously seen chunks, and return each document's text with removal statistics."""
    return remove_repeated_chunks(_read_documents(spark, data_dir)).select(
        *_removal_summary(), "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = _read_documents(spark, data_dir, "source")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budgets=[1.0], max_epochs=3
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances from its language profile, and the ``kept`` flag."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each one whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, a digest of its piece ids, and a digest of the decoded text.

    Piece ``i`` covers the document's bytes from ``offsets[i]`` up to the next offset.
    """
    return round_trip(_read_documents(spark, data_dir), PieceModel.load()).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "offsets",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every embedding whose id is divisible by 50.

    Embeddings whose id is divisible by 7 are reassigned to the next label, modulo 10.
    """
    label = expr("if(vec_id % 7 = 0, (label + 1L) % 10, label)")
    embeddings = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(
        embeddings, col("vec_id") % 50 == 0, positives=5, negatives=3, window=(50, 95)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES`` or, if none matches, by a tree model trained on the crawl's seed labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, train_url_classifier(seed_labels(pages, URL_RULES)), URL_RULES
    ).drop("url")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings (step 1/1024, offset 100,000) and whiten them along the top eight principal components.

    Each row has the ``whitened`` value, its component's ``explained`` variance ratio, the embedding's exact
    ``deviation`` from the mean, and the error between the covariance of all values and the identity matrix.
    The deviation grows quadratically with the row count and is null on 64-bit overflow; ``wide_deviation``
    has 38 digits.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantize_expr = "transform(embedding, c -> floor(1024 * double(c)) + 100000) AS x"
    vectors = store(embeddings.selectExpr("vec_id", quantize_expr), "vectors")
    whitening = fit_whitening(vectors, "x", components=8)
    whitened = store(
        _with_squared_deviations(
            whiten(vectors, whitening, "x"), whitening.centre
        ).drop("x"),
        "whitened",
    )
    explained_variance_ratio = lit(
        (whitening.variances / whitening.total_variance).tolist()
    ).cast("array<double>")
    exploded_components = posexplode("whitened").alias("place", "whitened")
    return whitened.select(
        "vec_id", "deviation", "wide_deviation", exploded_components
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.centre.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(explained_variance_ratio, "place").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        "wide_deviation",
    )


def _with_squared_deviations(vectors: DataFrame, centre: Centre) -> DataFrame:
    """Add the squared distance of ``x`` from the mean, scaled by ``n`` squared. Sum in decimals only on overflow."""
    sums_expr = f"cast(array({', '.join(map(str, centre.sums))}) AS array<bigint>)"
    diffs_expr = f"zip_with(x, {sums_expr}, (own, total) -> try_subtract(try_multiply({centre.n}L, coalesce(own, 0)), total))"

    def sum_squares(sql_type: str) -> Column:
        square_expr = f"try_multiply(cast(gap AS {sql_type}), gap)"
        return expr(
            f"aggregate({diffs_expr}, cast(0 AS {sql_type}), (so_far, gap) -> try_add(so_far, {square_expr}))"
        )

    wide_deviation = coalesce(
        col("deviation").cast("decimal(38, 0)"), sum_squares("decimal(38, 0)")
    )
    return vectors.withColumn("deviation", sum_squares("bigint")).withColumn(
        "wide_deviation", wide_deviation
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _removal_summary() -> list[Column | str]:
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return [
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]
