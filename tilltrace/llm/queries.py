"""Predefined queries: each takes a SparkSession and a table directory, and returns a DataFrame.

The directory holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url). A query reads only what it needs.
The last three take a DataFrame and summarise an operator's output as digests for comparing runs.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    flatten,
    format_string,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tilltrace.llm.chat import format_chats, extract_loss_texts, parse_turns
from tilltrace.llm.decontamination import find_contamination
from tilltrace.llm.language import fit_language_model, identify_languages
from tilltrace.llm.language_model import fit_ngram_model, score_texts
from tilltrace.llm.licenses import scan_licenses
from tilltrace.llm.manifest import audit_edits
from tilltrace.llm.mixing import MixConfig, mix_sources
from tilltrace.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tilltrace.llm.periodic import collapse_periodic_runs
from tilltrace.llm.quality import fit_quality_model, quality_report
from tilltrace.llm.repeats import remove_duplicate_spans
from tilltrace.llm.tokens import longest_prefix, prefix_token_counts
from tilltrace.llm.urls import ALLOW, BLOCK, filter_urls
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Default training mix: the sources in each domain, and the domain and language weights. Unlisted
# sources are treated as web text, and unlisted languages have weight 1.
DEFAULT_DOMAIN = "web"
DOMAINS = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
RECIPE = MixConfig(
    weights={
        ("web",): 40,
        ("news",): 20,
        ("books",): 20,
        ("science",): 20,
        ("*", "en"): 10,
        ("*", "de"): 4,
        ("*", "fr"): 3,
        ("*", "es"): 3,
    },
    max_epochs=2,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Flag high-quality documents as `trusted` or `toxic`. Low-quality ones would bias training."""
    return read_table(spark, folder, "labels").selectExpr(
        "doc_id",
        "quality = 1 AND toxic = 0 AS trusted",
        "quality = 1 AND toxic = 1 AS toxic",
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column derived from each document's source."""
    cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*cases, lit(DEFAULT_DOMAIN)))


def sql_definition(query: str) -> str:
    """Return the reference DuckDB SQL for `benchmark_overlap` or `near_duplicate_groups`."""
    return (resources.files(__package__) / f"{query}.sql").read_text()


def _is_held_out(n_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0).alias("held_out")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate lines and passages removed, plus the removed spans."""
    return remove_duplicate_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the default training mix, with one row per sampled document and epoch."""
    return mix_sources(with_domain(read_table(spark, folder, "documents")), RECIPE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model trained with a 20% holdout."""
    docs = read_table(spark, folder, "documents")
    predicted = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out(5)))
    )
    return predicted.select("doc_id", _is_held_out(5), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each text's token count, whether it exceeds the context, and how many characters fit.

    `tokenizers` is the tokenizer file's directory. It defaults to the TOKENIZER_DIR env variable.
    """
    tokenizer_file = os.path.join(
        tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return prefix_token_counts(
        read_table(spark, folder, "documents"), tokenizer_file
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix(col("prefix_tokens"), CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_in_limit"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of licence names in each text, and all licences it names or quotes."""

    def concat_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "names", F.filter("spans", lambda span: span["exact"])
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.first_word").cast("long").alias("first_word"),
        array_max("names.first_word").cast("long").alias("last_word"),
        concat_labels("names").alias("base_labels"),
        concat_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by 4-word shingles, and flag the document to keep in each group."""
    docs = read_table(spark, folder, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the default rules, falling back to its path template.

    A page takes the label of the document whose id ends its path: low-quality or toxic is `bad`.
    """
    url_doc_id = regexp_extract("url", r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)", 1)
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", url_doc_id.try_cast("long").alias("doc_id")
    )
    labels = (
        read_table(spark, folder, "labels")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(expr("max(quality = 0 OR toxic = 1) AS bad"))
    )
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(
        materialize(lookup_join(pages, labels, ["doc_id"])), rules, col("bad")
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability, using models trained with a 10% holdout."""
    docs = read_table(spark, folder, "documents")
    model = fit_ngram_model(docs.filter(~_is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(10),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents")
    return quality_report(docs, fit_quality_model(docs, quality_labels(spark, folder)))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the output.

    SHA-256 has no partial aggregation, so all sequences of a conversation are shuffled to one task.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], array_join(turn["texts"], ""), lit(""))

    def hash_texts(texts: Column) -> Column:
        ordered = sort_array(collect_list(struct("sequence", texts.alias("texts"))))
        return sha2(array_join(flatten(ordered["texts"]), ""), 256)

    parsed = format_chats(messages).select(
        "conv_id",
        "sequence",
        parse_turns(col("text")).alias("turns"),
        extract_loss_texts(col("text"), col("loss_spans")).alias("trained"),
        length("text").alias("chars"),
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_texts(transform("turns", serialize_turn)).alias("turns_sha256"),
        F.sum(length(array_join("trained", ""))).alias("loss_chars"),
        hash_texts(col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each text's run count, longest run, and digests of its runs and collapsed text."""

    def build_sort_key(run: Column) -> Column:
        return struct((-run["length"]).alias("shortness"), run.alias("run"))

    def serialize_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    single_spaced = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    longest = array_min(transform("runs", build_sort_key))["run"]
    collapsed = collapse_periodic_runs(docs).withColumn("longest", longest)
    return collapsed.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(array_join(transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        sha2(single_spaced, 256).alias("collapsed_sha256"),
    )


def manifest_digests(docs: DataFrame, received_text: Column) -> DataFrame:
    """Return each row's manifest hashes, and whether its received text passes its Merkle proof."""
    siblings = transform(
        "proof", lambda step: concat_ws("", step["before"], step["after"])
    )
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    audit = audit_edits(docs, {"text": received_text})
    return audit.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
