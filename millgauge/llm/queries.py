"""Queries that run each text operator over a corpus and return compact, auditable results.

A corpus is a directory of ``TABLE.parquet`` tables: ``documents`` (``doc_id``, ``text``),
``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Long outputs are reported as SHA-256 digests.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.llm import bpe, url_filter
from millgauge.llm.batches import make_table_builder
from millgauge.llm.chat_format import ChatTemplate, format_chats
from millgauge.llm.columns import text_or_empty
from millgauge.llm.decontamination import flag_contamination
from millgauge.llm.licenses import BASE_PRIORITY, distinct_labels, scan_licenses
from millgauge.llm.line_quality import LineModel, fit_line_model, score_quality
from millgauge.llm.minhash import SimilarityConfig
from millgauge.llm.near_duplicates import find_near_duplicate_groups
from millgauge.llm.quality_rules import apply_rules, fit_rules
from millgauge.llm.repeated_passages import remove_repeated_passages

URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}

# Keywords that mark a host as a gambling, adult, drug, advertising, spam or piracy site.
BLOCKED_TOPICS = """
    casino casinos poker bets betting jackpot roulette slots
    adult porn xxx escort escorts
    pills viagra steroids
    ads adserver clickbait popunder
    spam phishing malware payday
    warez keygen
""".split()


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the named Parquet table from the ``corpus`` directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def _read_texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read_corpus_table(spark, corpus, "documents").select("doc_id", "text")


def _size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and verdict."""
    documents = _read_texts(spark, corpus)
    evaluated = apply_rules(
        documents, fit_rules(documents, read_corpus_table(spark, corpus, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    n_turns = 0
    turns_hash = sha256()
    loss_chars = 0
    loss_hash = sha256()
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and loss text.

    Hashing is order-dependent, so all parts of a conversation stream through one task.
    """
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    build_table = make_table_builder(schema)

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(
            (row for x in batches for row in x.to_pylist()), itemgetter("conv_id")
        )
        digests = (
            (conv_id, *_digest_conversation(parts, template))
            for conv_id, parts in chats
        )
        while rows := list(islice(digests, 10_000)):
            yield from build_table(list(zip(*rows))).to_batches()

    formatted = format_chats(turns, template).repartition("conv_id")
    return formatted.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_batches, schema
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, corpus), SimilarityConfig(shingle_words=3, min_percent=85)
    )


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's license labels and where it mentions the three most common ones."""
    base_detections = F.filter(
        "detections", lambda match: match["priority"] == BASE_PRIORITY
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+"))
    return scan_licenses(_read_texts(spark, corpus)).select(
        "doc_id",
        n_words.cast("bigint").alias("n_words"),
        _size(base_detections).alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_round_trip(
    spark: SparkSession, corpus: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its 32-bit token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(vocabulary)
    return bpe.round_trip(_read_texts(spark, corpus), codec, packed=True).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removals(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report removals per document."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_passages(_read_texts(spark, corpus)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_corpus_line_model(spark: SparkSession, corpus: str) -> LineModel:
    """Fit the line quality model on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, corpus, "labels").filter(~_is_held_out())
    return fit_line_model(_read_texts(spark, corpus), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with the line quality model and flag those in the holdout set."""
    scored = score_quality(
        _read_texts(spark, corpus), fit_corpus_line_model(spark, corpus)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's contamination flag, leaked word count and benchmark item ids."""
    flagged = flag_contamination(
        _read_texts(spark, corpus), read_corpus_table(spark, corpus, "benchmark")
    )
    n_leaked = _size("leaked_words").alias("n_leaked_words")
    return flagged.select("doc_id", "contaminated", n_leaked, "item_ids")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to a topic classifier.

    URLs are tokenized with a vocabulary built from the page text. The model is trained on all URLs,
    labelling as blocked those whose host contains one of the :data:`BLOCKED_TOPICS`.
    """
    pages = read_corpus_table(spark, corpus, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    urls = url_filter.url_tokens(
        pages, url_filter.count_words(page_texts, BLOCKED_TOPICS)
    )
    model = url_filter.fit_url_model(url_filter.label_by_topic(urls, BLOCKED_TOPICS))
    classified = url_filter.classify_urls(
        pages.select("page_id", "url"), URL_RULES, urls, model
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
