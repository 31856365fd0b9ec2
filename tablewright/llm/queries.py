"""Corpus jobs over the document, page and embedding tables, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.context_tree import text_scores
from tablewright.llm.decontamination import contamination
from tablewright.llm.hosts import URL_PARTS, judge_urls
from tablewright.llm.inner_products import largest_inner_products
from tablewright.llm.language import language_samples, with_language
from tablewright.llm.licenses import license_matches
from tablewright.llm.main_text import with_main_text
from tablewright.llm.mixing import mixing_plan
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.quality import quality_scores
from tablewright.llm.secret_spans import with_secrets
from tablewright.sources.tables import read_table

MIN_QUALITY = 0.3
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by list rules, else by its host's reputation.

    A page's path ends in the number of its document, perhaps with a file extension. Pages
    whose document ``labels`` holds are labelled; those of low quality and toxic ones are bad."""
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    number = F.regexp_extract(F.regexp_extract("url", URL_PARTS, 2), r"/(\d+)(?:\.\w+)?/?$", 1)
    bad = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select("page_id", number.try_cast("long").alias("doc_id")).join(bad, "doc_id")
    return judge_urls(pages, outcomes.select("page_id", "bad"), URL_RULES)


def document_license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document, with the places of the names."""
    found = license_matches(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("matches", lambda m: m["named"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["first"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources weighted 1, 2, 3 in turn."""
    plan = mixing_plan(read_table(spark, folder, "documents"))
    taken = F.col("size") * F.col("copies")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside benchmark passages, and the benchmark items concerned."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles; the smallest id is kept."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by compression; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    samples = language_samples(docs.where(part != 1))
    found = with_language(docs.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "text"), samples)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
    return scores.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text, without menus, adverts and other surroundings."""
    return with_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector id."""
    return largest_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a byte model and a word model; a fifth is held out from learning."""
    return text_scores(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document: how many of each well-known form, and the places of all."""
    found = with_secrets(read_table(spark, folder, "documents"))
    well_known = F.filter("spans", lambda s: s["kind"] != "literal")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in ("assign", "access", "hex")],
        F.sha2(places(well_known).cast("binary"), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
