"""Jobs over the text, vector and web tables of a folder, one function each.

Every job reads whole tables and returns a row for each of their documents, queries or
pages. Texts are long, so most jobs return digests of what the operators produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import bpe, quality, suffix_tree
from stayframe.llm.decontamination import find_contamination
from stayframe.llm.fill_in_middle import make_examples, restore_texts
from stayframe.llm.line_dedup import drop_boilerplate_lines
from stayframe.llm.similarity_join import similar_documents
from stayframe.llm.substring_dedup import remove_repeated_passages
from stayframe.llm.top_k import top_inner_products
from stayframe.llm.url_filter import alias_links, judge_pages

# Documents that score at least this much pass as good.
GOOD = 0.7
# One document in four is kept out of training, to measure the classifier.
HELD_OUT = 2
# One document in ten is kept out of the language model, to measure it.
UNREAD = 0
# A document is contaminated if at least one word in so many is part of a benchmark passage.
HIT_SHARE = 20

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the boilerplate lines of their sources."""
    return drop_boilerplate_lines(table(spark, folder, "documents"))


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is part of benchmark passages, and of which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier documents, and a digest of the rest."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == HELD_OUT


def quality_scores(
    spark: SparkSession, documents: DataFrame, folder: str, columns: list[str] | None = None
) -> DataFrame:
    """``columns`` of the documents with ``score``, as learned from the folder's labels."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    texts = table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.fit(labels.select("doc_id", F.col("quality").cast("int").alias("label")), texts)
    return quality.score(documents, weights, columns=columns)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for each document, and the decision it leads to."""
    scores = quality_scores(spark, table(spark, folder, "documents"), folder, ["doc_id"])
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its number of links."""
    return similar_documents(table(spark, folder, "documents"))


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    found = top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
    return found.withColumn("score", F.col("score").cast("long"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each page, by the rules and the links between aliases."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_pages(pages, rules, alias_links(pages))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and arranged, with digests of the example and of the text restored from it."""
    return restore_texts(make_examples(table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a language model of nine documents in ten."""
    unread = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == UNREAD, F.lit(True))
    documents = table(spark, folder, "documents")
    tree = suffix_tree.fit(documents.where(~unread))
    return suffix_tree.score(documents, tree).select(
        "doc_id", unread.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score")
