"""Predefined corpus jobs. Each applies one operator with its production settings to a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from tickloom.llm.classifiers import classify
from tickloom.llm.embedding_dedup import group_similar_embeddings
from tickloom.llm.language_model import score_documents
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import tokenize_and_chunk, pack_pieces
from tickloom.llm.quality import fit_quality_model
from tickloom.llm.search import top_inner_products
from tickloom.llm.sharding import assign_shards
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.toxicity import fit_toxicity_model
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SHARDS = 16
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-likelihood under attention and unigram models, holding out one of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    return _select_predictions(
        classify(docs, fit_quality_model(docs, labels.filter(~held_out))), held_out
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by SimHash of four-word shingles, linking pairs within Hamming distance 4."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating identical texts."""
    manifest = assign_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)
    # Byte-balanced sharding does not guarantee stable assignments when a shard is added, so `grown_shard` is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus so that each source has an equal share of bytes, preserving expected size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label at cosine similarity >= 0.93, marking each group's smallest id as kept."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.93,
        within="label",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, count=5, scale=256
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    return _select_predictions(
        classify(docs, fit_toxicity_model(docs, labels.filter(~held_out))), held_out
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to similarity with rule-matched URLs."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting only documents that exceed that length."""
    return plan_packing(read_corpus_table(spark, data_dir, "documents"))


def plan_packing(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    return pack_pieces(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _select_predictions(classified: DataFrame, held_out: Column) -> DataFrame:
    return classified.select("doc_id", held_out.alias("held_out"), "score", "predicted")
