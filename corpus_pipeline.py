"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, as a table with the columns of ``documents``, and returns the
same columns; the last one returns the training sequences, piece by piece. Run it with
``run(spark, tables_dir)``, or call the ``STAGES`` one by one and keep what they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.language import identify_languages
from strata.llm.mixing import schedule_sources
from strata.llm.packing import pack_documents
from strata.llm.repeated_windows import remove_repeated_windows
from strata.llm.similar_texts import similar_text_groups
from strata.session import arrow_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name every document's language; drop texts without letters and texts in none of the labelled languages.

    A fifth of the labelled documents isn't learned from. A text whose score is lower than that of 99.5 % of
    those recognized among them is in no known language. Without labels there is nothing to compare with: every
    text with letters is kept and languages stay NULL.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    with arrow_rows(spark, 1000):  # whole texts go to Python and back
        found = stored(identify_languages(spark, docs, ~held_out, with_rows=True), "languages")
    recognized = found.where(held_out & (F.col("lang") == F.col("lang_pred")))
    floor = recognized.agg(F.percentile_approx("score", F.lit(0.005), F.lit(10000))).first()[0] or 0.0
    unnamed = F.col("lang_pred") == "und"
    kept = found.where(F.col("text").rlike(r"\p{L}") & (unnamed | (F.col("score") >= floor)))
    return kept.withColumn("lang", F.when(unnamed, F.col("lang")).otherwise(F.col("lang_pred"))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates (5-word shingles, similarity 0.8).

    Of rows with the same id and text one stays. NULL and empty texts are like no other.
    """
    groups = similar_text_groups(spark, docs.select("doc_id", "text"))
    kept = docs.join(groups.where("id <> component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():  # reads ids alone
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occurred earlier; drop documents of which nothing is left.

    What stays keeps its lines and paragraphs. Texts without words pass unchanged.
    """
    found = remove_repeated_windows(spark, docs, layout=True).where("n_removed < n_words or n_words = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, in the order of training.

    Texts without words aren't taken. Rows that share an id are taken equally often. NULL sources form one.
    """
    plan = schedule_sources(spark, docs).where("copies > 0").groupBy(F.col("id").alias("doc_id")).agg(F.max("positions").alias("_positions"))
    plan = plan.select("doc_id", F.explode("_positions").alias("_position"))
    mixed = docs.join(plan, "doc_id").repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id")
    return mixed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the stored mix into training sequences of 4096 tokens that keep about its order.

    Returns every piece with its token ids, sequence and place there. The order is that of the stored files and their rows.
    """
    order = ("_metadata.file_name", "_metadata.row_index")
    return pack_documents(spark, docs, with_ids=True, order_columns=order).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("similar texts", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result stored as the next one's input."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
