"""Prepare the documents table for training a language model, stage by stage.

Each stage takes what the one before kept, written as Parquet and read again, and returns
documents with the same columns. The last one returns packed token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import tokenizer_json
from candela.llm.languages import UNKNOWN, add_language, fit_languages
from candela.llm.packing import pack_documents
from candela.llm.repeats import remove_repeats
from candela.llm.secrets import redact_secrets
from candela.llm.simhash import simhash_groups
from candela.session import materialize, new_run_dir
from candela.sources.tables import read_table


def _apply(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, new_texts: bool = False) -> DataFrame:
    """The rows that an operator returns, with the columns of `docs`; with new texts, n_chars follows them.

    Operators add columns of their own. Those of `docs` have other names meanwhile, so equal ones keep
    their values and types.
    """
    names = {c: c if c in ("doc_id", "text", "lang") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    found = operator(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return found.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if new_texts and c == "n_chars"
                          else F.col(n).alias(c) for c, n in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: those without any letter.

    Without labels there is no language to tell, and documents with letters stay all the same.
    """
    model = fit_languages(spark, docs)
    return _apply(lambda d: add_language(d, model).where(~F.col("lang_pred").eqNullSafe(UNKNOWN)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest doc_id, if any has one.

    Rows are told apart by a number of their own, so copies without a doc_id or under the same one go too.
    """
    def firsts_of_groups(docs: DataFrame) -> DataFrame:
        # The numbers depend on how rows are dealt, so they are stored with the texts.
        rows = materialize(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "near_duplicates", compression="zstd")
        groups = simhash_groups(spark, rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
        order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
        firsts = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
        return rows.join(firsts.select("first._row"), "_row", "left_semi")

    return _apply(firsts_of_groups, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear earlier in the corpus; every document stays, with the rest of its words.

    Null texts stay null. Repeated rows, which no stage before leaves, count as one text.
    """
    return _apply(remove_repeats, docs, new_texts=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark. Null texts stay null, and repeated rows are treated alike."""
    return _apply(redact_secrets, docs, new_texts=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024.

    A null text is packed as an empty one, repeated rows one by one. Other columns go.
    """
    return pack_documents(spark, docs, tokenizer_json())


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
