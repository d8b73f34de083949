"""Turn raw documents into token ids for training, one written table a stage.

Documents without text in any language go, then exact copies and near copies; what is left is
mixed to the sources' target weights and encoded.  Every stage takes (spark, docs, folder), where
`docs` has the columns of the documents table, and returns the documents it keeps.  Further columns
are kept under their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm import bpe, exact_dedup, language_id, mixing, near_dedup
from reelgrid.llm.storage import stored
from reelgrid.operators.broadcast import broadcast_if_small
from reelgrid.workspace import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is missing or has no letters; fill in missing languages.

    If no document names a language to learn from, missing languages stay null.
    """
    model = language_id.fit_language_model(docs)
    if model is None:
        return docs.where(language_id.has_letters())
    places = {name: f"c{number}" for number, name in enumerate(docs.columns)}  # own names may clash with the verdict's
    found = language_id.identify(docs.toDF(*places.values()), model, tuple(places.values()), places["text"])
    lang = F.coalesce(places["lang"], "lang_pred")
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .select(*[(lang if name == "lang" else F.col(place)).alias(name) for name, place in places.items()]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest doc_id.

    Null texts count as empty.  Of rows that repeat a doc_id and its text, any one stays.
    """
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Texts without words and rows without a doc_id always stay; rows that share a doc_id stay or go together.
    """
    gone = stored(near_dedup.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, or up to three times.

    Documents with a null source form a source of their own, and equal rows are taken equally often.
    """
    plan = mixing.mixing_plan(stored(mixing.sized(docs), "sizes"))
    drawn = docs.select(F.struct(*docs.columns).alias("row"), "source", mixing.draw().alias("draw"))
    taken = mixing.with_copies(drawn, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encode_and_check(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row, with the text they decode to; a null text counts as empty."""
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    return bpe.encode_and_decode(docs, vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("encode", encode_and_check),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the last table is returned."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
