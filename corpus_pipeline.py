"""From raw documents to training windows: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the output of the previous stage. All but the
last preserve the `documents` schema. `sf_dir` is the directory containing `documents` and `labels`.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyshed.llm import exact_dedup, jaccard_join, mixing, packing, recipe, toxicity
from tallyshed.llm.tables import read_table
from tallyshed.session import get_spark_session
from tallyshed.workspace import scratch_folder, temporary_stages

# Documents are never repeated, so the mixture weights only take effect through downsampling.
MIXTURE_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    return toxicity.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights."""
    return mixing.build_mixture(
        docs, recipe.build_mixture_tree(), share=MIXTURE_SHARE, most_epochs=1
    ).documents()


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id chunks, packed so that each window reflects the mixture."""
    return packing.pack_documents(
        docs, recipe.get_tokenizer_path(), recipe.EOS_TOKEN_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        stage_dir = scratch_folder(spark, name)
        with temporary_stages(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    pieces = run(get_spark_session("corpus pipeline"), arguments.tables)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
