"""Pipeline that turns raw documents into packed training sequences.

It filters out toxic documents and unknown languages, removes near duplicates, resamples the sources
to their target weights, and packs the result. Every stage takes the Spark session, the output of
the previous stage, and the data directory.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockstats.llm import language, packing, queries, simhash, toxicity
from dockstats.session import build_session
from dockstats.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, using a model trained on the `labels` table."""
    docs = queries.prepare_documents(docs)
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as a language in `lang`. Texts without letters are dropped."""
    docs = queries.prepare_documents(docs)
    return language.filter_by_language(docs, queries.build_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one copy of the lowest-id document in each cluster."""
    return simhash.drop_near_duplicates(
        queries.prepare_documents(docs), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix. Each appears zero to three times."""
    docs = queries.prepare_documents(docs)
    return queries.plan_standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents' token ids, including repeats, into segments for `packing.sequences`."""
    return packing.pack(queries.prepare_documents(docs), queries.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="what fills up the last sequence"
    )
    options = parser.parse_args(argv)
    segments = run(build_session(), options.data)
    packing.sequences(segments, options.pad_id).write.parquet(options.output)


if __name__ == "__main__":
    main()
