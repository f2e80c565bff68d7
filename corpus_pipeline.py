"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the labelled examples and the benchmark. The first four stages
only filter rows and preserve all columns, regardless of their names. All stages process the full
text and accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.llm.decontamination import drop_contaminated
from buyerlens.llm.jaccard_join import drop_near_duplicates
from buyerlens.llm.language import filter_by_language
from buyerlens.llm.language_profiles import LanguageProfiles
from buyerlens.llm.quality import quality_score
from buyerlens.llm.queries import MIN_QUALITY, build_packing_plan, fit_quality_model
from buyerlens.sources.tables import read_table
from buyerlens.sources.workspace import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the labelled data.

    ``lang`` is the declared language and ``source`` the host; either may be null. Texts that are
    null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    profiles = LanguageProfiles.fit(read_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, profiles, "text", declared="lang", address="source")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7.

    The score depends only on the text. Texts with no words are dropped.
    """
    return docs.filter(quality_score(fit_quality_model(spark, sf_dir)) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last).

    Identical rows count as duplicates. Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words.

    Texts with no words are kept and ids are ignored. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 1024-token sequences; a null text yields only an EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under ``output``.

    The directory must be unused. It defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
