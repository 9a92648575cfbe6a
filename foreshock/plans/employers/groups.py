"""Clustering of employer name variants, so that an untracked employer is reviewed once rather than per spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.names import normal_name, sort_words
from foreshock.operators.components import connected_components
from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.similarity import similarity_self_join
from foreshock.sources.landing import Landing
from foreshock.workspace import materialize

LINK_CUTOFF = 90


def cluster_employer_names(notices: DataFrame, cutoff: int = LINK_CUTOFF) -> DataFrame:
    """Assign each normalised name to its connected component in its state's name similarity graph."""
    raw_counts_df = (
        notices.dropna(subset=["state_code", "company"])
        .groupBy("state_code", "company")
        .count()
    )
    grouped = raw_counts_df.groupBy(
        "state_code", normal_name(F.col("company")).alias("normal_name")
    )
    name_counts_df = grouped.agg(F.sum("count").alias("notices")).withColumn(
        "text", sort_words(F.col("normal_name"))
    )
    names_df = materialize(name_counts_df).where(F.col("text") != "")

    edges_df = similarity_self_join(
        names_df.select("state_code", "text").distinct(), ["state_code"], cutoff
    )
    components_df = connected_components(
        edges_df, ["state_code"], "text", "target"
    ).withColumnRenamed("node", "text")
    joined_df = SkewSafeLookup(components_df, ["state_code", "text"]).join(
        names_df, "left"
    )
    clustered_df = joined_df.withColumn("root", F.coalesce("root", "text"))
    clusters_df = clustered_df.groupBy("state_code", "root").agg(
        F.min("normal_name").alias("group_name"), F.count("*").alias("group_size")
    )
    cluster_lookup = SkewSafeLookup(
        materialize(clusters_df.where(F.col("group_size") > 1)), ["state_code", "root"]
    )
    return cluster_lookup.join(clustered_df, "left").select(
        "state_code",
        "normal_name",
        "notices",
        F.coalesce("group_name", "normal_name").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def employer_name_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each state's employer names by similarity, naming each cluster after its alphabetically first member."""
    return cluster_employer_names(Landing(spark, input_dir).table("layoff_notices"))
