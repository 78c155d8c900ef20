"""Iterative jobs on the user-movie bipartite graph that assess the reliability of effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.statistics import DEFAULT_REG_PARAM
from halfstar.models.converged import fit_jointly
from halfstar.operators import graph
from halfstar.operators.joins import union_all
from halfstar.sources.tables import SiteTables


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_partners: int = graph.MIN_DEGREE
) -> DataFrame:
    """Find the k-core: the largest user-movie subgraph with every degree >= ``min_partners``."""
    return graph.find_k_core(SiteTables(spark, data_dir).ratings, min_partners)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Effects are not comparable across them."""
    return graph.connected_components(SiteTables(spark, data_dir).ratings)


def converged_effects_model(
    spark: SparkSession, data_dir: str, reg_param: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Fit movie and user effects jointly and return the global mean plus each entity's effect."""
    model = fit_jointly(SiteTables(spark, data_dir).ratings, reg_param)
    return union_all(
        effects_df.select(
            lit(term.name).alias("kind"),
            col(term.key).alias("entity_id"),
            "n",
            (lit(model.mean) + col("effect")).alias("adjusted_mean"),
        )
        for term, effects_df in model.tables.items()
    )
