"""Run the models on the archive in ``data_dir``. Votes read more than once are staged to avoid recomputation."""

from pyspark.sql import DataFrame, SparkSession

from floortally.models import clusters, drift, prediction
from floortally.models import ideal_points as axes
from floortally.operators.member_votes import house_votes, build_unified_votes
from floortally.sources.archive import Archive
from floortally.workspace import staged


def ideal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each House member's ideal point on the first principal axis of their congress."""
    return axes.ideal_points(staged(_load_house_votes(spark, data_dir)))


def ideal_point_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate member positions, standard errors and drift on a common scale across chambers and congresses."""
    return drift.ideal_point_drift(staged(_load_all_votes(spark, data_dir)))


def member_factions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster House members into five factions per congress based on their votes."""
    return clusters.member_factions(_load_house_votes(spark, data_dir))


def roll_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster House roll calls into five types based on each major party's support."""
    return clusters.roll_call_types(_load_house_votes(spark, data_dir))


def party_from_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each House member's party from their votes, to identify members who vote like the other party."""
    return prediction.party_from_votes(staged(_load_house_votes(spark, data_dir)))


def ballot_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a tenth of the House votes and predict them from the rest."""
    return prediction.predict_held_out_votes(staged(_load_house_votes(spark, data_dir)))


def absent_vote_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absent members' votes and the probability that full attendance would have changed the leading side."""
    return prediction.absent_vote_estimates(staged(_load_all_votes(spark, data_dir)))


def _load_house_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_votes(Archive(spark, data_dir).table("house_ballots")).drop(
        "chamber", "vote_year"
    )


def _load_all_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unified_votes(Archive(spark, data_dir)).drop("state_code")
