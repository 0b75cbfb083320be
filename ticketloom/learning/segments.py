"""Segment customers by the distribution of their tickets across support teams."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.learning.clustering import with_cluster
from ticketloom.model import TEAMS
from ticketloom.operators.customers import count_customer_tickets_by_team
from ticketloom.workspace import materialize


def segment_customers(
    tickets: DataFrame, num_segments: int = 4, min_rows: int = 5, seed: int = 0
) -> DataFrame:
    """Return the k-means segment and centroid distance for each customer with at least `min_rows` rows.

    The features are the share of a customer's rows routed to each team. A centroid is the mean feature vector
    of its segment.
    """
    team_shares_df = materialize(
        count_customer_tickets_by_team(tickets)
        .filter(F.col("n_rows") >= min_rows)
        .select(
            "customer_id",
            "n_rows",
            *((F.col(team) / F.col("n_rows")).alias(team) for team in TEAMS)
        ),
        "team-mixes",
    )
    clustered_df = with_cluster(
        team_shares_df, "segment_id", F.array(*TEAMS), num_segments, seed
    )
    centroid = F.struct(*(F.avg(team).alias(team) for team in TEAMS))
    centroids_df = clustered_df.groupBy("segment_id").agg(centroid.alias("centre"))
    distance = F.sqrt(
        reduce(add, ((F.col(team) - F.col("centre")[team]) ** 2 for team in TEAMS))
    )
    # Safe to broadcast: there is only one row per segment.
    return clustered_df.join(F.broadcast(centroids_df), "segment_id").select(
        "customer_id", "n_rows", "segment_id", distance.alias("centre_distance")
    )
