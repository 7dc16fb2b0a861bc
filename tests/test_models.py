"""Test the models against direct computation on full vote matrices and check their held-out accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from floortally.models import clusters, drift, fitting, prediction
from floortally.operators.member_votes import house_votes
from floortally.sources.archive import Archive
from tests.support import assert_same_rows, grouped, to_sorted_tuples


def build_vote_matrices(results):
    """Yield each congress, its member-by-roll-call matrix (1, -1 or NaN) and a mask of members ever Republican in it."""
    votes = results.defined("house_member_votes").to_pandas()
    votes["sign"] = votes["stance"].map({"yes": 1, "no": -1})
    for congress, congress_votes in votes.groupby("congress"):
        matrix = congress_votes.pivot(
            index="member_id", columns="roll_call_id", values="sign"
        ).dropna(how="all")
        yield congress, matrix, matrix.index.isin(
            congress_votes.loc[congress_votes["party"] == "R", "member_id"]
        )


def get_member_results(results, query_name, congress):
    pdf = results.of(query_name).to_pandas()
    return pdf[pdf["congress"] == congress].set_index("member_id").sort_index()


def distances_to_centroids(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    unique_labels, labels = np.unique(labels, return_inverse=True)
    centroids = [
        points[labels == label].mean(axis=0) for label in range(len(unique_labels))
    ]
    distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    return distances[np.arange(len(points)), labels], distances.min(axis=1)


def best_kmeans_inertia(points):
    """Return the lowest inertia that Lloyd's algorithm reaches for k=5 over 500 random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(500):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(distances_to_centroids(points, labels)[0].sum())
    return min(inertias)


def test_ideal_points_match_leading_singular_vector(results):
    for congress, matrix, is_republican in build_vote_matrices(results):
        leading_vector = np.linalg.svd(
            (matrix - matrix.mean()).fillna(0), full_matrices=False
        )[0][:, 0]
        actual = get_member_results(results, "ideal_points", congress)
        assert actual["votes_cast"].to_dict() == matrix.count(axis=1).to_dict()
        assert actual["score"].to_numpy() == pytest.approx(
            leading_vector * np.sign(leading_vector[is_republican].sum()), abs=1e-9
        )


def test_factions_converge_with_lower_inertia_than_party_split(results):
    for congress, matrix, is_republican in build_vote_matrices(results):
        actual = get_member_results(results, "member_factions", congress)
        vectors = matrix.fillna(0).to_numpy()
        assigned_distances, nearest_distances = distances_to_centroids(
            vectors, actual["faction"]
        )
        assert actual["votes_cast"].to_dict() == matrix.count(axis=1).to_dict()
        assert set(actual["faction"]) == set(range(5))
        assert actual["squared_distance"].to_numpy() == pytest.approx(
            assigned_distances, abs=1e-8
        )
        assert assigned_distances == pytest.approx(nearest_distances)
        assert (
            assigned_distances.sum()
            <= 0.95 * distances_to_centroids(vectors, is_republican)[0].sum()
        )


def test_roll_call_type_inertia_is_no_worse_than_random_restarts(results):
    actual = (
        results.of("roll_call_types").to_pandas().set_index("roll_call_id").sort_index()
    )
    votes = results.defined("house_member_votes").to_pandas()
    votes["is_yes"] = votes["stance"].map({"yes": 1, "no": 0})
    shares = votes.pivot_table("is_yes", "roll_call_id", "party")[["D", "R"]].dropna()
    assert list(actual.index) == list(shares.index)
    assert actual[["d_yes_share", "r_yes_share"]].to_numpy() == pytest.approx(
        shares.to_numpy()
    )
    assigned_distances, nearest_distances = distances_to_centroids(
        shares.to_numpy(), actual["vote_type"]
    )
    assert set(actual["vote_type"]) == set(range(5))
    assert assigned_distances == pytest.approx(nearest_distances)
    assert assigned_distances.sum() <= best_kmeans_inertia(shares.to_numpy()) + 1e-9


def test_roll_call_types_explain_90_percent_of_variance(sample):
    actual = sample.of("roll_call_types").to_pandas()
    shares = actual[["d_yes_share", "r_yes_share"]].to_numpy()
    assert (
        distances_to_centroids(shares, actual["vote_type"])[0].sum()
        <= 0.1 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_all_vote_types_are_assigned_when_points_share_a_grid_cell(spark):
    rows = [
        (f"house-2021-{vote_number:03d}", party, "yes" if member == 0 else "no")
        for vote_number in range(5)
        for party in "DR"
        for member in range(200 + vote_number)
    ]
    actual = clusters.roll_call_types(
        spark.createDataFrame(rows, "roll_call_id string, party string, stance string")
    )
    assert to_sorted_tuples(actual, "vote_type") == [
        (vote_type,) for vote_type in range(5)
    ]


def test_centrality_matches_pagerank_power_iteration(results):
    for congress, pairs in grouped(
        results.defined("member_agreement").to_pylist(), "congress"
    ).items():
        neighbours = {}
        for pair in pairs:
            net_disagreement = pair["shared_votes"] - 2 * pair["agreed_votes"]
            neighbours.setdefault(pair["member_a"], []).append(
                (net_disagreement, pair["member_b"])
            )
            neighbours.setdefault(pair["member_b"], []).append(
                (net_disagreement, pair["member_a"])
            )
        out_edges = {
            src: [
                dst
                for net_disagreement, dst in sorted(candidates)[:5]
                if net_disagreement < 0
            ]
            for src, candidates in neighbours.items()
        }
        scores = dict.fromkeys(out_edges, 1 / len(out_edges))
        for _ in range(200):
            teleport_mass = 0.15 + 0.85 * sum(
                scores[member] for member in out_edges if not out_edges[member]
            )
            previous_scores, scores = scores, dict.fromkeys(
                out_edges, teleport_mass / len(out_edges)
            )
            for member, targets in out_edges.items():
                for target in targets:
                    scores[target] += 0.85 * previous_scores[member] / len(targets)
        actual = get_member_results(results, "member_centrality", congress)
        assert actual["score"].to_dict() == pytest.approx(scores, abs=1e-12)
        assert +Counter(actual["in_degree"].to_dict()) == Counter(
            dst for targets in out_edges.values() for dst in targets
        )


def test_predicts_party_from_votes(sample):
    expected = []
    for member_key, votes in grouped(
        sample.defined("house_member_votes").to_pylist(), "congress", "member_id"
    ).items():
        parties = {vote["party"] for vote in votes} - {None}
        votes_cast = sum(vote["stance"] in ("yes", "no") for vote in votes)
        if votes_cast and parties in ({"D"}, {"R"}):
            expected.append((*member_key, *parties, votes_cast))
    assert to_sorted_tuples(
        sample.of("party_from_votes"), "congress", "member_id", "party", "votes_cast"
    ) == sorted(expected)
    assert (
        np.mean(
            [
                row["party"] == row["predicted_party"]
                for row in sample.rows("party_from_votes")
            ]
        )
        >= 0.9
    )


def test_own_party_label_does_not_leak_into_member_score(spark, sample):
    baseline = next(
        row for row in sample.rows("party_from_votes") if row["party"] == "D"
    )
    is_member = (col("member_id") == baseline["member_id"]) & (
        col("congress") == baseline["congress"]
    )
    votes = house_votes(Archive(spark, sample.folder).table("house_ballots"))
    relabelled = votes.withColumn("party", when(is_member, "R").otherwise(col("party")))
    assert_same_rows(
        prediction.party_from_votes(relabelled).where(is_member),
        [baseline | {"party": "R"}],
    )


def split_ballots(results):
    cast_votes = [
        vote
        for vote in results.defined("house_member_votes").to_pylist()
        if vote["stance"] in ("yes", "no")
    ]
    for vote in cast_votes:
        vote["held_out"] = (vote["vote_number"] + int(vote["member_id"][1:])) % 10 == 0
    splits = grouped(cast_votes, "held_out")
    return splits[False], splits[True]


def test_every_held_out_ballot_is_scored(results):
    expected = [
        (vote["roll_call_id"], vote["member_id"], vote["stance"])
        for vote in split_ballots(results)[1]
    ]
    assert to_sorted_tuples(
        results.of("ballot_prediction"), "roll_call_id", "member_id", "actual"
    ) == sorted(expected)
    for row in results.rows("ballot_prediction"):
        assert 0 <= row["p_yes"] <= 1
        assert (row["predicted"] == "yes") == (row["p_yes"] >= 0.5)


def test_predictions_halve_majority_baseline_errors(sample):
    training, held_out = split_ballots(sample)
    counts = Counter((vote["roll_call_id"], vote["stance"]) for vote in training)
    baseline_errors = sum(
        (counts[vote["roll_call_id"], "yes"] > counts[vote["roll_call_id"], "no"])
        != (vote["stance"] == "yes")
        for vote in held_out
    )
    assert (
        sum(
            row["predicted"] != row["actual"]
            for row in sample.rows("ballot_prediction")
        )
        <= baseline_errors / 2
    )


def test_held_out_votes_do_not_leak_into_predictions(spark, sample):
    votes = house_votes(Archive(spark, sample.folder).table("house_ballots"))
    is_held_out_yes = expr(
        "(vote_number + cast(substring(member_id, 2) AS bigint)) % 10 = 0 AND stance = 'yes'"
    )
    votes = votes.withColumn(
        "stance", when(is_held_out_yes, "no").otherwise(col("stance"))
    )
    actual = prediction.predict_held_out_votes(votes)
    columns = ("roll_call_id", "member_id", "p_yes")
    assert_same_rows(
        to_sorted_tuples(actual, *columns),
        to_sorted_tuples(sample.of("ballot_prediction"), *columns),
    )


def test_drift_recovers_common_scale_and_detects_shifted_member(spark):
    rng = Random(3)
    ideal_points = {member: rng.uniform(-1.5, 1.5) for member in range(90)}
    right_wing = [member for member in range(60, 90) if ideal_points[member] > -0.3]
    terms = {
        ("house", 1): {member: ideal_points[member] for member in range(60)}
        | {0: -1.0},
        ("house", 2): {member: ideal_points[member] for member in range(45)} | {0: 1.0},
        ("senate", 2): {
            member: ideal_points[member] for member in [*range(45, 60), *right_wing]
        },
    }
    rows = []
    for (chamber, congress), members in terms.items():
        for vote_number in range(300):
            cutpoint = rng.uniform(-2, 2)
            for member, position in members.items():
                stance = "yes" if rng.gauss(position, 0.4) > cutpoint else "no"
                party = "R" if position > 0.3 else "D"
                rows.append(
                    (
                        f"{chamber}-{congress}-{vote_number:03d}",
                        f"M{member:06d}",
                        chamber,
                        congress,
                        party,
                        stance,
                    )
                )
    votes = pd.DataFrame(
        rows,
        columns=["roll_call_id", "member_id", "chamber", "congress", "party", "stance"],
    )
    actual = drift.ideal_point_drift(spark.createDataFrame(votes)).toPandas()

    true_positions = [
        terms[row.chamber, row.congress][int(row.member_id[1:])]
        for row in actual.itertuples()
    ]
    assert np.corrcoef(true_positions, actual["position"])[0, 1] > 0.98
    assert (actual["standard_error"] > 0).all()
    assert actual.loc[actual["drift"].idxmax(), ["member_id", "moved"]].tolist() == [
        "M000000",
        True,
    ]
    assert actual["moved"].sum() <= 4


def test_empty_cluster_is_reinitialized():
    points = np.array([[0.0], [1.0], [10.0], [11.0], [30.0]])
    inertia, labels, _ = fitting.run_lloyd(
        points, np.ones(5), centres=np.array([[0.0], [12.0], [500.0]])
    )
    assert labels.tolist() == [0, 0, 1, 1, 2]
    assert inertia == pytest.approx(1)


def test_logistic_regression_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(fitting, "_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fitting.fit_logistic_probabilities(
            np.array([[-1.0], [1.0]]), np.array([[-1, 1]]), penalty=0.1
        )
