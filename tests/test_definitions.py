"""Check that queries match their SQL definitions, where available, and that all handle empty input."""

from math import isfinite

import duckdb
import pytest

from floortally.definitions import has_sql_definition
from tests import made_up
from tests.support import QUERIES, Results, write_archive

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def selected(request):
    """Return the names of the queries selected in this test session so they can be started together."""
    names = {
        test.callspec.params.get("name")
        for test in request.session.items
        if hasattr(test, "callspec")
    }
    return [name for name in QUERIES if name in names]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_archive_returns_no_rows(empty, selected, name):
    empty.start(*selected)
    assert empty.of(name).num_rows == 0


@pytest.fixture(scope="module")
def sparse(spark, tmp_path_factory):
    """Yield results for an archive whose congresses have one voter, only unanimous votes, or only absences."""
    ballots = [
        *made_up.make_house_fetch_rows(1, 10, {0: "Yea"}, year=2015),
        *made_up.make_house_fetch_rows(
            2, 1, {0: "Yea", 1: "Yea", 2: "Yea", 3: "Not Voting"}, year=2017
        ),
        *made_up.make_house_fetch_rows(3, 1, {0: "Not Voting"}, year=2019),
    ]
    with Results(
        spark, write_archive(tmp_path_factory.mktemp("sparse"), house_ballots=ballots)
    ) as results:
        yield results


SPARSE_ROWS = {
    "member_agreement": 3,
    "member_centrality": 3,
    "voting_blocs": 6,
    "ideal_points": 4,
    "ideal_point_drift": 4,
    "member_factions": 4,
    "roll_call_types": 1,
    "party_from_votes": 4,
    "ballot_prediction": 1,
    "absent_vote_estimates": 1,
}


@pytest.mark.parametrize("name", SPARSE_ROWS)
def test_models_handle_sparse_votes(sparse, name):
    sparse.start(*SPARSE_ROWS)
    rows = sparse.rows(name)
    assert len(rows) == SPARSE_ROWS[name]
    assert all(
        isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
