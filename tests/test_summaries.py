"""Test party summaries against hand-computed results."""

from floortally.operators import senate
from tests import made_up
from tests.support import make_df, to_sorted_tuples


def test_tied_senate_vote_marks_nay_as_winner(spark):
    parties = "R" * 53 + "I" * 2 + "D" * 45
    roster = [
        made_up.make_senator(
            f"S{seat:06d}", f"Name{seat}", parties[seat], member_pos=seat
        )
        for seat in range(100)
    ]
    ballots = [
        {
            "roll_call_id": roll_call_id,
            "ballot_pos": seat,
            "ballot_name": roster[seat]["full_name"],
            "vote": vote,
        }
        for roll_call_id, yeas in (("close", 52), ("tied", 50))
        for seat, vote in enumerate(["Yea"] * yeas + ["Nay"] * (100 - yeas))
    ]
    matches = senate.match_by_name(
        make_df(spark, "senate_ballots", ballots),
        make_df(spark, "senate_roster", roster),
    )
    columns = (
        "roll_call_id",
        "sort_pos",
        "vote",
        "democratic",
        "independent",
        "republican",
    )
    assert to_sorted_tuples(senate.party_summary(matches), *columns) == [
        ("close", 1, "Yea ✓", 0, 0, 52),
        ("close", 2, "Nay", 45, 2, 1),
        ("tied", 1, "Yea", 0, 0, 50),
        ("tied", 2, "Nay ✓", 45, 2, 3),
    ]
    assert to_sorted_tuples(senate.head_counts(matches)) == [
        ("close", 100, True, 47, 53, 52, 48, 0),
        ("tied", 100, True, 47, 53, 50, 50, 0),
    ]
