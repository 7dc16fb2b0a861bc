"""Extract URLs, ballots, totals, rosters and rejected records from requests and stored pages."""
