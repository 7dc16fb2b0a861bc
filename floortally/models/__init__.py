"""Voting models: ideal points, factions, roll call types and vote prediction.

Spark aggregates the ballots into summaries whose size depends only on the number of seats, or partitions
them into blocks of roll calls. Tasks fit models only on those summaries or blocks.
"""
