"""Reports on the scraped archive and the votes it contains.

By convention, a ``votes`` parameter has one row per member and roll call, as produced by
``operators.member_votes`` or stored by ``plans.unified``. A ``scraped`` parameter is a raw ballot table.
"""
