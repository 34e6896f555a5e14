"""Analysis operators, implemented as DataFrame transformations.

Parameters are named after the pipeline stage they expect:

* ``raw``: unprocessed ride records.
* ``trips``: cleaned trips with derived columns, from :func:`features.prepare_trips`.
* ``totals``: additive partial aggregates (counts and sums), from :func:`totals.as_totals`.
* ``cells``: trip counts per grid cell, from :func:`cells.count_cells`.
"""
