"""Epidemic panel: rates, peaks, daily totals and running vaccination totals per location.

The two input tables hold one row per location and day as delivered: country ("detail")
rows carry a continent, roll-up rows (world, continents, income groups) carry ``''``.
Jobs live in ``quarry.plans.epidemic.queries``; the ``.sql`` files beside it state the
same results in plain SQL for the tests.
"""
