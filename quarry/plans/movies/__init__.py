"""Films: profile, clean, correlate, regress and rank. Jobs live in
``quarry.plans.movies.queries``."""
