"""Bike-share rides: merge two file layouts, audit, clean, add calendar features and compare
member with casual riders. Jobs live in ``quarry.plans.trips.queries``."""
