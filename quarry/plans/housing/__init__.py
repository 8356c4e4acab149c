"""Property sales: fill, split, recode and dedupe sale records, then price reports.

Cleaning is parcel-local: a blank address is filled from another sale of its parcel and
copies share a parcel, so the stored cleaned table can be kept current by recomputing only
the parcels a new batch touches. Jobs live in ``quarry.plans.housing.queries``.
"""
