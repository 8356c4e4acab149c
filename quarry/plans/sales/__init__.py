"""Sales dashboards over the order star schema: a pivot table, a slicer view and a joined
product summary, the Spark jobs behind spreadsheet and dashboard views. Jobs live in
``quarry.plans.sales.queries``."""
