"""Business analytics.

Functions take fact tables at the coarsest grain they need: `lines`, `orders` (one row per order) or `products` (one row
per sold product). These can come from the raw tables or from the stored master table; see `ledgerloom.facts`. Unless
documented otherwise, revenue is net of refunds and all order statuses are included.
"""
