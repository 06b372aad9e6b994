"""Loaders that cast and validate incoming records and publish them to a ``Warehouse``.

Each load publishes all its tables atomically as one version, so an interrupted run changes nothing and is safe to
retry. Rejected records go to ``<table>_rejected`` with the reason in ``problem``, and counts go to a
``..._load_report`` table.
"""
