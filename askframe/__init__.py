"""Spark jobs for answering business questions from relational tables and JSON documents.

* ``functions``: column expressions.
* ``operators``: generic, table-agnostic DataFrame transformations.
* ``sources``: reading and publishing tables.
* ``plans``: reports and maintenance jobs per business domain.
* ``loaders``: typed, validated data loads.
* ``agent``: question routing, and validation and execution of model-generated SQL.
* ``streaming``: incremental versions of the loaders and SQL validation.
"""
