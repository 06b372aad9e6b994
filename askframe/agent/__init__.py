"""Batch pipeline for a text-to-SQL agent that processes entire tables of questions.

Each question goes through domain routing, standalone rewriting, SQL generation, validation and repair, execution,
charting and answering. The caller supplies the language model (see ``models``); without one, jobs replay the
request log.
"""
