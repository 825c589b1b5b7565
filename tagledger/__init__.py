"""Batch and streaming analytics on Spark for a toll and parking tag business.

Reports cover sponsor billing of tag replacements, order and activation extracts, monthly billing
snapshots, replacement cohorts, parking revenue and usage totals. See ``tagledger.catalog`` for the
list of runnable reports.
"""
