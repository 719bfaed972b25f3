"""Readers and writers: ``raw_store`` (page snapshots and page objects), ``headline_csv`` (the
partitioned CSV headline table), ``partitions`` (replacing and emptying partitions),
``catalog`` (table registration), ``predictions`` (classifier outputs), ``paths``.
"""
