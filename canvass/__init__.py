"""Spark jobs for election results that are reported as cumulative counts."""
