"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A job reads the stored tables of the folder with their declared schemas,
composes operators from :mod:`botica.operators` and, where the job stores
results, writes them under a fresh folder of the shared checkpoint location.
"""
