"""Warehouse jobs exposed as query functions that take a SparkSession and the feed directory.

Each job loads the layers it needs into a temporary warehouse and returns the stored result. To
persist a warehouse between runs, use `martwright.plans.runs` or the command line.
"""
