"""Warehouse jobs and queries, each a function of a session and a data folder
(``run_*``) built on functions of DataFrames."""
