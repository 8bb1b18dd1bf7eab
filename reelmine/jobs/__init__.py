"""End-to-end batch jobs that read from input paths and write to an output directory.

Inputs are Parquet tables or CSV files with a header. Each job writes a new directory containing:

- ``table``: the result as Parquet;
- ``csv`` or ``text``: a sorted export of the result, for inspection and downstream tools;
- ``report``: summary metrics as CSV, if the job produces any.
"""
