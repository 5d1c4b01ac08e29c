"""DuckDB statements of the expected results, used to test the Spark jobs.

Each constant states, in plain SQL over the views ``raw_transactions``,
``counterparty_limits`` and ``position_summary``, what one job returns. The Spark jobs are
written independently with the DataFrame API; tests run both and compare the rows.
"""
