"""Predefined queries: each takes a session and a folder of raw tables, and returns a DataFrame.

Queries that write data use a temporary store scoped to the application's lifetime. To persist
the results, call the job in `tilltrace.plans` or `tilltrace.streaming` with your own `Store`.

A query whose result can be specified exactly has a `.sql` file of the same name beside it. The
file is a reference implementation in plain DuckDB SQL, which the tests compare the query against.
"""

from datetime import date

# Default run date for single-day queries, and default cutoff for model training data.
RUN_DATE = date(2024, 1, 30)
TRAINING_CUTOFF = date(2024, 1, 15)

# Reviews on or after this date are held out from training as the test set.
REVIEW_CUTOFF = date(2024, 2, 20)
