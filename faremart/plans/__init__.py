"""Jobs and analyses, with one package per pipeline stage.

Their functions take and return DataFrames. Each package's `queries` module binds them to a
directory of tables, and its `sql` directory holds the equivalent SQL used by the tests.
"""

from datetime import datetime

# Run and load timestamp for the named queries, fixed so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 10, 15, 6)
