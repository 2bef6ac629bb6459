"""DataFrame-to-DataFrame operators.

Most take `by`, the grouping columns that identify independent datasets, such as cities. Those columns must not
be null. With `by=()` the whole DataFrame is one dataset. No operator assumes that a dataset fits in a task.
"""
