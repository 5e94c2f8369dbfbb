"""Reports, grouped by subject.

A report is a function from a ``Database`` to a DataFrame. Its ``run_`` wrapper loads the database from a
directory, and a ``.sql`` file of the same name provides the equivalent reference query for the tests.
"""
