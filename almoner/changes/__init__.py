"""Batch operations that load and modify the database.

An operation takes a ``Database`` and a batch of requests and returns a ``Change``, which holds each request's
outcome and the resulting table updates. The matching ``run_`` function publishes that change to a warehouse.
"""
