"""Parallel replay of a mixed request log with sequential semantics: each write sees all earlier ones.

Whether a request succeeds depends only on the outcomes of earlier requests, so the log is resolved by
fixed-point iteration. All requests are validated at once against an estimate of the other outcomes, and the
result becomes the next estimate. Each iteration resolves at least one more step of every dependency chain, and
the fixed point is exactly the result of applying the requests sequentially. Convergence usually takes a few
iterations regardless of log length, and consecutive key changes to one record count as a single step.

Campaigns and donors are resolved first, since they do not depend on volunteers or events.
"""
