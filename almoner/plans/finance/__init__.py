"""Financial reports.

Income and cost each have two independent measures: deposits or event revenue for income, and a campaign's
stated budget or booked expenses for cost. Reports never substitute one measure for the other.
"""
