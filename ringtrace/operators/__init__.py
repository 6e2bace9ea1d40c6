"""Functions from DataFrames to DataFrames.

Most take ``by``, the columns that divide the rows into independent batches (days, requests,
settings). All batches go through the same shuffles, so a huge one spreads over the cluster like
any other data and thousands of tiny ones cost no more jobs than one.
"""
