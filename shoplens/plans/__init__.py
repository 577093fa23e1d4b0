"""Plans: the tables and reports of the sales pipeline, each a function from DataFrames to a
DataFrame, plus jobs that read a table root and run one of them."""
